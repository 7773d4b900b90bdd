"""Table state from a write log and a storage listing.

A write log has one ``commitInfo`` row per (table_path, version) and zero or
more ``add``/``remove`` rows naming data files relative to the table. A file
is live at version v when its last add or remove at or before v is an add.

Storage paths are matched to tables by their ancestor folders: every path is
expanded to its few parent folders and equi-joined with the table list, so
the match is a plain join however many tables and files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_ACTIONS = ("add", "remove")


def file_actions(log: DataFrame) -> DataFrame:
    return log.filter(F.col("action").isin(*FILE_ACTIONS) & F.col("file_path").isNotNull())


def last_actions(log: DataFrame, at_version: DataFrame | None = None) -> DataFrame:
    """Per (table_path, file_path): the file's last add/remove at or before a version.

    ``at_version`` has (table_path, version); without it each table's largest
    version is used. The result has the last action's ``action``,
    ``version``, ``commit_ts``, and the last add's ``partition_value``,
    ``size_bytes``, ``num_records`` and ``added_version``.
    """
    actions = file_actions(log)
    if at_version is not None:
        cut = at_version.select("table_path", F.col("version").alias("_at"))
        actions = actions.join(cut, "table_path").filter(F.col("version") <= F.col("_at")).drop("_at")
    order = F.struct(F.col("version"), (F.col("action") == "add").cast("int"))
    adds = F.when(F.col("action") == "add", F.struct("version", "partition_value", "size_bytes", "num_records"))
    return actions.groupBy("table_path", "file_path").agg(
        F.max_by(F.struct("action", "version", "commit_ts"), order).alias("_last"),
        F.max(adds).alias("_add"),
    ).select(
        "table_path",
        "file_path",
        F.col("_last.action").alias("action"),
        F.col("_last.version").alias("version"),
        F.col("_last.commit_ts").alias("commit_ts"),
        F.col("_add.partition_value").alias("partition_value"),
        F.col("_add.size_bytes").alias("size_bytes"),
        F.col("_add.num_records").alias("num_records"),
        F.col("_add.version").alias("added_version"),
    )


def live_files(log: DataFrame, at_version: DataFrame | None = None) -> DataFrame:
    return last_actions(log, at_version).filter(F.col("action") == "add")


def tables(log: DataFrame) -> DataFrame:
    return log.select("table_path").distinct()


def last_removes(log: DataFrame) -> DataFrame:
    """Per (table_path, file_path): the commit time of its last remove."""
    return (
        file_actions(log)
        .filter(F.col("action") == "remove")
        .groupBy("table_path", "file_path")
        .agg(F.max_by("commit_ts", "version").alias("removed_at"))
    )


def storage_by_table(listing: DataFrame, table_paths: DataFrame) -> DataFrame:
    """Distinct storage paths under a table, with ``table_path`` and ``rel_path``.

    Listing duplicates (the same path twice) count once.
    """
    distinct = listing.dropDuplicates(["path"])
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    ancestors = F.transform(
        F.sequence(F.lit(1), F.greatest(n - F.lit(1), F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    expanded = distinct.select("*", F.explode(ancestors).alias("table_path"))
    matched = expanded.join(table_paths, "table_path")
    return matched.withColumn(
        "rel_path", F.expr("substring(path, length(table_path) + 2)")
    ).filter(F.col("rel_path") != "")


def hidden(rel_path: F.Column) -> F.Column:
    """True when a relative path has a segment starting with '_' or '.'."""
    return F.exists(F.split(rel_path, "/"), lambda s: s.startswith("_") | s.startswith("."))


def vacuum_candidates(log: DataFrame, listing: DataFrame, retention_hours: float) -> DataFrame:
    """Files a table no longer uses and that are older than the retention.

    The cutoff is the listing time minus the retention. A path is a candidate
    when it is not live at the latest version, has no '_' or '.' segment (so
    the log folder is never touched), and either its last remove was committed
    before the cutoff (``removed``) or the log never names it and it was
    modified before the cutoff (``untracked``).
    """
    under = storage_by_table(listing, tables(log)).filter(~hidden(F.col("rel_path")))
    state = last_actions(log).select("table_path", F.col("file_path").alias("rel_path"), "action")
    removes = last_removes(log).withColumnRenamed("file_path", "rel_path")
    joined = under.join(state, ["table_path", "rel_path"], "left").join(removes, ["table_path", "rel_path"], "left")
    cutoff = F.col("listed_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(retention_hours) * 3600))
    reason = (
        F.when(F.col("action") == "add", None)
        .when(F.col("action").isNotNull() & (F.col("removed_at") < cutoff), "removed")
        .when(F.col("action").isNull() & (F.col("modified_at") < cutoff), "untracked")
    )
    return joined.select("path", "table_path", "size_bytes", reason.alias("reason")).filter(F.col("reason").isNotNull())
