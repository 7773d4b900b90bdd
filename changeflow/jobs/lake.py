"""Jobs over a lake's write log and storage listing: history, snapshots, storage, vacuum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import timefmt
from changeflow.jobs import common
from changeflow.plans import lake

# Default vacuum retention in hours (one week).
VACUUM_RETENTION_HOURS = 168

# The instant for which the time-travel snapshot is taken.
SNAPSHOT_INSTANT = "2026-11-15 00:00:00"


def write_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table version: time, operation, metrics and file counts."""
    log = common.commit_log(spark, folder)
    info = F.when(F.col("action") == "commitInfo", F.struct("commit_ts", "operation", "operation_metrics"))
    out = log.groupBy("table_path", "version").agg(
        F.max(info).alias("_info"),
        F.count(F.when(F.col("action") == "add", 1)).alias("files_added"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("files_removed"),
    )
    return out.select(
        "table_path",
        "version",
        F.col("_info.commit_ts").alias("timestamp"),
        F.col("_info.operation").alias("operation"),
        F.coalesce(
            F.from_json(F.col("_info.operation_metrics"), "map<string,string>"), F.create_map().cast("map<string,string>")
        ).alias("metrics"),
        "files_added",
        "files_removed",
    )


def live_file_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The data files that make up each table's current version."""
    live = lake.live_files(common.commit_log(spark, folder))
    return live.select("table_path", "file_path", "partition_value", "size_bytes", "num_records", "added_version")


def snapshot_as_of_time(spark: SparkSession, folder: str, instant: str = SNAPSHOT_INSTANT) -> DataFrame:
    """Per table: the version current at an instant, and its files, records and bytes."""
    log = common.commit_log(spark, folder)
    at = F.to_timestamp(F.lit(instant))
    versions = (
        log.filter(F.col("commit_ts") <= at).groupBy("table_path").agg(F.max("version").alias("version"))
    )
    live = lake.live_files(log, versions)
    sizes = live.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("num_records").alias("records"),
        F.sum("size_bytes").alias("bytes"),
    )
    return versions.join(sizes, "table_path", "left").select(
        "table_path",
        "version",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def table_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and partition of the current version: files, records, bytes, average file size."""
    live = lake.live_files(common.commit_log(spark, folder))
    out = live.groupBy("table_path", "partition_value").agg(
        F.count(F.lit(1)).alias("files"), F.sum("num_records").alias("records"), F.sum("size_bytes").alias("bytes")
    )
    return out.select(
        "table_path",
        "partition_value",
        "files",
        F.col("records").cast("bigint").alias("records"),
        F.col("bytes").cast("bigint").alias("bytes"),
        (F.col("bytes") / F.col("files")).alias("avg_file_bytes"),
    )


def orphan_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data files on storage that no commit ever named."""
    log = common.commit_log(spark, folder)
    under = lake.storage_by_table(common.storage_files(spark, folder), lake.tables(log))
    named = lake.file_actions(log).select("table_path", F.col("file_path").alias("rel_path")).distinct()
    orphans = under.filter(~lake.hidden(F.col("rel_path"))).join(named, ["table_path", "rel_path"], "left_anti")
    return orphans.select(
        "path",
        "table_path",
        "size_bytes",
        "modified_at",
        (timefmt.seconds_between(F.col("listed_at"), F.col("modified_at")) / 3600.0).alias("age_hours"),
    )


def storage_usage_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's storage split into live, removed-but-kept, untracked and log bytes."""
    log = common.commit_log(spark, folder)
    table_paths = lake.tables(log)
    under = lake.storage_by_table(common.storage_files(spark, folder), table_paths)
    state = lake.last_actions(log).select("table_path", F.col("file_path").alias("rel_path"), "action")
    joined = under.join(state, ["table_path", "rel_path"], "left")
    is_log = F.col("rel_path").startswith("_delta_log/")
    group = (
        F.when(is_log, "log")
        .when(F.col("action") == "add", "live")
        .when(F.col("action") == "remove", "removed")
        .otherwise("untracked")
    )
    staged = joined.select("table_path", group.alias("g"), "size_bytes")

    def total(g: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("g") == g, F.col("size_bytes"))), F.lit(0)).cast("bigint")

    sums = staged.groupBy("table_path").agg(
        total("live").alias("live_bytes"),
        total("removed").alias("removed_bytes"),
        total("untracked").alias("untracked_bytes"),
        total("log").alias("log_bytes"),
    )
    out = table_paths.join(sums, "table_path", "left").fillna(
        0, subset=["live_bytes", "removed_bytes", "untracked_bytes", "log_bytes"]
    )
    return out.select(
        "table_path",
        "live_bytes",
        "removed_bytes",
        "untracked_bytes",
        "log_bytes",
        (F.col("live_bytes") + F.col("removed_bytes") + F.col("untracked_bytes") + F.col("log_bytes")).alias(
            "total_bytes"
        ),
    )


def commit_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily commits, files added and removed, and records added per table and operation."""
    log = common.commit_log(spark, folder)
    out = log.groupBy("table_path", timefmt.utc_date("commit_ts").alias("day"), "operation").agg(
        F.count_distinct("version").alias("commits"),
        F.count(F.when(F.col("action") == "add", 1)).alias("files_added"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("files_removed"),
        F.coalesce(F.sum(F.when(F.col("action") == "add", F.col("num_records"))), F.lit(0)).alias("records_added"),
    )
    return out.select(
        "table_path",
        "day",
        "operation",
        "commits",
        "files_added",
        "files_removed",
        F.col("records_added").cast("bigint").alias("records_added"),
    )


def vacuum_files(spark: SparkSession, folder: str, retention_hours: float = VACUUM_RETENTION_HOURS) -> DataFrame:
    """Dry run of vacuum over a listed lake: the files it would delete, with the reason."""
    return lake.vacuum_candidates(common.commit_log(spark, folder), common.storage_files(spark, folder), retention_hours)


# Reference SQL (DuckDB) for the reports above, over the log and listing tables.

LIVE_FILES_SQL = """
WITH acts AS (
  SELECT table_path, file_path, action, version, commit_ts, partition_value, size_bytes, num_records,
         row_number() OVER (PARTITION BY table_path, file_path
                            ORDER BY version DESC, (action = 'add') DESC) AS rn
  FROM commit_log WHERE action IN ('add', 'remove') AND file_path IS NOT NULL
), last_add AS (
  SELECT table_path, file_path, partition_value, size_bytes, num_records, version AS added_version,
         row_number() OVER (PARTITION BY table_path, file_path ORDER BY version DESC) AS rn
  FROM commit_log WHERE action = 'add'
)
SELECT a.table_path, a.file_path, l.partition_value, l.size_bytes, l.num_records, l.added_version
FROM acts a JOIN last_add l ON a.table_path = l.table_path AND a.file_path = l.file_path AND l.rn = 1
WHERE a.rn = 1 AND a.action = 'add'
"""

TABLE_PARTITION_STATS_SQL = f"""
WITH live AS ({LIVE_FILES_SQL})
SELECT table_path, partition_value, count(*) AS files, sum(num_records) AS records, sum(size_bytes) AS bytes,
       sum(size_bytes) / count(*) AS avg_file_bytes
FROM live GROUP BY table_path, partition_value
"""

COMMIT_ACTIVITY_DAILY_SQL = """
SELECT table_path, CAST(timezone('UTC', commit_ts) AS DATE) AS day, operation,
       count(DISTINCT version) AS commits,
       count(*) FILTER (WHERE action = 'add') AS files_added,
       count(*) FILTER (WHERE action = 'remove') AS files_removed,
       coalesce(sum(num_records) FILTER (WHERE action = 'add'), 0) AS records_added
FROM commit_log GROUP BY 1, 2, 3
"""

SNAPSHOT_AS_OF_TIME_SQL = """
WITH v AS (
  SELECT table_path, max(version) AS version FROM commit_log
  WHERE commit_ts <= TIMESTAMPTZ '2026-11-15 00:00:00+00' GROUP BY table_path
), acts AS (
  SELECT c.table_path, c.file_path, c.action, c.size_bytes, c.num_records,
         row_number() OVER (PARTITION BY c.table_path, c.file_path
                            ORDER BY c.version DESC, (c.action = 'add') DESC) AS rn
  FROM commit_log c JOIN v ON c.table_path = v.table_path AND c.version <= v.version
  WHERE c.action IN ('add', 'remove') AND c.file_path IS NOT NULL
)
SELECT v.table_path, v.version,
       count(a.file_path) AS files, coalesce(sum(a.num_records), 0) AS records, coalesce(sum(a.size_bytes), 0) AS bytes
FROM v LEFT JOIN acts a ON a.table_path = v.table_path AND a.rn = 1 AND a.action = 'add'
GROUP BY v.table_path, v.version
"""

ORPHAN_FILE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT table_path FROM commit_log),
s AS (SELECT DISTINCT ON (path) * FROM storage_files),
u AS (
  SELECT s.*, t.table_path, substr(s.path, length(t.table_path) + 2) AS rel
  FROM s JOIN t ON starts_with(s.path, t.table_path || '/')
)
SELECT path, table_path, size_bytes, modified_at,
       epoch_us(listed_at - modified_at) / 3600e6 AS age_hours
FROM u
WHERE rel <> '' AND NOT regexp_matches(rel, '(^|/)[_.]')
  AND NOT EXISTS (SELECT 1 FROM commit_log c WHERE c.table_path = u.table_path AND c.file_path = u.rel
                  AND c.action IN ('add', 'remove'))
"""

VACUUM_FILES_SQL = """
WITH t AS (SELECT DISTINCT table_path FROM commit_log),
s AS (SELECT DISTINCT ON (path) * FROM storage_files),
u AS (
  SELECT s.*, t.table_path, substr(s.path, length(t.table_path) + 2) AS rel
  FROM s JOIN t ON starts_with(s.path, t.table_path || '/')
),
acts AS (
  SELECT table_path, file_path, action,
         row_number() OVER (PARTITION BY table_path, file_path ORDER BY version DESC, (action = 'add') DESC) AS rn
  FROM commit_log WHERE action IN ('add', 'remove') AND file_path IS NOT NULL
),
rm AS (
  SELECT table_path, file_path, arg_max(commit_ts, version) AS removed_at
  FROM commit_log WHERE action = 'remove' GROUP BY 1, 2
)
SELECT u.path, u.table_path, u.size_bytes,
       CASE WHEN a.action IS NOT NULL AND rm.removed_at < u.listed_at - INTERVAL 168 HOUR THEN 'removed'
            WHEN a.action IS NULL AND u.modified_at < u.listed_at - INTERVAL 168 HOUR THEN 'untracked' END AS reason
FROM u
LEFT JOIN acts a ON a.table_path = u.table_path AND a.file_path = u.rel AND a.rn = 1
LEFT JOIN rm ON rm.table_path = u.table_path AND rm.file_path = u.rel
WHERE u.rel <> ''
  AND NOT regexp_matches(u.rel, '(^|/)[_.]')
  AND coalesce(a.action, '') <> 'add'
  AND reason IS NOT NULL
"""

WRITE_HISTORY_SQL = """
SELECT table_path, version,
       max(commit_ts) FILTER (WHERE action = 'commitInfo') AS "timestamp",
       max(operation) FILTER (WHERE action = 'commitInfo') AS operation,
       coalesce(try_cast(try_cast(max(operation_metrics) FILTER (WHERE action = 'commitInfo') AS JSON)
                         AS MAP(VARCHAR, VARCHAR)), MAP {}) AS metrics,
       count(*) FILTER (WHERE action = 'add') AS files_added,
       count(*) FILTER (WHERE action = 'remove') AS files_removed
FROM commit_log GROUP BY table_path, version
"""

STORAGE_USAGE_BY_TABLE_SQL = """
WITH t AS (SELECT DISTINCT table_path FROM commit_log),
s AS (SELECT DISTINCT ON (path) * FROM storage_files),
u AS (
  SELECT s.*, t.table_path, substr(s.path, length(t.table_path) + 2) AS rel
  FROM s JOIN t ON starts_with(s.path, t.table_path || '/')
),
acts AS (
  SELECT table_path, file_path, action,
         row_number() OVER (PARTITION BY table_path, file_path ORDER BY version DESC, (action = 'add') DESC) AS rn
  FROM commit_log WHERE action IN ('add', 'remove') AND file_path IS NOT NULL
),
g AS (
  SELECT u.table_path, u.size_bytes,
         CASE WHEN starts_with(u.rel, '_delta_log/') THEN 'log' WHEN a.action = 'add' THEN 'live'
              WHEN a.action = 'remove' THEN 'removed' ELSE 'untracked' END AS grp
  FROM u LEFT JOIN acts a ON a.table_path = u.table_path AND a.file_path = u.rel AND a.rn = 1
  WHERE u.rel <> ''
),
sums AS (
  SELECT t.table_path,
         coalesce(sum(size_bytes) FILTER (WHERE grp = 'live'), 0) AS live_bytes,
         coalesce(sum(size_bytes) FILTER (WHERE grp = 'removed'), 0) AS removed_bytes,
         coalesce(sum(size_bytes) FILTER (WHERE grp = 'untracked'), 0) AS untracked_bytes,
         coalesce(sum(size_bytes) FILTER (WHERE grp = 'log'), 0) AS log_bytes
  FROM t LEFT JOIN g ON g.table_path = t.table_path GROUP BY t.table_path
)
SELECT table_path, live_bytes, removed_bytes, untracked_bytes, log_bytes,
       live_bytes + removed_bytes + untracked_bytes + log_bytes AS total_bytes
FROM sums
"""
