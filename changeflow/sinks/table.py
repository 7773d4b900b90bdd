"""Partitioned Parquet target tables with history, keyed upserts and maintenance.

Layout of a table rooted at ``root``::

    root/data/<col>=<value>/*.parquet   the rows, Hive-style partitions
    root/history/                       one row per write (the audit table)
    root/stage/<write>/                 files of a write that is not published yet
    root/stage/<write>.json             describes a write whose files are complete
    root/replaced/v<version>/           files that a version took the place of, until vacuum

Every write, whether it appends, merges or compacts, goes the same way: its files
are written once, to a stage; a description completes them; they are moved into
``data``, and the files they replace are moved out; a history row records the
version. A crash before the description leaves the table as it was, and the files
stay in the stage, where vacuum finds them. A crash after it is repaired by the next
write, which finishes the moves. There is one writer per table; readers may see a
publish half done.

The history row has the version, time, operation, metrics, the table schema after the
write and, for batches of a stream, their tags. The newest one gives the read schema,
so partition values keep their written string type and an empty table still has
columns. A table exists once it has a history row; an empty folder is no table.

Upserts read only the partitions present in the batch and merge them with the batch on
keys plus partition columns (NULL matching NULL); other partitions keep their files.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from changeflow.operators import dedup, evolution
from changeflow.operators.transforms import drop_metadata
from changeflow.plans.joins import BROADCAST_MAX_ROWS, null_safe_on
from changeflow.sinks import storage

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("metrics", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("partition_columns", T.ArrayType(T.StringType()), False),
        T.StructField("batch_tag", T.StringType(), True),
        T.StructField("partitions", T.ArrayType(T.StringType()), True),
        T.StructField("files", T.ArrayType(T.StringType()), True),
    ]
)

HISTORY_ARROW_SCHEMA = to_arrow_schema(HISTORY_SCHEMA)

# Hidden column holding the winning message's (offset, timestamp, partition) of an
# upserted row, so that an offset-ordered merge keeps the latest change
# whatever batch it arrives in.
ORDER = "_changeflow_order"
ORDER_TYPE = T.StructType(
    [
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
    ]
)

# Target size of a data file after compaction.
TARGET_FILE_BYTES = 1 << 30

# Stages that this process opened and names of the data files it published: vacuum deletes nothing else.
_OWN_STAGES: set[str] = set()
_OWN_FILES: set[str] = set()


def _is_data(path: str) -> bool:
    return path.endswith(".parquet") and not any(part.startswith((".", "_")) and "=" not in part for part in path.split("/"))


def observed(obs: Observation) -> dict:
    """The metrics an observation collected; empty when its plan produced no rows to observe."""
    try:
        return obs.get or {}
    except Exception:  # an empty plan reports no metrics row
        return {}


class ParquetTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_columns: Sequence[str] = (),
        on_step: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.partition_columns = list(partition_columns)
        self.data_path = os.path.join(root, "data")
        self.history_path = os.path.join(root, "history")
        self.stage_root = os.path.join(root, "stage")
        self.replaced_root = os.path.join(root, "replaced")
        self.on_step = on_step or (lambda step: None)
        self._cached_last = None
        self._cached = False
        self._tags = None

    # ------------------------------------------------------------ state

    def history(self) -> DataFrame:
        if not storage.exists(self.spark, self.history_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)

    def _last(self):
        """The newest history row; cached, since a table has one writer."""
        if not self._cached:
            if not storage.exists(self.spark, self.history_path):
                self._cached_last = None
            else:
                rows = self.history().orderBy(F.col("version").desc()).limit(1).collect()
                self._cached_last = rows[0] if rows else None
            self._cached = True
        return self._cached_last

    def refresh(self) -> None:
        """Forget the cached newest history row (after another writer committed)."""
        self._cached = False
        self._tags = None

    def exists(self) -> bool:
        return self._last() is not None

    def schema(self) -> T.StructType:
        last = self._last()
        if last is None:
            raise FileNotFoundError(f"no table at {self.root}")
        return T.StructType.fromJson(json.loads(last.schema_json))

    def version(self) -> int | None:
        last = self._last()
        return None if last is None else last.version

    def read(self) -> DataFrame:
        """The current rows, with the recorded schema; nothing is inferred from paths."""
        return self._stored(self.schema()).drop(ORDER)

    def origins(self) -> DataFrame:
        """The rows of an upserted table with the (offset, timestamp, partition) of the message each came from, as ``origin``."""
        return self._stored(self.schema()).withColumnRenamed(ORDER, "origin")

    def _stored(self, schema: T.StructType) -> DataFrame:
        """The rows with the hidden order column."""
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField(ORDER, ORDER_TYPE, True)])).parquet(self.data_path)

    def tags(self) -> set[str]:
        """Batch tags already written; a write of several batches records them comma-separated."""
        if self._tags is None:
            if not storage.exists(self.spark, self.history_path):
                self._tags = set()
            else:
                rows = self.history().filter(F.col("batch_tag").isNotNull()).select("batch_tag").collect()
                self._tags = {t for r in rows for t in r.batch_tag.split(",")}
        return set(self._tags)

    # ------------------------------------------------------------ commits

    def _commit(
        self,
        version: int,
        operation: str,
        metrics: dict,
        schema: T.StructType,
        batch_tag: str | None = None,
        partitions: list | None = None,
        files: list[str] | None = None,
    ) -> None:
        row = {
            "version": int(version),
            "timestamp": dt.datetime.now(dt.timezone.utc),
            "operation": operation,
            "metrics": [(str(k), str(v)) for k, v in metrics.items()],
            "schema_json": schema.json(),
            "partition_columns": list(self.partition_columns),
            "batch_tag": batch_tag,
            "partitions": [json.dumps(p) for p in partitions] if partitions is not None else None,
            "files": files,
        }
        # One small file per version, written from the driver like a log entry.
        record = pa.Table.from_pylist([row], schema=HISTORY_ARROW_SCHEMA)
        file = pa.BufferOutputStream()
        pq.write_table(record, file)
        storage.makedirs(self.spark, self.history_path)
        name = f"part-{int(version):020d}-{uuid.uuid4().hex}.parquet"
        storage.write_bytes(self.spark, os.path.join(self.history_path, name), file.getvalue().to_pybytes())
        self._cached_last = SimpleNamespace(**{**row, "metrics": dict(row["metrics"])})
        self._cached = True
        if batch_tag is not None and self._tags is not None:
            self._tags |= set(batch_tag.split(","))

    def _next_version(self) -> int:
        v = self.version()
        return 0 if v is None else v + 1

    # ------------------------------------------------------------ helpers

    def _prepare_batch(self, df: DataFrame) -> DataFrame:
        out = drop_metadata(df)
        for c in self.partition_columns:
            if c not in out.columns:
                raise ValueError(f"batch lacks partition column {c!r}")
            if isinstance(out.schema[c].dataType, T.StringType):
                out = out.withColumn(c, F.when(F.col(c) != F.lit(""), F.col(c)))
        return out

    def _partition_filter(self, values: list[tuple]) -> F.Column | None:
        if not self.partition_columns:
            return None
        if len(self.partition_columns) == 1:
            c = F.col(self.partition_columns[0])
            present = [v[0] for v in values if v[0] is not None]
            cond = c.isin(present) if present else F.lit(False)
            if any(v[0] is None for v in values):
                cond = cond | c.isNull()
            return cond
        cond = F.lit(False)
        for v in values:
            part = F.lit(True)
            for name, value in zip(self.partition_columns, v):
                part = part & (F.col(name).isNull() if value is None else (F.col(name) == F.lit(value)))
            cond = cond | part
        return cond

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rows grouped by partition value before a write, so a partition gets few files.

        A rebalance lets adaptive execution split a large partition value over
        several tasks and pack small ones together.
        """
        if not self.partition_columns:
            return df
        return df.hint("rebalance", *self.partition_columns)

    def _write(
        self,
        rows: DataFrame,
        meta: dict,
        replaces: Callable[[set[str]], list[str]] | None = None,
        finalize: Callable[[dict], None] | None = None,
    ) -> None:
        """Write a version's files, publish them and record the version.

        ``meta`` describes the version. ``replaces`` gives the data files that
        the new ones take the place of, from the partition folders written.
        ``finalize`` completes ``meta`` once the rows are written.
        """
        version = self._next_version()
        stage = os.path.join(self.stage_root, f"v{version}-{uuid.uuid4().hex[:12]}")
        _OWN_STAGES.add(stage)
        writer = rows.write
        if self.partition_columns:
            writer = writer.partitionBy(*self.partition_columns)
        writer.parquet(stage)
        self.on_step("written")
        if finalize is not None:
            finalize(meta)
        new = [file.path for file in storage.list_files(self.spark, stage) if _is_data(file.path)]
        _OWN_FILES.update(os.path.basename(name) for name in new)
        folders = {name.rpartition("/")[0] for name in new}
        meta = {**meta, "version": version, "files": new, "replaced": replaces(folders) if replaces else []}
        storage.write_text(self.spark, f"{stage}.json", json.dumps(meta))
        self.on_step("staged")
        self._publish(stage, meta)
        storage.remove_tree(self.spark, stage)
        storage.remove_tree(self.spark, f"{stage}.json")
        self.on_step("committed")

    def _publish(self, stage: str, meta: dict) -> None:
        """Move a complete write's files into the table and those it replaces out of it; may be repeated."""
        storage.makedirs(self.spark, self.data_path)
        storage.move_files(self.spark, meta["files"], stage, self.data_path)
        if meta["replaced"]:
            old = os.path.join(self.replaced_root, f"v{meta['version']}")
            storage.move_files(self.spark, meta["replaced"], self.data_path, old)
        self.on_step("published")
        schema = T.StructType.fromJson(json.loads(meta["schema_json"]))
        self._commit(meta["version"], meta["operation"], meta["metrics"], schema, meta.get("batch_tag"), meta.get("partitions"), meta["files"])

    def _files_in(self, folders: set[str]) -> list[str]:
        """The data files in the given partition folders."""
        found = []
        for folder in sorted(folders):
            names = storage.list_names(self.spark, os.path.join(self.data_path, folder))
            found += [f"{folder}/{name}" if folder else name for name in names if _is_data(name)]
        return found

    def recover(self) -> int:
        """Finish the publish of complete writes that have no history row; returns their number.

        What a crashed write left incomplete stays in the stage for vacuum.
        """
        done = 0
        for name in storage.list_names(self.spark, self.stage_root):
            if not name.endswith(".json"):
                continue
            version = int(name[1:].partition("-")[0])
            if self.version() is not None and version <= self.version():
                continue
            self._publish(os.path.join(self.stage_root, name.removesuffix(".json")), json.loads(storage.read_text(self.spark, os.path.join(self.stage_root, name))))
            done += 1
        return done

    # ------------------------------------------------------------ writes

    def create(self, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` (partition columns last)."""
        storage.makedirs(self.spark, self.data_path)
        schema = evolution.order_with_partitions(schema, self.partition_columns)
        self._commit(self._next_version(), "CREATE", {}, schema)

    def append(self, df: DataFrame, batch_tag: str | None = None, evolve: bool = True) -> dict:
        """Append rows by name; never changes existing rows.

        New columns join the schema (``evolve``), missing ones read NULL, and
        narrower types are widened; any other type change is rejected before
        anything is written. ``batch_tag`` names the stream batches in ``df``,
        by commas. Batches that were written before are replaced by these rows,
        so a replay adds nothing; once their files have been compacted with
        others they are kept as they are, and the replay is skipped.
        """
        self.recover()
        batch = self._prepare_batch(df)
        last = self._last()
        earlier = self._versions_of(batch_tag)
        replaced = [] if not earlier else self._files_of(earlier)
        if earlier and replaced is None:
            return {"skipped": True, "numOutputRows": 0}
        table_schema = T.StructType([]) if last is None else T.StructType.fromJson(json.loads(last.schema_json))
        schema = evolution.order_with_partitions(
            evolution.merge_schemas(table_schema, batch.schema, evolve or last is None), self.partition_columns
        )
        obs = Observation()
        rows = evolution.conform(batch, schema).observe(obs, F.count(F.lit(1)).alias("rows"))
        meta = {"operation": "WRITE", "metrics": {}, "schema_json": schema.json(), "batch_tag": batch_tag}

        def count_rows(meta: dict) -> None:
            meta["metrics"] = {"numOutputRows": int(observed(obs).get("rows", 0))}

        self._write(self._laid_out(rows), meta, lambda _: replaced, count_rows)
        return meta["metrics"]

    def _versions_with(self, tags: set[str]) -> list[tuple[int, set[str]]]:
        """Versions that hold a batch of these tags, each with all its tags."""
        if not tags & self.tags():
            return []
        rows = self.history().filter(F.col("batch_tag").isNotNull()).select("version", "batch_tag").collect()
        return [(row.version, set(row.batch_tag.split(","))) for row in rows if tags & set(row.batch_tag.split(","))]

    def tags_beside(self, tags: set[str]) -> set[str]:
        """Those of the tags whose batches were written together with others, and so cannot be replaced alone."""
        return {tag for _, written in self._versions_with(tags) if not written <= tags for tag in written & tags}

    def _versions_of(self, batch_tag: str | None) -> list[int]:
        """Versions that hold batches of this tag; none may hold others beside them."""
        tags = set(batch_tag.split(",")) if batch_tag else set()
        if self.tags_beside(tags):
            raise ValueError(f"batches {batch_tag} were written together with others")
        return [version for version, _ in self._versions_with(tags)]

    def _files_of(self, versions: list[int]) -> list[str] | None:
        """The data files that these versions added; None if compaction has merged them since."""
        rows = self.history().filter(F.col("version") >= min(versions)).select("version", "operation", "files").collect()
        if any(row.operation == "OPTIMIZE" and row.files for row in rows):
            return None
        added = {file for row in rows if row.version in versions for file in row.files or []}
        return sorted(added.intersection(self._files_in({file.rpartition("/")[0] for file in added})))

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        evolve: bool = True,
        batch_tag: str | None = None,
        order_by_offset: bool = False,
    ) -> dict:
        """Merge a batch on keys plus partition columns; matched rows take every batch value.

        The batch first collapses to its latest row per match key (highest
        offset, then timestamp, then partition, when those columns exist). A
        new table is created by a plain partitioned write. With ``evolve`` new
        batch columns join the table and columns the batch lacks keep their
        values on matched rows; without it extra batch columns are dropped.
        Replaying a batch changes no row.

        With ``order_by_offset`` a matched row is replaced only when the batch's
        row is the later change by (offset, timestamp, partition), which makes
        the table independent of how the changes were cut into batches.
        """
        keys = list(keys)
        if not keys:
            raise ValueError("an upsert needs at least one primary key")
        self.recover()
        match = keys + [c for c in self.partition_columns if c not in keys]
        collapsed = dedup.latest_per_key(self._prepare_batch_keep_order(df), match)
        has_order = "_kafka_offset" in collapsed.columns
        if has_order:
            order_fields = [
                F.col("_kafka_offset").cast("bigint").alias("offset"),
                (F.col("_kafka_timestamp") if "_kafka_timestamp" in collapsed.columns else F.lit(None)).cast("timestamp").alias("timestamp"),
                (F.col("_kafka_partition") if "_kafka_partition" in collapsed.columns else F.lit(None)).cast("int").alias("partition"),
            ]
            collapsed = collapsed.withColumn(ORDER, F.struct(*order_fields))
        batch = self._prepare_batch(collapsed)
        batch_data = batch.drop(ORDER) if has_order else batch
        last = self._last()
        if last is None:
            schema = evolution.order_with_partitions(
                evolution.merge_schemas(T.StructType([]), batch_data.schema), self.partition_columns
            )
            obs = Observation()
            values = [F.collect_set(F.to_json(F.array(*(F.col(c).cast("string") for c in self.partition_columns)))).alias("parts")] if self.partition_columns else []
            first = evolution.conform(batch, schema, keep_extra=[ORDER]).observe(obs, F.count(F.lit(1)).alias("rows"), *values)
            meta = {"operation": "WRITE", "metrics": {}, "schema_json": schema.json(), "batch_tag": batch_tag}

            def count_rows(meta: dict) -> None:
                seen = observed(obs)
                rows = int(seen.get("rows", 0))
                meta["metrics"] = {"numOutputRows": rows, "numTargetRowsInserted": rows, "numTargetRowsUpdated": 0, "numSourceRows": rows}
                meta["partitions"] = [json.loads(part) for part in seen.get("parts") or []] if self.partition_columns else None

            self._write(self._laid_out(first), meta, finalize=count_rows)
            return meta["metrics"]
        table_schema = T.StructType.fromJson(json.loads(last.schema_json))
        schema = evolution.order_with_partitions(
            evolution.merge_schemas(table_schema, batch_data.schema, evolve), self.partition_columns
        )
        src_cols = [f.name for f in schema.fields if f.name in batch_data.columns]
        src = evolution.conform(batch, T.StructType([schema[c] for c in src_cols]), keep_extra=[ORDER])
        if not has_order:
            src = src.withColumn(ORDER, F.lit(None).cast(ORDER_TYPE))
        src = src.cache()
        try:
            per_partition = src.groupBy(*self.partition_columns).count().collect()
            n_src = sum(r["count"] for r in per_partition)
            if n_src == 0:
                return {"numSourceRows": 0, "numTargetRowsInserted": 0, "numTargetRowsUpdated": 0, "skipped": True}
            parts = [tuple(r[c] for c in self.partition_columns) for r in per_partition]
            target = evolution.conform(self._stored(table_schema), schema, keep_extra=[ORDER])
            cond = self._partition_filter(parts)
            if cond is not None:
                target = target.filter(cond)
            src_keys = src.select(*match)
            if n_src <= BROADCAST_MAX_ROWS:
                src_keys = F.broadcast(src_keys)
            seen_target = Observation()
            target = target.observe(seen_target, F.count(F.lit(1)).alias("rows"))
            ordered = order_by_offset and has_order
            if set(src_cols) == set(schema.fieldNames()) and not ordered:
                kept = target.join(src_keys, null_safe_on(target, src_keys, match), "left_anti")
                merged = kept.unionByName(src.select(*schema.fieldNames(), ORDER))
            elif set(src_cols) == set(schema.fieldNames()):
                both = target.select(*schema.fieldNames(), ORDER, F.lit(0).alias("_src")).unionByName(
                    src.select(*schema.fieldNames(), ORDER, F.lit(1).alias("_src"))
                )
                rank = F.struct(F.col(ORDER).isNotNull(), F.col(ORDER), F.col("_src"))
                merged = dedup.latest_per_key(both.withColumn("_rank", rank), match, order=["_rank"]).select(
                    *schema.fieldNames(), ORDER
                )
            else:
                merged = self._merge_partial(target, src, schema, match, ordered)
            seen_merged = Observation()
            merged = merged.observe(seen_merged, F.count(F.lit(1)).alias("rows"))
            meta = {
                "operation": "MERGE",
                "schema_json": schema.json(),
                "batch_tag": batch_tag,
                "partitions": [list(p) for p in parts],
            }

            def count_matches(meta: dict) -> None:
                # every merged key is a target row, a batch row, or both (a match)
                n_target = int(observed(seen_target).get("rows", 0))
                n_merged = int(observed(seen_merged).get("rows", 0))
                matched = n_target + n_src - n_merged
                meta["metrics"] = {
                    "numSourceRows": n_src,
                    "numTargetRowsUpdated": matched,
                    "numTargetRowsInserted": n_src - matched,
                    "numOutputRows": n_merged,
                }

            self._write(self._laid_out(merged), meta, self._files_in, count_matches)
            return meta["metrics"]
        finally:
            src.unpersist()

    def delete(self, gone: DataFrame, keys: Sequence[str]) -> dict:
        """Remove the rows whose keys are in ``gone`` (NULL matching NULL), as one version.

        Only partitions that hold such rows are rewritten. Without any, nothing is written.
        """
        self.recover()
        schema = self.schema()
        gone = gone.select(*(F.col(key).alias(f"_gone_{i}") for i, key in enumerate(keys))).distinct()
        same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"_gone_{i}")) for i, key in enumerate(keys)))
        stored = self._stored(schema)
        hit = stored.select(*schema.names, F.col("_metadata.file_path").alias("_path")).join(gone, same, "left_semi")
        below = F.regexp_extract("_path", "/data/(?:(.*)/)?[^/]*$", 1)
        folder = F.url_decode(F.regexp_replace(below, r"\+", "%2B"))  # names of files come as URLs
        touched = hit.groupBy(*self.partition_columns, folder.alias("_folder")).count().collect()
        if not touched:
            return {"numDeletedRows": 0}
        condition = self._partition_filter([tuple(row[c] for c in self.partition_columns) for row in touched])
        target = stored if condition is None else stored.filter(condition)
        kept = target.join(gone, same, "left_anti")
        metrics = {"numDeletedRows": sum(row["count"] for row in touched)}
        folders = {row["_folder"] for row in touched}  # a partition may be left without rows, and so without new files
        self._write(self._laid_out(kept), {"operation": "DELETE", "metrics": metrics, "schema_json": schema.json()}, lambda _: self._files_in(folders))
        return metrics

    def _prepare_batch_keep_order(self, df: DataFrame) -> DataFrame:
        out = df
        for c in self.partition_columns:
            if c in out.columns and isinstance(out.schema[c].dataType, T.StringType):
                out = out.withColumn(c, F.when(F.col(c) != F.lit(""), F.col(c)))
        return out

    @staticmethod
    def _merge_partial(
        target: DataFrame, src: DataFrame, schema: T.StructType, match: list[str], ordered: bool = False
    ) -> DataFrame:
        """Outer merge for a batch lacking some table columns: those keep the table's value."""
        names = [*schema.fieldNames(), ORDER]
        t = target.select(*[F.col(c).alias(f"t_{c}") for c in names], F.lit(True).alias("_in_t"))
        s = src.select(*[F.col(c).alias(f"s_{c}") for c in src.columns], F.lit(True).alias("_in_s"))
        cond = None
        for c in match:
            part = F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
            cond = part if cond is None else cond & part
        joined = t.join(s, cond, "full")
        in_s = F.col("_in_s").isNotNull()
        if ordered:
            t_rank = F.struct(F.col(f"t_{ORDER}").isNotNull(), F.col(f"t_{ORDER}"))
            s_rank = F.struct(F.col(f"s_{ORDER}").isNotNull(), F.col(f"s_{ORDER}"))
            in_s = in_s & (F.col("_in_t").isNull() | (s_rank >= t_rank))
        cols = []
        for c in names:
            if c in src.columns:
                cols.append(F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
            else:
                cols.append(F.col(f"t_{c}").alias(c))
        return joined.select(*cols)

    # ------------------------------------------------------------ maintenance

    def data_files(self) -> DataFrame:
        """Data files of the table: path, size and partition values, listed without reading them."""
        if not storage.exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], "path string, length bigint")
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.data_path)
            .select("path", "length")
        )
        for c in self.partition_columns:
            raw = F.regexp_extract(F.col("path"), f"/{c}=([^/]*)/", 1)
            files = files.withColumn(
                c, F.when(raw == F.lit("__HIVE_DEFAULT_PARTITION__"), F.lit(None)).otherwise(F.url_decode(F.regexp_replace(raw, r"\+", "%2B")))
            )
        return files

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> dict:
        """Rewrite partitions with more files than their size needs into few large files.

        Rows are unchanged; untouched partitions keep their files. Skipped
        when there is no table.
        """
        if not self.exists():
            return {"skipped": True}
        self.recover()
        files = self.data_files()
        stats = files.groupBy(*self.partition_columns).agg(
            F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
        )
        need = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(float(target_file_bytes)))).cast("int")
        fragmented = stats.withColumn("target_files", need).filter(F.col("files") > F.col("target_files"))
        rows = fragmented.collect()
        if not rows:
            return {"numRemovedFiles": 0, "numAddedFiles": 0}
        schema = self.schema()
        parts = [tuple(r[c] for c in self.partition_columns) for r in rows]
        target = self._stored(schema)
        cond = self._partition_filter(parts)
        if cond is not None:
            target = target.filter(cond)
        if self.partition_columns:
            plan = self.spark.createDataFrame(
                [tuple(r[c] for c in self.partition_columns) + (int(r["target_files"]),) for r in rows],
                T.StructType([schema[c] for c in self.partition_columns] + [T.StructField("_files", T.IntegerType())]),
            )
            target = target.join(F.broadcast(plan), null_safe_on(target, plan, self.partition_columns), "left").drop(
                *[plan[c] for c in self.partition_columns]
            )
            salt = F.pmod(F.xxhash64(*[F.col(c) for c in schema.fieldNames() if not isinstance(schema[c].dataType, T.MapType)]), F.col("_files"))
            target = target.withColumn("_salt", salt).repartition(*[F.col(c) for c in self.partition_columns], F.col("_salt"))
        else:
            # a task reads stored files, which are far smaller than their rows in a shuffle
            target = target.coalesce(int(rows[0]["target_files"]))
        laid_out = target.select(*schema.fieldNames(), ORDER)
        removed = sum(int(r["files"]) for r in rows)
        added = sum(int(r["target_files"]) for r in rows)
        metrics = {"numRemovedFiles": removed, "numAddedFiles": added}
        meta = {
            "operation": "OPTIMIZE",
            "metrics": metrics,
            "schema_json": schema.json(),
            "partitions": [list(p) for p in parts],
        }
        self._write(laid_out, meta, self._files_in)
        return metrics

    def unused_files(self) -> DataFrame:
        """Files that no row of the table is in: of replaced versions and of writes that never completed.

        Neither live data nor the history is among them.
        """
        found = []
        for root in (self.stage_root, self.replaced_root):
            found += [
                (os.path.join(root, file.path), file.length, dt.datetime.fromtimestamp(file.modified_ms / 1000, dt.timezone.utc))
                for file in storage.list_files(self.spark, root)
                if file.path.endswith(".parquet")
            ]
        return self.spark.createDataFrame(found, "path string, length bigint, modificationTime timestamp")

    def vacuum(self, retention_hours: float, dry_run: bool = False, now: dt.datetime | None = None) -> DataFrame:
        """Delete unused files older than the retention; returns them with whether each was ``deleted``.

        Only what this process wrote is deleted. Files that earlier runs left are
        listed, for whoever owns the storage to delete.
        """
        now = now or dt.datetime.now(dt.timezone.utc)
        past = self.unused_files().filter(F.col("modificationTime") < F.lit(now - dt.timedelta(hours=float(retention_hours)))).collect()
        is_own = lambda path: os.path.basename(path) in _OWN_FILES or any(path.startswith(f"{stage}/") for stage in _OWN_STAGES)
        own = {row.path for row in past if not dry_run and is_own(row.path)}
        for path in own:
            storage.remove_tree(self.spark, path)
        if not dry_run:
            self._commit(self._next_version(), "VACUUM END", {"numDeletedFiles": len(own)}, self.schema())
        return self.spark.createDataFrame(
            [(*row, row.path in own) for row in past], "path string, length bigint, modificationTime timestamp, deleted boolean"
        )
