"""Jobs over flat change frames of the shipments topic: transforms, writes and replays.

The frames are replayed as the daily micro-batches a stream would have
delivered (one per UTC day of ``_kafka_timestamp``, in order), through the
table operations of ``sinks.table``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.jsontext import infer_shape
from changeflow.jobs import common
from changeflow.operators import dedup
from changeflow.operators import transforms as tf
from changeflow.session import work_dir
from changeflow.sinks.table import ParquetTable
from changeflow.sources import frames as fr
from changeflow.spec import Pipeline, declared, with_overrides
from changeflow.streaming import ingest

# Options of the partition-column transform used by the shipment jobs.
DT_OPTIONS = {"source-timestamp-column": "updated_at", "partition-column-name": "dt", "partition-format": "yyyy-MM-dd"}
DT_HOUR_OPTIONS = {
    "source-timestamp-column": "updated_at",
    "partition-column-name": "dt_hour",
    "partition-format": "yyyy-MM-dd-HH",
}

# Declared shape of the shipment metadata JSON.
METADATA_DDL = "scan string, attempt int, geo struct<lat double, lon double>, remark string"

PAYLOAD = ["shipment_id", "order_id", "status", "carrier", "metadata", "label", "weight_kg", "updated_at"]
TABLE_COLUMNS = PAYLOAD + ["dt"]

# A hook that reshapes a batch before it is written: (batch day, batch) -> batch.
Shape = Callable[[dt.date, DataFrame], DataFrame]


def frames(spark: SparkSession, folder: str) -> DataFrame:
    return common.shipments(spark, folder)


def with_dt(df: DataFrame) -> DataFrame:
    return tf.add_partition_column(df, DT_OPTIONS)


def add_partition_column(spark: SparkSession, folder: str) -> DataFrame:
    """Day and hour partition values formatted from ``updated_at`` text."""
    out = tf.add_partition_column(with_dt(fr.distinct_frames(frames(spark, folder))), DT_HOUR_OPTIONS)
    return out.select("_kafka_partition", "_kafka_offset", "updated_at", "dt", "dt_hour")


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest change per shipment_id (NULL ids as one group), with all its columns."""
    return dedup.latest_per_key(frames(spark, folder), ["shipment_id"])


def drop_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame, repeats included, without the three stream metadata columns."""
    return tf.drop_metadata(tf.drop_metadata(frames(spark, folder)))


def transform_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The partition column, then carrier normalization, sharing one option map."""
    chain = [tf.add_partition_column, tf.normalize_carrier]
    out = tf.apply_chain(fr.distinct_frames(frames(spark, folder)), chain, DT_OPTIONS)
    return out.select("_kafka_partition", "_kafka_offset", "dt", "carrier")


def json_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata parsed into one struct column of the declared shape, with a malformed flag."""
    out = fr.distinct_frames(frames(spark, folder)).withColumn(
        "metadata", ingest.parse_json_struct(F.col("metadata"), METADATA_DDL)
    )
    return out.select("_kafka_partition", "_kafka_offset", "metadata", F.col("metadata").isNull().alias("malformed"))


# ---------------------------------------------------------------- daily replays


def replay_daily(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    mode: str,
    keys: list[str],
    evolve: bool = True,
    shape: Shape | None = None,
    batch_day_column: str | None = None,
    partition_columns: tuple[str, ...] = ("dt",),
) -> ParquetTable:
    """Write ``source`` batch by batch, one UTC day of ``_kafka_timestamp`` per batch.

    ``append`` keeps the latest row per key within each batch (all rows with
    no keys); ``upsert`` merges each batch on keys plus partition columns.
    """
    table = ParquetTable(spark, os.path.join(root, "table"), list(partition_columns))
    for day, batch in fr.daily_batches(source, os.path.join(root, "landed")):
        batch = with_dt(batch)
        if shape is not None:
            batch = shape(day, batch)
        if batch_day_column:
            batch = batch.withColumn(batch_day_column, F.lit(day))
        if mode == "append":
            table.append(dedup.latest_per_key(batch, keys), batch_tag=day.isoformat(), evolve=evolve)
        else:
            table.upsert(batch, keys, evolve=evolve, batch_tag=day.isoformat())
    return table


def append_write(spark: SparkSession, folder: str) -> DataFrame:
    """Daily batches deduplicated per shipment_id and appended by dt; keys recur across batches."""
    root = work_dir(spark, "append_write")
    table = replay_daily(spark, frames(spark, folder), root, "append", ["shipment_id"], batch_day_column="batch_day")
    return table.read().select("batch_day", *TABLE_COLUMNS)


def upsert_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The first daily batch creates the table with a plain partitioned write."""
    root = work_dir(spark, "upsert_initial_load")
    source = frames(spark, folder)
    days = fr.land_by_day(source, os.path.join(root, "landed"))
    first = spark.read.schema(source.schema).parquet(os.path.join(root, "landed", f"{fr.BATCH_DAY}={days[0].isoformat()}"))
    table = ParquetTable(spark, os.path.join(root, "table"), ["dt"])
    table.upsert(with_dt(first), ["shipment_id"])
    return table.read().select(*TABLE_COLUMNS)


def merge_history(table: ParquetTable) -> DataFrame:
    """Per replayed batch (its day): collapsed rows in, rows updated and inserted, rows after."""
    h = table.history().filter(F.col("batch_tag").isNotNull())
    m = F.col("metrics")
    per = h.select(
        F.to_date("batch_tag").alias("batch_day"),
        m["numSourceRows"].cast("bigint").alias("rows_in"),
        m["numTargetRowsUpdated"].cast("bigint").alias("rows_updated"),
        m["numTargetRowsInserted"].cast("bigint").alias("rows_inserted"),
        "partitions",
    )
    running = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("table_rows", F.sum("rows_inserted").over(running).cast("bigint"))


def daily_upserts(spark: SparkSession, folder: str, name: str) -> ParquetTable:
    root = work_dir(spark, name)
    return replay_daily(spark, frames(spark, folder), root, "upsert", ["shipment_id"])


def upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily merges on (shipment_id, dt): per batch, rows in, updated, inserted and table size."""
    table = daily_upserts(spark, folder, "upsert_merge")
    return merge_history(table).select("batch_day", "rows_in", "rows_updated", "rows_inserted", "table_rows")


def upsert_partition_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Daily merges that rewrite only the dt partitions present in each batch."""
    table = daily_upserts(spark, folder, "upsert_partition_pruned")
    values = F.transform(F.col("partitions"), lambda p: F.get(F.from_json(p, "array<string>"), 0))
    ordered = F.transform(
        F.sort_array(F.transform(values, lambda v: F.struct(v.isNull().alias("n"), v.alias("v")))), lambda x: x["v"]
    )
    return merge_history(table).select(
        "batch_day",
        F.size("partitions").cast("bigint").alias("partitions_touched"),
        ordered.alias("partition_values"),
    )


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the frames on (shipment_id, dt), then read the table back as stored."""
    root = work_dir(spark, "table_scan")
    table = ParquetTable(spark, os.path.join(root, "table"), ["dt"])
    table.upsert(with_dt(frames(spark, folder)), ["shipment_id"])
    reread = ParquetTable(spark, table.root, ["dt"])
    return reread.read().select(*TABLE_COLUMNS)


def compact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append daily batches (many small files), compact once, report rows and files per dt."""
    root = work_dir(spark, "compact_files")
    table = replay_daily(spark, frames(spark, folder), root, "append", [])
    table.compact()
    files = table.data_files().groupBy("dt").agg(F.count(F.lit(1)).alias("files_after"))
    rows = table.read().groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(files, rows["dt"].eqNullSafe(files["dt"]), "left").select(
        rows["dt"], "rows", F.coalesce("files_after", F.lit(0)).cast("bigint").alias("files_after")
    )


def shipments_pipeline(spark: SparkSession, folder: str, root: str) -> Pipeline:
    """The declared 'shipments' pipeline with its table and checkpoint under ``root``."""
    base = declared(common.pipeline_configs(spark, folder), "shipments")
    return with_overrides(
        base,
        target_path=os.path.join(root, "table"),
        checkpoint_path=os.path.join(root, "checkpoint"),
        json_schemas={"metadata": METADATA_DDL},
    )


def shipments_upsert_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The 'shipments' pipeline over landed frames: dt, metadata struct, keyed upsert, maintenance."""
    root = work_dir(spark, "shipments_upsert_ingest")
    pipeline = shipments_pipeline(spark, folder, root)
    source = ingest.FrameSource(common.path(folder, "shipment_changes"), common.SHIPMENT_SCHEMA)
    ingest.run_stream(spark, pipeline, source)
    return ingest.table_for(spark, pipeline).read().select(*TABLE_COLUMNS)


def leaves(column: F.Column, kind: T.DataType, path: str = "") -> Iterator[F.Column]:
    """Per leaf field of a struct column: its path, its type and the number of rows that have a value."""
    for field in kind.fields:
        value, name = column[field.name], path + field.name
        if isinstance(field.dataType, T.StructType):
            yield from leaves(value, field.dataType, f"{name}.")
        else:
            yield F.struct(F.lit(name).alias("field"), F.lit(field.dataType.simpleString()).alias("type"), F.count(value).alias("filled"))


def shipments_struct_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Frames appended with metadata as a struct of inferred shape; how often each of its fields is filled."""
    root = work_dir(spark, "shipments_struct_infer")
    shape = infer_shape(frames(spark, folder), "metadata")
    pipeline = with_overrides(
        shipments_pipeline(spark, folder, root), mode="append", primary_keys=(), json_schemas={"metadata": shape}
    )
    ingest.run_stream(spark, pipeline, ingest.FrameSource(common.path(folder, "shipment_changes"), common.SHIPMENT_SCHEMA))
    return filled_fields(ingest.table_for(spark, pipeline).read(), "metadata")


def filled_fields(table: DataFrame, column: str) -> DataFrame:
    """Per leaf field of a struct column the rows that have a value there."""
    fields = F.array(*leaves(F.col(column), table.schema[column].dataType))
    return table.agg(fields.alias("fields")).selectExpr("inline(fields)")


def shipments_struct_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs that bring different JSON members into one struct column, whose shape the first one inferred."""
    root = work_dir(spark, "shipments_struct_reuse")
    landing = os.path.join(root, "frames")
    pipeline = with_overrides(shipments_pipeline(spark, folder, root), mode="append", primary_keys=(), json_schemas={}, optimize_after_write=False)
    found = []
    for with_places in (False, True):
        landed = common.shipments(spark, folder).filter(F.coalesce(F.col("metadata").contains("geo"), F.lit(False)) == with_places)
        landed.write.mode("append").parquet(landing)
        ingest.run_stream(spark, pipeline, ingest.FrameSource(landing, common.SHIPMENT_SCHEMA))
        # counted now, as the table goes on growing
        counts = filled_fields(ingest.table_for(spark, pipeline).read(), "metadata").collect()
        found.append({row.field: row.filled for row in counts})
    first, both = found
    return spark.createDataFrame([(field, n, both[field] - n) for field, n in first.items()], "field string, run1_rows bigint, run2_rows bigint")


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """How far each order's shipments are; orders without shipments and shipments of unknown orders included."""
    states = dedup.latest_per_key(common.shipments(spark, folder).filter("shipment_id is not null"), ["shipment_id"])
    shipped = states.filter("order_id is not null").groupBy("order_id").agg(
        F.count("*").alias("shipments"), F.count_if(F.col("status") == "delivered").alias("delivered"), F.max("_kafka_timestamp").alias("last_change_at")
    )
    change = F.struct("offset", "timestamp", "partition")
    orders = common.decoded(spark, folder, common.ORDERS_TOPIC).groupBy("order_id").agg(F.max_by("status", change).alias("order_status"))
    none = F.lit(0).cast("bigint")
    return orders.join(shipped, "order_id", "full").select(
        "order_id", "order_status", F.coalesce("shipments", none).alias("shipments"), F.coalesce("delivered", none).alias("delivered"), "last_change_at"
    )


# Reference SQL (DuckDB) for the shipment jobs, over the shipment_changes table.

# dt from event-time text: 'yyyy-MM-dd HH:mm:ss' with an optional fraction, else NULL.
DT_SQL = (
    "CASE WHEN regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?') "
    "THEN strftime(try_strptime(substr(updated_at, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') END"
)
DT_HOUR_SQL = DT_SQL.replace("'%Y-%m-%d')", "'%Y-%m-%d-%H')")

ADD_PARTITION_COLUMN_SQL = f"""
SELECT DISTINCT _kafka_partition, _kafka_offset, updated_at, {DT_SQL} AS dt, {DT_HOUR_SQL} AS dt_hour
FROM shipment_changes
"""

DEDUP_LATEST_SQL = """
SELECT DISTINCT * FROM shipment_changes
QUALIFY row_number() OVER (PARTITION BY shipment_id
                           ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
"""

DROP_METADATA_SQL = """
SELECT shipment_id, order_id, status, carrier, metadata, label, weight_kg, updated_at FROM shipment_changes
"""

TRANSFORM_CHAIN_SQL = f"""
SELECT DISTINCT _kafka_partition, _kafka_offset, {DT_SQL} AS dt,
       CASE WHEN lower(trim(carrier)) <> '' THEN lower(trim(carrier)) END AS carrier
FROM shipment_changes
"""

TABLE_SCAN_SQL = f"""
SELECT shipment_id, order_id, status, carrier, metadata, label, weight_kg, updated_at, dt
FROM (SELECT DISTINCT *, {DT_SQL} AS dt FROM shipment_changes)
QUALIFY row_number() OVER (PARTITION BY shipment_id, dt
                           ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
"""

APPEND_WRITE_SQL = f"""
SELECT batch_day, shipment_id, order_id, status, carrier, metadata, label, weight_kg, updated_at, dt
FROM (SELECT DISTINCT *, CAST(timezone('UTC', _kafka_timestamp) AS DATE) AS batch_day, {DT_SQL} AS dt
      FROM shipment_changes)
QUALIFY row_number() OVER (PARTITION BY batch_day, shipment_id
                           ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
"""

UPSERT_INITIAL_LOAD_SQL = f"""
SELECT shipment_id, order_id, status, carrier, metadata, label, weight_kg, updated_at, dt
FROM (SELECT DISTINCT *, {DT_SQL} AS dt FROM shipment_changes
      WHERE CAST(timezone('UTC', _kafka_timestamp) AS DATE)
            = (SELECT min(CAST(timezone('UTC', _kafka_timestamp) AS DATE)) FROM shipment_changes))
QUALIFY row_number() OVER (PARTITION BY shipment_id, dt
                           ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
"""

UPSERT_MERGE_SQL = f"""
WITH k AS (
  SELECT DISTINCT CAST(timezone('UTC', _kafka_timestamp) AS DATE) AS batch_day, shipment_id, {DT_SQL} AS dt
  FROM shipment_changes
),
f AS (SELECT shipment_id, dt, min(batch_day) AS first_day FROM k GROUP BY shipment_id, dt),
per AS (
  SELECT k.batch_day, count(*) AS rows_in,
         count(*) FILTER (WHERE f.first_day < k.batch_day) AS rows_updated,
         count(*) FILTER (WHERE f.first_day = k.batch_day) AS rows_inserted
  FROM k JOIN f ON k.shipment_id IS NOT DISTINCT FROM f.shipment_id AND k.dt IS NOT DISTINCT FROM f.dt
  GROUP BY k.batch_day
)
SELECT batch_day, rows_in, rows_updated, rows_inserted,
       CAST(sum(rows_inserted) OVER (ORDER BY batch_day) AS BIGINT) AS table_rows
FROM per
"""

UPSERT_PARTITION_PRUNED_SQL = f"""
WITH k AS (
  SELECT DISTINCT CAST(timezone('UTC', _kafka_timestamp) AS DATE) AS batch_day, {DT_SQL} AS dt FROM shipment_changes
)
SELECT batch_day, count(*) AS partitions_touched, list(dt ORDER BY dt ASC NULLS LAST) AS partition_values
FROM k GROUP BY batch_day
"""

COMPACT_FILES_SQL = f"""
SELECT {DT_SQL} AS dt, count(*) AS rows, CAST(1 AS BIGINT) AS files_after FROM shipment_changes GROUP BY 1
"""
