"""Jobs over stored stream checkpoints: batch plans, resume points, lag and batch metrics.

A checkpoint row says that micro-batch ``batch_id`` of a pipeline reads
offsets ``[start_offset, end_offset)`` of one topic partition, and whether
the batch was committed. Messages are matched to batches with the range join
of ``plans.ranges``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.jobs import common
from changeflow.operators import decode as dec
from changeflow.plans import ranges
from changeflow.session import work_dir
from changeflow.sources import topic as tp

# Offset bound per micro-batch of the declared orders pipeline.
ORDERS_MAX_OFFSETS = 50_000


def bounded_batches(spark: SparkSession, folder: str, max_offsets: int = ORDERS_MAX_OFFSETS) -> DataFrame:
    """The orders backlog from its earliest offsets cut into batches of at most ``max_offsets``."""
    orders = tp.for_topic(common.topic(spark, folder), common.ORDERS_TOPIC)
    plan = ranges.bounded_plan(ranges.partition_bounds(orders), max_offsets)
    return plan.select("batch_id", "partition", "start_offset", "end_offset")


def resume_points(plan: DataFrame) -> DataFrame:
    """Per (pipeline, topic, partition): the end of its last committed batch, else its first start."""
    agg = plan.groupBy("pipeline", "topic", "partition").agg(
        F.max_by("end_offset", F.when(F.col("committed"), F.col("batch_id"))).alias("_committed_end"),
        F.min_by("start_offset", "batch_id").alias("_first_start"),
    )
    return agg.select(
        "pipeline", "topic", "partition", F.coalesce("_committed_end", "_first_start").alias("resume_offset")
    )


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a restart reads: from each partition's resume offset, with their planned batch."""
    plan = common.checkpoints(spark, folder)
    resume = resume_points(plan)
    msgs = common.messages(spark, folder).select("topic", "partition", "offset")
    pending = msgs.join(F.broadcast(resume), ["topic", "partition"]).filter(F.col("offset") >= F.col("resume_offset"))
    uncommitted = plan.filter(~F.col("committed")).select(
        "pipeline", "topic", "partition", "start_offset", "end_offset", "batch_id"
    )
    joined = pending.alias("p").join(
        F.broadcast(uncommitted).alias("u"),
        (F.col("p.pipeline") == F.col("u.pipeline"))
        & (F.col("p.topic") == F.col("u.topic"))
        & (F.col("p.partition") == F.col("u.partition"))
        & (F.col("p.offset") >= F.col("u.start_offset"))
        & (F.col("p.offset") < F.col("u.end_offset")),
        "left",
    )
    return joined.select("p.pipeline", "p.topic", "p.partition", "p.offset", "u.batch_id")


def offset_range_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What each stopped pipeline still has to read, as offset ranges in the form of a stream's checkpoint.

    One row per planned batch that isn't committed, and one for what follows
    the plan, over every partition of the pipeline's topics.
    """
    plan = common.checkpoints(spark, folder)
    landed = ranges.partition_bounds(common.topic(spark, folder))
    planned = plan.groupBy("pipeline", "topic", "partition").agg(F.max("end_offset").alias("planned_end"))
    topics = plan.select("pipeline", "topic").distinct()
    known = landed.join(topics, "topic").join(planned, ["pipeline", "topic", "partition"], "full")
    start = F.coalesce("planned_end", "min_offset")
    later = known.select(
        "pipeline", F.lit(None).cast("bigint").alias("batch_id"), "topic", "partition",
        start.alias("start_offset"), F.greatest(start, F.col("max_offset") + 1).alias("end_offset"),
    )
    todo = plan.filter(~F.col("committed")).select(*later.columns).unionByName(later)
    by_topic = todo.groupBy("pipeline", "batch_id", "topic").agg(
        F.array_sort(F.collect_list(F.struct("partition", "start_offset", "end_offset"))).alias("parts")
    )

    def offsets(which: str) -> F.Column:
        of_topic = lambda parts: F.map_from_entries(F.transform(parts, lambda part: F.struct(part["partition"].cast("string"), part[which])))
        return F.to_json(F.map_from_entries(F.transform("topics", lambda t: F.struct(t["topic"], of_topic(t["parts"])))))

    return by_topic.groupBy("pipeline", "batch_id").agg(F.array_sort(F.collect_list(F.struct("topic", "parts"))).alias("topics")).select(
        "pipeline", "batch_id", offsets("start_offset").alias("starting_offsets"), offsets("end_offset").alias("ending_offsets")
    )


def skip_empty_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Messages inside each planned batch; a batch with none writes nothing."""
    plan = common.checkpoints(spark, folder)
    msgs = common.messages(spark, folder).select("topic", "partition", "offset")
    counted = ranges.assign(msgs, plan, ["pipeline", "batch_id"]).groupBy("pipeline", "batch_id").agg(
        F.count(F.lit(1)).alias("messages")
    )
    batches = plan.select("pipeline", "batch_id").distinct()
    out = batches.join(counted, ["pipeline", "batch_id"], "left").select(
        "pipeline", "batch_id", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )
    return out.withColumn("writes", F.col("messages") > 0)


def checkpoint_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per (pipeline, topic, partition): batch ids 0,1,2..., contiguous ranges, commits first, offsets in range."""
    plan = common.checkpoints(spark, folder)
    w = Window.partitionBy("pipeline", "topic", "partition").orderBy("batch_id")
    staged = plan.select(
        "*",
        (F.row_number().over(w) - 1).alias("_pos"),
        F.lag("end_offset").over(w).alias("_prev_end"),
        F.max(F.when(~F.col("committed"), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_after_open"),
    )
    step_ok = (
        (F.col("batch_id") == F.col("_pos"))
        & (F.col("_prev_end").isNull() | (F.col("start_offset") == F.col("_prev_end")))
        & (F.col("start_offset") <= F.col("end_offset"))
    )
    per = staged.groupBy("pipeline", "topic", "partition").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("committed"), 1)).alias("committed_batches"),
        F.bool_and(step_ok).alias("contiguous"),
        F.bool_and(~(F.col("committed") & (F.coalesce(F.col("_after_open"), F.lit(0)) == 1))).alias("ordered"),
        F.max("end_offset").alias("_max_end"),
        F.min_by("start_offset", "batch_id").alias("_first_start"),
    )
    bounds = ranges.partition_bounds(common.messages(spark, folder))
    out = per.join(bounds, ["topic", "partition"], "left")
    in_range = (
        F.col("max_offset").isNotNull()
        & (F.col("_max_end") <= F.col("max_offset") + 1)
        & (F.col("_first_start") >= F.col("min_offset"))
    )
    return out.select(
        "pipeline",
        "topic",
        "partition",
        "batches",
        "committed_batches",
        "contiguous",
        "ordered",
        F.coalesce(in_range, F.lit(False)).alias("in_range"),
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each pipeline's committed checkpoint trails the topic, in offsets, messages and time."""
    plan = common.checkpoints(spark, folder)
    resume = resume_points(plan).withColumnRenamed("resume_offset", "committed_offset")
    msgs = common.messages(spark, folder).select("topic", "partition", "offset", "timestamp")
    bounds = ranges.partition_bounds(msgs)
    pending = (
        msgs.join(F.broadcast(resume), ["topic", "partition"])
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("pipeline", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("lag_messages"), F.min("timestamp").alias("_oldest"))
    )
    out = resume.join(bounds, ["topic", "partition"], "left").join(pending, ["pipeline", "topic", "partition"], "left")
    lag_seconds = F.coalesce(
        (F.unix_micros(F.col("max_ts")) - F.unix_micros(F.col("_oldest"))).cast("double") / 1_000_000.0, F.lit(0.0)
    )
    return out.select(
        "pipeline",
        "topic",
        "partition",
        "committed_offset",
        F.col("max_offset").alias("latest_offset"),
        (F.col("max_offset") + 1 - F.col("committed_offset")).alias("lag_offsets"),
        F.coalesce("lag_messages", F.lit(0)).cast("bigint").alias("lag_messages"),
        lag_seconds.alias("lag_seconds"),
    )


def batch_metrics(classified: DataFrame, plan: DataFrame) -> DataFrame:
    """Per (pipeline, batch_id): messages, tombstones, invalid and valid frames, distinct valid keys."""
    inside = ranges.assign(classified, plan, ["pipeline", "batch_id"])
    counted = inside.groupBy("pipeline", "batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason") == "tombstone", 1)).alias("tombstones"),
        F.count(F.when(F.col("reason").isNotNull() & (F.col("reason") != "tombstone"), 1)).alias("invalid"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("key"))).alias("distinct_keys"),
    )
    batches = plan.select("pipeline", "batch_id").distinct()
    return batches.join(counted, ["pipeline", "batch_id"], "left").fillna(
        0, subset=["messages", "tombstones", "invalid", "valid", "distinct_keys"]
    )


def stream_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch counts, appended to an audit table and read back from it."""
    plan = common.checkpoints(spark, folder)
    msgs = common.messages(spark, folder).select("key", "value", "topic", "partition", "offset")
    classified = dec.classify(msgs, common.registry(spark, folder)).drop("value")
    metrics = batch_metrics(classified, plan)
    audit = os.path.join(work_dir(spark, "batch_metrics"), "audit")
    metrics.write.mode("append").parquet(audit)
    back = spark.read.schema(metrics.schema).parquet(audit)
    return back.select(
        "pipeline",
        "batch_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("messages", "tombstones", "invalid", "valid", "distinct_keys")],
    )


# Reference SQL (DuckDB) for the checkpoint reports, over checkpoint_offsets and topic_records.

SKIP_EMPTY_BATCHES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
b AS (SELECT DISTINCT pipeline, batch_id FROM checkpoint_offsets),
c AS (
  SELECT c.pipeline, c.batch_id, count(*) AS messages
  FROM checkpoint_offsets c JOIN m ON m.topic = c.topic AND m."partition" = c."partition"
   AND m."offset" >= c.start_offset AND m."offset" < c.end_offset
  GROUP BY 1, 2
)
SELECT b.pipeline, b.batch_id, coalesce(c.messages, 0) AS messages, coalesce(c.messages, 0) > 0 AS writes
FROM b LEFT JOIN c USING (pipeline, batch_id)
"""

RESUME_POINTS_SQL = """
SELECT pipeline, topic, "partition",
       coalesce(arg_max(end_offset, batch_id) FILTER (WHERE committed), arg_min(start_offset, batch_id)) AS resume_offset
FROM checkpoint_offsets GROUP BY 1, 2, 3
"""

CHECKPOINT_RESUME_SQL = f"""
WITH r AS ({RESUME_POINTS_SQL}),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT r.pipeline, r.topic, r."partition", m."offset", u.batch_id
FROM r JOIN m ON m.topic = r.topic AND m."partition" = r."partition" AND m."offset" >= r.resume_offset
LEFT JOIN checkpoint_offsets u ON NOT u.committed AND u.pipeline = r.pipeline AND u.topic = r.topic
  AND u."partition" = r."partition" AND m."offset" >= u.start_offset AND m."offset" < u.end_offset
"""

CONSUMER_LAG_SQL = f"""
WITH r AS ({RESUME_POINTS_SQL}),
m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM topic_records),
b AS (SELECT topic, "partition", max("offset") AS latest, max("timestamp") AS last_ts FROM m GROUP BY 1, 2),
p AS (
  SELECT r.pipeline, r.topic, r."partition", count(*) AS n, min(m."timestamp") AS oldest
  FROM r JOIN m ON m.topic = r.topic AND m."partition" = r."partition" AND m."offset" >= r.resume_offset
  GROUP BY 1, 2, 3
)
SELECT r.pipeline, r.topic, r."partition", r.resume_offset AS committed_offset, b.latest AS latest_offset,
       b.latest + 1 - r.resume_offset AS lag_offsets, coalesce(p.n, 0) AS lag_messages,
       coalesce(epoch_us(b.last_ts - p.oldest) / 1e6, 0.0) AS lag_seconds
FROM r LEFT JOIN b ON b.topic = r.topic AND b."partition" = r."partition"
LEFT JOIN p ON p.pipeline = r.pipeline AND p.topic = r.topic AND p."partition" = r."partition"
"""

CHECKPOINT_INTEGRITY_CHECK_SQL = """
WITH s AS (
  SELECT *, row_number() OVER w - 1 AS pos, lag(end_offset) OVER w AS prev_end,
         max(CASE WHEN NOT committed THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_open
  FROM checkpoint_offsets WINDOW w AS (PARTITION BY pipeline, topic, "partition" ORDER BY batch_id)
),
g AS (
  SELECT pipeline, topic, "partition", count(*) AS batches, count(*) FILTER (WHERE committed) AS committed_batches,
         bool_and(batch_id = pos AND (prev_end IS NULL OR start_offset = prev_end) AND start_offset <= end_offset) AS contiguous,
         bool_and(NOT (committed AND coalesce(after_open, 0) = 1)) AS ordered,
         max(end_offset) AS max_end, arg_min(start_offset, batch_id) AS first_start
  FROM s GROUP BY 1, 2, 3
),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM topic_records GROUP BY 1, 2)
SELECT g.pipeline, g.topic, g."partition", batches, committed_batches, contiguous, ordered,
       coalesce(b.hi IS NOT NULL AND max_end <= b.hi + 1 AND first_start >= b.lo, false) AS in_range
FROM g LEFT JOIN b ON b.topic = g.topic AND b."partition" = g."partition"
"""
