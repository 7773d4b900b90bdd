"""Offset ranges: batch plans and assigning messages to the batch whose range holds them.

A batch plan has one row per (batch, topic, partition) with a half-open range
``[start_offset, end_offset)``. Assigning messages to it is a range join on
(topic, partition, offset bucket). Buckets are as wide as the mean range, and each
range is listed once per bucket it spans: the list stays about as long as the plan, and
a message is compared with few ranges, however many there are. The list is broadcast
when the plan is proven small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.plans.joins import BROADCAST_MAX_ROWS


def assign(
    messages: DataFrame,
    plan: DataFrame,
    keep: list[str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    place: Sequence[F.Column] | None = None,
) -> DataFrame:
    """Messages joined to the plan row whose range holds their offset.

    ``plan`` has topic, partition, start_offset, end_offset and the ``keep``
    columns. ``how`` is ``inner`` or ``left`` (messages outside every range
    keep NULL plan columns). ``place`` gives a message's topic, partition and
    offset if they are not the columns of these names.
    """
    ranges = plan.filter(F.col("end_offset") > F.col("start_offset")).select(
        *(F.col(c).alias(f"_{c}") for c in ("topic", "partition", "start_offset", "end_offset")), *keep
    )
    n, mean = ranges.agg(F.count(F.lit(1)), F.avg(F.col("_end_offset") - F.col("_start_offset"))).first()
    width = max(1, math.ceil(mean or 1))
    first, last = F.floor(F.col("_start_offset") / width), F.floor((F.col("_end_offset") - 1) / width)
    listed = ranges.withColumn("_range_bucket", F.explode(F.sequence(first, last)))
    r = (F.broadcast(listed) if n <= max_broadcast_rows else listed).alias("r")
    topic, partition, offset = place or map(F.col, ("topic", "partition", "offset"))
    m = messages.withColumn("_bucket", F.floor(offset / width)).alias("m")
    cond = (
        (topic == F.col("_topic"))
        & (partition == F.col("_partition"))
        & (F.col("_bucket") == F.col("_range_bucket"))
        & (offset >= F.col("_start_offset"))
        & (offset < F.col("_end_offset"))
    )
    return m.join(r, cond, how).drop("_bucket").select("m.*", *[F.col(f"r.{c}") for c in keep])


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per topic partition: smallest and largest offset and timestamp."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def bounded_plan(bounds: DataFrame, max_offsets: int) -> DataFrame:
    """Cut each partition's backlog into batches of at most ``max_offsets`` offsets in total.

    Partitions are laid end to end (in partition order) on one line of offsets,
    gaps included, and the line is cut every ``max_offsets``: every batch but
    the last holds exactly that many. ``bounds`` is small (one row per
    partition), so the cumulative position uses a single ordered window.
    """
    if max_offsets <= 0:
        raise ValueError("the offset bound must be positive")
    b = int(max_offsets)
    sized = bounds.select(
        "topic", "partition", F.col("min_offset").alias("lo"), (F.col("max_offset") + 1).alias("hi")
    ).withColumn("len", F.col("hi") - F.col("lo"))
    w = Window.orderBy("topic", "partition").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("g0", F.coalesce(F.sum("len").over(w), F.lit(0)).cast("bigint")).withColumn(
        "g1", F.col("g0") + F.col("len")
    )
    placed = placed.filter(F.col("len") > 0)
    batches = placed.withColumn(
        "batch_id", F.explode(F.sequence(F.floor(F.col("g0") / b), F.floor((F.col("g1") - 1) / b)))
    )
    start = F.greatest(F.col("g0"), F.col("batch_id") * b) - F.col("g0") + F.col("lo")
    end = F.least(F.col("g1"), (F.col("batch_id") + 1) * b) - F.col("g0") + F.col("lo")
    return batches.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "topic",
        "partition",
        start.cast("bigint").alias("start_offset"),
        end.cast("bigint").alias("end_offset"),
    )
