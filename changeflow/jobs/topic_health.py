"""Health reports over the landed topic: volume, duplicates, gaps, skew, sizes.

Each works on distinct messages (topic, partition, offset) unless it is about
the landing copies themselves, and uses only grouped aggregates, which Spark
combines on the map side before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import timefmt
from changeflow.jobs import common
from changeflow.session import work_dir
from changeflow.sources import topic as tp
from changeflow.streaming import drain

# Relative standard deviation of the distinct-key sketch (HyperLogLog++).
DISTINCT_KEYS_RSD = 0.01

TOP_KEYS = 5


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic read as a stream from its earliest offset, drained into a table."""
    root = work_dir(spark, "topic_scan")
    table = os.path.join(root, "messages")
    stream = tp.read_topic_stream(spark, common.path(folder, "topic_records"))
    drain.to_parquet(stream, table, os.path.join(root, "checkpoint"))
    return tp.distinct_messages(spark.read.schema(tp.TOPIC_SCHEMA).parquet(table))


def approx_distinct_keys_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys and exact messages per topic and UTC day."""
    # Landed copies change neither the key sketch nor the distinct message count. The two are
    # aggregated apart: together, Spark would build and shuffle one sketch per message.
    rows = common.topic(spark, folder).withColumn("day", timefmt.utc_date("timestamp"))
    keys = rows.groupBy("topic", "day").agg(
        F.approx_count_distinct("key", DISTINCT_KEYS_RSD).cast("double").alias("distinct_keys")
    )
    counts = rows.groupBy("topic", "day").agg(F.count_distinct("partition", "offset").alias("messages"))
    same_group = F.col("k.topic").eqNullSafe(F.col("c.topic")) & F.col("k.day").eqNullSafe(F.col("c.day"))
    return keys.alias("k").join(counts.alias("c"), same_group).select("k.topic", "k.day", "distinct_keys", "messages")


def landed_duplicate_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Message identities the landing wrote more than once, and whether their copies differ."""
    rows = common.topic(spark, folder)
    content = F.struct("key", "value", "timestamp", "timestampType")
    out = rows.groupBy(*tp.IDENTITY).agg(
        F.count(F.lit(1)).alias("copies"), F.min(content).alias("_lo"), F.max(content).alias("_hi")
    )
    return out.filter(F.col("copies") > 1).select(
        *tp.IDENTITY, "copies", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict")
    )


def producer_retry_detect(spark: SparkSession, folder: str) -> DataFrame:
    """The same key and value sent again at later offsets of one partition."""
    msgs = common.messages(spark, folder).filter(F.col("value").isNotNull())
    out = msgs.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("copies")
    )
    return out.filter(F.col("copies") >= 2).select(
        "topic", "partition", tp.key_text().alias("key"), "first_offset", "last_offset", "copies"
    )


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, messages present, offsets missing, time range."""
    rows = common.topic(spark, folder)
    out = rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return out.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "first_ts",
        "last_ts",
    )


def key_partition_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Keys seen in more than one partition of a topic."""
    msgs = common.messages(spark, folder).filter(F.col("key").isNotNull())
    per_partition = msgs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    out = per_partition.groupBy("topic", "key").agg(
        F.sort_array(F.collect_list("partition")).alias("partitions"), F.sum("n").alias("messages")
    )
    return out.filter(F.size("partitions") >= 2).select(
        "topic", tp.key_text().alias("key"), "partitions", F.col("messages").cast("bigint").alias("messages")
    )


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top five keys by message count per topic, with their share of the topic."""
    msgs = common.messages(spark, folder)
    totals = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    per_key = msgs.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc()))
    top = per_key.withColumn("rank", rank).filter(F.col("rank") <= TOP_KEYS)
    return top.join(F.broadcast(totals), "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        tp.key_text().alias("key"),
        "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )


def message_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC day: message count, value bytes, largest and lower-median value size.

    The median comes from a histogram of value lengths, so no group is held
    in one buffer: lengths are bounded by the largest message, not by volume.
    """
    msgs = common.messages(spark, folder).select(
        "topic", timefmt.utc_date("timestamp").alias("day"), F.length("value").alias("len")
    )
    hist = msgs.groupBy("topic", "day", "len").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("topic", "day").orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = hist.filter(F.col("len").isNotNull()).withColumn("_cum", F.sum("n").over(w))
    sized = sized.withColumn("_total", F.sum("n").over(Window.partitionBy("topic", "day")))
    median = sized.filter(F.col("_cum") * 2 >= F.col("_total")).groupBy("topic", "day").agg(
        F.min("len").alias("median_value_bytes")
    )
    totals = hist.groupBy("topic", "day").agg(
        F.sum("n").alias("messages"),
        F.sum(F.col("len") * F.col("n")).alias("value_bytes"),
        F.max("len").alias("max_value_bytes"),
    )
    return totals.join(median, ["topic", "day"], "left").select(
        "topic",
        "day",
        F.col("messages").cast("bigint").alias("messages"),
        F.coalesce(F.col("value_bytes").cast("bigint"), F.lit(0).cast("bigint")).alias("value_bytes"),
        F.col("max_value_bytes").cast("int").alias("max_value_bytes"),
        F.col("median_value_bytes").cast("int").alias("median_value_bytes"),
    )


# Reference SQL (DuckDB) for the reports above, over the landed topic table.

OFFSET_GAP_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM m GROUP BY 1, 2
"""

LANDED_DUPLICATE_DETECT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", timestampType)) > 1 AS conflict
FROM topic_records GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

PRODUCER_RETRY_DETECT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE value IS NOT NULL)
SELECT topic, "partition", decode(key) AS key, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS copies
FROM m GROUP BY topic, "partition", m.key, value HAVING count(*) >= 2
"""

KEY_PARTITION_SPREAD_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE key IS NOT NULL)
SELECT topic, decode(m.key) AS key, list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS messages
FROM m GROUP BY topic, m.key HAVING count(DISTINCT "partition") >= 2
"""

HOT_KEY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
tot AS (SELECT topic, count(*) AS total FROM m GROUP BY topic),
k AS (SELECT topic, m.key, count(*) AS messages FROM m WHERE m.key IS NOT NULL GROUP BY topic, m.key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank FROM k)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, decode(r.key) AS key, messages, messages / total AS share
FROM r JOIN tot USING (topic) WHERE rank <= 5
"""

MESSAGE_SIZE_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       CAST(max(octet_length(value)) AS INTEGER) AS max_value_bytes,
       CAST(quantile_disc(octet_length(value), 0.5) AS INTEGER) AS median_value_bytes
FROM m GROUP BY 1, 2
"""

APPROX_DISTINCT_KEYS_DAILY_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(count(DISTINCT key) AS DOUBLE) AS distinct_keys,
       count(*) AS messages
FROM m GROUP BY 1, 2
"""
