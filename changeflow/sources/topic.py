"""The landed topic: one row per Kafka message with Kafka's own columns.

A landed topic is a Parquet folder (or file) holding what a Kafka source
yields: ``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp`` and ``timestampType``. (topic, partition, offset) identifies a
message; a landing may have written a message more than once, always as an
identical row.

The schema is declared, never inferred, for both batch and streaming reads.
Where the Kafka connector is installed, :func:`read_kafka_stream` reads the
live topic with the same columns.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

IDENTITY = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic with its declared schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed topic from its earliest file, with its declared schema.

    New files landed in the folder are picked up by later runs of the same
    checkpoint. ``max_files_per_trigger`` bounds a micro-batch in whole files.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def stream_path(path: str) -> str:
    """A file stream source watches a folder; a single landed file is named by a one-file glob."""
    if path.endswith(".parquet") and not os.path.isdir(path) and "*" not in path and "{" not in path:
        folder, name = os.path.split(path)
        return os.path.join(folder, "{" + name + "}")
    return path


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a live Kafka topic, from the earliest offset on a first run.

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(*[c.name for c in TOPIC_SCHEMA.fields])


def offsets_json(ranges: dict[str, dict[int, int]]) -> str:
    """Offsets by topic and partition as Kafka's source and its checkpoints write them."""
    ordered = {topic: {str(p): ranges[topic][p] for p in sorted(ranges[topic])} for topic in sorted(ranges)}
    return json.dumps(ordered, separators=(",", ":"))


def kafka_range_options(bootstrap_servers: str, topic: str, bounds: dict[int, tuple[int, int]]) -> dict[str, str]:
    """Options of a batch read of exactly these offsets, from the first up to but without the second, per partition."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "assign": json.dumps({topic: sorted(bounds)}, separators=(",", ":")),
        "startingOffsets": offsets_json({topic: {p: start for p, (start, _) in bounds.items()}}),
        "endingOffsets": offsets_json({topic: {p: end for p, (_, end) in bounds.items()}}),
    }


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Batch read of a live topic with a landed one's columns. Needs the Kafka connector on the classpath."""
    return spark.read.format("kafka").options(**options).load().select(*[c.name for c in TOPIC_SCHEMA.fields])


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message identity; landed copies are identical rows."""
    return df.dropDuplicates(IDENTITY)


def for_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.filter(F.col("topic") == F.lit(topic))


def key_text(col: str = "key") -> F.Column:
    """A message key shown as UTF-8 text."""
    return F.decode(F.col(col), "UTF-8")
