"""Change frames: rows already decoded from a topic, with the stream metadata columns.

A frame table carries ``_kafka_partition``, ``_kafka_offset`` and
``_kafka_timestamp`` followed by the payload; (partition, offset) identifies
a frame and repeated rows are identical copies.

A backlog of frames can be replayed as the micro-batches a stream would have
delivered, one per UTC day of the message time. The backlog is landed once,
partitioned by that day, so each batch reads only its own partition instead
of rescanning the whole table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions import timefmt
from changeflow.sinks import storage

FRAME_IDENTITY = ["_kafka_partition", "_kafka_offset"]
BATCH_DAY = "batch_day"


def distinct_frames(df: DataFrame) -> DataFrame:
    """One row per frame; repeated rows are copies."""
    return df.dropDuplicates(FRAME_IDENTITY)


def land_by_day(df: DataFrame, folder: str, ts_col: str = "_kafka_timestamp") -> list[dt.date]:
    """Write the backlog partitioned by UTC day of ``ts_col``; return the days in order.

    Rows without a time come first, as a batch of day 1970-01-01.
    """
    landed = df.withColumn(BATCH_DAY, F.coalesce(timefmt.utc_date(ts_col), F.to_date(F.lit("1970-01-01"))))
    landed.write.mode("overwrite").partitionBy(BATCH_DAY).parquet(folder)
    prefix = f"{BATCH_DAY}="
    names = [n[len(prefix):] for n in storage.list_dirs(df.sparkSession, folder) if n.startswith(prefix)]
    return sorted(dt.date.fromisoformat(n) for n in names if n != "__HIVE_DEFAULT_PARTITION__")


def daily_batches(df: DataFrame, folder: str, ts_col: str = "_kafka_timestamp") -> Iterator[tuple[dt.date, DataFrame]]:
    """The backlog as (day, batch) pairs in day order; each batch keeps the input's columns."""
    spark = df.sparkSession
    schema = df.schema
    days = land_by_day(df, folder, ts_col)
    for day in days:
        path = os.path.join(folder, f"{BATCH_DAY}={day.isoformat()}")
        yield day, spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
