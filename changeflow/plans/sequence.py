"""Next-row lookups over long ordered groups without one task per group.

A ranking window over ``partitionBy(key)`` sorts a whole key in one task; a
hot key would then be one huge task. :func:`next_value` computes the value of
the next row (``lead``) in two levels instead: rows are grouped by key and a
time bucket, the lead is taken inside each bucket, and the last row of a
bucket takes the first row of the key's next non-empty bucket, found on the
much smaller table of one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the first-level buckets. A bucket holds one key's rows of one minute,
# which is bounded by the key's message rate, not by the size of the data.
BUCKET_SECONDS = 60


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    value: str,
    out: str,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row per ``keys`` in (ts, *tiebreak) order, NULL for the last.

    Key columns must not be NULL.
    """
    keys = list(keys)
    order = [ts, *tiebreak]
    bucket = "_seq_bucket"
    staged = df.withColumn(bucket, F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)))
    inner = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order])
    staged = staged.withColumn("_seq_lead", F.lead(F.struct(F.col(value).alias("v"))).over(inner))
    firsts = staged.groupBy(*keys, bucket).agg(
        F.min_by(F.struct(F.col(value).alias("v")), F.struct(*[F.col(c) for c in order])).alias("_seq_first")
    )
    outer = Window.partitionBy(*keys).orderBy(F.col(bucket))
    firsts = firsts.withColumn("_seq_next_first", F.lead("_seq_first").over(outer)).drop("_seq_first")
    joined = staged.join(firsts, on=[*keys, bucket], how="left")
    return joined.withColumn(out, F.coalesce(F.col("_seq_lead"), F.col("_seq_next_first")).getField("v")).drop(
        bucket, "_seq_lead", "_seq_next_first"
    )
