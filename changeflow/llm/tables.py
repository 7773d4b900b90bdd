"""Tables that the text operators share: reading inputs, saved steps, labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import prepare, work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


# For rows of about a megabyte: tasks hold a row group each, and by default look at its size every hundred rows only.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def saved(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: Column) -> DataFrame:
    """About ``per_label`` rows of each label (all rows of a rarer one), chosen by a hash of ``key``.

    Only the counts per label reach Spark's driver here; rows without a label
    are left out.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1e6
    chosen = F.lit(False)
    for value, count in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < per_label / count))
    return rows.filter(chosen)
