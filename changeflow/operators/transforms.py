"""Table-to-table transformations applied to each micro-batch.

A transformation is any callable ``(df, options) -> df``. Pipelines name them
by dotted path (``package.module.function``) or by a short registered name;
names are resolved when the pipeline is declared, before a stream starts, so
an unknown name fails before any batch runs. Every transformation of a chain
receives the same option map and sees the stream metadata columns, which are
dropped only just before a write.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions import timefmt

Transform = Callable[[DataFrame, Mapping[str, str]], DataFrame]

METADATA_COLUMNS = ("_kafka_partition", "_kafka_offset", "_kafka_timestamp")


def drop_metadata(df: DataFrame) -> DataFrame:
    """Remove the three stream metadata columns; a no-op when they are absent."""
    return df.drop(*[c for c in METADATA_COLUMNS if c in df.columns])


def add_partition_column(df: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Format a timestamp column into a string partition column.

    Options: ``source-timestamp-column``, ``partition-column-name`` and
    ``partition-format`` (a Spark date pattern such as ``yyyy-MM-dd``,
    ``yyyy-MM`` or ``yyyy-MM-dd-HH``). Text input is parsed as event time;
    NULL, empty or malformed text gives NULL. A column of the target name is
    replaced; all other columns are kept.
    """
    missing = [k for k in ("source-timestamp-column", "partition-column-name", "partition-format") if k not in options]
    if missing:
        raise ValueError(f"add_partition_column needs options {missing}")
    source = options["source-timestamp-column"]
    if source not in df.columns:
        df.select(source)  # raises the analysis error naming the column
    dtype = df.schema[source].dataType.typeName()
    ts = timefmt.event_time(source) if dtype == "string" else F.col(source)
    return df.withColumn(options["partition-column-name"], timefmt.format_partition(ts, options["partition-format"]))


def normalize_text(column: str) -> Transform:
    """A transform that removes white space at both ends, lower-cases and turns empty text into NULL."""

    def apply(df: DataFrame, options: Mapping[str, str]) -> DataFrame:
        cleaned = F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))
        return df.withColumn(column, F.when(cleaned != F.lit(""), cleaned))

    apply.__name__ = f"normalize_{column}"
    return apply


def normalize_email(df: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Trim and lower-case ``email``; an empty result becomes NULL."""
    return normalize_text("email")(df, options)


def normalize_carrier(df: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Trim and lower-case ``carrier``; an empty result becomes NULL."""
    return normalize_text("carrier")(df, options)


# Short names a declaration may use instead of a dotted path.
BUILTIN: dict[str, Transform] = {
    "transforms.add_partition_column": add_partition_column,
    "add_partition_column": add_partition_column,
    "transforms.normalize_email": normalize_email,
    "transforms.normalize_carrier": normalize_carrier,
}


def resolve(name: str | Transform) -> Transform:
    """A transformation from a callable, a registered short name or a dotted path."""
    if callable(name):
        return name
    if name in BUILTIN:
        return BUILTIN[name]
    module_name, _, attr = name.rpartition(".")
    if not module_name:
        raise ValueError(f"unknown transformation {name!r}")
    try:
        fn = getattr(importlib.import_module(module_name), attr)
    except (ImportError, AttributeError) as exc:
        raise ValueError(f"unknown transformation {name!r}") from exc
    if not callable(fn):
        raise ValueError(f"transformation {name!r} is not callable")
    return fn


def apply_chain(df: DataFrame, transforms: Sequence[Transform], options: Mapping[str, str]) -> DataFrame:
    """Apply transforms in listed order; the result is one Catalyst plan."""
    for fn in transforms:
        df = fn(df, options)
    return df
