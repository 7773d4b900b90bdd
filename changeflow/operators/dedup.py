"""Latest change per key.

The winner of a key is the row with the highest offset, then the later
timestamp, then the higher partition (offsets compare only within one topic
partition, so the other two break ties). Rows with NULL keys form one group;
identical copies tie completely and yield one row.

This is a grouped ``max_by`` rather than a ranking window: the aggregate is
combined on the map side before the shuffle, so a hot key (one key may hold a
large share of a topic) is reduced in every task instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KAFKA_ORDER = ("_kafka_offset", "_kafka_timestamp", "_kafka_partition")
TOPIC_ORDER = ("offset", "timestamp", "partition")


def default_order(df: DataFrame) -> list[str]:
    """The winner ordering available in ``df``: stream metadata or topic columns."""
    for order in (KAFKA_ORDER, TOPIC_ORDER):
        present = [c for c in order if c in df.columns]
        if present:
            return present
    return []


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    count_as: str | None = None,
    extra: Sequence[F.Column] = (),
) -> DataFrame:
    """One row per distinct ``keys`` value: the winner, with all its columns.

    With no keys every row is kept unchanged. ``count_as`` adds the number of
    rows the key had, and ``extra`` aggregates are computed in the same
    grouping. Without an ordering column a key with several rows is an error,
    since no winner can be named.
    """
    keys = list(keys)
    if not keys:
        return df
    order = list(order) if order is not None else default_order(df)
    rest = [c for c in df.columns if c not in keys]
    if not order:
        dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError("duplicate keys and no offset column to choose a winner")
        return df
    winner = "_winner"
    while winner in df.columns:
        winner = "_" + winner
    aggs = [F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias(winner)]
    added = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
        added.append(count_as)
    for e in extra:
        aggs.append(e)
    out = df.groupBy(*keys).agg(*aggs)
    added += out.columns[len(keys) + 1 + (1 if count_as else 0):]
    cols = [F.col(k) for k in keys] + [F.col(winner)[c].alias(c) for c in rest] + [F.col(c) for c in added]
    return out.select(*cols).select(*df.columns, *added)
