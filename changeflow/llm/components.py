"""Connected components of links, within a task and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import saved


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member reachable from each of ``0..n-1`` over links ``a[i] - b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _pull(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one instead."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select("b", "a"))
    if not larger:
        both = both.filter("v < u")
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    near = both.join(least, "u")
    moved = near.filter("v > u" if larger else "v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest member) of every node that has a link.

    ``edges`` has the long columns ``a`` and ``b``. Each round moves links towards
    the smallest node of their neighbourhood, until every component is a star. A
    node with very many links is only ever aggregated and joined, never gathered.
    """
    edges = saved(edges.filter("a != b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
        edges = saved(_pull(_pull(edges, True), False), "links")
