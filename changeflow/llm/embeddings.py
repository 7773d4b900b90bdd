"""Near-duplicate embeddings by product quantisation, with exact results.

Vectors are scaled to length one. A coarse codebook deals them into inverted
lists; the residual to the list's centre is coded in subspaces. Neighbours in
two lists stand on either side of the lists' border, so one of them is no farther from it
than half the distance that the least cosine allows. A search probes every list whose border with
the vector's own list is that near. A pair is found if either vector probes the other's
list, and counts for both. In
a list, distances to all coded vectors come from one matrix product; a vector
passes if that distance, less its own coding error, is within reach. The cosine
of those that pass is then computed in double precision. Both tests only rule out
what cannot be linked, so no link is lost.

There are as many lists as keep a vector's probes few, so the rows that are shuffled grow
with the table. The vectors that probe a list are dealt into shares of bounded size, each
searched in a task of its own.

Codebooks are fitted on a bounded sample (``SAMPLE`` vectors); every vector is
indexed. Equal vectors are one entry with a count. Null, empty and zero vectors, and
those with null or non-finite components, have no links; vectors of
different lengths are never linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import components, local_components
from changeflow.llm.tables import read, saved

LEAST_COSINE = 0.9
SAMPLE = 8192
LIST = 1000
MOST_LISTS = 1024
PROBES = 32
SHARE = 100_000
SUBSPACES = 16
CODES = 64
BLOCK = 500_000
_SLACK = 1e-5


@dataclass(frozen=True)
class Codebook:
    centres: np.ndarray
    codes: list[np.ndarray]


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(x, centres)
        count = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, x[:, d], len(centres)) for d in range(x.shape[1])], axis=1)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T, 0)


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([squares(x[i : i + 2048], centres).argmin(1) for i in range(0, len(x), 2048)] or [np.zeros(0, int)])


def unit(vectors: pa.Array) -> np.ndarray:
    x = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit(x: np.ndarray, lists: int, reach: float) -> Codebook:
    """Codebooks with at most ``lists`` lists, of which a vector probes ``PROBES`` or fewer on average."""
    centres = _means(x, lists)
    while len(visits(x[:2048], centres, reach)[0]) > PROBES * len(x[:2048]):
        centres = _means(x, len(centres) // 2)
    rest = x - centres[nearest(x, centres)]
    return Codebook(centres, [_means(part, CODES, 4) for part in np.array_split(rest, min(SUBSPACES, x.shape[1]), axis=1)])


def distance(least: float) -> float:
    """How far apart two vectors of length one with a cosine of ``least`` are."""
    return math.sqrt(max(0.0, 2 - 2 * least))


def margin(least: float) -> float:
    """How near a list's border must be for the list to be probed: the nearer one of any two neighbours is."""
    return distance(least) / 2


def visits(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, probed lists and the row's own list, for all lists with a border within ``reach``."""
    away = squares(x, centres)
    own = away.argmin(axis=1)
    apart = np.sqrt(squares(centres, centres))[own]
    border = away - away[np.arange(len(x)), own][:, None] <= 2 * apart * (reach + _SLACK) + _SLACK
    row, there = np.nonzero(border)
    return row, there, own[row]


def probes(x: np.ndarray, own: int, there: int, book: Codebook, reach: float) -> np.ndarray:
    """Whether each vector of the list ``own`` probes the list ``there``."""
    a, b = book.centres[own], book.centres[there]
    return b @ b - a @ a - 2 * (x @ (b - a)) <= 2 * math.sqrt((b - a) @ (b - a)) * (reach + _SLACK) + _SLACK


def linked(
    x: np.ndarray, home: np.ndarray, asks: np.ndarray, centre: np.ndarray, codes: list[np.ndarray], least: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a vector that asks, one at home in this list) with a cosine of ``least`` or more, without self-pairs."""
    own, asking = np.flatnonzero(home), np.flatnonzero(asks)
    if not len(own):
        return
    rest = np.array_split(x[own] - centre, len(codes), axis=1)
    coded = centre + np.concatenate([code[nearest(part, code)] for part, code in zip(rest, codes)], axis=1)
    error = np.sqrt(((x[own] - coded) ** 2).sum(1))
    # |x - coded| <= reach + error as a bound on the product, less what single precision may round off
    bound = (1 + (coded**2).sum(1) - (distance(least) + error + _SLACK) ** 2) / 2 - x.shape[1] * 2e-7
    coded, bound = coded.astype(np.float32), bound.astype(np.float32)[:, None]
    step = max(1, BLOCK // len(own))
    for start in range(0, len(asking), step):
        some = asking[start : start + step]
        passed = coded @ x[some].astype(np.float32).T >= bound
        b, a = np.divmod(np.flatnonzero(passed), len(some))
        if not len(a):
            continue
        if len(a) * 32 < passed.size:
            near = np.einsum("ij,ij->i", x[some[a]], x[own[b]]) >= least
        else:
            near = (x[own] @ x[some].T)[b, a] >= least
        a, b = some[a[near]], own[b[near]]
        if (a != b).any():
            yield a[a != b], b[a != b]


def _search(entries: DataFrame, least: float) -> DataFrame:
    """Per entry and list: links found there (``n``), and a link ``b`` towards the entry's component."""
    total = entries.count()
    sample = entries.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6 < SAMPLE / max(1, total)).select("embedding").toArrow()
    if not sample.num_rows:
        sample = entries.select("embedding").limit(SAMPLE).toArrow()
    book = fit(unit(sample.column(0).combine_chunks()), max(1, min(MOST_LISTS, total // LIST)), margin(least))
    shares = 1 + total // SHARE
    shared = entries.sparkSession.sparkContext.broadcast(book)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                rows = batch.slice(start, 2048)
                x = unit(rows.column("embedding"))
                row, there, home = visits(x, shared.value.centres, margin(least))
                # a vector asks in one share of a list, and is found in every share of its own
                times = np.where(there == home, shares, 1)
                at = np.repeat(np.arange(len(row)), times)
                turn = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                share = there[at] * shares + (row[at] + turn) % shares
                for part in np.array_split(np.arange(len(at)), 1 + len(at) // 8192):
                    taken = rows.take(pa.array(row[at[part]]))
                    dealt = [pa.array(share[part]), pa.array(home[at[part]]), pa.array(turn[part] == 0)]
                    yield pa.RecordBatch.from_arrays([*taken.columns, *dealt], [*rows.schema.names, "share", "home", "asks"])

    def search(rows: pa.Table) -> pa.Table:
        ids, copies = np.asarray(rows.column("id")), np.asarray(rows.column("copies"))
        x, here = unit(rows.column("embedding").combine_chunks()), rows.column("share")[0].as_py() // shares
        n, label, home = np.zeros(len(ids), np.int64), np.arange(len(ids)), np.asarray(rows.column("home"))
        lists, place = np.unique(home, return_inverse=True)
        mutual = np.zeros((len(ids), len(lists)), bool)
        own = np.flatnonzero(home == here)
        for i, there in enumerate(lists):
            mutual[own, i] = probes(x[own], here, there, shared.value, margin(least))
        for a, b in linked(x, home == here, np.asarray(rows.column("asks")), shared.value.centres[here], shared.value.codes, least):
            n += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            # The pair is found once more in a's own list if b probes that; else it counts for b here.
            only = ~mutual[b, place[a]]
            n += np.bincount(b[only], copies[a[only]], len(ids)).astype(np.int64)
            label = local_components(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, label]))
        some = (n > 0) | (label != np.arange(len(ids)))
        return pa.table({"id": ids[some], "n": n[some], "b": ids[label[some]]})

    kind = "id long, copies long, embedding array<double>, share long, home long, asks boolean"
    return entries.select("id", "copies", "embedding").mapInArrow(deal, kind).groupBy("share").applyInArrow(search, "id long, n long, b long")


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row."""
    value = F.col("embedding").cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.coalesce(F.forall(value, finite) & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.transform(value, lambda v: v + F.lit(0.0))).alias("embedding"))
    entries = saved(
        rows.filter("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    sizes = [row[0] for row in entries.select(F.size("embedding")).distinct().collect()]
    found = vectors.sparkSession.createDataFrame([], "id long, n long, b long")
    for size in sizes:
        found = found.unionAll(_search(entries.filter(F.size("embedding") == size), least))
    found = saved(found, "vector-links")
    grouped = components(found.select(F.col("id").alias("a"), "b"))
    counted = (
        entries.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(grouped, "id", "left")
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    out = rows.join(counted, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of near copies of every embedding."""
    return near_duplicates(read(spark, folder, "embeddings"))
