"""Removal of word sequences that occur more than once in a corpus.

Every window of ``window`` consecutive words that also starts anywhere else, in the same or
another document, is removed with all its words; windows are judged on the input.

1. Each window is represented by the least hash among its short word groups.
   Neighbouring windows mostly share it and form a run. Equal windows have
   equal representatives, so only runs whose representative occurs in two
   runs can repeat anything.
2. The texts of those runs are dealt by representative into shards. A shard
   holds a text once, with its copies counted. Where a representative is shared by more than
   ``CROWDED`` runs, each window is dealt by its own hash instead, which
   spreads the runs at the edges of a passage that very many documents share.
3. Each shard builds a compressed full-text index and streams its runs through it to
   find the windows that occur twice or more.

Words are what ASCII white space parts. Null and empty texts have none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.fm_index import WordIndex
from changeflow.llm.tables import read, saved
from changeflow.llm.words import span_hashes, text_blocks, text_bytes, word_hashes, words

# The windows that begin in one run are noted as the bits of a long.
LONGEST_WINDOW = 64
WINDOW = 35
GROUP = 8
CROWDED = 20_000
SHARD_RUNS = 30_000
_PLACE_BITS = np.uint64(24)


def runs(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, window after the last one, and representative of every run of the documents."""
    group = min(GROUP, window)
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - group + 1)
    value = span_hashes(hashes, at, at + group)
    least = (value >> _PLACE_BITS << _PLACE_BITS) | (at.astype(np.uint64) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1)))
    size, width = window - group + 1, 1
    while 2 * width <= size:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if size > width:
        least = np.minimum(least[: width - size], least[size - width :])
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = document[:n] == document[window - 1 :]
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (document[1:n] != document[: n - 1]) | (whole[1:] != whole[:-1]), [True]])
    edges = np.flatnonzero(change)
    first, after = edges[:-1], edges[1:]
    first, after = first[whole[first]], after[whole[first]]
    offset = (least[first] - first.astype(np.uint64)) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    return first, after, value[first + offset.astype(np.int64)]


def _representatives(documents: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch):
                raw, ends = text_bytes(rows.column("text"))
                start, end, bounds = words(raw, ends)
                first, _, value = runs(word_hashes(raw, start, end), bounds, window)
                owner = np.searchsorted(bounds, first, side="right") - 1
                pair, count = np.unique(np.stack([owner.astype(np.uint64), value]), axis=1, return_counts=True) if len(first) else (np.zeros((2, 0), np.uint64), np.zeros(0, int))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(pair[0].astype(np.int64))), pa.array(pair[1].view(np.int64)), pa.array(count.astype(np.int64))],
                    ["doc_id", "value", "n"],
                )

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, value long, n long")


def _run_texts(documents: DataFrame, window: int) -> DataFrame:
    """The runs that may repeat: hash, document, first window; shard key and text of a task's first, key of its second copy."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for rows in text_blocks(batch):
                raw, ends = text_bytes(rows.column("text"))
                start, end, bounds = words(raw, ends)
                hashes = word_hashes(raw, start, end)
                first, after, value = runs(hashes, bounds, window)
                shared, crowded = (np.asarray(rows.column(c).flatten(), np.int64).view(np.uint64) for c in ("shared", "crowded"))
                split = np.isin(value, crowded)
                kept = np.isin(value, shared) & ~split
                parts = after[split] - first[split]
                single = np.repeat(first[split] - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
                own = span_hashes(hashes, single, single + window)
                first, after, value = (np.concatenate(x) for x in ((first[kept], single), (after[kept], single + 1), (value[kept], own)))
                whole = span_hashes(hashes, first, after + window - 1)
                owner = np.searchsorted(bounds, first, side="right") - 1
                keys, texts = [], []
                for code, key, a, b in zip(whole.tolist(), value.view(np.int64).tolist(), start[first].tolist(), end[after + window - 2].tolist()):
                    seen[code] += 1
                    keys.append(key if seen[code] < 3 else None)
                    texts.append(raw[a:b].tobytes() if seen[code] == 1 else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(whole.view(np.int64)),
                        rows.column("doc_id").take(pa.array(owner)),
                        pa.array((first - bounds[owner]).astype(np.int64)),
                        pa.array(keys, pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["run", "doc_id", "first", "key", "text"],
                )

    return documents.mapInArrow(find, "run long, doc_id long, first long, key long, text binary")


def _repeated(run_texts: DataFrame, window: int) -> DataFrame:
    """``run`` and ``windows``: a bit for each of the run's windows that occurs twice or more."""

    def search(shard: pa.Table) -> pa.Table:
        code, text = np.asarray(shard.column("run")), shard.column("text").combine_chunks()
        known, index, copies = np.unique(code, return_inverse=True, return_counts=True)
        filled = np.flatnonzero(np.asarray(text.is_valid()))
        source = np.zeros(len(known), np.int64)
        source[index[filled]] = filled
        raw, ends = text_bytes(text.take(pa.array(source)))
        start, end, bounds = words(raw, ends)
        hashes = word_hashes(raw, start, end)
        found = np.flatnonzero(WordIndex(hashes, bounds, copies, window).repeated(hashes, bounds))
        owner = np.searchsorted(bounds, found, side="right") - 1
        bits = np.zeros(len(known), np.int64)
        np.bitwise_or.at(bits, owner, np.int64(1) << (found - bounds[owner]))
        return pa.table({"run": known[bits != 0], "windows": bits[bits != 0]})

    rows = run_texts.filter("key is not null")
    shards = max(1, rows.count() // SHARD_RUNS)
    return (
        rows.select(F.pmod("key", F.lit(shards)).alias("shard"), "run", "text")
        .groupBy("shard")
        .applyInArrow(search, "run long, windows long")
    )


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (binary: the words left, joined by a space) for every row.

    Repeated rows repeat each other's words. ``window`` may be at most ``LONGEST_WINDOW``.
    """
    if not 0 < window <= LONGEST_WINDOW:
        raise ValueError(f"a window has 1 to {LONGEST_WINDOW} words")
    values = saved(_representatives(documents, window), "representatives")
    shared = values.groupBy("value").agg(F.sum("n").alias("runs")).filter("runs > 1")
    per_document = (
        values.join(shared, "value")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("runs") <= CROWDED, F.col("value"))).alias("shared"),
            F.collect_list(F.when(F.col("runs") > CROWDED, F.col("value"))).alias("crowded"),
        )
    )
    texts = documents.select("doc_id", "text")
    found = saved(_run_texts(texts.join(per_document, "doc_id"), window), "runs")
    repeated = saved(_repeated(found, window), "repeated-runs")
    removals = (
        found.select("run", "doc_id", "first")
        .join(repeated, "run")
        .groupBy("doc_id")
        .agg(F.collect_list("first").alias("first"), F.collect_list("windows").alias("windows"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch):
                total, removed, kept = [], [], []
                for text, first, windows in zip(*(rows.column(c) for c in ("text", "first", "windows"))):
                    own = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    total.append(len(own))
                    if first.is_valid:
                        run, bit = np.nonzero((np.asarray(windows.values)[:, None] >> np.arange(63)) & 1)
                        begin = np.asarray(first.values)[run] + bit
                        depth = np.bincount(begin, minlength=len(own) + 1) - np.bincount(begin + window, minlength=len(own) + 1)
                        stay = np.cumsum(depth)[: len(own)] == 0
                        own = [own[i] for i in np.flatnonzero(stay).tolist()]
                    removed.append(total[-1] - len(own))
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return texts.join(removals, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the word sequences that the corpus repeats."""
    return remove_repeats(read(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
