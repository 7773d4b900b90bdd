"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits: a bit is set if it is set in over half the hashes of
the document's word shingles. Documents are linked when their fingerprints
differ in at most ``distance`` bits.

All linked pairs are found exactly. Two fingerprints that differ in three bits
differ in at most one bit in one of their halves, so there is a tree for each
half, searched with half the distance. At each level of a tree a
vantage point parts the fingerprints into those within a Hamming radius of it and
those beyond. By the triangle inequality a near neighbour can lie on the other
side only if the fingerprint is within the search distance of the border; then
it visits both sides. Every leaf is a shard, in which its own
fingerprints are compared with them and its visitors. The number of levels follows
from the number of distinct fingerprints; a shard that holds more than its share
is parted further in its task.

Equal fingerprints are one entry from the start. A null or empty text has the
fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import components, local_components
from changeflow.llm.tables import read, saved

SHINGLE_WORDS = 3
BIT_DISTANCE = 3
HASH_SEED = 42
SHARD = 2000
MOST_LEVELS = 60

_VANTAGE = np.random.default_rng(6).integers(0, 1 << 32, (2, MOST_LEVELS), dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: words parted by ASCII white space, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_buffer().to_pybytes(), shingle_words) if text.is_valid else 0 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


def place(half: np.ndarray, tree: int, levels: range, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, leaves and whether the leaf is the row's own, for all leaves a search visits."""
    row, leaf, home = np.arange(len(half)), np.zeros(len(half), np.int64), np.ones(len(half), bool)
    for level in levels:
        away = np.bitwise_count(half[row] ^ _VANTAGE[tree, level]).astype(np.int64)
        beyond = away > 16
        both = np.where(beyond, away - reach <= 16, away + reach > 16)
        leaf = leaf * 2 + beyond
        row, home, leaf = (np.concatenate(x) for x in ((row, row[both]), (home, np.zeros(both.sum(), bool)), (leaf, leaf[both] ^ 1)))
    return row, leaf, home


def near_pairs(bits: np.ndarray, home: np.ndarray, tree: int, level: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within ``distance`` bits, at least one of them at home; large shards are parted on."""
    own = np.flatnonzero(home)
    if len(own) > 2 * SHARD and level < MOST_LEVELS:
        half = (bits >> np.uint64(32 * tree)) & np.uint64(0xFFFFFFFF)
        row, side, stays = place(half, tree, range(level, level + 1), distance // 2)
        for s in (0, 1):
            there = side == s
            for a, b in near_pairs(bits[row[there]], home[row[there]] & stays[there], tree, level + 1, distance):
                yield row[there][a], row[there][b]
        return
    step = max(1, 4_000_000 // max(1, len(bits)))
    for start in range(0, len(own), step):
        a, b = np.nonzero(np.bitwise_count(bits[own[start : start + step], None] ^ bits[None, :]) <= distance)
        yield own[start + a], b


def near_links(entries: DataFrame, distance: int = BIT_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all ``id`` whose ``bits`` are within ``distance``, fewest possible per shard."""
    levels = max(0, min(MOST_LEVELS - 20, math.ceil(math.log2(max(1, entries.count()) / SHARD))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.asarray(batch.column("bits")).view(np.uint64)
            for tree in (0, 1):
                row, leaf, home = place((bits >> np.uint64(32 * tree)) & np.uint64(0xFFFFFFFF), tree, range(levels), distance // 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * 2 + tree), batch.column("id").take(pa.array(row)), batch.column("bits").take(pa.array(row)), pa.array(home)],
                    ["shard", "id", "bits", "home"],
                )

    def link(shard: pa.Table) -> pa.Table:
        ids, bits = np.asarray(shard.column("id")), np.asarray(shard.column("bits")).view(np.uint64)
        label = np.arange(len(ids))
        for a, b in near_pairs(bits, np.asarray(shard.column("home")), int(shard.column("shard")[0].as_py() % 2), levels, distance):
            label = local_components(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, label]))
        tied = label != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[label[tied]]})

    shards = entries.select("id", "bits").mapInArrow(visit, "shard long, id long, bits long, home boolean")
    return shards.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = BIT_DISTANCE) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest linked ``doc_id``, for every row."""
    prints = saved(fingerprints(documents, shingle_words), "fingerprints")
    entries = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    found = components(near_links(saved(entries, "entries"), distance))
    grouped = entries.join(found, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(grouped, "bits").select("doc_id", "bits", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of near copies of every document."""
    return near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
