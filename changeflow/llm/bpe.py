"""Byte-level BPE encoding and decoding of whole documents.

A document up to ``CHUNK_CHARS`` long is pre-tokenised and encoded where it
lies. A longer one is cut into chunks that overlap, and the chunks are
pre-tokenised in parallel. Two neighbours are stitched at the first place in
their overlap where both have a pre-token boundary: from there on the split
pattern, which never looks back, gives both the same pre-tokens. Each chunk then
encodes the text between its two stitches, and the pieces' ids are joined in
order. Two more characters stay in view there: white space before a word is cut
one character early, so how a run of it ends shows only behind its last
character. A document with an overlap that has no common boundary is encoded whole.

Nulls and empty texts have no tokens. Rows that repeat a document are encoded
each, with equal results. Columns beside id and text are not read.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import read

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
LOOK_AHEAD = 2
CACHED_PIECES = 200_000
LONG_KEY = "struct<doc_id: long, text_sha256: string, copies: long>"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: each token's bytes and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Encodes pre-tokens by rank, remembering those seen before; decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile(SPLIT_PATTERN)
        self._known: dict[str, bytes] = {}
        self._tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    def boundaries(self, text: str) -> list[int]:
        return [match.end() for match in self._split.finditer(text)]

    def encode(self, text: str, length: int | None = None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, of the pieces in the first ``length`` characters."""
        known, out = self._known, []
        pieces = self._split.findall(text)
        if length is not None:
            left = len(text)
            while pieces and left > length:
                left -= len(pieces.pop())
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self._bpe.encode_ordinary(piece), "<u4").tobytes()
                if len(known) >= CACHED_PIECES:
                    known.clear()
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(vocabulary: tuple[tuple[bytes, int], ...]) -> Encoder:
    return Encoder(dict(vocabulary))


def _chunks(long: DataFrame) -> DataFrame:
    """One row per chunk: the chunk's number, where it begins, and its text with the overlap."""
    last = F.floor((F.char_length("text") - 1) / CHUNK_CHARS)
    numbered = long.select("doc_id", "copies", "text", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk"))
    return numbered.select(
        F.struct("doc_id", F.sha2("text", 256).alias("text_sha256"), "copies").alias("doc_id"),
        "chunk",
        F.substring("text", F.col("chunk") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("text"),
    )


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) for every row."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                ends = [0, *encoder.boundaries(text)]
                heads.append([end for end in ends if end < OVERLAP_CHARS])
                tails.append([end - CHUNK_CHARS for end in ends if CHUNK_CHARS <= end < CHUNK_CHARS + OVERLAP_CHARS - 1])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, kind), pa.array(tails, kind)], ["doc_id", "chunk", "text", "head", "tail"]
            )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = list(map(encoder.encode, rows.column("text").to_pylist(), rows.column("length").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("chunk"), pa.array(ids, pa.binary())], ["doc_id", "chunk", "ids"]
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > CHUNK_CHARS
    # equal rows of a long text are encoded once; texts that share an id are kept apart by their digest
    long = texts.filter(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    chunked = (
        _chunks(long)
        .repartition("doc_id", "chunk")
        .mapInArrow(boundaries, f"doc_id {LONG_KEY}, chunk int, text string, head array<int>, tail array<int>")
    )
    order = Window.partitionBy("doc_id").orderBy("chunk")
    common = lambda a, b: F.array_min(F.array_intersect(a, b))
    stitched = chunked.select(
        "doc_id",
        "chunk",
        "text",
        F.when(F.col("chunk") == 0, 0).otherwise(common(F.lag("tail").over(order), F.col("head"))).alias("begin"),
        F.lead("chunk").over(order).isNull().alias("is_last"),
        common(F.col("tail"), F.lead("head").over(order)).alias("next_begin"),
    ).withColumn("end", F.when(F.col("is_last"), F.char_length("text")).otherwise(F.col("next_begin") + CHUNK_CHARS))
    whole = Window.partitionBy("doc_id")
    stitched = stitched.withColumn("parted", F.max(F.col("begin").isNull() | F.col("end").isNull()).over(whole))
    pieces = stitched.select(
        "doc_id",
        "chunk",
        F.when(~F.col("parted"), F.expr(f"substring(text, begin + 1, end - begin + {LOOK_AHEAD})"))
        .when(
            F.col("chunk") == 0,
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.when(F.col("parted"), F.struct("chunk", "text"))).over(whole)),
                    lambda x: F.substring(x["text"], F.lit(1), F.lit(CHUNK_CHARS)),
                ),
                "",
            ),
        )
        .otherwise("")
        .alias("text"),
        F.when(~F.col("parted"), F.expr("cast(end - begin as int)")).alias("length"),
    )
    encoded = (
        pieces.mapInArrow(encode, f"doc_id {LONG_KEY}, chunk int, ids binary")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
        .select("doc_id.*", F.expr("unhex(array_join(transform(parts, x -> hex(x.ids)), ''))").alias("ids"))
        .select("doc_id", "ids", F.explode(F.expr("sequence(1L, copies)")))
        .select("doc_id", "ids")
    )
    short = texts.filter(~is_long).select("doc_id", F.lit(0).alias("chunk"), "text", F.lit(None).cast("int").alias("length"))
    return short.mapInArrow(encode, "doc_id long, chunk int, ids binary").select("doc_id", "ids").unionByName(encoded)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The encoded rows with ``decoded``: the bytes of their tokens, joined."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [encoder.decode(ids) for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks(vocabulary_path)
    return decode_documents(encode_documents(documents, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
