"""How two tokenizers cut the same texts, and which of their tokens belong together.

Tokenizer A is a byte-level BPE, B a sentence-piece BPE. Both see a text with a space
before it. Their tokens are intervals of its bytes. Sorted by start, with the running
maximum of their ends, intervals fall into groups: a new one begins where a start
reaches that maximum, which is where both tokenizers have a token end. Within a group,
tokens of A and B whose bytes overlap are linked. A link is as good as its pair of ids
is common in the whole corpus; the best links of a B id are those to the A id that it
is most often linked with (ties count as best).

Documents are taken in blocks. A block's distinct stretches of text, cut before spaces
where no token of either vocabulary lies across, are encoded and aligned once. For the
corpus counts a block asks with its distinct pairs only, so what is shuffled follows
the variety of the texts, not their length.

Texts that are null or empty, and texts whose tokens do not give back their bytes (as
those that hold B's own mark for a space), have no tokens and no groups. Repeated rows
count each. Columns beside id and text are not read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.llm import fragments
from changeflow.llm.bpe import SPLIT_PATTERN
from changeflow.llm.fragment_bpe import check_tokenizer, token_bytes, tokenizer_file
from changeflow.llm.tables import LARGE_ROWS, read, saved
from changeflow.llm.words import text_blocks

BLOCK_BYTES = 4_000_000
SPACE_MARK = "▁"

# A block of documents in one row: totals per document, links per stretch, uses per pair of ids.
_BLOCK = """block long, doc_id array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>, groups array<string>,
    stretches array<int>, codes array<int>, links array<int>, link_pairs array<int>, pairs array<long>, pair_uses array<long>"""
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the intervals by start, and in that order the number of each one's group."""
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    return order, np.cumsum(opens) - 1


def overlaps(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an A and a B interval that share a byte; each side is sorted and has no overlaps of its own."""
    first = np.searchsorted(b_ends, a_starts, side="right")
    count = np.searchsorted(b_starts, a_ends, side="left") - first
    a = np.repeat(np.arange(len(a_starts)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def written_groups(ids: np.ndarray, side: np.ndarray, group: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The groups between each two bounds as text, ``a1,a2|b1;a3|b2``; tokens come by group, then side."""
    mark = np.full(len(ids), ord(","), np.uint8)
    mark[:-1][side[:-1] < side[1:]] = ord("|")
    mark[:-1][group[:-1] < group[1:]] = ord(";")
    digits = len(str(int(ids.max(initial=0))))
    ids, places = ids.astype(np.int32), (10 ** np.arange(digits - 1, -1, -1)).astype(np.int32)
    signs = np.concatenate([(ids[:, None] // places % 10 + ord("0")).astype(np.uint8), mark[:, None]], axis=1)
    shown = np.ones(signs.shape, bool)
    shown[:, : digits - 1] = ids[:, None] >= places[:-1]
    shown[bounds[1:][bounds[1:] > bounds[:-1]] - 1, -1] = False
    offsets = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(signs[shown])])


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of so many values."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


class ByteEncoder:
    """Encodes stretches of text by the ranks of a byte-level vocabulary, whose ids follow the order of its merges."""

    def __init__(self, tokenizer: str):
        check_tokenizer(tokenizer)
        self.tokens = token_bytes(tokenizer)
        added = {token["id"] for token in json.loads(tokenizer)["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.tokens) if token and i not in added}
        self._bpe = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def token_ids(self, distinct: list[str]) -> list[list[int]]:
        return list(map(self._bpe.encode_ordinary, distinct))


class PieceEncoder:
    """Encodes stretches of text that begin with a space by a sentence-piece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [
            bytes([int(name[3:5], 16)]) if self._model.is_byte(i) and re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace(SPACE_MARK, " ").encode()
            for i, name in enumerate(names)
        ]
        self._space = [self._model.piece_to_id(SPACE_MARK)]

    def token_ids(self, distinct: list[str]) -> list[list[int]]:
        """The ids of each stretch; the model itself adds the first space."""
        encoded = self._model.encode([stretch[1:] for stretch in distinct], num_threads=1)
        return [ids or self._space for ids in encoded]


class Aligner:
    """Aligns blocks of texts by one tokenizer of each kind."""

    def __init__(self, tokenizer: str, model: bytes):
        self._encoders = [ByteEncoder(tokenizer), PieceEncoder(model)]
        self._tokens = [pa.array(encoder.tokens, pa.large_binary()) for encoder in self._encoders]
        self._sizes = [np.asarray(pc.binary_length(tokens)) for tokens in self._tokens]
        cuts = fragments.certain_cuts(*([token for token in encoder.tokens if token] for encoder in self._encoders)).reshape(256, 256)
        cuts[:, np.arange(256) != ord(" ")] = False
        self._cuts = cuts.ravel()

    def _encoded(self, which: int, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, each stretch's bounds among them, and which stretches the tokens give back."""
        found = self._encoders[which].token_ids(stretches.cast(pa.large_string()).to_pylist())
        bounds = np.zeros(len(found) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)), out=bounds[1:])
        ids = np.fromiter(chain.from_iterable(found), np.int64, bounds[-1])
        same = pc.equal(fragments.joined(self._tokens[which].take(pa.array(ids)), bounds), stretches)
        return ids, bounds, np.asarray(same)

    def align(self, texts: pa.Array, as_text: bool = True) -> dict[str, np.ndarray | pa.Array]:
        """The block's columns from ``n_a`` on; ``groups`` as text or as its SHA-256."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        coded, rows = fragments.split(spaced, self._cuts)
        stretches, codes = coded.dictionary, np.asarray(coded.indices)
        a_ids, a_bounds, a_same = self._encoded(0, stretches)
        b_ids, b_bounds, b_same = self._encoded(1, stretches)

        # rows whose tokens do not give back their text have no stretches
        failed = np.concatenate([[0], np.cumsum(~(a_same & b_same)[codes])])
        whole = failed[rows[1:]] == failed[rows[:-1]]
        count = np.where(whole, np.diff(rows), 0)
        codes = codes[np.repeat(whole, np.diff(rows))]

        a_ends, b_ends = np.cumsum(self._sizes[0][a_ids]), np.cumsum(self._sizes[1][b_ids])
        good = a_same & b_same
        # a stretch that one side does not give back lends no lengths: both sides are laid over the stretch's own place
        places = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(stretches)))])
        kept_a, kept_b = np.repeat(good, np.diff(a_bounds)), np.repeat(good, np.diff(b_bounds))
        a_of, b_of = np.repeat(np.arange(len(good)), np.diff(a_bounds)), np.repeat(np.arange(len(good)), np.diff(b_bounds))
        before = lambda ends, bounds: np.concatenate([[0], ends])[bounds[:-1]]
        a_ends = (a_ends - before(a_ends, a_bounds)[a_of] + places[a_of])[kept_a]
        b_ends = (b_ends - before(b_ends, b_bounds)[b_of] + places[b_of])[kept_b]
        a_ids, b_ids, a_of, b_of = a_ids[kept_a], b_ids[kept_b], a_of[kept_a], b_of[kept_b]
        a_starts, b_starts = a_ends - self._sizes[0][a_ids], b_ends - self._sizes[1][b_ids]

        side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        order, group = coalesce(np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends]), side)
        by_side = np.lexsort((side[order], group))
        order, group = order[by_side], group[by_side]
        ids, of = np.concatenate([a_ids, b_ids])[order], np.concatenate([a_of, b_of])[order]
        n = len(good)
        opens = np.ones(len(group), bool)
        opens[1:] = group[1:] > group[:-1]
        a, b = overlaps(a_starts, a_ends, b_starts, b_ends)
        pairs, link_pairs = np.unique(a_ids[a] << 32 | b_ids[b], return_inverse=True)
        uses = np.bincount(codes, minlength=n)
        per_document = lambda of_token: _sums(np.bincount(of_token, minlength=n)[codes], count)
        written = written_groups(ids, side[order], group, np.searchsorted(of, np.arange(n + 1))).cast(pa.string())
        bounds = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        groups = pc.binary_join(pa.ListArray.from_arrays(bounds, written.take(pa.array(codes))), ";")
        if not as_text:
            groups = pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups.to_pylist()])
        return {
            "n_a": per_document(a_of),
            "n_b": per_document(b_of),
            "n_groups": per_document(of[opens]),
            "n_links": per_document(a_of[a]),
            "groups": groups,
            "stretches": count,
            "codes": codes,
            "links": np.bincount(a_of[a], minlength=n),
            "link_pairs": link_pairs,
            "pairs": pairs,
            "pair_uses": np.bincount(link_pairs, uses[a_of[a]], minlength=len(pairs)),
        }


@lru_cache(maxsize=2)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def _row(columns: dict[str, np.ndarray | pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """One row whose lists are the given arrays."""
    arrays = []
    for field in schema:
        value = columns[field.name]
        if pa.types.is_list(field.type):
            value = value if isinstance(value, pa.Array) else pa.array(np.asarray(value).astype(field.type.value_type.to_pandas_dtype()))
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value))
        else:
            arrays.append(pa.array([value], field.type))
    return pa.RecordBatch.from_arrays(arrays, [field.name for field in schema])


def align_documents(documents: DataFrame, tokenizer: str, model: bytes, as_text: bool = True) -> DataFrame:
    """Each document's token, group and link counts, the worth of its links, and its groups.

    ``tokenizer`` is the text of a byte-level tokenizer file, ``model`` the bytes of a
    sentence-piece model. ``groups`` lists the ids of A and B by group: ``a1,a2|b1;a3|b2,b3``.
    That text is about three times as long as the document; without ``as_text``
    its SHA-256 is given instead.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer, model))
    block_schema = to_arrow_schema(StructType.fromDDL(_BLOCK))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch, limit=BLOCK_BYTES):
                columns = aligner.align(block.column("text"), as_text)
                yield _row({"block": number, "doc_id": block.column("doc_id"), **columns}, block_schema)
                number += 1

    names = StructType.fromDDL(_ALIGNED).names

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in batch.schema.names if name != "block"}
                codes, stretches, links = (np.asarray(row[name]) for name in ("codes", "stretches", "links"))
                worth = []
                for name in ("best", "total"):  # null if the block has no tokens
                    of_pair = np.zeros(0, np.int64) if row[name] is None else np.asarray(row[name])
                    worth.append(_sums(_sums(of_pair[np.asarray(row["link_pairs"])], links)[codes], stretches))
                counts = [row[name].cast(pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays([row["doc_id"], *counts, *map(pa.array, worth), row["groups"]], names)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = saved(texts.mapInArrow(align, _BLOCK), "aligned-blocks", LARGE_ROWS)
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_uses")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.pair_uses").alias("uses")
    )
    totals = asked.groupBy("pair").agg(F.sum("uses").alias("total"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))  # at most one row for each A id
    totals = totals.withColumn("best", (F.col("total") == F.max("total").over(of_b)).cast("long"))
    answers = (
        asked.select("block", "place", "pair")
        .join(totals, "pair")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("found"))
        .select("block", F.col("found.total").alias("total"), F.col("found.best").alias("best"))
    )
    return blocks.drop("pairs", "pair_uses").join(answers, "block", "left").mapInArrow(finish, _ALIGNED)


def alignment_digests(documents: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """The operator's counts, and its groups as a digest; empty without tokens."""
    return align_documents(documents, tokenizer, model, as_text=False).withColumnRenamed("groups", "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment between the two vocabularies in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment_digests(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), model)
