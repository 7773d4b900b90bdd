"""BPE encoding and decoding of documents with the vocabulary and merges of a tokenizer file.

Texts are cut where no token can lie across (see ``fragments``), each distinct
fragment of a block of documents is encoded once, and the ids are joined. That equals
encoding the whole text, whatever its length, and the memory of a task is bounded by
a block of texts or one document.

The file describes a byte-level BPE tokenizer. Strings of its added tokens, such as
an end-of-text mark, become these tokens wherever a text holds them, as the
tokenizers library has it by default; truncation and padding are not used.

Nulls and empty texts have no tokens. Repeated rows are encoded each, with equal
results. Columns beside id and text are not read.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import fragments
from changeflow.llm.tables import read
from changeflow.llm.words import text_blocks, text_bytes

CACHED_FRAGMENTS = 200_000
ENCODED_AT_ONCE = 5_000


def byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def token_bytes(tokenizer: str) -> list[bytes]:
    """Each id's bytes, by a tokenizer file's text; ids without a token are empty."""
    described = json.loads(tokenizer)
    byte_of = byte_characters()
    entries = [(token, i) for token, i in described["model"]["vocab"].items()]
    entries += [(token["content"], token["id"]) for token in described["added_tokens"]]
    found = [b""] * (max((i for _, i in entries), default=-1) + 1)
    for token, i in entries:
        known = all(character in byte_of for character in token)
        found[i] = bytes(byte_of[character] for character in token) if known else token.encode()
    return found


def check_tokenizer(tokenizer: str) -> None:
    """Raise for a tokenizer whose results depend on more than the bytes beside a cut."""
    described = json.loads(tokenizer)
    model, splitter = described["model"], described["pre_tokenizer"] or {}
    plain = (
        model["type"] == "BPE"
        and not any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
        and splitter.get("type") == "ByteLevel"
        and not splitter.get("add_prefix_space")
        and not described["normalizer"]
        and not any(token[name] for token in described["added_tokens"] for name in ("single_word", "lstrip", "rstrip"))
    )
    if not plain:
        raise ValueError("a byte-level BPE tokenizer without normalizer, prefixes and stripping tokens is needed")


class FragmentEncoder:
    """Encodes columns of texts fragment by fragment, remembering fragments seen before."""

    def __init__(self, tokenizer: str, added_tokens: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        check_tokenizer(tokenizer)
        self._bpe = Tokenizer.from_str(tokenizer)
        self._bpe.no_truncation()
        self._bpe.no_padding()
        self._bpe.encode_special_tokens = not added_tokens
        described = json.loads(tokenizer)
        self._added = sorted((token["content"] for token in described["added_tokens"]), key=len, reverse=True) if added_tokens else []
        self._cuts = fragments.certain_cuts([token for token in token_bytes(tokenizer) if token])
        self._known: dict[bytes, bytes] = {}

    def _added_places(self, texts: pa.Array) -> np.ndarray | None:
        """First and last byte of every added token's string in the column's joined texts."""
        found = []
        if self._added:
            pattern = re.compile("|".join(map(re.escape, self._added)).encode())
            holds = pc.fill_null(pc.match_substring_regex(texts, "|".join(map(re.escape, self._added))), False)
            _, bounds = text_bytes(texts)
            for row in np.flatnonzero(np.asarray(holds)):
                for match in pattern.finditer(texts[int(row)].as_py().encode()):
                    found.append((bounds[row] + match.start(), bounds[row] + match.end()))
        return np.array(found) if found else None

    def token_ids(self, distinct: list[str]) -> list[list[int]]:
        """The ids of each fragment."""
        ids = []
        for start in range(0, len(distinct), ENCODED_AT_ONCE):  # the library keeps far more than the ids of what it encodes
            ids += [found.ids for found in self._bpe.encode_batch_fast(distinct[start : start + ENCODED_AT_ONCE], add_special_tokens=False)]
        return ids

    def _encode_fragments(self, distinct: list[bytes]) -> list[bytes]:
        """The ids of each fragment as little-endian unsigned 32-bit integers."""
        new = [fragment for fragment in distinct if fragment not in self._known]
        if len(self._known) + len(new) > CACHED_FRAGMENTS:
            self._known, new = {}, distinct
        encoded = self.token_ids([fragment.decode() for fragment in new])
        self._known.update((fragment, np.array(ids, "<u4").tobytes()) for fragment, ids in zip(new, encoded))
        return [self._known[fragment] for fragment in distinct]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids, as one binary value."""
        coded, rows = fragments.split(texts, self._cuts, self._added_places(texts))
        ids = pa.array(self._encode_fragments(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        return fragments.joined(ids, rows)


@lru_cache(maxsize=2)
def encoder(tokenizer: str, added_tokens: bool = True) -> FragmentEncoder:
    return FragmentEncoder(tokenizer, added_tokens)


@lru_cache(maxsize=2)
def _token_table(tokenizer: str) -> pa.Array:
    return pa.array(token_bytes(tokenizer), pa.large_binary())


def _readable(decoded: pa.Array) -> pa.Array:
    """Bytes as text; those that are no UTF-8 become replacement characters."""
    try:
        return decoded.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([value.decode(errors="replace") for value in decoded.to_pylist()], pa.large_string())


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) for every row; ``tokenizer`` is a tokenizer file's text."""
    check_tokenizer(tokenizer)
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in batches:
            for block in text_blocks(batch):
                ids = bpe.encode(block.column("text")).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The encoded rows with ``decoded``: the text of their tokens, special ones included."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_table(shared.value)
        for batch in batches:
            for block in text_blocks(batch, "ids"):
                raw, bounds = text_bytes(block.column("ids"))
                taken = tokens.take(pa.array(raw.view("<u4") if len(raw) else np.zeros(0, "<u4")))
                decoded = fragments.joined(taken, bounds // 4)
                yield pa.RecordBatch.from_arrays([*block.columns, _readable(decoded).cast(pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded string")


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return decode_documents(encode_documents(documents, tokenizer), tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by merges that stay within forced cuts."""
    return token_digests(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
