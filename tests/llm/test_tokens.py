"""Fragment tokenization and tokenizer alignment against the public libraries on whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeflow.llm import alignment, fragment_bpe

SCHEMA = "doc_id long, text string, ids string, decoded string, block long"

# Made up: pieces that sit badly at cuts, in any order.
PIECES = [
    "a", "b", "re", "s", "'", "'s", "'re", " ", "  ", "\n", "\t", " ", "　", " ", "é", "ж", "中", "1", "23", ".", "!", "§", "—",
    "<|endoftext|>", "<|", "|>", "endoftext", "\x1c", "\x85", "🚚", "The", "http://", "_", "́", "\x00", "<0x41>", "<s>", "</s>", "word word",
]


@pytest.fixture(scope="module")
def tokenizer():
    return fragment_bpe.tokenizer_file("byte_bpe_50k.json")


def texts(seed, n):
    rng = random.Random(seed)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(20))) for _ in range(n)]
    return [None, "", " ", "   ", "x ", "a" * 50_000 + " b", " " * 30_000 + "x", "it's  \n\n fine " * 4000, *made]


def rows(spark, values):
    return spark.createDataFrame([(i, text, "x", "y", 3) for i, text in enumerate(values)], SCHEMA)


def test_fragments_give_the_ids_of_whole_texts(spark, tokenizer):
    values = texts(1, 3000)
    whole = Tokenizer.from_str(tokenizer)
    documents = rows(spark, values)
    got = fragment_bpe.token_digests(documents.unionAll(documents.filter("doc_id < 20")), tokenizer).collect()
    assert len(got) == len(values) + 20
    for row in got:
        ids = whole.encode(values[row.doc_id] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), whole.decode(ids, skip_special_tokens=False).encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests], values[row.doc_id]


def test_ids_that_are_no_text_decode_like_the_library(spark, tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    rng = random.Random(3)
    lists = [[rng.randrange(256) for _ in range(rng.randrange(12))] for _ in range(300)]
    encoded = spark.createDataFrame([(i, bytearray(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(lists)], "doc_id long, ids binary")
    got = {row.doc_id: row.decoded for row in fragment_bpe.decode_documents(encoded, tokenizer).collect()}
    assert [got[i] for i in range(300)] == [whole.decode(ids, skip_special_tokens=False) for ids in lists]


def test_other_kinds_of_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        fragment_bpe.encode_documents(rows(spark, []), fragment_bpe.tokenizer_file("word_bpe_49k.json"))


def aligned(values, tokenizer, model):
    """Per text: (n_a, n_b, groups, links by pair), token by token."""
    a_tokens = fragment_bpe.token_bytes(tokenizer)
    a = Tokenizer.from_str(tokenizer)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model)
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for text in values:
        spaced = (" " + text).encode() if text else b""
        sides = []
        for ids, token in ((a.encode(spaced.decode(), add_special_tokens=False).ids, a_tokens.__getitem__), (b.encode(text or ""), piece)):
            place, spans = 0, []
            for i in ids:
                spans.append((place, place + len(token(i)), i))
                place += len(token(i))
            sides.append(spans if b"".join(map(token, ids)) == spaced else None)
        if None in sides or not text:
            out.append((0, 0, [], Counter()))
            continue
        cuts = sorted({end for _, end, _ in sides[0]} & {end for _, end, _ in sides[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for first, end, i in side if start <= first and end <= cut) for side in sides))
            start = cut
        links = Counter((i, j) for f, e, i in sides[0] for g, h, j in sides[1] if f < h and g < e)
        out.append((len(sides[0]), len(sides[1]), groups, links))
    return out


def test_alignment_equals_a_token_by_token_version(spark, tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    # Made up: the last texts hold the second tokenizer's own mark for a space.
    values = [None, "", " ", "   ", "x ", "The words, twice. The words, twice.", "naïve 🚚🚚 中文 text", "a▁b", "▁", *texts(2, 400)[8:]]
    wanted = aligned(values, tokenizer, model)
    total = Counter()
    for *_, links in wanted:
        total.update(links)
    best = {}
    for (_, j), n in total.items():
        best[j] = max(n, best.get(j, 0))
    documents = rows(spark, values).repartition(3)
    got = {row.doc_id: row for row in alignment.alignment_digests(documents, tokenizer, model).collect()}
    assert len(got) == len(values)
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), links.total()), values[i]
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else ""), values[i]
        assert row.count_sum == sum(n * total[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if total[pair] == best[pair[1]])
    shown = {row.doc_id: row.groups for row in alignment.align_documents(documents, tokenizer, model).collect()}
    assert [shown[i] for i in range(len(values))] == [";".join(groups) for _, _, groups, _ in wanted]


def test_tables_without_texts(spark, tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    for values in ([], [None, ""]):
        assert fragment_bpe.token_digests(rows(spark, values), tokenizer).filter("n_tokens = 0").count() == len(values)
        assert alignment.alignment_digests(rows(spark, values), tokenizer, model).filter("groups_sha256 = '' and n_best = 0").count() == len(values)
