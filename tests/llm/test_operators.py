"""The training-data operators on small rows made up for the tests, against plain Python."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from changeflow.llm import archives, bpe, chat, contamination, embeddings, language, licenses, quality, simhash, substrings
from tests.llm.brute import components, repeated_words, words_of

DOCUMENT = "doc_id long, text string, lang string, kept string, score double, words string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1.0, "y") for i, t in enumerate(texts)], DOCUMENT)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def numbered(prefix, n):
    return " ".join(f"{prefix}{i}" for i in range(n))


def test_repeats_are_removed_wherever_they_stand(spark):
    passage = numbered("p", 50)
    texts = [f"{numbered('a', 9)} {passage} end", f"start {passage}", None, "", passage[:60], numbered("u", 80), "x " * 90, numbered("u", 80)]
    got = by_id(substrings.remove_repeats(documents(spark, texts)))
    for i, left in enumerate(repeated_words(texts, substrings.WINDOW)):
        assert got[i].kept.decode() == " ".join(left), i
        assert got[i].n_removed == len((texts[i] or "").split()) - len(left)


def test_crowded_runs_give_the_same_result(spark, monkeypatch):
    texts = [f"{numbered(f'a{i}x', 20)} {numbered('p', 40)} {numbered(f'b{i}x', 20)}" for i in range(12)]
    monkeypatch.setattr(substrings, "CROWDED", 3)
    got = by_id(substrings.remove_repeats(documents(spark, texts)))
    assert all(got[i].kept.decode() == " ".join(left) for i, left in enumerate(repeated_words(texts, 35)))


def test_benchmark_phrases_and_their_words(spark):
    item, short = numbered("q", 14), "only three words"
    items = spark.createDataFrame([(10, item), (9, short), (3, None), (4, "?"), (5, item)], "item_id long, text string")
    texts = [f"A {item.upper()}, b", "so ONLY three-words!", None, "", numbered("q", 9), f"É {numbered('q', 10)}"]
    got = by_id(contamination.contamination(documents(spark, texts), items))
    assert [(got[i].n_hit, got[i]["items"]) for i in range(6)] == [(14, ["10", "5"]), (3, ["9"]), (0, []), (0, []), (0, []), (10, ["10", "5"])]
    assert [got[i].n_words for i in range(6)] == [16, 4, 0, 0, 9, 11]
    index = contamination.index_words(documents(spark, ["three only such words", "b a c", "a b a", "a a b"]))
    near = contamination.find_phrases(index, items, slack=2)
    assert [(r.item_id, r.exact) for r in near.collect()] == [(9, False)]
    twice = spark.createDataFrame([(1, "a a b")], "item_id long, text string")
    near = contamination.find_phrases(index, twice, slack=1)
    assert {(r.doc_id, r.exact) for r in near.collect()} == {(2, False), (3, True)}


def test_benchmark_phrases_match_plain_python(spark):
    rng = np.random.default_rng(7)
    draw = lambda longest: " ".join(rng.choice(["a", "b", "c", "D", "é"], rng.integers(0, longest), p=[0.5, 0.2, 0.1, 0.1, 0.1]))
    texts, questions = [None, *(draw(60) for _ in range(60))], [None, *(draw(9) for _ in range(25)), "zz a b"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = documents(spark, texts)
    got = by_id(contamination.contamination(rows.unionAll(rows.limit(20)), items, window=5))
    for i, text in enumerate(texts):
        words, hit, named = words_of(text), set(), set()
        for item, question in enumerate(questions):
            asked = words_of(question)
            for start in range(max(len(asked) - 5, 0) + 1 if asked else 0):
                phrase = asked[start : start + 5]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at : at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        named.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == (len(words), len(hit), sorted(named), bool(hit)), i


def test_license_phrases_labels_and_suppression(spark):
    texts = [
        "Released under the MIT License. Again: under the mit license",
        "Licensed under the Apache License, Version 2.0",
        "mit dem Hund",
        None,
        "SPDX-License-Identifier: BSD-3-Clause",
    ]
    got = by_id(licenses.scan(documents(spark, texts)))
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels, got[0].labels) == (2, 1, 6, "mit", "mit")
    assert (got[1].base_labels, got[1].labels) == ("apache-2", "apache-2")
    assert [(got[i].n_base, got[i].first_word, got[i].labels, got[i].score) for i in (2, 3)] == [(0, None, "", 0.0)] * 2
    assert got[4].labels == "bsd-3-clause" and got[4].score == 1.0
    assert len(licenses.rules()) > 300


@pytest.mark.parametrize(
    "labels, texts",
    [
        ("mit", ["SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"]),
        ("isc", ["SPDX-License-Identifier: ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the"]),
        ("zlib", ["SPDX-License-Identifier: Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and"]),
        ("postgresql", ["SPDX-License-Identifier: PostgreSQL"]),
        ("gpl", ["under the GNU General Public License.", "GPL"]),
        ("gpl-2", ["GPLv2", "GNU GPL v2 or later", "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"]),
        ("gpl-3", ["GNU General Public License v3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of"]),
        ("lgpl-2.1", ["SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL v2.1"]),
        ("lgpl-3", ["LGPL v3", "GNU Lesser General Public License, version 3"]),
        ("mpl-2", ["Mozilla Public License v2.0", "Mozilla Public License, v. 2.0"]),
        ("bsd", ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"]),
        ("bsd-3-clause", ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse"]),
        ("", ["We run Apache 2.4 on the server", "the EPL 2 0 win", "built under Apache 2.4"]),
        ("apache-2", ["Apache 2.0 license", "Apache License v2.0", "Licensed under Apache-2.0", "SPDX-License-Identifier: Apache-2.0"]),
        ("epl-2", ["Eclipse Public License 2.0", "under the EPL 2.0"]),
        ("bsd-3-clause", ["Neither the name of " + "holder " * 12 + "nor the names of its contributors may be used to endorse"]),
        ("unlicense", ["This is free and unencumbered software released into the public domain."]),
    ],
)
def test_license_statements_as_commonly_written(spark, labels, texts):
    got = by_id(licenses.scan(documents(spark, texts)))
    assert [got[i].labels for i in range(len(texts))] == [labels] * len(texts)


def test_languages_are_told_apart(spark):
    pools = {"en": ["the", "house", "with", "thing"], "de": ["der", "und", "nicht", "schön"]}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(pools[name], 12)), name) for i, name in enumerate(["en", "de"] * 60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = by_id(language.identify(documents(spark, ["the thing with the house", "nicht der schön", None, "", "12 !"]), model))
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert [got[i].accepted for i in range(5)] == [True, True, False, False, False]


def test_fingerprints_link_within_the_distance(spark):
    rng = np.random.default_rng(1)
    bits = [int(x) for x in rng.integers(-(1 << 62), 1 << 62, 400)]
    bits += [b ^ (1 << int(i)) ^ (1 << int(j)) ^ (1 << int(k)) for b, i, j, k in zip(bits[:150], *rng.integers(0, 62, (3, 150)))]
    entries = spark.createDataFrame(list(enumerate(bits)), "id long, bits long")
    links = [(r.a, r.b) for r in simhash.near_links(entries).collect()]
    near = [(i, j) for i in range(len(bits)) for j in range(i) if ((bits[i] ^ bits[j]) & (1 << 64) - 1).bit_count() <= 3]
    assert components(len(bits), links) == components(len(bits), near)
    got = by_id(simhash.near_duplicates(documents(spark, [None, "", "a b", "A  b", "c d e f"])))
    assert [got[i].component_id for i in range(5)] == [0, 0, 2, 2, 4]


def test_tokens_of_short_and_of_stitched_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "it's  \n\n fine 🚚", "word \n\n  and 12 " * 6000, "a" * 40_000 + " b", " " * 70_000 + "x"]
    got = by_id(bpe.decode_documents(bpe.encode_documents(documents(spark, texts), ranks), ranks))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == own.encode_ordinary(text or ""), i
        assert got[i].decoded.decode() == (text or "")


def test_white_space_at_the_cuts_of_long_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    cut = bpe.CHUNK_CHARS
    texts = [("ab cd " * 6000)[: cut - shift] + run + "Text it's " * 100 for run in ("\n", "\n\n", " \n ", "\n\n\n\n") for shift in range(6)]
    rows = documents(spark, texts)
    got = bpe.encode_documents(rows.unionAll(rows.filter("doc_id < 2")), ranks).collect()
    assert len(got) == len(texts) + 2
    assert all(np.frombuffer(row.ids, "<u4").tolist() == own.encode_ordinary(texts[row.doc_id]) for row in got)


def test_archives_share_long_payloads_and_look_up_urls(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://www.a.org/x", long), (2, "http://a.org/y?z=1", long), (3, None, None), (4, "http://[bad", "s"), (5, "http://a.org/y?z=1", "s")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = archives.archive(pages, str(tmp_path))
    got = by_id(archives.read_archives(directory, str(tmp_path)), "page_id")
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        1: ("revisit", 2, 1200), 2: ("response", None, 1200), 3: ("response", None, 0), 4: ("response", None, 1), 5: ("response", None, 1)
    }
    assert all(got[i].payload_digest == hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows)
    found = [archives.unpack(record) for record in archives.look_up(directory, str(tmp_path), "http://a.org/y?z=1")]
    assert [payload.decode() for _, _, payload in found] == [long, "s"]


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 12))
    x = np.concatenate([x, x[:120] + rng.normal(size=(120, 12)) * rng.uniform(0, 0.6, (120, 1)), x[:30] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0], []]
    got = by_id(embeddings.near_duplicates(spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")), "vec_id")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(len(x))] == components(len(x), zip(*np.nonzero(near)))
    assert all((got[900 + i].n_links, got[900 + i].component_id) == (0, 900 + i) for i in range(len(odd)))


def test_probes_find_the_pairs_at_the_least_cosine(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST", 60)
    rng = np.random.default_rng(4)
    x, aside = rng.normal(size=(2, 1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = np.where(np.arange(1500) % 3, 0.901, 0.899)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * aside]))]
    got = by_id(embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    found = np.array([[got[i].n_links, got[i + 1500].n_links, got[i + 1500].component_id == i] for i in range(1500)])
    assert not found[::3].any()
    linked = np.delete(found, np.s_[::3], axis=0)
    assert (linked == linked[:, :1]).all() and linked.mean() >= 0.99


def test_vectors_of_few_directions_lose_no_pair_between_lists(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST", 40)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1600, 6)) @ rng.normal(size=(6, 64)) + rng.normal(size=(1600, 64)) * 0.05
    got = by_id(embeddings.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")), "vec_id")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(len(x))] == components(len(x), zip(*np.nonzero(near)))


def test_a_larger_table_keeps_probes_few_and_shares_bounded(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    reach = embeddings.margin(0.9)
    monkeypatch.setattr(embeddings, "PROBES", 8)
    book = embeddings.fit(x, 100, reach)
    assert len(embeddings.visits(x[:2048], book.centres, reach)[0]) <= 8 * 2048
    monkeypatch.setattr(embeddings, "LIST", 40)
    monkeypatch.setattr(embeddings, "SHARE", 500)
    x = np.concatenate([x[:1200], x[:900] + rng.normal(size=(900, 32)) * rng.uniform(0, 0.12, (900, 1)), x[:50]])
    got = by_id(embeddings.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")), "vec_id")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(len(x))] == components(len(x), zip(*np.nonzero(near)))


def test_grades_follow_the_ratings(spark):
    rng = np.random.default_rng(3)
    marks = {0: "awful", 1: "!!", 2: ""}
    rows = [(i, " ".join(rng.choice(["one", "two", "three", "four"], 9)) + " " + marks[i % 3], i % 3) for i in range(300)]
    model = quality.train(spark.createDataFrame(rows, "doc_id long, text string, grade int"))
    got = by_id(quality.grade(documents(spark, ["one two awful", "one two !!", "one two three", None]), model))
    assert got[0].expected_grade < got[1].expected_grade < got[2].expected_grade
    assert not got[0].selected and got[2].selected and got[3].expected_grade is not None


@pytest.mark.parametrize(
    "record",
    [
        '{"messages":[{"role":"user","content":"a<b"},{"role":"assistant","content":"\\\\l </turn>"}]}',
        '{"conversations":[{"from":"human","value":"a<b"},{"from":"gpt","value":"\\\\l </turn>"}]}',
        '{"prompt":"a<b","response":"\\\\l </turn>"}',
        '{"instruction":"a<b","input":"","output":"\\\\l </turn>"}',
    ],
)
def test_layouts_become_the_same_turns(spark, record):
    rows = spark.createDataFrame([(1, record), (2, "no record"), (3, None)], "conv_id long, record string")
    out = chat.format_records(rows).select("conv_id", chat.read_turns(F.col("formatted"), F.col("mask")).alias("turns"))
    got = by_id(out, "conv_id")
    assert [tuple(t) for t in got[1].turns] == [("user", "a<b", False), ("assistant", "\\l </turn>", True)]
    assert not got[2].turns and not got[3].turns


def test_roles_keep_their_names_where_the_layout_has_its_own(spark):
    rows = spark.createDataFrame([(1, '{"messages":[{"role":"gpt","content":"a"}]}')], "conv_id long, record string")
    turns = chat.format_records(rows).select(chat.read_turns(F.col("formatted"), F.col("mask")).alias("turns")).first().turns
    assert [tuple(t) for t in turns] == [("gpt", "a", False)]


def test_repeated_pages_are_archived_once_each(spark, tmp_path):
    rows = [(1, "http://a.org/x", "y" * 1200), (2, "http://a.org/y", "y" * 1200)]
    pages = spark.createDataFrame([*rows, *rows], "page_id long, url string, html string")
    got = archives.read_archives(archives.archive(pages, str(tmp_path)), str(tmp_path)).collect()
    assert sorted((r.page_id, r.record_type) for r in got) == [(1, "revisit"), (1, "revisit"), (2, "response"), (2, "response")]


def test_texts_of_any_length_keep_their_turns(spark):
    # Made up: a text longer than JSON parsers take by default.
    rows = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"), F.expr("repeat(if(id = 0, 'ab\"c', ''), 5100000)").alias("text"))
    got = chat.conversation_digests(rows).first()
    assert (got.n_turns, got.loss_chars) == (1, 20_400_000)
    record = rows.select("conv_id", F.to_json(F.struct(F.lit("hi").alias("prompt"), F.col("text").alias("response"))).alias("record"))
    assert chat.format_records(record).select(F.char_length("formatted")).first()[0] > 20_400_000


def test_repeated_rows_are_one_document_of_the_corpus(spark, tmp_path):
    texts = [numbered(f"w{i}x", 60) for i in range(12)]
    documents(spark, [*texts]).unionAll(documents(spark, texts[:1])).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, numbered("q", 14))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text_sha256) for r in got) == [(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)]


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        substrings.remove_repeats(none), contamination.contamination(none, items), licenses.scan(none), simhash.near_duplicates(none),
        language.identify(none, language.train(none)), bpe.encode_documents(none, {b"a": 0}),
        embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        quality.grade(none, quality.train(spark.createDataFrame([], "doc_id long, text string, grade int"))),
    ]
    assert all(df.count() == 0 for df in results)
    assert by_id(contamination.contamination(documents(spark, ["a b"]), items))[0].n_words == 2


def test_words_are_runs_without_ascii_marks():
    assert words_of("É-É a_b C1") == ["É", "É", "a", "b", "c1"]
