"""A training corpus from raw documents, in stages that each keep their result as Parquet.

Each stage takes the documents that the one before it kept. ``run`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import bpe, contamination, language, simhash, substrings
from changeflow.llm.tables import read, saved


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told with confidence, by a model trained on the labelled ones; all of them without labels."""
    model = language.train(docs)
    if not model.languages:
        return docs
    told = language.identify(docs, model).filter("accepted").select("doc_id")
    return docs.join(told, "doc_id", "left_semi")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, as one row however often it is repeated."""
    kept = simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that the corpus repeats; texts without any are left as they are."""
    cut = substrings.remove_repeats(docs).filter("n_removed > 0").select("doc_id", F.col("kept").cast("string").alias("_text_left"))
    text = F.coalesce("_text_left", "text")
    return docs.join(cut, "doc_id", "left").select(
        *(
            text.alias("text") if name == "text" else F.char_length(text).cast(kind).alias(name) if name == "n_chars" else F.col(name)
            for name, kind in docs.dtypes
        )
    )


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    clean = contamination.contamination(docs, read(spark, sf_dir, "benchmark")).filter(~F.col("contaminated")).select("doc_id")
    return docs.join(clean, "doc_id", "left_semi")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their number, after a check that they decode to the text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256")
    )
    encoded = saved(encoded, "encoded-documents")
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    lost = texts.join(encoded.select("doc_id", "text_sha256"), ["doc_id", "text_sha256"], "left_anti").select("doc_id").limit(5).collect()
    if lost:
        raise ValueError(f"tokens do not give back the text of documents {[row.doc_id for row in lost]}")
    return encoded


STAGES = [
    ("language identification", languages),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
