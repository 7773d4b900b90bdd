"""Phrases of benchmark items in a corpus, found through a stored positional inverted index.

The index holds a posting (term, document, place) for every word of the documents that an
item uses, or for every word, and can then answer any later benchmark. Every window of
``window`` consecutive item words is a phrase (an item of fewer words is one). Its words'
postings, less the word's place in the phrase, must meet at one start: the list of the
rarest word is intersected with that of the next, and what is left with all others. With
``slack``, a place also counts as near when all words of the phrase, each as often as in
the phrase, stand within that many words around it in any order.

Words are runs of characters other than ASCII marks, with A-Z in lower case. Null
and empty texts have none; such an item has no phrase, and neither has one without an id.
Repeated rows of a document are one document. Terms and phrases are broadcast in blocks of bounded size; a
usual benchmark is one block.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import read, saved

WINDOW = 10
BLOCK_ROWS = 50_000
# Documents are told apart by this many hash values where lists are cut to the documents in question.
DOCUMENT_GROUPS = 1 << 20
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text: Column) -> Column:
    """The words of a text, with only A-Z put in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _blocks(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """A saved table in parts of about ``BLOCK_ROWS`` rows, each to be broadcast."""
    parts = math.ceil(table.count() / BLOCK_ROWS) or 1
    for part in range(parts):
        yield F.broadcast(table.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == part))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionAll(part)
    return whole


def index_words(documents: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """The stored index: ``doc_id``, ``at`` and ``term``, for the words of ``items`` or for all.

    A null term marks the end of a text; its place is the number of words.
    """
    words = F.array_append(lower_words(F.col("text")), F.lit(None).cast("string"))
    postings = documents.select("doc_id", F.posexplode(words).alias("at", "term"))
    if items is not None:
        used = items.select(F.explode(lower_words(F.col("text"))).alias("used"))
        used = saved(used.unionAll(documents.sparkSession.range(1).select(F.lit(None).cast("string"))).distinct(), "terms")
        postings = _union([postings.join(block, F.col("term").eqNullSafe(F.col("used")), "left_semi") for block in _blocks(used, "used")])
    return saved(postings, "postings")


def _windows(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """``item_id`` and ``words`` of every phrase that may occur: count, term and place of each word, the rarest first."""
    texts = saved(items.filter("item_id is not null").select("item_id", "text", F.monotonically_increasing_id().alias("item")), "items")
    counts = index.filter("term is not null").groupBy("term").count()
    listed = texts.select("item_id", "item", F.posexplode(lower_words(F.col("text"))).alias("at", "term")).join(counts, "term", "left")
    item = Window.partitionBy("item")
    ahead = F.collect_list(F.struct("count", "term", "at")).over(item.orderBy("at").rowsBetween(0, window - 1))
    starts = listed.select("item_id", "at", ahead.alias("words"), F.count("*").over(item).alias("n")).filter(
        (F.col("at") <= F.greatest(F.col("n") - window, F.lit(0))) & F.forall("words", lambda w: w["count"].isNotNull())
    )
    ranked = F.array_sort(F.transform("words", lambda w: F.struct(w["count"], w["term"], (w["at"] - F.col("at")).alias("place"))))
    return saved(starts.select("item_id", ranked.alias("words")), "item-phrases")


def _standing(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of ``wanted`` whose ``term`` stands in ``doc_id`` at ``at``."""
    wanted = saved(wanted, "wanted-words")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(DOCUMENT_GROUPS))
    lists = index.join(F.broadcast(wanted.select("term").distinct()), "term", "left_semi").join(
        F.broadcast(wanted.select(group.alias("documents")).distinct()), group == F.col("documents"), "left_semi"
    )
    return wanted.join(lists, ["doc_id", "term", "at"], "left_semi")


def _near(places: DataFrame, index: DataFrame, block: DataFrame, window: int, slack: int) -> DataFrame:
    """The places around which all words of their phrase stand, in any order."""
    span = window + 2 * slack
    terms = F.transform("words", lambda w: w["term"])
    needed = F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.size(F.filter(terms, lambda other: other == t)).alias("times")))
    first, last = F.col("start") - slack, F.col("start") + F.size("words") + slack - 1
    wanted = (
        places.join(block, "phrase")
        .select("doc_id", "phrase", "start", first.alias("first"), last.alias("last"), F.size(needed).alias("terms"), F.explode(needed).alias("word"))
        .select("*", "word.*", F.explode(F.sequence(F.floor(F.col("first") / span), F.floor(F.col("last") / span))).alias("part"))
    )
    lists = index.select("doc_id", "term", F.col("at").alias("there"), F.floor(F.col("at") / span).alias("part"))
    return (
        wanted.join(lists, ["doc_id", "term", "part"])
        .filter(F.col("there").between(F.col("first"), F.col("last")))
        .groupBy("doc_id", "phrase", "start", "terms", "term", "times")
        .agg(F.count_distinct("there").alias("found"))
        .filter("found >= times")
        .groupBy("doc_id", "phrase", "start", "terms")
        .count()
        .filter(F.col("count") == F.col("terms"))
        .select("doc_id", "phrase", "start")
    )


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """One row per match: ``doc_id``, ``item_id``, ``start``, ``length`` and ``exact``."""
    windows = _windows(items, index, window)
    phrases = saved(windows.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), "phrases")
    found = []
    for block in _blocks(phrases, "phrase"):
        rarest, size = F.col("words")[0], F.size("words")
        second = F.col("words")[F.least(size, F.lit(2)) - 1]
        others = F.when(size > 2, F.slice("words", 3, F.greatest(size - 2, F.lit(0)))).otherwise(F.slice("words", 1, 1))
        start = F.col("at") - rarest["place"]
        met = index.join(block.withColumn("rarest", rarest["term"]), F.col("term") == F.col("rarest")).withColumn("start", start)
        pairs = met.filter("start >= 0").select("doc_id", "phrase", "start", second["term"].alias("term"), (F.col("start") + second["place"]).alias("at"))
        rest = (
            _standing(pairs, index)
            .select("doc_id", "phrase", "start")
            .join(block.select("phrase", others.alias("others")), "phrase")
            .select("doc_id", "phrase", "start", F.size("others").alias("n"), F.explode("others").alias("word"))
            .select("doc_id", "phrase", "start", "n", "word.term", (F.col("start") + F.col("word.place")).alias("at"))
        )
        whole = _standing(rest, index).groupBy("doc_id", "phrase", "start", "n").agg(F.count_distinct("at").alias("standing"))
        exact = whole.filter("standing = n").select("doc_id", "phrase", "start", F.lit(True).alias("exact"))
        if slack:
            near = _near(met.select("doc_id", "phrase", "start"), index, block, window, slack)
            exact = near.join(exact, ["doc_id", "phrase", "start"], "left").fillna(False, ["exact"])
        found.append(exact)
    return (
        _union(found)
        .join(phrases, "phrase")
        .join(windows.distinct(), "words")
        .select("doc_id", "item_id", "start", F.size("words").alias("length"), "exact")
    )


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words hit by phrases of ``items``, and which items, for every document."""
    index = index_words(documents, items)
    hits = saved(find_phrases(index, items, window), "matches")
    covered = (
        hits.select("doc_id", "start", "length")
        .distinct()
        .select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("at"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_hit"))
    )
    named = (
        hits.select("doc_id", F.col("item_id").cast("string").alias("item"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    return (
        index.filter("term is null")
        .groupBy("doc_id")
        .agg(F.max("at").cast("long").alias("n_words"))
        .join(covered, "doc_id", "left")
        .join(named, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items found in it."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated"
    )
