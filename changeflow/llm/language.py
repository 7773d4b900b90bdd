"""Language identification with averaged subword embeddings.

A document is the average of the embeddings of its subwords: runs of two to
four bytes inside its words, word edges included, hashed into buckets. A linear
softmax on that average gives the language. Both parts are trained together by
stochastic gradient descent in numpy on a sample of labelled documents.
Since both are linear, the trained model is one table of a score per bucket and
language, so a prediction is a sum of table rows over the whole text.

Scores are calibrated with a temperature fitted on documents set aside from the
sample. A prediction is accepted unless its calibrated probability lies below
almost all of theirs. A null text and one without letters are ``und`` with score
0 and are not accepted. Without labelled rows every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.tables import labelled_sample, read
from changeflow.llm.words import text_blocks, text_bytes

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 500
BUCKET_BITS = 13
DIMENSIONS = 16
EPOCHS = 30
# How far from chance towards certainty the best language must be, unless known documents are less sure.
LEAST_ABOVE_CHANCE = 0.2

_LETTERS = np.full(256, 32, np.uint8)
for _low, _high in ((65, 90), (97, 122), (128, 255)):
    _LETTERS[_low : _high + 1] = np.arange(_low, _high + 1)
_LETTERS[65:91] += 32
_HAS_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    scores: np.ndarray
    least: float


def subwords(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length: bucket numbers and the row each belongs to, rows ascending.

    Rows are kept apart by treating their first byte's left side as a word edge.
    """
    text = _LETTERS[raw].astype(np.uint32)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    gap = text == 32
    for length in (2, 3, 4):
        n = len(text) - length + 1
        if n <= 0:
            continue
        gram = np.zeros(n, np.uint32)
        for i in range(length):
            gram = (gram << np.uint32(8)) | text[i : n + i]
        usable = row[:n] == row[length - 1 :]
        for i in range(1, length - 1):
            usable &= ~gap[i : n + i]
        usable &= ~(gap[:n] & gap[length - 1 :])
        hashed = (gram[usable] ^ np.uint32(length)) * np.uint32(2654435761)
        hashed ^= hashed >> np.uint32(15)
        yield (hashed * np.uint32(2246822519)) >> np.uint32(32 - BUCKET_BITS), row[:n][usable]


def _counts(texts: pa.Array) -> np.ndarray:
    """Share of each bucket among a text's subwords, one row per text."""
    out = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for i in range(len(texts)):
        for buckets, _ in subwords(*text_bytes(texts.slice(i, 1))):
            out[i] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, labels: list[str]) -> LanguageModel:
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), 1.0)
    rng = np.random.default_rng(5)
    x, y = _counts(texts), np.searchsorted(languages, labels)
    order = rng.permutation(len(y))
    aside, train = order[: len(y) // 5], order[len(y) // 5 :]
    embed = rng.normal(0, 0.1, (x.shape[1], DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = 1 - epoch / EPOCHS
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            mean = x[batch] @ embed
            error = _softmax(mean @ weights)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            step = x[batch].T @ (error @ weights.T)
            weights -= rate * mean.T @ error
            embed -= 50 * rate * step
    scores = embed @ weights
    if not len(aside):
        return LanguageModel(languages, scores, 0.0)
    logits = x[aside] @ scores
    loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(aside)), y[aside]] + 1e-12).mean()
    temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0), key=loss)
    sure = _softmax(logits * temperature).max(axis=1)
    least = 1 / len(languages) + LEAST_ABOVE_CHANCE * (1 - 1 / len(languages))
    return LanguageModel(languages, scores * np.float32(temperature), min(least, float(np.quantile(sure, 0.001))))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` rows of ``text`` and ``lang`` for each language."""
    sample = labelled_sample(labelled.filter(F.col("text").isNotNull()), "lang", per_language, F.col("doc_id"))
    rows = sample.select("text", "lang").toArrow()
    return fit(rows.column("text").combine_chunks(), rows.column("lang").to_pylist())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows' ``doc_id`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, scores = shared.value.languages, shared.value.scores
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for rows in text_blocks(batch):
                n = rows.num_rows
                total, seen = np.zeros((n, len(languages))), np.zeros(n)
                for buckets, row in subwords(*text_bytes(rows.column("text"))):
                    seen += np.bincount(row, minlength=n)
                    for k in range(len(languages)):
                        total[:, k] += np.bincount(row, scores[:, k][buckets], minlength=n)
                known = np.asarray(rows.column("lettered")) & bool(languages)
                best, sure = np.full(n, len(languages)), np.zeros(n)
                if languages:
                    chance = _softmax(total / np.maximum(seen, 1)[:, None])
                    best, sure = np.where(known, chance.argmax(axis=1), best), np.where(known, chance.max(axis=1), 0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure), pa.array(known & (sure >= shared.value.least))],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    lettered = F.coalesce(F.col("text").rlike(_HAS_LETTER), F.lit(False)).alias("lettered")
    return documents.select("doc_id", "text", lettered).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on the others than the held-out quarter."""
    documents = read(spark, folder, "documents")
    model = train(documents.filter(~held_out()))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
