"""Quality grades of documents by ordinal cumulative-link regression.

Graded ratings (0 worst) share one weight per hashed text feature; ordered
thresholds on the weighted sum separate the grades: P(grade <= k) =
sigmoid(threshold_k - sum). Features are the distinct words of a text, whatever
their case, the marks between words, and whether words are written in capitals.
The model gives an expected grade and the probability of the top grade, by
which documents are selected.

A null or empty text has no features and gets what the thresholds alone say.
Without ratings every document has the expected grade 0 and is not selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.tables import labelled_sample, read
from changeflow.llm.words import text_blocks, text_bytes, word_hashes, words

SAMPLE_PER_GRADE = 1500
FEATURES = 4096
EPOCHS = 40
LEAST_TAIL = 0.2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CAPITAL = np.uint64(0xC0FFEE)


@dataclass(frozen=True)
class GradeModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and 64-bit hashes of the distinct features of each text, rows ascending."""
    raw, bounds = text_bytes(texts)
    lower = _LOWER[raw]
    found = []
    for breaks in (_NO_LETTER, ~_NO_LETTER):
        starts, ends, rows = words(lower, bounds, breaks)
        found.append((np.repeat(np.arange(len(texts)), np.diff(rows)), word_hashes(lower, starts, ends)))
        if breaks is _NO_LETTER and len(starts):
            capitals = np.concatenate([[0], np.cumsum((raw >= 65) & (raw <= 90))])
            shouted = (ends - starts > 3) & (capitals[ends] - capitals[starts] == ends - starts)
            row = found[0][0][shouted]
            found.append((row, np.full(len(row), _CAPITAL)))
    row, hashed = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    order = np.lexsort((hashed, row))
    row, hashed = row[order], hashed[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])
    return row[new], hashed[new]


def _in_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of many texts, found in blocks so that memory follows their distinct features, not their bytes."""
    rows, hashes, start = [], [], 0
    for block in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"])):
        row, hashed = features(block.column("text"))
        rows.append(row + start)
        hashes.append(hashed)
        start += block.num_rows
    return np.concatenate(rows), np.concatenate(hashes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: pa.Array, grades: np.ndarray) -> GradeModel:
    """Thresholds start apart and are kept in order; only features that tell grades apart get a weight."""
    if not len(grades):
        return GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    row, hashed = _in_blocks(texts)
    known, column = np.unique(hashed, return_inverse=True)
    top = int(grades.max())
    share = np.stack([np.bincount(column[grades[row] == g], minlength=len(known)) / max(1, (grades == g).sum()) for g in range(top + 1)])
    chosen = np.sort(np.argsort(share.min(axis=0) - share.max(axis=0), kind="stable")[:FEATURES])
    x = np.zeros((len(grades), len(chosen)), np.float32)
    place = np.searchsorted(chosen, column)
    used = (place < len(chosen)) & (chosen[np.minimum(place, len(chosen) - 1)] == column)
    x[row[used], place[used]] = 1
    rng = np.random.default_rng(10)
    weights, thresholds = np.zeros(len(chosen)), np.arange(top) - (top - 1) / 2.0
    for epoch in range(EPOCHS):
        rate = 0.05 * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(len(grades)), max(1, len(grades) // 32)):
            total, y = x[batch] @ weights, grades[batch]
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            above, below = _sigmoid(edges[y + 1] - total), _sigmoid(edges[y] - total)
            slope_above, slope_below = above * (1 - above), below * (1 - below)
            inside = np.maximum(above - below, 1e-6)
            weights -= rate * (x[batch].T @ ((slope_above - slope_below) / inside) / len(batch) * 8 + 0.002 * weights)
            for k in range(top):
                gradient = (slope_below / inside)[y == k + 1].sum() - (slope_above / inside)[y == k].sum()
                thresholds[k] -= rate * gradient / len(batch)
            thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-3)
    return GradeModel(known[chosen], weights, thresholds)


def train(rated: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """Fit on about ``per_grade`` rows of ``text`` and ``grade`` for each grade."""
    rows = labelled_sample(rated, "grade", per_grade, F.col("doc_id")).select("text", "grade").toArrow()
    return fit(rows.column("text").combine_chunks(), np.asarray(rows.column("grade"), np.int64))


def grade(documents: DataFrame, model: GradeModel, least_tail: float = LEAST_TAIL) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_probability`` and ``selected`` for every row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows in text_blocks(batch):
                total = np.zeros(rows.num_rows)
                if len(model.features):
                    row, hashed = features(rows.column("text"))
                    place = np.minimum(np.searchsorted(model.features, hashed), len(model.features) - 1)
                    weight = np.where(model.features[place] == hashed, model.weights[place], 0)
                    total = np.bincount(row, weight, minlength=rows.num_rows)
                above = 1 - _sigmoid(model.thresholds[None, :] - total[:, None])
                tail = above[:, -1] if above.shape[1] else np.zeros(rows.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= least_tail)],
                    ["doc_id", "expected_grade", "top_probability", "selected"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, expected_grade double, top_probability double, selected boolean"
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document; ratings are 0 for toxic, 1 for poor and 2 for good ones."""
    documents = read(spark, folder, "documents")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = documents.select("doc_id", "text").join(
        read(spark, folder, "labels").select("doc_id", rating.alias("grade")), "doc_id"
    )
    return grade(documents, train(rated))
