"""Grade the toxicity of documents by cumulative-link ordinal regression.

One set of word weights places a document on a line that ordered thresholds cut into grades:
0 for harmless documents, then 1 to 3. The likelihoods of passing each threshold add up to
the expected severity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.llm.features import BUCKETS, Sparse, batches, held_out, labelled_sample, row_sums, word_features
from rillflow.sources.tables import read_table

#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Strongly toxic distinct words from which a toxic document has grade 2, and grade 3.
GRADES = (3, 6)
#: Expected severity from which a document counts as toxic.
TOXIC = 0.25


class Ordinal(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def grades(features: Sparse, toxic: np.ndarray) -> np.ndarray:
    """Grades from labels that only say toxic or not.

    A toxic document's grade follows from how many of its distinct words are strong signs:
    in at least five toxic documents, and there 20 times as often as elsewhere.
    """
    each = np.repeat(toxic, np.diff(features.first))
    bad = np.bincount(features.index, each == 1, BUCKETS)
    good = np.bincount(features.index, each != 1, BUCKETS)
    share = lambda n, of: (n + 0.5) / (of + 1)
    strong = (bad >= 5) & (share(bad, (toxic == 1).sum()) > 20 * share(good, (toxic != 1).sum()))
    return np.where(toxic == 1, 1 + np.digitize(row_sums(strong[features.index] * 1.0, features.first), GRADES), 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(features: Sparse, grade: np.ndarray, *, epochs: int = 6, rate: float = 0.1, sparsity: float = 2e-4) -> Ordinal:
    """Maximum likelihood with adaptive steps; weights that the data don't need stay 0."""
    weights, thresholds = np.zeros(BUCKETS), np.array([2.0, 4.0, 6.0])
    seen = np.full(BUCKETS, 1e-4)
    for docs, f in batches(features, epochs):
        place = row_sums(weights[f.index], f.first)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(edges[grade[docs] + 1] - place), _sigmoid(edges[grade[docs]] - place)
        width = np.maximum(upper - lower, 1e-9)
        slope = 1 - upper - lower
        used, at = np.unique(f.index, return_inverse=True)
        step = np.bincount(at, np.repeat(slope, np.diff(f.first)), len(used)) / len(docs)
        seen[used] += step**2
        pace = rate / np.sqrt(seen[used])
        moved = weights[used] - pace * step
        weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        for k in range(len(thresholds)):
            pull = np.where(grade[docs] == k, -upper * (1 - upper), 0) + np.where(grade[docs] == k + 1, lower * (1 - lower), 0)
            thresholds[k] -= rate * np.clip((pull / width).mean(), -1, 1)
        thresholds = np.maximum.accumulate(thresholds + np.array([0, 1e-3, 2e-3]))
    return Ordinal(weights, thresholds)


def train(docs: DataFrame, labels: DataFrame, *, limit: int = TRAINING_ROWS) -> Ordinal:
    """Fit on ``labels.toxic`` of at most ``limit`` documents outside the held-out fifth."""
    features, toxic = labelled_sample(docs, labels, "toxic", word_features, limit)
    return fit(features, grades(features, toxic))


def grade_toxicity(docs: DataFrame, model: Ordinal, *, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 3) and ``grade`` (the likeliest) of every whole text.

    A null or empty text has no words and gets what the thresholds alone say.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        weights, thresholds = sent.value
        f = word_features(texts)
        beyond = _sigmoid(row_sums(weights[f.index], f.first)[:, None] - thresholds)
        likely = np.column_stack([np.ones(len(beyond)), beyond]) - np.column_stack([beyond, np.zeros(len(beyond))])
        return [beyond.sum(1), likely.argmax(1)]

    return add_columns(docs, "severity double, grade int", compute, text)


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected severity, likeliest grade, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return grade_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "severity", "grade", (F.col("severity") >= TOXIC).alias("toxic")
    )
