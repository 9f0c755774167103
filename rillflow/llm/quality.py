"""Score documents for quality with a factorisation machine.

Besides a weight, every feature has a short vector; the product of two vectors weighs the
pair. All pairs are summed in linear time: half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.llm.features import (
    BUCKETS,
    MEASURES,
    STEPS,
    Sparse,
    batches,
    held_out,
    labelled_sample,
    quality_features,
    row_sums,
)
from rillflow.sources.tables import read_table

#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 12_000
#: Documents that score lower are rejected.
THRESHOLD = 0.3


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _values(first: np.ndarray) -> np.ndarray:
    """Structure features count 1 each; a text's distinct words share a sum of squares of 1."""
    sizes = np.diff(first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    word = np.arange(len(doc)) - first[:-1][doc] >= MEASURES
    return np.where(word, 1 / np.sqrt(np.maximum(sizes[doc] - MEASURES, 1)), 1.0).astype(np.float32)


def _scores(m: Machine, f: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    x = _values(f.first)
    parts = m.vectors[f.index] * x[:, None]
    sums = row_sums(parts, f.first)
    pairs = (sums**2 - row_sums(parts**2, f.first)).sum(1) / 2
    return m.bias + row_sums(m.weights[f.index] * x, f.first) + pairs, x, parts, sums


def fit(features: Sparse, labels: np.ndarray, *, rank: int = 8, epochs: int = 5, rate: float = 0.1) -> Machine:
    """Logistic loss, adaptive steps. Without any labels every score is 0.5."""
    size = BUCKETS + MEASURES * STEPS
    vectors = np.random.default_rng(5).normal(0, 0.02, (size, rank)).astype(np.float32)
    m = Machine(0.0, np.zeros(size, np.float32), vectors if len(labels) else vectors * 0)
    seen = np.full((size, rank + 1), 1e-2, np.float32)
    for docs, f in batches(features, epochs):
        score, x, parts, sums = _scores(m, f)
        error = 1 / (1 + np.exp(-score)) - labels[docs]
        each = np.repeat(np.arange(len(docs)), np.diff(f.first))
        slope = np.column_stack([x, x[:, None] * (sums[each] - parts)]) * error[each][:, None]
        used, place = np.unique(f.index, return_inverse=True)
        slope = np.stack([np.bincount(place, column, len(used)) for column in slope.T], 1) / len(docs)
        slope += 1e-5 * np.column_stack([m.weights[used], m.vectors[used]])
        seen[used] += slope**2
        step = rate * slope / np.sqrt(seen[used])
        m.weights[used] -= step[:, 0]
        m.vectors[used] -= step[:, 1:]
        m = m._replace(bias=m.bias - rate * error.mean())
    return m


def train(docs: DataFrame, labels: DataFrame, *metadata: str, limit: int = TRAINING_ROWS) -> Machine:
    """Fit on ``labels.quality`` of at most ``limit`` documents outside the held-out fifth."""
    return fit(*labelled_sample(docs, labels, "quality", quality_features, limit, *metadata))


def score_quality(docs: DataFrame, machine: Machine, metadata: str, *, text: str = "text") -> DataFrame:
    """Add ``score``, the likelihood (0 to 1) that a document is good.

    The whole text counts: its distinct words and the measures of its structure, besides one
    number of metadata. A null text scores as an empty one; null metadata count as 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def compute(texts: pa.Array, extra: pa.Array) -> list:
        raw = _scores(model.value, quality_features(texts, extra))[0]
        return [1 / (1 + np.exp(-np.clip(raw, -500, 500)))]

    return add_columns(docs, "score double", compute, text, metadata)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_length``: ``n_chars``, or the text's own length where that is missing."""
    length = F.length("text").cast("long")
    given = F.col("n_chars").cast("long") if "n_chars" in docs.columns else length
    return docs.withColumn("_length", F.coalesce(given, length))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``THRESHOLD``, with their own columns."""
    given = [c for c in docs.columns if c.lower() == "n_chars"]
    packed = with_length(docs.select(F.struct(*docs.columns).alias("_row"), "text", *given))
    machine = train(with_length(docs), labels, "_length")
    return score_quality(packed, machine, "_length").where(F.col("score") >= THRESHOLD).select("_row.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether it was held out of training."""
    docs = with_length(read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars"))
    machine = train(docs, read_table(spark, tables_dir, "labels"), "_length")
    return score_quality(docs, machine, "_length").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
