"""Features and bounded training samples for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.llm.words import NON_ALPHANUMERIC, WHITESPACE, Words, expand_ranges, separators, split_words

#: Words are hashed into this many features.
BUCKETS = 1 << 18
#: Features for each measure of structure, one of which is set.
STEPS = 16
MEASURES = 10

_UPPER = separators((0x41, 0x5A))
_DIGIT = separators((0x30, 0x39))
_MARK = separators((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


class Sparse(NamedTuple):
    """Features of some documents: ``index[first[i]:first[i + 1]]`` are set for document i."""

    index: np.ndarray
    first: np.ndarray


def distinct_words(words: Words, buckets: int = BUCKETS) -> Sparse:
    """The distinct hashed words of every text."""
    counts = np.diff(words.first)
    keys = np.repeat(np.arange(len(counts)), counts) * buckets + (words.hashes % np.uint64(buckets)).astype(np.int64)
    keys = np.unique(keys)
    return Sparse(keys % buckets, np.searchsorted(keys, np.arange(len(counts) + 1) * buckets))


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.minimum(STEPS - 1, STEPS * np.sqrt(part / np.maximum(whole, 1))).astype(np.int64)


def _sizes(n: np.ndarray) -> np.ndarray:
    return np.minimum(STEPS - 1, np.log2(np.maximum(n, 0) + 1.0)).astype(np.int64)


def structure(texts: pa.Array, metadata: pa.Array) -> np.ndarray:
    """One step (0 to 15) for each measure of every text: lengths, kinds of characters, repetition."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[ends - ends[0]])

    size = np.diff(ends)
    words = split_words(texts, WHITESPACE)
    n = np.diff(words.first)
    same = np.concatenate([[0], np.cumsum(np.append(False, words.hashes[1:] == words.hashes[:-1]))])
    lines = count(separators((0x0A, 0x0A)))
    return np.stack(
        [
            _sizes(n),
            _shares(count(_UPPER), size),
            _shares(count(_DIGIT), size),
            _shares(count(_MARK), size),
            _shares(np.diff(distinct_words(words).first), n),
            _shares(same[words.first[1:]] - same[words.first[:-1]], n),
            _sizes(size / np.maximum(n, 1)),
            _sizes(n / (lines + 1)),
            _shares(count(separators((0x21, 0x2B), (0x7C, 0x7C))), size),
            _sizes(metadata.fill_null(0).to_numpy(zero_copy_only=False)),
        ],
        1,
    )


def quality_features(texts: pa.Array, metadata: pa.Array) -> Sparse:
    """The ``MEASURES`` structure features of every text, then its distinct words."""
    steps = structure(texts, metadata) + BUCKETS + np.arange(MEASURES) * STEPS
    words = distinct_words(split_words(texts, NON_ALPHANUMERIC))
    sizes = np.diff(words.first)
    first = words.first + MEASURES * np.arange(len(words.first))
    index = np.empty(int(first[-1]), np.int64)
    index[first[:-1, None] + np.arange(MEASURES)] = steps
    index[expand_ranges(first[:-1] + MEASURES, first[:-1] + MEASURES + sizes)[0]] = words.index
    return Sparse(index, first)


def word_features(texts: pa.Array) -> Sparse:
    return distinct_words(split_words(texts, NON_ALPHANUMERIC))


def to_lists(features: Sparse) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(features.first, pa.int32()), pa.array(features.index, pa.int32()))


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % 5 == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, features: object, limit: int, *more: str
) -> tuple[Sparse, np.ndarray]:
    """Features and labels of at most ``limit`` labelled documents outside the held-out fifth.

    Documents are drawn by a hash of their id. Of several labels of one id the lowest counts,
    and of several texts one.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # At most ``limit`` pairs of numbers are broadcast.
    texts = docs.select("doc_id", "text", *more).join(F.broadcast(chosen), "doc_id")
    rows = add_columns(texts, "features array<int>", lambda *a: [to_lists(features(*a))], "text", *more)
    table = rows.select("doc_id", "label", "features").dropDuplicates(["doc_id"]).toArrow()
    table = table.sort_by("doc_id").combine_chunks()
    if not table.num_rows:
        return Sparse(np.zeros(0, np.int64), np.zeros(1, np.int64)), np.zeros(0, int)
    lists = table["features"].chunk(0)
    first = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    return Sparse(lists.flatten().to_numpy().astype(np.int64), first), table["label"].to_numpy()


def batches(features: Sparse, epochs: int) -> Iterator[tuple[np.ndarray, Sparse]]:
    """Documents in random order, up to 256 at a time, with their features; at least 40 batches an epoch."""
    rng = np.random.default_rng(17)
    size = int(np.clip(len(features.first) // 40, 1, 256))
    for _ in range(epochs):
        order = rng.permutation(len(features.first) - 1)
        for start in range(0, len(order), size):
            docs = order[start : start + size]
            places, _ = expand_ranges(features.first[docs], features.first[docs + 1])
            sizes = features.first[docs + 1] - features.first[docs]
            yield docs, Sparse(features.index[places], np.append(0, np.cumsum(sizes)))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each document's features (0 for none)."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
