"""Find and collapse stretches of text that repeat themselves, such as looping model output.

A run is a stretch of words in which words a fixed distance apart, its period, are the same. To
find all runs without comparing every pair of distances, each text is cut into blocks of 1, 2,
4, ... words. A run with a period of at least a block's length and under twice that length holds a
block whose next occurrences begin in the window right behind it. A wavelet tree over the suffix
array of the text finds these occurrences; they form an arithmetic progression, which gives the
candidate periods. Each candidate is extended as far as the period holds, and kept if it does so
for long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.llm.words import WHITESPACE, Words, hash_words, joined_words, mix, word_spans

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixOrder:
    """The suffix array of a sequence, and the rank of its every part of 1, 2, 4, ... symbols.

    Equal parts have equal ranks. A part's rank is also where the suffixes that begin with it
    start in the suffix array; ``sizes`` says how many these are.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.array = np.argsort(symbols)
        self.ranks: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        rank, size = np.full(n + 1, -1, np.int64), np.zeros(n + 1, np.int64)
        slots, keys, length = np.arange(n), symbols[self.array], 1
        while len(slots):
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts = np.diff(np.append(first, len(keys)))
            rank[self.array[slots]] = np.repeat(slots[first], counts)
            size[self.array[slots]] = np.repeat(counts, counts)
            self.ranks.append(rank.astype(np.int32))
            self.sizes.append(size.astype(np.int32))
            # Only parts that occur more than once need another look, at twice the length.
            slots = slots[np.repeat(counts, counts) > 1]
            some = self.array[slots]
            keys = (rank[some] << 32) + rank[np.minimum(some + length, n)] + 1
            order = np.argsort(keys)
            self.array[slots], keys, length = some[order], keys[order], 2 * length

    def same_ahead(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols from ``left`` on equal those from ``right`` on (``left < right``)."""
        at = left.copy()
        for k in reversed(range(len(self.ranks))):
            at += (self.ranks[k][at] == self.ranks[k][at + right - left]).astype(np.int64) << k
        return at - left

    def same_behind(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols before ``left`` equal those before ``right``."""
        at = left.copy()
        for k in reversed(range(len(self.ranks))):
            back = at - (1 << k)
            same = self.ranks[k][np.maximum(back, 0)] == self.ranks[k][np.maximum(back, 0) + right - left]
            at = np.where((back >= 0) & same, back, at)
        return left - at


class WaveletTree:
    """Finds the smallest numbers from a bound on within any range of an array of numbers."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.bits = int(values.max()).bit_length() if len(values) else 0
        self.zeros = []
        for b in reversed(range(self.bits)):
            one = (values >> b & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~one)).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many of the numbers in places ``low`` to ``high`` are less than ``bound``."""
        count = np.where(bound >> self.bits > 0, high - low, 0)
        for b, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (bound >> b & 1).astype(bool)
            left, right = zeros[low], zeros[high]
            count += np.where(one & (bound >> self.bits == 0), right - left, 0)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return count

    def at_rank(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with ``rank`` smaller ones among places ``low`` to ``high``; -1 if there is none."""
        there = rank < high - low
        rank, value = np.where(there, rank, 0), np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            left, right = zeros[low], zeros[high]
            one = rank >= right - left
            rank = np.where(one, rank - (right - left), rank)
            value = 2 * value + one
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return np.where(there, value, -1)


def _candidates(order: SuffixOrder, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and the periods of two or more words that the text around them may have."""
    if len(order.ranks) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A block within a run occurs times - 1 times or more. Suffixes whose first two words
    # don't are of no use, so the tree leaves them out.
    used = order.sizes[1][order.array] >= times - 1
    tree = WaveletTree(order.array[used])
    place = np.append(0, np.cumsum(used))
    starts, periods = [], []
    for k in range(1, len(order.ranks)):
        length = 1 << k
        at = np.arange(0, len(order.array), length)
        at = at[order.sizes[k][at] >= times - 1]
        if not len(at):
            continue
        low = place[order.ranks[k][at]]
        high = low + order.sizes[k][at]
        before = tree.below(low, high, at + length)
        first, second, third = (tree.at_rank(low, high, before + i) for i in range(3))
        limit = at + 2 * length
        many = (third >= 0) & (third < limit)
        for found in (first, second):
            good = ~many & (found >= 0) & (found < limit)
            starts.append(at[good])
            periods.append((found - at)[good])
        # Three or more occurrences: the block repeats itself with a smaller step. Where that
        # repetition ends, behind the block and behind its occurrences, is one period apart.
        at, first, step = at[many], first[many], (second - first)[many]
        end = at + order.same_ahead(at, at + step)
        later = first + order.same_ahead(first, first + step)
        starts.append(at[later > end])
        periods.append((later - end)[later > end])
    return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *periods])


def find_runs(words: Words, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word, then period.

    Texts are told apart by mixing their number into their words, so no run crosses two of them.
    """
    text = np.repeat(np.arange(len(words.first) - 1, dtype=np.uint64), np.diff(words.first))
    symbols = mix(words.hashes ^ mix(text + np.uint64(1)))
    order = SuffixOrder(symbols)
    at, period = _candidates(order, times)
    # A block of one word has a single neighbour to look at.
    equal = np.append(symbols[1:] == symbols[:-1], False)
    single = np.flatnonzero(equal & ~np.append(False, equal)[:-1])
    at, period = np.append(at, single), np.append(period, np.ones(len(single), np.int64))
    start = at - order.same_behind(at, at + period)
    length = at + period + order.same_ahead(at, at + period) - start
    good = length >= np.maximum(least, times * period)
    start, length, period = start[good], length[good], period[good]
    # The same stretch with a multiple of its period is no other run.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[fresh], length[fresh], period[fresh]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def collapse_runs(docs: DataFrame, *, text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text in which every run is cut to its first period.

    Words are parted by white space and compared exactly. A run has at least ``least`` words and
    ``times`` (4 or more) periods; its ``start`` is a word number from 0. A word goes if any run
    holds it behind its first period. The words left are joined by single spaces. A text that is
    null, empty or blank has no runs and collapses to the empty text. Columns of ``docs`` with the
    new names are replaced. Each text is handled whole, within one task.
    """
    if times < 4:
        raise ValueError("a run needs at least 4 periods to be sure to be found")

    def compute(texts: pa.Array) -> list:
        spans = word_spans(texts, WHITESPACE)
        start, length, period = find_runs(hash_words(spans, lower=False), least, times)
        change = np.zeros(len(spans.start) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        of = np.searchsorted(spans.first, start, "right") - 1
        ends = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32))
        fields = [pa.array(start - spans.first[of]), pa.array(length), pa.array(period)]
        runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return [runs, joined_words(spans, np.cumsum(change)[:-1] == 0)]

    return add_columns(docs, f"runs array<{RUN}>, collapsed string", compute, text)


def _listed(runs: Column) -> Column:
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    return F.array_join(F.transform(runs, line), "")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all of them and of
    the text without repetition."""
    found = collapse_runs(docs.select("doc_id", "text"))
    by_length = F.transform("runs", lambda run: F.struct(-run.length, run.start, run.period))
    longest = F.array_min(by_length)
    found = found.withColumn("longest", longest)
    start, length, period = F.col("longest.start"), -F.col("longest.col1"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(_listed(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
