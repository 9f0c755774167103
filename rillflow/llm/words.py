"""Word hashes of whole batches of texts, computed with NumPy over their UTF-8 bytes.

Words are runs of bytes outside a set of ASCII separator bytes, with A-Z lower-cased; every
byte of a non-ASCII character belongs to a word. Because the separators are ASCII, splitting
bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text forms a chunk of its own. A task needs about 50 times as much memory.
CHUNK_BYTES = 2 << 20
#: Numbers kept from one chunk to the next, at most.
_POWERS_KEPT = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Spans(NamedTuple):
    """Where the words of some texts lie: word ``j`` is ``data[start[j]:stop[j]]``, and the words
    of text ``i`` are those from ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray


class Words(NamedTuple):
    """The words of some texts, in order: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Spaces, tabs and line ends separate words.
WHITESPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Only letters, digits and non-ASCII characters form words.
NON_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)) & ~separators((0x41, 0x5A))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, count: int, known: dict[np.uint64, np.ndarray] = {}) -> np.ndarray:
    """``base`` to the powers 0, 1, ... (kept for the next slice of texts)."""
    if len(known.get(base, ())) < count:
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        if count > _POWERS_KEPT:
            return np.multiply.accumulate(powers)
        known[base] = np.multiply.accumulate(powers)
    return known[base][:count]


_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_EXACT_VALUES = mix(np.arange(256).astype(np.uint64) + np.uint64(1))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a string column with about ``limit`` bytes each, with their first row."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, column.slice(start, stop - start)
        start = stop


def word_spans(texts: pa.Array, separator: np.ndarray) -> Spans:
    """Find every word of every text; a null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    low, high = int(ends[0]), int(ends[-1])
    if high == low:
        none = np.zeros(0, np.int64)
        return Spans(np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, high - low, low)
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = (ends[:-1] - low)[ends[:-1] < high]
    begins[edges] = inside[edges]  # a text's first byte never continues the text before it
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | begins[1:]
    start, stop = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Spans(data, start, stop, np.searchsorted(start, ends - low))


def hash_words(spans: Spans, lower: bool = True) -> Words:
    """Hash every word, with A-Z lower-cased unless ``lower`` is off."""
    data, start, stop, first = spans
    if not len(data):
        return Words(np.zeros(0, np.uint64), first)
    # Sums of byte value times BASE**position: a difference of two of them, shifted back to
    # position 0, depends on the word alone.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_VALUES if lower else _EXACT_VALUES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    return Words(mix((sums[stop] - sums[start]) * _powers(_INVERSE, len(data))[start]), first)


def running_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` takes the hash of any run of words at once."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the ``size`` words from each ``start``, the same wherever they stand."""
    return mix((sums[start + size] - sums[start]) * _powers(_INVERSE, len(sums))[start])


def split_words(texts: pa.Array, separator: np.ndarray) -> Words:
    """Hash every word of every text; a null text has no words."""
    return hash_words(word_spans(texts, separator))


def joined_words(spans: Spans, keep: np.ndarray) -> pa.Array:
    """Every text again with only the words marked in ``keep``, joined by single spaces."""
    kept = np.flatnonzero(keep)
    text = np.searchsorted(spans.first, kept, "right") - 1
    followed = np.zeros(len(kept), bool)
    followed[:-1] = text[1:] == text[:-1]
    sizes = spans.stop[kept] - spans.start[kept] + followed
    at, _ = expand_ranges(spans.start[kept], spans.start[kept] + sizes)
    data = spans.data[np.minimum(at, len(spans.data) - 1)] if len(at) else np.zeros(0, np.uint8)
    ends = np.append(0, np.cumsum(sizes))
    data[ends[1:][followed] - 1] = 0x20
    offsets = ends[np.searchsorted(text, np.arange(len(spans.first)))]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def shingle_hashes(words: Words, size: int) -> Words:
    """Distinct runs of ``size`` words of every text, sorted by hash within the text.

    A text with fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words.hashes), np.uint64)
    left = words.first[1:][text] - np.arange(len(text))  # words from here to the text's end
    for k in range(size):
        there = left > k
        total[there] = mix(total[there] + words.hashes[np.flatnonzero(there) + k] + np.uint64(k + 1))
    keep = (left >= size) | (np.arange(len(text)) == words.first[:-1][text])
    total, text = total[keep], text[keep]
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return Words(total[fresh], np.searchsorted(text[fresh], np.arange(len(counts) + 1)))


def expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), and the range each belongs to."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which], which
