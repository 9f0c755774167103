"""Find and remove training documents that repeat benchmark texts.

Every slice of the corpus gets a suffix array: the places where a benchmark passage could
begin, sorted by the words that follow. All passages of the benchmark are then located by
binary search, and neighbouring hits grow into the stretches that a benchmark item covers. In
each stretch, the longest verbatim match is found with its place in the document and the item.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.llm.words import NON_ALPHANUMERIC, expand_ranges, run_hashes, running_sums, split_words
from rillflow.session import shared_dir
from rillflow.sources.tables import read_table

#: Benchmark text held by a task at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20
#: Words of documents and items compared at once when looking for longest matches.
COMPARED_WORDS = 2 << 20
_MATCHES = (
    "n_words long, n_hit long, matches array<struct<item:string,start:int,words:int,"
    "match_start:int,match_words:int,item_start:int>>"
)


class Items(NamedTuple):
    """All words of the benchmark: those of item ``i`` are from ``first[i]`` to ``first[i + 1]``."""

    sums: np.ndarray
    first: np.ndarray
    place: np.ndarray  # of each word in its text
    left: np.ndarray  # words from each one to the end of its text


class Passages(NamedTuple):
    """Distinct benchmark passages as fixed-width keys, and the items each one occurs in."""

    vocabulary: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    items: list[str]
    window: int
    words: Items


def _keys(ranks: np.ndarray) -> np.ndarray:
    """Rows of word ranks as byte strings that sort like the sequences of words."""
    return np.ascontiguousarray(ranks.astype(">u4")).view(f"S{4 * ranks.shape[1]}").ravel()


def passages(ids: pa.Array, texts: pa.Array, window: int) -> Passages:
    """Every run of ``window`` consecutive words of every item; shorter items whole."""
    names, owner = np.unique(np.array(ids.fill_null("").to_pylist(), object), return_inverse=True)
    order = np.argsort(owner, kind="stable")  # the texts of an item stand together
    owner = owner[order]
    words = split_words(texts.take(pa.array(order)), NON_ALPHANUMERIC)
    vocabulary, ranks = np.unique(words.hashes, return_inverse=True)
    counts = np.diff(words.first)
    item = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(item)) - words.first[:-1][item]
    starts = np.flatnonzero((place + window <= counts[item]) | (place == 0))
    lengths = np.minimum(window, counts[item[starts]])
    columns = np.arange(window)
    padded = np.concatenate([ranks.astype(np.int64) + 1, np.zeros(window, np.int64)])
    table = np.where(columns < lengths[:, None], padded[starts[:, None] + columns], 0)
    keys, which = np.unique(_keys(table), return_inverse=True)
    size = np.zeros(len(keys), np.int64)
    size[which] = lengths
    pairs = np.unique(np.stack([which, owner[item[starts]]], 1), axis=0)
    first = np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1))
    texts_of = words.first[np.searchsorted(owner, np.arange(len(names) + 1))]
    whole = Items(running_sums(words.hashes), texts_of, place, counts[item] - place)
    return Passages(vocabulary, keys, size, first, pairs[:, 1], list(names), window, whole)


def longest_matches(
    hashes: np.ndarray, begin: np.ndarray, length: np.ndarray, item: np.ndarray, items: Items
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest run of words that each stretch shares with its item, the first of equal ones.

    Returns its first word, its length, and its place in the item's text. The length is found by
    bisection: if no run of some length is shared, no longer one is. The whole stretch is tried
    first, which settles all but repetitive texts.
    """
    sums = running_sums(hashes)
    start, size, place = np.zeros((3, len(begin)), np.int64)
    cost = np.cumsum(length + np.diff(items.first)[item]) // COMPARED_WORDS
    for part in np.split(np.arange(len(begin)), np.flatnonzero(np.diff(cost)) + 1):
        high = length[part].copy()
        trial = high.copy()
        while len(part):
            ours, stretch = expand_ranges(begin[part], begin[part] + length[part] - trial + 1)
            theirs, other = expand_ranges(items.first[item[part]], items.first[item[part] + 1])
            fits = items.left[theirs] >= trial[other]
            theirs, other = theirs[fits], other[fits]
            # The number of the stretch keeps runs of different stretches apart.
            wanted = run_hashes(sums, ours, trial[stretch]) + stretch.astype(np.uint64)
            known = run_hashes(items.sums, theirs, trial[other]) + other.astype(np.uint64)
            order = np.argsort(known, kind="stable")
            at = np.searchsorted(known[order], wanted)
            equal = np.flatnonzero(at < len(known))
            equal = equal[known[order[at[equal]]] == wanted[equal]]
            shared, first = np.unique(stretch[equal], return_index=True)
            start[part[shared]] = ours[equal[first]]
            size[part[shared]] = trial[shared]
            place[part[shared]] = items.place[theirs[order[at[equal[first]]]]]
            failed = np.ones(len(part), bool)
            failed[shared] = False
            high[failed] = trial[failed] - 1
            open_ = size[part] < high
            part, high = part[open_], high[open_]
            trial = (size[part] + high + 1) // 2
    return start, size, place


def search(texts: pa.Array, p: Passages) -> tuple[np.ndarray, ...]:
    """Occurrences of passages in a slice of documents.

    Returns the words per document's bounds, then for every stretch of words covered by passages
    of one item, in order of the words: its first word, length and item, and its longest match
    (see ``longest_matches``).
    """
    words = split_words(texts, NON_ALPHANUMERIC)
    none = np.zeros(0, np.int64)
    if not len(p.keys) or not len(words.hashes):
        return words.first, *[none] * 6
    total = len(words.hashes)
    rank = np.minimum(np.searchsorted(p.vocabulary, words.hashes), len(p.vocabulary) - 1)
    known = p.vocabulary[rank] == words.hashes
    # The run of benchmark words from each place to the next other word or the document's end.
    stops = np.union1d(np.flatnonzero(~known), words.first)
    places = np.flatnonzero(known)
    room = stops[np.searchsorted(stops, places, "right")] - places
    fits = room >= p.lengths.min()
    places, room = places[fits], room[fits]
    columns = np.arange(p.window)
    padded = np.concatenate([rank + 1, np.zeros(p.window, np.int64)])
    suffixes = _keys(np.where(columns < room[:, None], padded[places[:, None] + columns], 0))
    order = np.argsort(suffixes, kind="stable")
    suffixes, places = suffixes[order], places[order]
    low = np.searchsorted(suffixes, p.keys, "left")
    # A passage shorter than the window also begins longer suffixes.
    wanted = np.frombuffer(p.keys.tobytes(), ">u4").reshape(len(p.keys), p.window)
    beyond = _keys(np.where(columns < p.lengths[:, None], wanted, 0xFFFFFFFF))
    high = np.searchsorted(suffixes, beyond, "right")
    hit, passage = expand_ranges(low, high)
    owner, which = expand_ranges(p.first[passage], p.first[passage + 1])
    begin, length, item = places[hit][which], p.lengths[passage][which], p.owners[owner]
    doc = np.searchsorted(words.first, begin, "right")
    order = np.lexsort((begin, item, doc))
    begin, end, item, doc = begin[order], (begin + length)[order], item[order], doc[order]
    if not len(begin):
        return words.first, *[none] * 6
    group = np.concatenate([[0], np.cumsum((item[1:] != item[:-1]) | (doc[1:] != doc[:-1]))])
    reach = np.maximum.accumulate(end + group * total) - group * total
    fresh = np.ones(len(begin), bool)
    fresh[1:] = (group[1:] != group[:-1]) | (begin[1:] > reach[:-1])
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(begin)) - 1
    begin, length, item = begin[heads], reach[tails] - begin[heads], item[heads]
    return words.first, begin, length, item, *longest_matches(words.hashes, begin, length, item, p.words)


def _find(block: Broadcast) -> Callable[[pa.Array], list]:
    def compute(texts: pa.Array) -> list:
        p = block.value
        first, begin, length, item, match, size, place = search(texts, p)
        change = np.zeros(int(first[-1]) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + length, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
        doc = np.searchsorted(first, begin, "right") - 1
        matches = pa.StructArray.from_arrays(
            [
                pa.array([p.items[i] for i in item], pa.string()),
                pa.array(begin - first[doc], pa.int32()),
                pa.array(length, pa.int32()),
                pa.array(match - first[doc], pa.int32()),
                pa.array(size, pa.int32()),
                pa.array(place, pa.int32()),
            ],
            ["item", "start", "words", "match_start", "match_words", "item_start"],
        )
        # Stretches are ordered by document, so each document's are consecutive.
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(doc, np.arange(len(first))), pa.int32()), matches
        )
        return [np.diff(first), covered[first[1:]] - covered[first[:-1]], lists]

    return compute


def _covered(matches: Column) -> Column:
    """Words in the union of the matches' stretches."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["start"] + m["words"])))
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        ordered,
        empty,
        lambda done, m: F.struct(
            F.greatest(done["end"], m["col2"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), m["col2"] - F.greatest(done["end"], m["start"]))).alias("words"),
        ),
        lambda done: done["words"].cast("long"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add to every document the stretches of words it shares with benchmark items.

    Words are lower-cased runs of letters, digits and non-ASCII characters. A passage is
    ``window`` consecutive words of an item, or a whole shorter item. Added columns:
    ``n_words``; ``n_hit``, the words inside any occurring passage; ``matches``, for each
    item the stretches its passages cover (``start``, ``words``), and in each the longest run of
    words that stands in the item verbatim (``match_start``, ``match_words``, and ``item_start``,
    its place in the item's text). Words are numbered from 0.

    A null or empty text has no words and no matches; an item without words matches nothing;
    items of one id count as one item, and a null id is the id ``''``. Repeated documents are
    treated alike, and an empty benchmark matches nothing. The benchmark is sent to the tasks
    in blocks of bounded size, one pass over the documents for each (normally one).
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result = docs
    if blocks > 1:
        shared_dir(docs.sparkSession)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        columns = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], pa.string()) for c in part.columns]
        block = docs.sparkSession.sparkContext.broadcast(passages(*columns, window))
        if k == 0:
            result = add_columns(docs, _MATCHES, _find(block), text)
        else:
            result = add_columns(result.withColumnRenamed("matches", "earlier_matches"), _MATCHES, _find(block), text)
            result = result.withColumn("matches", F.concat("earlier_matches", "matches")).drop("earlier_matches")
            result = result.withColumn("n_hit", _covered(F.col("matches")))
        if blocks > 1:  # a stage of its own for each block, so that a task holds one block
            result = result.checkpoint()
    return result


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options: object) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns."""
    marked = find_contamination(
        docs.select(F.struct("*").alias("row"), F.col(str(options.get("text", "text"))).alias("text")),
        benchmark,
        **{k: v for k, v in options.items() if k != "text"},
    )
    return marked.where("n_hit = 0").select("row.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share of words that repeat the benchmark, and the items they repeat."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_max(F.transform("matches", lambda m: m["match_words"])).alias("longest_match"),
    )
