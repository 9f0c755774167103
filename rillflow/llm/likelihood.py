"""Score documents by the pseudo-likelihood of a masked language model.

A small network predicts each word from the two words on either side. Frequent words have an
output of their own. The others share outputs, and a table with the count of every word found
in the corpus tells how likely each of them is within its output. Training takes several
rounds, until every word has been masked once; each round starts from the averaged weights of
the one before. A document's score is the sum of the log-probabilities of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.llm.words import NON_ALPHANUMERIC, Words, chunks, split_words
from rillflow.session import saved
from rillflow.sources.tables import read_table

#: The network has GROUPS x MEMBERS outputs; a group is predicted first, then its member.
GROUPS, MEMBERS = 64, 64
#: So many outputs, the last ones, are shared by all words that have none of their own.
SHARED = 512
WIDTH = 16
SIDES = (-2, -1, 1, 2)
#: One word in so many is masked in a round of training, and there are as many rounds.
MASKED = 4
#: A training task gets so many words at least, or its steps would be too few to learn from.
TASK_WORDS = 4_000_000
#: Bytes of text whose words are encoded at once.
SLICE_BYTES = 4 << 20
#: Words of one group that are trained on together.
BLOCK = 32
#: Keeps sums of powers from being 0.
_LEAST = np.float32(1e-37)
#: How training tasks send what they learned, and how many of them are averaged at once.
PIECES, FAN_IN = 16, 64
_LEARNED = "task long, piece long, words double, weights binary"
_OUTPUTS = GROUPS * MEMBERS
_OWN = _OUTPUTS - SHARED
_SHAPES = {
    "words": (_OUTPUTS + 1, WIDTH),  # the last one stands for the text's edge
    "places": (len(SIDES), WIDTH),
    "groups": (GROUPS, WIDTH),
    "group_bias": (GROUPS, 1),
    "members": (_OUTPUTS, WIDTH),
    "member_bias": (_OUTPUTS, 1),
}
_SIZE = sum(a * b for a, b in _SHAPES.values())

Weights = dict[str, np.ndarray]


class Model(NamedTuple):
    """What training yields; ``vocabulary`` (``word``, ``n``) grows with the corpus, the rest does not."""

    weights: np.ndarray
    #: Sorted hashes of the words with an output of their own.
    frequent: np.ndarray
    #: How many words of the corpus fell to each shared output.
    shared: np.ndarray
    #: The count of every other word.
    vocabulary: DataFrame


def _unpack(flat: np.ndarray) -> Weights:
    """Views of one array as the network's parts."""
    parts, at = {}, 0
    for name, shape in _SHAPES.items():
        parts[name] = flat[at : at + shape[0] * shape[1]].reshape(shape)
        at += shape[0] * shape[1]
    return parts


def initial_weights(counts: np.ndarray) -> np.ndarray:
    """A network that knows how frequent each output is, and nothing of context yet."""
    flat = np.random.default_rng(23).normal(0, 0.1, _SIZE)
    w = _unpack(flat)
    w["places"][:] = 1
    share = (counts + 1.0).reshape(GROUPS, MEMBERS)
    w["group_bias"][:, 0] = np.log(share.sum(1) / share.sum())
    w["member_bias"][:, 0] = np.log(share / share.sum(1, keepdims=True)).ravel()
    return flat.astype(np.float32)


def outputs(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The network's output for each word."""
    ids = (hashes % np.uint64(SHARED)).astype(np.int32) + _OWN
    # Frequent words are sorted, so those with the same first 16 bits stand together.
    top = (frequent >> np.uint64(48)).astype(np.int64)
    first = np.searchsorted(top, np.arange(1 << 16))
    at = first[(hashes >> np.uint64(48)).astype(np.int64)]
    for step in range(np.bincount(top).max() if len(top) else 0):
        same = np.flatnonzero(frequent.take(at + step, mode="clip") == hashes)
        ids[same] = np.minimum(at[same] + step, len(frequent) - 1)
    return ids


def neighbours(ids: np.ndarray, first: np.ndarray, some: np.ndarray) -> np.ndarray:
    """The outputs of the words beside some of the words; texts start at ``first``."""
    text = np.searchsorted(first, some, "right") - 1
    start, stop = first[text], first[text + 1]
    beside = np.full((len(some), len(SIDES)), _OUTPUTS, np.int32)
    for k, side in enumerate(SIDES):
        inside = np.flatnonzero((some + side >= start) & (some + side < stop))
        beside[inside, k] = ids[some[inside] + side]
    return beside


def contexts(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The output of every word, and the outputs beside it."""
    ids = outputs(words.hashes, frequent)
    return ids, neighbours(ids, words.first, np.arange(len(ids)))


def _inputs(w: Weights, beside: np.ndarray) -> np.ndarray:
    """What the network makes of the words beside each word, and a column of ones for the bias."""
    inputs = np.ones((len(beside), WIDTH + 1), np.float32)
    inputs[:, :WIDTH] = np.tanh(sum(w["words"].take(beside[:, k], 0) * w["places"][k] for k in range(len(SIDES))))
    return inputs


def _choices(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Weights and bias of the outputs to choose from (first axis but one), in one array.

    Inputs lie between -1 and 1. The bias is lowered so that no score can exceed 0, which changes
    no probability and lets scores be raised to powers as they are.
    """
    most = (bias + np.abs(weights).sum(-1, keepdims=True)).max(-2, keepdims=True)
    return np.concatenate([weights, bias - most], -1)


def _softmax(scores: np.ndarray, axis: int = 0) -> np.ndarray:
    """Along an axis, in place, for scores of at most 0."""
    np.exp(scores, out=scores)
    scores /= scores.sum(axis, keepdims=True) + _LEAST
    return scores


def _by_group(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the words by group, and where each group starts and ends in it."""
    order = np.argsort(ids.astype(np.int16), kind="stable")
    return order, np.searchsorted(ids[order], np.arange(GROUPS + 1) * MEMBERS)


def _blocks(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deals words in order of their group into blocks of ``BLOCK`` cells, each of one group: the
    cell of every word, and the group of every block."""
    blocks = -(-np.diff(bounds) // BLOCK)
    first = np.cumsum(blocks) - blocks
    cells = np.arange(len(ids)) + np.repeat(first * BLOCK - bounds[:-1], np.diff(bounds))
    return cells, np.repeat(np.arange(GROUPS), blocks)


def log_probabilities(w: Weights, ids: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Of each word, given the words beside it."""

    def chosen(scores: np.ndarray, which: np.ndarray) -> np.ndarray:
        picked = scores[which, np.arange(len(which))]
        return picked - np.log(np.exp(scores, out=scores).sum(0) + _LEAST)

    order, bounds = _by_group(ids)
    inputs, ids = _inputs(w, beside[order]), ids[order]
    found = chosen(_choices(w["groups"], w["group_bias"]) @ inputs.T, ids // MEMBERS)
    members = _choices(w["members"].reshape(GROUPS, MEMBERS, -1), w["member_bias"].reshape(GROUPS, MEMBERS, 1))
    for g in np.flatnonzero(np.diff(bounds)):
        rows = slice(bounds[g], bounds[g + 1])
        found[rows] += chosen(members[g] @ inputs[rows].T, ids[rows] % MEMBERS)
    result = np.empty_like(found)
    result[order] = found
    return result


def train_step(flat: np.ndarray, seen: np.ndarray, ids: np.ndarray, beside: np.ndarray, rate: float) -> None:
    """Move the weights towards predicting some masked words, with adaptive steps."""
    w, slope = _unpack(flat), np.zeros_like(flat)
    d = _unpack(slope)
    order, bounds = _by_group(ids)
    ids, beside = ids[order], beside[order]
    inputs = _inputs(w, beside)
    groups = _choices(w["groups"], w["group_bias"])
    error = _softmax(groups @ inputs.T)
    error[ids // MEMBERS, np.arange(len(ids))] -= 1
    sums = error @ inputs
    d["groups"][:], d["group_bias"][:, 0] = sums[:, :WIDTH], sums[:, WIDTH]
    back = error.T @ w["groups"]
    # The members of all groups at once, in blocks of equal size. The inputs of cells without a
    # word are all zero, so they change nothing.
    cells, group = _blocks(ids, bounds)
    dealt = np.zeros((len(group) * BLOCK, WIDTH + 1), np.float32)
    dealt[cells] = inputs
    dealt = dealt.reshape(-1, BLOCK, WIDTH + 1)
    members = _choices(w["members"].reshape(GROUPS, MEMBERS, -1), w["member_bias"].reshape(GROUPS, MEMBERS, 1))[group]
    error = _softmax(members @ dealt.transpose(0, 2, 1), axis=1)
    error[cells // BLOCK, ids % MEMBERS, cells % BLOCK] -= 1
    of_group = (group == np.arange(GROUPS)[:, None]).astype(np.float32)
    sums = (of_group @ (error @ dealt).reshape(len(group), -1)).reshape(_OUTPUTS, -1)
    d["members"][:], d["member_bias"][:, 0] = sums[:, :WIDTH], sums[:, WIDTH]
    back += (error.transpose(0, 2, 1) @ members[:, :, :WIDTH]).reshape(-1, WIDTH)[cells]
    back *= 1 - inputs[:, :WIDTH] ** 2
    for k in range(len(SIDES)):
        d["places"][k] = np.einsum("ij,ij->j", back, w["words"].take(beside[:, k], 0))
    # What reaches each word, summed over all places where it stands beside a masked one.
    reached = back[:, None] * w["places"]
    at = beside[:, :, None] * WIDTH + np.arange(WIDTH, dtype=np.int32)
    d["words"][:] = np.bincount(at.ravel(), reached.ravel(), w["words"].size).reshape(-1, WIDTH)
    slope /= len(ids)
    size = np.square(slope)
    seen += size
    slope /= np.sqrt(seen, out=size)
    slope *= rate
    flat -= slope


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for _, texts in chunks(batch.column(0), SLICE_BYTES):
            yield texts


def _summed(rows: DataFrame, size: int) -> np.ndarray:
    """Sums of ``value`` by ``place``, for ``size`` places."""
    table = rows.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(size)
    result[table["place"].to_numpy()] = table["value"].to_numpy()
    return result


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word (``word``, its hash) occurs in all texts (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found, times = np.unique(split_words(part, NON_ALPHANUMERIC).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[pa.Table, int]:
    """The most frequent words, as many as have outputs of their own, and the number of all words.

    Words are taken by steps of frequency, so that no task has to sort them.
    """
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    least, left = float("inf"), _OWN
    for row in sorted(steps, reverse=True):
        left -= row.words
        if left < 0:
            break
        least = row.step
    return counts.where(step >= F.lit(float(least))).toArrow(), sum(row.n for row in steps)


def train(docs: DataFrame, *, text: str = "text", rate: float = 0.05, batch: int = 2048) -> Model:
    """A model trained on every word of all documents, after counting them.

    Small partitions are trained on together, so the result hardly depends on how the
    documents are dealt out. The driver gets the frequent words and one network.
    """
    counts = saved(count_words(docs, text), "word-counts")
    top, total = _frequent(counts)
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = hashes[order]
    own = docs.sparkSession.createDataFrame(top.select(["word"]))
    vocabulary = counts.join(F.broadcast(own), "word", "left_anti")
    place = F.pmod("word", F.lit(SHARED)).cast("int").alias("place")
    shared = _summed(vocabulary.select(place, F.col("n").cast("double").alias("value")), SHARED)
    known = np.zeros(_OUTPUTS)
    known[: len(frequent)], known[_OWN:] = top["n"].to_numpy()[order], shared
    state = np.append(initial_weights(known), np.full(_SIZE, 1e-6, np.float32))
    tasks = max(1, total // TASK_WORDS)
    if total:
        texts = saved(_encoded(docs.select(text), frequent), "word-outputs").coalesce(tasks)
        for turn in range(MASKED):
            state = _round(texts, tasks, state, turn, rate, batch)
    return Model(state[:_SIZE], frequent, shared, vocabulary)


def _encoded(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The output of every word, two bytes each, and where texts start, in a row for each slice."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words = split_words(part, NON_ALPHANUMERIC)
            ids = outputs(words.hashes, sent.value).astype(np.uint16)
            yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "first": [words.first.astype(np.int64).tobytes()]})

    return texts.mapInArrow(encode, "ids binary, first binary")


def _averaged(found: DataFrame, tasks: int) -> np.ndarray | None:
    """The mean of what the tasks learned, weighted by their words.

    Each sends its weights in ``PIECES``. A task adds up one piece of at most ``FAN_IN`` others, so
    none gets more to do however many there are, and the driver gets one network.
    """

    def mean(sent: pa.Table) -> pa.Table:
        words = sent["words"].to_numpy()
        pieces = np.stack([np.frombuffer(b, np.float32) for b in sent["weights"].to_pylist()])
        weights = (words @ pieces / words.sum()).astype(np.float32)
        task = sent["task"][0].as_py() // FAN_IN
        return pa.table({"task": [task], "piece": sent["piece"][:1], "words": [words.sum()], "weights": [weights.tobytes()]})

    while tasks > 1:
        found = found.groupBy("piece", F.floor(F.col("task") / FAN_IN)).applyInArrow(mean, _LEARNED)
        tasks = -(-tasks // FAN_IN)
    rows = sorted(found.select("piece", "weights").collect())
    return np.concatenate([np.frombuffer(row.weights, np.float32) for row in rows]) if rows else None


def _round(texts: DataFrame, tasks: int, state: np.ndarray, turn: int, rate: float, batch: int) -> np.ndarray:
    """Train on the words whose turn it is; weights and step sizes are averaged over the tasks."""
    sent = texts.sparkSession.sparkContext.broadcast(state)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, words = sent.value.copy(), 0
        for part in (row for rows in batches for row in rows.to_pylist()):
            ids, first = np.frombuffer(part["ids"], np.uint16).astype(np.int32), np.frombuffer(part["first"], np.int64)
            place = np.arange(len(ids)) - np.repeat(first[:-1], np.diff(first))
            masked = np.flatnonzero(place % MASKED == turn)
            for at in range(0, len(masked), batch):
                some = masked[at : at + batch]
                train_step(state[:_SIZE], state[_SIZE:], ids[some], neighbours(ids, first, some), rate)
            words += len(masked)
        if words:
            pieces = [piece.tobytes() for piece in np.array_split(state, PIECES)]
            task = np.full(PIECES, TaskContext.get().partitionId())
            columns = {"task": task, "piece": np.arange(PIECES), "words": np.full(PIECES, float(words)), "weights": pieces}
            yield pa.RecordBatch.from_pydict(columns)

    learned = _averaged(texts.mapInArrow(learn, _LEARNED), tasks)
    return state if learned is None else learned


def score_likelihood(docs: DataFrame, model: Model, *, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words`` and ``log_likelihood``, the sum over all words of the whole text.

    A text without words, or null, has 0 of both. A word that the corpus lacks counts as seen
    once. Without ``keep_text`` the result lacks the texts, which saves writing them.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model[:3])

    def compute(texts: pa.Array) -> list:
        weights, frequent, shared = sent.value
        words = split_words(texts, NON_ALPHANUMERIC)
        ids, beside = contexts(words, frequent)
        w, total = _unpack(weights), np.zeros(len(ids) + 1)
        for at in range(0, len(ids), 1 << 14):
            some = slice(at, at + (1 << 14))
            total[1:][some] = log_probabilities(w, ids[some], beside[some])
        rare = np.flatnonzero(ids >= _OWN)
        total[1:][rare] -= np.log(shared[ids[rare] - _OWN] + 1)
        total = np.cumsum(total)
        ends = pa.array(np.searchsorted(rare, words.first).astype(np.int32))
        lists = pa.ListArray.from_arrays(ends, pa.array(words.hashes[rare].view(np.int64)))
        return [np.diff(words.first), total[words.first[1:]] - total[words.first[:-1]], lists]

    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = add_columns(rows, "n_words long, log_likelihood double, _rare array<long>", compute, text)
    rows = saved(rows if keep_text else rows.drop(text), "likelihood")
    # Frequent words are not looked up, so no word has more than a small share of these rows.
    rare = rows.select("_row", F.explode("_rare").alias("word")).join(model.vocabulary.where("n > 1"), "word")
    more = rare.groupBy("_row").agg(F.sum(F.log("n")).alias("_more"))
    whole = F.col("log_likelihood") + F.coalesce("_more", F.lit(0.0))
    return rows.drop("_rare").join(more, "_row", "left").withColumn("log_likelihood", whole).drop("_row", "_more")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-likelihood, in all and for each word."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_likelihood(docs, train(docs), keep_text=False)
    each = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.select("doc_id", "n_words", "log_likelihood", each.alias("per_word"))
