"""Remove passages that a document with a smaller id holds already, word for word.

Passages are found by windows of consecutive words, level by level. The first level looks at
short windows. Those found in one document alone are given up; where two neighbouring ones are
found elsewhere too, they are extended to one of twice the length, until the length asked for is
reached or none is left.

Windows are compared by hash, and most occur once, so little about them is sent: documents are
stored in slices of a few MB, each slice asks about its distinct windows in packed lists, and gets
one bit back for each. A window shared by very many documents is asked about once a slice. The
texts are stored by slice and stay where they are while answers are joined to them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.words import WHITESPACE, Spans, hash_words, joined_words, mix, word_spans
from rillflow.session import new_work_dir, saved
from rillflow.sources.tables import read_table

#: Bytes of text in a slice, whose windows are listed together.
SLICE_BYTES = 4 << 20
#: Bytes of text whose windows are compared in one task.
GROUP_BYTES = 16 << 20
#: Bytes of text stored in one partition.
PARTITION_BYTES = 64 << 20
_ASKED = "slice long, part long, windows binary, owners binary"
_ANSWER = "slice long, level int, part long, found binary"


def window_lengths(words: int) -> list[int]:
    """Window lengths from one word to ``words``, each at most twice the one before."""
    lengths = [words]
    while lengths[0] > 1:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values from each place in ``first`` to the next one, as bytes."""
    ends = (np.append(first, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


class _Slice:
    """The windows of one slice of documents, as far as the answers so far let them grow."""

    def __init__(self, spans: Spans, owners: np.ndarray, words: int, parts: int) -> None:
        self.codes = hash_words(spans, lower=False).hashes
        counts = np.diff(spans.first)
        self.owner = np.repeat(owners, counts)
        self.left = np.repeat(spans.first[1:], counts) - np.arange(len(self.codes))
        self.alive = np.ones(len(self.codes), bool)
        self.lengths, self.parts = window_lengths(words), parts
        self.at = 0

    def extend(self) -> None:
        """Go on to windows of the next length, made of two that overlap or touch."""
        self.at += 1
        step = self.lengths[self.at] - self.lengths[self.at - 1]
        there = max(0, len(self.codes) - step)
        alive, codes = self.alive[:there] & self.alive[step:], mix(mix(self.codes[:there]) + self.codes[step:])
        self.codes, self.alive = np.zeros_like(self.codes), np.zeros_like(self.alive)
        self.codes[:there] = codes
        self.alive[:there] = alive & (self.left[:there] >= self.lengths[self.at])

    def group(self) -> None:
        """Put equal windows together: ``windows`` are the distinct ones, in order."""
        self.places = np.flatnonzero(self.alive)
        order = np.argsort(self.codes[self.places])
        self.places = self.places[order]
        codes = self.codes[self.places]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
        self.times = np.diff(np.append(first, len(codes)))
        self.windows, owners = codes[first], self.owner[self.places]
        self.least = np.minimum.reduceat(owners, first) if len(first) else owners
        self.most = np.maximum.reduceat(owners, first) if len(first) else owners

    def ask(self, last: bool) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """The distinct windows by the task that compares them: at the last level whole hashes
        with the smallest document id, before that half a hash each."""
        part = ((self.windows >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
        windows = _packed(self.windows if last else self.windows.astype(np.uint32), first)
        owners = _packed(self.least, first) if last else pa.nulls(len(first), pa.binary())
        return part[first].astype(np.int64), windows, owners

    def answered(self, found: np.ndarray, last: bool) -> None:
        """Keep the windows found elsewhere; at the last level, those in an earlier document."""
        found = np.repeat(found if last else found | (self.least != self.most), self.times)
        if last:
            found |= self.owner[self.places] > np.repeat(self.least, self.times)
        self.alive[:] = False
        self.alive[self.places[found]] = True


def _sliced(docs: DataFrame, text: str, partitions: int) -> DataFrame:
    """``docs`` stored in slices: ``slice``, ``text`` and all other columns in ``row``."""
    others = [f"`{f.name}`" for f in docs.schema if f.name.lower() != text.lower()]
    rows = docs.select(F.spark_partition_id().cast("long").alias("slice"), F.col(text).alias("text"), F.struct(*others).alias("row"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            slices = (batch["slice"].to_numpy() << 32) + before // SLICE_BYTES
            yield pa.RecordBatch.from_arrays([pa.array(slices), batch["text"], batch["row"]], names=["slice", "text", "row"])

    spark, name = docs.sparkSession, f"slices_{uuid.uuid4().hex}"
    write = rows.mapInArrow(deal, rows.schema).write.bucketBy(partitions, "slice").format("parquet")
    write.option("compression", "zstd").option("path", new_work_dir(spark, "slices")).saveAsTable(name)
    return spark.table(name)


def _compare(last: bool, level: int):
    """Tells every slice which of its windows other slices hold too."""

    def compare(asked: pa.Table) -> pa.Table:
        lists = [np.frombuffer(b, np.uint64 if last else np.uint32) for b in asked["windows"].to_pylist()]
        sizes = np.array([len(v) for v in lists])
        windows = np.concatenate(lists)
        order = np.argsort(windows)
        windows = windows[order]
        first = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
        times = np.diff(np.append(first, len(windows)))
        found = np.zeros(len(windows), bool)
        if last:
            owners = np.concatenate([np.frombuffer(b, np.int64) for b in asked["owners"].to_pylist()])[order]
            found[order] = owners > np.repeat(np.minimum.reduceat(owners, first), times)
        else:
            found[order] = np.repeat(times > 1, times)
        bits = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum(sizes)[:-1])]
        levels = pa.array(np.full(len(bits), level, np.int32))
        return pa.table({"slice": asked["slice"], "level": levels, "part": asked["part"], "found": pa.array(bits, pa.binary())})

    return compare


def remove_repeats(docs: DataFrame, *, words: int = 13, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``, the text without its repeated passages.

    A word goes if any window of ``words`` words around it also starts in a document with a
    smaller id, whether or not that one keeps it. Words are parted by white space and compared
    exactly; those left are joined by single spaces. A null or blank text has no words, and a text
    shorter than a window loses none. Rows with the same id don't count as earlier than one
    another; a null id counts as the largest. Columns with the new names are replaced.
    """
    new = {"n_words", "n_removed", "kept"}
    names = [f.name for f in docs.schema]
    bytes_ = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, math.ceil(bytes_ / GROUP_BYTES))
    parallel = docs.sparkSession.sparkContext.defaultParallelism
    tasks = max(parallel, math.ceil(bytes_ / PARTITION_BYTES))
    stored = _sliced(docs, text, tasks)
    lengths = window_lengths(words)
    asked_at = [k for k in range(len(lengths)) if lengths[k] == words or lengths[k] > 4]

    def grown(rows: pa.Table, answers: pa.Table, levels: int) -> tuple[Spans, _Slice]:
        """The slice after so many levels of answers."""
        spans = word_spans(rows["text"].combine_chunks(), WHITESPACE)
        owners = pc.struct_field(rows["row"].combine_chunks(), id).cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        state = _Slice(spans, owners.to_numpy(), words, parts)
        answers = answers.sort_by([("level", "ascending"), ("part", "ascending")])
        by_level = answers["level"].to_numpy()
        for level in range(len(lengths)):
            if level:
                state.extend()
            if level in asked_at:
                state.group()
                if level not in asked_at[:levels]:
                    break
                part = ((state.windows >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                _, sizes = np.unique(part, return_counts=True)
                mine = answers["found"].filter(pa.array(by_level == level)).to_pylist()
                bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(mine, sizes, strict=True)]
                state.answered(np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool), lengths[level] == words)
        return spans, state

    def asker(done: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask(rows: pa.Table, answers: pa.Table) -> pa.Table:
            part, windows, owners = grown(rows, answers, done)[1].ask(last)
            slices = np.full(len(part), rows["slice"][0].as_py())
            return pa.table({"slice": slices, "part": part, "windows": windows, "owners": owners})

        return ask

    answers = docs.sparkSession.createDataFrame([], _ANSWER)
    for done, level in enumerate(asked_at):
        last = lengths[level] == words
        both = stored.groupBy("slice").cogroup(answers.groupBy("slice"))
        asked = both.applyInArrow(asker(done, last), _ASKED)
        found = asked.groupBy("part").applyInArrow(_compare(last, level), _ANSWER)
        answers = answers.unionByName(saved(found, "repeats"))

    result = stored.select("row").schema["row"].dataType.simpleString()

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        spans, state = grown(rows, answers, len(asked_at))
        starts = np.flatnonzero(state.alive)
        change = np.zeros(len(spans.start) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + words, -1)
        keep = np.cumsum(change)[:-1] == 0
        kept = np.append(0, np.cumsum(keep))[spans.first]
        counts = np.diff(spans.first)
        columns = [rows["row"], rows["text"], counts, counts - np.diff(kept), joined_words(spans, keep)]
        return pa.table(columns, names=["row", "text", "n_words", "n_removed", "kept"])

    schema = f"row {result}, text string, n_words long, n_removed long, kept string"
    done = stored.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(remove, schema)
    old = [F.col("text").alias(n) if n.lower() == text.lower() else F.col("row")[n].alias(n) for n in names if n.lower() not in new]
    return done.select(*old, "n_words", "n_removed", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, with a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
