"""Archives of messages in a binary format that several tasks can read at once.

A file starts with a signature and a marker of 16 random bytes. Blocks follow, each with the
marker, its size, and a compressed Arrow batch of rows. A task gets a range of bytes of a file and
reads the blocks that begin in it: it looks for the first marker and goes on from block to block.

Spark lists the files, so a stream remembers in its checkpoint which ones it has read. The tasks
open them through Arrow, which knows local and mounted folders, HDFS and the common object stores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGNATURE = b"ROWS"
MARKER_BYTES = 16
SIZE_BYTES = 8
SUFFIX = ".rows"
MESSAGES = "partition int, offset long, timestamp timestamp, key binary, value binary"
_FILES = "path string, modificationTime timestamp, length long, content binary"
#: Smaller ranges aren't worth a task's opening the file.
LEAST_RANGE = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _next_marker(file: pa.NativeFile, marker: bytes, at: int, stop: int) -> int | None:
    """Where the first marker from ``at`` on begins, if that is before ``stop``."""
    while at < stop:
        file.seek(at)
        found = file.read(LEAST_RANGE + MARKER_BYTES - 1).find(marker)
        if found >= 0:
            return at + found if at + found < stop else None
        at += LEAST_RANGE
    return None


def read_range(path: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
    """The rows of the blocks that begin within a range of bytes."""
    store, inside = open_store(path)
    with store.open_input_file(inside) as file:
        head = file.read(len(SIGNATURE) + MARKER_BYTES)
        if head[: len(SIGNATURE)] != SIGNATURE:
            raise ValueError(f"{path} is no message archive")
        marker = head[len(SIGNATURE) :]
        at = _next_marker(file, marker, max(start, len(head)), stop)
        while at is not None and at < stop:
            file.seek(at)
            if file.read(MARKER_BYTES) != marker:
                raise ValueError(f"{path} is damaged at byte {at}")
            size = int.from_bytes(file.read(SIZE_BYTES), "little")
            yield from pa.ipc.open_stream(file.read(size))
            at += MARKER_BYTES + SIZE_BYTES + size
            at = at if at < file.size() else None


def read_archive(
    spark: SparkSession, path: str, parts: int = 8, schema: str = MESSAGES, stream: bool = False
) -> DataFrame:
    """The rows of all archive files in ``path``, read in ``parts`` tasks, each row once.

    With ``stream``, an endless stream that reads each new file once, in as many tasks.
    """
    reader = spark.readStream if stream else spark.read
    files = reader.format("binaryFile").schema(_FILES).option("pathGlobFilter", f"*{SUFFIX}").load(path)
    cuts = F.least(F.lit(parts), F.ceil(F.col("length") / LEAST_RANGE))
    ranges = files.select("path", "length", cuts.alias("cuts"), F.explode(F.sequence(F.lit(0), cuts - 1)).alias("i"))
    start, stop = F.expr("length * i div cuts"), F.expr("length * (i + 1) div cuts")
    ranges = ranges.select("path", start.alias("start"), stop.alias("stop")).repartition(parts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from read_range(part["path"], part["start"], part["stop"])

    return ranges.mapInArrow(read, schema)
