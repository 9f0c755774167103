"""User-defined writers with one connection per task.

A writer factory returns an object with ``open(partition_id, epoch_id) -> bool``,
``process(row)`` and ``close(error)``: the protocol of Spark's ``foreach`` sink. The same
writer serves tables (through ``foreachPartition``) and streams (through
``writeStream.foreach``). Writers should key their writes (for example by ``seq``) so that a
retried task or a replayed micro-batch leaves no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame


def write_partitions(
    df: DataFrame,
    make_writer: Callable[[], object],
    epoch_id: int = 0,
    keys: Sequence[str] = (),
    targets: int | None = None,
) -> None:
    """Send every row of ``df`` through a writer opened once per task.

    With ``keys`` there are ``targets`` tasks, and rows with equal keys always go to the one with
    the same number. Writers that keep a file or database for each number then never share one.
    Each gets its rows in the order of ``keys``, so that an index on these grows at its end; in any
    other order, each write to a large index touches pages all over it."""
    if keys:
        df = df.repartition(targets, *keys).sortWithinPartitions(*keys)

    def run(rows):
        ctx = TaskContext.get()
        writer = make_writer()
        error = None
        try:
            if writer.open(ctx.partitionId() if ctx else 0, epoch_id):
                for row in rows:
                    writer.process(row)
        except Exception as e:
            error = e
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


def partition_batch_writer(
    make_writer: Callable[[], object], keys: Sequence[str] = (), targets: int | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that sends each micro-batch through such writers."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch, make_writer, batch_id, keys, targets)

    return write
