"""Running aggregates on a stream: one output row per input row, across micro-batches and restarts.

Spark's own stream aggregates emit once per key and micro-batch, and windows over rows are not
allowed on streams. Here each micro-batch goes through the same ``rolling`` as a table does, which
splits keys with many rows over several tasks, and goes on from the summaries of all earlier
batches. These summaries (sums, extremes, whole rows) are kept per key in a changelog folder with
one version per micro-batch. A batch always starts from the version before its own, so running it
again gives the same rows and the same summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from rillflow.operators.rolling import DEFAULT_ROWS_PER_BUCKET, RollingAgg, rolling_on
from rillflow.sinks.changelog import batch_writer, latest


def running_batches(
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[RollingAgg],
    state: str,
    emit: Callable[[DataFrame, int], None],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``emit`` each micro-batch's rows with their running
    aggregates. ``state`` is the folder of the summaries; it belongs to the stream's checkpoint.
    The rows of a key must arrive in order from batch to batch, in any order within one."""
    save = batch_writer(state, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = latest(batch.sparkSession, state, keys, before=batch_id) if batch_id else None
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with rolling_on(batch, keys, order, aggs, before, rows_per_bucket) as (rows, summaries):
                emit(rows, batch_id)
                save(summaries, batch_id)
        finally:
            batch.unpersist()

    return write
