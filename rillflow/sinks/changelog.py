"""Update-mode stream output kept as a changelog of absolute values.

Each micro-batch's changed rows are written to ``<path>/batch_id=<id>``, replacing that
folder, so a replayed batch rewrites the same rows and changes nothing. The current content
is the latest row per key by batch id. Rows hold absolute totals, never increments.

Every so many batches the whole content is also written as a snapshot, so a read touches one
snapshot and the batches after it, however long the stream has run. Folders count only once
Spark has marked them complete (``_SUCCESS``): an interrupted snapshot is ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches from one snapshot to the next.
SNAPSHOT_EVERY = 100


def batch_writer(path: str, keys: Sequence[str], every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to its own folder, and a
    snapshot after every ``every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if (batch_id + 1) % every == 0 and batch_id not in _snapshots(batch.sparkSession, path):
            content = latest(batch.sparkSession, path, keys)
            content.write.mode("overwrite").parquet(f"{path}/_snapshots/batch_id={batch_id}")

    return write


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """The batch ids of the completely written snapshots."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_snapshots/batch_id=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [int(f.getPath().getParent().getName().split("=")[1]) for f in found or ()]


def _batches(spark: SparkSession, path: str, first: int) -> list[str]:
    """The folders of the complete batches from ``first`` on. Streams number their batches
    without gaps, so older folders need not be listed."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    folders = (f"{path}/batch_id={i}" for i in itertools.count(first))
    return list(itertools.takewhile(lambda folder: fs.exists(hadoop_path(f"{folder}/_SUCCESS")), folders))


def latest(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The latest row per key across all batches written by ``batch_writer``, or across those
    with a smaller id than ``before``."""
    snapshot = max((i for i in _snapshots(spark, path) if before is None or i < before), default=-1)
    after = _batches(spark, path, snapshot + 1)[: None if before is None else before - snapshot - 1]
    log = spark.read.option("basePath", path).parquet(*after) if after else None
    if snapshot >= 0:
        base = f"{path}/_snapshots"
        before = spark.read.option("basePath", base).parquet(f"{base}/batch_id={snapshot}")
        log = before.unionByName(log) if log is not None else before
    if log is None:
        raise FileNotFoundError(f"no complete batch in {path}")
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return best.select(*keys, *[F.col("_v." + c).alias(c) for c in values])
