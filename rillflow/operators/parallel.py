"""Parallelism for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions (default: the
    cluster's parallelism) when it has fewer, as a few large unsplittable input files do.

    Large inputs already have more partitions than cores, so this adds no shuffle to them.
    Streams are left as they are."""
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
