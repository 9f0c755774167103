"""Finite inputs given as Python values, in argument order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence] | Iterable[object],
    schema: T.StructType | str,
    seq: str | None = "seq",
) -> DataFrame:
    """A table of ``rows`` with a declared schema. Scalars are wrapped as one-field rows.

    When ``seq`` is given, a 0-based column of that name records argument order, so that
    order-dependent operators (rolling aggregates) see the rows in the order written.
    """
    fixed = [tuple(r) if isinstance(r, (tuple, list)) else (r,) for r in rows]
    if seq is not None:
        fixed = [(i, *r) for i, r in enumerate(fixed)]
        if isinstance(schema, str):
            schema = f"{seq} BIGINT, {schema}"
        else:
            schema = T.StructType([T.StructField(seq, T.LongType(), False), *schema.fields])
    return spark.createDataFrame(fixed, schema)


def range_rows(spark: SparkSession, n: int, modulus: int = 100, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` generated rows ``id, value`` with ``value`` a seeded hash of ``id`` in
    ``[0, modulus)``: a deterministic, parallel stand-in for a random-number source."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return ids.select("id", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(modulus)).cast("int").alias("value"))
