"""Caller-supplied Python logic, for the cases a Column expression cannot state.

Built-in column functions run in the JVM and should be preferred. These helpers run the
caller's function in Python workers on Arrow batches: ``value_map`` one value in, one out;
``flat_map`` one row in, any number of rows out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def value_map(fn: Callable[[object], object], return_type: str) -> Callable[[Column], Column]:
    """A column function applying ``fn`` to each value of its argument (``None`` for null)."""
    result = StructType.fromDDL(f"value {return_type}")

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array(map(fn, values.to_pylist()), to_arrow_schema(result)[0].type)

    return apply


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Rows produced by ``fn`` for each input row (given as a dict), in ``schema``."""
    result = StructType.fromDDL(schema)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(result)
        for batch in batches:
            rows = [row for record in batch.to_pylist() for row in fn(record)]
            arrays = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(expand, result)
