"""Add columns computed from a text column, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillflow.llm.words import chunks


def add_columns(
    df: DataFrame, schema: str, compute: Callable[..., Sequence], text: str = "text", *more: str
) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` returns for a slice of texts.

    ``compute`` also gets the same slice of each column named in ``more``.
    Slices hold a few MB of text (or one longer text), so memory stays bounded whatever the
    batch size. As with ``withColumn``, a column of the same name is replaced.
    """
    added = StructType.fromDDL(schema)
    new = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in new]
    at, *others = ([f.name.lower() for f in df.schema].index(name.lower()) for name in (text, *more))
    places = [i for i, f in enumerate(df.schema) if f.name.lower() not in new]
    result = StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(result)
        for batch in batches:
            for start, part in chunks(batch.column(at)):
                values = [
                    v if isinstance(v, pa.Array) else pa.array(v, out.field(len(kept) + i).type)
                    for i, v in enumerate(compute(part, *(batch.column(j).slice(start, len(part)) for j in others)))
                ]
                rows = [batch.column(i).slice(start, len(part)) for i in places]
                yield pa.RecordBatch.from_arrays(rows + values, names=out.names)

    return df.mapInArrow(run, result)
