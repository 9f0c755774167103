"""Typing raw text lines against a declared line schema.

A line schema lists positional fields of a line split at single spaces. Each field has a type
and, for typed fields, the reason recorded when it does not parse. Lines are checked in field
order; the first failing check names the reject reason (``null``, ``fields``, then the field
reasons). Parsing is pure column expressions, so it runs in the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.parse import int_field, jvm_trim, number_field
from rillflow.functions.text import split_single_space
from rillflow.operators.parallel import spread

_SPARK_TYPES = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # text, int, bigint or double
    trim: bool = False
    reason: str | None = None  # reject reason when a typed field does not parse


@dataclass(frozen=True)
class LineSchema:
    fields: tuple[Field, ...]

    @property
    def min_fields(self) -> int:
        return len(self.fields)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.kind], True) for f in self.fields])


# Body-temperature readings: "uid uname temp ts_raw location", extra fields ignored.
READING_LINE = LineSchema(
    (
        Field("uid", "int", trim=False, reason="uid"),
        Field("uname", "text", trim=True),
        Field("temp", "double", trim=True, reason="temp"),
        Field("ts_raw", "bigint", trim=False, reason="ts"),
        Field("location", "text", trim=True),
    )
)

# Daily case reports: "dt province adds possibles", every field trimmed, extra fields ignored.
REPORT_LINE = LineSchema(
    (
        Field("dt", "text", trim=True),
        Field("province", "text", trim=True),
        Field("adds", "int", trim=True, reason="adds"),
        Field("possibles", "int", trim=True, reason="possibles"),
    )
)


def _typed(raw: Column, kind: str) -> Column:
    if kind == "text":
        return raw
    if kind in ("int", "bigint"):
        return int_field(raw, kind)
    if kind == "double":
        return number_field(raw)
    raise ValueError(f"unknown field kind {kind!r}")


def parse_lines(df: DataFrame, schema: LineSchema, value: str = "value", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Add the typed fields of ``schema`` and a ``_reason`` column (null for valid lines).

    Three projections: split once, type each field, then name the first failing check from
    the typed columns. A typed field is null exactly when its text does not parse. The
    record leaves through a one-element ``inline`` so that a later filter on ``_reason`` is
    not pushed below the projections, which would split and check every line twice.
    """
    parts = spread(df).select(*keep, value, split_single_space(F.col(value)).alias("_parts"))
    typed = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_parts"), i)
        if f.trim:
            raw = jvm_trim(raw)
        typed.append(_typed(raw, f.kind).cast(_SPARK_TYPES[f.kind]).alias(f.name))
    fields = parts.select(*keep, value, F.size("_parts").alias("_n"), *typed)
    reason = F.when(F.col(value).isNull(), F.lit("null")).when(
        F.col("_n") < schema.min_fields, F.lit("fields")
    )
    for f in schema.fields:
        if f.reason is not None:
            reason = reason.when(F.col(f.name).isNull(), F.lit(f.reason))
    record = F.struct(*[F.col(f.name) for f in schema.fields], reason.alias("_reason"))
    return fields.select(*keep, value, F.inline(F.array(record)))


def ingest_lines(
    df: DataFrame,
    schema: LineSchema,
    value: str = "value",
    keep: Sequence[str] = ("seq",),
    on_error: str = "fail",
):
    """Type raw lines with ``schema``.

    ``on_error``:

    - ``fail`` (default): the job fails on the first malformed line, naming it.
    - ``skip``: malformed lines are dropped.
    - ``reject``: returns ``(typed, rejects)``; rejects hold ``keep``, the raw ``value`` and
      ``reason``. Together they hold every input row once.
    """
    parsed = parse_lines(df, schema, value, keep)
    names = [f.name for f in schema.fields]
    good = parsed.filter(F.col("_reason").isNull()).select(*keep, *names)
    if on_error == "skip":
        return good
    if on_error == "fail":
        checked = parsed.filter(
            F.when(F.col("_reason").isNull(), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed line ("), F.col("_reason"), F.lit("): "),
                                       F.coalesce(F.col(value), F.lit("<null>"))))
            )
        )
        return checked.select(*keep, *names)
    if on_error == "reject":
        rejects = parsed.filter(F.col("_reason").isNotNull()).select(
            *keep, value, F.col("_reason").alias("reason")
        )
        return good, rejects
    raise ValueError(f"on_error must be fail, skip or reject, not {on_error!r}")
