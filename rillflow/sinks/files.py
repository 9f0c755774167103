"""Text and CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.render import tuple_text, value_text


def tuple_lines(df: DataFrame, fields: list[str]) -> DataFrame:
    """One ``(a,b,...)`` line per row."""
    return df.select(tuple_text(*[F.col(f) for f in fields]).alias("value"))


def receiver_lines(df: DataFrame, fields: list[str], sep: str = ", ") -> DataFrame:
    """One ``a, b`` line per row, as sent to a line receiver; nulls as ``null``."""
    return df.select(F.concat_ws(sep, *[value_text(F.col(f)) for f in fields]).alias("value"))


def write_text(df: DataFrame, path: str, fields: list[str] | None = None, mode: str = "errorifexists",
               files: int | None = None) -> None:
    """Write rows as text lines (``(a,b)`` tuples when ``fields`` is given, else the single
    string column). ``mode='overwrite'`` replaces earlier output. ``files`` fixes the number
    of output files with a shuffle, keeping upstream stages parallel."""
    lines = tuple_lines(df, fields) if fields else df
    if files is not None:
        lines = lines.repartition(files)
    lines.write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    """Comma-separated fields without header; a null is an empty field."""
    out = df.repartition(files) if files is not None else df
    out.write.mode(mode).option("header", "false").option("nullValue", "").option("emptyValue", "").csv(path)
