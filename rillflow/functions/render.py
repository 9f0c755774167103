"""Text rendering of records and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's scientific rendering of a double: sign, one digit, point, digits, E, exponent.
_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E([+-]?[0-9]+)$"


def value_text(c: Column, null_text: str = "null") -> Column:
    """Plain text of a value, with ``null_text`` for null."""
    return F.coalesce(c.cast("string"), F.lit(null_text))


def tuple_text(*cols: Column) -> Column:
    """Render fields as a tuple: ``(a,b)``; nulls are written as ``null``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[value_text(c) for c in cols]), F.lit(")"))


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double, with at least one digit after the point.

    Spark renders doubles as the JVM does (``38.0``, ``36.6``, ``NaN``, ``Infinity``) but
    switches to scientific notation below 1e-3 and from 1e7 on (``1.0E7``). Those values are
    expanded here to positional notation with string functions, so no Python runs per row.
    """
    s = c.cast("string")
    # The JVM's text of some doubles has more digits than needed: try 15, then 16.
    tries = [F.format_string(f"%.{digits - 1}E", c) for digits in (15, 16)]
    shorter = F.coalesce(*(F.when(t.try_cast("double") == c, t) for t in tries), s)
    s = F.when(F.length(s) > 16, shorter).otherwise(s)
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    digits = F.concat(
        F.regexp_extract(s, _SCIENTIFIC, 2),
        F.regexp_replace(F.regexp_extract(s, _SCIENTIFIC, 3), "0+$", ""),
    )
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).cast("int")
    n = F.length(digits)
    int_len = exp + F.lit(1)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(int_len - n, F.lit(0))), F.lit(".0"))
    with_point = F.concat(
        F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + F.lit(1), n)
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.abs(exp) - F.lit(1)), digits)
    plain = F.when(exp < 0, small).when(n <= int_len, whole).otherwise(with_point)
    return F.when(s.rlike(_SCIENTIFIC), F.concat(sign, plain)).otherwise(s)
