"""Typed field extraction from raw text fields.

The checks are regular expressions evaluated by the JVM, followed by ``try_cast`` so that
out-of-range integers become null instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign, then ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A number: optional sign, digits with at most one point, optional exponent; or NaN; or
# Infinity with an optional sign.
NUMBER_PATTERN = (
    r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
)
# Characters a JVM-style trim removes: everything up to and including U+0020.
_TRIMMED = "".join(map(chr, range(0x21)))


def jvm_trim(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (tabs, CR and LF included)."""
    return F.btrim(c, F.lit(_TRIMMED))


def int_field(c: Column, type_name: str = "int") -> Column:
    """``c`` as an integer of ``type_name`` (``int`` or ``bigint``), or null when it is not
    a plain signed decimal integer within range."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast(type_name))


def number_field(c: Column) -> Column:
    """``c`` as a double, or null when it is not a decimal number, NaN or Infinity."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
