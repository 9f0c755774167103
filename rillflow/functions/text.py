"""Tokenising rules for text lines.

Two rules are supported:

- single space: split at every U+0020. An empty line is one empty token; otherwise trailing
  spaces are dropped first, a line of spaces only has no tokens, and leading or doubled spaces
  give empty tokens. Tabs, line breaks and no-break spaces are ordinary characters.
- whitespace runs: split at runs of space, tab, LF, CR, VT and FF, with the same treatment of
  empty lines, trailing whitespace and a leading empty token. No-break space is not whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of the "whitespace runs" rule: space, tab, LF, CR, VT, FF.
WHITESPACE_CLASS = r"[ \t\n\r\x0B\x0C]"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_single_space(value: Column | str) -> Column:
    """Token array of ``value`` under the single-space rule (null stays null)."""
    v = _col(value)
    stripped = F.rtrim(v)  # Spark's rtrim removes U+0020 only
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", _empty())
        .otherwise(F.split(stripped, " ", -1))
    )


def split_whitespace_runs(value: Column | str) -> Column:
    """Token array of ``value`` under the whitespace-runs rule (null stays null)."""
    v = _col(value)
    stripped = F.rtrim(v, F.lit(" \t\n\r\x0b\x0c"))
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", _empty())
        .otherwise(F.split(stripped, WHITESPACE_CLASS + "+", -1))
    )


SPLITTERS = {
    "single_space": split_single_space,
    "whitespace_runs": split_whitespace_runs,
}


def splitter(rule: str):
    try:
        return SPLITTERS[rule]
    except KeyError:
        raise ValueError(f"unknown tokenising rule {rule!r}; use one of {sorted(SPLITTERS)}") from None
