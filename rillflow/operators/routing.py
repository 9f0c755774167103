"""Route tagging, route selection and merging of tables or streams.

Routes are names attached to each row by predicates; a row may carry several. Selecting a
route is a filter, and merging is ``unionByName``, so all of it works on streams too.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_routes(df: DataFrame, rules: Mapping[str, Column], column: str = "routes") -> DataFrame:
    """Add ``column``: the names of the rules whose predicate holds, in rule order."""
    tags = F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()])
    return df.withColumn(column, F.filter(tags, lambda t: t.isNotNull()))


def select_route(df: DataFrame, name: str, column: str = "routes") -> DataFrame:
    """Rows carrying route ``name``, without the route column."""
    return df.filter(F.array_contains(column, name)).drop(column)


def merge_routes(df: DataFrame, names: list[str], column: str = "routes", route: str = "route") -> DataFrame:
    """The union of ``select_route(df, name)`` for every name, in one pass: each row appears
    once per selected route it carries, with that route's name in ``route``.

    A union of per-route selections would read and compute ``df`` once per route; exploding
    the matching tags gives the same rows from a single scan."""
    wanted = F.array(*[F.lit(n) for n in names])
    chosen = F.filter(column, lambda t: F.array_contains(wanted, t))
    return df.select(*[c for c in df.columns if c != column], F.explode(chosen).alias(route))


def union_all(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Merge tables or streams by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def co_map(
    left: DataFrame,
    left_fn: Callable[[DataFrame], DataFrame],
    right: DataFrame,
    right_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply one projection to each input and merge the results; columns missing on one
    side are null there, so both shapes stay apart."""
    return union_all(left_fn(left), right_fn(right), allow_missing=True)
