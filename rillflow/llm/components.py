"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import saved


def _pairs(df: DataFrame, *pairs: tuple[str | int, str | int]) -> DataFrame:
    """Rows ``u``, ``v`` for each given pair of columns (or numbers) of every row."""
    value = lambda x: F.col(x) if isinstance(x, str) else F.lit(x)
    return df.select(F.inline(F.array(*(F.struct(value(u).alias("u"), value(v).alias("v")) for u, v in pairs))))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one parent and no children, or only children."""
    roles = _pairs(edges, ("u", 1), ("v", 0)).groupBy("u").agg(F.sum("v").alias("parents"), F.count("*").alias("n"))
    return roles.where("parents > 0 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge.

    ``edges`` has the integer columns ``a`` and ``b``. Rounds hang each node's larger
    neighbours, then its smaller ones, under the smallest, until only stars are left; their
    number grows with the logarithm of the graph's size. No node's neighbours are gathered in
    one place, and each round starts from saved edges.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = saved(edges, "component-edges")
    while not _only_stars(edges):
        both = _pairs(edges, ("u", "v"), ("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least"))
        root = F.least("u", "least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), root.alias("v"))
        root = large.groupBy("u").agg(F.min("v").alias("root"))
        small = _pairs(large.join(root, "u"), ("u", "root"), ("v", "root")).where("u <> v").distinct()
        edges = saved(small, "component-edges")
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct())
