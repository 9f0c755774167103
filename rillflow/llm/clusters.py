"""Group vectors around centroids in exact integer arithmetic, with Spark's own functions alone.

Components are scaled and rounded down to integers, so sums don't depend on the order in which
tasks add them, and every run gives the same clusters. Each round sends one row of sums for every
centroid and task; the driver holds the centroids and nothing else.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import saved
from rillflow.sources.tables import read_table

#: Scaled components are held within this bound, so that squared distances fit 64 bits.
BOUND = 1 << 27


class Clusters(NamedTuple):
    """``rows`` are the clustered rows with ``cluster`` and ``distance`` (squared)."""

    rows: DataFrame
    centroids: list[list[int]]


def _scaled(vector: Column, scale: int) -> Column:
    near = lambda x: F.least(F.greatest(x.cast("double") * scale, F.lit(float(-BOUND))), F.lit(float(BOUND)))
    return F.transform(vector, lambda x: F.floor(near(x)).cast("int"))


def _usable(vector: Column, size: int) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (F.size(vector) == size) & F.forall(vector, finite)


def _nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """The smallest (squared distance, number) of all centroids."""

    def squared(x: Column, y: Column) -> Column:
        return (x - y).cast("long") * (x - y)

    def measured(centroid: Column, number: Column) -> Column:
        squares = F.zip_with(vector, centroid, squared)
        return F.struct(F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance"), number.alias("cluster"))

    literals = F.expr("array(%s)" % ", ".join("array(%s)" % ", ".join(map(str, c)) for c in centroids))
    return F.array_min(F.transform(literals, measured))


def cluster_vectors(
    df: DataFrame, vector: str, first: Column, *, size: int = 64, count: int = 40, rounds: int = 5, scale: int = 256
) -> Clusters:
    """Cluster the rows of ``df`` around ``count`` centroids.

    The first centroids are the vectors with the smallest ``first`` (equal ones by their
    components), or all if there are fewer. Ties go to the centroid with the smaller number, and a
    centroid that loses all its vectors stays where it is. Vectors that are null, of another
    ``size``, or hold null or non-finite components are left out. Components beyond ``BOUND`` after
    scaling count as ``BOUND``. Columns named ``cluster`` or ``distance`` are replaced.
    """
    kept = df.where(_usable(F.col(vector), size))
    kept = saved(kept.select(F.struct("*").alias("row"), _scaled(F.col(vector), scale).alias("v"), first.alias("first")), "vectors")
    start = kept.select("first", "v").orderBy("first", "v").limit(count).collect()
    centroids = [list(row.v) for row in start] or [[0] * size]
    sums = [F.sum(F.col("v")[i].cast("long")) for i in range(size)]
    for _ in range(rounds):
        cluster = _nearest(F.col("v"), centroids)["cluster"]
        for number, n, *total in kept.groupBy(cluster).agg(F.count("*"), *sums).collect():
            centroids[number] = [t // n for t in total]
    old = [F.col("row")[f.name].alias(f.name) for f in df.schema if f.name.lower() not in ("cluster", "distance")]
    found = kept.withColumn("found", _nearest(F.col("v"), centroids))
    rows = found.select(*old, F.col("found.cluster").alias("cluster"), F.col("found.distance").alias("distance"))
    return Clusters(rows, centroids)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and all of them are."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows, centroids = cluster_vectors(vectors, "embedding", order)
    rows = saved(rows.select("vec_id", "cluster", "distance"), "clusters")
    total = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values: F.get(F.lit(values), F.col("cluster"))
    return rows.select(
        "*",
        of_cluster([total.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(total.values())).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )
