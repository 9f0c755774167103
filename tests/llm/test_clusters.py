import math
import random

from pyspark.sql import functions as F

from rillflow.llm.clusters import BOUND, cluster_vectors


def by_hand(rows, count, rounds, size, scale=256):
    """The same rounds over plain lists."""
    vectors = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [vectors[i] for i in sorted(vectors)[:count]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [vectors[i] for i, (_, own) in found.items() if own == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centroids


def test_matches_plain_lists_with_odd_vectors(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.choice([-1.5, 0.1, 2.0]) + rnd.random() for _ in range(3)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # many copies of one vector
    rows += [(-1, None), (-2, []), (-3, [1.0, 2.0]), (-4, [1.0, None, 2.0]), (-5, [1.0, float("nan"), 0.0]), (-6, [float("inf"), 0.0, 0.0])]
    df = spark.createDataFrame(rows, "id int, v array<double>").repartition(4)
    got = cluster_vectors(df, "v", F.col("id"), size=3, count=7, rounds=4)
    want, centroids = by_hand(rows, 7, 4, 3)
    assert got.centroids == centroids
    assert {r.id: (r.distance, r.cluster) for r in got.rows.collect()} == want


def test_few_vectors_huge_components_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0], "a"), (2, [-1e300, 0.0], "b")], "id int, v array<double>, Cluster string")
    got = cluster_vectors(df, "v", F.col("id"), size=2, count=1, rounds=0)
    assert got.rows.columns == ["id", "v", "cluster", "distance"]
    assert {r.id: r.distance for r in got.rows.collect()} == {1: 0, 2: (2 * BOUND) ** 2}
    assert cluster_vectors(df.limit(0), "v", F.col("id"), size=2).rows.collect() == []


def test_no_python_runs_in_tasks(spark, capsys):
    df = spark.createDataFrame([(1, [1.0, 0.0])], "id int, v array<double>")
    cluster_vectors(df, "v", F.col("id"), size=2).rows.explain()
    assert "Python" not in capsys.readouterr().out
