import numpy as np
import pytest

from rillflow.llm import neighbours


def brute_force(rows, asked, k=10):
    """(query, id, distance) of the nearest of all other rows."""
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], np.float32).astype(float)
    out = []
    for q in np.flatnonzero(asked(ids)):
        distance = np.sqrt(((data - data[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if i != q][:k]
        out += [(int(ids[q]), int(ids[i]), float(distance[i])) for i in order]
    return out


def found(df):
    return [(r.query_id, r.vec_id, r.score) for r in df.orderBy("query_id", "rank").collect()]


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(60)]
    rows += [(100 + i, [1.0] * 8) for i in range(40)]  # equal vectors: the smallest ids win
    odd = [(None, [1.0] * 8), (200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8)]
    odd += [(204, [float("inf")] * 8), (205, [1.0, 2.0]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    result = neighbours.nearest_neighbours(table, "vec_id % 10 = 0")
    expected = brute_force(rows, lambda ids: ids % 10 == 0)
    assert [r[:2] for r in found(result)] == [r[:2] for r in expected]
    assert np.allclose([r[2] for r in found(result)], [r[2] for r in expected], atol=1e-12)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [3.0])], "vec_id long, embedding array<float>")
    assert found(neighbours.nearest_neighbours(table, "vec_id = 0")) == [(0, 1, 2.0)]
    assert found(neighbours.nearest_neighbours(table.limit(0), "true")) == []


@pytest.mark.parametrize("shard", [500, 4096])
def test_recall_over_tables(spark, tables, shard, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", shard)
    path = f"{tables}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    expected = {r[:2] for r in brute_force(rows, lambda ids: ids % 100 == 0)}
    result = {r[:2] for r in found(neighbours.embedding_neighbours(spark, path))}
    assert len(result) == len(expected)
    assert len(result & expected) >= 0.95 * len(expected)
