"""Nearest neighbours through sharded, robustly pruned graphs.

Vectors are spread over shards. In each, a directed graph is built: a greedy search for every
vector proposes neighbours, and pruning drops those that a kept neighbour is much closer to,
so the edges left point in different directions. A query searches every shard's graph with a
beam of candidates, and the best of all shards are its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillflow.session import saved
from rillflow.sources.tables import read_table

#: Distinct vectors of a shard, about.
SHARD = 4096
#: Edges of a vector, at most.
DEGREE = 32
#: Candidates kept while a graph is built, and while it is searched.
BUILD_BEAM, SEARCH_BEAM = 64, 96
#: How much closer a kept neighbour has to be for another to be dropped.
RELAXED = 1.2
#: Queries sent to the tasks at once.
QUERY_BLOCK = 50_000
_BATCH = 256


def _distances(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each point to the vectors in its row of ``ids`` (infinite for -1)."""
    found = ((vectors[ids] - points[:, None]) ** 2).sum(-1)
    return np.where(ids < 0, np.inf, found)


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, points: np.ndarray, beam: int) -> np.ndarray:
    """The nearest vectors found for each point, nearest first (-1 where there are fewer)."""
    rows = np.arange(len(points))[:, None]
    ids = np.full((len(points), beam), -1)
    ids[:, 0] = start
    near = _distances(vectors, ids, points)
    done = ids < 0
    seen = np.zeros((len(points), len(vectors) + 1), bool)  # the last column stands for -1
    seen[:, [start, -1]] = True
    while not done.all():
        # The four best candidates of every point that have not been followed yet.
        follow = np.argsort(np.where(done, np.inf, near), 1, kind="stable")[:, :4]
        nodes = np.where(done[rows, follow], -1, ids[rows, follow])
        done[rows, follow] = True
        new = np.where(nodes[:, :, None] < 0, -1, graph[nodes]).reshape(len(points), -1)
        new = np.sort(new, 1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        near = np.concatenate([near, _distances(vectors, new, points)], 1)
        ids, done = np.concatenate([ids, new], 1), np.concatenate([done, new < 0], 1)
        best = np.argsort(near, 1, kind="stable")[:, :beam]
        near, ids, done = near[rows, best], ids[rows, best], done[rows, best]
    return ids


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each node out of its row of candidates."""
    rows = np.arange(len(nodes))
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    left = _distances(vectors, candidates, vectors[nodes])
    own = left.copy()
    found = vectors[candidates]
    squares = (found**2).sum(-1)
    between = squares[:, :, None] + squares[:, None] - 2 * found @ found.transpose(0, 2, 1)
    result = np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        best = left.argmin(1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        result[some, k] = candidates[rows, best][some]
        left[RELAXED**2 * between[rows, best] <= own] = np.inf
        left[rows, best] = np.inf
    return result


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of every vector (-1 for none), and the vector to start searches from."""
    rng, count = np.random.default_rng(11), len(vectors)
    start = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    graph = np.full((count, DEGREE), -1)
    if count > 1:
        graph[:, : DEGREE // 2] = rng.integers(0, count, (count, DEGREE // 2))
    for _ in range(2):
        order = rng.permutation(count)
        for at in range(0, count, _BATCH):
            nodes = order[at : at + _BATCH]
            found = beam_search(vectors, graph, start, vectors[nodes], BUILD_BEAM)
            graph[nodes] = robust_prune(vectors, nodes, np.concatenate([found, graph[nodes]], 1))
            # Edges back, as many for each neighbour at a time as it has room for.
            back = pd.DataFrame({"to": graph[nodes].ravel(), "of": np.repeat(nodes, DEGREE)})
            back = back[back["to"] >= 0].sort_values(["to", "of"])
            turn = back.groupby("to").cumcount()
            for part in range(0, int(turn.max() + 1) if len(turn) else 0, DEGREE):
                some = back[(turn >= part) & (turn < part + DEGREE)]
                targets, row = np.unique(some["to"], return_inverse=True)
                added = np.full((len(targets), DEGREE), -1)
                added[row, turn[some.index] - part] = some["of"]
                graph[targets] = robust_prune(vectors, targets, np.concatenate([graph[targets], added], 1))
    return graph, start


def build_index(vectors: DataFrame, *, ids_kept: int) -> DataFrame:
    """One row for each shard: its distinct vectors, their graph, and the ids that share a vector.

    Of the ids of equal vectors the ``ids_kept`` smallest are kept: no more can be among that
    many nearest neighbours.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = vectors.withColumn("place", place).where(F.col("place") <= ids_kept)
    nodes = saved(kept.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = nodes.count() // SHARD + 1
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(group["vector"]).astype(np.float32)
        graph, start = build_graph(data)
        ids = group["ids"]
        return pd.DataFrame(
            {
                "dimension": [data.shape[1]],
                "start": [start],
                "vectors": [data.tobytes()],
                "graph": [graph.astype(np.int32).tobytes()],
                "ids": [np.concatenate(ids.to_list()).astype(np.int64).tobytes()],
                "counts": [ids.str.len().to_numpy(np.int32).tobytes()],
            }
        )

    schema = "dimension int, start int, vectors binary, graph binary, ids binary, counts binary"
    grouped = nodes.groupBy(F.size("vector").alias("size"), shard.alias("shard"))
    return saved(grouped.applyInPandas(build, schema), "graph-index").repartition(shards)


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ids of every shard for a block of queries, without the query's own."""
    table = queries.toPandas()
    block = queries.sparkSession.sparkContext.broadcast((table["id"].to_numpy(), list(table["vector"])))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, points = block.value
        sizes = np.array([len(p) for p in points])
        for shard in (row for batch in batches for row in batch.itertuples()):
            data = np.frombuffer(shard.vectors, np.float32).reshape(-1, shard.dimension)
            graph = np.frombuffer(shard.graph, np.int32).reshape(-1, DEGREE)
            ids, counts = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.counts, np.int32)
            first = np.append(0, np.cumsum(counts))
            fitting = np.flatnonzero(sizes == shard.dimension)
            for at in range(0, len(fitting), _BATCH):
                asked = fitting[at : at + _BATCH]
                wanted = np.stack([points[i] for i in asked])
                found = beam_search(data, graph, shard.start, wanted.astype(np.float32), SEARCH_BEAM)[:, : k + 1]
                exact = np.sqrt(((data[found].astype(float) - wanted[:, None].astype(float)) ** 2).sum(-1))
                row, column = np.nonzero(found >= 0)
                node = found[row, column]
                each = np.repeat(np.arange(len(row)), counts[node])
                place = np.arange(len(each)) - np.repeat(np.cumsum(counts[node]) - counts[node], counts[node])
                out = pd.DataFrame(
                    {
                        "query_id": names[asked[row[each]]],
                        "vec_id": ids[first[node[each]] + place],
                        "score": exact[row[each], column[each]],
                    }
                )
                out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"])
                yield out.groupby("query_id").head(k)

    return index.mapInPandas(search, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, is_query: str, *, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (distance) of each query's ``k`` nearest.

    Queries are the rows for which the SQL condition ``is_query`` holds; they search all other
    rows, ties going to the smaller id. Rows without an id, and vectors that are null, zero or
    hold null or non-finite numbers, take no part. Of several vectors under one id the
    smallest counts; vectors of another length are no neighbours.
    """
    good = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    source = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    source = source.where(f"vec_id IS NOT NULL AND {good} AND exists(embedding, x -> x <> 0)")
    source = source.groupBy(F.col("vec_id").alias("id")).agg(F.min("embedding").alias("vector"))
    source = saved(source, "vectors")
    index = build_index(source, ids_kept=k + 1)
    queries = source.withColumnRenamed("id", "vec_id").where(is_query).withColumnRenamed("vec_id", "id")
    blocks = queries.count() // QUERY_BLOCK + 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    found = None
    for n in range(blocks):
        part = saved(search_index(index, queries.where(block == n), k), "neighbours")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
