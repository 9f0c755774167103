"""Key-value store upserts: one pipelined batch of ``SET key value`` per task.

A client factory takes the number of its task and returns an object with ``set_many(pairs)`` and ``close()``; later writes
replace earlier ones. ``redis_client`` adapts a Redis server when the ``redis`` package is
installed. Rows must hold one row per key (the latest), so the store ends in the same state
whatever order tasks run in and however often a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame


def upsert_kv(df: DataFrame, make_client: Callable[[int], object], key: str = "key", value: str = "value",
              batch: int = 500, shards: int | None = None) -> None:
    """Write ``key -> value`` for every row, one client per task, pipelined in batches.

    With ``shards`` there are so many tasks, and a key always goes to the one with the same
    number, for stores that are split by key."""

    def run(rows):
        client = make_client(TaskContext.get().partitionId())
        try:
            pending = []
            for row in rows:
                pending.append((row[key], row[value]))
                if len(pending) >= batch:
                    client.set_many(pending)
                    pending = []
            if pending:
                client.set_many(pending)
        finally:
            client.close()

    pairs = df.select(key, value)
    (pairs.repartition(shards, key) if shards else pairs).foreachPartition(run)


def kv_batch_upserter(make_client: Callable[[int], object], key: str = "key", value: str = "value"):
    """A ``foreachBatch`` function upserting each micro-batch into the store."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        upsert_kv(batch_df, make_client, key, value)

    return write


class RedisClient:
    """Pipelined ``SET`` against a Redis server (needs the ``redis`` package)."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0):
        try:
            import redis
        except ImportError as e:  # optional dependency
            raise RuntimeError("the redis package is not installed") from e
        self._conn = redis.Redis(host=host, port=port, db=db)

    def set_many(self, pairs) -> None:
        pipe = self._conn.pipeline(transaction=False)
        for k, v in pairs:
            pipe.set(k, v)
        pipe.execute()

    def close(self) -> None:
        self._conn.close()
