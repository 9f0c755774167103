"""Publishing rows as messages to a topic.

Messages are rows ``topic, key, value`` (binary key and value). ``write_topic`` uses Spark's
Kafka sink when the connector is on the classpath; ``path`` writes the same rows to a Parquet
folder instead, for environments without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(df: DataFrame, bootstrap_servers: str | None = None, path: str | None = None,
                mode: str = "append") -> None:
    """Write ``topic, key, value`` rows to Kafka, or to a Parquet folder at ``path``.

    Per key, messages keep the order of the batch when the rows of one key are in one
    partition, sorted by their sequence: callers repartition by key and sort within
    partitions first."""
    if bootstrap_servers:
        df.select("topic", "key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).save()
    elif path:
        df.write.mode(mode).parquet(path)
    else:
        raise ValueError("give bootstrap_servers or path")


def ordered_messages(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Messages hash-partitioned by key and sorted by ``seq`` within each partition, so a
    producer per partition sends each key's messages in sequence order."""
    parted = messages.repartition(partitions, "key") if partitions else messages.repartition("key")
    return parted.sortWithinPartitions("key", "seq")
