"""Stream sources: watched folders of files, Kafka topics, and message decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An endless stream of the rows of files arriving in ``path``; each new file is read
    once, and the query's checkpoint records which files were read. The schema is declared,
    never inferred. ``max_files_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def watch_text_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An endless stream of text lines (``value``) from files arriving in ``path``; lines
    end at LF, CR LF or a lone CR."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    stream: bool = True,
) -> DataFrame:
    """Messages of ``topic`` with Spark's Kafka source (the connector must be on the
    classpath). Streams record offsets in the query checkpoint, so a restart resumes where
    it stopped."""
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def utf8_text(c) -> F.Column:
    """Bytes decoded as UTF-8; bytes that form no valid sequence become U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic rows with key and value decoded as text; null keys and values stay null."""
    return messages.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )
