"""Jobs over a dump of the case-report topic (Kafka-shaped rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.plans.reports import province_totals, typed_reports
from rillflow.sources.streams import decode_messages
from rillflow.sources.tables import read_table

MESSAGES = "report_messages"

def report_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with key and value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return decode_messages(read_table(spark, tables_dir, MESSAGES))


def message_totals(messages: DataFrame) -> DataFrame:
    """(dt, province) totals over every delivery; tombstones skipped, malformed dropped."""
    lines = decode_messages(messages).filter(F.col("value").isNotNull()).select(F.col("offset").alias("seq"), "value")
    good = typed_reports(lines, on_error="skip")
    return province_totals(good)
