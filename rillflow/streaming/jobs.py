"""Structured Streaming forms of the jobs.

Every job takes a streaming DataFrame (from ``rillflow.sources.streams``), sink locations and
a checkpoint folder, starts the query and returns it. The checkpoint holds source progress
and per-key state, so stopping a job and starting it again with the same checkpoint neither
loses nor repeats input. ``trigger`` defaults to ``availableNow`` (process what has arrived,
then stop); pass ``{"processingTime": "5 seconds"}`` to keep running.

Sinks that must stay exactly-once under replays either use Spark's file sink (its commit log
is exactly-once) or write each micro-batch to a folder named by its batch id, replacing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators import rolling as R
from rillflow.operators.ingest import READING_LINE, REPORT_LINE, parse_lines
from rillflow.operators.tokenize import longer_than, tokenize
from rillflow.plans import reports, temperature
from rillflow.plans.words import LONG_WORD
from rillflow.sinks.changelog import batch_writer
from rillflow.sinks.fanout import fan_out_batches
from rillflow.sinks.jdbc import create_if_missing, jdbc_batch_upserter, upsert_jdbc
from rillflow.sinks.keyvalue import upsert_kv
from rillflow.sinks.partitions import write_partitions
from rillflow.sinks.topic import ordered_messages, write_topic
from rillflow.session import is_complete
from rillflow.sources.streams import decode_messages, utf8_text
from rillflow.streaming.running import running_batches


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")


def _append_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return _start(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def _foreach_batch(df: DataFrame, fn: Callable, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    return _start(df.writeStream.outputMode(mode).foreachBatch(fn), checkpoint, trigger)


def _running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[R.RollingAgg],
    emit: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
    **kw,
) -> StreamingQuery:
    """Running aggregates, whose summaries are kept beside the checkpoint."""
    write = running_batches(keys, order, aggs, f"{checkpoint.rstrip('/')}-summaries", emit, **kw)
    return _foreach_batch(df, write, checkpoint, "append", trigger)


def _to_folders(out: str, *columns: str) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch to a folder of its own, so that a replay rewrites it."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.selectExpr(*columns).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


# --- keyed pairs --------------------------------------------------------------------------

def pair_totals(pairs: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each key's 64-bit total, emitted in update mode for the keys that changed in a
    micro-batch and kept in a changelog folder (read it with ``changelog.latest``)."""
    totals = pairs.groupBy("k").agg(F.sum(F.col("v").cast("bigint")).alias("total"))
    return _foreach_batch(totals, batch_writer(changelog, ["k"]), checkpoint, "update", trigger)


def rolling_pair_sums(pairs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **kw) -> StreamingQuery:
    """One running key sum per arriving row, written to Parquet files at ``out``."""
    emit = _to_folders(out, "seq", "k", "running")
    return _running(pairs, ["k"], ["seq"], [R.sum_("v", "running")], emit, checkpoint, trigger, **kw)


def rolling_pair_summary(pairs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **kw) -> StreamingQuery:
    """Each arriving row with its key's running count, sum, min and max and their rows."""
    aggs = [R.count_rows("n_rows"), R.sum_("v", "running_sum"), R.min_by("v", "_min"), R.max_by("v", "_max")]
    emit = _to_folders(
        out, "seq", "k", "n_rows", "running_sum",
        "_min.value AS min_v", "_max.value AS max_v", "_min.seq AS min_seq", "_max.seq AS max_seq",
    )
    # A micro-batch is kept while it is worked on, so it holds only the columns that are used.
    used = pairs.select("seq", "k", "v")
    return _running(used, ["k"], ["seq"], aggs, emit, checkpoint, trigger, **kw)


def rolling_pair_extremes(pairs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **kw) -> StreamingQuery:
    """Each arriving row with its key's first row so far and the whole rows that hold its smallest
    and largest value. On a tie the earliest row holds it; until a key has a value, there is none."""
    aggs = [R.first("_first", ["tag"]), R.min_by("v", "_min", ["tag"]), R.max_by("v", "_max", ["tag"])]
    held = [
        f"_{kind}.{field} AS {kind}_{name}"
        for kind in ("min", "max")
        for field, name in (("value", "v"), ("seq", "seq"), ("tag", "tag"))
    ]
    emit = _to_folders(out, "seq", "k", "_first.tag AS first_tag", *held)
    return _running(pairs, ["k"], ["seq"], aggs, emit, checkpoint, trigger, **kw)


# --- case reports -------------------------------------------------------------------------

def _valid_reports(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines, REPORT_LINE, keep=["seq"])
    return parsed.filter(F.col("_reason").isNull()).select("seq", "dt", "province", "adds", "possibles")


_REPORT_SUMS = [R.sum_("adds", "_a"), R.sum_("possibles", "_p")]
_REPORT_TOTALS = ["seq", *reports.KEYS, "_a AS adds", "_p AS possibles"]


def running_province_totals(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **kw) -> StreamingQuery:
    """One row per valid report line with its (dt, province) running totals."""
    emit = _to_folders(out, *_REPORT_TOTALS)
    return _running(_valid_reports(lines), reports.KEYS, ["seq"], _REPORT_SUMS, emit, checkpoint, trigger, **kw)


def province_totals_to_db(
    lines: DataFrame, url: str, table: str, checkpoint: str, props: dict | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a database table of (dt, province) totals current: update-mode totals, one bulk
    upsert per micro-batch. An existing table needs a unique key on (dt, province) and is used as
    it is; a missing one is created."""
    create_if_missing(lines.sparkSession, url, table, reports.TABLE_COLUMNS, reports.KEYS, props)
    totals = reports.province_totals(_valid_reports(lines))
    return _foreach_batch(totals, jdbc_batch_upserter(url, table, reports.KEYS, props), checkpoint, "update", trigger)


def province_totals_takeover(
    lines: DataFrame,
    stored: Callable[[], DataFrame | None],
    make_writer: Callable[[], object],
    checkpoint: str,
    targets: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Go on from the totals that an earlier job has left in a table.

    ``stored`` reads that table (``dt, province, adds, possibles``), or returns None if there is
    none yet. It is called once in the life of a checkpoint, and its content is saved beside it.
    What is written are always whole totals: those saved plus those of the stream so far. So
    neither a repeated micro-batch nor a restart counts anything twice, though the table has
    changed meanwhile. Each task of a micro-batch opens one writer (see ``write_partitions``),
    which must replace rows by (dt, province) and may create the table; its errors fail the job.
    """
    base = f"{checkpoint.rstrip('/')}-taken-over"
    spark = lines.sparkSession
    if not is_complete(spark, base):
        before = stored()
        if before is None:
            before = spark.createDataFrame([], "dt string, province string, adds long, possibles long")
        before.select(*reports.KEYS, "adds", "possibles").write.mode("overwrite").parquet(base)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.parquet(base).withColumnsRenamed({"adds": "_a", "possibles": "_p"})
        whole = {
            "adds": F.col("adds") + F.coalesce("_a", F.lit(0)),
            "possibles": F.col("possibles") + F.coalesce("_p", F.lit(0)),
        }
        rows = batch.join(before, reports.KEYS, "left").withColumns(whole).drop("_a", "_p")
        write_partitions(rows, make_writer, batch_id, reports.KEYS, targets)

    return _foreach_batch(reports.province_totals(_valid_reports(lines)), write, checkpoint, "update", trigger)


def province_totals_to_kv(
    lines: DataFrame,
    make_client: Callable[[int], object],
    checkpoint: str,
    shards: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a key-value store of ``dt_province -> adds_possibles`` current. Within a batch,
    when two (dt, province) pairs share a key text, the one with the later line wins, as it
    would by arrival."""
    valid = _valid_reports(lines)
    totals = valid.groupBy(*reports.KEYS).agg(
        F.sum(F.col("adds").cast("bigint")).alias("adds"),
        F.sum(F.col("possibles").cast("bigint")).alias("possibles"),
        F.max("seq").alias("seq"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        kv = reports.total_key_values(batch)
        latest = kv.groupBy("key").agg(F.max_by("value", "seq").alias("value"))
        upsert_kv(latest, make_client, shards=shards)

    return _foreach_batch(totals, write, checkpoint, "update", trigger)


def province_totals_to_topic(
    lines: DataFrame,
    topic: str,
    checkpoint: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    keyed: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish every running total as a message ``dt_province_adds_possibles``; per key,
    messages are sent in line order. Without keys (``keyed=False``) they are spread and
    ordered in the same way, and the key is left out at the end."""

    def write(batch: DataFrame, batch_id: int) -> None:
        msgs = ordered_messages(reports.total_messages(batch.selectExpr(*_REPORT_TOTALS), topic))
        if not keyed:
            msgs = msgs.withColumn("key", F.lit(None).cast("binary"))
        target = f"{path}/batch_id={batch_id}" if path else None
        write_topic(msgs, bootstrap_servers, target, mode="overwrite")

    return _running(_valid_reports(lines), reports.KEYS, ["seq"], _REPORT_SUMS, write, checkpoint, trigger)


def topic_province_totals(
    messages: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """(dt, province) totals from report messages, every delivery counted, tombstones
    skipped; kept current in a changelog folder."""
    lines = decode_messages(messages).filter(F.col("value").isNotNull()).select(
        F.col("offset").alias("seq"), "value"
    )
    totals = reports.province_totals(_valid_reports(lines))
    return _foreach_batch(totals, batch_writer(changelog, ["dt", "province"]), checkpoint, "update", trigger)


def topic_report_rejects(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The report messages that cannot be typed, with the reason, appended to ``out``."""
    lines = decode_messages(messages).filter(F.col("value").isNotNull())
    parsed = parse_lines(lines.select("partition", "offset", "value"), REPORT_LINE, keep=["partition", "offset"])
    rejects = parsed.filter(F.col("_reason").isNotNull()).select(
        "partition", "offset", "value", F.col("_reason").alias("reason")
    )
    return _append_files(rejects, out, checkpoint, trigger)


#: The table of offices' reports. Keys are kept in hexadecimal, which every database compares exactly.
OFFICE_COLUMNS = {
    "partition": "INT",
    "key_hex": "VARCHAR(1000)",
    "offset": "BIGINT",
    "timestamp": "TIMESTAMP",
    "dt": "VARCHAR(200)",
    "province": "VARCHAR(200)",
    "adds": "INT",
    "possibles": "INT",
}


def office_reports_to_db(
    messages: DataFrame, url: str, table: str, rejects: str, checkpoint: str, props: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a database table of the latest valid report of each partition and message key.

    A valid report inserts or replaces its key's row, a null value deletes it, and a malformed
    value changes nothing and goes to ``rejects``. Messages without a key are skipped. Only a key's
    last change in a micro-batch reaches the database, in one statement for all keys, so a batch
    delivered again leaves the table as it was. A missing table is created.
    """
    ids = ["partition", "key_hex"]
    text_types = ", ".join(f"{c} {kind}" for c, kind in OFFICE_COLUMNS.items() if kind.startswith("VARCHAR"))
    props = {"createTableColumnTypes": text_types, **(props or {})}
    create_if_missing(messages.sparkSession, url, table, OFFICE_COLUMNS, ids, props)
    keyed = messages.where("key IS NOT NULL").select(
        "partition", F.hex("key").alias("key_hex"), "offset", "timestamp", utf8_text(F.col("value")).alias("value")
    )
    parsed = parse_lines(keyed, REPORT_LINE, keep=[*ids, "offset", "timestamp"])

    def apply_changes(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where("_reason IS NULL OR value IS NULL").withColumn("deleted", F.col("value").isNull())
        fields = [c for c in OFFICE_COLUMNS if c not in ids] + ["deleted"]
        last = changes.groupBy(*ids).agg(F.max_by(F.struct(*fields), "offset").alias("_last"))
        # Rows to delete have no texts; some database drivers refuse null as a text's value.
        rows = last.select(*ids, "_last.*").na.fill("", ["dt", "province"])
        upsert_jdbc(rows, url, table, ids, props, deleted="deleted")

    def reject(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where("_reason IS NOT NULL AND value IS NOT NULL")
        _to_folders(rejects, "partition", "offset", "value", "_reason AS reason")(bad, batch_id)

    return _foreach_batch(parsed, fan_out_batches([apply_changes, reject]), checkpoint, "append", trigger)


def decoded_topic(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Messages with key and value decoded as text, appended to ``out``."""
    return _append_files(decode_messages(messages), out, checkpoint, trigger)


def deduplicated_topic(
    messages: DataFrame, out: str, checkpoint: str, within: str = "30 seconds", trigger: dict | None = None, **kw
) -> StreamingQuery:
    """Messages without redeliveries, written unchanged to ``out``.

    A message is a redelivery if its partition held one with the same key and value before it, and
    its time is at most ``within`` after that of the last of these, dropped ones included, or
    before it. As times may go back, no content is ever forgotten; what is kept for each is a digest
    with the offset and time of its last message.
    """
    def part(name: str):
        # The size keeps null apart from empty, and the key from the value.
        size = F.concat(F.coalesce(F.octet_length(name).cast("string"), F.lit("null")), F.lit(":"))
        return F.concat(F.encode(size, "UTF-8"), F.coalesce(name, F.lit(b"")))

    rows = messages.select("partition", "offset", "timestamp", "key", "value")
    rows = rows.withColumn("_content", F.unhex(F.sha2(F.concat(part("key"), part("value")), 256)))
    write = _to_folders(out, "partition", "offset", "timestamp", "key", "value")

    def emit(batch: DataFrame, batch_id: int) -> None:
        again = F.col("timestamp") <= F.col("_before.timestamp") + F.expr(f"INTERVAL {within}")
        write(batch.where(~F.coalesce(again, F.lit(False))), batch_id)

    last = R.previous("_before", ["timestamp"])
    return _running(rows, ["partition", "_content"], ["offset"], [last], emit, checkpoint, trigger, **kw)


# --- temperature readings -----------------------------------------------------------------

def screen_readings(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Screen reading lines as they arrive: normal and abnormal readings and malformed lines
    go to ``<out>/normal``, ``<out>/abnormal`` and ``<out>/rejects``, one folder per batch."""
    parsed = parse_lines(lines, READING_LINE, keep=["seq"])

    def write_route(name: str, rows: Callable[[DataFrame], DataFrame]):
        def write(batch: DataFrame, batch_id: int) -> None:
            rows(batch).write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

        return write

    def valid(batch: DataFrame) -> DataFrame:
        return temperature.screen(batch.filter(F.col("_reason").isNull()))

    cols = temperature.READING_COLUMNS + ["route"]
    sinks = [
        write_route("normal", lambda b: valid(b).filter(F.col("route") == temperature.NORMAL).select(*cols)),
        write_route("abnormal", lambda b: valid(b).filter(F.col("route") == temperature.ABNORMAL).select(*cols)),
        write_route("rejects", lambda b: b.filter(F.col("_reason").isNotNull()).select(
            "seq", "value", F.col("_reason").alias("reason"))),
    ]
    return _foreach_batch(parsed, fan_out_batches(sinks), checkpoint, "append", trigger)


# --- words --------------------------------------------------------------------------------

def word_counts(lines: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Word counts kept current: update mode, changed words per micro-batch, in a changelog."""
    words = tokenize(lines, "value", "single_space", pos=None, token="word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _foreach_batch(counts, batch_writer(changelog, ["word"]), checkpoint, "update", trigger)


def windowed_word_counts(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    size: str = "5 seconds",
    watermark: str = "0 seconds",
    ts: str = "event_ts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Five-second word counts emitted as windows close (append mode). Rows older than the
    watermark (the latest event time seen, less ``watermark``) are dropped, and a window is
    emitted once the watermark passes its end."""
    timed = lines.filter(F.col(ts).isNotNull()).withWatermark(ts, watermark)
    words = tokenize(timed, "value", "whitespace_runs", keep=[ts], pos=None, token="word")
    counts = words.groupBy(F.window(ts, size).alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    out_df = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"
    )
    return _append_files(out_df, out, checkpoint, trigger)


def running_long_words(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **kw) -> StreamingQuery:
    """For each long-word occurrence on the stream, how often the word has occurred so far."""
    words = longer_than(tokenize(lines, "value", keep=["line_id"], token="word"), "word", LONG_WORD)
    emit = _to_folders(out, "line_id", "pos", "word", "cnt")
    return _running(words, ["word"], ["line_id", "pos"], [R.count_rows("cnt")], emit, checkpoint, trigger, **kw)


def ingest_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the lines of files arriving in a watched folder to ``out``."""
    return _append_files(lines, out, checkpoint, trigger)
