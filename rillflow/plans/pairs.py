"""Jobs over keyed integer pairs ``(seq, k, v, tag)``: final and running per-key aggregates,
filters and text rendering.

``seq`` is the arrival order; running results follow it within each key. Null ``v`` is
ignored by every aggregate but still counts as a row for ``n_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.render import tuple_text, value_text
from rillflow.operators import rolling as R
from rillflow.operators.fold import rolling_fold
from rillflow.sinks.fanout import fan_out
from rillflow.sinks.files import write_csv, write_text
from rillflow.sinks.partitions import write_partitions
from rillflow.sources.tables import read_table

PAIRS = "keyed_pairs"


def pairs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAIRS)


# --- final totals -----------------------------------------------------------------------

def key_totals(pairs: DataFrame) -> DataFrame:
    """One row per key: 64-bit sum of non-null ``v`` (null when all are null).

    A partial aggregate runs before the shuffle, so a hot key costs one row per task."""
    return pairs.groupBy("k").agg(F.sum(F.col("v").cast("bigint")).alias("total"))


GROUPED_PAIR_SUM_SQL = """
SELECT k, CAST(sum(CAST(v AS BIGINT)) AS BIGINT) AS total
FROM keyed_pairs GROUP BY k
"""


def grouped_pair_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_totals(pairs_table(spark, tables_dir))


# --- filters and rendering --------------------------------------------------------------

def above_threshold(pairs: DataFrame, threshold: int = 20) -> DataFrame:
    """Rows with ``v`` strictly above ``threshold``; null ``v`` is dropped. The predicate
    is pushed into the Parquet scan."""
    return pairs.filter(F.col("v") > F.lit(threshold))


NUMERIC_THRESHOLD_FILTER_SQL = "SELECT seq, k, v, tag FROM keyed_pairs WHERE v > 20"


def numeric_threshold_filter(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    return above_threshold(pairs_table(spark, tables_dir), threshold).select("seq", "k", "v", "tag")


def labelled_lines(df: DataFrame, label: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """``label> (f1,f2,...)`` per row, ready for any text sink."""
    line = F.concat(F.lit(label), F.lit("> "), tuple_text(*[F.col(f) for f in fields]))
    return df.select(*(keep or []), line.alias("line"))


LABELLED_LINE_RENDER_SQL = """
SELECT seq, 'sum> (' || CAST(k AS VARCHAR) || ',' || coalesce(CAST(v AS VARCHAR), 'null') || ')' AS line
FROM keyed_pairs
"""


def labelled_line_render(spark: SparkSession, tables_dir: str, label: str = "sum") -> DataFrame:
    return labelled_lines(pairs_table(spark, tables_dir), label, ["k", "v"], keep=["seq"])


# --- running aggregates -----------------------------------------------------------------

def running_sum(pairs: DataFrame, **kw) -> DataFrame:
    out = R.rolling(pairs, ["k"], ["seq"], [R.sum_("v", "running")], **kw)
    return out.select("seq", "k", "running")


_WINDOW = "OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

ROLLING_SUM_PER_KEY_SQL = f"""
SELECT seq, k, CAST(sum(CAST(v AS BIGINT)) {_WINDOW} AS BIGINT) AS running FROM keyed_pairs
"""


def rolling_sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_sum(pairs_table(spark, tables_dir))


def running_extreme(pairs: DataFrame, kind: str, **kw) -> DataFrame:
    """Running min or max of ``v`` with ``tag`` from the key's first row."""
    agg = R.min_("v", f"{kind}_v") if kind == "min" else R.max_("v", f"{kind}_v")
    out = R.rolling(pairs, ["k"], ["seq"], [agg, R.first("_first", ["tag"])], **kw)
    return out.select("seq", "k", f"{kind}_v", F.col("_first.tag").alias("tag"))


ROLLING_MIN_PER_KEY_SQL = f"""
SELECT seq, k, min(v) {_WINDOW} AS min_v, first_value(tag) {_WINDOW} AS tag FROM keyed_pairs
"""
ROLLING_MAX_PER_KEY_SQL = f"""
SELECT seq, k, max(v) {_WINDOW} AS max_v, first_value(tag) {_WINDOW} AS tag FROM keyed_pairs
"""


def rolling_min_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_extreme(pairs_table(spark, tables_dir), "min")


def rolling_max_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_extreme(pairs_table(spark, tables_dir), "max")


def running_extreme_row(pairs: DataFrame, kind: str, **kw) -> DataFrame:
    """The whole earliest row holding the running min (or max) of ``v``."""
    make = R.min_by if kind == "min" else R.max_by
    out = R.rolling(pairs, ["k"], ["seq"], [make("v", "_best", ["tag"])], **kw)
    return out.select(
        "seq",
        "k",
        F.col("_best.seq").alias("best_seq"),
        F.col("_best.value").alias("v"),
        F.col("_best.tag").alias("tag"),
    )


ROLLING_MIN_BY_PER_KEY_SQL = f"""
SELECT seq, k, best.s AS best_seq, best.v AS v, best.t AS tag FROM (
  SELECT seq, k, min(CASE WHEN v IS NOT NULL THEN {{'v': v, 's': seq, 't': tag}} END) {_WINDOW} AS best
  FROM keyed_pairs)
"""
ROLLING_MAX_BY_PER_KEY_SQL = f"""
SELECT seq, k, -best.s AS best_seq, best.v AS v, best.t AS tag FROM (
  SELECT seq, k, max(CASE WHEN v IS NOT NULL THEN {{'v': v, 's': -seq, 't': tag}} END) {_WINDOW} AS best
  FROM keyed_pairs)
"""


def rolling_min_by_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_extreme_row(pairs_table(spark, tables_dir), "min")


def rolling_max_by_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_extreme_row(pairs_table(spark, tables_dir), "max")


SUMMARY_COLUMNS = ["seq", "k", "n_rows", "running_sum", "min_v", "max_v", "min_seq", "max_seq"]


def running_summary(pairs: DataFrame, **kw) -> DataFrame:
    """Every running aggregate at once; all share one exchange, sort and window pass."""
    aggs = [
        R.count_rows("n_rows"),
        R.sum_("v", "running_sum"),
        R.min_by("v", "_min"),
        R.max_by("v", "_max"),
    ]
    out = R.rolling(pairs, ["k"], ["seq"], aggs, **kw)
    return out.select(
        "seq",
        "k",
        "n_rows",
        "running_sum",
        F.col("_min.value").alias("min_v"),
        F.col("_max.value").alias("max_v"),
        F.col("_min.seq").alias("min_seq"),
        F.col("_max.seq").alias("max_seq"),
    )


ROLLING_PAIR_SUMMARY_SQL = f"""
SELECT seq, k, n_rows, running_sum, mn.v AS min_v, mx.v AS max_v, mn.s AS min_seq, -mx.s AS max_seq FROM (
  SELECT seq, k,
    count(*) {_WINDOW} AS n_rows,
    CAST(sum(CAST(v AS BIGINT)) {_WINDOW} AS BIGINT) AS running_sum,
    min(CASE WHEN v IS NOT NULL THEN {{'v': v, 's': seq}} END) {_WINDOW} AS mn,
    max(CASE WHEN v IS NOT NULL THEN {{'v': v, 's': -seq}} END) {_WINDOW} AS mx
  FROM keyed_pairs)
"""


def rolling_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_summary(pairs_table(spark, tables_dir))


def running_sums_fan_out(
    pairs: DataFrame,
    text_path: str,
    csv_path: str,
    make_receiver,
    rows_path: str | None = None,
    receivers: int = 8,
) -> None:
    """Compute running key sums once and deliver them to every sink: a text folder of
    ``(k,running)`` lines and a CSV folder of ``k,running`` (both replacing earlier output),
    ``k, running`` lines dealt over ``receivers`` of the caller's (``open``/``process``/``close``,
    rows ``seq, line``), and optionally the rows themselves as Parquet at ``rows_path``."""
    running = running_sum(pairs)

    def to_text(df: DataFrame) -> None:
        write_text(df, text_path, ["k", "running"], mode="overwrite")

    def to_csv(df: DataFrame) -> None:
        write_csv(df.select("k", "running"), csv_path, mode="overwrite")

    def to_receiver(df: DataFrame) -> None:
        line = F.concat_ws(", ", value_text(F.col("k")), value_text(F.col("running")))
        write_partitions(df.select("seq", line.alias("line")), make_receiver, keys=["seq"], targets=receivers)

    sinks = [to_text, to_csv, to_receiver]
    if rows_path:
        sinks.append(lambda df: df.write.mode("overwrite").parquet(rows_path))
    fan_out(running, sinks)


def rolling_custom_fold(spark: SparkSession, tables_dir: str, reducer=None) -> DataFrame:
    """Fold each key's values so far with ``reducer``, in order (default: addition, as the
    running pair sum does, which is associative and so splits hot keys)."""
    import operator

    pairs = pairs_table(spark, tables_dir)
    return rolling_fold(pairs, "k", "seq", "v", reducer or operator.add, associative=reducer is None)
