"""Word jobs over text lines: tokens, counts, running counts, time windows and sketches.

Words compare as exact text: case, punctuation and Unicode normal form are kept. Two
tokenising rules exist (see ``rillflow.functions.text``); counts use the single-space rule
and time windows the whitespace-runs rule.
"""

from __future__ import annotations

import textwrap
import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.render import tuple_text
from rillflow.functions.user import flat_map, value_map
from rillflow.operators import rolling as R
from rillflow.operators.tokenize import longer_than, tokenize
from rillflow.sources.tables import read_table

LINES = "text_lines"
LONG_WORD = 5  # words longer than this many code points are "long"


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def word_counts(lines: DataFrame, value: str = "value", rule: str = "single_space") -> DataFrame:
    """Occurrences of every token. The partial aggregate before the shuffle absorbs hot words
    (the commonest word is about a tenth of all tokens)."""
    words = tokenize(lines, value, rule, pos=None, token="word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def long_word_counts(lines: DataFrame, value: str = "value", min_exclusive: int = LONG_WORD) -> DataFrame:
    words = longer_than(tokenize(lines, value, pos=None, token="word"), "word", min_exclusive)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def write_counts_text(counts: DataFrame, path: str) -> None:
    """One text file of lines ``(word,cnt)``, replacing earlier output.

    ``repartition(1)`` (not ``coalesce(1)``) keeps the aggregation parallel and moves only the
    final rows to the single writer task."""
    counts.select(tuple_text(F.col("word"), F.col("cnt")).alias("value")).repartition(1).write.mode(
        "overwrite"
    ).text(path)


# --- tokens -------------------------------------------------------------------------------

_SINGLE_SPACE_SQL = """
  SELECT line_id, value,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
"""
_WHITESPACE_SQL = r"""
  SELECT line_id, value, event_ts,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, '[ \t\n\r\x0B\x0C]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\r\x0B\x0C]+$', ''), '[ \t\n\r\x0B\x0C]+') END AS toks
  FROM text_lines
"""

TOKENIZE_SINGLE_SPACE_SQL = f"""
WITH t AS ({_SINGLE_SPACE_SQL})
SELECT line_id, CAST(i AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
"""
TOKENIZE_WHITESPACE_RUNS_SQL = f"""
WITH t AS ({_WHITESPACE_SQL})
SELECT line_id, CAST(i AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
"""
LONG_TOKEN_FILTER_SQL = f"""
WITH t AS ({_SINGLE_SPACE_SQL})
SELECT line_id, CAST(i AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i) WHERE length(toks[i]) > 5
"""
WORD_COUNT_BATCH_SQL = f"""
WITH t AS ({_SINGLE_SPACE_SQL})
SELECT toks[i] AS word, count(*) AS cnt FROM t, range(1, len(toks) + 1) r(i) GROUP BY 1
"""
LONG_WORD_COUNT_BATCH_SQL = f"""
WITH t AS ({_SINGLE_SPACE_SQL})
SELECT toks[i] AS word, count(*) AS cnt FROM t, range(1, len(toks) + 1) r(i)
WHERE length(toks[i]) > 5 GROUP BY 1
"""
RUNNING_LONG_WORD_COUNT_SQL = f"""
WITH t AS ({_SINGLE_SPACE_SQL}),
w AS (SELECT line_id, CAST(i AS INTEGER) AS pos, toks[i] AS word FROM t, range(1, len(toks) + 1) r(i)
      WHERE length(toks[i]) > 5)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM w
"""
WINDOWED_WORD_COUNT_SQL = f"""
WITH t AS ({_WHITESPACE_SQL}),
w AS (SELECT to_timestamp(floor(epoch_us(event_ts) / 5000000) * 5) AS ws, toks[i] AS word
      FROM t, range(1, len(toks) + 1) r(i) WHERE event_ts IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, word, count(*) AS cnt FROM w GROUP BY 1, 2, 3
"""


def tokenize_single_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(lines_table(spark, tables_dir), "value", "single_space", keep=["line_id"])


def tokenize_whitespace_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(lines_table(spark, tables_dir), "value", "whitespace_runs", keep=["line_id"])


def long_token_filter(spark: SparkSession, tables_dir: str, min_exclusive: int = LONG_WORD) -> DataFrame:
    tokens = tokenize(lines_table(spark, tables_dir), "value", "single_space", keep=["line_id"])
    return longer_than(tokens, "token", min_exclusive)


def word_count_batch(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Final word counts; when ``output`` is given they are also written there as one text
    file of ``(word,cnt)`` lines."""
    counts = word_counts(lines_table(spark, tables_dir))
    if output is not None:
        write_counts_text(counts, output)
    return counts


def word_count_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "text") -> None:
    """Entry point: count the words of a folder of text files (or a Parquet lines table
    with a ``value`` column) and write one ``(word,cnt)`` text file to ``output_path``."""
    lines = spark.read.text(input_path) if input_format == "text" else spark.read.parquet(input_path)
    write_counts_text(word_counts(lines), output_path)


def long_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_word_counts(lines_table(spark, tables_dir))


def running_word_counts(lines: DataFrame, min_exclusive: int = LONG_WORD, **kw) -> DataFrame:
    """For each long-word occurrence, how often the word has occurred so far in
    (line_id, pos) order. A hot word is split into line_id ranges by ``rolling``."""
    words = longer_than(tokenize(lines, "value", keep=["line_id"], token="word"), "word", min_exclusive)
    out = R.rolling(words, ["word"], ["line_id", "pos"], [R.count_rows("cnt")], **kw)
    return out.select("line_id", "pos", "word", "cnt")


def running_long_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_word_counts(lines_table(spark, tables_dir))


def windowed_counts(lines: DataFrame, size: str = "5 seconds", ts: str = "event_ts") -> DataFrame:
    """Occurrences of each word per tumbling event-time window, epoch-aligned in UTC."""
    words = tokenize(lines.filter(F.col(ts).isNotNull()), "value", "whitespace_runs", keep=[ts], pos=None, token="word")
    counted = words.groupBy(F.window(ts, size).alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"
    )


def windowed_word_count(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    return windowed_counts(lines_table(spark, tables_dir), size)


def approx_distinct_per_window(
    lines: DataFrame, size: str = "1 hour", ts: str = "event_ts", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct words per tumbling window with HyperLogLog++.

    Each task keeps one fixed-size sketch per window and only sketches are shuffled, so memory
    does not grow with the vocabulary. ``rsd`` 0.01 gives about 1% standard error."""
    words = tokenize(lines.filter(F.col(ts).isNotNull()), "value", "whitespace_runs", keep=[ts], pos=None, token="word")
    counted = words.groupBy(F.window(ts, size).alias("w")).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "distinct_words"
    )


def approx_distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_per_window(lines_table(spark, tables_dir))


def heavy_hitters(words: DataFrame, word: str = "word", share: float = 0.01, slack: float = 0.5) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Pass 1 finds candidates with Spark's frequent-items sketch (Misra-Gries counters, at most
    ``1 / support`` per task, merged), run at ``support = share * slack`` so that every word at
    or above ``share`` is a candidate. The candidate list is bounded by ``1 / support`` words.
    Pass 2 counts the candidates exactly and every other token into one null group, in a
    single partial aggregate; the result has at most ``1 / support + 1`` rows, so the total
    is summed over that small result.
    """
    support = share * slack
    candidates = list(words.stat.freqItems([word], support=support).first()[0])
    is_candidate = F.col(word).isin(candidates) if candidates else F.lit(False)
    counted = words.groupBy(F.when(is_candidate, F.col(word)).alias("word")).agg(
        F.count(F.lit(1)).alias("est_cnt")
    )
    everything = Window.partitionBy()  # over at most 1 / support + 1 rows
    with_total = counted.withColumn("_n", F.sum("est_cnt").over(everything))
    return with_total.filter(
        F.col("word").isNotNull() & (F.col("est_cnt") >= F.col("_n") * F.lit(share))
    ).select("word", "est_cnt")


def heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    words = tokenize(lines_table(spark, tables_dir), "value", "single_space", pos=None, token="word")
    return heavy_hitters(words, "word", share)


def composed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines with every accented letter as one character, so that equal words count as equal.

    Unicode composition has no built-in function; it runs as a caller's Python function.
    """
    compose = value_map(lambda text: None if text is None else unicodedata.normalize("NFC", text), "string")
    return read_table(spark, tables_dir, "text_lines").select("line_id", compose("value").alias("value"))


def wrapped_lines(spark: SparkSession, tables_dir: str, width: int = 72) -> DataFrame:
    """Text lines wrapped for display: one row for each part of at most ``width`` characters,
    numbered from 1. Only a longer word is cut; a line without words has no parts."""

    def parts(line: dict) -> list[tuple]:
        return [(line["line_id"], i, part) for i, part in enumerate(textwrap.wrap(line["value"] or "", width), 1)]

    lines = read_table(spark, tables_dir, "text_lines").select("line_id", "value")
    return flat_map(lines, parts, "line_id long, part int, value string")
