"""Body-temperature screening of reading lines ``uid uname temp ts_raw location``.

A reading is normal when 36.0 <= temp <= 37.8 (bounds included) and abnormal otherwise,
NaN and infinities included. Routes are named as in the source system: '正常' (normal) and
'异常' (abnormal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.render import double_text
from rillflow.operators.ingest import READING_LINE, ingest_lines
from rillflow.operators.routing import co_map, merge_routes, select_route, tag_routes
from rillflow.sources.tables import read_table

READINGS = "reading_lines"

# Route names and the normal body-temperature range, inclusive.
NORMAL = "正常"
ABNORMAL = "异常"
NORMAL_LOW = 36.0
NORMAL_HIGH = 37.8

READING_COLUMNS = ["seq", "uid", "uname", "temp", "ts_raw", "location"]


def typed_readings(lines: DataFrame, on_error: str = "fail", keep=("seq",)):
    """Type reading lines; see ``ingest_lines`` for ``on_error``."""
    return ingest_lines(lines, READING_LINE, keep=keep, on_error=on_error)


def is_normal(temp: str = "temp"):
    # Spark orders NaN above every number, so NaN fails the upper bound: abnormal.
    return F.col(temp).between(F.lit(NORMAL_LOW), F.lit(NORMAL_HIGH))


def route_readings(readings: DataFrame, column: str = "routes") -> DataFrame:
    """Tag each reading with exactly one of the two routes."""
    return tag_routes(readings, {NORMAL: is_normal(), ABNORMAL: ~is_normal()}, column)


def screen(readings: DataFrame) -> DataFrame:
    """Readings with a ``route`` text column."""
    return readings.withColumn("route", F.when(is_normal(), F.lit(NORMAL)).otherwise(F.lit(ABNORMAL)))


def notices(readings: DataFrame) -> DataFrame:
    """One notice per reading; the temperature is shown for abnormal travellers only."""
    base = F.concat(F.lit("旅客id："), F.col("uid").cast("string"), F.lit("姓名："), F.col("uname"))
    normal = F.concat(F.lit(NORMAL), base)
    abnormal = F.concat(F.lit(ABNORMAL), base, F.lit("温度："), double_text(F.col("temp")))
    routed = screen(readings)
    return routed.select(
        "seq", "route", F.when(F.col("route") == NORMAL, normal).otherwise(abnormal).alias("notice")
    )


def two_shapes(readings: DataFrame) -> DataFrame:
    """Normal readings as (uid, uname) and abnormal ones as (uid, uname, temp), merged with a
    ``side`` column; ``temp`` is null on the normal side.

    One pass: the routes are merged with ``merge_routes`` and each side's shape is a
    projection on the route, the same rows as ``co_map`` over the two route selections."""
    merged = merge_routes(route_readings(readings), [NORMAL, ABNORMAL])
    is_normal_side = F.col("route") == NORMAL
    return merged.select(
        "seq",
        F.when(is_normal_side, F.lit("normal")).otherwise(F.lit("abnormal")).alias("side"),
        "uid",
        "uname",
        F.when(~is_normal_side, F.col("temp")).alias("temp"),
    )


def two_shapes_by_union(readings: DataFrame) -> DataFrame:
    """``two_shapes`` as a merge of two separately projected route selections (reads the
    input once per route; kept for inputs that are already split)."""
    routed = route_readings(readings)
    merged = co_map(
        select_route(routed, NORMAL), lambda d: d.select("seq", F.lit("normal").alias("side"), "uid", "uname"),
        select_route(routed, ABNORMAL), lambda d: d.select("seq", F.lit("abnormal").alias("side"), "uid", "uname", "temp"),
    )
    return merged.select("seq", "side", "uid", "uname", "temp")


def location_counts(readings: DataFrame) -> DataFrame:
    """Readings and abnormal readings per location (exact text)."""
    return screen(readings).groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("route") == ABNORMAL, F.lit(1))).alias("abnormal"),
    )


# Reference SQL over the raw lines, following the same parsing rules.
_PARSED_READINGS_SQL = r"""
WITH parts AS (
  SELECT seq, value,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM reading_lines
), fields AS (
  SELECT seq, value, len(f) AS n, f[1] AS u,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS uname,
    regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
    f[4] AS ts,
    regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS location
  FROM parts
), typed AS (
  SELECT seq, value, n, uname, location,
    CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS uid,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
         THEN TRY_CAST(t AS DOUBLE) END AS temp,
    CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ts_raw
  FROM fields
), checked AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN n < 5 THEN 'fields' WHEN uid IS NULL THEN 'uid'
    WHEN temp IS NULL THEN 'temp' WHEN ts_raw IS NULL THEN 'ts' END AS reason,
    CASE WHEN temp >= 36.0 AND temp <= 37.8 AND NOT isnan(temp) THEN '正常' ELSE '异常' END AS route
  FROM typed
)
"""

TEMPERATURE_SCREENING_SQL = _PARSED_READINGS_SQL + """
SELECT seq, uid, uname, temp, ts_raw, location, route FROM checked WHERE reason IS NULL
"""
READING_LINE_REJECTS_SQL = _PARSED_READINGS_SQL + """
SELECT seq, value, reason FROM checked WHERE reason IS NOT NULL
"""
SCREENED_READINGS_UNION_SQL = _PARSED_READINGS_SQL + """
SELECT seq, uid, uname, temp, ts_raw, location FROM checked WHERE reason IS NULL AND route = '正常'
UNION ALL
SELECT seq, uid, uname, temp, ts_raw, location FROM checked WHERE reason IS NULL AND route = '异常'
"""
ABNORMAL_READINGS_SQL = _PARSED_READINGS_SQL + """
SELECT seq, uid, uname, temp, ts_raw, location FROM checked WHERE reason IS NULL AND route = '异常'
"""
TEMPERATURE_NOTICES_TWO_SHAPES_SQL = _PARSED_READINGS_SQL + """
SELECT seq, CASE WHEN route = '正常' THEN 'normal' ELSE 'abnormal' END AS side, uid, uname,
  CASE WHEN route = '正常' THEN NULL ELSE temp END AS temp
FROM checked WHERE reason IS NULL
"""
ABNORMAL_COUNTS_PER_LOCATION_SQL = _PARSED_READINGS_SQL + """
SELECT location, count(*) AS readings, count(*) FILTER (WHERE route = '异常') AS abnormal
FROM checked WHERE reason IS NULL GROUP BY location
"""


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = typed_readings(read_table(spark, tables_dir, READINGS), on_error="reject")
    return good


def temperature_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screen(_valid(spark, tables_dir)).select(*READING_COLUMNS, "route")


def reading_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = typed_readings(read_table(spark, tables_dir, READINGS), on_error="reject")
    return rejects


def screened_readings_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normal and abnormal routes merged back, in one pass over the readings."""
    routed = route_readings(_valid(spark, tables_dir))
    return merge_routes(routed, [NORMAL, ABNORMAL]).select(*READING_COLUMNS)


def abnormal_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_route(route_readings(_valid(spark, tables_dir)), ABNORMAL).select(*READING_COLUMNS)


def temperature_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notices(_valid(spark, tables_dir))


def temperature_notices_two_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_shapes(_valid(spark, tables_dir))


def abnormal_counts_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_counts(_valid(spark, tables_dir))


def write_routes(readings: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write each route to its own folder (``<out_dir>/normal`` and ``<out_dir>/abnormal``).

    The table is tagged once and persisted, so both writes share one scan and parse."""
    routed = screen(readings).persist()
    try:
        routed.filter(F.col("route") == NORMAL).drop("route").write.mode(mode).parquet(f"{out_dir}/normal")
        routed.filter(F.col("route") == ABNORMAL).drop("route").write.mode(mode).parquet(f"{out_dir}/abnormal")
    finally:
        routed.unpersist()
