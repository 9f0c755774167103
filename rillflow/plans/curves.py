"""Case numbers by calendar day: each province's curve, and how its days were revised later.

Here ``dt`` is read as a day (``2031-3-1`` and ``2031-03-01`` are the same), and lines that name
no real day are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.plans.reports import REPORTS, typed_reports
from rillflow.sources.tables import read_table

_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def calendar_day(dt: Column) -> Column:
    """The day that ``dt`` names as year, month and day in digits, or null; years start at 1."""
    padded = [F.lpad(F.regexp_extract(dt, _DAY, i), n, "0") for i, n in ((1, 4), (2, 2), (3, 2))]
    return F.when(dt.rlike(_DAY) & (padded[0] != "0000"), F.concat_ws("-", *padded).try_cast("date"))


def utc_day(ts: Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    micros, day = F.unix_micros(ts), 86_400_000_000
    return F.date_add(F.lit("1970-01-01").cast("date"), ((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))


def case_curve(reports: DataFrame) -> DataFrame:
    """Daily, cumulative and weekly sums for every province and day with a report.

    Reports are summed by day first, so a window holds at most one row per calendar day.
    """
    rows = reports.withColumn("day", calendar_day(F.col("dt"))).where("day IS NOT NULL")
    sums = [F.sum(F.col(c).cast("bigint")).alias(c) for c in ("adds", "possibles")]
    daily = rows.groupBy("province", "day").agg(*sums)
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    over_days = Window.partitionBy("province").orderBy(number)
    week = F.sum("adds").over(over_days.rangeBetween(-6, 0))
    week_before = F.coalesce(F.sum("adds").over(over_days.rangeBetween(-13, -7)), F.lit(0))
    return daily.select(
        "province", "day", "adds", "possibles",
        F.sum("adds").over(over_days.rangeBetween(Window.unboundedPreceding, 0)).alias("total_adds"),
        week.alias("week_adds"),
        (week - week_before).alias("week_change"),
    )


def revisions(reports: DataFrame) -> DataFrame:
    """How each province's number for a day grew with every day on which reports of it arrived."""
    rows = reports.withColumns({"day": calendar_day(F.col("dt")), "arrival_day": utc_day(F.col("received_at"))})
    arrived = rows.where("day IS NOT NULL").groupBy("province", "day", "arrival_day")
    arrived = arrived.agg(F.sum(F.col("adds").cast("bigint")).alias("adds"))
    one_day = Window.partitionBy("province", "day")
    known = one_day.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select(
        "province", "day", "arrival_day",
        F.datediff("arrival_day", "day").alias("delay_days"),
        "adds",
        F.sum("adds").over(known).alias("known_adds"),
        F.sum("adds").over(one_day).alias("final_adds"),
    )


def province_case_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = typed_reports(read_table(spark, tables_dir, REPORTS), on_error="reject")
    return case_curve(good)


def province_totals_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, REPORTS)
    good, _ = typed_reports(lines, on_error="reject", keep=("seq", "received_at"))
    return revisions(good)
