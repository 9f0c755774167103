import datetime as dt

from pyspark.sql import functions as F

from rillflow.plans.curves import calendar_day, case_curve, revisions


def test_only_real_days_in_digits_count(spark):
    good = {"2031-3-1": dt.date(2031, 3, 1), "2031-03-01": dt.date(2031, 3, 1), "0001-1-1": dt.date(1, 1, 1), "2032-2-29": dt.date(2032, 2, 29)}
    bad = ["2031-2-29", "2031-13-1", "2031-0-1", "0000-1-1", "31-3-1", "2031-3-1 ", "2031-3-1\n", "2031-003-1", "٢٠٣١-3-1", "", "2031/3/1", None]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "dt string")
    got = {r.dt: r.day for r in df.withColumn("day", calendar_day(F.col("dt"))).collect()}
    assert got == {**good, **dict.fromkeys(bad)}


def test_weeks_are_calendar_days_not_rows(spark):
    rows = [("2031-3-1", "a", 10), ("2031-03-01", "a", -1), ("2031-3-7", "a", 5), ("2031-3-8", "a", 2), ("2031-3-21", "a", 1), ("2031-3-8", "A", 4)]
    df = spark.createDataFrame([(*r, 2**31 - 1) for r in rows], "dt string, province string, adds int, possibles int")
    got = {(r.province, r.day.day): (r.adds, r.total_adds, r.week_adds, r.week_change) for r in case_curve(df).collect()}
    assert got == {
        ("a", 1): (9, 9, 9, 9), ("a", 7): (5, 14, 14, 14), ("a", 8): (2, 16, 7, -2), ("a", 21): (1, 17, 1, -1), ("A", 8): (4, 4, 4, 4),
    }
    assert max(r.possibles for r in case_curve(df).collect()) == 2 * (2**31 - 1)


def test_revisions_by_the_utc_day_of_arrival(spark):
    at = lambda day, hour: dt.datetime(2031, 3, day, hour, 30, tzinfo=dt.timezone.utc)
    rows = [(at(2, 0), "2031-3-1", "a", 5), (at(1, 23), "2031-03-1", "a", 1), (at(4, 9), "2031-3-1", "a", -6), (at(4, 9), "2031-3-5", "a", 2)]
    df = spark.createDataFrame(rows, "received_at timestamp, dt string, province string, adds int")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted((r.day.day, r.delay_days, r.adds, r.known_adds, r.final_adds) for r in revisions(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(1, 0, 1, 1, 0), (1, 1, 5, 6, 0), (1, 3, -6, 0, 0), (5, -1, 2, 2, 2)]
