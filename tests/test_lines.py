import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rillflow.functions.render import double_text
from rillflow.operators.ingest import READING_LINE, ingest_lines
from rillflow.plans import temperature
from rillflow.sources.literals import from_rows

READINGS = [
    ("1 ann 36.0 1000 north", "正常"),
    ("2 bo 37.8 1001 north", "正常"),
    ("3 cy 35.9 1002 south", "异常"),
    ("4 di 38 1003 south", "异常"),
    ("5 ed NaN 1004 east", "异常"),
    ("6 fa 36.5 1005 west gate", "正常"),
    ("7 gu warm 1006 west", "temp"),
    ("8 hu 36.5", "fields"),
    ("9  io 36.5 1007 west", "temp"),
    ("10 ja +37.1 1008 east\r", "正常"),
    ("11 ke 3.66e1 1009 east", "正常"),
    ("12 li 36,6 1010 east", "temp"),
    ("13 mo -Infinity 1011 east", "异常"),
    ("99999999999 no 36.5 1012 east", "uid"),
    ("14 ob 36.5 10.5 east", "ts"),
    ("uid uname temp ts location", "uid"),
    ("", "fields"),
    (None, "null"),
]


def test_readings_routes_and_rejects(spark):
    lines = from_rows(spark, [r[0] for r in READINGS], "value string")
    good, bad = ingest_lines(lines, READING_LINE, on_error="reject")
    routes = {r.seq: r.route for r in temperature.screen(good).collect()}
    reasons = {r.seq: r.reason for r in bad.collect()}
    for i, (_, want) in enumerate(READINGS):
        assert (routes.get(i) or reasons.get(i)) == want, READINGS[i]
    assert set(routes) | set(reasons) == set(range(len(READINGS)))
    row = good.filter("seq = 9").first()
    assert (row.temp, row.location) == (37.1, "east")


def test_malformed_line_fails_by_default(spark):
    lines = from_rows(spark, ["1 ann 36.0 1000 north", "8 hu 36.5"], "value string")
    with pytest.raises(Exception, match="malformed"):
        ingest_lines(lines, READING_LINE).collect()


def test_notices_and_two_shapes(spark):
    lines = from_rows(spark, ["1 ann 36.0 1000 north", "4 di 38 1003 south", "5 ed NaN 1 e"], "value string")
    good = ingest_lines(lines, READING_LINE)
    got = {r.seq: r.notice for r in temperature.notices(good).collect()}
    assert got == {0: "正常旅客id：1姓名：ann", 1: "异常旅客id：4姓名：di温度：38.0", 2: "异常旅客id：5姓名：ed温度：NaN"}
    shapes = {r.seq: (r.side, r.temp) for r in temperature.two_shapes(good).collect()}
    assert shapes[0] == ("normal", None) and shapes[1] == ("abnormal", 38.0)


@pytest.mark.parametrize("x", [38.0, 36.6, 1e7, 1.5e10, 1e-5, 0.00123, -2.5e-7, 123456789.25, 0.001, 1e22])
def test_double_text_is_shortest_positional(spark, x):
    got = spark.range(1).select(double_text(F.lit(x)).alias("t")).first().t
    want = repr(x) if "e" not in repr(x) else format(Decimal(repr(x)), "f")
    if "." not in want:
        want += ".0"
    assert got == want and float(got) == x


def test_double_text_is_the_shortest(spark):
    values = {2e23: "2" + "0" * 23 + ".0", 1e23: "1" + "0" * 23 + ".0", 0.1 + 0.2: "0.30000000000000004", 2.0**60: "1152921504606847000.0"}
    df = spark.createDataFrame([(v,) for v in values], "t double")
    assert {r.t: r.s for r in df.select("t", double_text(F.col("t")).alias("s")).collect()} == values


def test_double_text_special_values(spark):
    df = spark.createDataFrame([(math.nan,), (math.inf,), (-math.inf,)], "t double")
    assert [r.s for r in df.select(double_text(F.col("t")).alias("s")).collect()] == ["NaN", "Infinity", "-Infinity"]


#: Made up for the test: a correction, a padded day, and lines that cannot be typed.
REPORTS = [
    "2031-3-9 Vell 7 12",
    "2031-3-9 lower_moor 4 0",
    "2031-3-9 Vell -2 5",
    "2031-3-10 Vell 1 1",
    "2031-03-09 Vell 6 6",
    "day province adds possibles",
    "2031-3-9\tVell 1 1",
    " 2031-3-9 Vell 1 1",
]


def test_route_merge_equals_union_of_selections(spark):
    from rillflow.operators.routing import merge_routes, select_route, tag_routes, union_all

    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 5, 9, 5, 12])], "seq long, x double")
    routed = tag_routes(df, {"low": F.col("x") < 6, "odd": F.col("x") % 2 == 1, "big": F.col("x") > 10})
    names = ["low", "odd"]
    merged = sorted(map(tuple, merge_routes(routed, names).select("seq", "x").collect()))
    unioned = sorted(map(tuple, union_all(*[select_route(routed, n) for n in names]).select("seq", "x").collect()))
    assert merged == unioned and len(merged) == 7


def test_two_shapes_single_pass_equals_union(spark):
    lines = from_rows(spark, ["1 ann 36.0 1000 north", "4 di 38 1003 south", "5 ed NaN 1 e", "6 fa 37.8 2 w"], "value string")
    good = ingest_lines(lines, READING_LINE)
    def rows(df):
        return sorted((tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in df.collect()), key=str)

    assert rows(temperature.two_shapes(good)) == rows(temperature.two_shapes_by_union(good))
