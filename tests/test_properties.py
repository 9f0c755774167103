import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.functions.parse import int_field, number_field

WS = " \t\n\r\x0b\x0c"
def joined(pieces, size):
    return st.lists(st.sampled_from(pieces), max_size=size).map("".join)


lines = st.lists(joined(list(WS) + ["\xa0", "a", "é", "Lo", "😀"], 12), min_size=1, max_size=40)
fields = st.lists(
    joined(list("0123456789+-.eE ") + ["NaN", "Infinity", "x", "\t"], 8)
    | st.integers(min_value=-(2**40), max_value=2**40).map(str),
    min_size=1, max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def single_space(s):
    if s == "":
        return [""]
    t = s.rstrip(" ")
    return [] if t == "" else t.split(" ")


def whitespace_runs(s):
    if s == "":
        return [""]
    t = re.sub("[" + WS + "]+\\Z", "", s)
    return [] if t == "" else re.split("[" + WS + "]+", t)


def py_int(s, bits=32):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def py_number(s):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity", s):
        return None
    return float(s.replace("Infinity", "inf"))


@SETTINGS
@given(fields)
def test_field_checks_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", int_field(F.col("s")).alias("i"), int_field(F.col("s"), "bigint").alias("l"),
                     number_field(F.col("s")).alias("d")).collect()
    for r in rows:
        assert r.i == py_int(r.s, 32) and r.l == py_int(r.s, 64), r.s
        want = py_number(r.s)
        assert (r.d is None and want is None) or (math.isnan(want) and math.isnan(r.d)) or r.d == want, r.s
