import pytest
from rillflow.plans.words import heavy_hitters, long_word_counts, word_counts

CASES = [
    # (line, single-space tokens, whitespace-run tokens)
    ("a b", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("", [""], [""]),
    (" ", [], []),
    ("a b", ["a b"], ["a b"]),
    ("x\r\n", ["x\r\n"], ["x"]),
    ("\t a \x0b", ["\t", "a", "\x0b"], ["", "a"]),
]


def test_word_counts_keep_case_marks_and_gaps(spark):
    df = spark.createDataFrame([("Rain, rain:  go away; Rain, come  back",)], "value string")
    got = {r.word: r.cnt for r in word_counts(df).collect()}
    assert got == {"Rain,": 2, "rain:": 1, "": 2, "go": 1, "away;": 1, "come": 1, "back": 1}
    assert long_word_counts(df).count() == 0


def test_heavy_hitters_match_exact_counts(spark):
    words = ["lo"] * 300 + ["ka"] * 50 + ["x%d" % i for i in range(650)] + ["mid"] * 9
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.est_cnt for r in heavy_hitters(df, "word", share=0.01).collect()}
    # 1% of 1009 tokens is 10.09: "mid" (9) is below it
    assert got == {"lo": 300, "ka": 50}


def test_user_functions(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from rillflow.functions.user import flat_map, value_map

    df = spark.createDataFrame([(1, "two tides, two moons"), (2, ""), (None, "tides")], "line_id long, value string")
    halves = flat_map(df, lambda r: [(w, Decimal("0.50")) for w in r["value"].split(" ") if w], "word string, half decimal(10,2)")
    sums = sorted(map(tuple, halves.groupBy("word").agg(F.sum("half")).collect()))
    assert sums == [("moons", Decimal("0.50")), ("tides", Decimal("0.50")), ("tides,", Decimal("0.50")), ("two", Decimal("1.00"))]
    next_id = value_map(lambda i: -1 if i is None else i + 2**60, "bigint")
    assert sorted(r.i for r in df.select(next_id("line_id").alias("i")).collect()) == [-1, 2**60 + 1, 2**60 + 2]


def test_composed_and_wrapped_lines(spark, scratch):
    from rillflow.plans import words

    rows = [(1, "cafe\u0301 noir"), (2, None), (3, "one two three " * 20), (4, ""), (4, "x" * 100)]
    spark.createDataFrame(rows, "line_id long, value string").write.parquet(f"{scratch}/text_lines.parquet")
    composed = {r.value for r in words.composed_lines(spark, scratch).collect()}
    assert "caf\u00e9 noir" in composed and None in composed
    parts = words.wrapped_lines(spark, scratch).orderBy("line_id", "part").collect()
    assert " ".join(r.value for r in parts if r.line_id == 3) == ("one two three " * 20).strip()
    assert max(len(r.value) for r in parts) == 72 and [r.part for r in parts if r.line_id == 4] == [1, 2]
