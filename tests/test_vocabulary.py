import math

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType
from pyspark.sql.udtf import AnalyzeResult

from rillflow.plans.vocabulary import counted_rows, keywords, plain_word, spellings


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_spellings_come_together(spark):
    df = lines(spark, "Lo lo, lo LO! lo", "... \u00a0", "e\u0301a \u00e9A STRASSE stra\u00dfe", "", None)
    got = {r.word: (r.cnt, r.spellings, r.top_spelling) for r in spellings(df).collect()}
    assert got == {"lo": (5, 4, "lo"), "\u00a0": (1, 1, "\u00a0"), "\u00e9a": (2, 2, "e\u0301a"), "strasse": (2, 2, "STRASSE")}
    assert plain_word("(\u00bf)") == ""


def test_spellings_by_any_function(spark):
    got = spellings(lines(spark, "b1 a1 a2 -"), lambda token: token[1:] or None).collect()
    assert sorted(map(tuple, got)) == [("1", 2, 2, "a1"), ("2", 1, 1, "a2")]


def test_word_pairs_stay_within_sentences(spark):
    got = counted_rows(lines(spark, "a b. c  a b.", "a\nb.", " x", None, "a\u00a0b c"))
    assert got.columns == ["first_word", "next_word", "cnt"]
    assert sorted(map(tuple, got.collect())) == [("a", "b.", 3), ("a\u00a0b", "c", 1), ("c", "a", 1)]


def test_a_table_function_declares_its_own_columns(spark):
    class Sizes:
        @staticmethod
        def analyze(line):
            return AnalyzeResult(StructType().add("size", IntegerType()).add("even", BooleanType()))

        def eval(self, line):
            for word in line.split():
                yield len(word), len(word) % 2 == 0

    got = counted_rows(lines(spark, "aa b cc", ""), F.udtf(Sizes))
    assert got.columns == ["size", "even", "cnt"]
    assert sorted(map(tuple, got.collect())) == [(1, False, 1), (2, True, 2)]


def test_keywords_are_frequent_here_and_rare_elsewhere(spark):
    rows = [("one", "lo lo lo sea sea Zoo ape"), ("two", "lo, air"), ("none", "...")]
    got = keywords(spark.createDataFrame(rows, "file_name string, value string"), top=3)
    score = lambda n, files: round(n * math.log(3 / files), 6)
    assert sorted(map(tuple, got.collect())) == [
        ("one", 1, "sea", 2, 1, score(2, 1)), ("one", 2, "lo", 3, 2, score(3, 2)), ("one", 3, "ape", 1, 1, score(1, 1)),
        ("two", 1, "air", 1, 1, score(1, 1)), ("two", 2, "lo", 1, 2, score(1, 2)),
    ]
