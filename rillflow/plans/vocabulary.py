"""Word jobs around functions that the caller supplies: one that gives the word for a token, and
one that expands a line to rows of its own making."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, UserDefinedTableFunction

from rillflow.functions.user import value_map
from rillflow.operators.tokenize import tokenize
from rillflow.plans.words import lines_table


def plain_word(token: str) -> str:
    """``token`` without regard to case, to how its accents are stored, and without the punctuation
    around it."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFD", token).casefold())
    start, stop = 0, len(folded)
    while start < stop and unicodedata.category(folded[start])[0] == "P":
        start += 1
    while start < stop and unicodedata.category(folded[stop - 1])[0] == "P":
        stop -= 1
    return folded[start:stop]


def _with_words(tokens: DataFrame, word: Callable[[str], str | None]) -> DataFrame:
    """Counted tokens with the ``word`` of each; those without one are left out."""
    return tokens.withColumn("word", value_map(word, "string")("token")).where("word != ''")


def spellings(lines: DataFrame, word: Callable[[str], str | None] = plain_word, value: str = "value") -> DataFrame:
    """Each word with its count, its number of spellings and the most frequent one (on a tie the
    first in code point order). ``word`` gives the word for a token, or None or "" for no word; it
    runs once for every distinct token."""
    tokens = tokenize(lines, value, "whitespace_runs", pos=None).groupBy("token").agg(F.count("*").alias("n"))
    by_use = F.struct((-F.col("n")).alias("n"), "token")
    return _with_words(tokens, word).groupBy("word").agg(
        F.sum("n").alias("cnt"), F.count("*").alias("spellings"), F.min(by_use)["token"].alias("top_spelling")
    )


def word_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spellings(lines_table(spark, tables_dir))


def keywords(
    lines: DataFrame, top: int = 10, word: Callable[[str], str | None] = plain_word, file: str = "file_name"
) -> DataFrame:
    """The ``top`` words of each file by their count there times the logarithm of how rare they are
    among all files; on a tie the first in code point order."""
    tokens = tokenize(lines, "value", "whitespace_runs", keep=[file], pos=None)
    counts = _with_words(tokens.groupBy(file, "token").agg(F.count("*").alias("n")), word)
    counts = counts.groupBy(file, "word").agg(F.sum("n").alias("cnt"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    all_files = lines.agg(F.count_distinct(file)).first()[0]
    score = F.round(F.col("cnt") * F.log(F.lit(float(all_files)) / F.col("files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    best = Window.partitionBy(file).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(file, "rank", "word", "cnt", "files", "score")


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords(lines_table(spark, tables_dir))


class NeighbouringWords:
    """A table function: every two neighbouring words of each sentence in a line.

    A sentence ends behind a word that ends in a full stop, exclamation or question mark.
    """

    @staticmethod
    def analyze(line: AnalyzeArgument) -> AnalyzeResult:
        return AnalyzeResult(StructType().add("first_word", "string").add("next_word", "string"))

    def eval(self, line: str | None) -> Iterator[tuple[str, str]]:
        # Only these six characters part words: a no-break space doesn't.
        words = (line or "").translate(dict.fromkeys(map(ord, "\t\n\r\x0b\x0c"), " ")).split(" ")
        before = None
        for word in filter(None, words):
            if before is not None:
                yield before, word
            before = None if word[-1] in ".!?" else word


def expanded_lines(lines: DataFrame, expand: UserDefinedTableFunction, value: str = "value") -> DataFrame:
    """The rows that a caller's table function makes of each line, with the columns it declares."""
    both = lines.select(value).lateralJoin(expand(F.col(value).outer()))
    return both.drop(value)


def counted_rows(lines: DataFrame, expand: UserDefinedTableFunction | None = None) -> DataFrame:
    """How often each distinct row comes out of ``expand`` (default: neighbouring words)."""
    rows = expanded_lines(lines, expand or F.udtf(NeighbouringWords, useArrow=True))
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("cnt"))


def sentence_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counted_rows(lines_table(spark, tables_dir))
