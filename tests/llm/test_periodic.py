import random

from rillflow.llm.periodic import collapse_runs


def runs_by_comparison(words, least=6, times=4):
    """Every period is tried over the whole text."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, times * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in collapse_runs(docs).collect():
        words = (texts[row.id] or "").split()
        want = runs_by_comparison(words)
        assert [(r.start, r.period, r.length) for r in row.runs] == want
        assert row.collapsed == collapsed(words, want)


def test_made_up_loops_match_a_comparison_of_all_periods(spark):
    rnd, texts = random.Random(3), []
    for _ in range(400):
        words = []
        for _ in range(rnd.randint(0, 4)):
            unit = [rnd.choice("abcA") for _ in range(rnd.randint(1, 9))]
            unit = unit * rnd.randint(1, 5) + ["end"] * rnd.randint(0, 1)
            words += (unit * rnd.randint(1, 7))[: rnd.randint(1, 150)]
        texts.append(" ".join(words))
    check(spark, texts)


def test_odd_texts(spark):
    no_cubes = " ".join("ab"[bin(i).count("1") % 2] for i in range(2000))
    once = " ".join(map(str, range(3000)))
    check(spark, [None, "", " \t\n", "a", "a " * 5, "a\na " * 3, "a " * 20_000, no_cubes, f"{once} " * 4, "a b A B " * 4])


def test_no_rows_and_clashing_columns(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
    row = collapse_runs(spark.createDataFrame([("x y " * 4, 1)], "text string, Runs int")).first()
    assert row.collapsed == "x y" and len(row.runs) == 1 and len(row) == 3
