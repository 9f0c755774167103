import random

import pytest

from rillflow.llm import repeats
from rillflow.llm.repeats import remove_repeats, window_lengths


def removed_by_comparison(texts, size):
    """Looks every window up among all windows of the documents with smaller ids."""
    words = {i: (text or "").split() for i, text in texts}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at : at + size]), i)
    result = {}
    for i, w in words.items():
        gone = {k for at in range(len(w) - size + 1) if first[tuple(w[at : at + size])] < i for k in range(at, at + size)}
        result[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return result


def corpus():
    rnd = random.Random(8)
    passages = [[rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 60))] for _ in range(8)]
    texts = []
    for i in rnd.sample(range(-500, 500), 240):
        words = []
        for _ in range(rnd.randint(0, 4)):
            words += [str(rnd.random()) for _ in range(rnd.randint(0, 9))] + rnd.choice(passages)[rnd.randint(0, 5) :]
        texts.append((i, " ".join(words)))
    texts += [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), *((2000 + i, texts[0][1]) for i in range(60))]
    return texts


@pytest.mark.parametrize("size", [1, 5, 13])
def test_matches_a_comparison_of_all_windows(spark, monkeypatch, size):
    # Small slices and groups, so that copies meet across all of them.
    monkeypatch.setattr(repeats, "SLICE_BYTES", 4000)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 9000)
    texts = corpus()
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, words=size).collect()}
    assert got == removed_by_comparison(texts, size)


def test_equal_and_missing_ids_no_rows_and_clashing_columns(spark):
    text = " ".join("abcdef")
    rows = [(1, text, "x", 0), (1, text, "y", 0), (None, text, "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, slice string, KEPT int")
    got = remove_repeats(docs, words=5)
    assert got.columns == ["doc_id", "text", "slice", "n_words", "n_removed", "kept"]
    assert {r.slice: r.n_removed for r in got.collect()} == {"x": 0, "y": 0, "z": 6}
    assert remove_repeats(docs.limit(0)).collect() == []


def test_texts_are_not_shuffled_to_meet_their_answers(spark, capsys):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    remove_repeats(docs).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_each_level_at_most_doubles_the_window():
    assert window_lengths(13) == [1, 2, 4, 7, 13]
    assert window_lengths(50) == [1, 2, 4, 7, 13, 25, 50]
