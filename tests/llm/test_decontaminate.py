import hashlib
import re

import pytest

from rillflow.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    wanted = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            wanted.setdefault(tuple(w[i : i + window]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in wanted}:
            for i in range(len(w) - size + 1):
                if owners := wanted.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def found(df):
    rows = df.collect()
    return [(r.doc_id, r.n_words, r.n_hit, sorted({m.item for m in r.matches})) for r in rows]


PASSAGE = "Seven grey herons watched the slow canal, then left before noon; nobody saw where."
ITEMS = [
    (1, PASSAGE),
    (2, "short One"),
    (3, "the slow canal, then left before noon; nobody saw where they went at all"),
    (4, ""),
    (5, None),
    (6, "é è ñ"),
    (None, "an item that has no id but more than ten words in its own text"),
    (2, "ab ab ab ab ab ab ab ab ab ab ab ab"),
]
DOCS = [
    (1, PASSAGE.upper() + " And more."),
    (2, "x" * 5000 + " " + PASSAGE + " " + PASSAGE),
    (3, "a SHORT one, twice: short-one"),
    (4, None),
    (5, ""),
    (6, "seven grey herons watched the slow canal then left"),
    (7, "É è ñ and é è ñ"),
    (None, PASSAGE),
    (8, "ab " * 40),
    (8, "ab " * 40),
    (9, "short"),
    (10, "one short"),
    (11, "an item that has no id but more than ten words in its own text"),
]


def test_equals_brute_force(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for window in (10, 3):
        result = decontaminate.find_contamination(documents(DOCS, matches="clash"), items, window=window)
        assert found(result) == brute_force(DOCS, ITEMS, window)


def common_run(a, b):
    """The length of the longest run of words in both."""
    runs = {tuple(b[i:j]) for i in range(len(b)) for j in range(i + 1, len(b) + 1)}
    return max((j - i for i in range(len(a)) for j in range(i + 1, len(a) + 1) if tuple(a[i:j]) in runs), default=0)


@pytest.mark.parametrize("compared", [1, 2 << 20])
def test_longest_verbatim_matches_and_their_places(compared, monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(decontaminate, "COMPARED_WORDS", compared)
    items = [(i, t) for i, t in ITEMS if t] + [(7, "x y z x y z x y w x y z x q")]
    docs = [t for _, t in DOCS] + ["q x y z x y z x y z x y z x y w x y", "ab " * 5 + "é " + "ab " * 11]
    for window in (10, 3):
        p = decontaminate.passages(*(pa.array([str(r[k]) for r in items]) for k in (0, 1)), window)
        first, *stretches = decontaminate.search(pa.array(docs), p)
        assert len(stretches[0]) > 5
        for begin, length, item, start, size, place in zip(*stretches):
            doc = np.searchsorted(first, begin, "right") - 1
            text, at = words(docs[doc]), begin - first[doc]
            texts = [words(t) for i, t in items if str(i) == p.items[item]]
            assert size == max(common_run(text[at : at + length], t) for t in texts)
            found = text[start - first[doc] :][:size]
            assert begin <= start <= begin + length - size and any(t[place : place + size] == found for t in texts)


def test_repeated_words_match_no_longer_than_the_item(spark, documents):
    items = spark.createDataFrame([(1, "ab " * 12)], "item_id long, text string")
    (row,) = decontaminate.find_contamination(documents([(1, "ab " * 40)]), items).collect()
    assert [tuple(m) for m in row.matches] == [("1", 0, 40, 0, 12, 0)]


def test_large_benchmarks_are_searched_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    result = decontaminate.find_contamination(documents(DOCS), items)
    assert found(result) == brute_force(DOCS, ITEMS, 10)


def test_longest_stretch_and_removal(spark, documents):
    docs = documents(DOCS, n_hit="clash")
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    first = decontaminate.find_contamination(docs, items).first()
    assert [(m.item, m.start, m.words) for m in first.matches] == [("1", 0, len(words(PASSAGE)))]
    kept = decontaminate.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [3, 4, 5, 6, 7, 8, 8, 9, 10, 11]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert found(decontaminate.find_contamination(documents(DOCS), none)) == brute_force(DOCS, [], 10)
    assert decontaminate.find_contamination(documents([]), none).count() == 0


@pytest.mark.parametrize("size", ["sf0.01"])
def test_report_over_tables(spark, tables, size):
    rows = decontaminate.contamination_report(spark, f"{tables}/{size}").collect()
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{tables}/{size}/{name}.parquet").collect()]
    expected = brute_force(read("documents"), read("benchmark"), 10)
    digest = lambda items: hashlib.sha256(",".join(items).encode()).hexdigest()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in rows) == sorted(
        (d, n, h, len(i), digest(i)) for d, n, h, i in expected
    )
