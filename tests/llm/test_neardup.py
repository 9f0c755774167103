import random
import re

import pytest

from rillflow.llm import neardup
from rillflow.llm.components import connected_components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size, percent=80):
    """(id, set size, smallest id reachable) of every document."""
    sets = [(i, shingles(t, size)) for i, t in docs]
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if label[i] != label[j] and a and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(sets, label):
        least[x] = min(least.get(x, i), i)
    return sorted((i, len(s), least[x]) for (i, s), x in zip(sets, label))


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs():
    """Families of copies with more and more edits, a passage shared by all, and odd texts."""
    rng = random.Random(3)
    rows = []
    passage = " ".join(f"common{i}" for i in range(30))
    for family in range(6):
        base = [f"w{family}_{rng.randrange(400)}" for _ in range(90)]
        for copy in range(40 if family == 0 else 6):
            rows.append(edited(base, copy % 8, rng) + (" " + passage if copy % 2 else ""))
    rows += [None, "", " \t ", "one", "ONE", "one two three", "a b c d e f", "a b c d e f g", "x " * 3000, "x " * 3000]
    rows += [" ".join(f"own{i}_{j}" for j in range(25)) + " " + passage for i in range(20)]
    rng.shuffle(rows)
    return list(enumerate(rows))


def result(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


@pytest.mark.parametrize("size", [4, 5])
def test_equals_brute_force(documents, docs, size):
    found = neardup.find_near_duplicates(documents(docs, component_id="clash"), size=size)
    assert result(found) == brute_force(docs, size)
    firsts = [r.component_id for r in found.where("first").collect()]
    assert sorted(firsts) == sorted({c for _, _, c in brute_force(docs, size)})


def test_large_families_are_compared_in_blocks(documents, docs, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 6000)
    assert result(neardup.find_near_duplicates(documents(docs), size=4)) == brute_force(docs, 4)


def test_weak_likeness_does_not_chain_documents_into_one_large_family(documents, monkeypatch):
    # Made-up texts: each repeats three of forty common lines and ends in words of its own.
    rng = random.Random(5)
    lines = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(9)) for _ in range(40)]
    docs = [(i, " ".join([*rng.sample(lines, 3), *(f"own{i}x{k}" for k in range(12))])) for i in range(300)]
    docs += [(1000 + i, docs[i][1] + " end") for i in range(0, 300, 10)]
    largest, compare = [], neardup._compare

    def watched(members, percent, *groups):
        largest.append(members.groupBy("root").count().agg({"count": "max"}).first()[0])
        return compare(members, percent, *groups)

    monkeypatch.setattr(neardup, "_compare", watched)
    monkeypatch.setattr(neardup, "SPLIT_SHINGLES", 6000)
    assert result(neardup.find_near_duplicates(documents(docs), size=4)) == brute_force(docs, 4)
    assert len(largest) == 1 and largest[0] < 10


def test_repeated_and_null_ids(documents):
    text = "the same words in the same order"
    found = neardup.find_near_duplicates(documents([(None, text), (7, text), (7, text), (None, None)])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.first) for r in found) == [
        ("7", "7", False),
        ("7", "7", True),
        ("None", "7", False),
        ("None", "None", True),
    ]
    assert neardup.find_near_duplicates(documents([])).count() == 0


def test_one_document_of_each_group_stays(documents, docs):
    table = documents([*docs, docs[0], (None, "a b c d e f"), (None, "alone without an id")], content="clash")
    kept = neardup.distinct_documents(table)
    assert kept.columns == table.columns
    expected = {least for _, _, least in brute_force(docs, 5)} | {None}
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(expected) and set(ids) == expected


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (9, 9)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(3, 3), (5, 3)] + [(i, 100) for i in range(100, 161)]


def test_groups_over_tables(spark, tables):
    read = spark.read.parquet(f"{tables}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    rows = neardup.near_duplicate_groups(spark, f"{tables}/sf0.01")
    assert result(rows) == brute_force([tuple(r) for r in read], 4)
