import random

import pytest

from rillflow.llm import quality, toxicity


def auc(rows):
    """The share of (positive, negative) pairs in the right order."""
    good, bad = ([s for s, label in rows if label == x] for x in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize(
    ("report", "score", "label"),
    [(quality.quality_scores, "score", "quality"), (toxicity.toxicity_grades, "severity", "toxic")],
)
def test_held_out_documents_are_told_apart(spark, tables, report, score, label):
    path = f"{tables}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").selectExpr("doc_id", f"{label} AS known")
    rows = report(spark, path).where("held_out").join(labels, "doc_id").select(score, "known").collect()
    assert len(rows) > 100
    assert auc([tuple(r) for r in rows]) > 0.95


@pytest.fixture()
def taught(spark, documents):
    # Texts made up for the test: junk repeats itself, insults are the invented word "grobble".
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        junk, toxic = i % 3 == 0, i % 5 == 0
        words = words[:3] * 10 if junk else words
        rows.append((i, " ".join(words + ["grobble"] * toxic)))
        labels.append((i, int(not junk), int(toxic)))
    labels += [(0, None, None), (None, 1, 1), (9999, 1, 1)]
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


ODD = [(1, None), (2, ""), (3, "grobble " * 50000), (3, "grobble " * 50000), (None, "w1 w2 w3 w4")]


def test_odd_texts_get_scores(documents, taught):
    docs, labels = taught
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 400
    named = quality.good_documents(documents([(1, "w1 w2 w3 w4")], _length="mine", _row="mine"), labels)
    assert all(r._length == r._row == "mine" for r in named.collect())
    scored = quality.with_length(documents(ODD, score="clash"))
    machine = quality.train(quality.with_length(docs), labels, "_length")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(scored, machine, "_length").collect())
    graded = toxicity.grade_toxicity(documents(ODD), toxicity.train(docs, labels)).collect()
    assert all(0 <= r.severity <= 3 for r in graded)
    assert graded[2].severity > 0.5 > graded[4].severity


def test_no_documents_or_labels(documents, taught):
    docs, labels = taught
    assert quality.good_documents(documents([]), labels).count() == 0
    assert quality.good_documents(docs, labels.limit(0)).count() == 600
    assert toxicity.grade_toxicity(documents([]), toxicity.train(docs, labels.limit(0))).count() == 0
