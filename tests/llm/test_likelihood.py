import random

import numpy as np
import pyarrow as pa
import pytest

from rillflow.llm import likelihood
from rillflow.llm.words import NON_ALPHANUMERIC, split_words


def sentences(count, seed):
    """Word pairs that always go together, so context tells what is missing."""
    rng = random.Random(seed)
    return [" ".join(f"left{n} right{n}" for n in (rng.randrange(30) for _ in range(40))) for _ in range(count)]


def contexts(texts, frequent):
    return likelihood.contexts(split_words(pa.array(texts, pa.string()), NON_ALPHANUMERIC), frequent)


@pytest.mark.parametrize("partitions", [2, 150])
def test_context_beats_frequencies(documents, partitions):
    docs = documents(list(enumerate(sentences(3000, 1))))
    model = likelihood.train(docs.repartition(partitions), rate=0.1)
    new = sentences(50, 2)
    rng = random.Random(3)
    mixed = [" ".join(rng.sample(t.split(), 80)) for t in new]
    score = lambda texts: np.mean([r.log_likelihood for r in likelihood.score_likelihood(documents(list(enumerate(texts))), model).collect()])
    assert score(new) > score(mixed) + 40
    counts = np.bincount(contexts(sentences(3000, 1), model.frequent)[0], minlength=likelihood.GROUPS * likelihood.MEMBERS)
    ids = contexts(new, model.frequent)[0]
    assert score(new) > np.log(counts[ids] / counts.sum()).sum() / len(new) + 40


def test_every_word_has_its_own_count(documents):
    # More words than the network has outputs: each of the first 5,000 occurs ten times, the others once.
    often, once = [f"often{n}" for n in range(5000)], [f"once{n}" for n in range(5000)]
    docs = documents([(n, " ".join(often)) for n in range(10)] + [(10, " ".join(once))])
    model = likelihood.train(docs)
    assert {(r.n, r["count"]) for r in model.vocabulary.groupBy("n").count().collect()} == {(10, 5000), (1, 5000)}
    hashes = split_words(pa.array(often + once), NON_ALPHANUMERIC).hashes
    ids = likelihood.outputs(hashes, model.frequent)
    other = 5000 + int(np.flatnonzero(ids[5000:] == ids[0])[0])
    found = likelihood.score_likelihood(documents([(1, often[0]), (2, once[other - 5000]), (3, "unheard")]), model)
    scores = {r.doc_id: r.log_likelihood for r in found.collect()}
    assert abs(scores[1] - scores[2] - np.log(10)) < 1e-3


def test_score_is_the_sum_over_all_words(spark, documents):
    weights = likelihood.initial_weights(np.arange(likelihood.GROUPS * likelihood.MEMBERS))
    w = likelihood._unpack(weights)
    frequent = np.sort(split_words(pa.array(["a b"]), NON_ALPHANUMERIC).hashes)
    shared = np.arange(likelihood.SHARED) + 5.0
    c = int(split_words(pa.array(["c"]), NON_ALPHANUMERIC).hashes.view(np.int64)[0])
    model = likelihood.Model(weights, frequent, shared, spark.createDataFrame([(c, 4)], "word long, n long"))
    rows = [(1, "a b c a b"), (2, None), (3, ""), (4, "word " * 40000), (4, "word " * 40000), (None, "!?")]
    found = likelihood.score_likelihood(documents(rows, n_words="clash"), model).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    found = sorted(found, key=order)
    assert [r.n_words for r in found] == [5, 0, 0, 40000, 40000, 0]
    for row, (_, text) in zip(found, rows):
        ids, beside = contexts([text], frequent)
        hidden = np.tanh(sum(w["words"][beside[:, k]] * w["places"][k] for k in range(4)))
        total = 0.0
        for h, i in zip(hidden[:100], ids[:100]):
            groups = np.exp(w["groups"] @ h + w["group_bias"][:, 0])
            own = slice(i // 64 * 64, i // 64 * 64 + 64)
            members = np.exp(w["members"][own] @ h + w["member_bias"][own, 0])
            total += np.log(groups[i // 64] / groups.sum() * members[i % 64] / members.sum())
            if i >= len(w["members"]) - likelihood.SHARED:
                total += np.log(4 / (shared[i - len(w["members"])] + 1))
        if len(ids) <= 100:
            assert abs(row.log_likelihood - total) < 1e-3


def test_empty_tables(documents):
    none = documents([])
    assert likelihood.score_likelihood(none, likelihood.train(none)).count() == 0
