import operator
import random

import pytest
from pyspark.sql import functions as F

from rillflow.operators import rolling as R
from rillflow.operators.fold import rolling_fold
from rillflow.plans import pairs

# (seq, k, v, tag): the seven sample pairs with a tag that tells min from min_by
F3 = [(1, 200, 66, "a"), (2, 100, 65, "b"), (3, 200, 66, "c"), (4, 200, 56, "d"),
      (5, 200, 666, "e"), (6, 100, 33, "f"), (7, 100, 10, "g")]
SCHEMA = "seq bigint, k int, v int, tag string"


@pytest.fixture()
def f3(spark):
    return spark.createDataFrame(F3, SCHEMA)


def test_running_sum(f3):
    got = {r.seq: r.running for r in pairs.running_sum(f3).collect()}
    assert got == {1: 66, 2: 65, 3: 132, 4: 188, 5: 854, 6: 98, 7: 108}


def test_running_min_max_keep_first_tag(f3):
    mn = {r.seq: (r.min_v, r.tag) for r in pairs.running_extreme(f3, "min").collect()}
    mx = {r.seq: (r.max_v, r.tag) for r in pairs.running_extreme(f3, "max").collect()}
    assert mn == {1: (66, "a"), 2: (65, "b"), 3: (66, "a"), 4: (56, "a"), 5: (56, "a"), 6: (33, "b"), 7: (10, "b")}
    assert mx == {1: (66, "a"), 2: (65, "b"), 3: (66, "a"), 4: (66, "a"), 5: (666, "a"), 6: (65, "b"), 7: (65, "b")}


def test_running_min_by_max_by_earliest_wins_ties(f3):
    mn = {r.seq: r.tag for r in pairs.running_extreme_row(f3, "min").collect()}
    mx = {r.seq: (r.best_seq, r.tag) for r in pairs.running_extreme_row(f3, "max").collect()}
    assert mn == {1: "a", 2: "b", 3: "a", 4: "d", 5: "d", 6: "f", 7: "g"}
    assert mx == {1: (1, "a"), 2: (2, "b"), 3: (1, "a"), 4: (1, "a"), 5: (5, "e"), 6: (2, "b"), 7: (2, "b")}


def _random_pairs(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = 4242 if rnd.random() < 0.4 else rnd.randint(0, 30)  # one hot key
        v = None if rnd.random() < 0.05 else rnd.choice([2**31 - 1, -(2**31), rnd.randint(-5, 5)])
        rows.append((i * 3 + rnd.randint(0, 2), k, v, rnd.choice(["a", None, "Ä"])))
    return rows


def _brute_summary(rows):
    out, state = {}, {}
    for seq, k, v, _ in sorted(rows):
        n, s, mn, mx = state.get(k, (0, None, None, None))
        n += 1
        if v is not None:
            s = v if s is None else s + v
            mn = (v, seq) if mn is None or v < mn[0] else mn
            mx = (v, seq) if mx is None or v > mx[0] else mx
        state[k] = (n, s, mn, mx)
        out[seq] = (n, s, mn and mn[0], mx and mx[0], mn and mn[1], mx and mx[1])
    return out


@pytest.mark.parametrize("rows_per_bucket", [10**9, 100, 7])
def test_summary_split_matches_brute_force(spark, rows_per_bucket):
    rows = _random_pairs()
    df = spark.createDataFrame(rows, SCHEMA)
    got = pairs.running_summary(df, rows_per_bucket=rows_per_bucket).collect()
    want = _brute_summary(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_rows, r.running_sum, r.min_v, r.max_v, r.min_seq, r.max_seq) == want[r.seq]


def test_split_plan_shuffles_summaries_not_rows(spark):
    df = spark.createDataFrame(_random_pairs(), SCHEMA)
    plan = pairs.running_sum(df, rows_per_bucket=100)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("rows_per_bucket", [10**9, 50])
@pytest.mark.parametrize("reducer", [operator.add, max, operator.sub])
def test_custom_fold_matches_python(spark, rows_per_bucket, reducer):
    rows = _random_pairs(800, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    folded = rolling_fold(df, "k", "seq", "v", reducer, associative=reducer is not operator.sub, rows_per_bucket=rows_per_bucket)
    got = {r.seq: r.folded for r in folded.collect()}
    acc, want = {}, {}
    for seq, k, v, _ in sorted(rows):
        if v is not None:
            acc[k] = v if acc.get(k) is None else reducer(acc[k], v)
        want[seq] = acc.get(k)
    assert got == want


def test_custom_fold_keeps_large_integers(spark):
    df = spark.createDataFrame([(1, 1, 2**60 + 1), (2, 1, None), (3, None, 2**60 + 3)], "seq long, k long, v long")
    got = sorted(map(tuple, rolling_fold(df, "k", "seq", "v", max).collect()))
    assert got == [(1, 1, 2**60 + 1, 2**60 + 1), (2, 1, None, 2**60 + 1), (3, None, 2**60 + 3, 2**60 + 3)]


@pytest.mark.parametrize("associative", [True, False])
def test_custom_fold_deals_large_tables_over_more_tasks(spark, associative):
    df = spark.range(20_000).selectExpr("id AS seq", "id % 997 AS k", "1L AS v")
    folded = rolling_fold(df, "k", "seq", "v", operator.add, associative=associative, rows_per_bucket=1000)
    shares = [r["count"] for r in folded.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 20_000 and max(shares) < 1000


def test_last_running_equals_grouped_total(spark):
    df = spark.createDataFrame(_random_pairs(), SCHEMA)
    last = pairs.running_sum(df, rows_per_bucket=64).groupBy("k").agg(F.max_by("running", "seq").alias("t"))
    totals = pairs.key_totals(df)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, totals.collect()))


def test_null_keys_span_buckets(spark):
    rows = [(i, None if i % 3 == 0 else i % 2, i - 50, "t") for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: r.running for r in pairs.running_sum(df, rows_per_bucket=20).collect()}
    acc, want = {}, {}
    for seq, k, v, _ in rows:
        acc[k] = acc.get(k, 0) + v
        want[seq] = acc[k]
    assert got == want


def test_rows_are_shuffled_once_when_split(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.createDataFrame(_random_pairs(), SCHEMA)
        plan = pairs.running_sum(df, rows_per_bucket=100)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    join = plan[plan.index("SortMergeJoin"):]
    # the rows' branch reaches the join straight from the window: no second exchange
    assert "Window" in join[: join.index("Exchange")]
    # one exchange of the rows, three of the small summaries
    assert plan.count("Exchange hashpartitioning(_group") == 4


def test_custom_fold_null_keys_across_buckets(spark):
    rows = [(i, None if i % 3 == 0 else i % 2, i - 50, "t") for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: r.folded for r in rolling_fold(df, "k", "seq", "v", operator.add, rows_per_bucket=20).collect()}
    acc, want = {}, {}
    for seq, k, v, _ in rows:
        acc[k] = acc.get(k, 0) + v
        want[seq] = acc[k]
    assert got == want


def test_uneven_order_values_still_split_evenly(spark):
    # two id ranges far apart, one hot key: equal-width ranges would put each range in one bucket
    seqs = list(range(500)) + [10**12 + i for i in range(500)]
    rows = [(s, 7 if i % 2 else i % 5, i % 11 - 5, "t") for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, SCHEMA)
    bounds = R.bucket_bounds(df, "seq", 100)
    assert sum(b < 500 for b in bounds) >= 3 and sum(b > 10**12 for b in bounds) >= 3
    got = {r.seq: r.running for r in pairs.running_sum(df, rows_per_bucket=100).collect()}
    acc, want = {}, {}
    for seq, k, v, _ in rows:
        acc[k] = acc.get(k, 0) + v
        want[seq] = acc[k]
    assert got == want


@pytest.mark.parametrize("rows_per_bucket", [10**9, 150])
def test_results_do_not_depend_on_partitioning(spark, rows_per_bucket):
    df = spark.createDataFrame(_random_pairs(1500, seed=5), SCHEMA)
    results = [
        sorted(map(tuple, pairs.running_summary(df.repartition(n), rows_per_bucket=rows_per_bucket).collect()))
        for n in (1, 3, 11)
    ]
    assert results[0] == results[1] == results[2]
