import os

import pytest

from rillflow.plans import pairs, temperature, words
from rillflow.sources.literals import from_rows, range_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(tables):
    return os.path.join(tables, "sf0.001")


def test_threshold_filter_reaches_the_scan(spark, sf):
    plan = _plan(pairs.numeric_threshold_filter(spark, sf))
    assert "PushedFilters: [IsNotNull(v), GreaterThan(v,20)]" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(pairs.grouped_pair_sum(spark, sf))
    assert "ReadSchema: struct<k:int,v:int>" in plan


def test_word_count_job_writes_one_file(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("Rain, rain:  go away; Rain, come  back\n")
    with open(f"{scratch}/in/b.txt", "w") as fh:
        fh.write("go\n")
    for _ in range(2):  # a second run replaces the first output
        words.word_count_job(spark, f"{scratch}/in", f"{scratch}/out")
    files = [f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    assert len(files) == 1
    lines = sorted(open(os.path.join(scratch, "out", files[0])).read().splitlines())
    assert lines == ["(,2)", "(Rain,,2)", "(away;,1)", "(back,1)", "(come,1)", "(go,2)", "(rain:,1)"]


def test_routes_written_to_their_own_folders(spark, scratch):
    lines = from_rows(spark, ["1 ann 36.0 1000 north", "4 di 38 1003 south", "5 ed NaN 1004 east"], "value string")
    temperature.write_routes(temperature.typed_readings(lines), scratch)
    normal = sorted(r.seq for r in spark.read.parquet(f"{scratch}/normal").collect())
    abnormal = sorted(r.seq for r in spark.read.parquet(f"{scratch}/abnormal").collect())
    assert (normal, abnormal) == ([0], [1, 2])


def test_generated_rows_are_deterministic_and_in_range(spark):
    a = range_rows(spark, 1000, partitions=3).collect()
    b = range_rows(spark, 1000, partitions=7).collect()
    assert a == b and all(0 <= r.value < 100 for r in a)
