import math
import random

from rillflow.plans.temperature import screen
from rillflow.plans.travellers import episodes, exposures

FIELDS = "seq long, uid int, temp double, ts_raw long, location string"


def readings(spark, rows):
    return screen(spark.createDataFrame(rows, FIELDS))


def made_up(n=1500):
    rnd = random.Random(6)
    temp = lambda: rnd.choice([36.0, 37.8, 37.81, 35.9, math.nan, math.inf, 36.6, 36.7])
    place = lambda: rnd.choice(["gate", "gate", "gate", "Gate", ""])  # one place has most readings
    return [(i * 3, rnd.randint(1, 9), temp(), rnd.randint(-60, 400) * 50, place()) for i in range(n)]


def is_abnormal(temp):
    return not 36.0 <= temp <= 37.8


def test_exposures_match_a_comparison_of_all_pairs(spark):
    rows, want = made_up(), set()
    for seq, uid, _, ts, place in rows:
        near = [r for r in rows if r[4] == place and r[1] != uid and is_abnormal(r[2]) and 0 <= ts - r[3] <= 300]
        if near:
            source = max(near, key=lambda r: (r[3], -r[0]))
            want.add((seq, uid, place, ts, source[0], source[1], source[3]))
    got = exposures(readings(spark, rows), within_ms=300).collect()
    assert len(got) == len(want) > 500 and set(map(tuple, got)) == want


def test_exposure_times_at_the_ends_of_their_range(spark):
    low, high = -(2**63), 2**63 - 1
    rows = [(1, 1, 40.0, low, "x"), (2, 2, 36.5, low + 600_000, "x"), (3, 1, 40.0, high, "x"), (4, 2, 36.5, high, "x")]
    got = {(r.seq, r.source_seq) for r in exposures(readings(spark, rows)).collect()}
    assert got == {(2, 1), (4, 3)}


def test_episodes_match_a_walk_through_each_travellers_readings(spark):
    rows, want = made_up(), set()
    for uid in {r[1] for r in rows}:
        run = []
        for reading in [*sorted((r for r in rows if r[1] == uid), key=lambda r: (r[3], r[0])), None]:
            if reading and is_abnormal(reading[2]):
                run.append(reading)
            elif run:
                temps = [r[2] for r in run if r[2] == r[2]]
                ends = run[0][0], run[0][3], run[-1][3], len(run)
                want.add((uid, *ends, min(temps, default=None), max(temps, default=None), reading and reading[3]))
                run = []
    for split in ({}, {"rows_per_bucket": 100}):
        assert set(map(tuple, episodes(readings(spark, rows), **split).collect())) == want
