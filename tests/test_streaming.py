import datetime as dt

import pytest

from rillflow.sinks.changelog import batch_writer, latest
from rillflow.sources.streams import watch_folder
from rillflow.streaming import jobs

F3 = [(1, 200, 66, "a"), (2, 100, 65, "b"), (3, 200, 66, "c"), (4, 200, 56, "d"),
      (5, 200, 666, "e"), (6, 100, 33, "f"), (7, 100, 10, "g")]
SCHEMA = "seq bigint, k int, v int, tag string"


def _run(spark, scratch, batches, schema, start):
    """Feed ``batches`` one by one, with a restart of the job before each."""
    fields = spark.createDataFrame([], schema).schema
    for batch in batches:
        _drop(spark, batch, schema, f"{scratch}/in")
        jobs.run_to_end(start(watch_folder(spark, f"{scratch}/in", fields), f"{scratch}/out", f"{scratch}/ckpt"))


def _drop(spark, rows, schema, inbox):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)


def test_rolling_sum_stream_emits_every_row_across_restarts(spark, scratch):
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (F3[:4], F3[4:], [(8, 100, 1, "h")]):
        _drop(spark, part, SCHEMA, inbox)
        jobs.run_to_end(jobs.rolling_pair_sums(watch_folder(spark, inbox, schema), out, ckpt))
    got = {r.seq: r.running for r in spark.read.parquet(out).collect()}
    assert got == {1: 66, 2: 65, 3: 132, 4: 188, 5: 854, 6: 98, 7: 108, 8: 109}


def test_summary_stream_matches_expected_rows(spark, scratch):
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    rows = F3 + [(8, 100, None, "n"), (9, 300, None, "m"), (10, 100, 10, "t")]
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (rows[:3], rows[3:8], rows[8:]):
        _drop(spark, part, SCHEMA, inbox)
        jobs.run_to_end(jobs.rolling_pair_summary(watch_folder(spark, inbox, schema), out, ckpt))
    got = {r.seq: (r.n_rows, r.running_sum, r.min_v, r.min_seq, r.max_v, r.max_seq)
           for r in spark.read.parquet(out).collect()}
    assert got[4] == (3, 188, 56, 4, 66, 1)
    assert got[8] == (4, 108, 10, 7, 65, 2)
    assert got[9] == (1, None, None, None, None, None)
    assert got[10] == (5, 118, 10, 7, 65, 2)


def test_large_integers_stay_exact_beside_nulls(spark, scratch):
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    wide, big = "seq bigint, k int, v bigint, tag string", 2**60 + 1
    schema = spark.createDataFrame([], wide).schema
    for part in ([(1, 100, big, "a"), (2, 100, None, "b")], [(3, 100, None, "c"), (4, 100, 1, "d")]):
        _drop(spark, part, wide, inbox)
        jobs.run_to_end(jobs.rolling_pair_summary(watch_folder(spark, inbox, schema), out, ckpt))
    got = {r.seq: (r.running_sum, r.min_v, r.max_v) for r in spark.read.parquet(out).collect()}
    assert got == {1: (big, big, big), 2: (big, big, big), 3: (big, big, big), 4: (big + 1, 1, big)}


def test_totals_stream_updates_changed_keys(spark, scratch):
    inbox, log, ckpt = f"{scratch}/in", f"{scratch}/log", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    _drop(spark, F3[:4], SCHEMA, inbox)
    jobs.run_to_end(jobs.pair_totals(watch_folder(spark, inbox, schema), log, ckpt))
    assert sorted(map(tuple, latest(spark, log, ["k"]).collect())) == [(100, 65), (200, 188)]
    _drop(spark, F3[4:], SCHEMA, inbox)
    jobs.run_to_end(jobs.pair_totals(watch_folder(spark, inbox, schema), log, ckpt))
    assert sorted(map(tuple, latest(spark, log, ["k"]).collect())) == [(100, 108), (200, 854)]
    batch1 = spark.read.parquet(f"{log}/batch_id=1").collect()
    assert sorted(map(tuple, batch1)) == [(100, 108), (200, 854)]


def test_changelog_reads_one_snapshot_and_the_batches_after_it(spark, scratch):
    write = batch_writer(scratch, ["k"], every=2)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, total bigint").coalesce(1)
    content = lambda: sorted((r.k or "", r.total) for r in latest(spark, scratch, ["k"]).collect())
    write(batch(("a", 1), (None, 5)), 0)
    write(batch(("a", 2), ("b", 1)), 1)
    assert content() == [("", 5), ("a", 2), ("b", 1)]  # nothing follows the snapshot yet
    write(batch(("b", None)), 2)
    assert content() == [("", 5), ("a", 2), ("b", None)]
    files = latest(spark, scratch, ["k"]).inputFiles()
    assert {f.split(scratch)[1].rsplit("/", 1)[0] for f in files} == {"/_snapshots/batch_id=1", "/batch_id=2"}


def test_changelog_survives_an_interrupted_snapshot_and_replays(spark, scratch):
    write = batch_writer(scratch, ["k"], every=2)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, total bigint").coalesce(1)
    content = lambda: sorted(map(tuple, latest(spark, scratch, ["k"]).collect()))
    write(batch(("a", 1)), 0)
    # A snapshot that stopped half-way: rows, but no mark that it is complete.
    half = batch(("a", 99)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(f"{scratch}/_snapshots/batch_id=1")
    assert content() == [("a", 1)]
    for _ in range(2):
        write(batch(("b", 2)), 1)
        assert content() == [("a", 1), ("b", 2)]
    write(batch(), 2)
    assert content() == [("a", 1), ("b", 2)]


def test_windowed_counts_close_with_the_watermark(spark, scratch):
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = "line_id bigint, event_ts timestamp, value string"
    def t(s):
        return dt.datetime(2031, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)

    batches = [[(1, t(0), "a"), (2, t(4), "a"), (3, t(5), "a")], [(4, t(12), "b")], [(5, t(1), "a"), (6, t(13), "b")]]
    st = spark.createDataFrame([], schema).schema
    emitted = []
    for b in batches:
        _drop(spark, b, schema, inbox)
        jobs.run_to_end(jobs.windowed_word_counts(watch_folder(spark, inbox, st), out, ckpt))
        emitted.append(sorted((r.window_start.second, r.word, r.cnt) for r in spark.read.parquet(out).collect()))
    assert emitted[-1] == [(0, "a", 2), (5, "a", 1)]


def test_screening_stream_routes_and_rejects(spark, scratch):
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = "seq bigint, value string"
    st = spark.createDataFrame([], schema).schema
    rows = [(1, "1 ann 36.0 1000 north"), (2, "3 cy 35.9 1002 south"), (3, "8 hu 36.5"), (4, None)]
    for part in (rows[:2], rows[2:]):
        _drop(spark, part, schema, inbox)
        jobs.run_to_end(jobs.screen_readings(watch_folder(spark, inbox, st), out, ckpt))
    assert [r.seq for r in spark.read.parquet(f"{out}/normal").collect()] == [1]
    assert [r.seq for r in spark.read.parquet(f"{out}/abnormal").collect()] == [2]
    assert sorted((r.seq, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect()) == [(3, "fields"), (4, "null")]


def test_summary_stream_matches_brute_force_over_many_keys(spark, scratch):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        k = 4242 if rnd.random() < 0.3 else rnd.randint(0, 400)
        v = None if rnd.random() < 0.05 else rnd.choice([2**31 - 1, -(2**31), rnd.randint(-3, 3)])
        rows.append((i * 2 + 1, k, v, "t"))
    want, state = {}, {}
    for seq, k, v, _ in rows:
        n, s, mn, mx = state.get(k, (0, None, None, None))
        n += 1
        if v is not None:
            s = v if s is None else s + v
            mn = (v, seq) if mn is None or v < mn[0] else mn
            mx = (v, seq) if mx is None or v > mx[0] else mx
        state[k] = (n, s, mn, mx)
        want[seq] = (n, s, mn and mn[0], mn and mn[1], mx and mx[0], mx and mx[1])
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (rows[:700], rows[700:2100], rows[2100:]):
        shuffled = part[:]
        rnd.shuffle(shuffled)  # arrival order inside a micro-batch does not matter
        _drop(spark, shuffled, SCHEMA, inbox)
        jobs.run_to_end(jobs.rolling_pair_summary(watch_folder(spark, inbox, schema), out, ckpt))
    got = {r.seq: (r.n_rows, r.running_sum, r.min_v, r.min_seq, r.max_v, r.max_seq)
           for r in spark.read.parquet(out).collect()}
    assert got == want


def test_summary_stream_keeps_only_used_columns(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(jobs, "running_batches", lambda *args, **kw: lambda batch, batch_id: kept.append(batch.columns))
    _run(spark, scratch, [F3], SCHEMA, jobs.rolling_pair_summary)
    assert kept == [["seq", "k", "v"]]


def _extremes(rows):
    state, result = {}, {}
    for seq, k, v, tag in rows:
        first, low, high = state.get(k, (tag, None, None))
        if v is not None:
            low = (v, seq, tag) if low is None or v < low[0] else low
            high = (v, seq, tag) if high is None or v > high[0] else high
        state[k] = first, low, high
        result[seq] = (k, first, *(low or (None,) * 3), *(high or (None,) * 3))
    return result


def test_extremes_hold_whole_rows_and_a_busy_key_is_split(spark, scratch):
    import random

    rnd = random.Random(2)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, 0, 5, -5, 2**31 - 1]), rnd.choice([None, "a", "é"])) for i in range(900)]
    job = lambda stream, out, ckpt: jobs.rolling_pair_extremes(stream, out, ckpt, rows_per_bucket=50)
    _run(spark, scratch, [rows[:1], rows[1:400], rows[400:]], SCHEMA, job)
    got = {r.seq: r[1:-1] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == _extremes(rows)


def test_a_micro_batch_delivered_again_changes_nothing(spark, scratch):
    from rillflow.operators import rolling as R
    from rillflow.streaming.running import running_batches

    seen = {}
    emit = lambda rows, batch_id: seen.setdefault(batch_id, []).append(sorted((r.seq, r.total) for r in rows.collect()))
    write = running_batches(["k"], ["seq"], [R.sum_("v", "total")], scratch, emit)
    batches = [spark.createDataFrame(rows, SCHEMA) for rows in (F3[:3], F3[3:5], F3[5:])]
    for i in (0, 0, 1, 2, 1, 2):
        write(batches[i], i)
    assert seen[1] == [[(4, 188), (5, 854)]] * 2 and seen[2] == [[(6, 98), (7, 108)]] * 2


@pytest.mark.parametrize("rows_per_bucket", [10**9, 2])
def test_a_micro_batch_reads_earlier_summaries_once(spark, scratch, monkeypatch, rows_per_bucket):
    from rillflow.operators import rolling as R
    from rillflow.streaming import running

    read, got = spark.sparkContext.accumulator(0), {}

    def counted(*args, **kw):
        def note(rows):
            for row in rows:
                read.add(1)
                yield row

        found = latest(*args, **kw)
        return spark.createDataFrame(found.rdd.mapPartitions(note), found.schema)

    monkeypatch.setattr(running, "latest", counted)
    emit = lambda rows, batch_id: got.update({r.seq: r.total for r in rows.collect()})
    write = running.running_batches(["k"], ["seq"], [R.sum_("v", "total")], scratch, emit, rows_per_bucket)
    rows = [(1, None, 5, "a"), (2, 100, None, "b"), (3, None, 7, "c"), (4, 100, 1, "d"), (5, None, None, "e"), (6, 200, 2, "f")]
    for i, part in enumerate((rows[:2], rows[2:])):
        write(spark.createDataFrame(part, SCHEMA), i)
    assert read.value == 2  # one for each key of the first batch
    assert got == {1: 5, 2: None, 3: 12, 4: 1, 5: 12, 6: 2}  # rows without a key belong together
    assert {r.k: r.total for r in latest(spark, scratch, ["k"]).collect()} == {None: 12, 100: 1, 200: 2}


def test_redeliveries_are_compared_with_the_last_equal_message(spark, scratch):
    t = lambda s: dt.datetime(2031, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    a, schema = b"a", "partition int, offset long, timestamp timestamp, key binary, value binary"
    rows = [
        (0, 1, t(0), None, a),
        (0, 2, t(30), None, a),  # dropped, and compared with the next one
        (1, 2, t(30), None, a),  # another partition
        (0, 3, t(60), None, a),  # dropped: 30 s after the one just dropped
        (0, 4, t(60), b"", a),  # an empty key is another one than none
        (0, 5, t(91), None, a),
        (0, 6, t(10), None, a),  # dropped: before the last one
        (0, 7, t(41), None, a),
        (0, 8, t(41), None, None),
        (0, 9, t(42), None, b""),
        (0, 10, t(42), None, None),  # dropped
    ]
    _run(spark, scratch, [rows[:2], rows[2:4], rows[4:7], rows[7:]], schema, jobs.deduplicated_topic)
    got = spark.read.parquet(f"{scratch}/out").collect()
    kept = [rows[i] for i in (0, 2, 4, 5, 7, 8, 9)]
    assert sorted((r.partition, r.offset) for r in got) == sorted(r[:2] for r in kept)


def test_takeover_goes_on_from_stored_totals(spark, scratch):
    import json
    import os

    table = f"{scratch}/table"

    def writer():
        class Rows:
            def open(self, number, epoch):
                os.makedirs(table, exist_ok=True)
                return True

            def process(self, row):
                with open(f"{table}/{row.dt} {row.province}", "w") as file:
                    json.dump([row.dt, row.province, row.adds, row.possibles], file)

            def close(self, error):
                pass

        return Rows()

    def content():
        rows = []
        for name in os.listdir(table) if os.path.isdir(table) else ():
            with open(f"{table}/{name}") as file:
                rows.append(tuple(json.load(file)))
        return spark.createDataFrame(rows, "dt string, province string, adds long, possibles long") if rows else None

    job = lambda stream, _, ckpt: jobs.province_totals_takeover(stream, content, writer, ckpt, targets=2)
    batches = [[(1, "d a 1 1"), (2, "d b 5 0"), (3, "bad")], [(4, "d a -3 2")], [(5, "d a 1 1"), (6, "e a 7 7")]]
    _run(spark, f"{scratch}/one", batches, "seq long, value string", job)
    want = {("d", "a", -1, 4), ("d", "b", 5, 0), ("e", "a", 7, 7)}
    assert set(map(tuple, content().collect())) == want
    # A second job, with a checkpoint of its own, adds to what the first has left.
    _run(spark, f"{scratch}/two", [[(7, "d a 10 0")], [(8, "f f 1 1")]], "seq long, value string", job)
    assert set(map(tuple, content().collect())) == {("d", "a", 9, 4), ("d", "b", 5, 0), ("e", "a", 7, 7), ("f", "f", 1, 1)}


def test_office_table_follows_replacements_and_deletions(spark, scratch):
    import uuid

    url = f"jdbc:derby:memory:o{uuid.uuid4().hex[:8]};create=true"
    t = dt.datetime(2031, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (0, 1, t, b"a", b"2031-3-1 nord 1 2"),
        (0, 2, t, b"", b"2031-3-1 nord 3 4"),  # an empty key is a key
        (1, 1, t, b"a", b"2031-3-1 sued 5 6"),
        (0, 3, t, b"A", b"2031-3-1 ost 7 8"),
        (0, 4, t, b"a", None),
        (0, 5, t, b"A", b"2031-3-1 ost x 8"),  # malformed: changes nothing
        (0, 6, t, None, b"2031-3-1 west 1 1"),
        (0, 7, t, b"a", b"2031-3-2 nord -1 0"),  # again after its deletion
        (1, 2, t, b"a", None),
        (1, 3, t, b"b", None),  # nothing to delete
        (0, 8, t, b"\xff", b"2031-3-2 \xff 1 1 more"),
    ]
    schema = "partition int, offset long, timestamp timestamp, key binary, value binary"
    for i, cuts in enumerate(([0, 11], [0, 3, 5, 8, 11], range(12))):
        job = lambda stream, out, ckpt: jobs.office_reports_to_db(stream, url, f"OFFICES{i}", out, ckpt)
        _run(spark, f"{scratch}/{i}", [rows[a:b] for a, b in zip(cuts, cuts[1:])], schema, job)
        got = spark.read.jdbc(url, f"OFFICES{i}").drop("timestamp").collect()
        assert set(map(tuple, got)) == {
            (0, "", 2, "2031-3-1", "nord", 3, 4),
            (0, "41", 3, "2031-3-1", "ost", 7, 8),
            (0, "61", 7, "2031-3-2", "nord", -1, 0),
            (0, "FF", 8, "2031-3-2", "\ufffd", 1, 1),
        }
        rejects = spark.read.parquet(f"{scratch}/{i}/out").collect()
        assert [(r.partition, r.offset, r.reason) for r in rejects] == [(0, 5, "adds")]


def test_word_counts_from_a_growing_folder_of_text_files(spark, scratch):
    import os

    from rillflow.sources.streams import watch_text_folder

    os.makedirs(f"{scratch}/in")
    for name, text in (("a.txt", "lo la\nlo"), ("b.txt", "lo\r\nLo\n")):
        with open(f"{scratch}/in/{name}", "w", newline="") as file:
            file.write(text)
        jobs.run_to_end(jobs.word_counts(watch_text_folder(spark, f"{scratch}/in"), f"{scratch}/log", f"{scratch}/ckpt"))
    assert {r.word: r.cnt for r in latest(spark, f"{scratch}/log", ["word"]).collect()} == {"lo": 3, "la": 1, "Lo": 1}
