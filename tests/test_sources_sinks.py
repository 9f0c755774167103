import datetime as dt
import json
import os
import random
import uuid

import pytest

from pyspark.sql import types as T

from rillflow.sinks.files import write_csv, write_text
from rillflow.sinks.archive import write_archive
from rillflow.sinks.keyvalue import upsert_kv
from rillflow.sinks.partitions import write_partitions
from rillflow.sources.archive import MESSAGES, read_archive
from rillflow.sources.streams import decode_messages
from rillflow.sources.text_files import read_text_folder

STUDENT = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])


def _derby(spark):
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_text_folder_line_numbers_survive_block_splits(spark, scratch):
    files = {
        "a/one.txt": b"x\ny\r\nz\rlast",
        "a/two.txt": b"\n\nsolo\n",
        "b.txt": b"".join(b"line %d with some padding text\n" % i for i in range(500)),
    }
    for name, data in files.items():
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        df = read_text_folder(spark, f"{scratch}/in")
        # the lines are not shuffled: only the per-split table is, and it is broadcast
        assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, df.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(
        (name, i + 1, line)
        for name, data in files.items()
        for i, line in enumerate(data.decode().replace("\r\n", "\n").replace("\r", "\n").split("\n")[: -1 if data.endswith((b"\n", b"\r")) else None])
    )
    assert got == want


def test_decode_replaces_invalid_bytes(spark):
    raw = [b"2031-3-1 a 1 2", b"\xff\xfe2031-3", b"caf\xc3\xa9", None]
    df = spark.createDataFrame([(0, i, None, None if v is None else bytearray(v), None) for i, v in enumerate(raw)],
                               "partition int, offset long, timestamp timestamp, value binary, key binary")
    got = [r.value for r in decode_messages(df).orderBy("offset").collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in raw]


def _line_file_writer(folder):
    """A writer that keeps a file of lines for each task number."""

    class LineFile:
        def open(self, number, epoch):
            os.makedirs(folder, exist_ok=True)
            self.path, self.lines = f"{folder}/{number}-{epoch}", []
            return True

        def process(self, row):
            if row.k == 13:
                raise ValueError("no such key")
            self.lines.append(json.dumps([row.k, row.v]))

        def close(self, error):
            if error is None:
                with open(self.path, "w") as file:
                    file.write("\n".join(self.lines))

    return LineFile


def test_writers_get_each_key_under_the_same_number(spark, scratch):
    writer = _line_file_writer(scratch)
    rows = [(i % 40, i) for i in range(1000) if i % 40 != 13]
    df = spark.createDataFrame(rows, "k int, v int")
    for epoch in (0, 1):
        write_partitions(df.where(f"v % 2 = {epoch}"), writer, epoch, keys=["k"], targets=3)
    found, homes = [], {}
    for name in os.listdir(scratch):
        with open(f"{scratch}/{name}") as file:
            for k, v in map(json.loads, file):
                found.append((k, v))
                homes.setdefault(k, set()).add(name.split("-")[0])
    assert sorted(found) == sorted(rows)
    assert all(len(numbers) == 1 for numbers in homes.values()) and len(set.union(*homes.values())) == 3
    with pytest.raises(Exception, match="no such key"):
        write_partitions(spark.createDataFrame([(13, 1)], "k int, v int"), writer, 2)


def test_partition_writers_get_rows_in_key_order(spark, scratch):
    class Writer:
        def open(self, number, epoch):
            os.makedirs(scratch, exist_ok=True)
            self.file = open(f"{scratch}/{number}", "w")
            return True

        def process(self, row):
            self.file.write(f"{row.k}\n")

        def close(self, error):
            self.file.close()

    write_partitions(spark.createDataFrame([(i * 37 % 1000,) for i in range(1000)], "k int"), Writer, keys=["k"], targets=3)
    written = [[int(k) for k in open(f"{scratch}/{name}")] for name in os.listdir(scratch)]
    assert all(keys == sorted(keys) for keys in written) and sum(map(len, written)) == 1000


def test_key_value_upsert_sends_a_key_to_its_shard(spark, scratch):
    def client(shard):
        class Store:
            def set_many(self, pairs):
                for key, value in pairs:
                    os.makedirs(f"{scratch}/{shard}", exist_ok=True)
                    with open(f"{scratch}/{shard}/{key}", "w") as file:
                        file.write(value)

            def close(self):
                pass

        return Store()

    for values in ({f"k{i}": f"{i}" for i in range(30)}, {"k3": "new", "x": "1"}):
        upsert_kv(spark.createDataFrame(list(values.items()), "key string, value string"), client, shards=4)
    stored = {}
    for shard in os.listdir(scratch):
        for key in os.listdir(f"{scratch}/{shard}"):
            assert key not in stored
            with open(f"{scratch}/{shard}/{key}") as file:
                stored[key] = file.read()
    assert stored == {**{f"k{i}": f"{i}" for i in range(30)}, "k3": "new", "x": "1"}


def _messages(first, last):
    rnd = random.Random(first)
    some = lambda: rnd.choice([None, b"", b"\xff\x00", rnd.randbytes(rnd.randint(1, 3000))])
    start = dt.datetime(2031, 3, 1, 0, 0, 0, 7)
    return [(i % 3, i, start + dt.timedelta(microseconds=i), some(), some()) for i in range(first, last)]


def test_archive_returns_every_message_once_for_any_number_of_parts(spark, scratch):
    rows = _messages(0, 6000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # many blocks in each file
    try:
        assert write_archive(spark.createDataFrame(rows, MESSAGES).repartition(2), scratch) == 6000
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for parts in (1, 3, 16):
        got = read_archive(spark, scratch, parts)
        assert got.rdd.getNumPartitions() == parts
        assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == rows


def test_archive_stream_reads_new_files_once_across_restarts(spark, scratch):
    from rillflow.streaming import jobs

    inbox, out = f"{scratch}/in", f"{scratch}/out"
    for first in (0, 100, 200):
        write_archive(spark.createDataFrame(_messages(first, first + 100), MESSAGES), inbox)
        jobs.run_to_end(jobs.ingest_lines(read_archive(spark, inbox, 3, stream=True), out, f"{scratch}/checkpoint"))
    got = [r.offset for r in spark.read.parquet(out).select("offset").collect()]
    assert sorted(got) == list(range(300))


def test_text_and_csv_sinks(spark, scratch):
    df = spark.createDataFrame([(200, 132), (100, None)], "k int, running long")
    write_text(df, f"{scratch}/text", ["k", "running"], mode="overwrite", files=1)
    write_text(df, f"{scratch}/text", ["k", "running"], mode="overwrite", files=1)
    write_csv(df, f"{scratch}/csv", mode="overwrite", files=1)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/text").collect()) == ["(100,null)", "(200,132)"]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/csv").collect()) == ["100,", "200,132"]
