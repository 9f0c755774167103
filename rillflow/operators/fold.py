"""Running fold of a key's values with a caller-supplied two-argument reducer.

For each row the result is ``reducer(...reducer(reducer(x1, x2), x3)..., xi)`` over the
non-null values of the key up to and including the row (null until the first value).

The reducer is caller code, so it runs in Python, on Arrow batches that stream through a task
in order: memory is constant, and 64-bit integers stay exact. Any reducer is folded in one pass
over each key, whatever the size of the table. If the caller says that it is associative, the
keys are split into ranges of the order column, so that a hot key is folded by many tasks:

1. each ``(key, range)`` is folded to its total (one small row per range);
2. for every range, the totals of the earlier ranges of its key are folded;
3. each ``(key, range)`` is folded again, starting from that earlier total.

The rows of a large table are dealt over a number of tasks that grows with the table, so the
memory in which a task sorts its share doesn't.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillflow.operators.rolling import DEFAULT_ROWS_PER_BUCKET, bucket_bounds, with_buckets

# A table of more than one range is dealt over at least so many tasks for each range.
TASKS_PER_BUCKET = 4

_NAN = ("NaN",)  # equals itself, unlike NaN


def _group(*values: object) -> tuple:
    return tuple(_NAN if isinstance(v, float) and v != v else v for v in values)


def _folded(batches: Iterator[pa.RecordBatch], reducer: Callable) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    """Each sorted batch with its groups and the fold up to every row.

    A group is a key and range; its fold begins at ``_start`` and goes on across batches.
    """
    current, total = None, None
    for batch in batches:
        keys, ranges, values, starts = (
            batch.column(name).to_pylist() for name in ("_key", "_bucket", "_value", "_start")
        )
        groups, folds = [_group(k, b) for k, b in zip(keys, ranges)], []
        for group, value, start in zip(groups, values, starts):
            if group != current:
                current, total = group, start
            if value is not None:
                total = value if total is None else reducer(total, value)
            folds.append(total)
        yield batch, groups, folds


def rolling_fold(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    reducer: Callable,
    result_name: str = "folded",
    result_type: str = "bigint",
    associative: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows ``order, key, value, result_name`` with the running fold of ``value`` per key.

    ``order`` must be unique within a key, and numeric if ``associative``.
    """
    types = {name: df.schema[name].dataType.simpleString() for name in (order, key, value)}
    names = {order: "_order", key: "_key", value: "_value"}
    n = df.count()
    bounds = bucket_bounds(df, order, rows_per_bucket, n) if associative else []
    rows = with_buckets(df, order, bounds) if bounds else df.withColumn("_bucket", F.lit(0).cast("bigint"))
    # A struct of the key is never null and compares null keys as equal, so it can be both
    # the shuffle key and the join key.
    rows = rows.select(*(F.col(n).alias(to) for n, to in names.items()), "_bucket", F.struct(F.col(key)).alias("_group"))
    start = F.lit(None).cast(result_type).alias("_start")

    def run(frame: DataFrame, schema: str, columns: Callable[[Iterator], Iterator[list]]) -> DataFrame:
        parsed = StructType.fromDDL(schema)

        def to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow = to_arrow_schema(parsed)
            for arrays in columns(_folded(batches, reducer)):
                yield pa.RecordBatch.from_arrays([pa.array(a, f.type) for a, f in zip(arrays, arrow)], schema=arrow)

        return frame.sortWithinPartitions("_group", "_bucket", "_order").drop("_group").mapInArrow(to_batches, parsed)

    def every_row(folded: Iterator) -> Iterator[list]:
        for batch, _, folds in folded:
            yield [*(batch.column(name).to_pylist() for name in names.values()), folds]

    def last_rows(folded: Iterator) -> Iterator[list]:
        last = None  # the group being folded; its total is known when the next one begins
        for batch, groups, folds in folded:
            done = []
            for key_, group, fold in zip(batch.column("_key").to_pylist(), groups, folds):
                if last is not None and last[0] != group:
                    done.append(last[1])
                last = group, (key_, group[1], fold)
            yield [list(column) for column in zip(*done)] or [[], [], []]
        if last is not None:
            yield [[x] for x in last[1]]

    def before_row(folded: Iterator) -> Iterator[list]:
        earlier = None
        for batch, groups, folds in folded:
            starts = []
            for group, fold in zip(groups, folds):
                starts.append(earlier[1] if earlier is not None and earlier[0] == group else None)
                earlier = group, fold
            yield [batch.column("_key").to_pylist(), batch.column("_order").to_pylist(), starts]

    result = ", ".join(f"`{n}` {t}" for n, t in types.items()) + f", `{result_name}` {result_type}"
    # Without a number, Spark may merge the partitions of a shuffle to about one for each core.
    # No fewer than its own number, or it would shuffle the rows again for the join.
    tasks = []
    if n > rows_per_bucket:
        own = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tasks = [max(own, math.ceil(TASKS_PER_BUCKET * n / rows_per_bucket))]
    # The rows are shuffled once; both passes over them read that same exchange.
    grouped = rows.repartition(*tasks, "_group", "_bucket")
    if not bounds:
        return run(grouped.withColumn("_start", start), result, every_row)
    totals = run(grouped.withColumn("_start", start), f"_key {types[key]}, _bucket bigint, _total {result_type}", last_rows)
    # One row for each range: fold the totals themselves, in the order of the ranges.
    chain = totals.select(
        F.col("_bucket").alias("_order"), "_key", F.col("_total").alias("_value"), F.lit(0).cast("bigint").alias("_bucket"),
        F.struct("_key").alias("_group"), start,
    )
    starts = run(chain.repartition(*tasks, "_group"), f"_key {types[key]}, _bucket bigint, _start {result_type}", before_row)
    starts = starts.select(F.struct(F.col("_key").alias(key)).alias("_group"), "_bucket", "_start")
    # The join keeps the rows' partitioning: only the starts are shuffled or broadcast.
    return run(grouped.join(starts, ["_group", "_bucket"], "left"), result, every_row)
