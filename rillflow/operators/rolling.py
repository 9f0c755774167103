"""Rolling (running) aggregates per key: one output row per input row.

For each row, every aggregate covers the rows of the same key whose order is at or before
the row's own. On a table this is a window frame ``UNBOUNDED PRECEDING .. CURRENT ROW``.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a key holding a
third of the data would become one task holding a third of the data. ``rolling`` therefore
splits each key into ranges of the leading order column ("buckets", placed at approximate
quantiles so they hold similar numbers of rows however the order values are spread):

1. the running aggregate inside each ``(key, bucket)`` (window partitioned by both, so a hot
   key spreads over many tasks);
2. one summary row per ``(key, bucket)`` (a partial/final hash aggregate, so only one row per
   bucket is shuffled);
3. for each bucket, the combined summary of all earlier buckets of its key (a small window
   over the summaries);
4. a join on ``(key, bucket)`` that adds the earlier buckets' summary to each row's local
   result. The big side is already hash-partitioned on ``(key, bucket)`` by step 1, so only
   the summaries are shuffled for the join.

Every aggregate here is a monoid (sum, count, least, greatest, first), which is what makes
the split exact. When the whole table fits in one bucket the split is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Target rows per (key, bucket) task slice when the table is large enough to split.
DEFAULT_ROWS_PER_BUCKET = 4_000_000

_BUCKET = "_bucket"
_GROUP = "_group"


@dataclass(frozen=True)
class RollingAgg:
    """One running aggregate.

    ``kind`` is one of ``count_rows`` (rows so far, nulls included), ``count``, ``sum``
    (64-bit), ``min``, ``max``, ``min_by`` and ``max_by`` (the earliest row holding the
    extreme value, as a struct of the value, the order columns and ``payload``), ``first``
    (the key's first row, as a struct of the order columns and ``payload``), or ``previous``
    (likewise the row before the current one).
    """

    kind: str
    name: str
    column: str | None = None
    payload: tuple[str, ...] = field(default=())


def count_rows(name: str) -> RollingAgg:
    return RollingAgg("count_rows", name)


def count(column: str, name: str) -> RollingAgg:
    return RollingAgg("count", name, column)


def sum_(column: str, name: str) -> RollingAgg:
    return RollingAgg("sum", name, column)


def min_(column: str, name: str) -> RollingAgg:
    return RollingAgg("min", name, column)


def max_(column: str, name: str) -> RollingAgg:
    return RollingAgg("max", name, column)


def min_by(column: str, name: str, payload: Sequence[str] = ()) -> RollingAgg:
    return RollingAgg("min_by", name, column, tuple(payload))


def max_by(column: str, name: str, payload: Sequence[str] = ()) -> RollingAgg:
    return RollingAgg("max_by", name, column, tuple(payload))


def first(name: str, payload: Sequence[str]) -> RollingAgg:
    return RollingAgg("first", name, None, tuple(payload))


def previous(name: str, payload: Sequence[str]) -> RollingAgg:
    return RollingAgg("previous", name, None, tuple(payload))


def _input(agg: RollingAgg, order: Sequence[str]) -> Column:
    """The per-row value each aggregate folds."""
    if agg.kind == "count_rows":
        return F.lit(1).cast("bigint")
    c = F.col(agg.column) if agg.column else None
    if agg.kind == "count":
        return c.isNotNull().cast("bigint")
    if agg.kind == "sum":
        return c.cast("bigint")
    if agg.kind in ("min", "max"):
        return c
    if agg.kind == "min_by":
        fields = [c.alias("value")] + [F.col(o).alias(o) for o in order]
        return F.when(c.isNotNull(), F.struct(*fields, *[F.col(p).alias(p) for p in agg.payload]))
    if agg.kind == "max_by":
        # The earliest row wins a tie, so order columns are negated inside a max.
        fields = [c.alias("value")] + [(-F.col(o)).alias(o) for o in order]
        return F.when(c.isNotNull(), F.struct(*fields, *[F.col(p).alias(p) for p in agg.payload]))
    if agg.kind in ("first", "previous"):
        return F.struct(*[F.col(o).alias(o) for o in order], *[F.col(p).alias(p) for p in agg.payload])
    raise ValueError(f"unknown rolling aggregate {agg.kind!r}")


def _fold(agg: RollingAgg, c: Column) -> Column:
    """The aggregate function that folds inputs (or partial results) of ``agg``."""
    if agg.kind in ("count_rows", "count", "sum"):
        return F.sum(c)
    if agg.kind in ("min", "min_by", "first"):
        return F.min(c)
    return F.max(c)


def _over(agg: RollingAgg, c: Column, window: WindowSpec) -> Column:
    """``agg`` over the rows of an ordered window up to the current row."""
    if agg.kind == "previous":
        return F.lag(c).over(window)
    return _fold(agg, c).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _combine(agg: RollingAgg, earlier: Column, local: Column) -> Column:
    """Combine the summary of earlier buckets with a row's in-bucket result."""
    if agg.kind in ("count_rows", "count"):
        return F.coalesce(earlier, F.lit(0)) + local
    if agg.kind == "sum":
        return F.when(earlier.isNull(), local).when(local.isNull(), earlier).otherwise(earlier + local)
    if agg.kind in ("min", "min_by", "first"):
        return F.least(earlier, local)
    if agg.kind == "previous":
        return F.coalesce(local, earlier)
    return F.greatest(earlier, local)


def _merge(agg: RollingAgg, earlier: Column, later: Column) -> Column:
    """One summary of two, either of which may be null."""
    if agg.kind in ("count_rows", "count", "sum"):
        return F.coalesce(earlier + later, earlier, later)
    if agg.kind in ("min", "min_by", "first"):
        return F.least(earlier, later)
    return F.greatest(earlier, later)


def _finish(agg: RollingAgg, c: Column, order: Sequence[str]) -> Column:
    """Undo the order negation of ``max_by`` so callers see the real order values."""
    if agg.kind != "max_by":
        return c
    fields = [c.getField("value").alias("value")]
    fields += [(-c.getField(o)).alias(o) for o in order]
    fields += [c.getField(p).alias(p) for p in agg.payload]
    return F.when(c.isNotNull(), F.struct(*fields))


def bucket_bounds(
    df: DataFrame, order_column: str, rows_per_bucket: int, n: int | None = None
) -> list[float] | None:
    """Boundaries of order-column ranges holding about ``rows_per_bucket`` rows each, or None
    when the whole table is one range.

    A row count decides whether to split (``n``, if the caller has it). Only then, one aggregate computes one approximate
    quantile per boundary, so slices keep their size however large the table is. Quantiles,
    unlike equal-width ranges, stay even when the order values are unevenly dense (several
    id ranges far apart, bursts)."""
    n = df.count() if n is None else n
    if n <= rows_per_bucket:
        return None
    buckets = math.ceil(n / rows_per_bucket)
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = df.agg(
        F.percentile_approx(F.col(order_column).cast("double"), probs, max(10_000, 10 * buckets))
    ).first()[0]
    bounds = sorted(set(q for q in quantiles or [] if q is not None))
    return bounds or None


def with_buckets(df: DataFrame, order_column: str, bounds: list[float], name: str = _BUCKET) -> DataFrame:
    """``df`` plus ``name``, the index of the range of ``bounds`` its order value falls in
    (Spark's ``Bucketizer``: a binary search per row, in the JVM). The index is monotone in
    the order value, which is all the split needs."""
    from pyspark.ml.feature import Bucketizer

    splits = [-math.inf, *bounds, math.inf]
    src = "_order_for_bucket"
    bucketizer = Bucketizer(splits=splits, inputCol=src, outputCol=name + "_d", handleInvalid="keep")
    staged = df.withColumn(src, F.col(order_column).cast("double"))
    return bucketizer.transform(staged).withColumn(name, F.col(name + "_d").cast("bigint")).drop(src, name + "_d")


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[RollingAgg],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bounds: list[float] | None = None,
) -> DataFrame:
    """Add one column per aggregate in ``aggs`` to every row of ``df``.

    ``order`` must be unique within a key (ties would make "so far" ambiguous); its first
    column must be numeric and is the one split into buckets. ``bounds`` fixes the bucket
    boundaries; otherwise they are derived from the data so that buckets hold about
    ``rows_per_bucket`` rows.
    """
    keys, order = list(keys), list(order)
    inputs = {a.name: _input(a, order) for a in aggs}
    if bounds is None:
        bounds = bucket_bounds(df, order[0], rows_per_bucket)
    if not bounds:
        w = Window.partitionBy(*keys).orderBy(*order)
        base = df.select("*", *[v.alias("_in_" + n) for n, v in inputs.items()])
        return base.select(
            *df.columns,
            *[_finish(a, _over(a, F.col("_in_" + a.name), w), order).alias(a.name) for a in aggs],
        )
    base = _in_buckets(df, keys, order, aggs, bounds)
    return _add_earlier(base, _bucket_summaries(base, aggs), df.columns, order, aggs)


@contextmanager
def rolling_on(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[RollingAgg],
    before: DataFrame | None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``rolling`` that goes on from the summaries of earlier rows.

    ``before`` holds one row of summaries per key, as an earlier call gave them. Gives the
    rows of ``df`` with their aggregates, and the new summaries of the keys in ``df``. Both build
    on the same summaries per key and bucket, which are kept until the ``with`` block ends, so
    that using both neither summarises ``df`` nor reads ``before`` twice.
    """
    keys, order = list(keys), list(order)
    base = _in_buckets(df, keys, order, aggs, bucket_bounds(df, order[0], rows_per_bucket))
    summaries = _bucket_summaries(base, aggs, keys, before).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = summaries.where("_is_last").select(
            *[F.col(_GROUP)[k].alias(k) for k in keys],
            *[_merge(a, F.col("_prev_" + a.name), F.col("_sum_" + a.name)).alias(a.name) for a in aggs],
        )
        yield _add_earlier(base, summaries, df.columns, order, aggs), totals
    finally:
        summaries.unpersist()


def _in_buckets(
    df: DataFrame, keys: list[str], order: list[str], aggs: Sequence[RollingAgg], bounds: list[float] | None
) -> DataFrame:
    """``df`` with each row's group, bucket and inputs of the aggregates."""
    # One never-null grouping column: a struct of the keys compares null fields as equal, so
    # the join below can use plain equality on the very column the rows were shuffled by.
    group = F.struct(*[F.col(k) for k in keys]).alias(_GROUP)
    bucketed = with_buckets(df, order[0], bounds) if bounds else df.withColumn(_BUCKET, F.lit(0).cast("bigint"))
    return bucketed.select(*df.columns, group, _BUCKET, *[_input(a, order).alias("_in_" + a.name) for a in aggs])


def _bucket_summaries(
    base: DataFrame, aggs: Sequence[RollingAgg], keys: Sequence[str] = (), before: DataFrame | None = None
) -> DataFrame:
    """One row per (key, bucket): its own summary (``_sum_``), that of all earlier rows of the key
    (``_prev_``), those in ``before`` included, and whether it is the key's last bucket."""
    summaries = base.groupBy(_GROUP, _BUCKET).agg(
        *[_fold(a, F.col("_in_" + a.name)).alias("_sum_" + a.name) for a in aggs]
    )
    in_order = Window.partitionBy(_GROUP).orderBy(_BUCKET)
    w_prev = in_order.rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.select(
        "*",
        *[_fold(a, F.col("_sum_" + a.name)).over(w_prev).alias("_prev_" + a.name) for a in aggs],
        F.lead(_BUCKET).over(in_order).isNull().alias("_is_last"),
    )
    if before is None:
        return summaries
    group = F.struct(*[F.col(k) for k in keys]).alias(_GROUP)
    carried = before.select(group, *[F.col(a.name).alias("_carried_" + a.name) for a in aggs])
    merged = {"_prev_" + a.name: _merge(a, F.col("_carried_" + a.name), F.col("_prev_" + a.name)) for a in aggs}
    return summaries.join(carried, _GROUP, "left").withColumns(merged).select(*summaries.columns)


def _add_earlier(
    base: DataFrame, summaries: DataFrame, columns: Sequence[str], order: list[str], aggs: Sequence[RollingAgg]
) -> DataFrame:
    """The running result inside each (key, bucket), combined with the summary of earlier rows."""
    w_local = Window.partitionBy(_GROUP, _BUCKET).orderBy(*order)
    local = base.select(
        *columns,
        _GROUP,
        _BUCKET,
        *[_over(a, F.col("_in_" + a.name), w_local).alias("_local_" + a.name) for a in aggs],
    )
    # The rows keep the partitioning of the window, so only the summaries are shuffled for this join.
    earlier = summaries.select(_GROUP, _BUCKET, *["_prev_" + a.name for a in aggs])
    return local.join(earlier, [_GROUP, _BUCKET], "left").select(
        *columns,
        *[
            _finish(a, _combine(a, F.col("_prev_" + a.name), F.col("_local_" + a.name)), order).alias(a.name)
            for a in aggs
        ],
    )
