"""Jobs that follow travellers through their temperature readings: contacts with others who had an
abnormal temperature, and each traveller's own episodes of it.

Readings are ordered by ``ts_raw``, the time of measurement, whenever their lines arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.operators import rolling as R
from rillflow.plans.temperature import ABNORMAL, READINGS, screen, typed_readings
from rillflow.sources.tables import read_table


def exposures(readings: DataFrame, within_ms: int = 600_000) -> DataFrame:
    """The readings taken where another traveller had an abnormal one at most ``within_ms`` earlier,
    with the latest such reading (on a tie the one with the smallest ``seq``).

    ``readings`` carry a ``route``. Places are cut into slots of ``within_ms``, so a busy place is
    dealt over many tasks; an abnormal reading also counts in the slot after its own. No pairs are
    formed: as time goes on, each slot keeps its latest abnormal reading and the latest one of any
    other traveller than that.
    """
    slot = F.expr(f"ts_raw div {within_ms} - IF(ts_raw % {within_ms} < 0, 1, 0)")
    here = F.struct(slot.alias("slot"), F.lit(True).alias("asks"))
    after = F.struct((slot + 1).alias("slot"), F.lit(False).alias("asks"))
    abnormal = F.col("route") == ABNORMAL
    slots = F.when(abnormal, F.array(here, after)).otherwise(F.array(here))
    rows = readings.select("seq", "uid", "location", "ts_raw", abnormal.alias("abnormal"), F.inline(slots))

    source = [F.col("ts_raw").alias("ts"), (-F.col("seq")).alias("back"), F.col("uid").alias("uid")]
    place = Window.partitionBy("location", "slot")
    in_order = place.orderBy("ts_raw", F.desc("seq"))
    last = F.last(F.when(F.col("abnormal"), F.struct(*source)), ignorenulls=True)
    rows = rows.withColumn("before", last.over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    change = F.when(F.col("abnormal") & (F.col("before.uid") != F.col("uid")), F.col("before"))
    rows = rows.withColumn("other", F.last(change, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    latest = F.max(F.when(F.col("abnormal"), F.struct(*source, "other")))
    up_to_now = place.orderBy("ts_raw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("latest", latest.over(up_to_now))
    someone = F.when(F.col("latest.uid") != F.col("uid"), F.struct("latest.ts", "latest.back", "latest.uid"))
    rows = rows.where("asks").withColumn("source", F.coalesce(someone, F.col("latest.other")))
    return rows.where(F.col("ts_raw") - F.col("source.ts") <= within_ms).select(
        "seq", "uid", "location", "ts_raw",
        (-F.col("source.back")).alias("source_seq"),
        F.col("source.uid").alias("source_uid"),
        F.col("source.ts").alias("source_ts"),
    )


def traveller_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = typed_readings(read_table(spark, tables_dir, READINGS), on_error="reject")
    return exposures(screen(good))


def episodes(readings: DataFrame, **kw) -> DataFrame:
    """One row per longest run of a traveller's abnormal readings without a normal one between them.

    Readings with the same number of normal ones before them belong together; the normal reading
    that ends an episode closes its group. That number is a running count, which ``rolling`` splits
    over tasks if a traveller has very many readings.
    """
    normal = F.col("route") != ABNORMAL
    rows = readings.withColumn("normal", F.when(normal, F.lit(1)))
    rows = R.rolling(rows, ["uid"], ["ts_raw", "seq"], [R.count("normal", "normals")], **kw)
    before = F.col("normals") - F.coalesce("normal", F.lit(0))
    abnormal = F.col("normal").isNull()
    temp = F.when(abnormal & ~F.isnan("temp"), F.col("temp"))
    groups = rows.groupBy("uid", before.alias("before")).agg(
        F.min(F.when(abnormal, F.struct("ts_raw", "seq"))).alias("start"),
        F.max(F.when(abnormal, F.col("ts_raw"))).alias("end_ts"),
        F.count(F.when(abnormal, 1)).alias("readings"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
        F.max(F.when(~abnormal, F.col("ts_raw"))).alias("recovered_ts"),
    )
    return groups.where("readings > 0").select(
        "uid", F.col("start.seq").alias("start_seq"), F.col("start.ts_raw").alias("start_ts"),
        "end_ts", "readings", "min_temp", "max_temp", "recovered_ts",
    )


def abnormal_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = typed_readings(read_table(spark, tables_dir, READINGS), on_error="reject")
    return episodes(screen(good))
