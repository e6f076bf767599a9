"""Repairs of the stored rides: redelivered rides, calendar labels, a faulty feed, a source's new rides.

Each repair writes complete new table versions before it switches to them, rebuilds the
Gold tables from the result, and leaves Silver's feed so that later runs neither lose nor
repeat a load.  Running a repair again changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestack.functions import timestamp_value, weekend_flag
from ridestack.functions.labels import calendar_day_name
from ridestack.operators import refine
from ridestack.plans import refresh
from ridestack.schemas import FEED_BATCH, LOAD_ID, SILVER_SCHEMA, SOURCE_SCHEMA
from ridestack.sources.warehouse import BRONZE, SILVER, Warehouse

STAMPS = ("bronze_ingested_at", "silver_transformed_at")
# What makes two Silver rows the same ride.
RIDE_COLUMNS = tuple(name for name in SILVER_SCHEMA.names if name not in STAMPS)
# About how many rows of one date a task gathers and writes into one file.
ROWS_PER_FILE = 500_000
# About how many rows a task compares with each other.
ROWS_COMPARED = 250_000


def first_deliveries(stored_silver: DataFrame) -> DataFrame:
    """One row of each ride: the one ingested, then transformed, first.

    Rides are the same when all columns but the stamps are equal, nulls included.  Rows
    without a trip id all stay.  One grouped minimum does it.  Rows are shuffled once, by
    date and, for dates with many rows, by ride; so the result can be written by date as it is.
    """
    known = stored_silver.where("trip_id IS NOT NULL")
    # One row per date.
    dates = known.groupBy(F.col("trip_date").alias("_date")).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_parts"))
    part = F.pmod(F.xxhash64("trip_id", "pickup_geom"), F.col("_parts")).alias("_part")
    placed = known.join(F.broadcast(dates), F.col("trip_date").eqNullSafe(F.col("_date"))).select(*known.columns, part).repartition("trip_date", "_part")
    first = placed.groupBy(*RIDE_COLUMNS, "_part").agg(F.min(F.struct(*STAMPS, FEED_BATCH)).alias("first")).select(*RIDE_COLUMNS, "first.*")
    return first.unionByName(stored_silver.where("trip_id IS NULL"))


def remove_redeliveries(wh: Warehouse, at: datetime | None = None) -> None:
    """Keep one Silver row per ride and bring the Gold tables in line."""
    refresh.rewrite_silver(wh, first_deliveries)
    refresh.rebuild_gold(wh, at)


def with_calendar_labels(silver: DataFrame, at: datetime | None) -> DataFrame:
    """Day, weekday and weekend flag as the trip date has them; changed rows get a new transformation time.

    Rows without a date stay as they are.
    """
    name = calendar_day_name("trip_date")
    right = {"trip_day": F.dayofmonth("trip_date"), "day_of_week": name, "is_weekend": weekend_flag(name)}
    changed = F.col("trip_date").isNotNull() & ~F.forall(F.array(*[F.col(c).eqNullSafe(v) for c, v in right.items()]), lambda same: same)
    columns = right | {"silver_transformed_at": timestamp_value(at)}
    return silver.withColumns({c: F.when(changed, v).otherwise(F.col(c)) for c, v in columns.items()})


def repair_calendar_labels(wh: Warehouse, at: datetime | None = None) -> None:
    """Make Silver's day and weekday columns follow the trip date, so each date has one daily Gold row."""
    refresh.rewrite_silver(wh, lambda rows: with_calendar_labels(rows, at).hint("rebalance", "trip_date"))
    refresh.rebuild_gold(wh, at)


def without_delivered(silver: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Silver less one row for every row of ``withdrawn`` that is equal but for its transformation time.

    Of equal rows, those transformed first go first.  Equal rows are counted, never
    gathered, and only rows with the ingestion time of a withdrawn row are compared.
    The others aren't shuffled: they stay in the order in which Silver is stored.
    """
    keys = [name for name in SILVER_SCHEMA.names if name != "silver_transformed_at"]
    # One row per load of the feed.
    loads = F.broadcast(withdrawn.select("bronze_ingested_at").distinct().withColumnRenamed("bronze_ingested_at", "load"))
    touched = F.col("bronze_ingested_at").eqNullSafe(F.col("load"))
    present = silver.join(loads, touched, "left_semi").groupBy(*SILVER_SCHEMA.names).agg(F.count("*").alias("copies"), F.lit(0).cast("bigint").alias("gone"))
    gone = withdrawn.groupBy(*keys).agg(F.count("*").alias("gone")).withColumns(
        {"copies": F.lit(0).cast("bigint"), "silver_transformed_at": F.lit(None).cast("timestamp")}
    )
    same = Window.partitionBy(*keys)
    upto = same.orderBy(F.col("silver_transformed_at").asc_nulls_first(), "copies").rowsBetween(Window.unboundedPreceding, 0)
    left = F.least(F.col("copies"), F.sum("copies").over(upto) - F.sum("gone").over(same))
    kept = present.unionByName(gone).withColumn("left", left).where("left > 0")
    copies = kept.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "left"))).select(*SILVER_SCHEMA.names)
    return copies.hint("rebalance", "trip_date").unionByName(silver.join(loads, touched, "left_anti"))


def withdraw_feed(wh: Warehouse, source: str, at: datetime | None = None) -> int:
    """Take all rows that the feed ``source`` delivered out of every layer; returns how many Bronze rows went.

    Loads that still wait are first drained into Silver.  Bronze then has new files, so Silver
    gets a feed of its own that starts after the last load.
    """
    refresh.incremental_silver(wh.refreshed(), at=at)
    stored = wh.read_stored(BRONZE)
    withdrawn = stored.where(F.col("_source") == source)
    rows = withdrawn.count()
    if not rows:
        return 0
    remaining = without_delivered(wh.read(SILVER), refine.silver_conform(withdrawn, at))
    last = wh.last_load()
    kept = stored.where(~F.col("_source").eqNullSafe(F.lit(source)))
    bronze = wh.write_version(BRONZE, kept, (LOAD_ID,), last_load=last)
    silver = refresh.write_silver(wh, remaining, last, by_date=True)
    wh.record(bronze, silver)
    refresh.rebuild_gold(wh, at)
    return rows


def append_new_rides(wh: Warehouse, source: DataFrame, at: datetime | None, source_label: str) -> int:
    """Append the rides that the source has and Bronze lacks as a new load; returns its number.

    Neither has a key, so whole rows are compared, nulls as equal: of each distinct row as
    many copies are added as the source holds more than Bronze.  Rides that the source no
    longer holds stay in Bronze.
    """
    columns = SOURCE_SCHEMA.names
    new = surplus_rows(source.select(*columns), wh.refreshed().read(BRONZE).select(*columns))
    return refresh.append_to_bronze(wh, refine.bronze_ingest(new, at, source_label))


def surplus_rows(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Of each distinct row as many copies as ``rows`` holds more than ``others``, as ``exceptAll`` gives them.

    The number of tasks follows the number of rows, so what a task holds in memory doesn't grow.
    """
    columns = rows.columns
    both = rows.withColumn("_n", F.lit(1)).union(others.withColumn("_n", F.lit(-1)))
    tasks = both.count() // ROWS_COMPARED + 1
    surplus = both.repartition(tasks, *columns).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return surplus.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")).alias("_copy")).drop("_copy")
