"""Named jobs over a folder of source tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``taxi_rides`` (the source snapshot), ``ride_appends`` (rows that later
loads append to Bronze) and ``storage_files`` (the file listing of stored
tables), and returns a DataFrame.  Jobs that store tables build their own
warehouse in a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.

The documented scenario uses fixed times so that runs are reproducible: the
full load at 2031-02-01 00:00 UTC, the hourly refresh at 2031-02-08 01:00 UTC
and a repair rebuild at 2031-02-08 02:00 UTC.  Every job accepts its own
values instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridestack.operators import audits, demand, layout, refine, summaries
from ridestack.plans import corrections, refresh
from ridestack.schemas import BRONZE_SCHEMA, FULL_BUILD_BATCH, LINEAGE_FIELDS, SOURCE_SCHEMA
from ridestack.sources.rides import read_appends, read_as_stored, read_rides, read_storage_files
from ridestack.sources.warehouse import BRONZE, DAILY, PATTERN, SILVER, WEEKEND, Warehouse
from ridestack.streaming.feed import deliver_change_feed

LOAD_TIME = datetime(2031, 2, 1, 0, 0, tzinfo=timezone.utc)
HOURLY_RUN_TIME = datetime(2031, 2, 8, 1, 0, tzinfo=timezone.utc)
REBUILD_TIME = datetime(2031, 2, 8, 2, 0, tzinfo=timezone.utc)
SOURCE_LABEL = "RIDE_SOURCE"
# How long after a load the hourly run comes, and the feed that turned out to be faulty.
HOURLY_RUN_DELAY = timedelta(minutes=30)
FAULTY_FEED = "TRIP_FEED_BACKFILL"
# The week the date layout is meant to speed up, and a range across the year end.
WEEK_START, WEEK_END = "2030-12-01", "2030-12-07"
YEAR_END_START, YEAR_END_END = "2030-12-24", "2031-01-02"
SMALL_FILE_BYTES = 1024 * 1024


# -- building blocks ---------------------------------------------------------


def _bronze(spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME, further_columns: bool = False) -> DataFrame:
    return refine.bronze_ingest(read_rides(spark, data_dir, further_columns=further_columns), at, SOURCE_LABEL)


def _silver(spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME) -> DataFrame:
    return refine.silver_build(_bronze(spark, data_dir, at), at)


def _with_bronze(spark: SparkSession, data_dir: str, appended: bool = False) -> Warehouse:
    wh = Warehouse.create(spark)
    refresh.publish_bronze(wh, _bronze(spark, data_dir, further_columns=True))
    if appended:
        refresh.append_to_bronze(wh, read_as_stored(spark, data_dir, "ride_appends"))
    return wh


def _with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = _with_bronze(spark, data_dir)
    refresh.publish_silver(wh, refine.silver_build(wh.read(BRONZE), LOAD_TIME), refresh.FULL_LOAD)
    return wh


def _after_full_refresh(spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME) -> Warehouse:
    wh = Warehouse.create(spark)
    refresh.full_refresh(wh, read_rides(spark, data_dir), at, SOURCE_LABEL)
    return wh


def _after_hourly_run(
    spark: SparkSession, data_dir: str, gate: bool = False, gold_tables: tuple[str, ...] | None = None
) -> Warehouse:
    """Full refresh, the appended loads in Bronze, then one hourly run.

    With ``gold_tables`` None the run only drains the feed into Silver.
    """
    wh = _after_full_refresh(spark, data_dir)
    refresh.append_to_bronze(wh, read_as_stored(spark, data_dir, "ride_appends"))
    if gold_tables is None:
        refresh.incremental_silver(wh, gate, HOURLY_RUN_TIME)
    else:
        refresh.incremental_refresh(wh, gate, gold_tables, HOURLY_RUN_TIME)
    return wh


# -- exploring the source ----------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the source snapshot before loading it."""
    return audits.row_count(read_rides(spark, data_dir, further_columns=False))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source column's position, name, type, rows and nulls."""
    return audits.column_profile(read_as_stored(spark, data_dir, "taxi_rides"))


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten raw source rows."""
    return audits.preview(read_rides(spark, data_dir, further_columns=False).select(*SOURCE_SCHEMA.names), 10)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appended load: rows, undated rows and the span of trip dates, exposing late rows."""
    return audits.load_history(read_appends(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appended load: rides whose trip date is more than a day before the load, and the worst delay."""
    return audits.late_arrivals(read_appends(spark, data_dir))


# -- Bronze ------------------------------------------------------------------


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace Bronze with the stamped source rows and return the stored table."""
    return _with_bronze(spark, data_dir).read(BRONZE).select(*BRONZE_SCHEMA.names)


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five Bronze rows with their lineage columns."""
    return audits.preview(_bronze(spark, data_dir).select(*BRONZE_SCHEMA.names), 5)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per key column of Bronze, before cleaning."""
    return audits.null_audit(_bronze(spark, data_dir))


def gate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows the Silver quality gate drops."""
    return refine.gate_rejects(_bronze(spark, data_dir))


def geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of pickup and drop-off geometry text in Bronze, before the gate."""
    return audits.geometry_audit(_bronze(spark, data_dir))


def append_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appended batch's columns against Bronze's, position by position."""
    incoming = read_as_stored(spark, data_dir, "ride_appends").schema
    target = read_as_stored(spark, data_dir, "taxi_rides").schema
    target_bronze = StructType(list(target.fields) + LINEAGE_FIELDS)
    return refresh.append_schema_check(spark, target_bronze, incoming)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after the full load and one appended load of ``ride_appends``."""
    return _with_bronze(spark, data_dir, appended=True).read(BRONZE).select(*BRONZE_SCHEMA.names)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and first and last ingestion stamps of Bronze with its appended load."""
    return audits.ingest_audit(_with_bronze(spark, data_dir, appended=True).read(BRONZE))


def bronze_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the change feed delivers after the full load, while loads arrive and after a restart.

    The feed starts right after the full load and keeps running while the
    appended rows land in Bronze, one load per distinct ingestion stamp and in
    that order.  It is stopped half-way; the loads that arrive meanwhile wait
    until it resumes from its checkpoint.
    """
    wh = _with_bronze(spark, data_dir)
    output = wh.scratch_path("change-feed")
    checkpoint = wh.scratch_path("change-feed-checkpoint")
    bronze_path = wh.require(BRONZE).path
    running = deliver_change_feed(spark, bronze_path, refresh.FULL_LOAD, output, checkpoint, every="1 second")
    batch = read_as_stored(spark, data_dir, "ride_appends")
    half = batch.select("_ingested_at").distinct().count() // 2
    try:
        for load in refresh.append_one_by_one(wh, batch, "_ingested_at"):
            if load == half:
                running.stop()
    finally:
        running.stop()
    deliver_change_feed(spark, bronze_path, refresh.FULL_LOAD, output, checkpoint)
    return spark.read.schema(BRONZE_SCHEMA).parquet(output)


# -- Silver ------------------------------------------------------------------


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace Silver with the gated, conformed Bronze rows and return it."""
    return _with_silver(spark, data_dir).read(SILVER)


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, years, date range and distinct labels of Silver."""
    return audits.silver_profile(_silver(spark, data_dir))


def weekday_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose weekday label disagrees with their date's calendar weekday."""
    return audits.weekday_label_mismatch(_silver(spark, data_dir))


def trip_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip date, Silver rows whose day of month is missing or not the date's day."""
    return audits.trip_day_mismatch(_silver(spark, data_dir))


def unknown_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's weekday and part-of-day labels that match no known name, with row counts."""
    return audits.unknown_label_audit(_silver(spark, data_dir))


def date_range_filter(spark: SparkSession, data_dir: str, start: str = YEAR_END_START, end: str = YEAR_END_END) -> DataFrame:
    """Stored Silver rows with a trip date in [start, end]; a partition-pruned scan."""
    return refine.date_range_filter(_with_silver(spark, data_dir).read(SILVER), start, end)


def range_weekday_counts(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Stored Silver rows per weekday label within [start, end], busiest first."""
    return summaries.range_weekday_counts(_with_silver(spark, data_dir).read(SILVER), start, end)


def cluster_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rewritten clustered on (trip_date, day_of_week); returns the clustered copy."""
    wh = _with_silver(spark, data_dir)
    refresh.cluster_silver(wh)
    return wh.read(SILVER)


def cluster_silver_after_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the hourly refresh and a clustered rewrite that folds the absorbed feed batches."""
    wh = _after_hourly_run(spark, data_dir, gold_tables=(DAILY,))
    refresh.cluster_silver(wh)
    return wh.read(SILVER)


def clustering_report_after_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering metrics of Silver's files before and after the clustered rewrite."""
    wh = _with_silver(spark, data_dir)
    before = layout.clustering_report(layout.stored_file_ranges(wh.read_stored(SILVER), "silver.clean_taxi_rides"))
    refresh.cluster_silver(wh)
    after = layout.clustering_report(layout.stored_file_ranges(wh.read_stored(SILVER), "silver.clean_taxi_rides"))
    return before.select(F.lit("before").alias("layout"), "*").unionByName(
        after.select(F.lit("after").alias("layout"), "*")
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt with the gate from all of Bronze, repairing what the ungated hourly load let in."""
    wh = _after_hourly_run(spark, data_dir)
    refresh.silver_rebuild(wh, REBUILD_TIME)
    return wh.read(SILVER)


def hourly_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after a week of hourly operation: each load reaches Bronze alone and a feed run follows it."""
    wh = _after_full_refresh(spark, data_dir)
    for _ in refresh.replay_loads(wh, read_as_stored(spark, data_dir, "ride_appends"), "_ingested_at", HOURLY_RUN_DELAY):
        pass
    return wh.read(SILVER)


def remove_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with one row per ride after the hourly load; the Gold tables follow."""
    wh = _after_hourly_run(spark, data_dir)
    corrections.remove_redeliveries(wh, REBUILD_TIME)
    return wh.read(SILVER)


def repair_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with day and weekday columns that follow the trip date; the Gold tables follow."""
    wh = _after_hourly_run(spark, data_dir)
    corrections.repair_calendar_labels(wh, REBUILD_TIME)
    return wh.read(SILVER)


def withdraw_feed(spark: SparkSession, data_dir: str, source: str = FAULTY_FEED) -> DataFrame:
    """Silver without the rows of a faulty feed, which every other layer loses too."""
    wh = _after_hourly_run(spark, data_dir, gold_tables=(DAILY, PATTERN, WEEKEND))
    corrections.withdraw_feed(wh, source, REBUILD_TIME)
    return wh.read(SILVER)


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between pickup and drop-off areas of a hundredth of a degree."""
    return demand.trip_flows(_silver(spark, data_dir))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far rides go, as the crow flies, per weekday and part of day."""
    return demand.trip_distances(_silver(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring busy pickup areas of a thousandth of a degree, joined into hotspots."""
    return demand.pickup_hotspots(_silver(spark, data_dir))


# -- Gold --------------------------------------------------------------------


def _gold(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = _with_silver(spark, data_dir)
    refresh.rebuild_gold(wh, LOAD_TIME, (table,), absorbed_batch=FULL_BUILD_BATCH)
    return wh.read(table)


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the daily Gold table: trips per day and part of day."""
    return _gold(spark, data_dir, DAILY)


def gold_hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the pattern Gold table: trips per weekday and part of day, with shares."""
    return _gold(spark, data_dir, PATTERN)


def gold_weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the weekend Gold table: dates, trips and average per date, weekend against weekday."""
    return _gold(spark, data_dir, WEEKEND)


def weekday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays ranked by total trips, read from the stored daily Gold table."""
    return summaries.weekday_ranking(_gold(spark, data_dir, DAILY))


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline findings from the stored daily Gold table: totals, busiest, quietest, top average."""
    return summaries.key_insights(_gold(spark, data_dir, DAILY))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the source; row count of each stored table."""
    wh = Warehouse.create(spark)
    return refresh.full_refresh(wh, read_rides(spark, data_dir), LOAD_TIME, SOURCE_LABEL)


def gold_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each Gold table after a full refresh."""
    return refresh.gold_row_counts(_after_full_refresh(spark, data_dir))


def daily_trips_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date of the stored daily Gold table: trips, the last seven days, and the change on a week earlier."""
    return summaries.daily_trips_trend(_after_hourly_run(spark, data_dir, gold_tables=(DAILY,)).read(DAILY))


def gold_weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and weekday shares of all trips, and whether the stored Gold tables agree on them."""
    wh = _after_hourly_run(spark, data_dir, gold_tables=(DAILY,))
    return summaries.weekend_share(wh.read(WEEKEND), wh.read(DAILY), wh.read(PATTERN))


# -- the hourly refresh ------------------------------------------------------


def incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the appended load streamed in without the gate."""
    return _after_hourly_run(spark, data_dir).read(SILVER)


def incremental_silver_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the appended load streamed in through the quality gate."""
    return _after_hourly_run(spark, data_dir, gate=True).read(SILVER)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily Gold table after the hourly refresh, rebuilt from all of Silver."""
    return _after_hourly_run(spark, data_dir, gold_tables=(DAILY,)).read(DAILY)


def incremental_refresh_all_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pattern Gold table after an hourly refresh that rebuilds every Gold table."""
    return _after_hourly_run(spark, data_dir, gold_tables=(DAILY, PATTERN, WEEKEND)).read(PATTERN)


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily Gold table after merging in recomputed rows for the dates new rows touched."""
    wh = _after_hourly_run(spark, data_dir)
    refresh.daily_summary_upsert(wh, HOURLY_RUN_TIME)
    return wh.read(DAILY)


def gold_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which Gold tables are older than Silver after the hourly refresh."""
    return refresh.gold_freshness(_after_hourly_run(spark, data_dir, gold_tables=(DAILY,)))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table after the hourly refresh."""
    return refresh.layer_row_counts(_after_hourly_run(spark, data_dir, gold_tables=(DAILY,)))


def duplicate_ride_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids held by several Silver rows after the hourly load."""
    return audits.duplicate_ride_audit(_after_hourly_run(spark, data_dir).read(SILVER))


def approx_distinct_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trip ids per date of Silver after the hourly load."""
    return audits.approx_distinct_trips_per_day(_after_hourly_run(spark, data_dir).read(SILVER))


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, ungated incremental Silver against a gated rebuild of the same Bronze."""
    wh = _after_hourly_run(spark, data_dir)
    return audits.silver_reconciliation(wh.read(SILVER), wh.read(BRONZE))


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replaced copies of tables left on disk after a rebuild of Silver and Gold."""
    wh = _after_full_refresh(spark, data_dir)
    refresh.append_to_bronze(wh, read_as_stored(spark, data_dir, "ride_appends"))
    refresh.silver_rebuild(wh, REBUILD_TIME)
    refresh.rebuild_gold(wh, REBUILD_TIME)
    return refresh.superseded_versions(wh)


# -- file layout -------------------------------------------------------------


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each rides table's stored files separate ranges of (trip_date, day_of_week)."""
    return layout.clustering_report(read_storage_files(spark, data_dir))


def overlap_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per clustering depth, per rides table."""
    return layout.overlap_depth_histogram(read_storage_files(spark, data_dir))


def range_scan_files(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Files, rows and bytes a scan of [start, end] reads after skipping by date bounds."""
    return layout.range_scan_files(read_storage_files(spark, data_dir), start, end)


def table_file_summary(spark: SparkSession, data_dir: str, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Files, empty and small files, rows and bytes per rides table."""
    return layout.table_file_summary(read_storage_files(spark, data_dir), small_bytes)
