"""Every job against its DuckDB statement, on the smallest tables and on the odd ones."""

import collections
import datetime
import os

import duckdb
import pytest

from ridestack.plans import equivalent_sql as sql
from ridestack.plans import jobs

CASES = {
    "row_count": (jobs.row_count, sql.ROW_COUNT_SQL),
    "ingest_audit": (jobs.ingest_audit, sql.INGEST_AUDIT_SQL),
    "null_audit": (jobs.null_audit, sql.NULL_AUDIT_SQL),
    "silver_profile": (jobs.silver_profile, sql.SILVER_PROFILE_SQL),
    "column_profile": (jobs.column_profile, sql.COLUMN_PROFILE_SQL),
    "gate_rejects": (jobs.gate_rejects, sql.GATE_REJECTS_SQL),
    "duplicate_ride_audit": (jobs.duplicate_ride_audit, sql.DUPLICATE_RIDE_AUDIT_SQL),
    "weekday_label_mismatch": (jobs.weekday_label_mismatch, sql.WEEKDAY_LABEL_MISMATCH_SQL),
    "gold_freshness": (jobs.gold_freshness, sql.GOLD_FRESHNESS_SQL),
    "full_refresh": (jobs.full_refresh, sql.FULL_REFRESH_SQL),
    "bronze_ingest": (jobs.bronze_ingest, sql.BRONZE_SQL),
    "silver_build": (jobs.silver_build, sql.SILVER_SQL),
    "gold_daily_summary": (jobs.gold_daily_summary, sql.DAILY_SUMMARY_SQL),
    "gold_hourly_pattern": (jobs.gold_hourly_pattern, sql.HOURLY_PATTERN_SQL),
    "gold_weekend_vs_weekday": (jobs.gold_weekend_vs_weekday, sql.WEEKEND_VS_WEEKDAY_SQL),
    "weekday_ranking": (jobs.weekday_ranking, sql.WEEKDAY_RANKING_SQL),
    "range_weekday_counts": (jobs.range_weekday_counts, sql.RANGE_WEEKDAY_COUNTS_SQL),
    "gold_row_counts": (jobs.gold_row_counts, sql.GOLD_ROW_COUNTS_SQL),
    "bronze_append": (jobs.bronze_append, sql.BRONZE_WITH_APPENDS_SQL),
    "append_schema_check": (jobs.append_schema_check, sql.APPEND_SCHEMA_CHECK_SQL),
    "bronze_change_feed": (jobs.bronze_change_feed, sql.BRONZE_CHANGE_FEED_SQL),
    "incremental_silver": (jobs.incremental_silver, sql.INCREMENTAL_SILVER_SQL),
    "incremental_silver_gated": (jobs.incremental_silver_gated, sql.INCREMENTAL_SILVER_GATED_SQL),
    "incremental_refresh": (jobs.incremental_refresh, sql.INCREMENTAL_REFRESH_SQL),
    "incremental_refresh_all_gold": (jobs.incremental_refresh_all_gold, sql.INCREMENTAL_REFRESH_ALL_GOLD_SQL),
    "daily_summary_upsert": (jobs.daily_summary_upsert, sql.DAILY_SUMMARY_UPSERT_SQL),
    "silver_reconciliation": (jobs.silver_reconciliation, sql.SILVER_RECONCILIATION_SQL),
    "load_history": (jobs.load_history, sql.LOAD_HISTORY_SQL),
    "cluster_silver": (jobs.cluster_silver, sql.SILVER_SQL),
    "clustering_report": (jobs.clustering_report, sql.CLUSTERING_REPORT_SQL),
    "overlap_depth_histogram": (jobs.overlap_depth_histogram, sql.OVERLAP_DEPTH_HISTOGRAM_SQL),
    "range_scan_files": (jobs.range_scan_files, sql.RANGE_SCAN_FILES_SQL),
    "table_file_summary": (jobs.table_file_summary, sql.TABLE_FILE_SUMMARY_SQL),
    "date_range_filter": (jobs.date_range_filter, sql.DATE_RANGE_FILTER_SQL),
    "silver_rebuild": (jobs.silver_rebuild, sql.SILVER_REBUILD_SQL),
    "layer_row_counts": (jobs.layer_row_counts, sql.LAYER_ROW_COUNTS_SQL),
    "key_insights": (jobs.key_insights, sql.KEY_INSIGHTS_SQL),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "unknown_label_audit": (jobs.unknown_label_audit, sql.UNKNOWN_LABEL_AUDIT_SQL),
    "geometry_audit": (jobs.geometry_audit, sql.GEOMETRY_AUDIT_SQL),
    "cluster_silver_after_hourly": (jobs.cluster_silver_after_hourly, sql.INCREMENTAL_SILVER_SQL),
    "trip_day_mismatch": (jobs.trip_day_mismatch, sql.TRIP_DAY_MISMATCH_SQL),
    "remove_redeliveries": (jobs.remove_redeliveries, sql.REMOVE_REDELIVERIES_SQL),
    "repair_calendar_labels": (jobs.repair_calendar_labels, sql.REPAIR_CALENDAR_LABELS_SQL),
    "withdraw_feed": (jobs.withdraw_feed, sql.WITHDRAW_FEED_SQL),
    "trip_flows": (jobs.trip_flows, sql.TRIP_FLOWS_SQL),
    "trip_distances": (jobs.trip_distances, sql.TRIP_DISTANCES_SQL),
    "daily_trips_trend": (jobs.daily_trips_trend, sql.DAILY_TRIPS_TREND_SQL),
    "gold_weekend_share": (jobs.gold_weekend_share, sql.GOLD_WEEKEND_SHARE_SQL),
}

TABLE_SETS = ["sf0.001", "odd"]


def _normal(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("taxi_rides", "ride_appends", "storage_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, table_set, name):
    folder = os.path.join(data_root, table_set)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {table_set} tables")
    job, statement = CASES[name]
    df = job(spark, folder)
    got = collections.Counter(tuple(_normal(v) for v in row) for row in df.collect())
    result = _duckdb(folder).execute(statement)
    want = collections.Counter(tuple(_normal(v) for v in row) for row in result.fetchall())
    assert df.columns == [d[0] for d in result.description]
    assert got == want


def test_previews_are_sub_multisets(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    source = collections.Counter(map(tuple, jobs.read_rides(spark, folder).collect()))
    preview = collections.Counter(map(tuple, jobs.source_preview(spark, folder).collect()))
    assert sum(preview.values()) == 10 and not preview - source
    bronze = jobs.bronze_preview(spark, folder).collect()
    assert len(bronze) == 5
    assert {(r._ingested_at, r._source) for r in bronze} == {(jobs.LOAD_TIME.replace(tzinfo=None), jobs.SOURCE_LABEL)}


def test_approximate_distinct_trips_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.trip_date: (r.rows, r.approx_distinct_trips) for r in jobs.approx_distinct_trips_per_day(spark, folder).collect()}
    con = _duckdb(folder)
    exact = con.execute(
        f"SELECT trip_date, count(*), count(DISTINCT trip_id) FROM ({sql.INCREMENTAL_SILVER_SQL}) s "
        "WHERE trip_date IS NOT NULL GROUP BY trip_date"
    ).fetchall()
    assert len(got) == len(exact)
    for trip_date, rows, distinct in exact:
        assert got[trip_date][0] == rows
        assert abs(got[trip_date][1] - distinct) <= 0.05 * distinct
