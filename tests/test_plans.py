"""Physical plans: pruning reaches the scan and no Python runs per row."""

import contextlib
import io

from ridestack.operators import summaries
from ridestack.plans import refresh
from ridestack.sources.rides import read_rides
from ridestack.sources.warehouse import SILVER, Warehouse
from tests.conftest import AT


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _warehouse(spark, data_root):
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, read_rides(spark, f"{data_root}/sf0.001"), AT, "EVENTS")
    return wh


def test_date_range_query_prunes_partitions_and_columns(spark, data_root):
    wh = _warehouse(spark, data_root)
    plan = _plan(summaries.range_weekday_counts(wh.read(SILVER), "2030-12-01", "2030-12-07"))
    assert "PartitionFilters: [isnotnull(trip_date" in plan
    assert "pickup_geom" not in plan and "dropoff_geom" not in plan


def test_gold_summaries_never_read_geometry(spark, data_root):
    wh = _warehouse(spark, data_root)
    silver = wh.read(SILVER)
    for build in (summaries.daily_summary, summaries.hourly_pattern, summaries.weekend_vs_weekday):
        plan = _plan(build(silver, AT))
        assert "pickup_geom" not in plan and "dropoff_geom" not in plan


def test_no_python_in_any_plan(spark, data_root):
    wh = _warehouse(spark, data_root)
    silver = wh.read(SILVER)
    for df in (
        summaries.daily_summary(silver, AT),
        summaries.hourly_pattern(silver, AT),
        summaries.weekend_vs_weekday(silver, AT),
        refresh.layer_row_counts(wh),
        refresh.gold_freshness(wh),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_upsert_reads_only_touched_dates(spark, edge_source):
    from tests.conftest import INCREMENT_RIDES, LATER, as_load

    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    refresh.incremental_silver(wh, gate=False, at=LATER)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Silver above this size must be pruned as well.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = _plan(refresh.daily_upsert_rows(wh, LATER)[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "PartitionFilters: [(trip_date" in plan
