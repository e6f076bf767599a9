"""The pipeline on hand-built rides: full refresh, summaries and the hourly refresh."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ridestack.operators import audits, refine, summaries
from ridestack.plans import jobs, refresh
from ridestack.schemas import BRONZE_SCHEMA
from ridestack.sources.rides import read_rides
from ridestack.sources.warehouse import BRONZE, DAILY, PATTERN, SILVER, WEEKEND, Warehouse
from tests.conftest import AT, INCREMENT_RIDES, LATER, as_load


def _full(spark, edge_source):
    wh = Warehouse.create(spark, "test")
    counts = refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    return wh, {(r.layer, r.table_name): r.nb_rows for r in counts.collect()}


def test_full_refresh_counts_and_audits(spark, edge_source):
    wh, counts = _full(spark, edge_source)
    assert counts == {
        ("BRONZE", "RAW_TAXI_RIDES"): 14,
        ("SILVER", "CLEAN_TAXI_RIDES"): 11,
        ("GOLD", "DAILY_TRIP_SUMMARY"): 5,
        ("GOLD", "HOURLY_PATTERN"): 8,
        ("GOLD", "WEEKEND_VS_WEEKDAY"): 2,
    }
    nulls = audits.null_audit(wh.read(BRONZE)).first()
    assert tuple(nulls) == (14, 1, 1, 1, 1, 1, 1)
    assert wh.read(SILVER).where(F.col("trip_date").between(date(2015, 12, 1), date(2015, 12, 7))).count() == 10
    assert refine.gate_rejects(wh.read(BRONZE)).count() + wh.read(SILVER).count() == 14


def test_bronze_keeps_columns_that_the_source_gained(spark, edge_source, tmp_path):
    edge_source.write.parquet(f"{tmp_path}/taxi_rides.parquet")
    wider = edge_source.withColumn("surcharge", F.col("day") / 4).withColumn("raw.label", F.col("part_of_day"))
    wider.write.mode("append").parquet(f"{tmp_path}/taxi_rides.parquet")
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, read_rides(spark, str(tmp_path)), AT, "EVENTS")
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    bronze = wh.read(BRONZE)
    assert bronze.columns == [*edge_source.columns, "surcharge", "raw.label", "_ingested_at", "_source"]
    assert bronze.count() == 2 * 14 + len(INCREMENT_RIDES) and bronze.where("surcharge = day / 4").count() == 14
    assert jobs.bronze_ingest(spark, str(tmp_path)).columns == BRONZE_SCHEMA.names
    edge_source.drop("day").write.parquet(f"{tmp_path}/short.parquet")
    with pytest.raises(ValueError, match="day"):
        read_rides(spark, str(tmp_path), "short")


def test_daily_summary_rows(spark, edge_source):
    wh, _ = _full(spark, edge_source)
    got = {
        (r.trip_date.isoformat(), r.day_of_week): (r.total_trips, r.trips_morning, r.trips_afternoon, r.trips_evening, r.trips_night)
        for r in wh.read(DAILY).collect()
    }
    assert got == {
        ("2015-12-01", "TUESDAY"): (3, 1, 2, 1, 0),
        ("2015-12-05", "SATURDAY"): (3, 0, 0, 0, 1),
        ("2015-12-06", "SUNDAY"): (2, 2, 0, 0, 0),
        ("2015-12-07", "MONDAY"): (1, 0, 0, 0, 1),
        ("2015-12-08", None): (1, 1, 0, 0, 0),
    }
    assert {r.gold_refreshed_at for r in wh.read(DAILY).collect()} == {AT.replace(tzinfo=None)}


def test_pattern_shares_and_weekend_averages(spark, edge_source):
    wh, _ = _full(spark, edge_source)
    shares = {(r.day_of_week, r.part_of_day): r.pct_of_day for r in wh.read(PATTERN).collect()}
    assert shares == {
        ("MONDAY", "NIGHT"): 100.0,
        ("SATURDAY", "NIGHT"): 33.33,
        ("SATURDAY", "DAWN"): 33.33,
        ("SATURDAY", None): 33.33,
        ("SUNDAY", "MORNING"): 100.0,
        ("TUESDAY", "MORNING"): 33.33,
        ("TUESDAY", "AFTERNOON"): 66.67,
        ("TUESDAY", "EVENING"): 0.0,
    }
    weekend = {r.day_type: (r.nb_days, r.total_trips, r.avg_trips_per_day) for r in wh.read(WEEKEND).collect()}
    assert weekend == {"Weekday": (3, 5, 2), "Weekend": (2, 5, 3)}


def test_weekday_ranking_and_range_counts(spark, edge_source):
    wh, _ = _full(spark, edge_source)
    ranking = [tuple(r) for r in summaries.weekday_ranking(wh.read(DAILY)).collect()]
    assert [r[:3] for r in ranking] == [
        ("SATURDAY", True, 3),
        ("TUESDAY", False, 3),
        ("SUNDAY", True, 2),
        ("MONDAY", False, 1),
        (None, False, 1),
    ]
    counts = [tuple(r) for r in summaries.range_weekday_counts(wh.read(SILVER), "2015-12-01", "2015-12-07").collect()]
    assert counts == [("TUESDAY", 4), ("SATURDAY", 3), ("SUNDAY", 2), ("MONDAY", 1)]
    assert summaries.range_weekday_counts(wh.read(SILVER), "2015-12-07", "2015-12-01").count() == 0


def test_full_refresh_twice_gives_the_same_tables(spark, edge_source):
    wh, first = _full(spark, edge_source)
    before = {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in (BRONZE, SILVER, DAILY, PATTERN, WEEKEND)}
    again = {(r.layer, r.table_name): r.nb_rows for r in refresh.full_refresh(wh, edge_source, AT, "EVENTS").collect()}
    assert again == first
    after = {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in (BRONZE, SILVER, DAILY, PATTERN, WEEKEND)}
    assert after == before


@pytest.mark.parametrize(
    "gate, silver_rows, daily, stale_pattern, pattern, weekend",
    [
        (False, 16, (7, 15), (8, 9), (12, 14), (3, 8, 2)),
        (True, 14, (6, 13), (8, 9), (10, 12), (3, 6, 2)),
    ],
)
def test_hourly_refresh_gated_and_ungated(spark, edge_source, gate, silver_rows, daily, stale_pattern, pattern, weekend):
    wh, _ = _full(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    refresh.incremental_refresh(wh, gate=gate, at=LATER)
    assert wh.read(BRONZE).count() == 19
    assert wh.read(SILVER).count() == silver_rows
    daily_rows = wh.read(DAILY).collect()
    assert (len(daily_rows), sum(r.total_trips for r in daily_rows)) == daily
    stale = wh.read(PATTERN).collect()
    assert (len(stale), sum(r.total_trips for r in stale)) == stale_pattern
    freshness = {r.table_name: r.is_stale for r in refresh.gold_freshness(wh).collect()}
    assert freshness == {"DAILY_TRIP_SUMMARY": False, "HOURLY_PATTERN": True, "WEEKEND_VS_WEEKDAY": True}

    refresh.rebuild_gold(wh, LATER)
    fresh = wh.read(PATTERN).collect()
    assert (len(fresh), sum(r.total_trips for r in fresh)) == pattern
    weekend_row = wh.read(WEEKEND).where("is_weekend").first()
    assert (weekend_row.nb_days, weekend_row.total_trips, weekend_row.avg_trips_per_day) == weekend

    # Running again with no new rows changes nothing.
    refresh.incremental_refresh(wh, gate=gate, at=LATER)
    assert wh.read(SILVER).count() == silver_rows


def test_daily_upsert_equals_rebuild(spark, edge_source):
    wh, _ = _full(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert refresh.daily_summary_upsert(wh, LATER)
    upserted = {tuple(r[:-1]): r.gold_refreshed_at for r in wh.read(DAILY).collect()}
    rebuilt = {tuple(r[:-1]) for r in summaries.daily_summary(wh.read(SILVER), LATER).collect()}
    assert set(upserted) == rebuilt
    touched = {date(2015, 12, 1), date(2016, 1, 2), None}
    for key, stamp in upserted.items():
        assert stamp == (LATER if key[0] in touched else AT).replace(tzinfo=None)
    assert not refresh.daily_summary_upsert(wh, LATER)


def test_append_refuses_a_batch_with_other_types(spark, edge_source):
    wh, _ = _full(spark, edge_source)
    bad = as_load(spark, INCREMENT_RIDES).withColumn("day", F.col("day").cast("string"))
    with pytest.raises(ValueError, match="position 3"):
        refresh.append_to_bronze(wh, bad)
    assert wh.read(BRONZE).count() == 14
    check = refresh.append_schema_check(spark, wh.read(BRONZE).schema, bad.schema).collect()
    assert [r.position for r in check if not r.type_matches] == [3]


def test_silver_rebuild_restarts_the_feed(spark, edge_source):
    wh, _ = _full(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 16
    refresh.silver_rebuild(wh, LATER)
    assert wh.read(SILVER).count() == 14
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 14


def test_empty_source(spark):
    from ridestack.schemas import SOURCE_SCHEMA

    empty = spark.createDataFrame([], SOURCE_SCHEMA)
    wh = Warehouse.create(spark, "test")
    counts = {(r.layer, r.table_name): r.nb_rows for r in refresh.full_refresh(wh, empty, AT, "EVENTS").collect()}
    assert len(counts) == 5 and set(counts.values()) == {0}
    assert tuple(audits.row_count(empty).first()) == (0,)
    assert tuple(audits.ingest_audit(wh.read(BRONZE)).first()) == (0, None, None)
    assert tuple(audits.null_audit(wh.read(BRONZE)).first()) == (0, 0, 0, 0, 0, 0, 0)
    assert tuple(audits.silver_profile(wh.read(SILVER)).first()) == (0, 0, None, None, 0, 0)
    assert summaries.range_weekday_counts(wh.read(SILVER), "2015-12-01", "2015-12-07").count() == 0
    assert summaries.weekday_ranking(wh.read(DAILY)).count() == 0
    assert {r.nb_rows for r in refresh.gold_row_counts(wh).collect()} == {0}
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    refresh.incremental_refresh(wh, gate=True, at=LATER)
    assert wh.read(SILVER).count() == 3
    assert wh.read(DAILY).count() == 2


def test_cluster_folds_absorbed_batches_and_upsert_still_sees_new_ones(spark, edge_source):
    from datetime import timedelta

    wh, _ = _full(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[:3]))
    refresh.incremental_refresh(wh, gate=False, at=LATER)
    rows = sorted(map(tuple, wh.read(SILVER).collect()), key=repr)
    refresh.cluster_silver(wh)
    assert sorted(map(tuple, wh.read(SILVER).collect()), key=repr) == rows
    assert {r[0] for r in wh.read_stored(SILVER).select("_feed_batch").distinct().collect()} == {-1}

    later = LATER + timedelta(hours=1)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[3:], at=later))
    refresh.incremental_silver(wh, gate=False, at=later)
    refresh.cluster_silver(wh)
    assert {r[0] for r in wh.read_stored(SILVER).select("_feed_batch").distinct().collect()} != {-1}
    assert refresh.daily_summary_upsert(wh, later)
    upserted = {tuple(r[:-1]) for r in wh.read(DAILY).collect()}
    assert upserted == {tuple(r[:-1]) for r in summaries.daily_summary(wh.read(SILVER), later).collect()}


def test_upsert_after_a_silver_rebuild(spark, edge_source):
    from datetime import timedelta

    wh, _ = _full(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[:2]))
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert refresh.daily_summary_upsert(wh, LATER)
    refresh.silver_rebuild(wh, LATER)
    later = LATER + timedelta(hours=1)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[2:], at=later))
    refresh.incremental_silver(wh, gate=False, at=later)
    assert refresh.daily_summary_upsert(wh, later)
    upserted = {tuple(r[:-1]) for r in wh.read(DAILY).collect()}
    assert upserted == {tuple(r[:-1]) for r in summaries.daily_summary(wh.read(SILVER), later).collect()}
    assert not refresh.daily_summary_upsert(wh, later)


def test_hourly_refresh_with_daily_upsert_equals_rebuild(spark, edge_source):
    wh, _ = _full(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    refresh.incremental_refresh(wh, gate=False, tables=(DAILY, PATTERN), at=LATER, upsert_daily=True)
    upserted = {tuple(r[:-1]) for r in wh.read(DAILY).collect()}
    assert upserted == {tuple(r[:-1]) for r in summaries.daily_summary(wh.read(SILVER), LATER).collect()}
    fresh = wh.read(PATTERN).collect()
    assert (len(fresh), sum(r.total_trips for r in fresh)) == (12, 14)
