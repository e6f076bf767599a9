"""Repairs of stored rides: what they change, that a second run changes nothing, and that the feed goes on."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ridestack.plans import corrections, refresh
from ridestack.schemas import SOURCE_SCHEMA
from ridestack.sources.warehouse import BRONZE, DAILY, GOLD_TABLES, SILVER, Warehouse
from tests.conftest import AT, EDGE_RIDES, INCREMENT_RIDES, LATER, as_load, ride

LAST = datetime(2024, 2, 1, 2, 0, tzinfo=timezone.utc)
STAMP = "silver_transformed_at"


def rows(df, *without: str) -> Counter:
    return Counter(map(tuple, df.drop(*without).collect()))


@pytest.fixture()
def wh(spark, edge_source):
    """A full refresh, then one load that the feed has carried into Silver."""
    found = Warehouse.create(spark, "test")
    refresh.full_refresh(found, edge_source, AT, "EVENTS")
    refresh.append_to_bronze(found, as_load(spark, INCREMENT_RIDES, source="HOURLY"))
    refresh.incremental_silver(found, at=LATER)
    return found


def next_load_arrives_once(spark, wh) -> None:
    """A later load adds exactly its own rows to Silver, and the daily table counts them."""
    before = wh.read(SILVER).count()
    refresh.append_to_bronze(wh, as_load(spark, [ride(77, 1, "Tuesday", "night"), ride(78, 1, None, "night")], at=LAST))
    refresh.incremental_refresh(wh, at=LAST, upsert_daily=True)
    assert wh.read(SILVER).count() == before + 2
    assert wh.read(DAILY).agg(F.sum("total_trips")).first()[0] == wh.read(SILVER).where("trip_id IS NOT NULL").count()


def test_redeliveries_leave_the_first_delivery(spark, wh):
    # Ride 2 came twice in one load and ride 1 again in the next; repeated rows without an id all stay.
    refresh.append_to_bronze(wh, as_load(spark, [ride(None, 1, "Tuesday", "night")] * 2, source="HOURLY"))
    refresh.incremental_silver(wh, at=LATER)
    before = rows(wh.read(SILVER))
    corrections.remove_redeliveries(wh, LAST)
    after = rows(wh.read(SILVER))
    gone = before - after
    assert not after - before and sorted(row[0] for row in gone.elements()) == [1, 2]
    assert [row[11] for row in gone if row[0] == 1] == [LATER.replace(tzinfo=None)]
    assert all(wh.read(table).agg(F.max("gold_refreshed_at")).first()[0] == LAST.replace(tzinfo=None) for table in GOLD_TABLES)
    corrections.remove_redeliveries(wh, LAST)
    assert rows(wh.read(SILVER)) == after
    next_load_arrives_once(spark, wh)


def test_calendar_labels_follow_the_date(spark, wh):
    before = rows(wh.read(SILVER).where("trip_date IS NULL"))
    corrections.repair_calendar_labels(wh, LAST)
    repaired = wh.read(SILVER)
    assert rows(repaired.where("trip_date IS NULL")) == before
    names = {row.trip_date: (row.trip_day, row.day_of_week, row.is_weekend) for row in repaired.where("trip_date IS NOT NULL").collect()}
    assert all(value == (day.day, day.strftime("%A").upper(), day.weekday() >= 5) for day, value in names.items())
    assert wh.read(DAILY).where("trip_date IS NOT NULL").count() == len(names)
    after = rows(repaired)
    corrections.repair_calendar_labels(wh, LAST + timedelta(hours=1))
    assert rows(wh.read(SILVER)) == after
    next_load_arrives_once(spark, wh)


def test_withdrawn_feed_leaves_other_deliveries(spark, wh):
    before = rows(wh.read(SILVER))
    # Another feed delivers two of the same rides at the same time, one of them twice; one load still waits.
    refresh.append_to_bronze(wh, as_load(spark, [INCREMENT_RIDES[0], INCREMENT_RIDES[0], INCREMENT_RIDES[3]], source="BAD"))
    refresh.incremental_silver(wh, at=LATER)
    refresh.append_to_bronze(wh, as_load(spark, [ride(90, 1, "Tuesday", "night")], source="BAD"))
    assert corrections.withdraw_feed(wh, "UNKNOWN", LAST) == 0
    assert corrections.withdraw_feed(wh, "BAD", LAST) == 4
    assert rows(wh.read(SILVER)) == before
    assert wh.read(BRONZE).where("_source = 'BAD'").isEmpty()
    assert corrections.withdraw_feed(wh, "BAD", LAST) == 0
    next_load_arrives_once(spark, wh)
    refresh.silver_rebuild(wh, LAST)
    assert wh.read(SILVER).where("trip_id = 90").isEmpty()


def test_only_new_rides_are_appended(spark, wh):
    fresh = [ride(2, 1, " tuesday ", " Afternoon ")] * 3 + [ride(None, 1, "TUESDAY", "evening"), ride(99, None, None, None, when=None)] * 2
    source = spark.createDataFrame(fresh, SOURCE_SCHEMA)
    before = rows(wh.read(BRONZE))
    corrections.append_new_rides(wh, source, LAST, "EVENTS")
    added = rows(wh.read(BRONZE)) - before
    # Bronze held two copies of ride 2 and one of the ride without an id.
    assert sorted((str(row[0]), n) for row, n in added.items()) == [("2", 1), ("99", 2), ("None", 1)]
    corrections.append_new_rides(wh, source, LAST, "EVENTS")
    assert rows(wh.read(BRONZE)) - before == added


def test_replayed_loads_have_their_own_runs(spark, edge_source):
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    loads = as_load(spark, INCREMENT_RIDES[:2], at=LAST).unionByName(as_load(spark, INCREMENT_RIDES[2:], at=LATER))
    runs = list(refresh.replay_loads(wh, loads, "_ingested_at", timedelta(minutes=30)))
    assert runs == [[0], [1]]
    stamps = Counter((r[0], r[1]) for r in wh.read(SILVER).where("bronze_ingested_at > '2024-02-01 00:30:00'").select("bronze_ingested_at", STAMP).collect())
    assert stamps == {(at.replace(tzinfo=None), at.replace(tzinfo=None) + timedelta(minutes=30)): n for at, n in ((LATER, 3), (LAST, 2))}


def test_superseded_versions_list_replaced_copies_only(spark, wh):
    assert refresh.superseded_versions(wh).count() == 0
    old = wh.read(SILVER).count()
    refresh.silver_rebuild(wh, LAST)
    refresh.cluster_silver(wh)
    listed = refresh.superseded_versions(wh).orderBy("version").collect()
    assert [(r.layer, r.table_name, r.version, r.nb_rows) for r in listed] == [
        ("SILVER", "CLEAN_TAXI_RIDES", 1, old), ("SILVER", "CLEAN_TAXI_RIDES", 2, wh.read(SILVER).count())
    ]
    assert all(r.files > 0 and r.size_bytes > 0 for r in listed)


def test_redeliveries_are_shuffled_by_date_only(spark, wh, monkeypatch):
    monkeypatch.setattr(corrections, "ROWS_PER_FILE", 2)
    first = corrections.first_deliveries(wh.read_stored(SILVER))
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(trip_date" in plan and "hashpartitioning(trip_id" not in plan
    distinct = wh.read(SILVER).where("trip_id IS NOT NULL").select(*corrections.RIDE_COLUMNS).distinct().count()
    assert first.where("trip_id IS NOT NULL").count() == distinct


def test_rows_of_other_loads_are_not_shuffled_when_a_feed_goes(spark, wh):
    silver = wh.read(SILVER)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        left = corrections.without_delivered(silver, silver.where("trip_id = 1"))
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == silver.where("trip_id IS NULL OR trip_id <> 1").count()
    finally:
        spark.conf.set(threshold, before)


def test_surplus_rows_are_compared_in_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(corrections, "ROWS_COMPARED", 10)
    source = spark.createDataFrame([(n % 7 or None, "a") for n in range(60)], "id int, part string")
    held = spark.createDataFrame([(n % 5 or None, "a") for n in range(30)], "id int, part string")
    found = corrections.surplus_rows(source, held)
    assert found.rdd.getNumPartitions() == 10
    assert rows(found) == rows(source.exceptAll(held))


def test_a_small_load_of_many_dates_is_written_by_several_tasks(spark, edge_source):
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    loads = as_load(spark, [ride(n, n, "Tuesday", "night", when=f"2015-12-{n:02}") for n in range(1, 20)], at=LAST).coalesce(1)
    assert list(refresh.replay_loads(wh, loads, "_ingested_at", timedelta(minutes=30))) == [[0]]
    names = wh.read_stored(SILVER).where("_feed_batch = 0").select(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).distinct()
    assert names.count() > 1
