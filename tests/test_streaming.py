"""The change feed and the incremental Silver load: restarts, replays and the gate law."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from ridestack.operators import refine
from ridestack.plans import refresh
from ridestack.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from ridestack.sources.warehouse import BRONZE, SILVER, Warehouse
from ridestack.streaming import feed
from tests.conftest import AT, EDGE_RIDES, INCREMENT_RIDES, LATER, as_load


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _loaded(spark, edge_source):
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    return wh


def test_feed_delivers_each_appended_row_once_across_restarts(spark, edge_source):
    wh = _loaded(spark, edge_source)
    out, checkpoint = wh.scratch_path("out"), wh.scratch_path("ck")
    bronze = wh.require(BRONZE).path
    feed.deliver_change_feed(spark, bronze, 0, out, checkpoint)
    first, second = as_load(spark, INCREMENT_RIDES[:2]), as_load(spark, INCREMENT_RIDES[2:])
    refresh.append_to_bronze(wh, first)
    feed.deliver_change_feed(spark, bronze, 0, out, checkpoint)
    feed.deliver_change_feed(spark, bronze, 0, out, checkpoint)
    refresh.append_to_bronze(wh, second)
    feed.deliver_change_feed(spark, bronze, 0, out, checkpoint)
    delivered = spark.read.schema(BRONZE_SCHEMA).parquet(out)
    assert _rows(delivered) == _rows(first.unionByName(second))


def test_stream_with_no_new_rows_changes_nothing(spark, edge_source):
    wh = _loaded(spark, edge_source)
    before = _rows(wh.read(SILVER))
    refresh.incremental_silver(wh, at=LATER)
    assert _rows(wh.read(SILVER)) == before
    assert refresh.incremental_silver(wh, at=LATER) == []
    assert _rows(wh.read(SILVER)) == before


class _CrashAfterWrite(feed.SilverAppender):
    """Writes the micro-batch, then fails before the stream can commit it."""

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        raise RuntimeError("made-up failure between the write and the commit")


def test_replayed_micro_batch_leaves_no_duplicates(spark, edge_source):
    wh = _loaded(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    silver, bronze = wh.require(SILVER), wh.require(BRONZE)
    stream = feed.bronze_change_feed(spark, bronze.path, silver.feed_start_load)
    with pytest.raises(StreamingQueryException):
        feed.drain(stream, _CrashAfterWrite(lambda: silver.path, False, LATER), silver.feed_checkpoint)
    assert wh.read(SILVER).count() == 16
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 16
    assert wh.read(SILVER).where("trip_date IS NULL").count() == 1


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 3))
def test_gated_increments_equal_a_rebuild_for_any_split(spark, seed, loads):
    rides = EDGE_RIDES + INCREMENT_RIDES
    rng = random.Random(seed)
    rng.shuffle(rides)
    first, rest = rides[: len(rides) // 2], rides[len(rides) // 2 :]
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, spark.createDataFrame(first, BRONZE_SCHEMA[:7]), AT, "EVENTS")
    cuts = sorted(rng.sample(range(1, len(rest)), loads - 1)) if loads > 1 else []
    for i, (lo, hi) in enumerate(zip([0] + cuts, cuts + [len(rest)])):
        refresh.append_to_bronze(wh, as_load(spark, rest[lo:hi]))
        if i % 2 == 0:
            refresh.incremental_silver(wh, gate=True, at=LATER)
    refresh.incremental_silver(wh, gate=True, at=LATER)
    rebuilt = refine.silver_build(wh.read(BRONZE), LATER)
    stamps = ("silver_transformed_at",)
    assert _rows(wh.read(SILVER), stamps) == _rows(rebuilt, stamps)
    assert wh.read(SILVER).columns == [f.name for f in SILVER_SCHEMA.fields]


def test_backlog_split_into_loads_by_stamp(spark, edge_source):
    from datetime import timedelta

    from pyspark.sql import functions as F

    wh = _loaded(spark, edge_source)
    stamps = [LATER + timedelta(hours=h) for h in (2, 0, 1, 2, 0)]
    backlog = spark.createDataFrame([r + (t, "EVENTS") for r, t in zip(INCREMENT_RIDES, stamps)], BRONZE_SCHEMA)
    assert refresh.append_to_bronze(wh, backlog, load_column="_ingested_at") == 3
    loads = {
        (r._ingested_at, r._load_id)
        for r in wh.read_stored(BRONZE).where(F.col("_load_id") > 0).select("_ingested_at", "_load_id").collect()
    }
    assert loads == {(LATER.replace(tzinfo=None) + timedelta(hours=h), h + 1) for h in (0, 1, 2)}
    assert refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[:1])) == 4
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 11 + 5 + 1


def test_backlog_in_several_micro_batches(spark, edge_source):
    wh = _loaded(spark, edge_source)
    for ride in INCREMENT_RIDES:
        refresh.append_to_bronze(wh, as_load(spark, [ride]))
    batches = refresh.incremental_silver(wh, gate=False, at=LATER, max_files_per_trigger=2)
    assert len(batches) >= 3
    assert wh.read(SILVER).count() == 16


def test_feed_delivers_a_load_that_waited_behind_newer_ones(spark, edge_source):
    import os
    import time

    wh = _loaded(spark, edge_source)
    refresh.incremental_silver(wh, gate=False, at=LATER)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[:2]))
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[2:]))
    # Make the first waiting load look a month older than the second one.
    folder = wh.require(BRONZE).path.removeprefix("file:") + "/_load_id=1"
    month_ago = time.time() - 30 * 86400
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (month_ago, month_ago))
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 16


def test_full_refresh_after_increments_starts_a_new_feed(spark, edge_source):
    wh = _loaded(spark, edge_source)
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 16
    refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    assert (wh.read(BRONZE).count(), wh.read(SILVER).count()) == (14, 11)
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 11
    refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES[:1]))
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 12


def test_scheduled_feed_picks_up_loads_while_running(spark, edge_source):
    wh = _loaded(spark, edge_source)
    query = refresh.start_incremental_silver(wh, gate=False, every="1 second")
    try:
        for ride in INCREMENT_RIDES:
            refresh.append_to_bronze(wh, as_load(spark, [ride]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert wh.read(SILVER).count() == 16
    stamps = {r[0] for r in wh.read(SILVER).where("bronze_ingested_at > timestamp'2024-02-01 00:30:00'").select("silver_transformed_at").collect()}
    assert None not in stamps
    # Restarting on the same checkpoint delivers nothing twice.
    refresh.incremental_silver(wh, gate=False, at=LATER)
    assert wh.read(SILVER).count() == 16


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 10**6))
def test_repeated_upserts_equal_a_rebuild(spark, seed):
    from ridestack.operators import summaries
    from ridestack.sources.warehouse import DAILY

    rides = EDGE_RIDES + INCREMENT_RIDES
    rng = random.Random(seed)
    rng.shuffle(rides)
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, spark.createDataFrame(rides[:6], BRONZE_SCHEMA[:7]), AT, "EVENTS")
    rest = rides[6:]
    for lo in range(0, len(rest), 4):
        refresh.append_to_bronze(wh, as_load(spark, rest[lo : lo + 4]))
        refresh.incremental_refresh(wh, gate=rng.random() < 0.5, at=LATER, upsert_daily=True)
    upserted = {tuple(r[:-1]) for r in wh.read(DAILY).collect()}
    assert upserted == {tuple(r[:-1]) for r in summaries.daily_summary(wh.read(SILVER), LATER).collect()}
