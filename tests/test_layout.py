"""Clustered rewrites and file-layout metrics against brute-force definitions."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from ridestack.operators import layout
from ridestack.plans import refresh
from ridestack.schemas import STORAGE_FILES_SCHEMA
from ridestack.sources.rides import read_rides
from ridestack.sources.warehouse import SILVER, Warehouse
from tests.conftest import AT

DAYS = ["FRIDAY", "MONDAY", "SATURDAY", "SUNDAY", "THURSDAY", "TUESDAY", "WEDNESDAY"]
STAMP = datetime.datetime(2031, 1, 1)


def _files(spark, ranges, table="t"):
    rows = []
    for i, r in enumerate(ranges):
        lo, hi = r if r is not None else (None, None)
        rows.append(
            (
                i,
                table,
                f"{table}/f{i}",
                0 if r is None else 10,
                100 + i,
                lo and lo[0],
                hi and hi[0],
                lo and lo[1],
                hi and hi[1],
                STAMP,
            )
        )
    return spark.createDataFrame(rows, STORAGE_FILES_SCHEMA)


def _brute_force(ranges):
    taking = [r for r in ranges if r is not None]
    overlaps = [sum(1 for b in taking if b[0] <= a[1] and a[0] <= b[1]) - 1 for a in taking]
    depth = [max(sum(1 for b in taking if b[0] <= t <= b[1]) for t in [c[0] for c in taking] if a[0] <= t <= a[1]) for a in taking]
    return {
        "file_count": len(ranges),
        "constant_files": sum(1 for a in taking if a[0] == a[1]),
        "avg_overlaps": sum(overlaps) / len(taking) if taking else None,
        "max_depth": max(depth, default=0),
        "histogram": {d: depth.count(d) for d in set(depth)},
    }


def _key(day, weekday):
    return (datetime.date(2030, 12, 1) + datetime.timedelta(days=day), DAYS[weekday])


range_strategy = st.one_of(
    st.none(),
    st.tuples(st.integers(0, 20), st.integers(0, 6), st.integers(0, 5), st.integers(0, 6)).map(
        lambda t: (_key(t[0], t[1]), max(_key(t[0], t[1]), _key(t[0] + t[2], t[3])))
    ),
)


def test_worked_example(spark):
    ranges = [(_key(a, 0), _key(b, 0)) for a, b in [(1, 3), (2, 5), (5, 5), (7, 8)]]
    report = layout.clustering_report(_files(spark, ranges)).first()
    assert (report.file_count, report.constant_files, report.avg_overlaps, report.max_depth) == (4, 1, 1.0, 2)
    histogram = {r.depth: r.files for r in layout.overlap_depth_histogram(_files(spark, ranges)).collect()}
    assert histogram == {1: 1, 2: 3}


@settings(max_examples=15, deadline=None)
@given(st.lists(range_strategy, min_size=1, max_size=25))
def test_metrics_match_brute_force(spark, ranges):
    files = _files(spark, ranges)
    want = _brute_force(ranges)
    got = layout.clustering_report(files).first()
    assert got.file_count == want["file_count"]
    assert got.constant_files == want["constant_files"]
    assert got.max_depth == want["max_depth"]
    if want["avg_overlaps"] is None:
        assert got.avg_overlaps is None
    else:
        assert abs(got.avg_overlaps - want["avg_overlaps"]) < 1e-9
    histogram = {r.depth: r.files for r in layout.overlap_depth_histogram(files).collect()}
    assert histogram == want["histogram"]


def test_depths_of_files_bound_centuries_apart(spark):
    old, late = datetime.date(1600, 1, 1), datetime.date(2400, 1, 1)
    days = [datetime.date(2031, 1, 1) + datetime.timedelta(n) for n in range(40)]
    ranges = [((old, "MONDAY"), (late, "MONDAY")), *(((d, "FRIDAY"), (d + datetime.timedelta(n % 5), "SUNDAY")) for n, d in enumerate(days))]
    histogram = {r.depth: r.files for r in layout.overlap_depth_histogram(_files(spark, ranges)).collect()}
    assert histogram == _brute_force(ranges)["histogram"]


def test_range_scan_and_file_summary(spark):
    ranges = [(_key(0, 0), _key(2, 0)), (_key(5, 0), _key(9, 0)), None, (_key(6, 0), _key(6, 0))]
    files = _files(spark, ranges)
    start, end = datetime.date(2030, 12, 3), datetime.date(2030, 12, 6)
    scan = layout.range_scan_files(files, start, end).first()
    assert (scan.files_total, scan.files_to_read, scan.rows_to_read, scan.bytes_to_read) == (4, 2, 20, 100 + 101)
    summary = layout.table_file_summary(files, 102).first()
    assert (summary.file_count, summary.empty_files, summary.small_files, summary.total_rows) == (4, 1, 2, 30)
    assert summary.avg_rows_per_file == 7.5


def test_cluster_keeps_rows_and_orders_files(spark, data_root):
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, read_rides(spark, f"{data_root}/sf0.001"), AT, "EVENTS")
    before = wh.read(SILVER)
    rows_before = sorted(map(tuple, before.collect()), key=repr)
    refresh.cluster_silver(wh)
    after = wh.read(SILVER)
    assert sorted(map(tuple, after.collect()), key=repr) == rows_before
    ranges = (
        layout.stored_file_ranges(wh.read_stored(SILVER), "silver")
        .where("min_trip_date IS NOT NULL")
        .orderBy("min_trip_date", "min_day_of_week", "max_trip_date", "max_day_of_week")
        .collect()
    )
    # Across files the key ranges follow each other: a file never starts before the previous one ends.
    for previous, current in zip(ranges, ranges[1:]):
        assert (previous.max_trip_date, previous.max_day_of_week) <= (current.min_trip_date, current.min_day_of_week)


def test_cluster_spreads_a_hot_group_of_identical_rows(spark):
    from ridestack.schemas import SOURCE_SCHEMA
    from tests.conftest import ride

    # Made-up rides: one row repeated 3,000 times next to 100 distinct ones.
    rides = [ride(7, 1, "Tuesday", "night")] * 3000 + [ride(i, 1, "Tuesday", "morning") for i in range(100)]
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, spark.createDataFrame(rides, SOURCE_SCHEMA).repartition(4), AT, "EVENTS")
    # Small data would be coalesced into one task; keep the eight ranges apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh.cluster_silver(wh)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = layout.stored_file_ranges(wh.read_stored(SILVER), "silver").collect()
    assert wh.read(SILVER).count() == 3100
    assert max(f.row_count for f in files) < 3000


def test_report_after_cluster_matches_the_written_files(spark, data_root):
    from ridestack.plans import jobs

    report = {r.layout: r for r in jobs.clustering_report_after_cluster(spark, f"{data_root}/sf0.001").collect()}
    assert set(report) == {"before", "after"}

    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, read_rides(spark, f"{data_root}/sf0.001"), jobs.LOAD_TIME, jobs.SOURCE_LABEL)
    refresh.cluster_silver(wh)
    files = layout.stored_file_ranges(wh.read_stored(SILVER), "silver").collect()
    ranges = [
        ((f.min_trip_date, f.min_day_of_week), (f.max_trip_date, f.max_day_of_week))
        if None not in (f.min_trip_date, f.min_day_of_week, f.max_trip_date, f.max_day_of_week)
        else None
        for f in files
    ]
    want = _brute_force(ranges)
    after = report["after"]
    assert after.file_count == want["file_count"]
    assert after.max_depth == want["max_depth"]
    assert abs(after.avg_overlaps - want["avg_overlaps"]) < 1e-9
