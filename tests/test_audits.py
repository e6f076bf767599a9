"""Audits on small made-up rows, with the odd cases each one exists for."""

from datetime import date, datetime, timezone

from ridestack.operators import audits
from ridestack.schemas import BRONZE_SCHEMA, SILVER_SCHEMA

STAMP = datetime(2031, 2, 8, 1, 0, tzinfo=timezone.utc)


def _bronze(spark, pickups):
    rows = [(i, date(2031, 1, 1), 1, "Wednesday", "morning", p, "POINT(1 2)", STAMP, "FEED") for i, p in enumerate(pickups)]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_geometry_kinds(spark):
    # Made-up geometry text covering each kind, with prefixes, case and spacing.
    pickups = [
        "POINT(-73.9 40.7)",
        "point (-73.9 40.7)",
        "SRID=4326;POINT(-73.9 40.7)",
        "POINT EMPTY",
        "srid=4326; point empty",
        "POINT(0 0)",
        "POINT (0.0 -0)",
        "LINESTRING(0 0, 1 1)",
        "",
        "   ",
        None,
        "CIRCLE(1)",
    ]
    got = {
        r.kind: (r.rows, r.srid_prefixed_rows)
        for r in audits.geometry_audit(_bronze(spark, pickups)).where("column_name = 'pickup_geom'").collect()
    }
    assert got == {
        "point": (3, 1),
        "empty_point": (2, 1),
        "origin_point": (2, 0),
        "linestring": (1, 0),
        "blank": (2, 0),
        "null": (1, 0),
        "other": (1, 0),
    }


def _silver(spark, rows):
    full = [
        (i, d, None if d is None else d.year, None if d is None else d.month, day, "X", "MORNING", False, 1, "P", "P", STAMP, STAMP)
        for i, (d, day) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_trip_day_mismatch(spark):
    d1, d2 = date(2030, 12, 31), date(2031, 1, 1)
    silver = _silver(spark, [(d1, 31), (d1, 30), (d1, None), (d2, 1), (None, 5)])
    got = {r.trip_date: (r.null_day_rows, r.wrong_day_rows) for r in audits.trip_day_mismatch(silver).collect()}
    assert got == {d1: (1, 1)}


def test_late_arrivals_with_grace(spark):
    rows = [
        (1, date(2031, 2, 8), 8, "Saturday", "night", "P", "P", STAMP, "FEED"),
        (2, date(2031, 2, 7), 7, "Friday", "night", "P", "P", STAMP, "FEED"),
        (3, date(2031, 2, 6), 6, "Thursday", "night", "P", "P", STAMP, "FEED"),
        (4, date(2031, 1, 6), 6, "Monday", "night", "P", "P", STAMP, "FEED"),
        (5, None, 6, "Monday", "night", "P", "P", STAMP, "FEED"),
    ]
    loads = spark.createDataFrame(rows, BRONZE_SCHEMA)
    row = audits.late_arrivals(loads).first()
    assert (row.rows, row.late_rows, row.late_dates, row.max_lateness_days) == (5, 2, 2, 33)
    row = audits.late_arrivals(loads, grace_days=3).first()
    assert (row.late_rows, row.late_dates) == (1, 1)


def test_key_insights_ties_and_unnamed_rows(spark):
    from ridestack.operators.summaries import key_insights
    from ridestack.schemas import DAILY_SUMMARY_SCHEMA

    def daily(d, dow, total):
        return (d, d.year, d.month, d.day, dow, False, total, 0, 0, 0, 0, STAMP)

    rows = [
        daily(date(2031, 1, 1), "WEDNESDAY", 10),
        daily(date(2031, 1, 8), "WEDNESDAY", 10),
        daily(date(2031, 1, 2), "THURSDAY", 20),
        daily(date(2031, 1, 3), "FRIDAY", 5),
        daily(date(2031, 1, 10), "FRIDAY", 1),
        daily(date(2031, 1, 4), None, 100),
        daily(date(2031, 1, 5), "APPLE", 3),
    ]
    got = key_insights(spark.createDataFrame(rows, DAILY_SUMMARY_SCHEMA)).first()
    assert (got.total_trips, got.first_date, got.last_date) == (149, date(2031, 1, 1), date(2031, 1, 10))
    # THURSDAY and WEDNESDAY tie on 20 trips; the earlier label in alphabetical order wins.
    assert (got.busiest_day_of_week, got.busiest_day_trips) == ("THURSDAY", 20)
    assert (got.quietest_day_of_week, got.quietest_day_trips) == ("APPLE", 3)
    assert (got.top_average_day_of_week, got.top_average_trips_per_day) == ("THURSDAY", 20.0)
