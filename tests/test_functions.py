"""Column expressions: label normalisation, flags and exact rounding."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridestack.functions import (
    calendar_day_name,
    day_type_label,
    normalize_label,
    part_of_day_order,
    rounded_mean,
    rounded_percentage,
    weekend_flag,
)


def test_labels_trim_spaces_only_and_upper_case(spark):
    df = spark.createDataFrame(
        [(" tuesday ",), ("\tMonday",), (" Sunday ",), (None,), ("",), ("Thu",)], "s string"
    )
    got = [r[0] for r in df.select(normalize_label("s")).collect()]
    assert got == ["TUESDAY", "\tMONDAY", " SUNDAY ", None, "", "THU"]


def test_weekend_flag_and_part_order_default_for_null_and_unknown(spark):
    df = spark.createDataFrame([("SATURDAY", "MORNING"), ("SUNDAY", "NIGHT"), ("MONDAY", "DAWN"), (None, None)], "d string, p string")
    got = df.select(weekend_flag("d"), part_of_day_order("p"), day_type_label(weekend_flag("d"))).collect()
    assert [tuple(r) for r in got] == [
        (True, 1, "Weekend"),
        (True, 4, "Weekend"),
        (False, 0, "Weekday"),
        (False, 0, "Weekday"),
    ]


def test_calendar_day_name(spark):
    df = spark.sql("SELECT DATE'2031-01-01' AS d UNION ALL SELECT DATE'2030-12-31'")
    assert [r[0] for r in df.select(calendar_day_name("d")).collect()] == ["WEDNESDAY", "TUESDAY"]


def test_percentages_round_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (201, 20000), (0, 0), (0, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_percentage(F.col("n"), F.col("d"))).collect()]
    assert got == [3.13, 14.38, 1.01, None, 0.0, 66.67]


def test_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(5, 2), (5, 3), (0, 0), (7, 2)], "t long, c long")
    assert [r[0] for r in df.select(rounded_mean(F.col("t"), F.col("c"))).collect()] == [3, 2, None, 4]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=40))
def test_percentage_matches_decimal_arithmetic(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_percentage(F.col("n"), F.col("d"))).collect()]
    want = [float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["MONDAY", "SUNDAY", None]), st.sampled_from(["MORNING", "NIGHT", None]), st.integers(0, 50)),
        min_size=1,
        max_size=30,
    )
)
def test_share_of_group_equals_its_join_form(spark, rows):
    from ridestack.operators.summaries import share_of_group

    rows = list({(d, p): (d, p, n) for d, p, n in rows}.values())
    df = spark.createDataFrame(rows, "day_of_week string, part_of_day string, total_trips long")
    windowed = {(r.day_of_week, r.part_of_day): r.pct_of_day for r in share_of_group(df, "day_of_week", "total_trips").collect()}
    totals = df.groupBy("day_of_week").agg(F.sum("total_trips").alias("day_total"))
    joined = df.join(totals, "day_of_week").select(
        "day_of_week", "part_of_day", rounded_percentage(F.col("total_trips"), F.col("day_total")).alias("pct")
    )
    assert windowed == {(r.day_of_week, r.part_of_day): r.pct for r in joined.collect()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="aBcSunday \t ", max_size=12) | st.none(), min_size=1, max_size=30))
def test_normalisation_matches_its_definition(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "s string")
    got = [r[0] for r in df.select(normalize_label("s")).collect()]
    assert got == [None if v is None else v.strip(" ").upper() for v in labels]
