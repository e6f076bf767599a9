"""Gold summaries and the reports read from them.

Each summary is one grouped aggregation over Silver.  Spark aggregates partially
inside every scan task before the shuffle, so only one row per group and task
crosses the network, however skewed the dates are (one date may hold a tenth of
all rides).  Only the trip columns a summary needs are read: geometry never
leaves the Parquet files.

Grouping treats null as a value of its own, so a null date or label forms its
own group, exactly as the stored summaries require.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack.functions import day_type_label, rounded_mean, rounded_percentage, timestamp_value
from ridestack.operators.refine import date_range_filter

DAILY_KEYS = ("trip_date", "trip_year", "trip_month", "trip_day", "day_of_week", "is_weekend")
PATTERN_KEYS = ("day_of_week", "part_of_day", "part_of_day_order", "is_weekend")

# The four part-of-day buckets of the daily summary and the label each counts.
DAILY_BUCKETS = (
    ("trips_morning", "MORNING"),
    ("trips_afternoon", "AFTERNOON"),
    ("trips_evening", "EVENING"),
    ("trips_night", "NIGHT"),
)


# Every key any summary groups on; counting Silver once per combination of them
# gives a small table from which all three summaries follow exactly.
COUNT_KEYS = DAILY_KEYS + ("part_of_day", "part_of_day_order")


def trip_counts(silver: DataFrame) -> DataFrame:
    """Silver counted per combination of all summary keys: ``n_ids`` (non-null trip ids) and ``n_rows``.

    Its size depends on the number of dates and label variants, not on the
    number of rides, so one scan of Silver can feed all three summaries.
    """
    return silver.groupBy(*COUNT_KEYS).agg(F.count("trip_id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))


def _counted(df: DataFrame) -> DataFrame:
    """Give Silver rows the weights of ``trip_counts``; counted input passes through."""
    if "n_ids" in df.columns:
        return df
    return df.withColumns(
        {"n_ids": F.col("trip_id").isNotNull().cast("bigint"), "n_rows": F.lit(1).cast("bigint")}
    )


def daily_summary(silver: DataFrame, at: datetime | None) -> DataFrame:
    """Trips per day: one row per distinct date, calendar parts, weekday and weekend flag.

    ``total_trips`` counts non-null trip ids; each bucket counts rows (null ids
    included) with exactly that part-of-day label, so unknown labels fall in no
    bucket and the buckets need not add up to the total.  Accepts Silver rows
    or ``trip_counts`` of them.
    """
    counted = _counted(silver)
    buckets = [
        F.sum(F.when(F.col("part_of_day") == label, F.col("n_rows")).otherwise(F.lit(0))).cast("bigint").alias(name)
        for name, label in DAILY_BUCKETS
    ]
    return counted.groupBy(*DAILY_KEYS).agg(F.sum("n_ids").cast("bigint").alias("total_trips"), *buckets).select(
        *DAILY_KEYS,
        "total_trips",
        *[name for name, _ in DAILY_BUCKETS],
        timestamp_value(at).alias("gold_refreshed_at"),
    )


def share_of_group(df: DataFrame, group: str, value: str, output: str = "pct_of_day", places: int = 2) -> DataFrame:
    """Each row's share of its group's total of ``value``, in percent, rounded exactly.

    Rows with a null ``group`` are dropped, as an inner join of the rows with
    their group totals would drop them.  A group whose total is 0 gets null
    shares.  ``df`` is an aggregate (a few rows per group), so the window's
    shuffle carries aggregated rows only.
    """
    total = F.sum(value).over(Window.partitionBy(group))
    return df.where(F.col(group).isNotNull()).withColumn(output, rounded_percentage(F.col(value), total, places))


def hourly_pattern(silver: DataFrame, at: datetime | None) -> DataFrame:
    """Trips per weekday and part of day, with each part's share of its weekday.

    Rows with a null weekday are left out; a null or unknown part of day forms
    its own group.  Absent combinations get no row.
    """
    base = (
        _counted(silver)
        .where(F.col("day_of_week").isNotNull())
        .groupBy(*PATTERN_KEYS)
        .agg(F.sum("n_ids").cast("bigint").alias("total_trips"))
    )
    return share_of_group(base, "day_of_week", "total_trips").select(
        *PATTERN_KEYS,
        "total_trips",
        "pct_of_day",
        timestamp_value(at).alias("gold_refreshed_at"),
    )


def weekend_vs_weekday(silver: DataFrame, at: datetime | None) -> DataFrame:
    """Weekend against weekday: dates, trips and average trips per date.

    Day groups are (is_weekend, trip_date) with a null date as its own group.
    ``nb_days`` counts the dated groups, while the total and the average cover
    every group, the undated one included.  The average is rounded to a whole
    number, halves up.
    """
    days = _counted(silver).groupBy("is_weekend", "trip_date").agg(F.sum("n_ids").alias("daily_trips"))
    return days.groupBy("is_weekend").agg(
        F.count("trip_date").alias("nb_days"),
        F.sum("daily_trips").cast("bigint").alias("total_trips"),
        F.count(F.lit(1)).alias("nb_groups"),
    ).select(
        "is_weekend",
        day_type_label("is_weekend").alias("day_type"),
        "nb_days",
        "total_trips",
        rounded_mean(F.col("total_trips"), F.col("nb_groups")).alias("avg_trips_per_day"),
        timestamp_value(at).alias("gold_refreshed_at"),
    )


def sorted_report(df: DataFrame, measure: str | None, *keys: str) -> DataFrame:
    """Rows ordered by ``measure`` descending (when given), then by ``keys`` ascending, nulls last.

    The keys break ties, so the order is total and repeatable.
    """
    order = [F.col(measure).desc()] if measure else []
    return df.orderBy(*order, *[F.col(k).asc_nulls_last() for k in keys])


def weekday_ranking(daily: DataFrame) -> DataFrame:
    """Weekdays by total trips, read from the daily summary, busiest first.

    ``avg_trips_per_day`` is the plain mean of the daily rows' totals; a date
    split over several daily rows counts as several.  Ties are broken by
    weekday and weekend flag, nulls last.
    """
    ranking = daily.groupBy("day_of_week", "is_weekend").agg(
        F.sum("total_trips").alias("total_trips"),
        F.avg("total_trips").cast("double").alias("avg_trips_per_day"),
    )
    return sorted_report(ranking, "total_trips", "day_of_week", "is_weekend")


def range_weekday_counts(silver: DataFrame, start: str | date, end: str | date) -> DataFrame:
    """Rows per weekday label within a date range, busiest first.

    Counts rows, not ids.  On date-partitioned Silver the range is a partition
    filter, which is what the date layout is for.
    """
    counts = date_range_filter(silver, start, end).groupBy("day_of_week").agg(F.count(F.lit(1)).alias("total_trips"))
    return sorted_report(counts, "total_trips", "day_of_week")


def _first_by(value: str, *ordering: Column) -> Column:
    """The ``value`` of the row with the smallest ordering tuple among rows with a weekday label."""
    return F.min_by(F.col(value), F.when(F.col("day_of_week").isNotNull(), F.struct(*ordering)))


def key_insights(daily: DataFrame) -> DataFrame:
    """One row of headline findings from the daily summary.

    Total trips and the date range, the busiest and quietest weekday label by
    total trips, and the label with the highest average trips per daily row.
    Ties go to the label first in alphabetical order; rows without a weekday
    label count in the total but are never named.  Two small aggregations: per
    label, then over the labels.
    """
    per_label = daily.groupBy("day_of_week").agg(
        F.sum("total_trips").alias("trips"),
        F.avg("total_trips").alias("average"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
    )
    named = F.col("day_of_week").isNotNull()
    return per_label.agg(
        F.sum("trips").cast("bigint").alias("total_trips"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        _first_by("day_of_week", -F.col("trips"), F.col("day_of_week")).alias("busiest_day_of_week"),
        F.max(F.when(named, F.col("trips"))).cast("bigint").alias("busiest_day_trips"),
        _first_by("day_of_week", F.col("trips"), F.col("day_of_week")).alias("quietest_day_of_week"),
        F.min(F.when(named, F.col("trips"))).cast("bigint").alias("quietest_day_trips"),
        _first_by("day_of_week", -F.col("average"), F.col("day_of_week")).alias("top_average_day_of_week"),
        F.max(F.when(named, F.col("average"))).cast("double").alias("top_average_trips_per_day"),
    )


def daily_trips_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per date: its trips, those of the last ``days`` calendar days, and the change on the date so many days earlier.

    Dates without rows add nothing; a change on a missing date or on no trips is
    null.  The window runs over one row per date, not over rides.
    """
    dates = daily.where("trip_date IS NOT NULL").groupBy("trip_date").agg(F.sum("total_trips").alias("total_trips"))
    by_day = Window.orderBy(F.unix_date("trip_date"))
    earlier = F.col("week_earlier_trips")
    return (
        dates.withColumns(
            {
                "trips_7_days": F.sum("total_trips").over(by_day.rangeBetween(1 - days, 0)),
                "week_earlier_trips": F.sum("total_trips").over(by_day.rangeBetween(-days, -days)),
            }
        )
        .withColumn("change_pct", F.when(earlier != 0, 100.0 * (F.col("total_trips") - earlier) / earlier))
        .orderBy("trip_date")
    )


def weekend_share(weekend: DataFrame, daily: DataFrame, pattern: DataFrame) -> DataFrame:
    """Per weekend flag: its trips and share in the weekend table, beside the trips of the other two Gold tables.

    ``agrees`` compares with the daily table only; the pattern table leaves out rides without a weekday.
    """
    counted = [
        table.groupBy("is_weekend").agg(F.sum("total_trips").alias(name))
        for table, name in ((weekend, "total_trips"), (daily, "daily_trips"), (pattern, "pattern_trips"))
    ]
    joined = counted[0].join(counted[1], "is_weekend", "full").join(counted[2], "is_weekend", "full").fillna(0)
    everything = F.sum("total_trips").over(Window.partitionBy())
    return joined.select(
        "is_weekend",
        "total_trips",
        rounded_percentage(F.col("total_trips"), everything).alias("pct_of_trips"),
        "daily_trips",
        "pattern_trips",
        (F.col("total_trips") == F.col("daily_trips")).alias("agrees"),
    )
