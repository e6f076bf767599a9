"""Counts, profiles and data-quality findings over the layers.

Every audit is a single pass with partial aggregation, so hot dates or trip
ids cost no more than any other group: the shuffle carries one row per group
and task.  Nothing is collected to the driver.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.functions import calendar_day_name, utc_date
from ridestack.functions.labels import PART_OF_DAY_ORDER, WEEKDAY_NAMES
from ridestack.operators.refine import quality_gate

# Bronze columns whose nulls the pre-cleaning audit counts (the day is not audited).
NULL_AUDIT_COLUMNS = ("id", "date", "day_of_week", "part_of_day", "pickup_geom", "dropoff_geom")

# Silver columns that identify a version of a ride; the two audit stamps are left out.
RIDE_VERSION_COLUMNS = (
    "trip_id",
    "trip_date",
    "trip_year",
    "trip_month",
    "trip_day",
    "day_of_week",
    "part_of_day",
    "is_weekend",
    "part_of_day_order",
    "pickup_geom",
    "dropoff_geom",
)

# Free-text geometry columns; the duplicate audit compares them by fingerprint.
GEOMETRY_COLUMNS = ("pickup_geom", "dropoff_geom")


def _rows() -> Column:
    return F.count(F.lit(1))


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``; an empty table gives 0."""
    return df.agg(_rows().alias("total_rows"))


def ingest_audit(bronze: DataFrame) -> DataFrame:
    """One row: total rows and the earliest and latest ingestion stamps."""
    return bronze.agg(
        _rows().alias("total_rows"),
        F.min("_ingested_at").alias("first_ingested"),
        F.max("_ingested_at").alias("last_ingested"),
    )


def null_audit(bronze: DataFrame, columns: Iterable[str] = NULL_AUDIT_COLUMNS) -> DataFrame:
    """One row: total rows and, per audited column, the rows where it is null."""
    return bronze.agg(
        _rows().alias("total_rows"),
        *[F.count_if(F.col(name).isNull()).alias(f"null_{name}") for name in columns],
    )


def silver_profile(silver: DataFrame) -> DataFrame:
    """One row: rows, distinct years, date range and distinct stored labels.

    Distinct counts skip nulls and compare labels exactly as stored.
    """
    return silver.agg(
        _rows().alias("total_rows"),
        F.count_distinct("trip_year").alias("nb_years"),
        F.min("trip_date").alias("earliest_date"),
        F.max("trip_date").alias("latest_date"),
        F.count_distinct("day_of_week").alias("nb_days_of_week"),
        F.count_distinct("part_of_day").alias("nb_parts_of_day"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, rows and nulls.

    All columns are counted in one scan; the single aggregated row is then
    turned into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        _rows().alias("total_rows"),
        *[F.count_if(df[field.name].isNull()).alias(f"nulls_{i}") for i, field in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"nulls_{i}").alias("null_count"),
            )
            for i, field in enumerate(fields)
        ]
    )
    return counts.select("total_rows", F.inline(entries)).select(
        "position", "column_name", "data_type", "total_rows", "null_count"
    )


def preview(df: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` rows of a table, all columns unchanged, to eyeball its contents."""
    return df.limit(n)


def duplicate_ride_audit(silver: DataFrame) -> DataFrame:
    """Trip ids held by two or more Silver rows, with the number of distinct versions.

    Versions compare the eleven ride columns exactly, nulls equal, so an exact
    redelivery adds a copy but no version.  Ids are counted first, and only the
    rows of repeated ones are shuffled whole.  The versions are grouped before the
    ids, which spreads a hot trip id over many tasks.
    """
    repeated = silver.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(_rows().alias("copies")).where(F.col("copies") >= 2)
    versions = silver.join(repeated, "trip_id", "left_semi").groupBy(*RIDE_VERSION_COLUMNS).agg(_rows().alias("copies"))
    return versions.groupBy("trip_id").agg(F.sum("copies").alias("copies"), _rows().alias("distinct_versions"))


def weekday_label_mismatch(silver: DataFrame) -> DataFrame:
    """Rows whose weekday label differs, as exact text, from their date's calendar weekday."""
    calendar = calendar_day_name("trip_date")
    return (
        silver.where(F.col("trip_date").isNotNull() & F.col("day_of_week").isNotNull())
        .where(F.col("day_of_week") != calendar)
        .groupBy("trip_date", "day_of_week")
        .agg(_rows().alias("rows"))
        .select("trip_date", "day_of_week", calendar.alias("calendar_day_of_week"), "rows")
    )


def trip_day_mismatch(silver: DataFrame) -> DataFrame:
    """Per trip date: Silver rows whose day of month is missing or differs from the date's own day.

    The day comes from the feed separately from the date and is kept as given,
    so a wrong day splits a date over several daily summary rows.  Only dates
    with at least one such row are reported.
    """
    day_of_date = F.dayofmonth("trip_date")
    missing = F.col("trip_day").isNull()
    wrong = F.col("trip_day").isNotNull() & (F.col("trip_day") != day_of_date)
    return (
        silver.where(F.col("trip_date").isNotNull() & (missing | wrong))
        .groupBy("trip_date")
        .agg(F.count_if(missing).alias("null_day_rows"), F.count_if(wrong).alias("wrong_day_rows"))
    )


def load_history(loads: DataFrame) -> DataFrame:
    """Per load (_ingested_at, _source): rows, undated rows and the trip dates it touched."""
    return (
        loads.groupBy("_ingested_at", "_source")
        .agg(
            _rows().alias("rows"),
            F.count_if(F.col("date").isNull()).alias("null_date_rows"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
            F.count_distinct("date").alias("nb_dates"),
        )
        .orderBy("_ingested_at", "_source")
    )


def approx_distinct_trips_per_day(silver: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per dated Silver row group: exact rows and a HyperLogLog++ estimate of distinct trip ids.

    The sketch has a fixed size per date whatever the number of rides, and
    partial sketches merge across tasks, so this stays cheap at any scale.  A
    date without non-null ids estimates 0.
    """
    return (
        silver.where(F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(
            _rows().alias("rows"),
            F.approx_count_distinct("trip_id", rsd=relative_error).cast("double").alias("approx_distinct_trips"),
        )
    )


def silver_reconciliation(incremental_silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per trip date, Silver rows built by ungated increments against a gated rebuild.

    The rebuilt side needs only counts, so it is counted from Bronze through
    the gate without materialising a second Silver.  Both sides go through one
    aggregation over their union, so a null date is matched like any other.
    """
    built = incremental_silver.select("trip_date", F.lit(1).alias("inc"), F.lit(0).alias("reb"))
    rebuilt = quality_gate(bronze).select(F.col("date").alias("trip_date"), F.lit(0).alias("inc"), F.lit(1).alias("reb"))
    return (
        built.unionByName(rebuilt)
        .groupBy("trip_date")
        .agg(F.sum("inc").cast("bigint").alias("incremental_rows"), F.sum("reb").cast("bigint").alias("rebuilt_rows"))
        .withColumn("difference", F.col("incremental_rows") - F.col("rebuilt_rows"))
    )


def table_row_counts(tables: Iterable[tuple[tuple[str, ...], DataFrame]], label_columns: tuple[str, ...]) -> DataFrame:
    """One row per table: its labels and ``nb_rows``; an empty table gives 0.

    Counting a stored Parquet table reads only file footers.
    """
    counts = [
        df.agg(_rows().alias("nb_rows")).select(
            *[F.lit(value).alias(name) for name, value in zip(label_columns, labels)], "nb_rows"
        )
        for labels, df in tables
    ]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


def gold_freshness(gold_tables: Iterable[tuple[str, DataFrame]], silver: DataFrame) -> DataFrame:
    """Per Gold table: its latest refresh stamp, Silver's latest stamp and whether it is stale.

    Silver's latest stamp is a scalar subquery, evaluated once on the cluster.
    A table is stale when its stamp is earlier than Silver's, or when it has none.
    """
    silver_latest = silver.select(F.max("silver_transformed_at")).scalar()
    stamps = [
        df.agg(F.max("gold_refreshed_at").alias("gold_refreshed_at")).select(
            F.lit(name).alias("table_name"), "gold_refreshed_at"
        )
        for name, df in gold_tables
    ]
    result = stamps[0]
    for other in stamps[1:]:
        result = result.unionByName(other)
    refreshed = F.col("gold_refreshed_at")
    return result.select(
        "table_name",
        "gold_refreshed_at",
        silver_latest.alias("silver_latest"),
        F.when(refreshed.isNull(), F.lit(True)).otherwise(F.coalesce(refreshed < silver_latest, F.lit(False))).alias(
            "is_stale"
        ),
    )


def late_arrivals(loads: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per load (_ingested_at, _source): how many rides arrived late, and how late.

    A dated ride is late when its trip date is more than ``grace_days`` before
    the UTC day of its load.  Late rides change
    the counts of dates whose summaries were already published, which is why
    the daily summary is recomputed per touched date rather than appended to.
    """
    lateness = F.datediff(utc_date("_ingested_at"), F.col("date"))
    late = lateness > F.lit(grace_days)
    return (
        loads.groupBy("_ingested_at", "_source")
        .agg(
            _rows().alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.count_distinct(F.when(late, F.col("date"))).alias("late_dates"),
            F.max(lateness).alias("max_lateness_days"),
        )
        .orderBy("_ingested_at", "_source")
    )


def unknown_label_audit(silver: DataFrame) -> DataFrame:
    """Stored weekday and part-of-day labels outside the known names, with their row counts.

    One row per (column_name, label); a null label is reported as its own row.
    Rows with such labels fall in no bucket of the daily summary and sort as 0
    in the pattern table.  One pass: each row yields its two labels, which are
    filtered and counted with partial aggregation.
    """
    parts = [label for label, _ in PART_OF_DAY_ORDER]
    labels = F.array(
        F.struct(F.lit("day_of_week").alias("column_name"), F.col("day_of_week").alias("label"), F.lit(list(WEEKDAY_NAMES)).alias("known")),
        F.struct(F.lit("part_of_day").alias("column_name"), F.col("part_of_day").alias("label"), F.lit(parts).alias("known")),
    )
    return (
        silver.select(F.inline(labels))
        .where(F.col("label").isNull() | ~F.array_contains(F.col("known"), F.col("label")))
        .groupBy("column_name", "label")
        .agg(_rows().alias("rows"))
    )


# Patterns of the geometry audit, applied to upper-cased text with any
# "SRID=<n>;" prefix removed, in this order; the first match names the kind.
SRID_PREFIX = r"^\s*SRID=\d+;"
GEOMETRY_KINDS = (
    ("blank", r"^\s*$"),
    ("empty_point", r"^\s*POINT\s*EMPTY\s*$"),
    ("origin_point", r"^\s*POINT\s*\(\s*-?0+(\.0+)?\s+-?0+(\.0+)?\s*\)\s*$"),
    ("point", r"^\s*POINT\s*\("),
    ("linestring", r"^\s*LINESTRING"),
)


def _geometry_kind(text: Column) -> Column:
    body = F.regexp_replace(F.upper(text), SRID_PREFIX, "")
    kind = F.when(text.isNull(), F.lit("null"))
    for name, pattern in GEOMETRY_KINDS:
        kind = kind.when(body.rlike(pattern), F.lit(name))
    return kind.otherwise(F.lit("other"))


def geometry_audit(bronze: DataFrame) -> DataFrame:
    """Per geometry column and kind of text: rows, rows with an SRID prefix, and the longest text.

    The quality gate rejects only null geometry, so this shows what else it
    lets into Silver: blank text, empty points, points at the origin, lines
    instead of points, SRID-prefixed text.  One pass with partial aggregation.
    """
    columns = F.array(
        *[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text")) for name in GEOMETRY_COLUMNS]
    )
    text = F.col("text")
    return (
        bronze.select(F.inline(columns))
        .groupBy("column_name", _geometry_kind(text).alias("kind"))
        .agg(
            _rows().alias("rows"),
            F.count_if(F.upper(text).rlike(SRID_PREFIX)).alias("srid_prefixed_rows"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
