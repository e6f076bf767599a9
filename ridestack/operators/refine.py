"""From source rows to Bronze and Silver.

Bronze keeps every source row and column unchanged and adds two lineage
columns.  Silver keeps the Bronze rows that have a trip date and both
geometries, renames the columns, normalises the two labels and derives the
calendar parts and flags.  The same conformation serves the full build and the
incremental feed, so the two can differ only by the gate.

All steps are narrow (no shuffle) and keep duplicates: nothing deduplicates
rides delivered twice.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.functions import calendar_parts, normalize_label, part_of_day_order, timestamp_value, weekend_flag
from ridestack.schemas import BRONZE_SCHEMA, LOAD_ID, SILVER_SCHEMA, SOURCE_SCHEMA, column_names

# Columns that a Silver row must have; a null in any of them rejects the row.
GATE_COLUMNS = ("date", "pickup_geom", "dropoff_geom")


def bronze_ingest(source: DataFrame, at: datetime | None, source_label: str) -> DataFrame:
    """Source rows unchanged, plus ``_ingested_at`` = at and ``_source`` = source_label.

    The declared columns come first, then any others the source has.
    """
    declared = column_names(SOURCE_SCHEMA)
    others = [name for name in source.columns if name.lower() not in declared]
    if taken := {name.lower() for name in others} & {*column_names(BRONZE_SCHEMA), LOAD_ID}:
        raise ValueError(f"the source has columns with names that Bronze needs itself: {', '.join(sorted(taken))}")
    return source.select(
        *declared,
        *(F.col(f"`{name.replace('`', '``')}`") for name in others),
        timestamp_value(at).alias("_ingested_at"),
        F.lit(source_label).cast("string").alias("_source"),
    )


def _passes_gate(columns: tuple[str, ...] = GATE_COLUMNS) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return condition


def quality_gate(bronze: DataFrame, required: tuple[str, ...] = GATE_COLUMNS) -> DataFrame:
    """Rows whose required columns are all non-null; empty or odd text passes."""
    return bronze.where(_passes_gate(required))


def gate_rejects(bronze: DataFrame, required: tuple[str, ...] = GATE_COLUMNS) -> DataFrame:
    """The Bronze rows the gate drops, all nine columns unchanged."""
    return bronze.where(~_passes_gate(required)).select(*column_names(BRONZE_SCHEMA))


def silver_conform(bronze: DataFrame, at: datetime | None) -> DataFrame:
    """The thirteen Silver columns from Bronze-shaped rows, with no filtering."""
    day_of_week = normalize_label("day_of_week")
    part_of_day = normalize_label("part_of_day")
    year, month = calendar_parts("date")
    return bronze.select(
        F.col("id").alias("trip_id"),
        F.col("date").alias("trip_date"),
        year.alias("trip_year"),
        month.alias("trip_month"),
        F.col("day").alias("trip_day"),
        day_of_week.alias("day_of_week"),
        part_of_day.alias("part_of_day"),
        weekend_flag(day_of_week).alias("is_weekend"),
        part_of_day_order(part_of_day).alias("part_of_day_order"),
        F.col("pickup_geom"),
        F.col("dropoff_geom"),
        F.col("_ingested_at").alias("bronze_ingested_at"),
        timestamp_value(at).alias("silver_transformed_at"),
    )


def silver_build(bronze: DataFrame, at: datetime | None, gate: bool = True) -> DataFrame:
    """Gate, then conform: the full Silver table from Bronze."""
    return silver_conform(quality_gate(bronze) if gate else bronze, at)


def _as_date(value: str | date) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def date_range_filter(silver: DataFrame, start: str | date, end: str | date, column: str = "trip_date") -> DataFrame:
    """Rows with start <= date <= end, both ends included; a null date never matches.

    On a table partitioned by the date this becomes a partition filter, so only
    the folders of the range are listed and read.
    """
    return silver.where(F.col(column).between(_as_date(start), _as_date(end)))


SILVER_COLUMNS = column_names(SILVER_SCHEMA)
