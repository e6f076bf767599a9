"""Declared schemas of every table the pipeline reads or writes.

Reading with a declared schema keeps jobs independent of schema inference,
makes empty partitioned tables readable, and fails fast when a source changes
type.  Column order matters: appends match columns by position.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMA = _schema(
    ("id", LongType()),
    ("date", DateType()),
    ("day", IntegerType()),
    ("day_of_week", StringType()),
    ("part_of_day", StringType()),
    ("pickup_geom", StringType()),
    ("dropoff_geom", StringType()),
)

LINEAGE_FIELDS = [
    StructField("_ingested_at", TimestampType(), True),
    StructField("_source", StringType(), True),
]

BRONZE_SCHEMA = StructType(SOURCE_SCHEMA.fields + LINEAGE_FIELDS)

# Bronze is stored partitioned by an increasing load number, so that the change
# feed can skip the initial load with a partition filter.
LOAD_ID = "_load_id"
BRONZE_STORED_SCHEMA = StructType(BRONZE_SCHEMA.fields + [StructField(LOAD_ID, LongType(), True)])

# Lines of staged files that are no rides, stored by the micro-batch that read them.
STAGED_BATCH = "_staged_batch"
UNREADABLE_LINES_SCHEMA = _schema(("file", StringType()), ("line", StringType()), ("set_aside_at", TimestampType()))

SILVER_SCHEMA = _schema(
    ("trip_id", LongType()),
    ("trip_date", DateType()),
    ("trip_year", IntegerType()),
    ("trip_month", IntegerType()),
    ("trip_day", IntegerType()),
    ("day_of_week", StringType()),
    ("part_of_day", StringType()),
    ("is_weekend", BooleanType()),
    ("part_of_day_order", IntegerType()),
    ("pickup_geom", StringType()),
    ("dropoff_geom", StringType()),
    ("bronze_ingested_at", TimestampType()),
    ("silver_transformed_at", TimestampType()),
)

# Silver is stored partitioned by trip date and by the feed micro-batch that
# wrote the rows (-1 for a full build); a replayed micro-batch then overwrites
# exactly its own partitions.
FEED_BATCH = "_feed_batch"
FULL_BUILD_BATCH = -1
SILVER_STORED_SCHEMA = StructType(SILVER_SCHEMA.fields + [StructField(FEED_BATCH, LongType(), True)])
SILVER_PARTITIONS = ("trip_date", FEED_BATCH)

DAILY_SUMMARY_SCHEMA = _schema(
    ("trip_date", DateType()),
    ("trip_year", IntegerType()),
    ("trip_month", IntegerType()),
    ("trip_day", IntegerType()),
    ("day_of_week", StringType()),
    ("is_weekend", BooleanType()),
    ("total_trips", LongType()),
    ("trips_morning", LongType()),
    ("trips_afternoon", LongType()),
    ("trips_evening", LongType()),
    ("trips_night", LongType()),
    ("gold_refreshed_at", TimestampType()),
)

HOURLY_PATTERN_SCHEMA = _schema(
    ("day_of_week", StringType()),
    ("part_of_day", StringType()),
    ("part_of_day_order", IntegerType()),
    ("is_weekend", BooleanType()),
    ("total_trips", LongType()),
    ("pct_of_day", DoubleType()),
    ("gold_refreshed_at", TimestampType()),
)

WEEKEND_VS_WEEKDAY_SCHEMA = _schema(
    ("is_weekend", BooleanType()),
    ("day_type", StringType()),
    ("nb_days", LongType()),
    ("total_trips", LongType()),
    ("avg_trips_per_day", LongType()),
    ("gold_refreshed_at", TimestampType()),
)

STORAGE_FILES_SCHEMA = _schema(
    ("file_id", LongType()),
    ("table_name", StringType()),
    ("file_path", StringType()),
    ("row_count", LongType()),
    ("size_bytes", LongType()),
    ("min_trip_date", DateType()),
    ("max_trip_date", DateType()),
    ("min_day_of_week", StringType()),
    ("max_day_of_week", StringType()),
    ("written_at", TimestampType()),
)


def column_names(schema: StructType) -> list[str]:
    """The field names of ``schema``, in order."""
    return [field.name for field in schema.fields]
