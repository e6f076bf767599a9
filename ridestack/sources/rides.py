"""Source readers with declared schemas.

A folder of source tables holds one Parquet dataset per table, named
``<table>.parquet``.  Every reader declares its schema, so that a source whose
types drift fails at read time instead of leaking into Bronze.  Columns that the
rides have beyond the declared ones are read as stored.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridestack.schemas import BRONZE_SCHEMA, SOURCE_SCHEMA, STORAGE_FILES_SCHEMA


def table_path(data_dir: str, table: str) -> str:
    """The Parquet dataset of ``table`` inside a folder of source tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_rides(spark: SparkSession, data_dir: str, table: str = "taxi_rides", further_columns: bool = True) -> DataFrame:
    """The source snapshot of rides: the seven declared columns, every one nullable.

    Any others follow.  As newer files may have more of them, this opens every file before
    the query starts; jobs that need none turn ``further_columns`` off.  Fails if a declared column is missing.
    """
    path = table_path(data_dir, table)
    try:
        stored = spark.read.option("mergeSchema", further_columns).parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # A table without files has no rows and no further columns.
        stored = SOURCE_SCHEMA
    declared, given = ({name.lower() for name in schema.names} for schema in (SOURCE_SCHEMA, stored))
    if missing := declared - given:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    if not further_columns:
        return spark.read.schema(SOURCE_SCHEMA).parquet(path)
    others = [field for field in stored.fields if field.name.lower() not in declared]
    return spark.read.schema(StructType(SOURCE_SCHEMA.fields + others)).parquet(path)


def read_appends(spark: SparkSession, data_dir: str, table: str = "ride_appends") -> DataFrame:
    """Rides delivered by later loads, already in Bronze's nine-column shape."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path(data_dir, table))


def read_storage_files(spark: SparkSession, data_dir: str, table: str = "storage_files") -> DataFrame:
    """File-level metadata of stored tables: one row per data file."""
    return spark.read.schema(STORAGE_FILES_SCHEMA).parquet(table_path(data_dir, table))


def read_as_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A source table with the schema its files carry, for schema checks and profiles."""
    return spark.read.parquet(table_path(data_dir, table))
