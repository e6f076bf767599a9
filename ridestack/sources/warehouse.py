"""Layered Parquet storage with atomic table replacement.

Every table lives in versioned folders ``<root>/<layer>/<table>/v000001``; a
small catalog table under ``<root>/_catalog`` records which version is
current and numbers the loads of Bronze.
Replacing a table writes a complete new version first and records it second,
so a reader never sees a half-written table, a crash leaves the previous
version current, and a job may read the very table it replaces (the daily
upsert does).  Appends go into the current version of a table.

Old versions are left in place for the operator to remove; the pipeline never
deletes data.  The design assumes one writer per warehouse at a time.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ridestack.schemas import (
    BRONZE_SCHEMA,
    BRONZE_STORED_SCHEMA,
    DAILY_SUMMARY_SCHEMA,
    HOURLY_PATTERN_SCHEMA,
    LINEAGE_FIELDS,
    LOAD_ID,
    SILVER_SCHEMA,
    SILVER_STORED_SCHEMA,
    SOURCE_SCHEMA,
    UNREADABLE_LINES_SCHEMA,
    WEEKEND_VS_WEEKDAY_SCHEMA,
    column_names,
)

BRONZE = "bronze.raw_taxi_rides"
SILVER = "silver.clean_taxi_rides"
DAILY = "gold.daily_trip_summary"
PATTERN = "gold.hourly_pattern"
WEEKEND = "gold.weekend_vs_weekday"
# Filled by staged files only, so not among the tables that every refresh builds.
UNREADABLE = "bronze.unreadable_lines"
GOLD_TABLES = (DAILY, PATTERN, WEEKEND)
ALL_TABLES = (BRONZE, SILVER, DAILY, PATTERN, WEEKEND)

# Stored schema (with partition columns) and public schema of each table.
_STORED = {
    BRONZE: BRONZE_STORED_SCHEMA,
    SILVER: SILVER_STORED_SCHEMA,
    DAILY: DAILY_SUMMARY_SCHEMA,
    PATTERN: HOURLY_PATTERN_SCHEMA,
    WEEKEND: WEEKEND_VS_WEEKDAY_SCHEMA,
    UNREADABLE: UNREADABLE_LINES_SCHEMA,
}
_PUBLIC = {
    BRONZE: BRONZE_SCHEMA,
    SILVER: SILVER_SCHEMA,
    DAILY: DAILY_SUMMARY_SCHEMA,
    PATTERN: HOURLY_PATTERN_SCHEMA,
    WEEKEND: WEEKEND_VS_WEEKDAY_SCHEMA,
    UNREADABLE: UNREADABLE_LINES_SCHEMA,
}

_CATALOG_SCHEMA = StructType(
    [
        # Entries are numbered in the order they were recorded; the latest entry
        # of a table names its current version.
        StructField("seq", LongType(), True),
        StructField("table_name", StringType(), True),
        StructField("version", LongType(), True),
        StructField("path", StringType(), True),
        StructField("recorded_at", TimestampType(), True),
        # Bronze only: the number of the latest load in the current version.
        StructField("last_load", LongType(), True),
        # Silver only: the Bronze load after which its change feed starts, and
        # the checkpoint folder that holds the feed position.
        StructField("feed_start_load", LongType(), True),
        StructField("feed_checkpoint", StringType(), True),
        # Daily Gold only: the last Silver feed batch the table includes.
        StructField("absorbed_batch", LongType(), True),
    ]
)


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session names it in spark.checkpoint.dir.

    A local session (one machine) without the setting gets a fresh temporary
    folder; any other session must name a shared folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder that all executors share")
        # The setting itself cannot change in a running session; the context remembers the folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridestack-shared-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


@dataclass(frozen=True)
class TableVersion:
    """One written version of a table and the bookkeeping recorded with it."""

    table_name: str
    version: int
    path: str
    last_load: int | None = None
    feed_start_load: int | None = None
    feed_checkpoint: str | None = None
    absorbed_batch: int | None = None


class Warehouse:
    """The five pipeline tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, TableVersion] | None = None
        self._seq = 0

    @classmethod
    def create(cls, spark: SparkSession, name: str = "warehouse") -> Warehouse:
        """A new, empty warehouse in a fresh folder below the session's shared folder."""
        return cls(spark, f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    # -- catalog -----------------------------------------------------------

    def _catalog(self) -> dict[str, TableVersion]:
        if self._versions is None:
            try:
                # One row per table reaches the driver, however long the catalog has grown.
                latest = F.max_by(F.struct("*"), "seq").alias("latest")
                rows = self.history().groupBy("table_name").agg(latest).select("latest.*").collect()
            except AnalysisException as error:
                if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                    raise
                rows = []
            self._seq = max((row.seq for row in rows), default=0)
            self._versions = {row.table_name: TableVersion(**{k: row[k] for k in TableVersion.__dataclass_fields__}) for row in rows}
        return self._versions

    def history(self) -> DataFrame:
        """Every catalog entry ever recorded, in the order of ``seq``."""
        return self.spark.read.schema(_CATALOG_SCHEMA).parquet(f"{self.root}/_catalog")

    def refreshed(self) -> Warehouse:
        """This warehouse with its catalog read anew, to see what other handles recorded."""
        self._versions = None
        return self

    def current(self, table: str) -> TableVersion | None:
        """The current version of ``table``, or None if it was never built."""
        return self._catalog().get(table)

    def require(self, table: str) -> TableVersion:
        """The current version of ``table``; fails if it was never built."""
        entry = self.current(table)
        if entry is None:
            raise LookupError(f"table {table} has not been built in {self.root}")
        return entry

    def record(self, *entries: TableVersion) -> None:
        """Make the given versions current, all in one catalog write."""
        versions = self._catalog()
        now = datetime.now(timezone.utc)
        rows = []
        for entry in entries:
            self._seq += 1
            fields = [getattr(entry, name) for name in TableVersion.__dataclass_fields__]
            rows.append((self._seq, *fields[:3], now, *fields[3:]))
        (
            self.spark.createDataFrame(rows, _CATALOG_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(f"{self.root}/_catalog")
        )
        for entry in entries:
            versions[entry.table_name] = entry

    def new_version_path(self, table: str) -> tuple[int, str]:
        """The number and a folder for the next version of ``table``.

        Every call names a new folder, so an attempt that failed is in no later one's way.
        """
        current = self.current(table)
        version = 1 if current is None else current.version + 1
        layer, name = table.split(".")
        return version, f"{self.root}/{layer}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def write_version(
        self, table: str, df: DataFrame, partition_by: tuple[str, ...] = (), **fields
    ) -> TableVersion:
        """Write ``df`` as a new complete version of ``table`` without making it current yet."""
        version, path = self.new_version_path(table)
        declared = df.select(*column_names(_STORED[table]))
        # Bronze keeps whatever further columns the source has; the other tables have fixed ones.
        writer = (df if table == BRONZE else declared).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return TableVersion(table, version, path, **fields)

    def publish(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = (), **fields) -> TableVersion:
        """Write ``df`` as a new complete version of ``table`` and make it current."""
        entry = self.write_version(table, df, partition_by, **fields)
        self.record(entry)
        return entry

    def repoint(self, table: str, path: str, **fields) -> TableVersion:
        """Make an already written folder the next version of ``table``, keeping its other fields."""
        version, _ = self.new_version_path(table)
        previous = self.current(table)
        carried = {} if previous is None else {k: getattr(previous, k) for k in ("last_load", "feed_start_load", "feed_checkpoint", "absorbed_batch")}
        carried.update(fields)
        entry = TableVersion(table, version, path, **carried)
        self.record(entry)
        return entry

    def update(self, table: str, **fields) -> TableVersion:
        """Change the bookkeeping fields of the current version of ``table``."""
        entry = replace(self.require(table), **fields)
        self.record(entry)
        return entry

    # -- reading -----------------------------------------------------------

    def read_version(self, entry: TableVersion, stored: bool = False) -> DataFrame:
        """One version of a table, recorded or not; with ``stored`` its storage columns too."""
        schema, public = _STORED[entry.table_name], _PUBLIC[entry.table_name]
        if entry.table_name == BRONZE:
            public = self._bronze_schema(entry)
            schema = StructType([*public.fields, schema[LOAD_ID]])
        df = self.spark.read.schema(schema).parquet(entry.path)
        return df if stored else df.drop(LOAD_ID) if entry.table_name == BRONZE else df.select(*column_names(public))

    def _bronze_schema(self, entry: TableVersion) -> StructType:
        """Bronze's columns with those beyond the declared ones, which only the full load can have."""
        try:
            given = self.spark.read.parquet(f"{entry.path}/{LOAD_ID}=0").schema
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            # A full load without rows leaves no files.
            return BRONZE_SCHEMA
        others = [field for field in given.fields if field.name not in BRONZE_SCHEMA.names]
        return StructType([*SOURCE_SCHEMA.fields, *others, *LINEAGE_FIELDS])

    def read_stored(self, table: str) -> DataFrame:
        """The current version with its storage columns (load and feed-batch numbers)."""
        return self.read_version(self.require(table), stored=True)

    def read(self, table: str) -> DataFrame:
        """The current version of ``table`` in its public column order."""
        return self.read_version(self.require(table))

    def last_load(self) -> int | None:
        """The number of the latest load in the current Bronze version."""
        entry = self.current(BRONZE)
        return None if entry is None else entry.last_load

    def is_complete(self, folder: str) -> bool:
        """Whether a write into ``folder`` has finished, by the marker that Spark leaves."""
        store, marker = self._stored_path(f"{folder}/_SUCCESS")
        return store.exists(marker)

    def move(self, folder: str, target: str) -> None:
        """Move a written folder of this warehouse to ``target``, which doesn't exist yet."""
        (store, source), (_, goal) = self._stored_path(folder), self._stored_path(target)
        if store.exists(goal) or not store.rename(source, goal):
            raise OSError(f"could not move {folder} to {target}")

    def _stored_path(self, path: str):
        """The file system of ``path`` and the path as that file system takes it."""
        context = self.spark.sparkContext
        stored = context._jvm.org.apache.hadoop.fs.Path(path)
        return stored.getFileSystem(context._jsc.hadoopConfiguration()), stored

    def scratch_path(self, purpose: str) -> str:
        """A fresh folder below the root for a job's own outputs and checkpoints."""
        return f"{self.root}/_work/{purpose}-{uuid.uuid4().hex[:12]}"


def table_label(table: str) -> tuple[str, str]:
    """(LAYER, TABLE) in upper case, as the row-count reports print them."""
    layer, name = table.split(".")
    return layer.upper(), name.upper()
