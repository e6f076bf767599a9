"""Ride files from a staging folder into Bronze, each file once.

A file stream remembers which files it has seen, so a run takes only new ones.  All
waiting files become one Bronze load.  Lines that can't be read as a ride go, with their
text and their file's name, into the table of unreadable lines.

The load number is recorded before anything is written.  A run that was cut short is
thus repeated under the same number, and leaves out what it had finished.  A full refresh
replaces Bronze, but doesn't make the files new again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridestack.functions import timestamp_value
from ridestack.operators import refine
from ridestack.schemas import LOAD_ID, SOURCE_SCHEMA, STAGED_BATCH
from ridestack.sources.warehouse import BRONZE, UNREADABLE, TableVersion, Warehouse
from ridestack.streaming.feed import MAX_FILE_AGE, drain

_UNREADABLE_LINE = "_unreadable_line"
# An empty field is null and a quoted empty one is empty text.  The reader can only tell them
# apart if null has a text of its own; this character is reserved for uses like that.
_NULL = "￿"


def staged_rides(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the lines of all CSV files below ``folder``, with the file and, if it can't be read, the line's text.

    The files have a header with the seven source columns, and are complete when they
    appear.  Quoted text may hold commas, quotes (doubled) and line breaks.
    """
    schema = StructType([*SOURCE_SCHEMA.fields, StructField(_UNREADABLE_LINE, StringType())])
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "nullValue": _NULL,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _UNREADABLE_LINE,
        "pathGlobFilter": "*.csv",
        "recursiveFileLookup": True,
        "maxFileAge": MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).csv(folder).select("*", F.col("_metadata.file_path").alias("file"))


def ingest_staged_files(wh: Warehouse, folder: str, at: datetime | None, source_label: str) -> list[int]:
    """Load the files that no earlier run took into Bronze; returns the numbers of the new loads."""
    loads = []

    def load(batch: DataFrame, batch_id: int) -> None:
        bronze, before = wh.refreshed().require(BRONZE), wh.current(UNREADABLE)
        repeated = before is not None and before.absorbed_batch == batch_id
        number = before.last_load if repeated else wh.last_load() + 1
        if not repeated:
            path = before.path if before else wh.new_version_path(UNREADABLE)[1]
            taken = TableVersion(UNREADABLE, 1, path, last_load=number, absorbed_batch=batch_id)
            wh.update(BRONZE, last_load=number)
            wh.record(taken)
            before = taken
        target = f"{bronze.path}/{LOAD_ID}={number}"
        if not wh.is_complete(target):
            # Both tables are filled from one reading of the files.
            read = wh.scratch_path("staged-lines")
            batch.write.parquet(read)
            lines = wh.spark.read.schema(batch.schema).parquet(read)
            unreadable = F.col(_UNREADABLE_LINE).isNotNull()
            set_aside = lines.where(unreadable).select("file", F.col(_UNREADABLE_LINE).alias("line"), timestamp_value(at).alias("set_aside_at"))
            set_aside.write.mode("overwrite").parquet(f"{before.path}/{STAGED_BATCH}={batch_id}")
            rides = refine.bronze_ingest(lines.where(~unreadable).select(*SOURCE_SCHEMA.names), at, source_label)
            rides.write.mode("overwrite").parquet(target)
        loads.append(number)

    drain(staged_rides(wh.spark, folder), load, f"{wh.root}/_checkpoints/staged-files")
    return loads
