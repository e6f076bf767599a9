"""The Bronze change feed and the incremental Silver load.

Bronze is an append-only Parquet dataset partitioned by load number.  The
change feed is a file stream over it with a declared schema; a partition filter
``_load_id > after_load`` leaves out the loads that a full build already took,
and the checkpoint remembers which files were delivered, so each appended row
is delivered once across stops and restarts.

The incremental load writes each micro-batch into Silver's partition folders
``trip_date=.../_feed_batch=<batch id>/`` with dynamic partition overwrite.  A
micro-batch that is replayed after a crash between its write and its commit
replaces exactly the folders it wrote the first time, so nothing is doubled.

Runs use ``trigger(availableNow=True)``: the caller (an hourly scheduler) starts
a run, the stream drains everything that arrived, and the run ends.  One run at
a time per checkpoint.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridestack.operators.refine import silver_build
from ridestack.schemas import (
    BRONZE_SCHEMA,
    BRONZE_STORED_SCHEMA,
    FEED_BATCH,
    LOAD_ID,
    SILVER_PARTITIONS,
    SILVER_STORED_SCHEMA,
    column_names,
)


# The file source skips files this much older than the newest one.  No file is:
# copied or restored files can carry times back to 1970, so the limit is longer.
MAX_FILE_AGE = "40000d"


def bronze_change_feed(
    spark: SparkSession, bronze_path: str, after_load: int, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the Bronze rows of loads numbered above ``after_load``.

    Load 0, the full load, is never listed, so the feed's log holds appended files only.
    """
    reader = spark.readStream.schema(BRONZE_STORED_SCHEMA).option("maxFileAge", MAX_FILE_AGE).option("basePath", bronze_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{bronze_path}/{LOAD_ID}=[1-9]*").where(F.col(LOAD_ID) > F.lit(after_load))


def drain(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler`` on every micro-batch until the stream has caught up, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class SilverAppender:
    """foreachBatch handler: conform a micro-batch of Bronze rows and write it into the folder that ``silver_path`` names."""

    def __init__(self, silver_path: Callable[[], str], gate: bool, at: datetime | None):
        self.silver_path = silver_path
        self.gate = gate
        self.at = at
        self.batches: list[int] = []

    def rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The Silver rows of one micro-batch, tagged with its batch number."""
        return silver_build(batch, self.at, gate=self.gate).withColumn(FEED_BATCH, F.lit(batch_id).cast("bigint"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.rows(batch, batch_id)
        # Each date is a file of its own, so even a load that one task could read is written faster by several.
        cores = batch.sparkSession.sparkContext.defaultParallelism
        (
            (rows.repartition(cores, "trip_date") if batch.rdd.getNumPartitions() <= 1 else rows.hint("rebalance", "trip_date"))
            .select(*column_names(SILVER_STORED_SCHEMA))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*SILVER_PARTITIONS)
            .parquet(self.silver_path())
        )
        self.batches.append(batch_id)


def deliver_change_feed(
    spark: SparkSession,
    bronze_path: str,
    after_load: int,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery | None:
    """Deliver the change feed into a Parquet folder with the exactly-once file sink.

    Without ``every`` the feed drains what has arrived and stops.  With it the
    feed keeps running, delivering new loads at that interval, and the running
    query is returned for the caller to stop.
    """
    feed = bronze_change_feed(spark, bronze_path, after_load).select(*column_names(BRONZE_SCHEMA))
    writer = feed.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None
