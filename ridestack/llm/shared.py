"""Tables written once to the session's shared folder, so later steps reread them.

Writing cuts the lineage: when an executor is lost, only the step at hand is
run again, not everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.sources.warehouse import shared_folder

BROADCAST_ROWS = 2_000_000


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, stored in the shared folder and read back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Marks a stored table for broadcast if it has at most BROADCAST_ROWS rows; else the join is left to Spark.

    For narrow tables of numbers, so that this many rows take some 32 MB.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def only_kept(docs: DataFrame, digest: Column, decisions: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decisions`` drops, with all their columns.

    ``decisions`` has ``doc_id``, the ``digest`` of the text and ``kept``; documents it
    doesn't name stay.  Of rows with the same ``doc_id`` and text that it keeps, one
    stays.  Only those are shuffled as a whole; the others stay where they are while
    the rows to drop are few enough to send to every task.
    """
    named = decisions.groupBy(F.col("doc_id").alias("named_id"), F.col("digest").alias("named_digest")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    named = written(named.where(~F.col("kept") | (F.col("copies") > 1)).drop("copies"), "rows-to-drop")
    # The columns travel in one, so that none can clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), digest.alias("own_digest"))
    same = F.col("own_id").eqNullSafe(F.col("named_id")) & (F.col("own_digest") == F.col("named_digest"))
    stay = rows.join(broadcast_if_small(named), same, "left_anti")
    listed_twice = named.where("kept")
    if not listed_twice.isEmpty():
        again = rows.join(broadcast_if_small(listed_twice), same, "left_semi").dropDuplicates(["own_id", "own_digest"])
        stay = stay.unionAll(again)
    return stay.select("row.*")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
