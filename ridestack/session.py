"""A SparkSession configured for the pipeline.

Production sessions come from the cluster; this helper is for local runs and
tests.  It turns on adaptive execution (coalescing small shuffle partitions and
splitting skewed ones, which the Silver rebalance relies on), pins the session
time zone to UTC, and keeps the web UI off.  The shared folder
``spark.checkpoint.dir`` is left as the environment sets it and only filled in
when it is missing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridestack.sources.warehouse import shared_folder

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A local session with the pipeline's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("ridestack")
    settings = dict(DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_folder(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
