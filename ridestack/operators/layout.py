"""Clustered rewrites and file-layout metrics.

A table clustered on (trip_date, day_of_week) keeps nearby keys in the same
files, so a date-range scan skips most files by their min/max bounds.  The
rewrite range-partitions the rows on the key plus a per-row hash (so one hot
key is spread over several tasks instead of one) and sorts each file by the key.

The metrics describe a table by the closed key range of each file.  They are
computed from running counts over the distinct range ends rather than by
comparing every pair of files:

* a file overlaps ``#(lower ends <= its upper end) - #(upper ends < its lower end) - 1`` others;
* the number of files covering a key ``t`` is ``#(lower <= t) - #(upper < t)``,
  and over any range it peaks at one of the range ends.

Running counts are windows partitioned by table and date, plus one window over
the per-date totals of each table; their sizes are bounded by the number of
distinct key values, never by the number of rides.  Keys compare by date
first, then weekday text in binary order.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CLUSTER_KEYS = ("trip_date", "day_of_week")
# Blocks of days whose depths are worked out beforehand have up to two to this power
# days, so that two of them cover any range of dates.
LONGEST_BLOCK = 21


def cluster_rows(
    df: DataFrame,
    keys: tuple[str, ...] = CLUSTER_KEYS,
    partition_columns: tuple[str, ...] = (),
    spread: Column | None = None,
) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, ready to be written as a clustered copy.

    ``spread`` is an extra range key that splits a single hot key value over
    several ranges.  It must be the same when a lost task is recomputed; the
    default hashes the row's content, and ``row_spread`` (for a DataFrame read
    straight from files) also tells identical copies apart.  Each task sorts by
    the folder-partition columns first and then by the keys, which is the order
    the partitioned writer needs, so it adds no sort of its own.
    """
    if spread is None:
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
    order = list(partition_columns) + [k for k in keys if k not in partition_columns]
    return df.repartitionByRange(*[F.col(k) for k in keys], spread).sortWithinPartitions(*order)


def row_spread() -> Column:
    """A hash of each row's file and position in it: distinct even for identical rows, stable on re-reads."""
    return F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def stored_file_ranges(stored: DataFrame, table_name: str) -> DataFrame:
    """One row per data file of a stored table, in the shape of a storage listing.

    Reads only the key columns and Spark's file metadata, not the ride data.
    """
    meta = F.col("_metadata")
    return (
        stored.select(
            meta.getField("file_path").alias("file_path"),
            meta.getField("file_size").alias("size_bytes"),
            meta.getField("file_modification_time").alias("written_at"),
            "trip_date",
            "day_of_week",
        )
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max("size_bytes").alias("size_bytes"),
            F.min("trip_date").alias("min_trip_date"),
            F.max("trip_date").alias("max_trip_date"),
            F.min("day_of_week").alias("min_day_of_week"),
            F.max("day_of_week").alias("max_day_of_week"),
            F.max("written_at").alias("written_at"),
        )
        .select(
            F.xxhash64("file_path").alias("file_id"),
            F.lit(table_name).alias("table_name"),
            "file_path",
            "row_count",
            "size_bytes",
            "min_trip_date",
            "max_trip_date",
            "min_day_of_week",
            "max_day_of_week",
            "written_at",
        )
    )


def stored_sizes(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Per Parquet folder, by its last name: rows, data files and their bytes.

    Lists the files without opening them; rows come from their footers.
    """
    if not folders:
        return spark.createDataFrame([], "folder string, files bigint, size_bytes bigint, nb_rows bigint")
    names = "|".join(re.escape(folder.rsplit("/", 1)[-1]) for folder in folders)
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folders)
    files = listing.select(F.regexp_extract("path", f"/({names})/", 1).alias("folder"), "length")
    # No stored column is asked for, so that only the number of rows is read.
    stored = spark.read.schema("no_column int").option("recursiveFileLookup", True).parquet(*folders)
    rows = stored.groupBy(F.regexp_extract("_metadata.file_path", f"/({names})/", 1).alias("folder")).agg(F.count("*").alias("nb_rows"))
    sizes = files.groupBy("folder").agg(F.count("*").alias("files"), F.sum("length").alias("size_bytes"))
    return sizes.join(rows, "folder", "left")


def _takes_part() -> Column:
    return (
        F.col("min_trip_date").isNotNull()
        & F.col("max_trip_date").isNotNull()
        & F.col("min_day_of_week").isNotNull()
        & F.col("max_day_of_week").isNotNull()
    )


def _ranges(files: DataFrame) -> DataFrame:
    return files.where(_takes_part()).select(
        "table_name",
        "file_id",
        F.col("min_trip_date").alias("lo_date"),
        F.col("min_day_of_week").alias("lo_day"),
        F.col("max_trip_date").alias("hi_date"),
        F.col("max_day_of_week").alias("hi_day"),
    )


def key_coverage(files: DataFrame) -> DataFrame:
    """Per table and distinct range end ``(d, w)``: ends there and running counts.

    Columns: table_name, d, w, n_lo, n_hi, lo_upto (lower ends <= the key),
    hi_before (upper ends < the key) and coverage = lo_upto - hi_before, the
    number of files whose range contains the key.
    """
    ranges = _ranges(files)
    ends = (
        ranges.select("table_name", F.col("lo_date").alias("d"), F.col("lo_day").alias("w"), F.lit(1).alias("lo"), F.lit(0).alias("hi"))
        .unionByName(
            ranges.select("table_name", F.col("hi_date").alias("d"), F.col("hi_day").alias("w"), F.lit(0).alias("lo"), F.lit(1).alias("hi"))
        )
        .groupBy("table_name", "d", "w")
        .agg(F.sum("lo").cast("bigint").alias("n_lo"), F.sum("hi").cast("bigint").alias("n_hi"))
    )
    # Counts of ends on earlier dates: one row per table and date, so the
    # table-wide window runs over calendar days, not over files.
    per_date = ends.groupBy("table_name", "d").agg(F.sum("n_lo").alias("day_lo"), F.sum("n_hi").alias("day_hi"))
    earlier = Window.partitionBy("table_name").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select(
        "table_name",
        "d",
        F.coalesce(F.sum("day_lo").over(earlier), F.lit(0)).alias("lo_before_day"),
        F.coalesce(F.sum("day_hi").over(earlier), F.lit(0)).alias("hi_before_day"),
    )
    within_day = Window.partitionBy("table_name", "d").orderBy("w").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ends.join(offsets, ["table_name", "d"])
        .select(
            "table_name",
            "d",
            "w",
            "n_lo",
            "n_hi",
            (F.col("lo_before_day") + F.sum("n_lo").over(within_day)).cast("bigint").alias("lo_upto"),
            (F.col("hi_before_day") + F.sum("n_hi").over(within_day) - F.col("n_hi")).cast("bigint").alias("hi_before"),
        )
        .withColumn("coverage", F.col("lo_upto") - F.col("hi_before"))
    )


def clustering_report(files: DataFrame) -> DataFrame:
    """Per table: files, constant files, mean overlaps and the deepest key.

    A file takes part when its four bounds are non-null.  ``avg_overlaps`` is
    null and ``max_depth`` 0 when no file of the table takes part.
    """
    per_table = files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count_if(
            _takes_part()
            & (F.col("min_trip_date") == F.col("max_trip_date"))
            & (F.col("min_day_of_week") == F.col("max_day_of_week"))
        ).alias("constant_files"),
        F.count_if(_takes_part()).alias("taking_part"),
    )
    coverage = key_coverage(files).groupBy("table_name").agg(
        F.sum(F.col("n_hi") * F.col("lo_upto")).alias("lo_before_ends"),
        F.sum(F.col("n_lo") * F.col("hi_before")).alias("hi_before_starts"),
        F.max("coverage").alias("max_depth"),
    )
    taking_part = F.col("taking_part")
    overlaps = F.col("lo_before_ends") - F.col("hi_before_starts") - taking_part
    return per_table.join(coverage, "table_name", "left").select(
        "table_name",
        "file_count",
        "constant_files",
        F.when(taking_part > 0, overlaps / taking_part).cast("double").alias("avg_overlaps"),
        F.coalesce(F.col("max_depth"), F.lit(0)).cast("bigint").alias("max_depth"),
    )


def file_depths(files: DataFrame) -> DataFrame:
    """Per taking-part file: the most files that share one key inside its range.

    The deepest key inside a range is one of the range ends inside it.  On a
    file's first and last day only the ends within its weekday bounds count;
    on the days strictly between, every end counts.  Those days are covered by two
    blocks of 1, 2, 4, ... days whose maxima are worked out beforehand, so a long
    range costs no more than a short one.  Days without a range end are left out.
    """
    coverage = key_coverage(files).select("table_name", "d", "w", "coverage")
    day_max = coverage.groupBy("table_name", "d").agg(F.max("coverage").alias("coverage"))
    ranges = _ranges(files)
    d, w = F.col("d"), F.col("w")
    first_day = (
        ranges.withColumn("d", F.col("lo_date"))
        .join(coverage, ["table_name", "d"])
        .where((w >= F.col("lo_day")) & ((d < F.col("hi_date")) | (w <= F.col("hi_day"))))
    )
    last_day = (
        ranges.where(F.col("hi_date") > F.col("lo_date"))
        .withColumn("d", F.col("hi_date"))
        .join(coverage, ["table_name", "d"])
        .where(w <= F.col("hi_day"))
    )
    in_order = Window.partitionBy("table_name").orderBy("d")
    numbered = day_max.withColumn("day", F.row_number().over(in_order)).withColumn("block_0", F.col("coverage"))
    for k in range(LONGEST_BLOCK):
        # Two neighbouring blocks make one of twice the length.
        half = F.col(f"block_{k}")
        numbered = numbered.withColumn(f"block_{k + 1}", F.greatest(half, F.lead(half, 2**k).over(in_order)))
    blocks = numbered.select(
        "table_name", "day", F.posexplode(F.array(*(f"block_{k}" for k in range(LONGEST_BLOCK + 1)))).alias("k", "coverage")
    )
    # A file's own first and last day are days with a range end, so both have a number.
    numbers = numbered.select("table_name", "d", "day")
    days = F.col("last_number") - F.col("first_number") - 1
    between = (
        ranges.where(F.datediff("hi_date", "lo_date") > 1)
        .join(numbers.select("table_name", F.col("d").alias("lo_date"), F.col("day").alias("first_number")), ["table_name", "lo_date"])
        .join(numbers.select("table_name", F.col("d").alias("hi_date"), F.col("day").alias("last_number")), ["table_name", "hi_date"])
        .where(days >= 1)
        .withColumn("k", F.least(F.floor(F.log2(days)), F.lit(LONGEST_BLOCK)).cast("int"))
        .withColumn("day", F.explode(F.array(F.col("first_number") + 1, F.col("last_number") - F.expr("shiftleft(1, k)"))))
        .join(blocks, ["table_name", "day", "k"])
    )
    columns = ["table_name", "file_id", "coverage"]
    return (
        first_day.select(*columns)
        .unionByName(last_day.select(*columns))
        .unionByName(between.select(*columns))
        .groupBy("table_name", "file_id")
        .agg(F.max("coverage").alias("depth"))
    )


def overlap_depth_histogram(files: DataFrame) -> DataFrame:
    """Per table and depth: how many taking-part files have that depth."""
    return (
        file_depths(files)
        .groupBy("table_name", "depth")
        .agg(F.count(F.lit(1)).alias("files"))
        .select("table_name", F.col("depth").cast("bigint").alias("depth"), "files")
    )


def _as_date(value: str | date) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def range_scan_files(files: DataFrame, start: str | date, end: str | date) -> DataFrame:
    """Per table: the files, rows and bytes a scan of [start, end] must read after skipping by date bounds."""
    must_read = (
        F.col("min_trip_date").isNotNull()
        & F.col("max_trip_date").isNotNull()
        & (F.col("min_trip_date") <= _as_date(end))
        & (F.col("max_trip_date") >= _as_date(start))
    )
    return files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files_total"),
        F.count_if(must_read).alias("files_to_read"),
        F.coalesce(F.sum(F.when(must_read, F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_to_read"),
        F.coalesce(F.sum(F.when(must_read, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_to_read"),
    )


def table_file_summary(files: DataFrame, small_bytes: int) -> DataFrame:
    """Per table: files, empty and small files, rows and bytes, to decide on compaction."""
    return files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count_if(F.col("row_count") == 0).alias("empty_files"),
        F.count_if(F.col("size_bytes") < F.lit(small_bytes)).alias("small_files"),
        F.sum("row_count").cast("bigint").alias("total_rows"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        (F.sum("row_count") / F.count(F.lit(1))).cast("double").alias("avg_rows_per_file"),
    )
