"""Whole pipeline runs over a :class:`~ridestack.sources.warehouse.Warehouse`.

* :func:`full_refresh` replaces every layer from the source and starts a new
  change-feed position at that load.
* :func:`append_to_bronze` adds a later load to Bronze after checking it
  against Bronze's schema.
* :func:`incremental_refresh` is the hourly job: drain new Bronze loads into
  Silver, then rebuild the daily summary (or every Gold table) from all of Silver.
* :func:`silver_rebuild` repairs Silver from the whole of Bronze with the gate.
* :func:`daily_summary_upsert` recomputes only the dates that new rows touched.
* :func:`cluster_silver` rewrites Silver clustered on (trip_date, day_of_week).

Layout choices, for large inputs: Bronze is copied with no shuffle.  Silver is
written through a rebalance on the trip date, so each date lands in few files
and adaptive execution splits a hot date over several tasks.  The three Gold
tables are derived from one checkpointed count of Silver per key combination,
so Silver is scanned once per refresh, not three times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from ridestack.operators import audits, layout, refine, summaries
from ridestack.schemas import (
    BRONZE_SCHEMA,
    column_names,
    FEED_BATCH,
    FULL_BUILD_BATCH,
    LOAD_ID,
    SILVER_PARTITIONS,
    SILVER_STORED_SCHEMA,
)
from ridestack.sources.warehouse import (
    ALL_TABLES,
    BRONZE,
    DAILY,
    GOLD_TABLES,
    PATTERN,
    SILVER,
    WEEKEND,
    TableVersion,
    Warehouse,
    table_label,
)
from ridestack.streaming.feed import SilverAppender, bronze_change_feed, drain

FULL_LOAD = 0

_GOLD_BUILDERS = {
    DAILY: summaries.daily_summary,
    PATTERN: summaries.hourly_pattern,
    WEEKEND: summaries.weekend_vs_weekday,
}


# -- Bronze ------------------------------------------------------------------


def _write_bronze(wh: Warehouse, bronze: DataFrame) -> TableVersion:
    rows = bronze.withColumn(LOAD_ID, F.lit(FULL_LOAD).cast("bigint"))
    return wh.write_version(BRONZE, rows, (LOAD_ID,), last_load=FULL_LOAD)


def publish_bronze(wh: Warehouse, bronze: DataFrame) -> TableVersion:
    """Replace Bronze with ``bronze`` as load 0.  A narrow copy: no shuffle."""
    entry = _write_bronze(wh, bronze)
    wh.record(entry)
    return entry


def compared_columns(target, incoming) -> list[tuple]:
    """Each position of two schemas, up to the longer one: both columns' names and types, and whether these match.

    Names match ignoring case, types match exactly.
    """
    rows = []
    for position, (t, i) in enumerate(zip_longest(target.fields, incoming.fields), 1):
        t_type, i_type = (field.dataType.simpleString() if field else None for field in (t, i))
        same_name = bool(t and i and t.name.lower() == i.name.lower())
        rows.append((position, t.name if t else None, t_type, i.name if i else None, i_type, same_name, bool(t and i and t_type == i_type)))
    return rows


def append_schema_check(spark, target, incoming) -> DataFrame:
    """``compared_columns`` as a DataFrame; built from the two schemas only, so it is free."""
    return spark.createDataFrame(
        compared_columns(target, incoming),
        "position int, target_column string, target_type string, incoming_column string, "
        "incoming_type string, name_matches boolean, type_matches boolean",
    )


def check_append(target, incoming) -> None:
    """Refuse a batch whose columns do not match the target's types position by position."""
    problems = [
        f"position {position}: expected {wanted or 'nothing'}, got {given or 'nothing'}"
        for position, _, wanted, _, given, _, matches in compared_columns(target, incoming)
        if not matches
    ]
    if problems:
        raise ValueError("batch does not match the Bronze schema: " + "; ".join(problems))


def append_to_bronze(wh: Warehouse, batch: DataFrame, load_column: str | None = None) -> int:
    """Append ``batch`` to Bronze, columns matched by position; returns the last load number used.

    By default the batch is one new load.  With ``load_column`` (for a backlog
    of several loads delivered together, such as ``_ingested_at``) each
    distinct value becomes its own load, numbered in value order, all in one
    write.  Nothing is deduplicated: appending the same batch twice stores it
    twice.
    """
    check_append(BRONZE_SCHEMA, batch.schema)
    entry = wh.refreshed().require(BRONZE)
    first = (wh.last_load() if wh.last_load() is not None else FULL_LOAD) + 1
    aligned = batch.toDF(*[f.name for f in BRONZE_SCHEMA.fields])
    if load_column is None:
        numbered, last = aligned.withColumn(LOAD_ID, F.lit(first).cast("bigint")), first
    else:
        numbered, last = _number_loads(aligned, load_column, first)
    # The numbers are taken before the write: should it fail, no later load shares them.
    wh.update(BRONZE, last_load=last)
    numbered.hint("rebalance", LOAD_ID).write.mode("append").partitionBy(LOAD_ID).parquet(entry.path)
    return last


def append_one_by_one(wh: Warehouse, batch: DataFrame, load_column: str) -> Iterator[int]:
    """Append a backlog load by load, in the order of ``load_column``; yields each load number once it is stored.

    The batch is stored once, split by load; each step moves one load's folder into Bronze,
    where it appears complete.
    """
    check_append(BRONZE_SCHEMA, batch.schema)
    bronze = wh.refreshed().require(BRONZE)
    first = wh.last_load() + 1
    numbered, last = _number_loads(batch.toDF(*column_names(BRONZE_SCHEMA)), load_column, first)
    wh.update(BRONZE, last_load=last)
    staged = wh.scratch_path("staged-loads")
    numbered.hint("rebalance", LOAD_ID).write.partitionBy(LOAD_ID).parquet(staged)
    for load in range(first, last + 1):
        wh.move(f"{staged}/{LOAD_ID}={load}", f"{bronze.path}/{LOAD_ID}={load}")
        yield load


def _number_loads(batch: DataFrame, load_column: str, first: int) -> tuple[DataFrame, int]:
    """Number the loads of a backlog: one number per distinct ``load_column`` value, in value order.

    The window runs over the distinct load values only (one row per load), and
    the numbers reach the rows through a join that adaptive execution
    broadcasts once it has seen how few loads there are.
    """
    loads = batch.select(F.col(load_column).alias("_load_value")).distinct()
    numbered_loads = loads.select(
        "_load_value",
        (F.row_number().over(Window.orderBy(F.col("_load_value").asc_nulls_first())) + F.lit(first - 1))
        .cast("bigint")
        .alias(LOAD_ID),
    ).checkpoint(eager=True)
    last = numbered_loads.agg(F.max(LOAD_ID)).first()[0]
    same_load = F.col(load_column).eqNullSafe(F.col("_load_value"))
    rows = batch.join(numbered_loads, same_load).drop("_load_value")
    return rows, first - 1 if last is None else int(last)


# -- Silver ------------------------------------------------------------------


def write_silver(wh: Warehouse, silver: DataFrame, feed_start_load: int, by_date: bool = False) -> TableVersion:
    """Write full-build rows as a new version of Silver; with ``by_date`` each task has few dates already, so no shuffle is needed."""
    version, _ = wh.new_version_path(SILVER)
    checkpoint = f"{wh.root}/_checkpoints/silver-feed-v{version:06d}"
    rows = silver.withColumn(FEED_BATCH, F.lit(FULL_BUILD_BATCH).cast("bigint"))
    rows = rows if by_date else rows.hint("rebalance", "trip_date")
    return wh.write_version(
        SILVER, rows, SILVER_PARTITIONS, feed_start_load=feed_start_load, feed_checkpoint=checkpoint
    )


def publish_silver(wh: Warehouse, silver: DataFrame, feed_start_load: int) -> TableVersion:
    """Replace Silver with full-build rows and start a new change-feed position after ``feed_start_load``."""
    entry = write_silver(wh, silver, feed_start_load)
    wh.record(entry)
    return entry


def incremental_silver(
    wh: Warehouse, gate: bool = False, at: datetime | None = None, max_files_per_trigger: int | None = None
) -> list[int]:
    """Drain the Bronze loads that arrived since Silver's feed position into Silver.

    Without the gate (the default, as the hourly task runs) rows with no date
    or geometry reach Silver; with it, increments equal a full rebuild.
    ``max_files_per_trigger`` splits a large backlog (after an outage) into
    several micro-batches.  Returns the micro-batch numbers written in this run.
    """
    silver = wh.require(SILVER)
    bronze = wh.require(BRONZE)
    feed = bronze_change_feed(wh.spark, bronze.path, silver.feed_start_load, max_files_per_trigger)
    appender = SilverAppender(lambda: silver.path, gate, at)
    drain(feed, appender, silver.feed_checkpoint)
    return appender.batches


def replay_loads(wh: Warehouse, batch: DataFrame, load_column: str, delay: timedelta) -> Iterator[list[int]]:
    """Append a backlog load by load and run the feed after each, as the hourly jobs would have done.

    A load's run has the time in ``load_column`` plus ``delay``.  Yields each run's micro-batches.
    """
    times = [row[0] for row in batch.select(load_column).distinct().orderBy(F.col(load_column).asc_nulls_first()).collect()]
    for _, loaded_at in zip(append_one_by_one(wh, batch, load_column), times):
        yield incremental_silver(wh, at=None if loaded_at is None else _in_utc(loaded_at) + delay)


def start_incremental_silver(wh: Warehouse, gate: bool = False, every: str = "60 minutes") -> StreamingQuery:
    """Keep the feed running: every ``every``, move the loads that arrived into Silver.

    The scheduled form of :func:`incremental_silver`, for a long-running job
    instead of an external hourly scheduler.  Each micro-batch stamps its rows
    with its own processing time.  The caller stops the returned query; it
    resumes from the same checkpoint when started again.  Each micro-batch goes to
    Silver's current folder, so a clustered rewrite may happen meanwhile; after a
    rebuild, which starts a feed of its own, the query fails and is started anew.
    """
    silver = wh.refreshed().require(SILVER)
    bronze = wh.require(BRONZE)

    def current_folder() -> str:
        now = wh.refreshed().require(SILVER)
        if now.feed_checkpoint != silver.feed_checkpoint:
            raise RuntimeError("Silver was rebuilt: start the feed again")
        return now.path

    feed = bronze_change_feed(wh.spark, bronze.path, silver.feed_start_load)
    return (
        feed.writeStream.foreachBatch(SilverAppender(current_folder, gate, None))
        .option("checkpointLocation", silver.feed_checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def silver_rebuild(wh: Warehouse, at: datetime | None = None) -> TableVersion:
    """Replace Silver by a gated build over the whole of Bronze, appended loads included.

    The change feed restarts after the last load the rebuild took; files of a
    later load are left to the feed.
    """
    last_load = wh.refreshed().last_load()
    bronze = wh.read_stored(BRONZE).where(F.col(LOAD_ID) <= last_load).drop(LOAD_ID)
    return publish_silver(wh, refine.silver_build(bronze, at), last_load)


def rewrite_silver(wh: Warehouse, change: Callable[[DataFrame], DataFrame]) -> TableVersion:
    """Replace Silver by what ``change`` makes of its stored rows, storage columns included.

    The old version stays current until the new one is complete, and Silver's feed goes
    on from where it stands.  Batches that a running feed adds to the old version until
    the switch are changed and carried over right after it.
    """
    old = wh.refreshed().require(SILVER)
    last = _last_feed_batch(wh.read_version(old, stored=True))
    _, path = wh.new_version_path(SILVER)

    def write(rows: DataFrame) -> None:
        writer = change(rows).select(*column_names(SILVER_STORED_SCHEMA)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(*SILVER_PARTITIONS).parquet(path)

    write(wh.read_version(old, stored=True).where(F.col(FEED_BATCH) <= last))
    entry = wh.repoint(SILVER, path)
    late = wh.read_version(old, stored=True).where(F.col(FEED_BATCH) > last)
    if not late.isEmpty():
        write(late)
    return entry


def cluster_silver(wh: Warehouse) -> TableVersion:
    """Rewrite Silver clustered on (trip_date, day_of_week) into a new folder, then switch to it.

    No row changes.  The rewrite also compacts increments: rows of feed
    batches that the daily table already includes move into the full-build
    folders, so a date that hourly loads split over many folders becomes one
    again.  Newer batches keep their folders, so the daily upsert still finds
    them, and a batch a crash left uncommitted (always newer than any the
    daily table includes) is still replaced exactly when the feed replays it.
    """
    absorbed = _absorbed_batch(wh.refreshed())
    absorbed = FULL_BUILD_BATCH if absorbed is None else absorbed
    batch = F.col(FEED_BATCH)
    folded = F.when(batch <= F.lit(absorbed), F.lit(FULL_BUILD_BATCH).cast("bigint")).otherwise(batch)
    return rewrite_silver(
        wh,
        lambda rows: layout.cluster_rows(
            rows.withColumn(FEED_BATCH, folded), layout.CLUSTER_KEYS, partition_columns=SILVER_PARTITIONS, spread=layout.row_spread()
        ),
    )


# -- Gold --------------------------------------------------------------------


def _absorbed_batch(wh: Warehouse) -> int | None:
    """The last feed batch of the current Silver that the daily table includes, if known.

    Batch numbers restart with every new feed, so the number only counts when
    the daily table was built from the same feed as the current Silver.
    """
    daily, silver = wh.current(DAILY), wh.current(SILVER)
    if daily is None or silver is None or daily.feed_checkpoint != silver.feed_checkpoint:
        return None
    return daily.absorbed_batch


def _in_utc(moment: datetime) -> datetime:
    """A collected timestamp, which has the local time of this process, with its zone."""
    return moment.astimezone(timezone.utc)


def _last_feed_batch(stored_silver: DataFrame) -> int:
    value = stored_silver.agg(F.max(FEED_BATCH)).first()[0]
    return FULL_BUILD_BATCH if value is None else int(value)


def _write_gold(
    wh: Warehouse,
    silver: TableVersion,
    at: datetime | None,
    tables: list[str],
    absorbed_batch: int | None,
) -> list[TableVersion]:
    stored_silver = wh.read_version(silver, stored=True)
    if DAILY in tables and absorbed_batch is None:
        absorbed_batch = _last_feed_batch(stored_silver)
    if len(tables) > 1:
        source = summaries.trip_counts(stored_silver).checkpoint(eager=True)
    else:
        source = stored_silver.drop(FEED_BATCH)
    def write(table: str) -> TableVersion:
        extra = {"absorbed_batch": absorbed_batch, "feed_checkpoint": silver.feed_checkpoint} if table == DAILY else {}
        return wh.write_version(table, _GOLD_BUILDERS[table](source, at), **extra)

    # The tables are independent small jobs: submitted together, Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        return list(pool.map(write, tables))


def rebuild_gold(
    wh: Warehouse, at: datetime | None, tables: Iterable[str] = GOLD_TABLES, absorbed_batch: int | None = None
) -> None:
    """Replace the given Gold tables from the whole of Silver, switching them together.

    With more than one table, Silver is scanned once: it is counted per key
    combination, the small count is checkpointed to the shared folder, and
    every table is derived from it.  ``absorbed_batch`` is the last feed batch
    in Silver when the caller knows it; otherwise it is read from Silver.
    """
    chosen = [t for t in GOLD_TABLES if t in set(tables)]
    wh.record(*_write_gold(wh, wh.require(SILVER), at, chosen, absorbed_batch))


def incremental_refresh(
    wh: Warehouse,
    gate: bool = False,
    tables: Iterable[str] = (DAILY,),
    at: datetime | None = None,
    upsert_daily: bool = False,
) -> list[int]:
    """The hourly job: drain new loads into Silver, then bring the named Gold tables up to date.

    The tables are rebuilt from all of Silver even when no row arrived, which
    also repairs a Gold write that failed in an earlier run.  With
    ``upsert_daily`` the daily table is instead merged for the dates the new
    rows touched, which reads only those dates of Silver.
    """
    batches = incremental_silver(wh, gate, at)
    tables = set(tables)
    if upsert_daily and DAILY in tables:
        daily_summary_upsert(wh, at)
        tables.discard(DAILY)
    if tables:
        # Batch numbers grow within a feed, so this run's last batch is Silver's last.
        rebuild_gold(wh, at, tables, absorbed_batch=max(batches) if batches else None)
    return batches


def daily_upsert_rows(wh: Warehouse, at: datetime | None = None) -> tuple[DataFrame, int] | None:
    """The merged daily table and the last feed batch it includes, or None when nothing is new.

    The new rows are those of feed batches after the last one the daily table
    includes, read by partition filter.  The dates they touch, at most as many as
    the calendar has, become a filter on Silver's date folders, so untouched dates
    are never read however large Silver is; the undated folder is read only when
    a new row has no date.  Rows of untouched dates are kept as
    they are.  Requires the daily table to come from the current Silver's feed.
    """
    absorbed = _absorbed_batch(wh)
    new_rows = wh.read_stored(SILVER).where(F.col(FEED_BATCH) > F.lit(absorbed))
    latest = new_rows.agg(F.max(FEED_BATCH)).first()[0]
    if latest is None:
        return None
    touched = [row[0] for row in new_rows.select("trip_date").distinct().collect()]
    undated = None in touched
    is_touched = F.col("trip_date").isin([day for day in touched if day is not None])
    if undated:
        is_touched = is_touched | F.col("trip_date").isNull()
    affected = wh.read(SILVER).where(is_touched)
    recomputed = summaries.daily_summary(affected, at)
    kept = wh.read(DAILY).where(~F.coalesce(is_touched, F.lit(False)))
    return kept.unionByName(recomputed), int(latest)


def daily_summary_upsert(wh: Warehouse, at: datetime | None = None) -> bool:
    """Recompute the daily summary only for the dates that Silver rows new to it touch.

    See :func:`daily_upsert_rows`.  Returns False, and writes nothing, when
    there is nothing new.  When Silver was rebuilt since the daily table was
    (its feed restarted), the whole table is rebuilt instead.
    """
    wh.require(DAILY)
    if _absorbed_batch(wh) is None:
        rebuild_gold(wh, at, (DAILY,))
        return True
    merged = daily_upsert_rows(wh, at)
    if merged is None:
        return False
    rows, latest = merged
    feed = wh.require(SILVER).feed_checkpoint
    wh.publish(DAILY, rows, absorbed_batch=latest, feed_checkpoint=feed)
    return True


# -- Reports -----------------------------------------------------------------


def superseded_versions(wh: Warehouse) -> DataFrame:
    """Complete copies of tables that a later copy replaced: rows, data files and bytes still on disk.

    ``version`` counts a table's complete copies from 1.  Appends and bookkeeping
    entries are no copies.  Rows are counted from the files' footers; nothing is changed.
    """
    history = wh.history()
    copies = (
        history.groupBy("table_name", "path")
        .agg(F.min("seq").alias("first"))
        .withColumn("version", F.row_number().over(Window.partitionBy("table_name").orderBy("first")))
    )
    current = history.groupBy("table_name").agg(F.max_by("path", "seq").alias("path"))
    replaced = copies.join(current, ["table_name", "path"], "left_anti").checkpoint(eager=True)
    paths = [row.path for row in replaced.select("path").collect()]
    names = F.split(F.upper("table_name"), r"\.")
    listed = replaced.join(layout.stored_sizes(wh.spark, paths), F.element_at(F.split("path", "/"), -1) == F.col("folder"), "left")
    return listed.select(
        names[0].alias("layer"),
        names[1].alias("table_name"),
        "version",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("nb_rows", "files", "size_bytes")],
    )


def layer_row_counts(wh: Warehouse, tables: Iterable[str] = ALL_TABLES) -> DataFrame:
    """(layer, table_name, nb_rows) of every stored table, GOLD first, then BRONZE and SILVER."""
    entries = [(table_label(t), wh.read(t)) for t in tables]
    return audits.table_row_counts(entries, ("layer", "table_name")).orderBy("layer", "table_name")


def gold_row_counts(wh: Warehouse) -> DataFrame:
    """(table_name, nb_rows) of the three Gold tables."""
    entries = [((table_label(t)[1],), wh.read(t)) for t in GOLD_TABLES]
    return audits.table_row_counts(entries, ("table_name",))


def gold_freshness(wh: Warehouse) -> DataFrame:
    """Which Gold tables are older than the Silver rows they summarise."""
    return audits.gold_freshness([(table_label(t)[1], wh.read(t)) for t in GOLD_TABLES], wh.read(SILVER))


def full_refresh(wh: Warehouse, source: DataFrame, at: datetime | None, source_label: str) -> DataFrame:
    """Replace Bronze, Silver and the three Gold tables from ``source``; return each table's row count.

    Bronze holds the stamped source as load 0; Silver is built from the stored
    Bronze and its change feed starts after load 0.  All five new versions are
    written first and switched in one catalog write, so a failed refresh leaves
    the previous tables current.  Running it twice with the same ``at`` gives
    the same tables.
    """
    bronze = _write_bronze(wh, refine.bronze_ingest(source, at, source_label))
    silver = write_silver(wh, refine.silver_build(wh.read_version(bronze), at), FULL_LOAD)
    gold = _write_gold(wh, silver, at, list(GOLD_TABLES), FULL_BUILD_BATCH)
    wh.record(bronze, silver, *gold)
    return layer_row_counts(wh)


__all__ = [
    "append_schema_check",
    "append_to_bronze",
    "bronze_change_feed",
    "append_one_by_one",
    "check_append",
    "cluster_silver",
    "daily_summary_upsert",
    "daily_upsert_rows",
    "full_refresh",
    "gold_freshness",
    "gold_row_counts",
    "incremental_refresh",
    "incremental_silver",
    "layer_row_counts",
    "publish_bronze",
    "publish_silver",
    "rebuild_gold",
    "replay_loads",
    "rewrite_silver",
    "silver_rebuild",
    "start_incremental_silver",
    "superseded_versions",
]
