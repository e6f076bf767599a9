"""Each named job stated as one DuckDB SQL query over the raw tables.

The statements read the source folder's tables as views named ``taxi_rides``,
``ride_appends`` and ``storage_files`` and follow the jobs' documented
scenario times.  The test suite runs them with DuckDB and compares their rows
with the Spark jobs; they state what a job returns, not how the job computes it.

Percentages and averages are rounded with integer arithmetic, halves up, so
that no floating-point quotient lands on the wrong side of a half.
"""

LOAD_TIME = "TIMESTAMPTZ '2031-02-01 00:00:00+00'"
HOURLY_RUN_TIME = "TIMESTAMPTZ '2031-02-08 01:00:00+00'"
REBUILD_TIME = "TIMESTAMPTZ '2031-02-08 02:00:00+00'"
SOURCE_LABEL = "'RIDE_SOURCE'"

GATE = "date IS NOT NULL AND pickup_geom IS NOT NULL AND dropoff_geom IS NOT NULL"

BRONZE_SQL = f"SELECT *, {LOAD_TIME} AS _ingested_at, {SOURCE_LABEL} AS _source FROM taxi_rides"
BRONZE_WITH_APPENDS_SQL = f"{BRONZE_SQL} UNION ALL SELECT * FROM ride_appends"


def _conform(source: str, transformed: str, gated: bool) -> str:
    where = f" WHERE {GATE}" if gated else ""
    return f"""SELECT id AS trip_id, date AS trip_date,
        CAST(year(date) AS INTEGER) AS trip_year, CAST(month(date) AS INTEGER) AS trip_month,
        day AS trip_day,
        upper(trim(day_of_week, ' ')) AS day_of_week,
        upper(trim(part_of_day, ' ')) AS part_of_day,
        coalesce(upper(trim(day_of_week, ' ')) IN ('SATURDAY', 'SUNDAY'), false) AS is_weekend,
        CASE upper(trim(part_of_day, ' ')) WHEN 'MORNING' THEN 1 WHEN 'AFTERNOON' THEN 2
            WHEN 'EVENING' THEN 3 WHEN 'NIGHT' THEN 4 ELSE 0 END AS part_of_day_order,
        pickup_geom, dropoff_geom, _ingested_at AS bronze_ingested_at,
        {transformed} AS silver_transformed_at
    FROM ({source}) AS bronze{where}"""


SILVER_SQL = _conform(BRONZE_SQL, LOAD_TIME, gated=True)
INCREMENTAL_SILVER_SQL = f"{SILVER_SQL} UNION ALL {_conform('SELECT * FROM ride_appends', HOURLY_RUN_TIME, gated=False)}"
INCREMENTAL_SILVER_GATED_SQL = f"{SILVER_SQL} UNION ALL {_conform('SELECT * FROM ride_appends', HOURLY_RUN_TIME, gated=True)}"
SILVER_REBUILD_SQL = _conform(BRONZE_WITH_APPENDS_SQL, REBUILD_TIME, gated=True)


def _daily(silver: str, refreshed: str) -> str:
    return f"""SELECT trip_date, trip_year, trip_month, trip_day, day_of_week, is_weekend,
        CAST(count(trip_id) AS BIGINT) AS total_trips,
        CAST(count(*) FILTER (WHERE part_of_day = 'MORNING') AS BIGINT) AS trips_morning,
        CAST(count(*) FILTER (WHERE part_of_day = 'AFTERNOON') AS BIGINT) AS trips_afternoon,
        CAST(count(*) FILTER (WHERE part_of_day = 'EVENING') AS BIGINT) AS trips_evening,
        CAST(count(*) FILTER (WHERE part_of_day = 'NIGHT') AS BIGINT) AS trips_night,
        {refreshed} AS gold_refreshed_at
    FROM ({silver}) AS silver
    GROUP BY trip_date, trip_year, trip_month, trip_day, day_of_week, is_weekend"""


def _pattern(silver: str, refreshed: str) -> str:
    weekday_trips = "sum(count(trip_id)) OVER (PARTITION BY day_of_week)"
    return f"""SELECT day_of_week, part_of_day, part_of_day_order, is_weekend,
        CAST(count(trip_id) AS BIGINT) AS total_trips,
        CAST(((count(trip_id) * 20000 + {weekday_trips}) // nullif(2 * {weekday_trips}, 0)) / 100.0 AS DOUBLE) AS pct_of_day,
        {refreshed} AS gold_refreshed_at
    FROM ({silver}) AS silver WHERE day_of_week IS NOT NULL
    GROUP BY day_of_week, part_of_day, part_of_day_order, is_weekend"""


def _weekend(silver: str, refreshed: str) -> str:
    return f"""WITH days AS (
        SELECT is_weekend, trip_date, count(trip_id) AS daily_trips
        FROM ({silver}) AS silver GROUP BY is_weekend, trip_date)
    SELECT is_weekend, CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        CAST(count(trip_date) AS BIGINT) AS nb_days,
        CAST(sum(daily_trips) AS BIGINT) AS total_trips,
        CAST((2 * sum(daily_trips) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_trips_per_day,
        {refreshed} AS gold_refreshed_at
    FROM days GROUP BY is_weekend"""


def _count(sql: str) -> str:
    return f"(SELECT CAST(count(*) AS BIGINT) FROM ({sql}) AS t)"


def _layer_counts(bronze: str, silver: str, daily: str, pattern: str, weekend: str) -> str:
    return f"""SELECT 'BRONZE' AS layer, 'RAW_TAXI_RIDES' AS table_name, {_count(bronze)} AS nb_rows
    UNION ALL SELECT 'SILVER', 'CLEAN_TAXI_RIDES', {_count(silver)}
    UNION ALL SELECT 'GOLD', 'DAILY_TRIP_SUMMARY', {_count(daily)}
    UNION ALL SELECT 'GOLD', 'HOURLY_PATTERN', {_count(pattern)}
    UNION ALL SELECT 'GOLD', 'WEEKEND_VS_WEEKDAY', {_count(weekend)}"""


ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_rows FROM taxi_rides"

INGEST_AUDIT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_rows, min(_ingested_at) AS first_ingested,
    max(_ingested_at) AS last_ingested FROM ({BRONZE_WITH_APPENDS_SQL}) AS bronze"""

NULL_AUDIT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_id,
    CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date,
    CAST(count(*) FILTER (WHERE day_of_week IS NULL) AS BIGINT) AS null_day_of_week,
    CAST(count(*) FILTER (WHERE part_of_day IS NULL) AS BIGINT) AS null_part_of_day,
    CAST(count(*) FILTER (WHERE pickup_geom IS NULL) AS BIGINT) AS null_pickup_geom,
    CAST(count(*) FILTER (WHERE dropoff_geom IS NULL) AS BIGINT) AS null_dropoff_geom
FROM ({BRONZE_SQL}) AS bronze"""

SILVER_PROFILE_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(DISTINCT trip_year) AS BIGINT) AS nb_years,
    min(trip_date) AS earliest_date, max(trip_date) AS latest_date,
    CAST(count(DISTINCT day_of_week) AS BIGINT) AS nb_days_of_week,
    CAST(count(DISTINCT part_of_day) AS BIGINT) AS nb_parts_of_day
FROM ({SILVER_SQL}) AS silver"""

# The source columns, their positions and Spark type names.
_SOURCE_COLUMNS = (
    ("id", "bigint"),
    ("date", "date"),
    ("day", "int"),
    ("day_of_week", "string"),
    ("part_of_day", "string"),
    ("pickup_geom", "string"),
    ("dropoff_geom", "string"),
)
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT CAST({i} AS INTEGER) AS position, '{name}' AS column_name, '{dtype}' AS data_type,
        CAST(count(*) AS BIGINT) AS total_rows,
        CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count FROM taxi_rides"""
    for i, (name, dtype) in enumerate(_SOURCE_COLUMNS, start=1)
)

GATE_REJECTS_SQL = f"SELECT * FROM ({BRONZE_SQL}) AS bronze WHERE NOT ({GATE})"

DUPLICATE_RIDE_AUDIT_SQL = f"""WITH versions AS (
    SELECT trip_id, trip_date, trip_year, trip_month, trip_day, day_of_week, part_of_day,
        is_weekend, part_of_day_order, pickup_geom, dropoff_geom, count(*) AS copies
    FROM ({INCREMENTAL_SILVER_SQL}) AS silver WHERE trip_id IS NOT NULL
    GROUP BY ALL)
SELECT trip_id, CAST(sum(copies) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_versions
FROM versions GROUP BY trip_id HAVING sum(copies) >= 2"""

WEEKDAY_LABEL_MISMATCH_SQL = f"""SELECT trip_date, day_of_week, upper(dayname(trip_date)) AS calendar_day_of_week,
    CAST(count(*) AS BIGINT) AS rows
FROM ({SILVER_SQL}) AS silver
WHERE trip_date IS NOT NULL AND day_of_week IS NOT NULL AND day_of_week <> upper(dayname(trip_date))
GROUP BY trip_date, day_of_week"""

DAILY_SUMMARY_SQL = _daily(SILVER_SQL, LOAD_TIME)
HOURLY_PATTERN_SQL = _pattern(SILVER_SQL, LOAD_TIME)
WEEKEND_VS_WEEKDAY_SQL = _weekend(SILVER_SQL, LOAD_TIME)

WEEKDAY_RANKING_SQL = f"""SELECT day_of_week, is_weekend, CAST(sum(total_trips) AS BIGINT) AS total_trips,
    CAST(avg(total_trips) AS DOUBLE) AS avg_trips_per_day
FROM ({DAILY_SUMMARY_SQL}) AS daily GROUP BY day_of_week, is_weekend"""

RANGE_WEEKDAY_COUNTS_SQL = f"""SELECT day_of_week, CAST(count(*) AS BIGINT) AS total_trips
FROM ({SILVER_SQL}) AS silver WHERE trip_date BETWEEN DATE '2030-12-01' AND DATE '2030-12-07'
GROUP BY day_of_week"""

DATE_RANGE_FILTER_SQL = f"""SELECT * FROM ({SILVER_SQL}) AS silver
WHERE trip_date BETWEEN DATE '2030-12-24' AND DATE '2031-01-02'"""

GOLD_ROW_COUNTS_SQL = f"""SELECT 'DAILY_TRIP_SUMMARY' AS table_name, {_count(DAILY_SUMMARY_SQL)} AS nb_rows
UNION ALL SELECT 'HOURLY_PATTERN', {_count(HOURLY_PATTERN_SQL)}
UNION ALL SELECT 'WEEKEND_VS_WEEKDAY', {_count(WEEKEND_VS_WEEKDAY_SQL)}"""

FULL_REFRESH_SQL = _layer_counts(BRONZE_SQL, SILVER_SQL, DAILY_SUMMARY_SQL, HOURLY_PATTERN_SQL, WEEKEND_VS_WEEKDAY_SQL)

INCREMENTAL_REFRESH_SQL = _daily(INCREMENTAL_SILVER_SQL, HOURLY_RUN_TIME)
INCREMENTAL_REFRESH_ALL_GOLD_SQL = _pattern(INCREMENTAL_SILVER_SQL, HOURLY_RUN_TIME)

LAYER_ROW_COUNTS_SQL = _layer_counts(
    BRONZE_WITH_APPENDS_SQL,
    INCREMENTAL_SILVER_SQL,
    INCREMENTAL_REFRESH_SQL,
    HOURLY_PATTERN_SQL,
    WEEKEND_VS_WEEKDAY_SQL,
)

DAILY_SUMMARY_UPSERT_SQL = f"""WITH touched AS (SELECT DISTINCT date AS touched_date, true AS touched FROM ride_appends),
daily AS ({_daily(INCREMENTAL_SILVER_SQL, 'NULL')})
SELECT d.trip_date, d.trip_year, d.trip_month, d.trip_day, d.day_of_week, d.is_weekend, d.total_trips,
    d.trips_morning, d.trips_afternoon, d.trips_evening, d.trips_night,
    CASE WHEN t.touched THEN {HOURLY_RUN_TIME} ELSE {LOAD_TIME} END AS gold_refreshed_at
FROM daily d LEFT JOIN touched t ON d.trip_date IS NOT DISTINCT FROM t.touched_date"""

GOLD_FRESHNESS_SQL = f"""WITH latest AS (SELECT max(silver_transformed_at) AS silver_latest FROM ({INCREMENTAL_SILVER_SQL}) AS s),
stamps AS (
    SELECT 'DAILY_TRIP_SUMMARY' AS table_name, (SELECT max(gold_refreshed_at) FROM ({INCREMENTAL_REFRESH_SQL}) AS g) AS gold_refreshed_at
    UNION ALL SELECT 'HOURLY_PATTERN', (SELECT max(gold_refreshed_at) FROM ({HOURLY_PATTERN_SQL}) AS g)
    UNION ALL SELECT 'WEEKEND_VS_WEEKDAY', (SELECT max(gold_refreshed_at) FROM ({WEEKEND_VS_WEEKDAY_SQL}) AS g))
SELECT table_name, gold_refreshed_at, silver_latest,
    CASE WHEN gold_refreshed_at IS NULL THEN true ELSE coalesce(gold_refreshed_at < silver_latest, false) END AS is_stale
FROM stamps, latest"""

SILVER_RECONCILIATION_SQL = f"""WITH sides AS (
    SELECT trip_date, 1 AS inc, 0 AS reb FROM ({INCREMENTAL_SILVER_SQL}) AS s
    UNION ALL SELECT date, 0, 1 FROM ({BRONZE_WITH_APPENDS_SQL}) AS b WHERE {GATE})
SELECT trip_date, CAST(sum(inc) AS BIGINT) AS incremental_rows, CAST(sum(reb) AS BIGINT) AS rebuilt_rows,
    CAST(sum(inc) - sum(reb) AS BIGINT) AS difference
FROM sides GROUP BY trip_date"""

LOAD_HISTORY_SQL = """SELECT _ingested_at, _source, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date_rows,
    min(date) AS earliest_date, max(date) AS latest_date, CAST(count(DISTINCT date) AS BIGINT) AS nb_dates
FROM ride_appends GROUP BY _ingested_at, _source"""

_FILE_RANGES = """SELECT table_name, file_path, min_trip_date AS ld, min_day_of_week AS lw,
    max_trip_date AS hd, max_day_of_week AS hw FROM storage_files
    WHERE min_trip_date IS NOT NULL AND max_trip_date IS NOT NULL
      AND min_day_of_week IS NOT NULL AND max_day_of_week IS NOT NULL"""


def _le(ad: str, aw: str, bd: str, bw: str) -> str:
    """(ad, aw) <= (bd, bw), dates first, then weekday text."""
    return f"({ad} < {bd} OR ({ad} = {bd} AND {aw} <= {bw}))"


# Brute force over all pairs of files: fine for checking, quadratic in files.
CLUSTERING_REPORT_SQL = f"""WITH f AS ({_FILE_RANGES}),
file_overlaps AS (
    SELECT a.table_name, a.file_path, count(*) - 1 AS n
    FROM f a JOIN f b ON a.table_name = b.table_name
        AND {_le('b.ld', 'b.lw', 'a.hd', 'a.hw')} AND {_le('a.ld', 'a.lw', 'b.hd', 'b.hw')}
    GROUP BY a.table_name, a.file_path),
starts AS (SELECT DISTINCT table_name, ld, lw FROM f),
depths AS (
    SELECT p.table_name, p.ld, p.lw, count(*) AS depth
    FROM starts p JOIN f q ON p.table_name = q.table_name
        AND {_le('q.ld', 'q.lw', 'p.ld', 'p.lw')} AND {_le('p.ld', 'p.lw', 'q.hd', 'q.hw')}
    GROUP BY p.table_name, p.ld, p.lw),
per_table AS (
    SELECT table_name, count(*) AS file_count,
        count(*) FILTER (WHERE min_trip_date = max_trip_date AND min_day_of_week = max_day_of_week) AS constant_files
    FROM storage_files GROUP BY table_name)
SELECT t.table_name, CAST(t.file_count AS BIGINT) AS file_count, CAST(t.constant_files AS BIGINT) AS constant_files,
    (SELECT CAST(avg(n) AS DOUBLE) FROM file_overlaps o WHERE o.table_name = t.table_name) AS avg_overlaps,
    CAST(coalesce((SELECT max(depth) FROM depths d WHERE d.table_name = t.table_name), 0) AS BIGINT) AS max_depth
FROM per_table t"""

OVERLAP_DEPTH_HISTOGRAM_SQL = f"""WITH f AS ({_FILE_RANGES}),
starts AS (SELECT DISTINCT table_name, ld, lw FROM f),
cover AS (
    SELECT p.table_name, p.ld AS d, p.lw AS w, count(*) AS depth
    FROM starts p JOIN f q ON p.table_name = q.table_name
        AND {_le('q.ld', 'q.lw', 'p.ld', 'p.lw')} AND {_le('p.ld', 'p.lw', 'q.hd', 'q.hw')}
    GROUP BY p.table_name, p.ld, p.lw),
file_depth AS (
    SELECT f.table_name, f.file_path, max(c.depth) AS depth
    FROM f JOIN cover c ON f.table_name = c.table_name
        AND {_le('f.ld', 'f.lw', 'c.d', 'c.w')} AND {_le('c.d', 'c.w', 'f.hd', 'f.hw')}
    GROUP BY f.table_name, f.file_path)
SELECT table_name, CAST(depth AS BIGINT) AS depth, CAST(count(*) AS BIGINT) AS files
FROM file_depth GROUP BY table_name, depth"""

RANGE_SCAN_FILES_SQL = """SELECT table_name, CAST(count(*) AS BIGINT) AS files_total,
    CAST(count(*) FILTER (WHERE r) AS BIGINT) AS files_to_read,
    CAST(coalesce(sum(row_count) FILTER (WHERE r), 0) AS BIGINT) AS rows_to_read,
    CAST(coalesce(sum(size_bytes) FILTER (WHERE r), 0) AS BIGINT) AS bytes_to_read
FROM (SELECT *, coalesce(min_trip_date <= DATE '2030-12-07' AND max_trip_date >= DATE '2030-12-01', false) AS r
      FROM storage_files) AS s
GROUP BY table_name"""

TABLE_FILE_SUMMARY_SQL = """SELECT table_name, CAST(count(*) AS BIGINT) AS file_count,
    CAST(count(*) FILTER (WHERE row_count = 0) AS BIGINT) AS empty_files,
    CAST(count(*) FILTER (WHERE size_bytes < 1048576) AS BIGINT) AS small_files,
    CAST(sum(row_count) AS BIGINT) AS total_rows, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
    CAST(sum(row_count) AS DOUBLE) / count(*) AS avg_rows_per_file
FROM storage_files GROUP BY table_name"""

# Spark type names of the DuckDB types the tables use.
_TYPE_NAMES = """(VALUES ('BIGINT', 'bigint'), ('DATE', 'date'), ('INTEGER', 'int'), ('VARCHAR', 'string'),
    ('TIMESTAMP WITH TIME ZONE', 'timestamp'))"""

APPEND_SCHEMA_CHECK_SQL = f"""WITH names(duck, spark) AS {_TYPE_NAMES},
src AS (SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, data_type
        FROM information_schema.columns WHERE table_name = 'taxi_rides'),
target AS (
    SELECT position, column_name, data_type FROM src
    UNION ALL SELECT CAST((SELECT max(position) FROM src) + 1 AS INTEGER), '_ingested_at', 'TIMESTAMP WITH TIME ZONE'
    UNION ALL SELECT CAST((SELECT max(position) FROM src) + 2 AS INTEGER), '_source', 'VARCHAR'),
incoming AS (SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, data_type
             FROM information_schema.columns WHERE table_name = 'ride_appends')
SELECT CAST(coalesce(t.position, i.position) AS INTEGER) AS position,
    t.column_name AS target_column, tn.spark AS target_type,
    i.column_name AS incoming_column, inn.spark AS incoming_type,
    coalesce(lower(t.column_name) = lower(i.column_name), false) AS name_matches,
    coalesce(tn.spark = inn.spark, false) AS type_matches
FROM target t FULL OUTER JOIN incoming i ON t.position = i.position
LEFT JOIN names tn ON tn.duck = t.data_type
LEFT JOIN names inn ON inn.duck = i.data_type"""

BRONZE_CHANGE_FEED_SQL = "SELECT * FROM ride_appends"

KEY_INSIGHTS_SQL = f"""WITH per_label AS (
    SELECT day_of_week, sum(total_trips) AS trips, avg(total_trips) AS average,
        min(trip_date) AS first_date, max(trip_date) AS last_date
    FROM ({DAILY_SUMMARY_SQL}) AS daily GROUP BY day_of_week),
named AS (SELECT * FROM per_label WHERE day_of_week IS NOT NULL)
SELECT CAST((SELECT sum(trips) FROM per_label) AS BIGINT) AS total_trips,
    (SELECT min(first_date) FROM per_label) AS first_date,
    (SELECT max(last_date) FROM per_label) AS last_date,
    (SELECT day_of_week FROM named ORDER BY trips DESC, day_of_week LIMIT 1) AS busiest_day_of_week,
    CAST((SELECT max(trips) FROM named) AS BIGINT) AS busiest_day_trips,
    (SELECT day_of_week FROM named ORDER BY trips, day_of_week LIMIT 1) AS quietest_day_of_week,
    CAST((SELECT min(trips) FROM named) AS BIGINT) AS quietest_day_trips,
    (SELECT day_of_week FROM named ORDER BY average DESC, day_of_week LIMIT 1) AS top_average_day_of_week,
    CAST((SELECT max(average) FROM named) AS DOUBLE) AS top_average_trips_per_day"""

LATE_ARRIVALS_SQL = """SELECT _ingested_at, _source, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE date_diff('day', date, CAST(_ingested_at AS DATE)) > 1) AS BIGINT) AS late_rows,
    CAST(count(DISTINCT date) FILTER (WHERE date_diff('day', date, CAST(_ingested_at AS DATE)) > 1) AS BIGINT) AS late_dates,
    CAST(max(date_diff('day', date, CAST(_ingested_at AS DATE))) AS INTEGER) AS max_lateness_days
FROM ride_appends GROUP BY _ingested_at, _source"""

UNKNOWN_LABEL_AUDIT_SQL = f"""WITH labels AS (
    SELECT 'day_of_week' AS column_name, day_of_week AS label,
        day_of_week IN ('MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY') AS known
    FROM ({SILVER_SQL}) AS s
    UNION ALL
    SELECT 'part_of_day', part_of_day, part_of_day IN ('MORNING', 'AFTERNOON', 'EVENING', 'NIGHT')
    FROM ({SILVER_SQL}) AS s)
SELECT column_name, label, CAST(count(*) AS BIGINT) AS rows
FROM labels WHERE label IS NULL OR NOT known GROUP BY column_name, label"""

GEOMETRY_AUDIT_SQL = rf"""WITH texts AS (
    SELECT 'pickup_geom' AS column_name, pickup_geom AS text FROM ({BRONZE_SQL}) AS b
    UNION ALL SELECT 'dropoff_geom', dropoff_geom FROM ({BRONZE_SQL}) AS b),
bodies AS (SELECT *, regexp_replace(upper(text), '^\s*SRID=\d+;', '') AS body FROM texts)
SELECT column_name,
    CASE WHEN text IS NULL THEN 'null'
         WHEN regexp_matches(body, '^\s*$') THEN 'blank'
         WHEN regexp_matches(body, '^\s*POINT\s*EMPTY\s*$') THEN 'empty_point'
         WHEN regexp_matches(body, '^\s*POINT\s*\(\s*-?0+(\.0+)?\s+-?0+(\.0+)?\s*\)\s*$') THEN 'origin_point'
         WHEN regexp_matches(body, '^\s*POINT\s*\(') THEN 'point'
         WHEN regexp_matches(body, '^\s*LINESTRING') THEN 'linestring'
         ELSE 'other' END AS kind,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE regexp_matches(upper(text), '^\s*SRID=\d+;')) AS BIGINT) AS srid_prefixed_rows,
    CAST(max(length(text)) AS INTEGER) AS max_length
FROM bodies GROUP BY ALL"""

TRIP_DAY_MISMATCH_SQL = f"""SELECT trip_date,
    CAST(count(*) FILTER (WHERE trip_day IS NULL) AS BIGINT) AS null_day_rows,
    CAST(count(*) FILTER (WHERE trip_day IS NOT NULL AND trip_day <> day(trip_date)) AS BIGINT) AS wrong_day_rows
FROM ({SILVER_SQL}) AS silver
WHERE trip_date IS NOT NULL AND (trip_day IS NULL OR trip_day <> day(trip_date))
GROUP BY trip_date"""

_RIDE = """trip_id, trip_date, trip_year, trip_month, trip_day, day_of_week, part_of_day,
    is_weekend, part_of_day_order, pickup_geom, dropoff_geom"""

HOURLY_LOAD_REPLAY_SQL = f"""{SILVER_SQL} UNION ALL
{_conform('SELECT * FROM ride_appends', "_ingested_at + INTERVAL 30 MINUTE", gated=False)}"""

REMOVE_REDELIVERIES_SQL = f"""WITH silver AS ({INCREMENTAL_SILVER_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {_RIDE} ORDER BY bronze_ingested_at, silver_transformed_at) AS delivery FROM silver)
SELECT {_RIDE}, bronze_ingested_at, silver_transformed_at FROM numbered WHERE trip_id IS NULL OR delivery = 1"""

REPAIR_CALENDAR_LABELS_SQL = f"""WITH silver AS ({INCREMENTAL_SILVER_SQL}),
calendar AS (SELECT *, CAST(day(trip_date) AS INTEGER) AS right_day, upper(dayname(trip_date)) AS right_name,
    isodow(trip_date) >= 6 AS right_flag FROM silver)
SELECT trip_id, trip_date, trip_year, trip_month, coalesce(right_day, trip_day) AS trip_day,
    coalesce(right_name, day_of_week) AS day_of_week, part_of_day, coalesce(right_flag, is_weekend) AS is_weekend,
    part_of_day_order, pickup_geom, dropoff_geom, bronze_ingested_at,
    CASE WHEN trip_date IS NULL OR (trip_day IS NOT DISTINCT FROM right_day AND day_of_week IS NOT DISTINCT FROM right_name
        AND is_weekend = right_flag) THEN silver_transformed_at ELSE {REBUILD_TIME} END AS silver_transformed_at
FROM calendar"""

WITHDRAW_FEED_SQL = f"""{SILVER_SQL} UNION ALL
{_conform("SELECT * FROM ride_appends WHERE _source IS DISTINCT FROM 'TRIP_FEED_BACKFILL'", HOURLY_RUN_TIME, gated=False)}"""


def _coordinate(geometry: str, group: int) -> str:
    number = r"(-?[0-9]{1,3}(?:\.[0-9]{1,15})?)"
    pattern = rf"(?i)\A(?:SRID=[0-9]+;)?POINT *\({number} +{number}\)\z"
    return f"CAST(nullif(regexp_extract({geometry}, '{pattern}', {group}), '') AS DECIMAL(38,15))"


_AREAS = ", ".join(
    f"CAST(floor({_coordinate(f'{end}_geom', group)} * 100) AS INTEGER) AS {end}_{axis}"
    for end in ("pickup", "dropoff")
    for group, axis in ((1, "x"), (2, "y"))
)
TRIP_FLOWS_SQL = f"""SELECT pickup_x, pickup_y, dropoff_x, dropoff_y, CAST(count(trip_id) AS BIGINT) AS total_trips
FROM (SELECT trip_id, {_AREAS} FROM ({SILVER_SQL}) AS silver) AS areas
GROUP BY pickup_x, pickup_y, dropoff_x, dropoff_y"""

TRIP_DISTANCES_SQL = f"""WITH ends AS (
    SELECT day_of_week, part_of_day, {_coordinate('pickup_geom', 1)} AS x1, {_coordinate('pickup_geom', 2)} AS y1,
        {_coordinate('dropoff_geom', 1)} AS x2, {_coordinate('dropoff_geom', 2)} AS y2
    FROM ({SILVER_SQL}) AS silver WHERE trip_id IS NOT NULL),
trips AS (
    SELECT day_of_week, part_of_day, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(CAST(y2 - y1 AS DOUBLE)) / 2), 2)
        + cos(radians(CAST(y1 AS DOUBLE))) * cos(radians(CAST(y2 AS DOUBLE))) * pow(sin(radians(CAST(x2 - x1 AS DOUBLE)) / 2), 2)))) AS km
    FROM ends WHERE abs(x1) <= 180 AND abs(x2) <= 180 AND abs(y1) <= 90 AND abs(y2) <= 90
        AND NOT (x1 = 0 AND y1 = 0) AND NOT (x2 = 0 AND y2 = 0)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day_of_week, part_of_day ORDER BY km) AS n,
        count(*) OVER (PARTITION BY day_of_week, part_of_day) AS total FROM trips)
SELECT day_of_week, part_of_day, CAST(count(*) AS BIGINT) AS trips, avg(km) AS mean_km,
    min(km) FILTER (WHERE 100 * n >= 50 * total) AS median_km, min(km) FILTER (WHERE 100 * n >= 95 * total) AS p95_km
FROM ranked GROUP BY day_of_week, part_of_day"""

DAILY_TRIPS_TREND_SQL = f"""WITH dates AS (
    SELECT trip_date, CAST(sum(total_trips) AS BIGINT) AS total_trips
    FROM ({INCREMENTAL_REFRESH_SQL}) AS daily WHERE trip_date IS NOT NULL GROUP BY trip_date)
SELECT d.trip_date, d.total_trips,
    (SELECT CAST(sum(w.total_trips) AS BIGINT) FROM dates w WHERE w.trip_date BETWEEN d.trip_date - 6 AND d.trip_date) AS trips_7_days,
    e.total_trips AS week_earlier_trips,
    CASE WHEN e.total_trips <> 0 THEN 100.0::DOUBLE * (d.total_trips - e.total_trips) / e.total_trips END AS change_pct
FROM dates d LEFT JOIN dates e ON e.trip_date = d.trip_date - 7"""

GOLD_WEEKEND_SHARE_SQL = f"""WITH rows AS (
    SELECT is_weekend, total_trips AS w, 0 AS d, 0 AS p FROM ({WEEKEND_VS_WEEKDAY_SQL}) AS weekend
    UNION ALL SELECT is_weekend, 0, total_trips, 0 FROM ({INCREMENTAL_REFRESH_SQL}) AS daily
    UNION ALL SELECT is_weekend, 0, 0, total_trips FROM ({HOURLY_PATTERN_SQL}) AS pattern),
sums AS (SELECT is_weekend, CAST(sum(w) AS BIGINT) AS w, CAST(sum(d) AS BIGINT) AS d, CAST(sum(p) AS BIGINT) AS p FROM rows GROUP BY is_weekend),
whole AS (SELECT CAST(sum(w) AS BIGINT) AS n FROM sums)
SELECT is_weekend, w AS total_trips, CAST(((20000 * w + n) // nullif(2 * n, 0)) / 100.0 AS DOUBLE) AS pct_of_trips,
    d AS daily_trips, p AS pattern_trips, w = d AS agrees
FROM sums, whole"""
