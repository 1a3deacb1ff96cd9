"""Shared DuckDB subqueries for points, readings, stays, visits and transitions.

Each subquery is wrapped in parentheses. Timestamps are timezone-naive UTC.
"""

from dwellwatch.settings import DEFAULT_NOW

NOW = f"TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}'"


def hours_before_sql(hours: int, timestamp: str = NOW) -> str:
    return f"({timestamp} - INTERVAL {hours} HOUR)"


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def segment(timestamp: str) -> str:
    return f"['Night', 'Morning', 'Afternoon', 'Evening'][hour({timestamp}) // 6 + 1]"


def distinct_utc_rows_sql(table: str, *timestamp_cols: str) -> str:
    """Build a subquery that deduplicates a raw table and converts `timestamp_cols` to naive UTC."""
    utc_exprs = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in timestamp_cols
    )
    return f"(SELECT DISTINCT * REPLACE ({utc_exprs}) FROM {table})"


WRITES = distinct_utc_rows_sql("sensor_points", "ts", "received_at")
PARTITION_BY_POINT = "PARTITION BY home_id, bucket, measurement, point_type, field, ts"

WRITE_OUTCOMES = f"""(
    SELECT *, ts::DATE AS point_date,
        CASE WHEN ts IS NULL THEN 'no_time'
             WHEN measurement IS NULL OR field IS NULL THEN 'no_series'
             WHEN bucket NOT IN (SELECT bucket FROM sensor_catalog) THEN 'unknown_bucket'
             WHEN seq < max(seq) OVER ({PARTITION_BY_POINT}) THEN 'replaced'
             ELSE 'stored' END AS outcome
    FROM {WRITES})"""
STORED_POINTS = f"(SELECT * FROM {WRITE_OUTCOMES} WHERE outcome = 'stored')"


def _enabled_points_sql(writes: str) -> str:
    return f"""(
        SELECT p.*, coalesce(c.sensor_names[1], 'unknown_sensor') AS sensor,
            coalesce(c.room, 'unknown_room') AS room, c.device_name
        FROM (SELECT * FROM {writes} QUALIFY seq = max(seq) OVER ({PARTITION_BY_POINT})) p
        JOIN sensor_catalog c ON c.bucket = p.bucket AND c.measurement = p.measurement
        WHERE c.enabled AND p.ts IS NOT NULL AND p.point_type = 'sensor-value')"""


def readings_sql(writes: str) -> str:
    return f"""(
        SELECT *, value_str AS location FROM {_enabled_points_sql(writes)}
        WHERE field = 'roomID' AND measurement IN ('PIR', 'MagneticSwitch'))"""


READINGS = readings_sql(WRITES)
READING_WRITES = f"""(
    FROM {WRITES} JOIN sensor_catalog USING (bucket, measurement)
    WHERE enabled AND point_type = 'sensor-value' AND field = 'roomID' AND measurement IN ('PIR', 'MagneticSwitch'))"""
BATTERY = f"""(
    SELECT * FROM {_enabled_points_sql(WRITES)}
    WHERE measurement = 'battery' AND field IN ('soc', 'voltage') AND isfinite(value_num))"""


def recent(lookback_hours: int, end: str = NOW, source: str = READINGS) -> str:
    return f"(SELECT * FROM {source} WHERE ts >= {hours_before_sql(lookback_hours, end)} AND ts < {end})"


def windowed_readings_sql(windows: str, end_col: str, lookback_hours: int) -> str:
    """Build a range join of readings to `windows`, with one row per reading and distinct (home, `end_col`) window."""
    return f"""(
        SELECT r.home_id, r.seq, r.ts, r.sensor, r.room, r.location, m.{end_col}
        FROM {READINGS} r JOIN (SELECT DISTINCT home_id, {end_col} FROM {windows}) m
        ON r.home_id = m.home_id AND r.ts >= {hours_before_sql(lookback_hours, f"m.{end_col}")} AND r.ts < m.{end_col})"""


def _add_group_id_sql(readings: str, label_col: str, keys: str) -> str:
    over_clause = f"OVER (PARTITION BY {keys} ORDER BY ts, seq)"
    return f"""(
        SELECT *, (sum(begins) {over_clause})::BIGINT AS group_id
        FROM (SELECT *, coalesce({label_col} != lag({label_col}) {over_clause}, true)::INT AS begins FROM {readings}))"""


def stays(readings: str = READINGS, keys: str = "home_id") -> str:
    return f"""(
        SELECT {keys}, group_id, room, min(ts) AS start_time, max(ts) AS end_time,
            {seconds_between_sql("min(ts)", "max(ts)")} AS duration_seconds
        FROM {_add_group_id_sql(readings, "room", keys)}
        WHERE room != 'livingroom_door_open' GROUP BY ALL)"""


def stay_stats_sql(stays_sql: str, keys: str = "home_id") -> str:
    all_equal = "min(duration_seconds) = max(duration_seconds)"
    return f"""(
        SELECT {keys}, room, count(*) AS n_stays, sum(duration_seconds) AS total_seconds,
            if({all_equal}, min(duration_seconds), avg(duration_seconds)) AS mean_seconds,
            if({all_equal}, 0, stddev_samp(duration_seconds)) AS std_seconds
        FROM {stays_sql} GROUP BY ALL)"""


def visits(readings: str = READINGS, keys: str = "home_id") -> str:
    return f"""(
        SELECT {keys}, group_id, location, first(sensor ORDER BY ts, seq) AS sensor,
            min(ts) AS enter_time, max(ts) AS leave_time,
            {seconds_between_sql("min(ts)", "max(ts)")} AS duration_seconds, count(*) AS n_readings
        FROM {_add_group_id_sql(readings, "location", keys)} GROUP BY ALL)"""


def transitions(
    readings: str = READINGS, keys: str = "home_id", hour: str = "hour(enter_time)"
) -> str:
    return f"""(
        WITH pairs AS (
            SELECT {keys}, group_id, coalesce(location, 'unknown') AS origin,
                coalesce(lead(location) OVER w, 'unknown') AS target,
                leave_time AS left_at, lead(enter_time) OVER w AS entered_at,
                if({hour} >= 21 OR {hour} < 7, 'went to sleep', 'went outside') AS away,
                {seconds_between_sql("leave_time", "lead(enter_time) OVER w")} > 1800 AS is_long
            FROM {visits(readings, keys)}
            WINDOW w AS (PARTITION BY {keys} ORDER BY group_id)
            QUALIFY location IS DISTINCT FROM lead(location) OVER w),
        legs AS (
            SELECT {keys}, group_id, 1 AS leg, origin AS from_loc, target AS to_loc,
                left_at AS leave_time, entered_at AS enter_time FROM pairs WHERE NOT is_long
            UNION ALL SELECT {keys}, group_id, 1, origin, away, left_at, left_at FROM pairs WHERE is_long
            UNION ALL SELECT {keys}, group_id, 2, away, target, entered_at, entered_at FROM pairs WHERE is_long)
        SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY group_id, leg) AS transition_seq,
            from_loc, to_loc, leave_time, enter_time
        FROM legs)"""


STAYS = stays()
TRANSITIONS = transitions()
EVENTS = distinct_utc_rows_sql("named_events", "ts")
