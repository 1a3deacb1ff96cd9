"""DuckDB definitions of the telemetry queries."""

from dwellwatch.plans.fleet_sql import (
    BATTERY,
    NOW,
    READINGS,
    PARTITION_BY_POINT,
    STORED_POINTS,
    WRITE_OUTCOMES,
    WRITES,
    hours_before_sql,
    distinct_utc_rows_sql,
)

INGEST_SENSOR_POINTS = f"SELECT * EXCLUDE (received_at) FROM {WRITE_OUTCOMES}"

MERGE_LATE_POINTS = f"""
WITH offered AS (
    SELECT CASE WHEN received_at < {hours_before_sql(168)} THEN 1 WHEN received_at < {NOW} THEN 2 ELSE 3 END
            AS load_no,
        home_id, bucket, measurement, point_type, field, ts, point_date, max(seq) AS seq
    FROM {WRITE_OUTCOMES} WHERE outcome IN ('stored', 'replaced') GROUP BY ALL),
met AS (
    SELECT *, max(seq) OVER ({PARTITION_BY_POINT} ORDER BY load_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM offered),
counted AS (
    SELECT load_no, home_id, point_date, count(*) FILTER (held IS NULL) AS n_inserted,
        count(*) FILTER (held < seq) AS n_updated, count(*) FILTER (held >= seq) AS n_ignored
    FROM met GROUP BY ALL)
SELECT *, (sum(n_inserted) OVER (PARTITION BY home_id, point_date ORDER BY load_no))::BIGINT AS n_stored
FROM counted"""

PURGE_RECENT_POINTS = f"""
SELECT home_id, bucket, point_date, count(*) FILTER (erased) AS n_deleted,
    count(*) FILTER (NOT erased) AS n_left, min(ts) FILTER (NOT erased) AS first_left,
    max(ts) FILTER (NOT erased) AS last_left
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM {distinct_utc_rows_sql("purge_requests", "issued_at")} r
        WHERE r.home_id = p.home_id AND r.bucket = p.bucket AND p.ts <= r.issued_at
            AND epoch_us(r.issued_at) - epoch_us(p.ts) <= r.back_hours * 3600000000) AS erased
    FROM {STORED_POINTS} p)
GROUP BY ALL"""


def _json_field_sql(path: str, *types: str) -> str:
    return (
        f"if(json_type(line, '$.{path}') IN {list(types)}, line ->> '$.{path}', NULL)"
    )


_JSON_NUMERIC_TYPES = ("BIGINT", "UBIGINT", "DOUBLE")

IMPORT_READING_LINES = f"""
WITH parsed AS (
    SELECT line_id, home_id, if(json_valid(line_text), line_text, NULL)::JSON AS line FROM reading_lines),
judged AS (
    SELECT *, CASE WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN {_json_field_sql("timestamp", *_JSON_NUMERIC_TYPES)}::DOUBLE BETWEEN 0 AND 4e12 THEN 'ok'
        ELSE 'bad_time' END AS status
    FROM parsed)
SELECT line_id, home_id, status,
    make_timestamp(round({_json_field_sql("timestamp", *_JSON_NUMERIC_TYPES)}::DOUBLE * 1000)::BIGINT) AS ts,
    coalesce({_json_field_sql("sensor[0]", "VARCHAR")}, {_json_field_sql("sensor", "VARCHAR")}, 'unknown_sensor') AS sensor,
    {_json_field_sql("bucket", "VARCHAR")} AS bucket, {_json_field_sql("field", "VARCHAR")} AS field,
    {_json_field_sql("type", "VARCHAR")} AS reading_type, {_json_field_sql("value", "VARCHAR")} AS value_str,
    {_json_field_sql("value", *_JSON_NUMERIC_TYPES)}::DOUBLE AS value_num
FROM judged WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, home_id, status FROM judged WHERE status != 'ok'"""

DEBOUNCE_TRIGGERS = """
WITH marked AS (
    SELECT *, coalesce(floor(rtc_ms / 1000) - lag(floor(rtc_ms / 1000)) OVER w > 3, true) AS is_kept
    FROM (SELECT DISTINCT * FROM device_triggers)
    WINDOW w AS (PARTITION BY home_id, device_id, boot_no ORDER BY rtc_ms, seq)),
bursts AS (
    SELECT *, sum(is_kept::INT) OVER (PARTITION BY home_id, device_id, boot_no ORDER BY rtc_ms, seq) AS burst
    FROM marked)
SELECT seq, home_id, device_id, boot_no, rtc_ms, bucket, room_id,
    count(*) OVER (PARTITION BY home_id, device_id, boot_no, burst) - 1 AS n_dropped
FROM bursts QUALIFY is_kept"""


def _with_wall_time_sql(triggers: str) -> str:
    return f"""(
        SELECT t.*, s.seq AS sync_seq, s.epoch_ms + t.rtc_ms - s.rtc_ms AS wall_ms
        FROM ({triggers}) t LEFT JOIN clock_syncs s
        ON s.home_id = t.home_id AND s.device_id = t.device_id AND s.boot_no = t.boot_no
            AND s.epoch_ms IS NOT NULL AND s.rtc_ms <= t.rtc_ms
        QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY s.rtc_ms DESC, s.seq DESC) = 1)"""


ALIGN_DEVICE_CLOCK = f"SELECT * EXCLUDE (bucket, room_id) FROM {_with_wall_time_sql('FROM device_triggers')}"

DEVICE_TRIGGER_UPLOAD = f"""
SELECT seq, home_id, device_id, bucket, measurement, 'sensor-value' AS point_type, 'roomID' AS field,
    make_timestamp(wall_ms * 1000) AS ts, room_id AS value_str
FROM {_with_wall_time_sql(DEBOUNCE_TRIGGERS)} JOIN sensor_catalog USING (bucket)
WHERE wall_ms IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY home_id, bucket, wall_ms)"""

SENSOR_READINGS = (
    f"SELECT seq, home_id, ts, bucket, sensor, room, location FROM {READINGS}"
)

BATTERY_READINGS = (
    f"SELECT seq, home_id, ts, bucket, sensor, field, value_num FROM {BATTERY}"
)

_TELEMETRY_COLUMNS = "seq, home_id, ts, epoch_ms(date_trunc('millisecond', ts)) AS epoch_ms, bucket, sensor"
ALL_TELEMETRY = f"""
SELECT {_TELEMETRY_COLUMNS}, 'battery' AS reading_type, field, NULL::VARCHAR AS value_str, value_num FROM {BATTERY}
UNION ALL SELECT {_TELEMETRY_COLUMNS}, 'sensor', NULL, location, NULL FROM {READINGS}"""

SENSOR_TIMELINE_CODES = f"""
SELECT seq, home_id, ts, sensor,
    (dense_rank() OVER (PARTITION BY home_id ORDER BY sensor) - 1)::INT AS sensor_code
FROM {READINGS}"""

SCAN_SERIES = f"""
SELECT seq, home_id, bucket, field, ts, value_str, value_num FROM {WRITES}
WHERE point_type = 'sensor-value' AND measurement = 'PIR' AND field = 'roomID'
    AND ts >= {hours_before_sql(24)} AND ts < {hours_before_sql(18)}
QUALIFY seq = max(seq) OVER ({PARTITION_BY_POINT})"""

SCAN_REQUESTED_SERIES = f"""
SELECT r.request_id, p.seq, p.home_id, p.bucket, p.field, p.ts, p.value_str, p.value_num
FROM scan_requests r JOIN {STORED_POINTS} p ON p.home_id = r.home_id AND p.measurement = r.measurement
WHERE p.point_type = 'sensor-value'
    AND list_contains(r.bucket_list, p.bucket) AND list_contains(r.field_list, p.field)
    AND epoch_us(p.ts) - epoch_us(r.issued_at) + coalesce(r.start_hours, 24) * 3600000000
        BETWEEN 0 AND coalesce(r.interval_hours, 6) * 3600000000 - 1"""
