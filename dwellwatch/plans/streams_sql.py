"""DuckDB definitions of the streaming output tables after all input has been processed."""

from dwellwatch.plans.cycle_sql import model_inventory_sql, transition_counts_sql
from dwellwatch.plans.fleet_sql import (
    EVENTS,
    NOW,
    READING_WRITES,
    READINGS,
    STAYS,
    hours_before_sql,
    seconds_between_sql,
    stays,
)
from dwellwatch.plans.messaging_sql import (
    CORRELATE_EVENTS,
    ENVELOPE_MEMBER,
    NOTIFICATION_STORE,
)
from dwellwatch.plans.movement_sql import ROOM_TRANSITIONS
from dwellwatch.plans.occupancy_sql import historical_verdicts_sql, verdicts_sql

_MAX_EVENT_TIME = f"(SELECT max(ts) FROM {READINGS})"


def ticks(interval_minutes: int, look_back_hours: int) -> str:
    """Build SQL for each home's fixed-interval ticks that have a reading in the preceding `look_back_hours`."""
    steps = f"unnest(generate_series(1, {look_back_hours * 60 // interval_minutes}))"
    return f"""(
        SELECT DISTINCT * FROM (
            SELECT home_id, time_bucket(INTERVAL {interval_minutes} MINUTE, ts) + to_minutes({interval_minutes} * {steps}) AS tick
            FROM {READINGS})
        WHERE tick <= {_MAX_EVENT_TIME})"""


STREAM_READINGS = f"""
SELECT seq, home_id, ts, bucket, sensor, room, location, ts::DATE AS reading_date, received_at
FROM {READINGS}"""

STREAM_ROOM_STAYS = f"""
SELECT * EXCLUDE (last_room)
FROM {STAYS} JOIN (SELECT home_id, last(room ORDER BY ts, seq) AS last_room FROM {READINGS} GROUP BY ALL)
    USING (home_id)
QUALIFY group_id < max(group_id) OVER (PARTITION BY home_id) OR last_room = 'livingroom_door_open'"""

STREAM_TRANSITIONS = ROOM_TRANSITIONS

STREAM_EMERGENCY_MONITOR = f"""
WITH checks AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, tick - INTERVAL 1 MICROSECOND) AS model_as_of FROM {ticks(30, 24)})
SELECT home_id, tick, model_as_of, room, duration_seconds, status, is_emergency
FROM {historical_verdicts_sql("checks", "tick")}"""

_LATEST_REFRESH_TIME = f"time_bucket(INTERVAL 12 HOUR, {_MAX_EVENT_TIME})"
STREAM_MODEL_REFRESH = f"{model_inventory_sql(1, _LATEST_REFRESH_TIME)} UNION ALL {model_inventory_sql(2, hours_before_sql(12, _LATEST_REFRESH_TIME))}"


def _received_readings_sql(windows: str, end_col: str, look_back_hours: int) -> str:
    """Build SQL for each window's readings, using only the writes received before its `end_col` timestamp."""
    return f"""(
        SELECT home_id, seq, ts, {end_col}, 'any' AS sensor, coalesce(room, 'unknown_room') AS room, value_str AS location
        FROM {READING_WRITES} JOIN (SELECT DISTINCT home_id, {end_col} FROM {windows}) USING (home_id)
        WHERE ts >= {hours_before_sql(look_back_hours, end_col)} AND ts < {end_col} AND received_at < {end_col}
        QUALIFY seq = max(seq) OVER (PARTITION BY home_id, {end_col}, bucket, ts))"""


# Covers only the deterministic columns of `stream_live_monitoring`.
LIVE_TICKS = f"""
WITH ticks AS (
    SELECT *,
        if(tick = {hours_before_sql(24)}, NULL, time_bucket(INTERVAL 12 HOUR, tick - INTERVAL 1 SECOND)) AS model_as_of
    FROM (SELECT home_id, {NOW} + to_minutes(30 * unnest(range(-48, 24))) AS tick FROM homes)),
trainings AS (FROM ticks WHERE tick = time_bucket(INTERVAL 12 HOUR, tick)),
motion AS {transition_counts_sql(_received_readings_sql("trainings", "tick", 168), "tick")},
infos AS (
    SELECT DISTINCT home_id, tick FROM {stays(_received_readings_sql("trainings", "tick", 336), "home_id, tick")}
    UNION ALL SELECT home_id, tick FROM motion
    UNION ALL SELECT home_id, tick FROM {transition_counts_sql(_received_readings_sql("trainings", "tick", 1008), "tick")} WHERE n >= 2
    UNION ALL SELECT DISTINCT home_id, date_trunc('day', tick) + INTERVAL 12 HOUR FROM motion),
recent AS {_received_readings_sql("ticks", "tick", 24)},
training AS {_received_readings_sql("ticks", "model_as_of", 336)}
SELECT home_id, tick, model_as_of, duration_seconds, mean_seconds, status, is_emergency,
    if(minute(tick) = 0, coalesce(n, 0), NULL) AS n_transitions, coalesce(n_items, 0) AS n_infos
FROM {verdicts_sql("ticks", "(FROM recent)", "home_id, tick", "training", "home_id, model_as_of")}
LEFT JOIN {transition_counts_sql(_received_readings_sql("ticks", "tick", 2), "tick")} USING (home_id, tick)
LEFT JOIN (SELECT home_id, tick, count(*) AS n_items FROM infos GROUP BY ALL) USING (home_id, tick)"""

STREAM_SENSOR_LIVENESS = f"""
SELECT *, silent_seconds > 172800 AS is_silent,
    min(silent_seconds) OVER (PARTITION BY home_id) > 172800 AS home_silent
FROM (
    SELECT *, {seconds_between_sql("last_seen", "max(last_seen) OVER ()")} AS silent_seconds
    FROM (SELECT home_id, sensor, min(ts) AS first_seen, max(ts) AS last_seen,
              last(location ORDER BY ts, seq) AS last_location
          FROM {READINGS} GROUP BY ALL))"""

STREAM_CORRELATE_EVENTS = f"SELECT * EXCLUDE (wait_seconds) FROM ({CORRELATE_EVENTS})"

STREAM_ALERT_TODOS = f"""
SELECT seq, home_id, 'todo' AS kind, ts,
    if(event_name = 'EmergencyEvent', '🚨 Patient Emergency! 🚨', '🏠🚔 Burglary Alert! 🏠🔐') AS title,
    2 AS item_level, '{{' || {ENVELOPE_MEMBER} || '}}' AS body
FROM (SELECT * REPLACE (date_trunc('millisecond', ts) AS ts) FROM {EVENTS})
WHERE event_name IN ('EmergencyEvent', 'BurglaryEvent')
QUALIFY seq = max(seq) OVER (PARTITION BY home_id, event_name, ts)"""

STREAM_NOTIFICATION_STORE = NOTIFICATION_STORE
