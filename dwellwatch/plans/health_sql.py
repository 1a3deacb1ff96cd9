"""DuckDB reference queries for outages and batteries."""

from dwellwatch.plans.fleet_sql import (
    BATTERY,
    NOW,
    READINGS,
    recent,
    seconds_between_sql,
)


def _gaps_sql(keys: str) -> str:
    return f"""(
        SELECT {keys}, ts AS gap_start, lead(ts) OVER (PARTITION BY {keys} ORDER BY ts) AS gap_end,
            {seconds_between_sql("gap_start", "gap_end")} AS gap_seconds
        FROM {READINGS} QUALIFY gap_seconds > 172800)"""


HOME_GAPS = f"FROM {_gaps_sql('home_id')}"

SENSOR_GAPS = f"""
SELECT * EXCLUDE (gap_seconds), round_even(gap_seconds / 86400, 0)::BIGINT AS gap_days
FROM {_gaps_sql("home_id, sensor")}"""

_WITHIN_GAP_CONDITION = (
    "x.home_id = g.home_id AND x.ts > g.gap_start AND x.ts < g.gap_end"
)
SENSOR_OUTAGE_CAUSES = f"""
WITH silences AS {_gaps_sql("home_id")}, readings AS {READINGS}, battery AS {BATTERY}
SELECT * EXCLUDE (gap_seconds),
    CASE WHEN home_silent_seconds = 0 THEN 'sensor_only'
         WHEN home_silent_seconds >= gap_seconds / 2 THEN 'whole_home' ELSE 'mixed' END AS cause
FROM (
    SELECT g.*, (SELECT count(*) FROM readings x WHERE {_WITHIN_GAP_CONDITION}) AS other_readings,
        (SELECT count(*) FROM battery x WHERE {_WITHIN_GAP_CONDITION}) AS battery_points,
        (SELECT coalesce(sum(x.gap_seconds), 0) FROM silences x
         WHERE x.home_id = g.home_id AND x.gap_start >= g.gap_start AND x.gap_end <= g.gap_end)
            AS home_silent_seconds
    FROM {_gaps_sql("home_id, sensor")} g)"""

_BATTERY_PIVOT_COLUMNS = ", ".join(
    f"arg_max(value_num, seq) FILTER (sensor = '{device}_battery' AND field = '{field}') AS {device}_{field}"
    for device in ("kitchen", "livingroom")
    for field in ("soc", "voltage")
)
BATTERY_REPORT = f"""
SELECT home_id, ts, {_BATTERY_PIVOT_COLUMNS}
FROM (FROM {recent(50 * 168, NOW, BATTERY)} QUALIFY ts >= max(ts) OVER (PARTITION BY home_id) - INTERVAL 84 DAY)
GROUP BY ALL"""

_SOC_READINGS = f"(SELECT *, value_num AS soc FROM {BATTERY} WHERE field = 'soc' AND value_num BETWEEN 0 AND 100)"
_BATTERY_WINDOW = "OVER (PARTITION BY home_id, bucket ORDER BY ts)"

BATTERY_DISCHARGE_FIT = f"""
WITH marked AS (SELECT *, coalesce(soc - lag(soc) {_BATTERY_WINDOW} > 20, true) AS begins FROM {_SOC_READINGS}),
latest AS (
    SELECT *, max(if(begins, ts, NULL)) OVER (PARTITION BY home_id, bucket) AS cycle_start
    FROM marked QUALIFY ts >= cycle_start),
fitted AS (
    SELECT home_id, bucket, cycle_start, count(*) AS n_points, arg_max(soc, ts) AS last_soc,
        if(count(*) > 1, regr_slope(soc, {seconds_between_sql("cycle_start", "ts")} / 86400), NULL) AS slope
    FROM latest GROUP BY ALL)
SELECT * EXCLUDE (slope), if(abs(slope) < 0.000001, 0, slope) AS soc_per_day,
    if(soc_per_day < 0, -last_soc / soc_per_day, NULL) AS days_left
FROM fitted"""

BATTERY_DRAIN_BY_ACTIVITY = f"""
WITH drops AS (
    SELECT home_id, bucket, device_name, ts AS start_time, lead(ts) {_BATTERY_WINDOW} AS end_time,
        soc - lead(soc) {_BATTERY_WINDOW} AS soc_drop
    FROM {_SOC_READINGS} QUALIFY end_time IS NOT NULL)
SELECT *, if(n_triggers = 0 OR soc_drop < 0, NULL, soc_drop / n_triggers) AS drop_per_trigger
FROM (
    SELECT d.home_id, d.bucket, start_time, end_time, soc_drop, count(r.seq) AS n_triggers
    FROM drops d LEFT JOIN {READINGS} r ON r.home_id = d.home_id AND r.device_name = d.device_name
        AND r.ts >= start_time AND r.ts < end_time
    GROUP BY ALL)"""
