"""DuckDB definitions of the occupancy and emergency queries. Every window is fully recomputed."""

from dwellwatch.plans.fleet_sql import (
    EVENTS,
    NOW,
    READINGS,
    STAYS,
    WRITES,
    hours_before_sql,
    readings_sql,
    recent,
    seconds_between_sql,
    segment,
    stay_stats_sql,
    stays,
    windowed_readings_sql,
)

_STATS_COLUMNS = "n_stays, mean_seconds, std_seconds"
_BOUND_COLUMNS = """if(mean_seconds < 3 * std_seconds, 0, mean_seconds - 3 * std_seconds) AS lower_bound,
    mean_seconds + 3 * std_seconds AS upper_bound"""
_IS_OUT_OF_BOUNDS = "(duration_seconds < lower_bound OR duration_seconds > upper_bound)"


def _last_stays_sql(readings: str, keys: str = "home_id") -> str:
    return f"(FROM {stays(readings, keys)} QUALIFY group_id = max(group_id) OVER (PARTITION BY {keys}))"


def verdicts_sql(
    checks: str,
    check_readings: str,
    check_keys: str,
    training_readings: str,
    model_keys: str,
) -> str:
    """Build SQL that evaluates each check's `check_readings` against a model fitted on `training_readings`."""
    return f"""(
        WITH seen AS {check_readings}, model AS {stay_stats_sql(stays(training_readings, model_keys), model_keys)}
        SELECT *, {_BOUND_COLUMNS},
            CASE WHEN n_readings IS NULL THEN 'no_data'
                 WHEN room IS NULL OR room = 'unknown_room' THEN 'unknown_location'
                 WHEN n_rooms IS NULL THEN 'no_model'
                 WHEN mean_seconds IS NULL THEN 'no_room_stats'
                 WHEN std_seconds = 0 AND duration_seconds = mean_seconds THEN 'ok_no_variance'
                 WHEN std_seconds = 0 THEN 'emergency_no_variance'
                 WHEN {_IS_OUT_OF_BOUNDS} THEN 'emergency' ELSE 'ok' END AS status,
            status LIKE 'emergency%' AS is_emergency
        FROM {checks}
        LEFT JOIN (SELECT {check_keys}, count(*) AS n_readings FROM seen GROUP BY ALL) USING ({check_keys})
        LEFT JOIN {_last_stays_sql("seen", check_keys)} USING ({check_keys})
        LEFT JOIN (SELECT {model_keys}, count(*) AS n_rooms FROM model GROUP BY ALL) USING ({model_keys})
        LEFT JOIN model USING ({model_keys}, room))"""


def _current_verdicts_sql(readings: str = READINGS) -> str:
    training_readings = recent(336, hours_before_sql(12), readings)
    return verdicts_sql(
        "homes", recent(24, NOW, readings), "home_id", training_readings, "home_id"
    )


ROOM_STAYS = f"FROM {STAYS}"

CURRENT_LOCATION = f"""
SELECT home_id, coalesce(room, 'unknown_room') AS room, start_time, end_time,
    coalesce(duration_seconds, 0) AS duration_seconds
FROM homes LEFT JOIN {_last_stays_sql(recent(24))} USING (home_id)"""

OCCUPANCY_STATS = f"FROM {stay_stats_sql(STAYS)}"

_WEEK_KEYS = "home_id, week_no, week_date"
WEEKLY_OCCUPANCY_STATS = f"""
WITH weekly AS (
    SELECT *, ((epoch_us(ts) - epoch_us(first_seen)) // (168 * 3600000000))::INT AS week_no,
        (first_seen + to_hours(168 * week_no))::DATE AS week_date
    FROM (SELECT *, min(ts) OVER (PARTITION BY home_id) AS first_seen FROM {READINGS}))
SELECT home_id, week_no, room, week_date, {_STATS_COLUMNS},
    mean_seconds - std_seconds AS band_low, mean_seconds + std_seconds AS band_high
FROM {stay_stats_sql(stays("weekly", _WEEK_KEYS), _WEEK_KEYS)}"""

OCCUPANCY_BY_DAY_SEGMENT = f"""
WITH labelled AS (SELECT *, {segment("start_time")} AS segment FROM {STAYS})
SELECT home_id, room, segment, {_STATS_COLUMNS} FROM {stay_stats_sql("labelled", "home_id, segment")}"""

TRIMMED_OCCUPANCY_STATS = f"""
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, home_id, room, duration_seconds FROM {STAYS}
    UNION ALL
    SELECT pass + 1, home_id, room, duration_seconds FROM kept WHERE pass <= 10
    WINDOW w AS (PARTITION BY home_id, room)
    QUALIFY min(duration_seconds) OVER w = max(duration_seconds) OVER w
        OR abs(duration_seconds - avg(duration_seconds) OVER w) <= 3 * stddev_samp(duration_seconds) OVER w),
passes AS {stay_stats_sql("kept", "home_id, pass")}
SELECT home_id, room, max(n_stays) AS n_stays, max(n_stays) FILTER (pass = 10) AS n_kept,
    (count(DISTINCT n_stays) FILTER (pass <= 10) - 1)::INT AS n_rounds,
    max(mean_seconds) FILTER (pass = 10) AS mean_seconds,
    max(std_seconds) FILTER (pass = 10) AS std_seconds,
    count(DISTINCT n_stays) FILTER (pass >= 10) = 1 AS converged
FROM passes GROUP BY ALL"""

ROLLING_OCCUPANCY_MODELS = f"""
WITH seen AS (
    SELECT home_id, seq, ts, room,
        time_bucket(INTERVAL 12 HOUR, ts) + to_hours(12 * unnest(range(1, 29))) AS as_of
    FROM {READINGS})
SELECT home_id, as_of, room, {_STATS_COLUMNS}
FROM {stay_stats_sql(stays(f"(FROM seen WHERE as_of <= {NOW})", "home_id, as_of"), "home_id, as_of")}"""

EMERGENCY_THRESHOLD_BACKTEST = f"""
WITH located AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, start_time) AS as_of FROM {STAYS} WHERE room != 'unknown_room'),
models AS {stay_stats_sql(stays(windowed_readings_sql("located", "as_of", 336), "home_id, as_of"), "home_id, as_of")}
SELECT home_id, room, k, count(*) AS n_stays, count(mean_seconds) AS n_judged,
    count(*) FILTER (duration_seconds < mean_seconds - k * std_seconds) AS n_short,
    count(*) FILTER (duration_seconds > mean_seconds + k * std_seconds) AS n_long
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM located) LEFT JOIN models USING (home_id, as_of, room)
GROUP BY ALL"""

TRAIN_OCCUPANCY_MODEL = f"SELECT home_id, room, {NOW} AS as_of, {_STATS_COLUMNS} FROM {stay_stats_sql(stays(recent(336)))}"

MODEL_SNAPSHOT_ROTATION = " UNION ALL ".join(
    f"""SELECT {version} AS version, home_id, room, {as_of} AS as_of, mean_seconds, std_seconds
        FROM {stay_stats_sql(stays(recent(336, as_of)))}"""
    for version, as_of in ((1, NOW), (2, hours_before_sql(12)))
)

OCCUPANCY_MODEL_DRIFT = f"""
SELECT home_id, room, earlier.mean_seconds AS old_mean_seconds,
    earlier.mean_seconds + 3 * coalesce(earlier.std_seconds, 0) AS old_upper_bound,
    later.mean_seconds AS new_mean_seconds,
    later.mean_seconds + 3 * coalesce(later.std_seconds, 0) AS new_upper_bound,
    CASE WHEN earlier.n_stays IS NULL THEN 'gained' WHEN later.n_stays IS NULL THEN 'lost'
        WHEN 4 * new_upper_bound > 5 * old_upper_bound THEN 'loosened'
        WHEN 4 * old_upper_bound > 5 * new_upper_bound THEN 'tightened' ELSE 'steady' END AS change
FROM {stay_stats_sql(stays(recent(336, hours_before_sql(12))))} earlier
FULL JOIN {stay_stats_sql(stays(recent(336)))} later USING (home_id, room)"""

EMERGENCY_CHECK = f"""
SELECT home_id, room, duration_seconds, mean_seconds, std_seconds, lower_bound, upper_bound,
    status, is_emergency
FROM {_current_verdicts_sql()}"""

EMERGENCY_HISTORY = f"""
SELECT home_id, group_id, room, start_time, duration_seconds / 60 AS duration_minutes, {_BOUND_COLUMNS},
    coalesce({_IS_OUT_OF_BOUNDS}, false) AS is_emergency
FROM {STAYS} LEFT JOIN ({TRAIN_OCCUPANCY_MODEL}) USING (home_id, room)"""


def historical_verdicts_sql(checks: str, check_time_col: str) -> str:
    """Build SQL that evaluates each check at its own timestamp against the model for its `model_as_of`."""
    check_readings = windowed_readings_sql(checks, check_time_col, 24)
    training_readings = windowed_readings_sql(checks, "model_as_of", 336)
    return verdicts_sql(
        checks,
        check_readings,
        f"home_id, {check_time_col}",
        training_readings,
        "home_id, model_as_of",
    )


EVENT_DRIVEN_EMERGENCY_CHECKS = f"""
WITH checks AS (
    SELECT seq, home_id, ts AS checked_at,
        max(if(event_name = 'TrainOccupancyModelEvent', ts, NULL))
            OVER (PARTITION BY home_id ORDER BY ts, seq) AS model_as_of
    FROM {EVENTS} QUALIFY event_name = 'CheckEmergencyEvent')
SELECT seq, home_id, checked_at, model_as_of, room, duration_seconds, status, is_emergency
FROM {historical_verdicts_sql("checks", "checked_at")}"""

LATE_DATA_VERDICT_CHANGES = f"""
SELECT home_id, coalesce(live.n_readings, 0) AS n_live, coalesce(whole.n_readings, 0) AS n_final,
    live.status AS live_status, whole.status AS final_status,
    CASE WHEN whole.is_emergency > live.is_emergency THEN 'missed'
         WHEN whole.is_emergency < live.is_emergency THEN 'false_alarm'
         WHEN whole.status = live.status THEN 'same' ELSE 'changed' END AS effect
FROM {_current_verdicts_sql(readings_sql(f"(FROM {WRITES} WHERE received_at < {NOW})"))} live
JOIN {_current_verdicts_sql()} whole USING (home_id)"""

INACTIVITY_ALERTS = f"""
WITH silences AS (
    SELECT seq, home_id, room, ts AS silent_from, hour(ts) >= 21 OR hour(ts) < 7 AS is_night,
        {seconds_between_sql("ts", f"coalesce(lead(ts) OVER w, {NOW})")} AS silent_seconds, lead(ts) OVER w IS NULL AS is_open
    FROM {READINGS} WHERE ts < {NOW}
    WINDOW w AS (PARTITION BY home_id ORDER BY ts, seq) QUALIFY room != 'livingroom_door_open')
SELECT * FROM (
    SELECT s.*, count(*) AS n_peers,
        if(min(p.silent_seconds) = max(p.silent_seconds), min(p.silent_seconds),
            avg(p.silent_seconds) + 3 * stddev_samp(p.silent_seconds)) AS limit_seconds
    FROM silences s JOIN silences p USING (home_id, room, is_night)
    WHERE p.silent_from >= {hours_before_sql(336, "s.silent_from")} AND p.silent_from < s.silent_from GROUP BY ALL)
WHERE n_peers >= 2 AND silent_seconds > limit_seconds"""
