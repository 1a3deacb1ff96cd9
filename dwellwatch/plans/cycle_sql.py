"""DuckDB reference queries for the deterministic outputs of scheduled checks and training runs."""

from dwellwatch.plans.behaviour_sql import BEHAVIOUR_REPORT
from dwellwatch.plans.fleet_sql import (
    NOW,
    READING_WRITES,
    WRITES,
    hours_before_sql,
    readings_sql,
    recent,
    stays,
    transitions,
    windowed_readings_sql,
)
from dwellwatch.plans.occupancy_sql import historical_verdicts_sql, verdicts_sql


def transition_counts_sql(readings: str, end_col: str) -> str:
    """Build a subquery that counts transitions as `n` per home and window end (`end_col`)."""
    return f"(SELECT home_id, {end_col}, count(*) AS n FROM {transitions(readings, f'home_id, {end_col}')} GROUP BY ALL)"


def model_inventory_sql(version: int, as_of: str) -> str:
    """Build a query that summarizes the training inputs of each home's three models at `as_of`."""
    transition_model_queries = (
        f"""SELECT '{model_type}', home_id, count(*), len(list_distinct(list(from_loc) || list(to_loc)))
            FROM {transitions(recent(lookback_hours, as_of))} GROUP BY ALL HAVING count(*) >= {min_transitions}"""
        for model_type, lookback_hours, min_transitions in (
            ("motion", 168, 1),
            ("burglary", 1008, 2),
        )
    )
    return f"""
        SELECT model_type, {version} AS version, home_id, {as_of} AS as_of, n_inputs, n_places FROM (
            SELECT 'occupancy' AS model_type, home_id, count(*) AS n_inputs, count(DISTINCT room) AS n_places
            FROM {stays(recent(336, as_of))} GROUP BY ALL
            UNION ALL {" UNION ALL ".join(transition_model_queries)})"""


CHECKS_BETWEEN_TRAININGS = f"""
WITH checks AS (
    SELECT *, if(checked_at = {NOW}, {hours_before_sql(12)}, {NOW}) AS model_as_of
    FROM (SELECT home_id, {NOW} + to_minutes(30 * unnest(range(24))) AS checked_at FROM homes)),
facts AS (
    SELECT home_id, {NOW} + INTERVAL 1 HOUR AS checked_at,
        count(*) FILTER (snapshot = 'Old') AS n_old_facts, count(*) FILTER (snapshot = 'New') AS n_new_facts
    FROM homes LEFT JOIN ({BEHAVIOUR_REPORT}) USING (home_id) GROUP BY home_id)
SELECT home_id, checked_at, model_as_of, room, duration_seconds, mean_seconds, status, is_emergency,
    if(minute(checked_at) = 0, coalesce(recent.n, 0), NULL) AS n_transitions,
    if(minute(checked_at) = 0, coalesce(training.n, 0) >= 2, NULL) AS has_model, n_old_facts, n_new_facts
FROM {historical_verdicts_sql("checks", "checked_at")}
LEFT JOIN {transition_counts_sql(windowed_readings_sql("checks", "checked_at", 2), "checked_at")} recent USING (home_id, checked_at)
LEFT JOIN {transition_counts_sql(windowed_readings_sql("checks", "model_as_of", 1008), "model_as_of")} training USING (home_id, model_as_of)
LEFT JOIN facts USING (home_id, checked_at)"""

REFIT_LATE_HOMES = f"""
SELECT * EXCLUDE (version), EXISTS (
    FROM {READING_WRITES} late
    WHERE late.home_id = models.home_id AND received_at >= as_of AND ts < as_of
        AND ts >= as_of - to_hours(CASE model_type WHEN 'occupancy' THEN 336 WHEN 'motion' THEN 168 ELSE 1008 END)
    ) AS was_refitted
FROM ({model_inventory_sql(1, NOW)}) models"""

_TRAINED_AT = hours_before_sql(12)
_READINGS_AS_OF_TRAINING = recent(
    336, _TRAINED_AT, readings_sql(f"(FROM {WRITES} WHERE received_at < {_TRAINED_AT})")
)
REVISED_EMERGENCY_CHECKS = f"""
WITH checks AS (
    SELECT home_id, {NOW} - to_minutes(30 * unnest(range(24))) AS checked_at, {_TRAINED_AT} AS model_as_of FROM homes),
writes AS (
    SELECT home_id, checked_at, seq, ts, bucket, coalesce(room, 'unknown_room') AS room,
        ts >= {hours_before_sql(24, "checked_at")} AND ts < checked_at AS in_check, received_at >= checked_at AS is_late,
        ts >= {hours_before_sql(336, _TRAINED_AT)} AND ts < {_TRAINED_AT} AND received_at >= {_TRAINED_AT} AS late_in_model
    FROM checks JOIN {READING_WRITES} USING (home_id)),
late AS (
    SELECT home_id, checked_at, count(*) FILTER (in_check AND is_late) AS n_late_in_check,
        count(*) FILTER (late_in_model) AS n_late_in_model
    FROM writes GROUP BY ALL HAVING n_late_in_check + n_late_in_model > 0),
on_time AS (
    SELECT home_id, checked_at, seq, ts, room FROM writes WHERE in_check AND NOT is_late
    QUALIFY seq = max(seq) OVER (PARTITION BY home_id, checked_at, bucket, ts))
SELECT late.*, {_TRAINED_AT} AS model_as_of, live.is_emergency AS was_alert, whole.is_emergency AS is_alert,
    CASE WHEN is_alert > was_alert THEN 'missed' WHEN is_alert < was_alert THEN 'false_alarm' ELSE 'same' END AS effect
FROM late
JOIN {verdicts_sql("checks", "(FROM on_time)", "home_id, checked_at", _READINGS_AS_OF_TRAINING, "home_id")} live
    USING (home_id, checked_at)
JOIN {historical_verdicts_sql("checks", "checked_at")} whole USING (home_id, checked_at)"""
