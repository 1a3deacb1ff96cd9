"""DuckDB reference queries for the anomaly model's inputs. Its randomized trees have no SQL equivalent."""

from dwellwatch.plans.fleet_sql import (
    EVENTS,
    NOW,
    TRANSITIONS,
    hours_before_sql,
    recent,
    seconds_between_sql,
    transitions,
    windowed_readings_sql,
)

TRANSITION_FEATURES = f"""
SELECT home_id, transition_seq, from_loc, to_loc, {seconds_between_sql("leave_time", "enter_time")} AS duration_seconds,
    hour(leave_time)::INT AS leave_hour, minute(leave_time)::INT AS leave_minute,
    second(leave_time)::INT AS leave_second, hour(enter_time)::INT AS enter_hour,
    minute(enter_time)::INT AS enter_minute, second(enter_time)::INT AS enter_second
FROM {TRANSITIONS}"""

ENCODE_TRANSITIONS = f"""
WITH vocabularies AS (
    SELECT home_id, list_sort(list(DISTINCT from_loc)) AS origins, list_sort(list(DISTINCT to_loc)) AS targets
    FROM {transitions(recent(1008))} GROUP BY ALL)
SELECT home_id, transition_seq, (list_position(origins, from_loc) - 1)::INT AS from_index,
    (list_position(targets, to_loc) - 1)::INT AS to_index,
    [(place = from_loc)::DOUBLE FOR place IN origins] || [(place = to_loc)::DOUBLE FOR place IN targets]
        || [duration_seconds, leave_hour, leave_minute, leave_second, enter_hour, enter_minute, enter_second]
        AS features
FROM ({TRANSITION_FEATURES}) JOIN vocabularies USING (home_id)"""

ENCODE_FLEET_TRANSITIONS = f"""
WITH vocabulary AS (
    SELECT list_sort(list(DISTINCT from_loc)) AS origins, list_sort(list(DISTINCT to_loc)) AS targets
    FROM {transitions(recent(1008))} HAVING count(*) > 0),
dense AS (
    SELECT *, [(place = from_loc)::DOUBLE FOR place IN origins] || [(place = to_loc)::DOUBLE FOR place IN targets]
        || [duration_seconds, leave_hour, leave_minute, leave_second, enter_hour, enter_minute, enter_second] AS cells
    FROM ({TRANSITION_FEATURES}), vocabulary)
SELECT home_id, transition_seq, (list_position(origins, from_loc) - 1)::INT AS from_index,
    (list_position(targets, to_loc) - 1)::INT AS to_index, len(cells)::INT AS n_features,
    [n::INT FOR n IN range(len(cells)) IF cells[n + 1] != 0] AS indices, [x FOR x IN cells IF x != 0] AS "values"
FROM dense"""

PATH_ANOMALY_DETECTION = f"""
WITH moves AS (
    SELECT *, 1 + count(*) FILTER (to_loc IN ('went to sleep', 'went outside')) OVER (
        PARTITION BY home_id ORDER BY transition_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS path_no
    FROM {TRANSITIONS}),
marked AS (
    SELECT *, min(leave_time) OVER path >= {hours_before_sql(1008)} AND max(enter_time) OVER path < {NOW} AS trains
    FROM moves WINDOW path AS (PARTITION BY home_id, path_no)),
paths AS (
    SELECT home_id, path_no, trains, min(leave_time) AS start_time, max(enter_time) AS end_time, count(*) AS n_moves,
        avg(ln((coalesce(n_a, 0) + v) / (coalesce(n_ab, 0) + 1))) AS score
    FROM marked
    JOIN (SELECT home_id, 1 + count(DISTINCT to_loc) AS v FROM marked WHERE trains GROUP BY ALL) USING (home_id)
    LEFT JOIN (SELECT home_id, from_loc, count(*) AS n_a FROM marked WHERE trains GROUP BY ALL)
        USING (home_id, from_loc)
    LEFT JOIN (SELECT home_id, from_loc, to_loc, count(*) AS n_ab FROM marked WHERE trains GROUP BY ALL)
        USING (home_id, from_loc, to_loc)
    GROUP BY ALL)
SELECT * EXCLUDE (trains), quantile_cont(score, 0.99::DOUBLE) FILTER (trains) OVER (PARTITION BY home_id) AS cutoff,
    score - cutoff > 1e-9 AS is_anomaly
FROM paths"""


def _transition_counts_sql(end_col: str, lookback_hours: int) -> str:
    transitions_sql = transitions(
        windowed_readings_sql("checks", end_col, lookback_hours), f"home_id, {end_col}"
    )
    return f"(SELECT home_id, {end_col}, count(*) AS n FROM {transitions_sql} GROUP BY ALL)"


# The deterministic columns of `event_driven_burglary_checks`.
REQUESTED_CHECK_COUNTS = f"""
WITH checks AS (
    SELECT seq, home_id, ts AS checked_at,
        max(if(event_name = 'TrainBurglaryModelEvent', ts, NULL))
            OVER (PARTITION BY home_id ORDER BY ts, seq) AS model_as_of
    FROM {EVENTS} QUALIFY event_name = 'CheckBurglaryEvent')
SELECT checks.*, coalesce(a.n, 0) AS n_training, n_training >= 2 AS has_model, coalesce(b.n, 0) AS n_transitions
FROM checks
LEFT JOIN {_transition_counts_sql("model_as_of", 1008)} a USING (home_id, model_as_of)
LEFT JOIN {_transition_counts_sql("checked_at", 2)} b USING (home_id, checked_at)"""
