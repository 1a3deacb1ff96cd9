"""DuckDB definitions of the visit, transition and route queries."""

from dwellwatch.plans.fleet_sql import (
    NOW,
    TRANSITIONS,
    hours_before_sql,
    recent,
    segment,
    transitions,
    visits,
)

LOCATION_VISITS = f"""
SELECT *, week(enter_time)::INT AS iso_week, (isodow(enter_time) - 1)::INT AS day_of_week,
    hour(enter_time)::INT AS enter_hour
FROM {visits()}"""

VISIT_CSV_EXPORT = f"""
SELECT home_id, group_id, location AS value, enter_time AS start_time, leave_time AS end_time,
    concat(us // 86400000000, ' days ', replace(strftime(make_timestamp(us), '%H:%M:%S.%f'), '.000000', ''))
        AS duration,
    duration_seconds
FROM (SELECT *, epoch_us(leave_time) - epoch_us(enter_time) AS us FROM {visits()})"""

ROOM_TRANSITIONS = f"FROM {TRANSITIONS}"

TRAIN_MOTION_MODEL = f"""
SELECT home_id, transition_seq, {NOW} AS as_of, from_loc, to_loc, leave_time, enter_time
FROM {transitions(recent(168))}"""

LATEST_TRANSITIONS = f"""
SELECT home_id, (row_number() OVER (PARTITION BY home_id ORDER BY transition_seq DESC))::INT AS recency,
    * EXCLUDE (home_id)
FROM {TRANSITIONS} QUALIFY recency <= 5"""

TRANSITION_DAY_SEGMENTS = f"""
SELECT * EXCLUDE (enter_time), leave_time::DATE AS move_date, dayname(leave_time) AS day_name,
    isodow(leave_time)::INT AS day_order, {segment("leave_time")} AS segment
FROM {TRANSITIONS}"""

TRANSITION_GRAPH = f"""
SELECT *, n_moves / max(n_moves) OVER (PARTITION BY home_id) * 5 AS edge_width
FROM (SELECT home_id, from_loc, to_loc, count(*) AS n_moves FROM {TRANSITIONS} GROUP BY ALL)"""

_MATRIX_TARGETS = (
    "bathroom",
    "kitchen",
    "livingroombedarea",
    "livingroomdoor",
    "unknown",
    "went outside",
    "went to sleep",
)
TRANSITION_MATRIX = f"""
SELECT home_id, from_loc,
    {", ".join(f"count(*) FILTER (to_loc = '{target}') AS to_{target.replace(' ', '_')}" for target in _MATRIX_TARGETS)},
    count(*) FILTER (to_loc NOT IN {_MATRIX_TARGETS}) AS to_other
FROM {TRANSITIONS} GROUP BY ALL"""

_LOCATIONS_CTE = "places AS (SELECT DISTINCT home_id, unnest([from_loc, to_loc]) AS location FROM moves)"

LOCATION_DOMAIN = f"""
WITH moves AS {TRANSITIONS}, {_LOCATIONS_CTE}
SELECT home_id, location, (row_number() OVER (PARTITION BY home_id ORDER BY location))::INT AS location_no,
    count(*) FILTER (from_loc = location) AS n_out, count(*) FILTER (to_loc = location) AS n_in
FROM places JOIN moves USING (home_id) GROUP BY home_id, location"""

SEGMENT_TRANSITION_GRID = f"""
WITH moves AS (
    SELECT *, leave_time::DATE AS move_date, {segment("leave_time")} AS segment
    FROM {transitions(recent(168))}),
{_LOCATIONS_CTE}
SELECT home_id, move_date, segment, from_loc, to_loc, dayname(move_date) AS day_name,
    count(transition_seq) AS n_moves
FROM (
    SELECT DISTINCT home_id, move_date, unnest(['Night', 'Morning', 'Afternoon', 'Evening']) AS segment
    FROM moves)
JOIN (SELECT home_id, location AS from_loc FROM places) USING (home_id)
JOIN (SELECT home_id, location AS to_loc FROM places) USING (home_id)
LEFT JOIN moves USING (home_id, move_date, segment, from_loc, to_loc)
GROUP BY ALL"""

DAILY_VISITS = f"""
SELECT home_id, to_loc AS location, enter_time::DATE AS visit_date, count(*) AS n_visits
FROM {TRANSITIONS} GROUP BY ALL"""

FREQUENT_PATHS = f"""
WITH moves AS (SELECT *, count(*) OVER (PARTITION BY home_id) AS n_moves FROM {TRANSITIONS}),
paths AS (
    SELECT a.home_id, a.from_loc AS first_loc, a.to_loc AS via_loc, b.to_loc AS last_loc,
        count(*) AS n_paths, count(*) / (max(a.n_moves) - 1) AS share
    FROM moves a JOIN moves b ON a.home_id = b.home_id AND b.transition_seq = a.transition_seq + 1
    GROUP BY ALL)
SELECT home_id,
    (row_number() OVER (PARTITION BY home_id ORDER BY n_paths DESC, first_loc, via_loc, last_loc))::INT
        AS path_rank,
    * EXCLUDE (home_id)
FROM paths QUALIFY path_rank <= 5"""

WEEKLY_MOVEMENT_SHIFT = f"""
WITH routes AS (
    SELECT home_id, date_trunc('week', leave_time)::DATE AS week_date, from_loc, to_loc, count(*) AS n
    FROM {TRANSITIONS} GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY home_id, week_date) AS part FROM routes)
SELECT home_id, week_date, sum(a.n)::BIGINT AS n_moves, sum(b.n)::BIGINT AS previous_moves,
    sum(abs(coalesce(a.part, 0) - coalesce(b.part, 0))) / 2 AS shift,
    count(*) FILTER (b.n IS NULL) AS new_routes, count(*) FILTER (a.n IS NULL) AS lost_routes
FROM shares a FULL JOIN (SELECT * REPLACE (week_date + 7 AS week_date) FROM shares) b
    USING (home_id, week_date, from_loc, to_loc)
GROUP BY ALL HAVING n_moves > 0 AND previous_moves > 0"""

NEXT_LOCATION_MODEL = f"""
WITH moves AS (SELECT *, leave_time < {hours_before_sql(168)} AS trains FROM ({TRANSITION_DAY_SEGMENTS})),
best AS (
    FROM (SELECT home_id, from_loc, segment, to_loc AS predicted_loc, count(*) AS n
          FROM moves WHERE trains GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY home_id, from_loc, segment ORDER BY n DESC, predicted_loc) = 1)
SELECT home_id, from_loc, segment, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
    predicted_loc, max(n) / count(*) FILTER (trains) AS probability,
    count(*) FILTER (NOT trains AND to_loc = predicted_loc) AS n_correct
FROM moves LEFT JOIN best USING (home_id, from_loc, segment) GROUP BY ALL"""

LOCATION_FORECAST = f"""
WITH RECURSIVE moves AS {TRANSITIONS}, {_LOCATIONS_CTE},
starts AS (SELECT home_id, arg_max(to_loc, transition_seq) AS start_loc FROM moves GROUP BY ALL),
exits AS (
    SELECT p.home_id, location, coalesce(to_loc, location) AS target, count(*) AS n
    FROM places p LEFT JOIN moves m ON m.home_id = p.home_id AND from_loc = location GROUP BY ALL),
chances AS (SELECT *, n / sum(n) OVER (PARTITION BY home_id, location) AS chance FROM exits),
walk AS (
    SELECT home_id, 0 AS step, start_loc AS location, 1::DOUBLE AS p FROM starts
    UNION ALL
    SELECT home_id, step + 1, target, sum(p * chance)
    FROM walk JOIN chances USING (home_id, location) WHERE step < 10 GROUP BY ALL)
SELECT home_id, step, location, start_loc, coalesce(p, 0) AS probability
FROM (SELECT *, unnest(range(1, 11))::INT AS step FROM places) JOIN starts USING (home_id)
LEFT JOIN walk USING (home_id, step, location)"""
