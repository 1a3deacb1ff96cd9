"""DuckDB reference queries for sleep, time outside and behaviour reports."""

from dwellwatch.plans.fleet_sql import (
    EVENTS,
    NOW,
    READINGS,
    STAYS,
    TRANSITIONS,
    hours_before_sql,
    recent,
    seconds_between_sql,
    transitions,
    windowed_readings_sql,
)

_SNAPSHOT_KEYS = "home_id, snapshot"
_MODEL_KEYS = "home_id, model_as_of"
_STANDARD_LOCATIONS = "('bathroom', 'kitchen', 'livingroombedarea', 'livingroomdoor')"


def _numbered(transitions_sql: str, location_col: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, {location_col} AS state, leave_time AS ts,
            row_number() OVER (PARTITION BY {keys}, {location_col} ORDER BY transition_seq) AS n
        FROM {transitions_sql} WHERE {location_col} IN ('went to sleep', 'went outside'))"""


def _sleep_times_sql(transitions_sql: str, keys: str = "home_id") -> str:
    subqueries = (
        f"""SELECT {keys}, '{kind}' AS kind, n AS occurrence, ts
            FROM {_numbered(transitions_sql, location_col, keys)} WHERE state = 'went to sleep'"""
        for kind, location_col in (("bed", "to_loc"), ("wake_up", "from_loc"))
    )
    return f"({' UNION ALL '.join(subqueries)})"


def _state_periods_sql(transitions_sql: str, keys: str = "home_id") -> str:
    return f"""(
        SELECT {keys}, state, n AS period_no, a.ts AS start_time, b.ts AS end_time,
            {seconds_between_sql("a.ts", "b.ts")} AS duration_seconds
        FROM {_numbered(transitions_sql, "to_loc", keys)} a JOIN {_numbered(transitions_sql, "from_loc", keys)} b
            USING ({keys}, state, n))"""


def _split_periods_by_day_sql(transitions_sql: str, keys: str = "home_id") -> str:
    return f"""(
        SELECT {keys}, state, period_no, day::DATE AS period_date,
            epoch_us(least(end_time, day + INTERVAL 1 DAY)) - epoch_us(greatest(start_time, day))
                + if(day::DATE = end_time::DATE, 0, 999999) AS duration_us
        FROM (SELECT *, unnest(generate_series(start_time::DATE, end_time::DATE, INTERVAL 1 DAY)) AS day
              FROM {_state_periods_sql(transitions_sql, keys)} WHERE start_time <= end_time))"""


def _totals(transitions_sql: str, keys: str = "home_id") -> str:
    return f"""(
        SELECT {keys}, state, period_date, count(*) AS n_periods, sum(duration_us) / 1e6 AS total_seconds,
            concat(sum(duration_us) // 3600000000, 'h ', sum(duration_us) % 3600000000 // 60000000, 'm')
                AS total_time
        FROM {_split_periods_by_day_sql(transitions_sql, keys)} GROUP BY ALL)"""


def _sleep_outside_summary_sql(transitions_sql: str, keys: str = "home_id") -> str:
    return f"""(
        SELECT {keys}, period_date, dayname(period_date) AS day_name,
            coalesce(max(total_time) FILTER (state = 'went to sleep'), '0') AS sleep_time,
            coalesce(max(total_time) FILTER (state = 'went outside'), '0') AS time_outside
        FROM {_totals(transitions_sql, keys)} GROUP BY ALL)"""


def _behaviour_facts_sql(transitions_sql: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, 'sleep_outside' AS section, period_date::VARCHAR AS item,
            unnest(['sleep_time', 'time_outside']) AS subitem, unnest([sleep_time, time_outside]) AS value_text
        FROM {_sleep_outside_summary_sql(transitions_sql, keys)}
        UNION ALL
        SELECT {keys}, 'visits', enter_time::DATE::VARCHAR, to_loc, count(*)::VARCHAR
        FROM {transitions_sql} WHERE to_loc IN {_STANDARD_LOCATIONS} GROUP BY ALL
        UNION ALL
        SELECT {keys}, 'sleep_times', kind, occurrence::VARCHAR, strftime(ts, '%Y-%m-%d %H:%M:%S')
        FROM {_sleep_times_sql(transitions_sql, keys)}
        UNION ALL
        SELECT {keys}, 'moves', from_loc, to_loc, count(transition_seq)::VARCHAR
        FROM (SELECT DISTINCT {keys}, from_loc FROM {transitions_sql})
        JOIN (SELECT DISTINCT {keys}, to_loc FROM {transitions_sql}) USING ({keys})
        LEFT JOIN {transitions_sql} USING ({keys}, from_loc, to_loc) GROUP BY ALL)"""


def _snapshots_sql(hours_apart: int) -> str:
    return f"""(
        SELECT *, 'Old' AS snapshot FROM {transitions(recent(168, hours_before_sql(hours_apart)))}
        UNION ALL SELECT *, 'New' FROM {transitions(recent(168))})"""


BED_AND_WAKE_TIMES = f"WITH moves AS {TRANSITIONS} FROM {_sleep_times_sql('moves')}"

STATE_PERIODS = f"WITH moves AS {TRANSITIONS} FROM {_state_periods_sql('moves')}"

SPLIT_PERIODS_BY_DAY = (
    f"WITH moves AS {TRANSITIONS} FROM {_split_periods_by_day_sql('moves')}"
)

DAILY_PERIOD_TOTALS = f"WITH moves AS {TRANSITIONS} FROM {_totals('moves')}"

SLEEP_OUTSIDE_SUMMARY = (
    f"WITH moves AS {TRANSITIONS} FROM {_sleep_outside_summary_sql('moves')}"
)

LOCAL_DAY_PERIOD_TOTALS = f"""
WITH moves AS {transitions(hour="hour(timezone('Europe/Berlin', timezone('UTC', enter_time)))")},
shares AS (
    SELECT *, least(epoch_us(end_time), epoch_us(timezone('Europe/Berlin', day + INTERVAL 1 DAY)))
        - greatest(epoch_us(start_time), epoch_us(timezone('Europe/Berlin', day))) AS us
    FROM (SELECT *, unnest(generate_series(start_time::DATE, end_time::DATE + 1, INTERVAL 1 DAY)) AS day
          FROM {_state_periods_sql("moves")}))
SELECT home_id, state, day::DATE AS local_date, sum(us) / 1e6 AS total_seconds
FROM shares WHERE us > 0 GROUP BY ALL"""

DAILY_ACTIVITY_PROFILE = f"""
WITH moves AS {TRANSITIONS}
SELECT home_id, day AS activity_date, n_readings, first_seen, last_seen, coalesce(n_stays, 0) AS n_stays,
    longest_stay_seconds, coalesce(n_moves, 0) AS n_moves, coalesce(bathroom, 0) AS bathroom_visits,
    coalesce(kitchen, 0) AS kitchen_visits, coalesce(asleep, 0) AS sleep_seconds,
    coalesce(outside, 0) AS outside_seconds
FROM (SELECT home_id, ts::DATE AS day, count(*) AS n_readings, min(ts) AS first_seen, max(ts) AS last_seen
      FROM {READINGS} GROUP BY ALL)
LEFT JOIN (
    SELECT home_id, start_time::DATE AS day, count(*) AS n_stays, max(duration_seconds) AS longest_stay_seconds
    FROM {STAYS} GROUP BY ALL) USING (home_id, day)
LEFT JOIN (
    SELECT home_id, leave_time::DATE AS day, count(*) AS n_moves FROM moves GROUP BY ALL) USING (home_id, day)
LEFT JOIN (
    SELECT home_id, enter_time::DATE AS day, count(*) FILTER (to_loc = 'bathroom') AS bathroom,
        count(*) FILTER (to_loc = 'kitchen') AS kitchen
    FROM moves GROUP BY ALL) USING (home_id, day)
LEFT JOIN (
    SELECT home_id, period_date AS day, max(total_seconds) FILTER (state = 'went to sleep') AS asleep,
        max(total_seconds) FILTER (state = 'went outside') AS outside
    FROM {_totals("moves")} GROUP BY ALL) USING (home_id, day)"""

BEHAVIOUR_REPORT = f"WITH moves AS {_snapshots_sql(12)} FROM {_behaviour_facts_sql('moves', _SNAPSHOT_KEYS)}"

DAILY_BEHAVIOUR_REPORTS = f"""
WITH noons AS (
    SELECT DISTINCT home_id, ts::DATE + INTERVAL 12 HOUR + to_days(unnest(range(9))) AS report_time FROM {READINGS}),
asked AS (
    SELECT home_id, report_time, unnest(['Old', 'New']) AS snapshot,
        unnest([{hours_before_sql(12, "report_time")}, report_time]) AS model_as_of
    FROM noons WHERE report_time <= {NOW}),
moves AS {transitions(windowed_readings_sql("asked", "model_as_of", 168), _MODEL_KEYS)}
SELECT * EXCLUDE (model_as_of) FROM asked JOIN {_behaviour_facts_sql("moves", _MODEL_KEYS)} USING ({_MODEL_KEYS})"""

EVENT_DRIVEN_BEHAVIOUR_REPORTS = f"""
WITH requests AS (
    SELECT seq, home_id, ts AS report_time,
        list(ts ORDER BY ts) FILTER (event_name = 'TrainMotionModelEvent')
            OVER (PARTITION BY home_id ORDER BY ts, seq) AS trainings
    FROM {EVENTS} QUALIFY event_name = 'AnalyzeMotionEvent'),
asked AS (
    SELECT seq, home_id, report_time, unnest(['Old', 'New']) AS snapshot,
        unnest([trainings[-2], trainings[-1]]) AS model_as_of
    FROM requests),
moves AS {transitions(windowed_readings_sql("asked", "model_as_of", 168), _MODEL_KEYS)}
FROM asked JOIN {_behaviour_facts_sql("moves", _MODEL_KEYS)} USING ({_MODEL_KEYS})"""

BEHAVIOUR_COMPARISON = f"""
WITH report AS ({BEHAVIOUR_REPORT}),
facts AS (
    FROM report WHERE section != 'sleep_times' AND (section, value_text) != ('moves', '0')
    UNION ALL
    SELECT {_SNAPSHOT_KEYS}, section, item, value_text, count(*)::VARCHAR FROM report WHERE section = 'sleep_times'
    GROUP BY ALL)
SELECT home_id, section, item, subitem, coalesce(a.value_text, '0') AS old_text,
    coalesce(b.value_text, '0') AS new_text, old_text != new_text AS has_changed
FROM (FROM facts WHERE snapshot = 'Old') a FULL JOIN (FROM facts WHERE snapshot = 'New') b
    USING (home_id, section, item, subitem)"""

WEEKDAY_BEHAVIOUR_COMPARISON = f"""
WITH moves AS {_snapshots_sql(168)},
metrics AS (
    SELECT {_SNAPSHOT_KEYS}, isodow(period_date) AS day,
        if(state = 'went to sleep', 'sleep_seconds', 'outside_seconds') AS metric, sum(total_seconds) AS amount
    FROM {_totals("moves", _SNAPSHOT_KEYS)} GROUP BY ALL
    UNION ALL
    SELECT {_SNAPSHOT_KEYS}, isodow(enter_time), 'visits_' || to_loc, count(*)
    FROM moves WHERE to_loc IN {_STANDARD_LOCATIONS} GROUP BY ALL
    UNION ALL
    SELECT {_SNAPSHOT_KEYS}, isodow(leave_time), 'first_wake_up', floor(epoch(min(leave_time::TIME)))
    FROM moves WHERE from_loc = 'went to sleep' GROUP BY ALL
    UNION ALL
    SELECT {_SNAPSHOT_KEYS}, isodow(leave_time), 'last_bed', floor(epoch(max(leave_time::TIME)))
    FROM moves WHERE to_loc = 'went to sleep' GROUP BY ALL)
SELECT *, new_value - old_value AS difference
FROM (SELECT home_id, day::INT AS day_order, metric, max(amount) FILTER (snapshot = 'Old') AS old_value,
          max(amount) FILTER (snapshot = 'New') AS new_value
      FROM metrics GROUP BY ALL)"""
