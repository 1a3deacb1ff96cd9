"""DuckDB reference queries for events and dashboard notifications."""

from dwellwatch.plans.fleet_sql import (
    EVENTS,
    NOW,
    distinct_utc_rows_sql,
    recent,
    seconds_between_sql,
)

_ACTIVE_RULES = """(
    SELECT rule_name, list_sort(list_distinct(coalesce(topics, []))) AS topics FROM subscriptions
    QUALIFY seq = max(seq) OVER (PARTITION BY rule_name) AND verb = 'register')"""

_QUEUED_EVENTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY home_id, rule_name, event_name ORDER BY ts, seq) AS n
    FROM {EVENTS} JOIN {_ACTIVE_RULES} ON list_contains(topics, event_name))"""

_CONSUMED_EVENTS = f"""(
    SELECT *, n AS firing_no, max(ts) OVER w AS fired_at FROM {_QUEUED_EVENTS}
    WINDOW w AS (PARTITION BY home_id, rule_name, n) QUALIFY count(*) OVER w = len(topics))"""

ENVELOPE_MEMBER = """concat(to_json(event_name), ':{',
    if(coalesce(payload, '') IN ('', 'null', 'false', '0', '""', '[]', '{}'), '', '"data":' || payload || ','),
    '"timestamp":"', strftime(ts, '%Y-%m-%dT%H:%M:%S'), '"}')"""

ROUTE_EVENTS = (
    f"SELECT rule_name, seq, home_id, event_name, ts, payload FROM {_QUEUED_EVENTS}"
)

CORRELATE_EVENTS = f"""
SELECT home_id, rule_name, firing_no, event_name, seq, ts, fired_at, {seconds_between_sql("ts", "fired_at")} AS wait_seconds
FROM {_CONSUMED_EVENTS}"""

DISPATCH_EVENTS = f"""
SELECT home_id, rule_name, firing_no, fired_at,
    '{{' || string_agg({ENVELOPE_MEMBER}, ',' ORDER BY event_name) || '}}' AS envelope
FROM {_CONSUMED_EVENTS} GROUP BY ALL"""

EVENT_QUEUE_DEPTHS = f"""
SELECT home_id, rule_name, event_name, count(firing_no) AS head, count(*) AS tail, tail - head AS n_waiting,
    min(ts::DATE) FILTER (firing_no IS NULL) AS waiting_since, max(ts) AS last_event_at
FROM {_QUEUED_EVENTS} LEFT JOIN (SELECT rule_name, seq, firing_no FROM {_CONSUMED_EVENTS}) USING (rule_name, seq)
GROUP BY home_id, rule_name, event_name"""

CORRELATION_BACKLOG = f"""
WITH fired AS (
    SELECT home_id, rule_name, count(DISTINCT n) AS n_firings, max(fired_at) AS last_fired_at
    FROM {_CONSUMED_EVENTS} GROUP BY ALL),
waiting AS (
    SELECT home_id, rule_name, n, list(event_name ORDER BY event_name) AS ready, min(ts) AS waiting_since
    FROM {_QUEUED_EVENTS} GROUP BY ALL HAVING count(*) < max(len(topics)))
SELECT home_id, rule_name, coalesce(n, 0) AS match_no, coalesce(n_firings, 0) AS n_firings, last_fired_at,
    array_to_string(ready, ',') AS ready_topics,
    if(n IS NULL, NULL, array_to_string([t FOR t IN topics IF NOT list_contains(ready, t)], ','))
        AS waiting_topics,
    waiting_since
FROM (SELECT home_id, unnest((SELECT list(r) FROM {_ACTIVE_RULES} r), max_depth := 2) FROM homes)
LEFT JOIN fired USING (home_id, rule_name) LEFT JOIN waiting USING (home_id, rule_name)"""

_EVENT_WINDOW = "OVER (PARTITION BY home_id, event_name ORDER BY ts, seq)"
ALERT_EPISODES = f"""
WITH alerts AS (
    SELECT *, coalesce({seconds_between_sql(f"lag(ts) {_EVENT_WINDOW}", "ts")} > 7200, true)::INT AS begins
    FROM {EVENTS} WHERE event_name IN ('EmergencyEvent', 'BurglaryEvent'))
SELECT home_id, event_name, episode_no, min(ts) AS first_alert, max(ts) AS last_alert, count(*) AS n_alerts,
    last(payload ORDER BY ts, seq) AS last_payload
FROM (SELECT *, (sum(begins) {_EVENT_WINDOW})::BIGINT AS episode_no FROM alerts) GROUP BY ALL"""

_COLUMNS_WITH_TRUNCATED_TS = "* REPLACE (date_trunc('millisecond', ts) AS ts)"
NOTIFICATION_STORE = f"""
SELECT seq, home_id, kind, ts, title, item_level, body
FROM (SELECT {_COLUMNS_WITH_TRUNCATED_TS} FROM {distinct_utc_rows_sql("notifications", "ts")})
ANTI JOIN (SELECT {_COLUMNS_WITH_TRUNCATED_TS} FROM {distinct_utc_rows_sql("dismissals", "ts")}) USING (home_id, kind, ts)
WHERE kind IN ('todo', 'info') AND ts IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
    AND item_level IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY home_id, kind, ts, title, item_level)"""


def _feed_sql(kind: str, order_by: str, level_labels: tuple[str, str, str]) -> str:
    return f"""
        SELECT home_id, row_number() OVER (PARTITION BY home_id ORDER BY {order_by}) AS feed_position,
            seq, ts, title, body, item_level,
            CASE item_level WHEN 0 THEN '{level_labels[0]}' WHEN 1 THEN '{level_labels[1]}' WHEN 2 THEN '{level_labels[2]}'
                ELSE 'Outside of range [' || item_level || ']' END AS level_label,
            CASE item_level WHEN 0 THEN 'info' WHEN 1 THEN 'warn' WHEN 2 THEN 'danger'
                ELSE 'secondary' END AS severity,
            strftime(timezone('Europe/Berlin', timezone('UTC', ts)), '%-d.%-m.%Y, %H:%M:%S') AS display_time
        FROM {recent(168, NOW, f"({NOTIFICATION_STORE})")} WHERE kind = '{kind}'"""


TODO_FEED = _feed_sql(
    "todo", "item_level DESC, ts, seq", ("NORMAL", "IMPORTANT", "ALERT")
)

INFO_FEED = _feed_sql("info", "ts DESC, seq", ("LOW", "MEDIUM", "HIGH"))
