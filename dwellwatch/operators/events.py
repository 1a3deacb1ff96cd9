"""Match a home's named events to the rules that subscribe to them.

A rule fires once it has an unconsumed event for each of its topics, consuming events in FIFO order.
The n-th firing therefore takes the n-th event of every topic, so matching reduces to row numbering.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.clock import micros, micros_between, seconds_between
from dwellwatch.functions.sql import aggregate, literals, over
from dwellwatch.functions.text import json_string, format_timestamp
from dwellwatch.operators.ordered import (
    RunSpec,
    add_row_numbers,
    add_window_columns,
    find_runs,
)
from dwellwatch.operators.slicing import slice_and_deduplicate
from dwellwatch.settings import HOME_KEY
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

EMERGENCY_EVENT = "EmergencyEvent"
BURGLARY_EVENT = "BurglaryEvent"
# Maximum gap between consecutive alerts of the same incident.
EPISODE_GAP = timedelta(hours=2)

CONSUMER_KEYS = ("home_id", "rule_name")
QUEUE_KEYS = (*CONSUMER_KEYS, "event_name")
# Payloads that are treated as empty and omitted from an envelope.
_EMPTY_PAYLOADS = ("", "null", "false", "0", '""', "[]", "{}")

# Serializes one event as a JSON envelope member: "NAME":{"data":PAYLOAD,"timestamp":"TIME"}
ENVELOPE_MEMBER = f"""concat({json_string("event_name")}, ':{{',
    IF(payload NOT IN ({literals(_EMPTY_PAYLOADS)}), '"data":' || payload || ',', ''),
    '"timestamp":"', {format_timestamp("ts", "T")}, '"}}')"""


class TimerEventNames(NamedTuple):
    """Names of the events that request an analysis and trigger retraining of its model."""

    request: str
    training: str


EMERGENCY_TIMERS = TimerEventNames("CheckEmergencyEvent", "TrainOccupancyModelEvent")
BURGLARY_TIMERS = TimerEventNames("CheckBurglaryEvent", "TrainBurglaryModelEvent")
BEHAVIOUR_TIMERS = TimerEventNames("AnalyzeMotionEvent", "TrainMotionModelEvent")


def get_timer_events(events: DataFrame, timer_names: TimerEventNames) -> DataFrame:
    """Return deduplicated timer events with the home's running `n_trainings` and latest training time, `model_as_of`."""
    timer_events = events.where(f"event_name IN ({literals(timer_names)})").selectExpr(
        "seq", "home_id", "ts", f"event_name = '{timer_names.request}' AS is_request"
    )
    return add_window_columns(
        slice_and_deduplicate(timer_events, HOME_KEY),
        HOME_KEY,
        ["ts", "seq"],
        totals={"n_trainings": "int(NOT is_request)"},
        latest={"model_as_of": "IF(is_request, NULL, ts)"},
    )


def get_requested_checks(events: DataFrame, timer_names: TimerEventNames) -> DataFrame:
    """Return each check request with the time of the home's latest preceding training event."""
    requests = get_timer_events(events, timer_names).where("is_request")
    return requests.selectExpr("seq", "home_id", "ts AS checked_at", "model_as_of")


def get_active_rules(subscriptions: DataFrame) -> DataFrame:
    """Return the rules whose latest change is a registration, each with its sorted, distinct `topics`."""
    latest_changes = aggregate(
        subscriptions, ["rule_name"], "max_by(struct(verb, topics), seq) AS last"
    )
    topics_expr = (
        "sort_array(array_distinct(array_compact(coalesce(last.topics, array()))))"
    )
    return latest_changes.where("last.verb = 'register'").selectExpr(
        "rule_name", f"{topics_expr} AS topics"
    )


def explode_rule_topics(rules: DataFrame) -> DataFrame:
    """Return one row per rule and topic (as `event_name`), with the rule's `n_topics`."""
    return rules.selectExpr(
        "rule_name", "size(topics) AS n_topics", "explode(topics) AS event_name"
    )


def fan_out_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Emit each row of `events` once per subscribed rule, preserving duplicates."""
    return events.join(explode_rule_topics(rules), "event_name").selectExpr(
        "rule_name", *events.columns
    )


def route_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate events and emit each exactly once per subscribed rule."""
    return fan_out_events(events.distinct(), rules)


def assign_queue_positions(routed_events: DataFrame) -> DataFrame:
    """Deduplicate events per rule and add `match_no`, each event's 1-based position in its queue."""
    return add_row_numbers(
        slice_and_deduplicate(routed_events, QUEUE_KEYS),
        QUEUE_KEYS,
        ["ts", "seq"],
        "match_no",
    )


def match_events(routed_events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each event's `match_no`, and `fired_at` if that match has all of the rule's topics.

    Events for topics that the rule no longer subscribes to are dropped.
    """
    match_window = over([*CONSUMER_KEYS, "match_no"])
    return assign_queue_positions(
        routed_events.join(explode_rule_topics(rules), ["rule_name", "event_name"])
    ).selectExpr(
        *routed_events.columns,
        "match_no",
        f"IF(count(*) {match_window} = n_topics, max(ts) {match_window}, NULL) AS fired_at",
    )


def apply_queue_offsets(matches: DataFrame, queue_offsets: DataFrame) -> DataFrame:
    """Offset each `match_no` by its queue's `last_no` in `queue_offsets`."""
    matches_with_offsets = matches.join(prepare_lookup(queue_offsets), list(QUEUE_KEYS))
    return matches_with_offsets.selectExpr(
        "* EXCEPT (match_no, last_no)", "match_no + last_no AS match_no"
    )


def get_rule_firings(matches: DataFrame) -> DataFrame:
    """Return the events of complete matches, each with its wait time until the rule fired."""
    return matches.where("fired_at IS NOT NULL").selectExpr(
        *CONSUMER_KEYS,
        "match_no AS firing_no",
        "event_name",
        "seq",
        "ts",
        "fired_at",
        f"{seconds_between('ts', 'fired_at')} AS wait_seconds",
    )


def envelopes(matches: DataFrame) -> DataFrame:
    """Build one JSON envelope per complete match."""
    members_expr = f"sort_array(collect_list(struct(event_name, {ENVELOPE_MEMBER} AS member))).member"
    return aggregate(
        matches.where("fired_at IS NOT NULL"),
        [*CONSUMER_KEYS, "match_no", "fired_at"],
        f"concat('{{', array_join({members_expr}, ','), '}}') AS envelope",
    )


def compute_correlation_backlog(
    homes: DataFrame, matches: DataFrame, rules: DataFrame
) -> DataFrame:
    """For each home and rule, return the firing count and the topics each incomplete match is waiting for."""
    # Aggregate all complete matches of a home and rule under match_no 0.
    match_summary = checkpoint(
        aggregate(
            matches,
            [*CONSUMER_KEYS, "IF(fired_at IS NULL, match_no, 0) AS match_no"],
            "max(match_no) AS n_firings",
            "max(fired_at) AS last_fired_at",
            "sort_array(collect_set(event_name)) AS ready",
            "min(ts) AS waiting_since",
        )
    )
    all_rules = rules.selectExpr("collect_list(struct(rule_name, topics))").scalar()
    firing_stats = match_summary.where("match_no = 0").selectExpr(
        *CONSUMER_KEYS, "n_firings", "last_fired_at"
    )
    pending_matches = match_summary.where("match_no > 0").selectExpr(
        *CONSUMER_KEYS, "match_no", "ready", "waiting_since"
    )
    return (
        homes.select("home_id", all_rules.alias("rules"))
        .select("home_id", F.inline("rules"))
        .join(firing_stats, list(CONSUMER_KEYS), "left")
        .join(pending_matches, list(CONSUMER_KEYS), "left")
        .selectExpr(
            *CONSUMER_KEYS,
            "coalesce(match_no, 0) AS match_no",
            "coalesce(n_firings, 0) AS n_firings",
            "last_fired_at",
            "array_join(ready, ',') AS ready_topics",
            "array_join(array_except(topics, ready), ',') AS waiting_topics",
            "waiting_since",
        )
    )


def sessionize_alerts(events: DataFrame, max_gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Group the alerts that overlapping checks raise for the same incident into one episode."""
    keys = ("home_id", "event_name")
    alerts = events.where(f"event_name IN ('{EMERGENCY_EVENT}', '{BURGLARY_EVENT}')")
    episode_spec = RunSpec(
        order=("ts", "seq"),
        continues=f"{micros_between('last_ts', 'next_ts')} <= {micros(max_gap)}L",
        first=("ts",),
        last=("ts", "payload"),
        following=("ts",),
    )
    return find_runs(
        slice_and_deduplicate(alerts, keys), keys, episode_spec
    ).selectExpr(
        *keys,
        "run_no AS episode_no",
        "first_ts AS first_alert",
        "last_ts AS last_alert",
        "n_rows AS n_alerts",
        "last_payload",
    )
