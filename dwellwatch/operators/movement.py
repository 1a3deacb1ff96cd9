"""Location visits and the transitions between them.

A visit is a run of consecutive readings with the same *reported location*, including the door. A stay,
by contrast, is based on the catalog's room. The ordered transitions form a home's motion model.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import (
    day_name,
    day_order,
    day_segment,
    micros,
    micros_between,
    seconds_between,
    utc_date,
    utc_hour,
    to_local_time,
)
from dwellwatch.functions.sql import over
from dwellwatch.operators.ordered import RunSpec, find_runs
from dwellwatch.operators.slicing import ensure_sliced
from dwellwatch.settings import (
    ASLEEP,
    HOME_KEY,
    LONG_GAP_THRESHOLD,
    OUTSIDE,
    UNKNOWN_LOCATION,
)

TRANSITION_COLUMNS = (
    "transition_seq",
    "from_loc",
    "to_loc",
    "leave_time",
    "enter_time",
)

# A long gap counts as sleep if the preceding visit began within these hours (start inclusive, end exclusive).
NIGHT_FROM_HOUR, NIGHT_UNTIL_HOUR = 21, 7


def is_night_expr(time_expr: str, zone: str = "UTC") -> str:
    hour = utc_hour(to_local_time(time_expr, zone))
    return f"({hour} >= {NIGHT_FROM_HOUR} OR {hour} < {NIGHT_UNTIL_HOUR})"


def pause_state_expr(enter_time: str, zone: str = "UTC") -> str:
    """Return SQL that classifies a long gap as asleep or outside, based on the preceding visit's `enter_time`."""
    return f"IF({is_night_expr(enter_time, zone)}, '{ASLEEP}', '{OUTSIDE}')"


def visit_runs(
    readings: DataFrame,
    keys: Sequence[str] = HOME_KEY,
    also_first: Sequence[str] = (),
    long_pause: timedelta = LONG_GAP_THRESHOLD,
) -> DataFrame:
    """Group readings into visits, each with all the columns needed to derive its outgoing transitions.

    `closed_at` and `next_location` describe the next visit. `n_moves` counts the transitions to it,
    and `moves_before` those of all earlier visits. Each reading with a null location is its own visit.
    """
    n_moves_expr = f"""CASE
        WHEN next_ts IS NULL OR (last_location IS NULL AND next_location IS NULL) THEN 0
        WHEN {micros_between("last_ts", "next_ts")} > {micros(long_pause)}L THEN 2
        ELSE 1 END"""
    run_spec = RunSpec(
        order=("ts", "seq"),
        continues="last_location = next_location",
        first=("ts", *also_first),
        last=("ts", "location"),
        following=("ts", "location"),
        totals={"moves_before": n_moves_expr},
    )
    return find_runs(ensure_sliced(readings, keys), keys, run_spec).selectExpr(
        *keys,
        "run_no AS group_id",
        "last_location AS location",
        "first_ts AS enter_time",
        "last_ts AS leave_time",
        "n_rows AS n_readings",
        "next_ts AS closed_at",
        "next_location",
        f"{n_moves_expr} AS n_moves",
        "moves_before",
        *(f"first_{name}" for name in also_first),
    )


def build_location_visits(
    readings: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Return the visits per key, with the first sensor and the week, weekday and hour of entry."""
    enter_date = utc_date("enter_time")
    return visit_runs(readings, keys, also_first=["sensor"]).selectExpr(
        *keys,
        "group_id",
        "location",
        "first_sensor AS sensor",
        "enter_time",
        "leave_time",
        f"{seconds_between('enter_time', 'leave_time')} AS duration_seconds",
        "n_readings",
        f"weekofyear({enter_date}) AS iso_week",
        f"weekday({enter_date}) AS day_of_week",
        f"{utc_hour('enter_time')} AS enter_hour",
    )


def derive_transitions_from_visits(
    visits: DataFrame, keys: Sequence[str] = HOME_KEY, zone: str = "UTC"
) -> DataFrame:
    """Derive outgoing transitions from `visit_runs`: one per visit, or two via the asleep or outside state."""
    legs = visits.where("n_moves > 0").selectExpr(
        "*",
        f"{pause_state_expr('enter_time', zone)} AS away",
        "explode(IF(n_moves = 1, array(1), array(1, 2))) AS leg",
    )
    return legs.selectExpr(
        *keys,
        "moves_before + leg AS transition_seq",
        f"IF(leg = 1, coalesce(location, '{UNKNOWN_LOCATION}'), away) AS from_loc",
        f"IF(leg = n_moves, coalesce(next_location, '{UNKNOWN_LOCATION}'), away) AS to_loc",
        "IF(leg = 1, leave_time, closed_at) AS leave_time",
        "IF(leg = n_moves, closed_at, leave_time) AS enter_time",
    )


def room_transitions(
    readings: DataFrame,
    keys: Sequence[str] = HOME_KEY,
    long_pause: timedelta = LONG_GAP_THRESHOLD,
    zone: str = "UTC",
) -> DataFrame:
    """Return all transitions between locations, numbered per key. `zone` is the time zone for night hours."""
    return derive_transitions_from_visits(
        visit_runs(readings, keys, long_pause=long_pause), keys, zone
    )


def get_latest_transitions(transitions: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest `limit` transitions per home. Spark applies the limit per partition before the shuffle."""
    recency_expr = f"row_number() {over(HOME_KEY, ['transition_seq DESC'])} AS recency"
    return transitions.selectExpr("home_id", recency_expr, *TRANSITION_COLUMNS).where(
        f"recency <= {limit}"
    )


def label_transition_day_segments(transitions: DataFrame) -> DataFrame:
    """Label each transition with the date, weekday and day segment in which it began."""
    leave_date = utc_date("leave_time")
    return transitions.drop("enter_time").selectExpr(
        "*",
        f"{leave_date} AS move_date",
        f"{day_name(leave_date)} AS day_name",
        f"{day_order(leave_date)} AS day_order",
        f"{day_segment('leave_time')} AS segment",
    )
