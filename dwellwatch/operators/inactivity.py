"""Detect abnormally long periods without motion. The stay check misses them, as a stay ends at its last reading."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import instant, micros, micros_between, shift_time
from dwellwatch.functions.moments import MEAN_AND_STD, MOMENTS, moment_terms
from dwellwatch.functions.sql import aggregate, over
from dwellwatch.functions.text import duration_text, format_timestamp
from dwellwatch.operators.movement import is_night_expr
from dwellwatch.operators.ordered import add_window_columns
from dwellwatch.operators.slicing import SLICE_COLUMN, Slicing, ensure_sliced
from dwellwatch.settings import (
    DOOR_ROOM,
    EMERGENCY_THRESHOLD,
    HOME_KEY,
    OCCUPANCY_LOOK_BACK,
)
from dwellwatch.sources.scratch import checkpoint

_BASELINE_KEYS = ("home_id", "room", "is_night")
_ORDER_BY_START = ("unix_micros(silent_from)",)

INACTIVITY_MESSAGE_EXPR = f"""concat('No motion for ', {duration_text("silent_seconds")}, ' since ', {format_timestamp("silent_from")},
    ' UTC, when it was last seen in the room ', room, '. Up to ', {duration_text("limit_seconds")},
    ' is usual there at that time of day. Please check on the resident.')"""


def find_inactivity_periods(readings: DataFrame, now: datetime) -> DataFrame:
    """Return the period from each room reading to the home's next reading, or to `now`. Readings must precede `now`."""
    with_next_ts = add_window_columns(
        ensure_sliced(readings, HOME_KEY),
        HOME_KEY,
        ["ts", "seq"],
        upcoming={"next_ts": "ts"},
        keep=f"room != '{DOOR_ROOM}'",
    )
    return with_next_ts.selectExpr(
        "seq",
        "home_id",
        "room",
        "ts AS silent_from",
        f"{is_night_expr('ts')} AS is_night",
        f"{micros_between('ts', f'coalesce(next_ts, {instant(now)})')} AS silent_us",
        "next_ts IS NULL AS is_open",
    )


def _add_baseline_moments(periods: DataFrame, look_back: timedelta) -> DataFrame:
    """Add the `MOMENTS` of each period's baseline. Both window frames are expanding, so each takes one pass."""

    def running_sum(term: str, offset_us: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_us}L PRECEDING"
        return (
            f"coalesce(sum({term}) {over(_BASELINE_KEYS, _ORDER_BY_START, frame)}, 0)"
        )

    terms = moment_terms("silent_us").items()
    expiry_offset_us = micros(look_back) + 1
    return periods.selectExpr(
        "*",
        *(
            f"{running_sum(term, 1)} - {running_sum(term, expiry_offset_us)} AS {name}"
            for name, term in terms
        ),
    )


def _add_baseline_moments_across_slices(
    periods: DataFrame, look_back: timedelta
) -> DataFrame:
    """Like `_add_baseline_moments`, for skewed keys with too many periods for one task."""
    # Marks 0 and 1 are the window bounds. They sort before mark 2, the period itself, to exclude it from its own baseline.
    marks_expr = f"posexplode(array({shift_time('silent_from', -look_back)}, silent_from, silent_from)) AS (mark, ts)"
    boundary_totals = add_window_columns(
        ensure_sliced(periods.selectExpr("*", marks_expr), _BASELINE_KEYS),
        _BASELINE_KEYS,
        ["ts", "mark", "seq"],
        totals={
            name: f"IF(mark = 2, {term}, NULL)"
            for name, term in moment_terms("silent_us").items()
        },
        keep="mark < 2",
    )
    return aggregate(
        boundary_totals,
        periods.columns,
        *(f"sum(IF(mark = 0, -{name}, {name})) AS {name}" for name in MOMENTS),
    )


def detect_abnormal_inactivity(
    periods: DataFrame,
    look_back: timedelta = OCCUPANCY_LOOK_BACK,
    threshold: float = EMERGENCY_THRESHOLD,
) -> DataFrame:
    """Return inactivity periods that exceed their baseline mean by more than `threshold` standard deviations.

    The baseline consists of the periods with the same home, room and day/night flag that began in the
    preceding `look_back`; at least two are required. Its statistics are derived from the difference
    between exact running totals at the two window bounds.
    """
    periods = checkpoint(periods)
    slicing = Slicing.measure(periods, _BASELINE_KEYS, _ORDER_BY_START)
    sliced = slicing.apply(periods)
    with_baseline = _add_baseline_moments(
        sliced.where(f"{SLICE_COLUMN} IS NULL").drop(SLICE_COLUMN), look_back
    )
    if slicing.cuts:
        skewed = sliced.where(f"{SLICE_COLUMN} IS NOT NULL").drop(SLICE_COLUMN)
        with_baseline = with_baseline.unionByName(
            _add_baseline_moments_across_slices(skewed, look_back)
        )
    return (
        with_baseline.where("n_stays >= 2")
        .selectExpr("*", *MEAN_AND_STD)
        .selectExpr(
            "seq",
            "home_id",
            "room",
            "silent_from",
            "is_night",
            "silent_us / 1e6D AS silent_seconds",
            "is_open",
            "n_stays AS n_peers",
            f"mean_seconds + {threshold} * std_seconds AS limit_seconds",
        )
        .where("silent_seconds > limit_seconds")
    )
