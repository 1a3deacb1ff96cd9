"""Start times, end times and daily totals for periods spent asleep or outside."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import (
    day_name,
    micros_between,
    start_of_day,
    seconds_between,
    utc_date,
    to_local_time,
)
from dwellwatch.functions.sql import aggregate, literals
from dwellwatch.functions.text import format_short_duration
from dwellwatch.operators.ordered import add_row_numbers
from dwellwatch.operators.slicing import SLICE_COLUMN, ensure_sliced
from dwellwatch.settings import ASLEEP, HOME_KEY, OUTSIDE
from dwellwatch.sources.scratch import checkpoint

# Daily totals count a day up to 23:59:59.999999 and then add a whole second, so each midnight
# that a period crosses adds this many microseconds.
MIDNIGHT_PAD_US = 999_999


def find_state_changes(
    transitions: DataFrame, keys: Sequence[str] = HOME_KEY, handle_skew: bool = True
) -> DataFrame:
    """Return entries to and exits from sleep or outside, numbered per state and direction as `occurrence`.

    If there are no large keys, set `handle_skew` to False to skip checkpointing and measuring key sizes.
    """
    changes = transitions.selectExpr(
        *keys,
        "transition_seq",
        "leave_time AS ts",
        "stack(2, to_loc, true, from_loc, false) AS (state, begins)",
    ).where(f"state IN ({literals([ASLEEP, OUTSIDE])})")
    if handle_skew:
        changes = ensure_sliced(checkpoint(changes), keys, ["transition_seq"])
    else:
        changes = changes.selectExpr("*", f"NULL AS {SLICE_COLUMN}")
    return add_row_numbers(
        changes, [*keys, "state", "begins"], ["transition_seq"], "occurrence"
    )


def get_bed_and_wake_times(
    changes: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Extract sleep start ('bed') and end ('wake_up') times from the output of `find_state_changes`."""
    return changes.where(f"state = '{ASLEEP}'").selectExpr(
        *keys, "IF(begins, 'bed', 'wake_up') AS kind", "occurrence", "ts"
    )


def build_state_periods(
    changes: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Build periods by pairing each state's n-th entry and n-th exit from `find_state_changes`."""
    paired = aggregate(
        changes,
        [*keys, "state", "occurrence AS period_no"],
        "max(IF(begins, ts, NULL)) AS start_time",
        "max(IF(begins, NULL, ts)) AS end_time",
    )
    duration = f"{seconds_between('start_time', 'end_time')} AS duration_seconds"
    return paired.where("start_time IS NOT NULL AND end_time IS NOT NULL").selectExpr(
        "*", duration
    )


def split_periods_by_day(
    periods: DataFrame,
    keys: Sequence[str] = HOME_KEY,
    zone: str = "UTC",
    midnight_pad_us: int = MIDNIGHT_PAD_US,
) -> DataFrame:
    """Return each period's duration per date in microseconds, dropping periods that end before they start."""
    first_day, last_day = (
        utc_date(to_local_time(column, zone)) for column in ("start_time", "end_time")
    )
    period_days = periods.where("end_time >= start_time").selectExpr(
        "*", f"explode(sequence(unix_date({first_day}), unix_date({last_day}))) AS day"
    )
    day = "date_from_unix_date(day)"
    next_day = "date_from_unix_date(day + 1)"
    overlap_us = micros_between(
        f"greatest(start_time, {start_of_day(day, zone)})",
        f"least(end_time, {start_of_day(next_day, zone)})",
    )
    return period_days.selectExpr(
        *keys,
        "state",
        "period_no",
        f"{day} AS period_date",
        f"{overlap_us} + IF({day} < {last_day}, {midnight_pad_us}, 0) AS duration_us",
    )


def compute_daily_period_totals(
    periods: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Sum the time spent in each state per UTC date, in seconds and as a formatted string."""
    return aggregate(
        split_periods_by_day(periods, keys),
        [*keys, "state", "period_date"],
        "count(*) AS n_periods",
        "sum(duration_us) / 1e6D AS total_seconds",
        f"{format_short_duration('sum(duration_us)')} AS total_time",
    )


def compute_local_day_period_totals(periods: DataFrame, zone: str) -> DataFrame:
    """Sum the exact time in each state per local date in `zone`, accounting for 23- and 25-hour DST days."""
    daily_durations = split_periods_by_day(periods, zone=zone, midnight_pad_us=0).where(
        "duration_us > 0"
    )
    return aggregate(
        daily_durations,
        ["home_id", "state", "period_date AS local_date"],
        "sum(duration_us) / 1e6D AS total_seconds",
    )


def summarize_sleep_and_outside(
    periods: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Pivot daily sleep and outside durations into separate columns, using '0' for a state with no periods."""

    def total_time_expr(state: str) -> str:
        total_us = f"sum(IF(state = '{state}', duration_us, NULL))"
        return f"coalesce({format_short_duration(total_us)}, '0')"

    return aggregate(
        split_periods_by_day(periods, keys),
        [*keys, "period_date"],
        f"{day_name('period_date')} AS day_name",
        f"{total_time_expr(ASLEEP)} AS sleep_time",
        f"{total_time_expr(OUTSIDE)} AS time_outside",
    )
