"""Time arithmetic in integer microseconds, independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The four six-hour segments of a day, starting at midnight.
DAY_SEGMENTS = ("Night", "Morning", "Afternoon", "Evening")


def micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or UTC) - EPOCH
    return value // MICROSECOND


def from_micros(count: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + count * MICROSECOND


def round_down(moment: datetime, interval: timedelta) -> datetime:
    """Round `moment` down to a multiple of `interval`."""
    return from_micros(micros(moment) - micros(moment) % micros(interval))


def is_multiple(moment: datetime, interval: timedelta) -> bool:
    return micros(moment) % micros(interval) == 0


def to_utc_date(moment: datetime) -> date:
    """Return the UTC date of a datetime."""
    return from_micros(micros(moment)).date()


def instant(moment: datetime) -> str:
    """Build a constant SQL timestamp expression."""
    return f"timestamp_micros({micros(moment)}L)"


def timestamp_array(timestamps: Iterable[datetime]) -> str:
    """Build a sorted SQL array of the distinct timestamps."""
    distinct = map(from_micros, sorted(set(map(micros, timestamps))))
    return f"CAST(array({', '.join(map(instant, distinct))}) AS ARRAY<TIMESTAMP>)"


@dataclass(frozen=True)
class TimeRange:
    """The half-open time interval [`start`, `end`)."""

    start: datetime
    end: datetime

    @classmethod
    def before(cls, end: datetime, lookback: timedelta) -> "TimeRange":
        """Return the `lookback` window ending at `end`, measured in elapsed time regardless of DST changes."""
        end = from_micros(micros(end))
        return cls(end - lookback, end)

    @classmethod
    def before_any(
        cls, end_times: Iterable[datetime], lookback: timedelta
    ) -> "TimeRange":
        """Return the smallest range that covers the `lookback` window before each of `end_times`."""
        end_times_us = sorted(map(micros, end_times))
        return cls(
            from_micros(end_times_us[0]) - lookback, from_micros(end_times_us[-1])
        )

    @property
    def length(self) -> timedelta:
        return self.end - self.start

    def ticks(self, interval: timedelta) -> list[datetime]:
        """Return the timestamps in this range that are multiples of `interval`."""
        first_us = micros(self.start) + -micros(self.start) % micros(interval)
        return list(
            map(from_micros, range(first_us, micros(self.end), micros(interval)))
        )

    def covers(self, ts_col: str) -> str:
        """Build a range predicate on a timestamp column that can be pushed down to the file scan."""
        return f"({ts_col} >= {instant(self.start)} AND {ts_col} < {instant(self.end)})"

    def touches(self, date_col: str) -> str:
        """Build a predicate on a date column for partition pruning."""
        return f"{date_col} BETWEEN DATE'{to_utc_date(self.start)}' AND DATE'{to_utc_date(self.end)}'"


def floor_div(dividend: str, divisor: int) -> str:
    """Build an integer division that rounds toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) div {divisor}L)"


def interval_index(ts: str, interval: timedelta) -> str:
    """Return the number of whole intervals between the Unix epoch and `ts`."""
    return floor_div(f"unix_micros({ts})", micros(interval))


def interval_start(index: str, interval: timedelta) -> str:
    """Return the start timestamp of the interval at `index`."""
    return f"timestamp_micros(({index}) * {micros(interval)}L)"


def floor_time(ts: str, interval: timedelta) -> str:
    """Round `ts` down to a multiple of `interval`."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {micros(interval)}L))"


def shift_time(ts: str, offset: timedelta) -> str:
    return f"timestamp_micros(unix_micros({ts}) + {micros(offset)}L)"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 1e6D)"


def to_local_time(ts: str, zone: str) -> str:
    """Shift `ts` so that its UTC date and time match the wall-clock time in `zone`."""
    return ts if zone == "UTC" else f"from_utc_timestamp({ts}, '{zone}')"


def start_of_day(date_expr: str, zone: str = "UTC") -> str:
    """Return the timestamp at which a date begins in `zone`."""
    start = interval_start(f"unix_date({date_expr})", DAY)
    return start if zone == "UTC" else f"to_utc_timestamp({start}, '{zone}')"


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int({interval_index(ts, DAY)}))"


def units_since_period_start(ts: str, period: timedelta, unit: timedelta) -> str:
    """Return the whole units elapsed since the last multiple of `period`, e.g. seconds since midnight."""
    return f"int(pmod(unix_micros({ts}), {micros(period)}L) div {micros(unit)}L)"


def utc_hour(ts: str) -> str:
    return units_since_period_start(ts, DAY, HOUR)


def utc_minute(ts: str) -> str:
    return units_since_period_start(ts, HOUR, MINUTE)


def utc_second(ts: str) -> str:
    return units_since_period_start(ts, MINUTE, SECOND)


def day_order(date_expr: str) -> str:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date_expr}) + 1)"


def day_name(date_expr: str) -> str:
    return f"date_format({date_expr}, 'EEEE')"


def day_segment(ts: str) -> str:
    """Return the name of the UTC day segment that contains `ts`."""
    names = ", ".join(f"'{name}'" for name in DAY_SEGMENTS)
    return f"elt({units_since_period_start(ts, DAY, DAY / len(DAY_SEGMENTS))} + 1, {names})"
