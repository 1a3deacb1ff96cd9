"""SQL expressions for formatting timestamps, durations and JSON strings."""

from dwellwatch.functions.clock import (
    utc_date,
    utc_hour,
    utc_minute,
    utc_second,
    to_local_time,
)


def _zero_pad(number: str, width: int = 2) -> str:
    return f"lpad(string({number}), {width}, '0')"


def format_hour_minute(ts: str) -> str:
    """Format a timestamp as '09:05' in UTC."""
    return f"concat({_zero_pad(utc_hour(ts))}, ':', {_zero_pad(utc_minute(ts))})"


def _format_time_of_day(ts: str) -> str:
    return f"concat({format_hour_minute(ts)}, ':', {_zero_pad(utc_second(ts))})"


def format_timestamp(ts: str, separator: str = " ") -> str:
    """Format a timestamp as '2026-04-01 09:05:00' in UTC, without fractional seconds."""
    return f"concat(string({utc_date(ts)}), '{separator}', {_format_time_of_day(ts)})"


def format_display_time(ts: str, zone: str) -> str:
    """Format a timestamp as '1.4.2026, 09:05:00' in the given time zone."""
    local_ts = to_local_time(ts, zone)
    return f"concat(date_format({utc_date(local_ts)}, 'd.M.yyyy'), ', ', {_format_time_of_day(local_ts)})"


def _format_minutes_seconds(seconds: str) -> str:
    return f"':', {_zero_pad(f'{seconds} % 3600 div 60')}, ':', {_zero_pad(f'{seconds} % 60')}"


def duration_text(seconds: str) -> str:
    """'0:04:00' or '2 days, 3:04:05', rounded to whole seconds with halves to even."""
    whole_seconds = f"bigint(rint({seconds}))"
    days = f"({whole_seconds} div 86400)"
    prefix = (
        f"CASE {days} WHEN 0 THEN '' WHEN 1 THEN '1 day, ' ELSE {days} || ' days, ' END"
    )
    return f"concat({prefix}, {whole_seconds} % 86400 div 3600, {_format_minutes_seconds(whole_seconds)})"


def format_exact_duration(duration_us: str) -> str:
    """'1 days 02:03:04.500000'; a fraction of zero is left out."""
    whole_seconds = f"({duration_us} div 1000000)"
    fraction_us = f"({duration_us} % 1000000)"
    return (
        f"concat({whole_seconds} div 86400, ' days ', {_zero_pad(f'{whole_seconds} % 86400 div 3600')}, "
        f"{_format_minutes_seconds(whole_seconds)}, IF({fraction_us} = 0, '', '.' || {_zero_pad(fraction_us, 6)}))"
    )


def format_short_duration(duration_us: str) -> str:
    """Format a duration as '6h 40m', rounded down to whole minutes."""
    minutes = f"({duration_us} div 60000000)"
    return f"concat({minutes} div 60, 'h ', {minutes} % 60, 'm')"


def json_string(text: str) -> str:
    """Quote and escape `text` as a JSON string."""
    return f"btrim(to_json(array({text})), '[]')"
