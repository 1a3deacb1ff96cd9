"""Sensor health metrics: reporting gaps, liveness and upload delays."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import (
    DAY,
    day_order,
    micros,
    micros_between,
    seconds_between,
    interval_index,
    utc_date,
)
from dwellwatch.functions.sql import aggregate, over, union_all
from dwellwatch.settings import HOME_KEY, OUTAGE_THRESHOLD
from dwellwatch.sources.scratch import checkpoint

SENSOR_KEYS = ("home_id", "sensor")
_GAP_US = micros_between("gap_start", "gap_end")


def _find_gaps(
    readings: DataFrame, keys: Sequence[str], threshold: timedelta
) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive readings per key. Duplicates have no effect.

    No such gap fits inside a time bucket of length `threshold`, so each bucket is reduced to its
    first and last reading before the shuffle.
    """
    time_buckets = aggregate(
        readings,
        [*keys, f"{interval_index('ts', threshold)} AS step"],
        "min(ts) AS first_seen",
        "max(ts) AS gap_start",
    )
    gaps = time_buckets.selectExpr(
        *keys, "gap_start", f"lead(first_seen) {over(keys, ['step'])} AS gap_end"
    )
    return gaps.where(f"{_GAP_US} > {micros(threshold)}L")


def find_home_gaps(
    readings: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find periods in which none of a home's sensors reported."""
    return _find_gaps(readings, HOME_KEY, threshold).selectExpr(
        "*", f"{_GAP_US} / 1e6D AS gap_seconds"
    )


def find_sensor_gaps(
    readings: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find each sensor's reporting gaps, with durations in days rounded half to even."""
    gap_days_expr = f"bigint(rint({_GAP_US} / {micros(DAY)}L)) AS gap_days"
    return _find_gaps(readings, SENSOR_KEYS, threshold).selectExpr("*", gap_days_expr)


def classify_sensor_outages(
    readings: DataFrame, battery: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Infer the likely cause of each sensor gap from the home's other activity during it.

    Gaps are joined to that activity on home and day. A home-wide gap that starts inside a
    sensor's gap also ends inside it, so it can be matched on its start time alone.
    """
    readings = checkpoint(readings.selectExpr(*SENSOR_KEYS, "ts"))
    gap_keys = [*SENSOR_KEYS, "gap_start", "gap_end"]
    days_expr = f"sequence({interval_index('gap_start', DAY)}, {interval_index('gap_end', DAY)})"
    gap_days = _find_gaps(readings, SENSOR_KEYS, threshold).selectExpr(
        "*", f"explode({days_expr}) AS day"
    )
    activity = union_all(
        readings.selectExpr("home_id", "ts", "true AS is_motion"),
        battery.selectExpr("home_id", "ts", "false AS is_motion"),
        _find_gaps(readings, HOME_KEY, threshold).selectExpr(
            "home_id", "gap_start AS ts", f"{_GAP_US} AS silent_us"
        ),
    ).selectExpr("*", f"{interval_index('ts', DAY)} AS day")
    # The reading that starts a gap always matches, so the inner join drops no gaps.
    gap_activity = activity.join(gap_days, ["home_id", "day"]).where(
        "ts >= gap_start AND ts < gap_end"
    )
    gap_stats = aggregate(
        gap_activity,
        gap_keys,
        "count_if(is_motion AND ts > gap_start) AS other_readings",
        "count_if(NOT is_motion AND ts > gap_start) AS battery_points",
        "coalesce(sum(silent_us), 0) AS silent_us",
    )
    return gap_stats.selectExpr(
        *gap_keys,
        "other_readings",
        "battery_points",
        "silent_us / 1e6D AS home_silent_seconds",
        f"""CASE WHEN silent_us = 0 THEN 'sensor_only'
                 WHEN 2 * silent_us >= {_GAP_US} THEN 'whole_home'
                 ELSE 'mixed' END AS cause""",
    )


def get_sensor_first_last_seen(readings: DataFrame) -> DataFrame:
    """Return each sensor's first and last reading times. Supports streaming and tolerates duplicates."""
    return aggregate(
        readings,
        SENSOR_KEYS,
        "min(ts) AS first_seen",
        "max(ts) AS last_seen",
        "max_by(location, struct(ts, seq)) AS last_location",
    )


def sensor_liveness(
    sensors: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Add the time since each sensor last reported, relative to the fleet's latest reading."""
    latest_ts = sensors.selectExpr("max(last_seen)").scalar()
    elapsed_us = micros_between("last_seen", "newest")
    flagged = sensors.withColumn("newest", latest_ts).selectExpr(
        *sensors.columns,
        f"{elapsed_us} / 1e6D AS silent_seconds",
        f"{elapsed_us} > {micros(threshold)}L AS is_silent",
    )
    return flagged.selectExpr(
        "*", f"bool_and(is_silent) {over(HOME_KEY)} AS home_silent"
    )


def compute_upload_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate upload delay quantiles per sensor name and weekday using mergeable sketches."""
    delays = readings.selectExpr(
        "sensor",
        f"{day_order(utc_date('ts'))} AS day_order",
        f"{seconds_between('ts', 'received_at')} AS delay",
    )
    delay_stats = aggregate(
        delays,
        ["sensor", "day_order"],
        "count(*) AS n_readings",
        "count_if(delay > 1800) AS n_over_30_minutes",
        "percentile_approx(delay, array(0.5, 0.95, 0.99), 10000) AS at",
    )
    quantiles = ("at[0] AS p50_seconds", "at[1] AS p95_seconds", "at[2] AS p99_seconds")
    return delay_stats.selectExpr("*", *quantiles).drop("at")


def count_daily_reporting_homes(readings: DataFrame) -> DataFrame:
    """Count reporting homes and sensors per date, and distinct homes over the trailing week.

    The daily counts are exact. The weekly count merges seven HyperLogLog sketches and has a standard
    error below one percent.
    """
    sensor_counts = aggregate(
        readings,
        [f"{utc_date('ts')} AS day", "home_id", "bucket"],
        "count(*) AS n_readings",
    )
    home_counts = aggregate(
        sensor_counts,
        ["day", "home_id"],
        "sum(n_readings) AS n_readings",
        "count(*) AS n_sensors",
    )
    daily_counts = aggregate(
        home_counts,
        ["day"],
        "sum(n_readings) AS n_readings",
        "count(*) AS n_homes",
        "sum(n_sensors) AS n_sensors",
        "hll_sketch_agg(home_id, 15) AS homes",
    )
    rolling_counts = aggregate(
        daily_counts.selectExpr("*", "explode(sequence(0, 6)) AS age"),
        ["date_add(day, age) AS reading_date"],
        *(
            f"max(IF(age = 0, {name}, NULL)) AS {name}"
            for name in ("n_readings", "n_homes", "n_sensors")
        ),
        "hll_sketch_estimate(hll_union_agg(homes)) AS n_homes_7d",
    )
    return rolling_counts.where("n_readings IS NOT NULL")
