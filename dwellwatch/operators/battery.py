"""Battery health reports and discharge metrics for devices."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import DAY, micros, micros_between
from dwellwatch.functions.sql import aggregate, literal, union_all
from dwellwatch.operators.ordered import RunSpec, add_window_columns, find_runs
from dwellwatch.operators.readings import BATTERY_FIELDS
from dwellwatch.operators.slicing import Slicing, ensure_sliced
from dwellwatch.settings import HOME_KEY
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

REPORTED_DEVICES = ("kitchen", "livingroom")
REPORT_PERIOD = timedelta(weeks=12)
# A state of charge (SoC) increase of more than this many percentage points counts as a recharge.
RECHARGE_SOC_THRESHOLD = 20
_SLOPE_TOLERANCE = 1e-6
_BATTERY_KEYS = ("home_id", "bucket")


def pivot_battery_readings(
    battery: DataFrame, devices: Sequence[str] = REPORTED_DEVICES
) -> DataFrame:
    """Pivot to one row per home and timestamp, with SoC and voltage columns for each device."""
    pivot_exprs = (
        f"max_by(value_num, IF(sensor = {literal(f'{device}_battery')} AND field = '{field}', seq, NULL))"
        f" AS `{device}_{field}`"
        for device in devices
        for field in BATTERY_FIELDS
    )
    return aggregate(battery, ["home_id", "ts"], *pivot_exprs)


def build_battery_report(
    battery: DataFrame,
    lookback: timedelta = REPORT_PERIOD,
    devices: Sequence[str] = REPORTED_DEVICES,
) -> DataFrame:
    """Return the `pivot_battery_readings` rows within `lookback` of each home's latest reading."""
    pivoted = checkpoint(pivot_battery_readings(battery, devices))
    latest_timestamps = prepare_lookup(
        aggregate(pivoted, HOME_KEY, "max(ts) AS newest")
    )
    within_lookback = f"{micros_between('ts', 'newest')} <= {micros(lookback)}L"
    return (
        pivoted.join(latest_timestamps, "home_id").where(within_lookback).drop("newest")
    )


def _get_soc_readings(battery: DataFrame) -> DataFrame:
    valid_readings = battery.where("field = 'soc' AND value_num BETWEEN 0 AND 100")
    return valid_readings.selectExpr(*_BATTERY_KEYS, "ts", "value_num AS soc")


def fit_battery_discharge(battery: DataFrame) -> DataFrame:
    """Fit a linear regression to each battery's SoC since its last recharge and estimate the days remaining."""
    soc_readings = checkpoint(_get_soc_readings(battery))
    slicing = Slicing.measure(soc_readings, _BATTERY_KEYS)
    with_next_soc = add_window_columns(
        slicing.apply(soc_readings), _BATTERY_KEYS, ["ts"], upcoming={"next_soc": "soc"}
    )
    recharge_expr = f"int((next_soc - soc > {RECHARGE_SOC_THRESHOLD}) IS TRUE)"
    with_recharge_counts = add_window_columns(
        slicing.apply(with_next_soc),
        _BATTERY_KEYS,
        ["ts"],
        totals={
            "recharges": recharge_expr,
            "end_us": "IF(next_soc IS NULL, unix_micros(ts), 0)",
        },
    )
    # Measure time relative to the last reading to keep values small and the fit numerically stable.
    slope_expr = f"regr_slope(soc, (unix_micros(ts) - overall_end_us) / {micros(DAY)}L)"
    fitted = aggregate(
        with_recharge_counts.where(f"recharges - {recharge_expr} = overall_recharges"),
        _BATTERY_KEYS,
        "min(ts) AS cycle_start",
        "count(*) AS n_points",
        "max_by(soc, ts) AS last_soc",
        f"IF(abs({slope_expr}) < {_SLOPE_TOLERANCE}, 0D, {slope_expr}) AS soc_per_day",
    )
    return fitted.selectExpr(
        "*", "IF(soc_per_day < 0, last_soc / -soc_per_day, NULL) AS days_left"
    )


def compute_battery_drain_by_activity(
    battery: DataFrame, readings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the SoC drop, device trigger count and drop per trigger between consecutive SoC readings.

    In a battery's timeline, each SoC reading and the triggers that follow it form one run.
    """
    devices = catalog.selectExpr("bucket AS sensor_bucket", "device_name")
    batteries = catalog.where("enabled AND measurement = 'battery'").select(
        "device_name", "bucket"
    )
    triggers = (
        readings.selectExpr("home_id", "ts", "bucket AS sensor_bucket")
        .join(devices, "sensor_bucket")
        .join(batteries, "device_name")
        .selectExpr(*_BATTERY_KEYS, "ts", "true AS is_trigger")
    )
    timeline = union_all(
        _get_soc_readings(battery).selectExpr("*", "false AS is_trigger"), triggers
    )
    soc_interval_spec = RunSpec(
        order=("ts", "is_trigger"),
        continues="next_soc IS NULL",
        first=("ts", "soc"),
        last=(),
        following=("ts", "soc"),
    )
    soc_drops = find_runs(
        ensure_sliced(checkpoint(timeline), _BATTERY_KEYS),
        _BATTERY_KEYS,
        soc_interval_spec,
    ).selectExpr(
        *_BATTERY_KEYS,
        "first_ts AS start_time",
        "next_ts AS end_time",
        "first_soc - next_soc AS soc_drop",
        "n_rows - 1 AS n_triggers",
    )
    drop_per_trigger_expr = (
        "IF(n_triggers > 0 AND soc_drop >= 0, soc_drop / n_triggers, NULL)"
    )
    return soc_drops.where("soc_drop IS NOT NULL").selectExpr(
        "*", f"{drop_per_trigger_expr} AS drop_per_trigger"
    )
