"""Filter and deduplicate raw writes into the motion, door and battery readings used by all analyses."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import TimeRange, timestamp_array, shift_time
from dwellwatch.functions.sql import (
    ROWS_BEFORE_CURRENT,
    aggregate,
    literal,
    literals,
    over,
)
from dwellwatch.operators.slicing import (
    SLICE_COLUMN,
    Slicing,
    get_slice_partition_keys,
    ensure_sliced,
)
from dwellwatch.settings import HOME_KEY, UNKNOWN_ROOM, UNKNOWN_SENSOR
from dwellwatch.sources.scratch import prepare_lookup

# The point type that devices use for sensor data, and the series that hold locations and battery levels.
SENSOR_VALUE = "sensor-value"
MOTION_MEASUREMENTS = ("PIR", "MagneticSwitch")
LOCATION_FIELD = "roomID"
BATTERY_MEASUREMENT = "battery"
BATTERY_FIELDS = ("soc", "voltage")


def filter_by_period(df: DataFrame, period: TimeRange | None) -> DataFrame:
    """Filter to rows with `ts` in `period`, also pruning by `point_date` when that column is present."""
    if period is None:
        return df
    if "point_date" in df.columns:
        df = df.where(period.touches("point_date"))
    return df.where(period.covers("ts"))


def _filter_enabled_writes(
    points: DataFrame,
    catalog: DataFrame,
    measurements: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    sensor_points = points.where(
        f"ts IS NOT NULL AND field IN ({literals(fields)}) AND point_type = '{SENSOR_VALUE}'"
    )
    enabled_sensors = catalog.where(
        f"enabled AND measurement IN ({literals(measurements)})"
    )
    return sensor_points.join(enabled_sensors, ["bucket", "measurement"], "left_semi")


def _build_sensor_lookup(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        "bucket",
        f"coalesce(get(sensor_names, 0), '{UNKNOWN_SENSOR}') AS sensor",
        f"coalesce(room, '{UNKNOWN_ROOM}') AS room",
    )


def reading_writes(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all writes of motion and door readings, including duplicate and superseded ones.

    This needs no shuffle and is sufficient for streaming and for callers that only use timestamps.
    """
    writes = _filter_enabled_writes(
        points, catalog, MOTION_MEASUREMENTS, [LOCATION_FIELD]
    )
    return writes.join(_build_sensor_lookup(catalog), "bucket").selectExpr(
        "seq",
        "home_id",
        "ts",
        "bucket",
        "sensor",
        "room",
        "value_str AS location",
        "received_at",
    )


def get_latest_writes(
    writes: DataFrame, keys: Sequence[str] = HOME_KEY, slicing: Slicing | None = None
) -> DataFrame:
    """Deduplicate writes, keeping the one with the highest `seq` for each reading.

    The result includes `SLICE_COLUMN` and is partitioned so the ordered operators need no further shuffle.
    Map-side deduplication runs first only if some reading has a very large number of writes.
    """
    slicing = slicing or Slicing.measure(writes, HOME_KEY)
    if slicing.has_piles:
        recency_rank = (
            f"row_number() {over([*keys, 'ts', 'bucket'], ['seq DESC'])} AS age"
        )
        writes = writes.selectExpr("*", recency_rank).where("age = 1").drop("age")
    writes = slicing.dealt(writes, keys)
    window = over(get_slice_partition_keys(writes, keys), ["ts", "bucket", "seq"])
    is_replaced = f"(lead(ts) {window} = ts AND lead(bucket) {window} = bucket) IS TRUE"
    flagged_writes = writes.selectExpr("*", f"{is_replaced} AS is_replaced")
    return flagged_writes.where("NOT is_replaced").drop("is_replaced")


def build_write_history(writes: DataFrame) -> DataFrame:
    """Add `replaced_at` to distinct writes: the earliest arrival of a higher `seq` for the same reading, if any.

    As with `get_latest_writes`, the result is sliced and partitioned for the ordered operators.
    """
    writes = ensure_sliced(writes, HOME_KEY)
    partition_keys = get_slice_partition_keys(writes, HOME_KEY)
    higher_seq_window = over(
        [*partition_keys, "ts", "bucket"], ["seq DESC"], ROWS_BEFORE_CURRENT
    )
    return writes.repartition(*partition_keys).selectExpr(
        "*", f"min(received_at) {higher_seq_window} AS replaced_at"
    )


def plan_point_slicing(points: DataFrame, period: TimeRange | None = None) -> Slicing:
    """Build a slicing plan for the readings in `period` or any subrange of it.

    Counting all of a home's points slightly overestimates its readings, but scans only two columns.
    """
    points = filter_by_period(points, period)
    return replace(
        Slicing.measure(points.where("ts IS NOT NULL"), HOME_KEY), n_rows=points.count()
    )


def get_sensor_readings(
    points: DataFrame,
    catalog: DataFrame,
    period: TimeRange | None = None,
    keys: Sequence[str] = HOME_KEY,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return deduplicated motion and door readings, enriched with the sensor name and room from the catalog.

    A job that reads several periods can call `plan_point_slicing` once and reuse the result.
    """
    writes = _filter_enabled_writes(
        filter_by_period(points, period), catalog, MOTION_MEASUREMENTS, [LOCATION_FIELD]
    )
    latest = get_latest_writes(
        writes, keys, slicing or plan_point_slicing(points, period)
    )
    return latest.join(_build_sensor_lookup(catalog), "bucket").selectExpr(
        "seq",
        *keys,
        "ts",
        "bucket",
        "sensor",
        "room",
        "value_str AS location",
        "received_at",
        SLICE_COLUMN,
    )


def get_snapshot_readings(
    points: DataFrame, catalog: DataFrame, periods: Mapping[str, TimeRange]
) -> DataFrame:
    """Read several named periods in a single scan, tagging each reading with the period name as `snapshot`."""
    full_range = TimeRange(
        min(p.start for p in periods.values()), max(p.end for p in periods.values())
    )
    tags = ", ".join(
        f"IF({p.covers('ts')}, {literal(name)}, NULL)" for name, p in periods.items()
    )
    tagged = get_sensor_readings(points, catalog, full_range).selectExpr(
        "*", f"explode(array({tags})) AS snapshot"
    )
    return tagged.where("snapshot IS NOT NULL")


def join_readings_to_checks(
    readings: DataFrame, check_times: Sequence[datetime], lookback: timedelta
) -> DataFrame:
    """Pair each reading with every check time (`checked_at`) whose `lookback` window contains it.

    For input from `build_write_history`, each check includes only writes received and not yet superseded
    at that time. Rows are exploded within each task, after the readings have been shuffled.
    """
    is_visible = f"ts < checked_at AND ts >= {shift_time('checked_at', -lookback)}"
    if "replaced_at" in readings.columns:
        is_visible += (
            " AND received_at < checked_at AND (replaced_at < checked_at) IS NOT TRUE"
        )
    return readings.selectExpr(
        "*", f"explode({timestamp_array(check_times)}) AS checked_at"
    ).where(is_visible)


def get_battery_readings(
    points: DataFrame, catalog: DataFrame, period: TimeRange | None = None
) -> DataFrame:
    """Select the latest write of each charge or voltage point, then drop null and non-finite values."""
    writes = _filter_enabled_writes(
        filter_by_period(points, period), catalog, [BATTERY_MEASUREMENT], BATTERY_FIELDS
    )
    latest = aggregate(
        writes,
        ["home_id", "ts", "bucket", "field"],
        "max(seq) AS seq",
        "max_by(value_num, seq) AS value_num",
    )
    # Spark orders NaN above infinity, so this one comparison also drops NaN and null.
    finite = latest.where("abs(value_num) < double('Infinity')")
    return finite.join(_build_sensor_lookup(catalog), "bucket").selectExpr(
        "seq", "home_id", "ts", "bucket", "sensor", "field", "value_num"
    )


def union_telemetry(readings: DataFrame, battery: DataFrame) -> DataFrame:
    """Union motion, door and battery readings, with a separate column for each value type."""
    common_columns = (
        "seq",
        "home_id",
        "ts",
        "unix_millis(ts) AS epoch_ms",
        "bucket",
        "sensor",
    )
    motion_rows = readings.selectExpr(
        *common_columns,
        "'sensor' AS reading_type",
        "string(NULL) AS field",
        "location AS value_str",
    )
    battery_rows = battery.selectExpr(
        *common_columns, "'battery' AS reading_type", "field", "value_num"
    )
    return motion_rows.unionByName(battery_rows, allowMissingColumns=True)


def assign_sensor_codes(readings: DataFrame) -> DataFrame:
    """Assign 0-based codes to each home's sensors in name order. Duplicate writes do not affect the result."""
    sensors = readings.selectExpr("home_id", "sensor").distinct()
    return sensors.selectExpr(
        "*", f"row_number() {over(HOME_KEY, ['sensor'])} - 1 AS sensor_code"
    )


def build_sensor_timeline(readings: DataFrame, sensor_codes: DataFrame) -> DataFrame:
    """Return each reading's timestamp with its sensor code."""
    encoded = readings.join(prepare_lookup(sensor_codes), ["home_id", "sensor"])
    return encoded.selectExpr("seq", "home_id", "ts", "sensor", "sensor_code")
