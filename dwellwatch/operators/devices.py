"""Convert raw device triggers, timestamped by the device's own clock, into motion points."""

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import floor_div
from dwellwatch.functions.sql import union_all
from dwellwatch.operators.ordered import RunSpec, add_window_columns, find_runs
from dwellwatch.operators.readings import LOCATION_FIELD, SENSOR_VALUE
from dwellwatch.operators.slicing import slice_and_deduplicate
from dwellwatch.sources.scratch import checkpoint

# A device's clock resets on every power cycle.
_POWER_CYCLE_KEYS = ("home_id", "device_id", "boot_no")
DEBOUNCE_SECONDS = 3


def debounce_triggers(
    triggers: DataFrame, delay_seconds: int = DEBOUNCE_SECONDS
) -> DataFrame:
    """Keep the first trigger of each burst and count the rest as `n_dropped`.

    A burst continues while consecutive triggers are at most `delay_seconds` whole seconds apart,
    so triggers from a stuck sensor are suppressed until there is a longer gap.
    """
    gap_expr = f"{floor_div('next_rtc_ms', 1000)} - {floor_div('last_rtc_ms', 1000)}"
    burst_spec = RunSpec(
        order=("rtc_ms", "seq"),
        continues=f"{gap_expr} <= {delay_seconds}",
        first=("seq", "rtc_ms", "bucket", "room_id"),
        last=("rtc_ms",),
        following=("rtc_ms",),
    )
    return find_runs(
        slice_and_deduplicate(triggers, _POWER_CYCLE_KEYS, burst_spec.order),
        _POWER_CYCLE_KEYS,
        burst_spec,
    ).selectExpr(
        "first_seq AS seq",
        *_POWER_CYCLE_KEYS,
        "first_rtc_ms AS rtc_ms",
        "first_bucket AS bucket",
        "first_room_id AS room_id",
        "n_rows - 1 AS n_dropped",
    )


def align_device_clock(triggers: DataFrame, syncs: DataFrame) -> DataFrame:
    """Add `wall_ms` and `sync_seq` from the last successful sync at or before each trigger.

    Both are null if the device had not synced yet in that power cycle.
    """
    offsets = syncs.where("epoch_ms IS NOT NULL").selectExpr(
        "seq",
        *_POWER_CYCLE_KEYS,
        "rtc_ms",
        "epoch_ms - rtc_ms AS offset_ms",
        "false AS is_trigger",
    )
    timeline = union_all(triggers.selectExpr("*", "true AS is_trigger"), offsets)
    order_by = ["rtc_ms", "int(is_trigger)", "seq"]
    aligned_triggers = add_window_columns(
        slice_and_deduplicate(timeline, _POWER_CYCLE_KEYS, order_by),
        _POWER_CYCLE_KEYS,
        order_by,
        latest={"sync_seq": "IF(is_trigger, NULL, seq)", "sync_offset_ms": "offset_ms"},
        keep="is_trigger",
    )
    return aligned_triggers.selectExpr(
        *triggers.columns, "sync_seq", "rtc_ms + sync_offset_ms AS wall_ms"
    )


def convert_triggers_to_points(
    triggers: DataFrame, syncs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Convert each debounced trigger to a point, with a rejection `reason` if it cannot be stored."""
    aligned_triggers = align_device_clock(
        checkpoint(debounce_triggers(triggers)), syncs
    )
    return aligned_triggers.join(
        catalog.select("bucket", "measurement"), "bucket", "left"
    ).selectExpr(
        *triggers.columns,
        "measurement",
        f"'{SENSOR_VALUE}' AS point_type",
        f"'{LOCATION_FIELD}' AS field",
        "timestamp_millis(wall_ms) AS ts",
        "room_id AS value_str",
        """CASE WHEN wall_ms IS NULL THEN 'no_time'
                WHEN measurement IS NULL THEN 'unknown_bucket' END AS reason""",
    )
