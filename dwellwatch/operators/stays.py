"""Room stays: runs of consecutive readings in the same catalog room.

A stay spans its first to its last reading. Inactivity neither ends nor extends it, so a single
reading produces a zero-duration stay, and the duration does not grow while a person is motionless.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import instant, micros_between, seconds_between
from dwellwatch.functions.sql import ROWS_BEFORE_CURRENT, aggregate, over
from dwellwatch.operators.ordered import RunSpec, find_runs
from dwellwatch.operators.slicing import get_slice_partition_keys, ensure_sliced
from dwellwatch.settings import DOOR_ROOM, HOME_KEY, UNKNOWN_ROOM

STAY_COLUMNS = ("group_id", "room", "start_time", "end_time", "duration_seconds")
STAY_DURATION_US = micros_between("start_time", "end_time")
IS_STAY = f"room != '{DOOR_ROOM}'"


def room_runs(
    readings: DataFrame, keys: Sequence[str] = HOME_KEY, also_first: Sequence[str] = ()
) -> DataFrame:
    """Group consecutive readings in the same room into runs, including door runs.

    `closed_at` is the timestamp of the first reading after the run. `also_first` lists additional
    columns of the run's first reading to return as `first_<name>`.
    """
    run_spec = RunSpec(
        order=("ts", "seq"),
        continues="last_room = next_room",
        first=("ts", *also_first),
        last=("ts", "room"),
        following=("ts", "room"),
    )
    return find_runs(ensure_sliced(readings, keys), keys, run_spec).selectExpr(
        *keys,
        "run_no AS group_id",
        "last_room AS room",
        "first_ts AS start_time",
        "last_ts AS end_time",
        f"{seconds_between('first_ts', 'last_ts')} AS duration_seconds",
        "n_rows AS n_readings",
        "next_ts AS closed_at",
        *(f"first_{name}" for name in also_first),
    )


def build_room_stays(readings: DataFrame, keys: Sequence[str] = HOME_KEY) -> DataFrame:
    """Return the room stays per key. A door reading splits a stay and leaves a gap in `group_id`."""
    return room_runs(readings, keys).where(IS_STAY).selectExpr(*keys, *STAY_COLUMNS)


def get_last_stays(readings: DataFrame, keys: Sequence[str] = HOME_KEY) -> DataFrame:
    """Return `n_readings` and the latest stay per key. The stay is null for keys with only door readings."""
    last_stay_expr = (
        f"max_by(struct({', '.join(STAY_COLUMNS)}), group_id) FILTER (WHERE {IS_STAY})"
    )
    summary = aggregate(
        room_runs(readings, keys),
        keys,
        "sum(n_readings) AS n_readings",
        f"{last_stay_expr} AS stay",
    )
    return summary.selectExpr(*keys, "n_readings", "stay.*")


def prune_finished_stay_readings(
    readings: DataFrame, min_window_end: datetime
) -> DataFrame:
    """Drop readings that cannot affect the last stay of any window ending at or after `min_window_end`.

    Dropped readings precede a room change that is visible in every such window that contains them.
    For `build_write_history` output, both readings of that change must have been received before
    `min_window_end` and never be overwritten.
    """
    readings = ensure_sliced(readings, HOME_KEY)
    is_final = f"ts < {instant(min_window_end)}"
    if "replaced_at" in readings.columns:
        is_final += (
            f" AND received_at < {instant(min_window_end)} AND replaced_at IS NULL"
        )
    partition_keys = get_slice_partition_keys(readings, HOME_KEY)
    previous_expr = f"last(IF({is_final}, struct(ts, room), NULL), true) {over(partition_keys, ['ts', 'seq'], ROWS_BEFORE_CURRENT)} AS previous"
    left_at_expr = f"max(IF({is_final} AND {IS_STAY} AND room != previous.room, previous.ts, NULL)) {over(partition_keys)} AS left_at"
    with_left_at = readings.selectExpr("*", previous_expr).selectExpr("*", left_at_expr)
    return with_left_at.where("(ts < left_at) IS NOT TRUE").drop("previous", "left_at")


def get_current_location(homes: DataFrame, recent_readings: DataFrame) -> DataFrame:
    """Return each home's last occupied room and stay duration, or `UNKNOWN_ROOM` if it has no stay."""
    return homes.join(get_last_stays(recent_readings), "home_id", "left").selectExpr(
        "home_id",
        f"coalesce(room, '{UNKNOWN_ROOM}') AS room",
        "start_time",
        "end_time",
        "coalesce(duration_seconds, 0D) AS duration_seconds",
    )
