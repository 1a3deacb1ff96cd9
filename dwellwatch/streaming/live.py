"""Live monitoring: scheduled checks, training and reports, each using only data received by its scheduled time.

Unlike the monitors, this never revises a verdict, so it shows what carers were actually told. A tick is due
once the log contains a point received at or after it, which requires the stream to be in arrival order.
"""

from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellwatch.functions.clock import (
    DAY,
    MICROSECOND,
    TimeRange,
    instant,
    is_multiple,
    micros,
    round_down,
)
from dwellwatch.functions.sql import aggregate
from dwellwatch.jobs.checks import CHECK
from dwellwatch.jobs.dashboard import read_notifications
from dwellwatch.jobs.reports import report_behaviour
from dwellwatch.jobs.timetable import both_verdicts, run_checks
from dwellwatch.jobs.training import DEFAULT_TRAINING_SPECS, ReadingSource, train
from dwellwatch.operators.notifications import INFO, TODO
from dwellwatch.operators.readings import get_latest_writes, build_write_history
from dwellwatch.settings import (
    EMERGENCY_CHECK_INTERVAL,
    REPORT_TIME_OF_DAY,
    RETRAIN_INTERVAL,
)
from dwellwatch.sources.files import Files, Manifest
from dwellwatch.sources.warehouse import STREAMS, Warehouse
from dwellwatch.streaming.log import READINGS, follow_log, logged


def start_live_monitoring(
    warehouse: Warehouse,
    homes_df: DataFrame,
    schedule: TimeRange,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Stream the warehouse's readings and call `run_ticks` as arrival times pass the ticks in `schedule`."""
    return follow_log(
        warehouse,
        "live",
        lambda step: run_ticks(warehouse, homes_df, schedule, step.received),
        trigger_interval,
    )


def run_ticks(
    warehouse: Warehouse, homes_df: DataFrame, schedule: TimeRange, until: datetime
) -> None:
    """Process each pending half-hourly tick in `schedule`, up to and including `until`.

    Each tick runs its checks, followed by training at midnight and noon, then reporting at noon. Checks between
    two training runs are batched into one job. Progress is committed only after all these steps finish, and each
    step is idempotent. Call this directly to advance time when no points are arriving.
    """
    log = warehouse.table(READINGS)
    progress = Manifest(
        Files(warehouse.spark, warehouse.root), f"{warehouse.root}/{STREAMS}/live_ticks"
    )

    def build_source_as_of(tick: datetime) -> ReadingSource:
        return lambda period: get_latest_writes(
            logged(log, period).where(f"received_at < {instant(tick)}")
        )

    resume_times = [
        datetime.fromisoformat(tick) + MICROSECOND for tick in progress.read()[1]
    ]
    pending = TimeRange(
        max([schedule.start, *resume_times], key=micros),
        min(schedule.end, until + MICROSECOND, key=micros),
    )
    for _, ticks in groupby(
        pending.ticks(EMERGENCY_CHECK_INTERVAL),
        lambda t: round_down(t - MICROSECOND, RETRAIN_INTERVAL),
    ):
        *earlier_ticks, last_tick = ticks
        run_checks(
            warehouse,
            homes_df,
            lambda period: build_write_history(logged(log, period)),
            [*earlier_ticks, last_tick],
        )
        if is_multiple(last_tick, RETRAIN_INTERVAL):
            train(
                warehouse,
                build_source_as_of(last_tick),
                DEFAULT_TRAINING_SPECS,
                last_tick,
            )
        if is_multiple(last_tick - REPORT_TIME_OF_DAY, DAY):
            report_behaviour(warehouse, last_tick)
        progress.write_after(progress.read()[0], [last_tick.isoformat()])


def summarize_ticks(warehouse: Warehouse, schedule: TimeRange) -> DataFrame:
    """Return the verdicts and dashboard notification counts per home and `tick`."""
    notification_counts_df = aggregate(
        read_notifications(warehouse).where(schedule.covers("ts")),
        ["home_id", "ts AS checked_at"],
        f"count_if(kind = '{TODO}') AS n_todos",
        f"count_if(kind = '{INFO}') AS n_infos",
    )
    verdicts_df = both_verdicts(
        warehouse, schedule.ticks(EMERGENCY_CHECK_INTERVAL)
    ).drop("room", "has_model")
    summary_df = verdicts_df.join(notification_counts_df, list(CHECK), "left").fillna(
        0, ["n_todos", "n_infos"]
    )
    return summary_df.withColumnRenamed("checked_at", "tick")
