"""Queries for ingesting, scanning and purging device telemetry."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.clock import HOUR, WEEK, TimeRange, instant
from dwellwatch.functions.sql import union_all
from dwellwatch.jobs import points as point_store
from dwellwatch.operators import devices, points, readings
from dwellwatch.operators.slicing import SLICE_COLUMN
from dwellwatch.plans.fleet import FleetTables
from dwellwatch.settings import DEFAULT_NOW
from dwellwatch.sources.warehouse import Warehouse


def _read_validated_points_and_catalog(
    fleet: FleetTables,
) -> tuple[DataFrame, DataFrame]:
    return fleet.read_checked("sensor_points"), fleet.read_checked("sensor_catalog")


def ingest_sensor_points(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the raw writes into the point store and return the outcome of each.

    A write is 'stored', 'replaced' by a later write for the same point, or rejected with the reason
    'no_time', 'no_series' or 'unknown_bucket'.
    """
    warehouse = Warehouse(spark, output)
    point_store.ingest_points(
        warehouse, *_read_validated_points_and_catalog(FleetTables(spark, folder))
    )
    return point_store.point_outcomes(warehouse)


def merge_late_points(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    output: str | None = None,
) -> DataFrame:
    """Upsert the writes in three batches and count the points each batch inserted, updated or ignored.

    Batches are split by arrival time: before the past week, during it, and from `now` onward.
    """
    warehouse = Warehouse(spark, output)
    writes, catalog = _read_validated_points_and_catalog(FleetTables(spark, folder))
    week = TimeRange.before(now, WEEK)
    batch_predicates = (
        f"received_at < {instant(week.start)}",
        week.covers("received_at"),
        f"received_at >= {instant(week.end)}",
    )
    merge_counts = [
        point_store.merge_upload(
            warehouse, writes.where(predicate), catalog
        ).selectExpr(f"{load_no} AS load_no", "*")
        for load_no, predicate in enumerate(batch_predicates, start=1)
    ]
    return union_all(*merge_counts)


def purge_recent_points(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Apply the purge requests and count the deleted and remaining points per bucket and date.

    The input is never modified: a warehouse without points is first seeded with a copy of them.
    """
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse(spark, output)
    if warehouse.table(point_store.POINTS).revision() == 0:
        point_store.store_points(warehouse, *_read_validated_points_and_catalog(fleet))
    deleted = point_store.purge_points(warehouse, fleet.read_checked("purge_requests"))
    return point_store.purge_summary(warehouse, deleted)


def import_reading_lines(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Import the gateways' JSON lines and return a parsed reading or a rejection reason for each."""
    lines = FleetTables(spark, folder).read_checked("reading_lines")
    return point_store.import_lines(Warehouse(spark, output), lines)


def device_trigger_upload(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Debounce raw device triggers, align them to wall-clock time, and store them as labelled motion points."""
    tables = map(
        FleetTables(spark, folder).read_checked,
        ("device_triggers", "clock_syncs", "sensor_catalog"),
    )
    return point_store.upload_triggers(Warehouse(spark, output), *tables)


def debounce_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first trigger of each burst with the number of subsequent triggers dropped."""
    return devices.debounce_triggers(FleetTables(spark, folder).read("device_triggers"))


def align_device_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each trigger's wall-clock time from its device's preceding clock sync."""
    fleet = FleetTables(spark, folder)
    triggers = fleet.read("device_triggers").drop("bucket", "room_id")
    return devices.align_device_clock(triggers, fleet.read("clock_syncs"))


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the motion and door readings used as input to every model."""
    return FleetTables(spark, folder).readings().drop("received_at", SLICE_COLUMN)


def battery_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the charge and voltage readings of all enabled batteries."""
    return FleetTables(spark, folder).battery()


def all_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Union motion, door and battery readings into one table with typed values."""
    fleet = FleetTables(spark, folder)
    return readings.union_telemetry(fleet.readings(), fleet.battery())


def sensor_timeline_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each reading with an integer sensor code, for plotting a home's activity over time."""
    fleet = FleetTables(spark, folder)
    return readings.build_sensor_timeline(
        fleet.readings(), readings.assign_sensor_codes(fleet.reading_writes())
    )


def scan_series(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    measurement: str = "PIR",
    fields: Sequence[str] = (readings.LOCATION_FIELD,),
    buckets: Sequence[str] | None = None,
    start: timedelta = points.DEFAULT_START_HOURS * HOUR,
    interval: timedelta = points.DEFAULT_INTERVAL_HOURS * HOUR,
) -> DataFrame:
    """Return one measurement's points across all homes in a window of length `interval` starting at `now - start`."""
    period = TimeRange(now - start, now - start + interval)
    return points.scan_series(
        FleetTables(spark, folder).read("sensor_points"),
        measurement,
        fields,
        period,
        buckets,
    )


def scan_requested_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points matching each scan request."""
    fleet = FleetTables(spark, folder)
    return points.scan_requested_series(
        *fleet.points_and_catalog(), fleet.read("scan_requests")
    )
