"""Queries for events exchanged between a home's services and for dashboard notifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.clock import TimeRange
from dwellwatch.jobs.dashboard import (
    dismiss_notifications,
    ingest_notifications,
    read_notifications,
)
from dwellwatch.jobs.dispatch import OUTBOX, dispatch
from dwellwatch.jobs.queues import queue_depths
from dwellwatch.operators import events, notifications
from dwellwatch.plans.fleet import FleetTables
from dwellwatch.settings import DEFAULT_NOW, FEED_LOOK_BACK
from dwellwatch.sources.warehouse import Warehouse


def _match_fleet_events(fleet: FleetTables) -> DataFrame:
    rules = fleet.rules()
    return events.match_events(
        events.fan_out_events(fleet.read("named_events").drop("payload"), rules), rules
    )


def _items(fleet: FleetTables, period: TimeRange) -> DataFrame:
    return notifications.get_current_items(
        fleet.read("notifications"), fleet.read("dismissals"), period
    )


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to the active rules that subscribe to its name."""
    fleet = FleetTables(spark, folder)
    return events.route_events(fleet.read("named_events"), fleet.rules())


def correlate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events consumed by each rule firing: one per topic, in FIFO order."""
    return events.get_rule_firings(_match_fleet_events(FleetTables(spark, folder)))


def correlation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last firing time and the topics missing from incomplete matches, per home and rule."""
    fleet = FleetTables(spark, folder)
    return events.compute_correlation_backlog(
        fleet.read("homes"), _match_fleet_events(fleet), fleet.rules()
    )


def dispatch_events(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write one JSON envelope per rule firing to the outbox. Unconsumed events stay queued for the next run."""
    fleet = FleetTables(spark, folder)
    return dispatch(
        Warehouse(spark, output), fleet.read_checked("named_events"), fleet.rules()
    )


def event_queue_depths(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Dispatch new events, then return the queue depth and oldest pending date per home, rule and topic."""
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse(spark, output)
    dispatch(warehouse, fleet.read_checked("named_events"), fleet.rules())
    return queue_depths(warehouse.table(OUTBOX))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize repeated alerts into one episode per incident."""
    return events.sessionize_alerts(FleetTables(spark, folder).read("named_events"))


def notification_store(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Apply notifications and dismissals to the dashboard store and return the remaining items."""
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse(spark, output)
    dismiss_notifications(warehouse, fleet.read_checked("dismissals"))
    ingest_notifications(warehouse, fleet.read_checked("notifications"))
    return read_notifications(warehouse)


def todo_feed(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each home's open to-dos from the last seven days, most urgent first."""
    period = TimeRange.before(now, FEED_LOOK_BACK)
    return notifications.build_todo_feed(
        _items(FleetTables(spark, folder), period), period
    )


def info_feed(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each home's info items from the last seven days, newest first."""
    period = TimeRange.before(now, FEED_LOOK_BACK)
    return notifications.build_info_feed(
        _items(FleetTables(spark, folder), period), period
    )
