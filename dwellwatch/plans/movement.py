"""Queries for location visits, transitions and route analysis."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.clock import WEEK, TimeRange
from dwellwatch.jobs.reports import export_visits, exported_visits
from dwellwatch.jobs.training import MOTION_MODEL, build_motion_spec, train
from dwellwatch.operators import forecast, movement, routes
from dwellwatch.plans.fleet import FleetTables
from dwellwatch.settings import DEFAULT_NOW, LONG_GAP_THRESHOLD, MOTION_LOOK_BACK
from dwellwatch.sources.warehouse import Warehouse


def location_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Group each home's consecutive readings at the same location into visits, including door readings."""
    return movement.build_location_visits(FleetTables(spark, folder).readings())


def visit_csv_export(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Export all visits as CSV for use outside Spark and return the rows read back from the files."""
    warehouse = Warehouse(spark, output)
    export_visits(warehouse, location_visits(spark, folder))
    return exported_visits(warehouse)


def room_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all transitions between locations, treating long gaps as sleep or time outside."""
    return FleetTables(spark, folder).transitions()


def train_motion_model(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = MOTION_LOOK_BACK,
    long_pause: timedelta = LONG_GAP_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Train and publish each home's motion model, send notifications, and return the published transitions."""
    warehouse = Warehouse(spark, output)
    train(
        warehouse,
        FleetTables(spark, folder).readings,
        [build_motion_spec(look_back, long_pause)],
        now,
    )
    model = warehouse.versions(MOTION_MODEL).load_as_of(now)
    return model.selectExpr(
        "home_id",
        "transition_seq",
        "as_of",
        "from_loc",
        "to_loc",
        "leave_time",
        "enter_time",
    )


def latest_transitions(
    spark: SparkSession, folder: str, *, count: int = 5
) -> DataFrame:
    """Return the latest `count` transitions for each home."""
    return movement.get_latest_transitions(
        FleetTables(spark, folder).transitions(), count
    )


def transition_day_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Label each transition with its date, weekday and day segment."""
    return movement.label_transition_day_segments(
        FleetTables(spark, folder).transitions()
    )


def transition_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return each home's transition counts per route as the weighted edges of a directed graph."""
    fleet = FleetTables(spark, folder)
    return routes.build_transition_graph(fleet.transitions(), fleet.has_large_homes())


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each home's transition counts to one row per origin and one column per standard destination."""
    return routes.build_transition_matrix(FleetTables(spark, folder).transitions())


def location_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted distinct locations in each home's transitions, for use as heat map axes."""
    fleet = FleetTables(spark, folder)
    return routes.build_location_domain(fleet.transitions(), fleet.has_large_homes())


def segment_transition_grid(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build a dense heat map grid of the past week's transition counts by date, day segment, origin and destination."""
    week = TimeRange.before(now, MOTION_LOOK_BACK)
    return routes.build_segment_transition_grid(
        FleetTables(spark, folder).transitions(week)
    )


def daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per home, location and day."""
    return routes.count_daily_visits(FleetTables(spark, folder).transitions())


def frequent_paths(spark: SparkSession, folder: str, *, count: int = 5) -> DataFrame:
    """Return the `count` most frequent three-location paths for each home."""
    return routes.find_frequent_paths(FleetTables(spark, folder).transitions(), count)


def weekly_movement_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the change in each home's route distribution between consecutive calendar weeks, from 0 to 1."""
    fleet = FleetTables(spark, folder)
    return routes.compute_weekly_movement_shift(
        fleet.transitions(), fleet.has_large_homes()
    )


def next_location_model(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Fit each home's next-location model by day segment, using the past week's transitions as the test set."""
    return forecast.fit_next_location_model(
        FleetTables(spark, folder).transitions(), test_from=now - WEEK
    )


def location_forecast(
    spark: SparkSession, folder: str, *, steps: int = 10
) -> DataFrame:
    """Forecast each resident's location probabilities after each of the next `steps` transitions."""
    return forecast.forecast_locations(FleetTables(spark, folder).transitions(), steps)
