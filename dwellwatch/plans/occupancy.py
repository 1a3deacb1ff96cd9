"""Queries for room stays, occupancy models and emergency detection."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.clock import TimeRange
from dwellwatch.functions.sql import union_all
from dwellwatch.jobs.checks import (
    alert_on_silences,
    answer_check_events,
    check_emergencies,
)
from dwellwatch.jobs.training import (
    OCCUPANCY_MODEL,
    ensure_two_versions,
    ensure_version_before,
    build_occupancy_spec,
    publish,
    train,
)
from dwellwatch.operators import emergency, inactivity, occupancy, rolling, stays
from dwellwatch.plans.fleet import FleetTables
from dwellwatch.settings import (
    DEFAULT_NOW,
    EMERGENCY_CHECK_LOOK_BACK,
    EMERGENCY_THRESHOLD,
    OCCUPANCY_LOOK_BACK,
    RETRAIN_INTERVAL,
)
from dwellwatch.sources.warehouse import Warehouse


def _model(fleet: FleetTables, as_of: datetime) -> DataFrame:
    return occupancy.compute_occupancy_stats(
        fleet.stays(TimeRange.before(as_of, OCCUPANCY_LOOK_BACK))
    )


def _get_recent_readings(fleet: FleetTables, now: datetime) -> DataFrame:
    return fleet.readings(TimeRange.before(now, EMERGENCY_CHECK_LOOK_BACK))


def room_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Group each home's consecutive readings in the same room into stays."""
    return FleetTables(spark, folder).stays()


def current_location(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each home's last occupied room within the past day and the duration of that stay."""
    fleet = FleetTables(spark, folder)
    return stays.get_current_location(
        fleet.read("homes"), _get_recent_readings(fleet, now)
    )


def occupancy_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, total, mean and standard deviation of each room's stay durations over the full history."""
    return occupancy.compute_occupancy_stats(FleetTables(spark, folder).stays())


def weekly_occupancy_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stay duration statistics per room for each week since the home's first reading, to show drift."""
    fleet = FleetTables(spark, folder)
    return occupancy.compute_weekly_occupancy_stats(
        fleet.readings(), occupancy.get_home_first_seen(fleet.reading_writes())
    )


def occupancy_by_day_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stay duration statistics per room and day segment (night, morning, afternoon, evening)."""
    return occupancy.compute_occupancy_by_day_segment(
        FleetTables(spark, folder).stays()
    )


def trimmed_occupancy_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stay statistics per room, excluding outliers (emergencies, outages) that would inflate the variance."""
    return occupancy.compute_trimmed_occupancy_stats(FleetTables(spark, folder).stays())


def fleet_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet-wide stay duration quantiles per room as a baseline for new homes."""
    return occupancy.compute_fleet_stay_quantiles(FleetTables(spark, folder).stays())


def rolling_occupancy_models(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Backfill the occupancy model for every 12-hour retraining interval up to `now`."""
    return rolling.rolling_occupancy_models(
        FleetTables(spark, folder).readings_before(now), now
    )


def train_occupancy_model(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = OCCUPANCY_LOOK_BACK,
    output: str | None = None,
) -> DataFrame:
    """Train and publish each home's occupancy model, send notifications, and return the published model."""
    warehouse = Warehouse(spark, output)
    train(
        warehouse,
        FleetTables(spark, folder).readings,
        [build_occupancy_spec(look_back)],
        now,
    )
    model = warehouse.versions(OCCUPANCY_MODEL).load_as_of(now)
    return model.selectExpr(
        "home_id", "room", "as_of", "n_stays", "mean_seconds", "std_seconds"
    )


def model_snapshot_rotation(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    output: str | None = None,
) -> DataFrame:
    """Publish the last three occupancy models in order and return the two retained versions."""
    warehouse = Warehouse(spark, output)
    source = FleetTables(spark, folder).readings
    versions = warehouse.versions(OCCUPANCY_MODEL)
    # On a rerun, the oldest of the three versions has already expired.
    for intervals_ago in (
        (1, 0) if versions.has_expired(now - 2 * RETRAIN_INTERVAL) else (2, 1, 0)
    ):
        publish(
            warehouse,
            source,
            [(build_occupancy_spec(), now - intervals_ago * RETRAIN_INTERVAL)],
        )
    columns = ("home_id", "room", "as_of", "mean_seconds", "std_seconds")
    return union_all(
        *(versions.load(n).selectExpr(f"{n} AS version", *columns) for n in (1, 2, 3))
    )


def occupancy_model_drift(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    threshold: float = EMERGENCY_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Report per room whether the latest retraining shifted the long-stay alert bound or left the room unmonitored.

    A single emergency in the training data can widen a bound enough that the next one raises no alert. Compares
    the two latest published models as of `now`, training only the versions missing from a new warehouse.
    """
    warehouse = Warehouse(spark, output)
    ensure_two_versions(
        warehouse, FleetTables(spark, folder).readings, build_occupancy_spec(), now
    )
    versions = warehouse.versions(OCCUPANCY_MODEL)
    new_model, old_model = map(versions.load_as_of, versions.latest(now, 2))
    return occupancy.compute_model_drift(old_model, new_model, threshold)


def emergency_check(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    threshold: float = EMERGENCY_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Check whether each home's current stay is anomalous and raise an alert if so.

    Uses the latest published model from before `now`. If none exists, one is first trained as of 12 hours earlier.
    If the warehouse retains only later versions, raises `VersionError` and leaves the stored verdicts unchanged.
    """
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse(spark, output)
    ensure_version_before(warehouse, fleet.readings, build_occupancy_spec(), now)
    verdicts = check_emergencies(
        warehouse, fleet.read("homes"), fleet.readings, [now], threshold
    )
    return verdicts.drop("checked_at", "model_as_of")


def emergency_messages(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    threshold: float = EMERGENCY_THRESHOLD,
) -> DataFrame:
    """Format each home's emergency verdict as a message for carers, without storing or sending it."""
    fleet = FleetTables(spark, folder)
    model = _model(fleet, now - RETRAIN_INTERVAL)
    verdicts = emergency.emergency_verdicts(
        fleet.read("homes"), _get_recent_readings(fleet, now), model, threshold
    )
    return emergency.with_emergency_message(verdicts, threshold).selectExpr(
        "home_id",
        "status",
        "room",
        "duration_text",
        "mean_text",
        "std_text",
        "range_text",
        "message",
    )


def emergency_history(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    threshold: float = EMERGENCY_THRESHOLD,
) -> DataFrame:
    """Return all historical stays, flagging those that are anomalous under the home's current occupancy model."""
    fleet = FleetTables(spark, folder)
    return emergency.emergency_history(fleet.stays(), _model(fleet, now), threshold)


def emergency_threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the historical stays that each threshold from 1 to 5 would have flagged, for alert tuning."""
    return rolling.emergency_threshold_backtest(FleetTables(spark, folder).readings())


def event_driven_emergency_checks(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Replay the timer events, evaluating each check against the model from the preceding training event."""
    fleet = FleetTables(spark, folder)
    verdicts = answer_check_events(
        Warehouse(spark, output), fleet.read("named_events"), fleet.readings
    )
    return verdicts.selectExpr("seq", *verdicts.drop("seq").columns)


def late_data_verdict_changes(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Identify missed emergencies and false alarms caused by late-arriving readings."""
    fleet = FleetTables(spark, folder)
    return emergency.late_data_verdict_changes(
        fleet.read("homes"), *fleet.points_and_catalog(), now
    )


def inactivity_alerts(
    spark: SparkSession,
    folder: str,
    *,
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = OCCUPANCY_LOOK_BACK,
    threshold: float = EMERGENCY_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Return all abnormally long inactivity periods and raise alerts for those still ongoing."""
    periods = inactivity.find_inactivity_periods(
        FleetTables(spark, folder).readings_before(now), now
    )
    return alert_on_silences(
        Warehouse(spark, output),
        inactivity.detect_abnormal_inactivity(periods, look_back, threshold),
    )
