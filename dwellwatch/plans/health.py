"""Fleet hardware health queries: outages, upload delays and batteries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.clock import TimeRange
from dwellwatch.operators import battery, health
from dwellwatch.plans.fleet import FleetTables
from dwellwatch.settings import BATTERY_LOOK_BACK, DEFAULT_NOW


def home_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than two days in which an entire home reported no motion."""
    return health.find_home_gaps(FleetTables(spark, folder).reading_writes())


def sensor_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than two days in each sensor's readings."""
    return health.find_sensor_gaps(FleetTables(spark, folder).reading_writes())


def sensor_outage_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each sensor gap as a sensor failure, a home-wide outage or a mix of both."""
    fleet = FleetTables(spark, folder)
    return health.classify_sensor_outages(fleet.readings(), fleet.battery())


def upload_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute upload delay quantiles per sensor and weekday, showing how long a live check would need to wait."""
    return health.compute_upload_delay_quantiles(FleetTables(spark, folder).readings())


def daily_reporting_homes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the homes and sensors that reported each day and in the trailing week, to verify coverage."""
    return health.count_daily_reporting_homes(FleetTables(spark, folder).readings())


def battery_report(
    spark: SparkSession, folder: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report kitchen and living room battery charge and voltage for each home's last twelve weeks of data."""
    return battery.build_battery_report(
        FleetTables(spark, folder).battery(TimeRange.before(now, BATTERY_LOOK_BACK))
    )


def battery_discharge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each battery's discharge rate since its last charge and its remaining life in days."""
    return battery.fit_battery_discharge(FleetTables(spark, folder).battery())


def battery_drain_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each drop in battery charge with the device's trigger count over the same interval."""
    fleet = FleetTables(spark, folder)
    return battery.compute_battery_drain_by_activity(
        fleet.battery(), fleet.readings(), fleet.read("sensor_catalog")
    )
