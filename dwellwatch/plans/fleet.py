"""Input loading and base transformations shared by most queries."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import TimeRange, instant
from dwellwatch.operators.behaviour import NEW, OLD, SNAPSHOT_KEYS
from dwellwatch.operators.events import get_active_rules
from dwellwatch.operators.movement import room_transitions
from dwellwatch.operators.readings import (
    get_battery_readings,
    plan_point_slicing,
    reading_writes,
    get_sensor_readings,
    get_snapshot_readings,
)
from dwellwatch.operators.slicing import Slicing
from dwellwatch.operators.stays import build_room_stays
from dwellwatch.settings import MOTION_LOOK_BACK
from dwellwatch.sources.inputs import InputTables


@dataclass(frozen=True)
class FleetTables(InputTables):
    """Raw and derived tables for a given period, or for the full history if the period is omitted."""

    _slicings: dict[TimeRange | None, Slicing] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def points_and_catalog(self) -> tuple[DataFrame, DataFrame]:
        return self.read("sensor_points"), self.read("sensor_catalog")

    def reading_writes(self) -> DataFrame:
        return reading_writes(*self.points_and_catalog())

    def _slicing(self, period: TimeRange | None) -> Slicing:
        """Return the slicing plan for large homes, cached per period. Reuse the full-history plan if available."""
        if period not in self._slicings:
            self._slicings[period] = self._slicings.get(None) or plan_point_slicing(
                self.read("sensor_points"), period
            )
        return self._slicings[period]

    def has_large_homes(self) -> bool:
        return bool(self._slicing(None).cuts)

    def large_homes(self) -> DataFrame | None:
        """Return the `home_id` of the few homes large enough to be sliced, or None if there are none."""
        return (
            self._slicing(None).cuts[0].select("home_id")
            if self.has_large_homes()
            else None
        )

    def readings(self, period: TimeRange | None = None) -> DataFrame:
        return get_sensor_readings(
            *self.points_and_catalog(), period, slicing=self._slicing(period)
        )

    def readings_before(self, end: datetime) -> DataFrame:
        points, catalog = self.points_and_catalog()
        return get_sensor_readings(points.where(f"ts < {instant(end)}"), catalog)

    def battery(self, period: TimeRange | None = None) -> DataFrame:
        return get_battery_readings(*self.points_and_catalog(), period)

    def stays(self, period: TimeRange | None = None) -> DataFrame:
        return build_room_stays(self.readings(period))

    def transitions(self, period: TimeRange | None = None) -> DataFrame:
        return room_transitions(self.readings(period))

    def motion_snapshots(self, now: datetime, offset: timedelta) -> DataFrame:
        """Build the motion models as of `now - offset` and `now` in a single pass."""
        periods = {
            OLD: TimeRange.before(now - offset, MOTION_LOOK_BACK),
            NEW: TimeRange.before(now, MOTION_LOOK_BACK),
        }
        return room_transitions(
            get_snapshot_readings(*self.points_and_catalog(), periods), SNAPSHOT_KEYS
        )

    def rules(self) -> DataFrame:
        return get_active_rules(self.read("subscriptions"))
