"""Tests for model drift after retraining, using hand-computed results. All stays are synthetic."""

import pytest

from dwellwatch.functions.clock import HOUR, SECOND
from dwellwatch.jobs.training import OCCUPANCY_MODEL
from dwellwatch.operators.occupancy import compute_occupancy_stats
from dwellwatch.plans.occupancy import occupancy_model_drift
from dwellwatch.settings import DEFAULT_NOW as NOW
from dwellwatch.settings import RETRAIN_INTERVAL
from dwellwatch.sources.versions import VersionError
from dwellwatch.sources.warehouse import Warehouse
from tests.compare import rows
from tests.fleets import create_df


def model(spark, **seconds_by_room: list[int]):
    stays = (
        (1, room, NOW, NOW + n * SECOND, float(n))
        for room, durations in seconds_by_room.items()
        for n in durations
    )
    schema = "home_id BIGINT, room STRING, start_time TIMESTAMP, end_time TIMESTAMP, duration_seconds DOUBLE"
    return compute_occupancy_stats(create_df(spark, schema, stays))


def test_drift_compares_latest_two_models_between_training_runs_without_readings(
    spark, tmp_path
):
    warehouse = Warehouse(spark)
    baseline = [60, 70, 80]
    versions = warehouse.versions(OCCUPANCY_MODEL)
    versions.publish(
        model(
            spark, attic=[9], bath=baseline, hall=baseline, kitchen=baseline, porch=[0]
        ),
        NOW - RETRAIN_INTERVAL,
    )
    versions.publish(
        model(spark, bath=[60, 460, 860], den=[5], hall=[125], kitchen=[79], porch=[0]),
        NOW,
    )
    drift_df = occupancy_model_drift(
        spark, str(tmp_path), now=NOW + HOUR, output=warehouse.root
    )
    assert rows(drift_df, "room", "old_upper_bound", "new_upper_bound", "change") == [
        ("attic", 9, None, "lost"),
        ("bath", 100, 1660, "loosened"),
        ("den", None, 5, "gained"),
        ("hall", 100, 125, "steady"),
        ("kitchen", 100, 79, "tightened"),
        ("porch", 0, 0, "steady"),
    ]
    with pytest.raises(VersionError):
        occupancy_model_drift(
            spark, str(tmp_path), now=NOW - HOUR, output=warehouse.root
        )
    assert versions.times() == [NOW, NOW - RETRAIN_INTERVAL]
