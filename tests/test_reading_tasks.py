"""Tests that the partition count for sorting readings scales with the input, keeping task size constant."""

from dwellwatch.functions.clock import HOUR
from dwellwatch.operators.readings import get_sensor_readings
from dwellwatch.session import TASK_ROWS_SETTING, get_parallelism
from dwellwatch.settings import DEFAULT_NOW as NOW
from tests.fleets import CATALOG, create_df, motion


def test_partition_count_scales_linearly_with_point_count(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "5")
    parallelism = get_parallelism(session)

    def count_partitions(n_points: int) -> int:
        points_df = create_df(
            session,
            "sensor_points",
            [motion(n, n, "kitchen", NOW - HOUR) for n in range(n_points)],
        )
        return get_sensor_readings(
            points_df, create_df(session, "sensor_catalog", CATALOG)
        ).rdd.getNumPartitions()

    assert (count_partitions(10 * parallelism), count_partitions(20 * parallelism)) == (
        2 * parallelism,
        4 * parallelism,
    )
