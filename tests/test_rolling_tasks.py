"""Tests that the partition count for rolling models scales with history size, keeping task size constant."""

import re

import pytest

from dwellwatch.functions.clock import HOUR
from dwellwatch.plans.registry import QUERIES
from dwellwatch.session import TASK_ROWS_SETTING
from dwellwatch.settings import DEFAULT_NOW as NOW
from tests.fleets import motion, write_fleet


@pytest.mark.parametrize(
    "name", ["emergency_threshold_backtest", "rolling_occupancy_models"]
)
def test_partition_count_scales_linearly_with_home_count(spark, tmp_path, capsys, name):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "28")

    def count_partitions(n_homes: int) -> int:
        points = [
            motion(home_id, home_id, "kitchen", NOW - HOUR)
            for home_id in range(n_homes)
        ]
        QUERIES[name](
            session, write_fleet(tmp_path / str(n_homes), sensor_points=points)
        ).explain()
        (count,) = re.findall(
            r"hashpartitioning\(home_id#\d+L, (\d+)\), REPARTITION_BY_NUM",
            capsys.readouterr().out,
        )
        return int(count)

    assert (count_partitions(300), count_partitions(600)) == (300, 600)
