"""Tests that check approximate and text-formatted results against the underlying exact values."""

import bisect

import pytest
from dwellwatch.operators.health import count_daily_reporting_homes
from dwellwatch.plans.occupancy_sql import EMERGENCY_CHECK
from tests.compare import records, rows


def assert_quantiles(estimates: dict[float, float], sorted_values: list[float]) -> None:
    for quantile, estimate in estimates.items():
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        tolerance = 0.001 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_reporting_home_counts_are_within_tolerance_for_large_fleet(spark):
    readings_df = spark.range(200_000).selectExpr(
        "id % 150000 AS home_id",
        "'a' AS bucket",
        "timestamp_seconds(id div 100000 * 86400) AS ts",
    )
    counts_7d = [
        count
        for _, count in rows(
            count_daily_reporting_homes(readings_df), "reading_date", "n_homes_7d"
        )
    ]
    assert counts_7d == pytest.approx([100_000, 150_000], rel=0.03)
