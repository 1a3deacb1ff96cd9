"""Test the command-line interface."""

import pytest

from dwellwatch.cli import main
from dwellwatch.plans.registry import QUERIES
from tests.compare import rows
from tests.fleets import at, motion, write_fleet


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_query_runs_at_given_time_and_saves_result(spark, tmp_path):
    sensor_points = [
        motion(minute, 1, "kitchen", at(f"2030-01-01T09:{minute}"))
        for minute in (10, 12, 30)
    ]
    input_dir = write_fleet(tmp_path / "raw", sensor_points=sensor_points)
    output_args = ["--output", f"{tmp_path}/warehouse", "--save", f"{tmp_path}/result"]
    main(
        [
            "train_occupancy_model",
            input_dir,
            "--now",
            "2030-01-01T10:30+01:00",
            *output_args,
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "room", "mean_seconds") == [
        ("kitchen", 120)
    ]
    assert list(tmp_path.glob("warehouse/models/occupancy/20300101T093000-*/*.json"))


def test_query_that_writes_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["emergency_check", "raw", "--now", "2030-01-01"])
    assert "--output" in capsys.readouterr().err
