"""Tests that reports on overlapping weeks match per-week results without materializing each week's transitions."""

from dwellwatch.functions.clock import DAY, instant
from dwellwatch.operators import behaviour
from dwellwatch.operators.movement import room_transitions
from dwellwatch.plans.fleet import FleetTables
from dwellwatch.settings import DEFAULT_NOW as NOW
from tests.compare import assert_tables_equal


def test_snapshot_facts_match_per_window_facts_for_low_and_high_volume_weeks(
    spark, awkward
):
    readings_df = FleetTables(spark, awkward.folder).readings()
    model_keys = ["home_id", "model_as_of"]
    snapshots_df = (
        behaviour.get_daily_snapshots(readings_df)
        .where(f"report_time > {instant(NOW - 5 * DAY)}")
        .select(model_keys)
    )
    joined_df = readings_df.join(
        behaviour.get_snapshot_windows(snapshots_df), "home_id"
    )
    transitions_df = room_transitions(
        joined_df.where("ts >= window_start AND ts < window_end"), model_keys
    )
    facts_df = behaviour.explode_section_facts(
        behaviour.build_snapshot_facts(snapshots_df, readings_df, short_moves=60)
    )
    assert_tables_equal(
        facts_df, behaviour.build_behaviour_facts(transitions_df, model_keys)
    )
