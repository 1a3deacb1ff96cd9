"""Small hand-computed test cases that pin the semantics shared by the query definitions."""

from datetime import date, datetime, timedelta

import pytest

from dwellwatch.functions.clock import DAY, SECOND, WEEK, TimeRange
from dwellwatch.functions.text import duration_text, format_exact_duration
from dwellwatch.operators import (
    devices,
    events,
    features,
    health,
    movement,
    notifications,
    occupancy,
    periods,
    routes,
    stays,
)
from dwellwatch.operators.readings import get_sensor_readings
from tests.compare import rows
from tests.fleets import CATALOG, at, create_df, motion

KITCHEN = "kitchen"
BATH = "bathroom"
BED = "livingroombedarea"
DOOR = "livingroomdoor"
ASLEEP, OUTSIDE = "went to sleep", "went outside"
MONDAY = at("2024-01-01")

SAMPLE_DAY = [
    ("08:00", KITCHEN),
    ("08:02", KITCHEN),
    ("08:03", DOOR),
    ("08:04", KITCHEN),
    ("08:08", KITCHEN),
    ("08:38", BATH),
    ("12:00", BED),
    ("21:30", BED),
    ("22:30", BATH),
    ("22:40", BED),
    ("30:40", KITCHEN),
]


def parse_clock_time(text: str) -> datetime:
    """Parse HH:MM as a naive datetime on MONDAY. Hours of 24 or more roll over to later days."""
    hours, minutes = map(int, text.split(":"))
    return MONDAY.replace(tzinfo=None) + timedelta(hours=hours, minutes=minutes)


def create_readings_df(spark, points):
    return get_sensor_readings(
        create_df(spark, "sensor_points", points),
        create_df(spark, "sensor_catalog", CATALOG),
    )


@pytest.fixture(scope="module")
def day(spark):
    return create_readings_df(
        spark,
        [
            motion(seq, 1, location, parse_clock_time(time))
            for seq, (time, location) in enumerate(SAMPLE_DAY)
        ],
    )


def test_stays_are_split_by_door_readings_but_not_inactivity(day):
    assert rows(
        stays.build_room_stays(day), "group_id", "room", "duration_seconds"
    ) == [
        (1, "kitchen", 120),
        (3, "kitchen", 240),
        (4, "bathroom", 0),
        (5, "livingroom", 34200),
        (6, "bathroom", 0),
        (7, "livingroom", 0),
        (8, "kitchen", 0),
    ]


def test_occupancy_uses_sample_stddev_and_includes_zero_duration_stays(day):
    assert rows(
        occupancy.compute_occupancy_stats(stays.build_room_stays(day)),
        "room",
        "mean_seconds",
        "std_seconds",
    ) == [
        ("bathroom", 0, 0),
        ("kitchen", 120, 120),
        ("livingroom", 17100, pytest.approx(24183.051917)),
    ]


def test_long_gaps_are_classified_as_sleep_or_outside(day):
    expected_transitions = [
        (KITCHEN, DOOR, "08:02", "08:03"),
        (DOOR, KITCHEN, "08:03", "08:04"),
        (KITCHEN, BATH, "08:08", "08:38"),
        (BATH, OUTSIDE, "08:38", "08:38"),
        (OUTSIDE, BED, "12:00", "12:00"),
        (BED, OUTSIDE, "21:30", "21:30"),
        (OUTSIDE, BATH, "22:30", "22:30"),
        (BATH, BED, "22:30", "22:40"),
        (BED, ASLEEP, "22:40", "22:40"),
        (ASLEEP, KITCHEN, "30:40", "30:40"),
    ]
    assert rows(movement.room_transitions(day)) == [
        (
            1,
            seq,
            from_loc,
            to_loc,
            parse_clock_time(leave_time),
            parse_clock_time(enter_time),
        )
        for seq, (from_loc, to_loc, leave_time, enter_time) in enumerate(
            expected_transitions, start=1
        )
    ]


def test_sleep_spanning_midnight_is_split_across_days(day):
    periods_df = periods.build_state_periods(
        periods.find_state_changes(movement.room_transitions(day))
    )
    assert rows(
        periods.summarize_sleep_and_outside(periods_df),
        "day_name",
        "sleep_time",
        "time_outside",
    ) == [
        ("Monday", "1h 20m", "4h 22m"),
        ("Tuesday", "6h 40m", "0"),
    ]


def test_transition_grid_includes_all_cells(day):
    cells = rows(
        routes.build_segment_transition_grid(movement.room_transitions(day)), "n_moves"
    )
    assert (len(cells), sum(count for (count,) in cells)) == (2 * 4 * 6 * 6, 10)


def test_period_ending_at_midnight_emits_zero_duration_row_for_next_day(spark):
    schema = "home_id BIGINT, state STRING, period_no BIGINT, start_time TIMESTAMP, end_time TIMESTAMP"
    period_rows = [
        (1, ASLEEP, 1, parse_clock_time("23:00"), parse_clock_time("24:00")),
        (1, ASLEEP, 2, parse_clock_time("50:00"), parse_clock_time("10:00")),
    ]
    assert rows(
        periods.split_periods_by_day(create_df(spark, schema, period_rows)),
        "period_date",
        "duration_us",
    ) == [
        (date(2024, 1, 1), 3_600_999_999),
        (date(2024, 1, 2), 0),
    ]


def test_night_is_determined_by_entry_hour(spark):
    points = []
    for home_id, time in enumerate(["06:59", "07:00", "20:59", "21:00"]):
        points += [
            motion(2 * home_id, home_id, BED, parse_clock_time(time)),
            motion(2 * home_id + 1, home_id, BATH, parse_clock_time("40:00")),
        ]
    transitions_df = movement.room_transitions(create_readings_df(spark, points)).where(
        "transition_seq = 1"
    )
    assert rows(transitions_df, "home_id", "to_loc") == [
        (0, ASLEEP),
        (1, OUTSIDE),
        (2, OUTSIDE),
        (3, ASLEEP),
    ]


def test_consecutive_null_locations_are_separate_visits_with_no_transition(spark):
    locations = ["a", None, None, "a"]
    points = [
        motion(n, 1, KITCHEN, MONDAY + n * SECOND, value_str=location)
        for n, location in enumerate(locations)
    ]
    readings_df = create_readings_df(spark, points)
    assert rows(
        movement.build_location_visits(readings_df), "group_id", "location"
    ) == list(enumerate(locations, start=1))
    assert rows(movement.room_transitions(readings_df), "from_loc", "to_loc") == [
        ("a", "unknown"),
        ("unknown", "a"),
    ]


def test_timestamp_ties_are_ordered_by_latest_write(spark):
    points = [
        motion(1, 1, KITCHEN, MONDAY),
        motion(2, 1, BATH, MONDAY),
        motion(3, 1, KITCHEN, MONDAY),
    ]
    assert rows(
        stays.build_room_stays(create_readings_df(spark, points)), "group_id", "room"
    ) == [(1, BATH), (2, KITCHEN)]


def test_last_reading_on_week_boundary_starts_next_week(spark):
    readings_df = create_readings_df(
        spark, [motion(n, 1, KITCHEN, MONDAY + n * WEEK / 2) for n in range(3)]
    )
    weekly_stats_df = occupancy.compute_weekly_occupancy_stats(
        readings_df, occupancy.get_home_first_seen(readings_df)
    )
    assert rows(weekly_stats_df, "week_no", "mean_seconds") == [(0, 302400), (1, 0)]


def test_trimming_stops_at_max_passes_and_reports_convergence(spark):
    durations = [1, 2] * 20 + [100, 10_000, 1_000_000]
    schema = "home_id BIGINT, room STRING, start_time TIMESTAMP, end_time TIMESTAMP"
    stays_df = create_df(
        spark, schema, [(1, KITCHEN, MONDAY, MONDAY + n * SECOND) for n in durations]
    )
    results = [
        rows(
            occupancy.compute_trimmed_occupancy_stats(stays_df, max_passes=max_passes),
            "n_kept",
            "n_rounds",
            "converged",
        )
        for max_passes in (2, 3, 4)
    ]
    assert results == [[(41, 2, False)], [(40, 3, True)], [(40, 3, True)]]


@pytest.mark.parametrize(
    "expression, text",
    [
        (duration_text("2.5D"), "0:00:02"),
        (duration_text("3.5D"), "0:00:04"),
        (duration_text("86399.5D"), "1 day, 0:00:00"),
        (duration_text("183845D"), "2 days, 3:04:05"),
        (duration_text("double(NULL)"), None),
        (format_exact_duration("0L"), "0 days 00:00:00"),
        (format_exact_duration("93784500000L"), "1 days 02:03:04.500000"),
    ],
    ids=lambda value: str(value)[:24],
)
def test_formats_durations_as_text(spark, expression, text):
    assert spark.sql(f"SELECT {expression}").first()[0] == text


def test_sensor_gaps_exceed_two_days_and_round_half_to_even(spark):
    points = [
        motion(n, 1, KITCHEN, MONDAY + days * DAY)
        for n, days in enumerate([0, 2, 4.5, 8])
    ]
    assert rows(
        health.find_sensor_gaps(create_readings_df(spark, points)), "gap_days"
    ) == [(2,), (4,)]


def test_dropped_triggers_restart_the_debounce_timer(spark):
    triggers = [
        (second, 1, 1, 1, second * 1000, KITCHEN, None) for second in (0, 3, 6, 10)
    ]
    debounced_df = devices.debounce_triggers(
        create_df(spark, "device_triggers", triggers)
    )
    assert rows(debounced_df, "seq", "n_dropped") == [(0, 2), (10, 0)]


def test_wall_time_uses_latest_sync_from_same_boot(spark):
    triggers = [
        (seq, 1, 1, boot, rtc, KITCHEN, None)
        for seq, boot, rtc in [(1, 1, 999), (2, 1, 1250), (3, 2, 1250)]
    ]
    syncs_df = create_df(
        spark, "clock_syncs", [(1, 1, 1, 1, 1000, 5_000_000), (2, 1, 1, 1, 1100, None)]
    )
    aligned_df = devices.align_device_clock(
        create_df(spark, "device_triggers", triggers), syncs_df
    )
    assert rows(aligned_df, "seq", "wall_ms") == [(1, None), (2, 5_000_250), (3, None)]


def test_unseen_location_is_encoded_as_zeros(spark):
    schema = """home_id BIGINT, transition_seq BIGINT, from_loc STRING, to_loc STRING,
        leave_time TIMESTAMP, enter_time TIMESTAMP"""
    location_pairs = [("a", "b"), ("b", "a"), ("new", "b")]
    transitions_df = create_df(
        spark,
        schema,
        [
            (1, n, *pair, parse_clock_time("08:02"), parse_clock_time("08:03"))
            for n, pair in enumerate(location_pairs)
        ],
    )
    vocabularies_df = features.build_vocabularies(
        transitions_df.where("transition_seq < 2")
    )
    encoded_df = features.encode_transitions(
        transitions_df.where("transition_seq = 2"), vocabularies_df
    )
    assert rows(encoded_df) == [(1, 2, None, 1, [0, 0, 0, 1, 60, 8, 2, 0, 8, 3, 0])]


def test_rules_fire_in_fifo_order_and_unconsumed_events_stay_in_backlog(spark):
    events_df = create_df(
        spark,
        "named_events",
        [(n, 1, name, MONDAY + n * SECOND, None) for n, name in enumerate("AABBCCA")],
    )
    rules_df = events.get_active_rules(
        create_df(spark, "subscriptions", [(1, "all", "register", ["C", "A", "B"])])
    )
    matches_df = events.match_events(
        events.fan_out_events(events_df, rules_df), rules_df
    )
    assert rows(events.get_rule_firings(matches_df), "firing_no", "seq") == [
        (1, 0),
        (1, 2),
        (1, 4),
        (2, 1),
        (2, 3),
        (2, 5),
    ]
    backlog_df = events.compute_correlation_backlog(
        create_df(spark, "homes", [(1, None, None)]), matches_df, rules_df
    )
    assert rows(
        backlog_df, "match_no", "n_firings", "ready_topics", "waiting_topics"
    ) == [(3, 2, "A", "B,C")]


def test_dismissal_clears_all_items_with_same_kind_and_millisecond(spark):
    kinds = ["todo", "todo", "info"]
    notifications_df = create_df(
        spark,
        "notifications",
        [(n, 1, k, MONDAY, f"#{n}", "", 3, MONDAY) for n, k in enumerate(kinds)],
    )
    dismissals_df = create_df(
        spark,
        "dismissals",
        [(1, 1, "todo", MONDAY + timedelta(microseconds=999), MONDAY)],
    )
    items_df = notifications.get_current_items(notifications_df, dismissals_df)
    assert rows(items_df, "kind") == [("info",)]
    feed_df = notifications.build_info_feed(items_df, TimeRange(MONDAY, MONDAY + DAY))
    assert rows(feed_df, "level_label", "severity", "display_time") == [
        ("Outside of range [3]", "secondary", "1.1.2024, 01:00:00")
    ]
