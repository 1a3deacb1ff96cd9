"""Daily behaviour metrics, and comparisons between old and new snapshots of a home's transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import (
    DAY,
    SECOND,
    day_order,
    floor_time,
    shift_time,
    units_since_period_start,
    utc_date,
)
from dwellwatch.functions.sql import aggregate, literal, literals, union_all
from dwellwatch.functions.text import format_timestamp
from dwellwatch.operators.events import BEHAVIOUR_TIMERS, get_timer_events
from dwellwatch.operators.movement import room_transitions
from dwellwatch.operators.periods import (
    get_bed_and_wake_times,
    summarize_sleep_and_outside,
    split_periods_by_day,
    find_state_changes,
    build_state_periods,
)
from dwellwatch.operators.routes import count_daily_visits, count_transitions_by_route
from dwellwatch.operators.stays import build_room_stays
from dwellwatch.operators.windows import (
    SHORT_WINDOW_MOVES,
    MoveSpans,
    ticks_with_readings,
    windows_before,
)
from dwellwatch.settings import (
    ASLEEP,
    MOTION_LOOK_BACK,
    OUTSIDE,
    REPORT_TIME_OF_DAY,
    RETRAIN_INTERVAL,
    STANDARD_LOCATIONS,
)
from dwellwatch.sources.scratch import checkpoint

OLD, NEW = "Old", "New"
SNAPSHOT_KEYS = ("home_id", "snapshot")
_FACT_COLUMNS = ("item", "subitem", "value_text")

_SECTION_HEADINGS = {
    "sleep_outside": "Sleep and time outside",
    "visits": "Visits per day",
    "sleep_times": "Bed and wake-up times",
    "moves": "Moves from each location",
}
EMPTY_SECTION_TEXT = "Nothing recorded."


def _count_standard_location_visits(
    snapshots: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    return count_daily_visits(
        snapshots.where(f"to_loc IN ({literals(STANDARD_LOCATIONS)})"), keys
    )


def _build_dense_transition_counts(
    snapshots: DataFrame, keys: Sequence[str], large_keys: bool
) -> DataFrame:
    """Count transitions for every combination of observed origin and target, including zero counts."""
    counts = count_transitions_by_route(snapshots, keys)
    origins = aggregate(
        counts,
        [*keys, "from_loc"],
        "map_from_entries(collect_list(struct(to_loc, n_moves))) AS moves",
    )
    if large_keys:
        location_pairs = origins.join(
            counts.selectExpr(*keys, "to_loc").distinct(), list(keys)
        )
    else:
        targets_expr = "array_distinct(flatten(transform(origins, origin -> map_keys(origin.moves)))) AS targets"
        location_pairs = (
            aggregate(origins, keys, "collect_list(struct(from_loc, moves)) AS origins")
            .selectExpr("*", targets_expr)
            .selectExpr(*keys, "targets", "inline(origins)")
            .selectExpr("* EXCEPT (targets)", "explode(targets) AS to_loc")
        )
    return location_pairs.selectExpr("*", "coalesce(moves[to_loc], 0) AS n_moves")


def build_behaviour_facts(
    snapshots: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    unused_routes: bool = True,
) -> DataFrame:
    """Return one row per behaviour report fact for each snapshot of transitions, identified by `keys`."""
    return union_all(
        *_build_facts_by_section(checkpoint(snapshots), keys, unused_routes)
    )


def _build_facts_by_section(
    snapshots: DataFrame,
    keys: Sequence[str],
    unused_routes: bool = True,
    large_keys: bool = True,
) -> tuple[DataFrame, ...]:
    state_changes = find_state_changes(snapshots, keys, large_keys)

    def select_facts(
        df: DataFrame, section: str, item_expr: str, subitem_expr: str, value_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            *keys,
            f"'{section}' AS section",
            f"string({item_expr}) AS item",
            f"string({subitem_expr}) AS subitem",
            f"string({value_expr}) AS value_text",
        )

    daily_totals = summarize_sleep_and_outside(
        build_state_periods(state_changes, keys), keys
    ).selectExpr(
        "*",
        "stack(2, 'sleep_time', sleep_time, 'time_outside', time_outside) AS (state, total)",
    )
    route_counts = (
        _build_dense_transition_counts(snapshots, keys, large_keys)
        if unused_routes
        else count_transitions_by_route(snapshots, keys)
    )
    return (
        select_facts(daily_totals, "sleep_outside", "period_date", "state", "total"),
        select_facts(
            _count_standard_location_visits(snapshots, keys),
            "visits",
            "visit_date",
            "location",
            "n_visits",
        ),
        select_facts(
            get_bed_and_wake_times(state_changes, keys),
            "sleep_times",
            "kind",
            "occurrence",
            format_timestamp("ts"),
        ),
        select_facts(route_counts, "moves", "from_loc", "to_loc", "n_moves"),
    )


def group_facts_by_section(facts: DataFrame) -> DataFrame:
    """Collect facts into a `facts` array per snapshot and section, which is far more compact than one row per fact."""
    return aggregate(
        facts,
        facts.drop(*_FACT_COLUMNS).columns,
        f"collect_list(struct({', '.join(_FACT_COLUMNS)})) AS facts",
    )


def explode_section_facts(sections: DataFrame) -> DataFrame:
    """Explode the output of `group_facts_by_section` into one row per fact."""
    return sections.selectExpr("* EXCEPT (facts)", "inline(facts)")


def get_daily_snapshots(readings: DataFrame) -> DataFrame:
    """Assign each motion model with at least one reading to its day's report, as the old or new `snapshot`."""
    model_ticks = ticks_with_readings(readings, RETRAIN_INTERVAL, MOTION_LOOK_BACK)
    report_time_expr = shift_time(floor_time("tick", DAY), REPORT_TIME_OF_DAY)
    return model_ticks.selectExpr(
        "home_id",
        f"{report_time_expr} AS report_time",
        f"IF(tick = {report_time_expr}, '{NEW}', '{OLD}') AS snapshot",
        "tick AS model_as_of",
    )


def get_requested_snapshots(events: DataFrame) -> DataFrame:
    """Return the home's last two training events before each analysis event, where they exist."""
    timer_events = checkpoint(get_timer_events(events, BEHAVIOUR_TIMERS))
    snapshots_expr = f"stack(2, '{NEW}', n_trainings, '{OLD}', n_trainings - 1) AS (snapshot, n_trainings)"
    requests = timer_events.where("is_request").selectExpr(
        "seq", "home_id", "ts AS report_time", snapshots_expr
    )
    training_events = timer_events.where("NOT is_request").select(
        "home_id", "n_trainings", "model_as_of"
    )
    matched_requests = requests.join(training_events, ["home_id", "n_trainings"])
    return matched_requests.select(
        "seq", "home_id", "report_time", "snapshot", "model_as_of"
    )


def get_snapshot_windows(snapshots: DataFrame) -> DataFrame:
    """Return the distinct look-back windows of the motion models (`home_id`, `model_as_of`) in `snapshots`."""
    return windows_before(
        snapshots, "model_as_of", MOTION_LOOK_BACK, "model_as_of"
    ).distinct()


def build_snapshot_facts(
    snapshots: DataFrame, readings: DataFrame, short_moves: int = SHORT_WINDOW_MOVES
) -> DataFrame:
    """Build the behaviour facts of each snapshot's motion model, grouped by section. `snapshots` must be distinct.

    Model windows overlap, so their transitions are never materialized. A window with at most `short_moves`
    transitions is aggregated in the task that slices it from the home's history. A longer window is aggregated
    in parallel, and only once regardless of how many snapshots reference it.
    """
    snapshots, model_keys = checkpoint(snapshots), ["home_id", "model_as_of"]
    windows = MoveSpans.of(get_snapshot_windows(snapshots), readings)
    short_spans = windows.spans.where(f"window_moves <= {short_moves}")
    transitions = windows.bundled_moves(
        checkpoint(snapshots.join(short_spans, model_keys)),
        snapshots.columns,
        short_moves,
    )
    section_facts = _build_facts_by_section(
        transitions, [*snapshots.columns, "bundle"], large_keys=False
    )
    sections = [group_facts_by_section(facts) for facts in section_facts]
    if long_windows := windows.longer_than(short_moves):
        facts = union_all(
            *_build_facts_by_section(
                long_windows.moves(long_windows.spans, model_keys), model_keys
            )
        )
        sections.append(snapshots.join(group_facts_by_section(facts), model_keys))
    return union_all(
        *(df.select(*snapshots.columns, "section", "facts") for df in sections)
    )


def compare_behaviour(snapshots: DataFrame) -> DataFrame:
    """Compare the old and new value of each fact, given transitions tagged with their `snapshot`.

    A fact missing from one snapshot defaults to '0'. Bed and wake-up times use the timestamp as `subitem` and
    its count as the value, so a night dropping out of the window does not mark the other nights as changed.
    """
    is_sleep_time = "section = 'sleep_times'"

    def build_value_expr(snapshot: str) -> str:
        snapshot_value = f"IF(snapshot = '{snapshot}', value_text, NULL)"
        return f"IF({is_sleep_time}, string(count({snapshot_value})), coalesce(max({snapshot_value}), '0'))"

    comparison = aggregate(
        build_behaviour_facts(snapshots, unused_routes=False),
        [
            "home_id",
            "section",
            "item",
            f"IF({is_sleep_time}, value_text, subitem) AS subitem",
        ],
        f"{build_value_expr(OLD)} AS old_text",
        f"{build_value_expr(NEW)} AS new_text",
    )
    return comparison.selectExpr("*", "old_text != new_text AS has_changed")


def render_behaviour_report(
    facts: DataFrame, keys: Sequence[str] = ("home_id", "report_time")
) -> DataFrame:
    """Render one Markdown `report` per key, with the old snapshot before the new one.

    `facts` is the output of `build_behaviour_facts` with a `report_time` column.
    """
    return render_reports_from_sections(
        group_facts_by_section(
            facts.select(*keys, "snapshot", "section", *_FACT_COLUMNS)
        ),
        keys,
    )


def render_reports_from_sections(
    sections: DataFrame, keys: Sequence[str] = ("home_id", "report_time")
) -> DataFrame:
    """Render the same reports as `render_behaviour_report` from the output of `group_facts_by_section`.

    Each section is rendered within its partition, so only text is shuffled.
    """
    # Sort bed and wake-up times by occurrence number, and everything else by name.
    entries_expr = """sort_array(transform(facts, fact -> IF(section = 'sleep_times',
        named_struct('item', fact.item, 'position', bigint(fact.subitem), 'text', fact.value_text),
        named_struct('item', fact.item, 'position', 0L, 'text', fact.subitem || ' ' || fact.value_text))))"""
    item_offsets_expr = "filter(sequence(0, size(entries)), n -> NOT get(entries, n).item <=> get(entries, n - 1).item)"
    lines_expr = """transform(slice(starts, 1, size(starts) - 1), (n, line) -> concat(
        '- ', entries[n].item, ': ', array_join(slice(entries, n + 1, starts[line + 1] - n).text, ', ')))"""
    rendered_sections = (
        sections.selectExpr("*", f"{entries_expr} AS entries")
        .selectExpr("*", f"{item_offsets_expr} AS starts")
        .selectExpr(
            *keys,
            "snapshot",
            "section",
            f"array_join(sort_array({lines_expr}), '\\n') AS text",
        )
    )
    report_parts = [
        f"'# Behaviour report of ' || {format_timestamp('report_time')} || ' UTC'"
    ]
    for snapshot in (OLD, NEW):
        report_parts.append(literal(f"## {snapshot} motion model"))
        for section, heading in _SECTION_HEADINGS.items():
            text_expr = f"max(IF(snapshot = '{snapshot}' AND section = '{section}', text, NULL))"
            report_parts += [
                literal(f"### {heading}"),
                f"coalesce({text_expr}, '{EMPTY_SECTION_TEXT}')",
            ]
    return aggregate(
        rendered_sections,
        keys,
        f"concat_ws('\\n\\n', {', '.join(report_parts)}) AS report",
    )


def compare_weekday_behaviour(snapshots: DataFrame) -> DataFrame:
    """Compare old and new snapshots per weekday on sleep, time outside, visits, first wake-up and last bed time."""
    snapshots = checkpoint(snapshots)
    state_changes = find_state_changes(snapshots, SNAPSHOT_KEYS)

    def select_metric(
        df: DataFrame, date_expr: str, metric_expr: str, amount_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            *SNAPSHOT_KEYS,
            f"{day_order(date_expr)} AS day_order",
            f"{metric_expr} AS metric",
            f"bigint({amount_expr}) AS amount",
        )

    metrics = union_all(
        select_metric(
            split_periods_by_day(
                build_state_periods(state_changes, SNAPSHOT_KEYS), SNAPSHOT_KEYS
            ),
            "period_date",
            f"IF(state = '{ASLEEP}', 'sleep_seconds', 'outside_seconds')",
            "duration_us",
        ),
        select_metric(
            _count_standard_location_visits(snapshots),
            "visit_date",
            "'visits_' || location",
            "n_visits",
        ),
        select_metric(
            get_bed_and_wake_times(state_changes, SNAPSHOT_KEYS),
            utc_date("ts"),
            "IF(kind = 'bed', 'last_bed', 'first_wake_up')",
            units_since_period_start("ts", DAY, SECOND),
        ),
    )

    def build_value_expr(snapshot: str) -> str:
        amount_expr = f"IF(snapshot = '{snapshot}', amount, NULL)"
        return f"""CASE WHEN metric = 'first_wake_up' THEN min({amount_expr})
                        WHEN metric = 'last_bed' THEN max({amount_expr})
                        WHEN endswith(metric, '_seconds') THEN sum({amount_expr}) / 1e6D
                        ELSE sum({amount_expr}) END"""

    comparison = aggregate(
        metrics,
        ["home_id", "day_order", "metric"],
        f"{build_value_expr(OLD)} AS old_value",
        f"{build_value_expr(NEW)} AS new_value",
    )
    return comparison.selectExpr("*", "new_value - old_value AS difference")


def build_daily_activity_profile(readings: DataFrame) -> DataFrame:
    """Summarize stays, transitions, visits, sleep and time outside for each home and date with a reading.

    Runs and periods are computed over the full history, then rolled up by day in a single aggregation.
    """
    readings = checkpoint(readings.drop("bucket", "sensor", "received_at"))
    transitions = checkpoint(room_transitions(readings))

    def select_with_date(df: DataFrame, date_expr: str, *columns: str) -> DataFrame:
        return df.selectExpr("home_id", f"{date_expr} AS activity_date", *columns)

    daily_periods = split_periods_by_day(
        build_state_periods(find_state_changes(transitions))
    )
    activity = union_all(
        select_with_date(readings, utc_date("ts"), "ts"),
        select_with_date(
            build_room_stays(readings), utc_date("start_time"), "duration_seconds"
        ),
        select_with_date(transitions, utc_date("leave_time"), "from_loc"),
        select_with_date(
            transitions.where("to_loc IN ('bathroom', 'kitchen')"),
            utc_date("enter_time"),
            "to_loc",
        ),
        select_with_date(daily_periods, "period_date", "state", "duration_us"),
    )
    return aggregate(
        activity,
        ["home_id", "activity_date"],
        "count(ts) AS n_readings",
        "min(ts) AS first_seen",
        "max(ts) AS last_seen",
        "count(duration_seconds) AS n_stays",
        "max(duration_seconds) AS longest_stay_seconds",
        "count(from_loc) AS n_moves",
        "count_if(to_loc = 'bathroom') AS bathroom_visits",
        "count_if(to_loc = 'kitchen') AS kitchen_visits",
        f"sum(IF(state = '{ASLEEP}', duration_us, 0)) / 1e6D AS sleep_seconds",
        f"sum(IF(state = '{OUTSIDE}', duration_us, 0)) / 1e6D AS outside_seconds",
    ).where("n_readings > 0")
