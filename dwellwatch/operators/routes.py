"""Route frequencies within each home and how they change over time.

Every operator first aggregates transitions to counts per route. Locations are free text, so a large home
may also have high route cardinality, and its routes stay distributed across tasks. If there are no
large homes, callers can set `handle_skew` to False to save a shuffle; the result is the same.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import DAY_SEGMENTS, day_name, utc_date
from dwellwatch.functions.sql import aggregate, literal, literals, over
from dwellwatch.operators.movement import label_transition_day_segments
from dwellwatch.operators.ordered import add_row_numbers
from dwellwatch.operators.slicing import Slicing, text_order_exprs, ensure_sliced
from dwellwatch.settings import (
    ASLEEP,
    HOME_KEY,
    OUTSIDE,
    STANDARD_LOCATIONS,
    UNKNOWN_LOCATION,
)
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

MATRIX_TARGETS = (*STANDARD_LOCATIONS, UNKNOWN_LOCATION, OUTSIDE, ASLEEP)
MAX_EDGE_WIDTH = 5
_TRANSITIONS_PER_BLOCK = 4096


def count_transitions_by_route(
    transitions: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Count transitions per route (`from_loc`, `to_loc`)."""
    return aggregate(transitions, [*keys, "from_loc", "to_loc"], "count(*) AS n_moves")


def _add_group_totals(
    df: DataFrame, keys: Sequence[str], handle_skew: bool, **agg_exprs: str
) -> DataFrame:
    """Add per-key aggregates with a window or, if `handle_skew`, a join that avoids sending a whole key to one task."""
    if not handle_skew:
        return df.selectExpr(
            "*", *(f"{expr} {over(keys)} AS {name}" for name, expr in agg_exprs.items())
        )
    df = checkpoint(df)
    summary = aggregate(
        df, keys, *(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    )
    return df.join(prepare_lookup(summary), list(keys))


def build_transition_graph(
    transitions: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Return routes as directed edges, with `edge_width` scaled relative to the home's most frequent route."""
    counts = _add_group_totals(
        count_transitions_by_route(transitions),
        HOME_KEY,
        handle_skew,
        busiest="max(n_moves)",
    )
    return counts.selectExpr(
        "* EXCEPT (busiest)", f"n_moves / busiest * {MAX_EDGE_WIDTH} AS edge_width"
    )


def build_transition_matrix(
    transitions: DataFrame, targets: Sequence[str] = MATRIX_TARGETS
) -> DataFrame:
    """Pivot transition counts to one row per origin and one column per target; `to_other` counts unlisted targets."""
    count_exprs = (
        f"count_if(to_loc = {literal(target)}) AS `to_{target.replace(' ', '_').replace('`', '``')}`"
        for target in targets
    )
    other_count_expr = f"count_if(to_loc NOT IN ({literals(targets)})) AS to_other"
    return aggregate(
        transitions, ["home_id", "from_loc"], *count_exprs, other_count_expr
    )


def build_location_domain(
    transitions: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Return each home's distinct locations, numbered in sort order, with outbound and inbound transition counts."""
    endpoints = count_transitions_by_route(transitions).selectExpr(
        "home_id",
        "stack(2, from_loc, n_moves, 0L, to_loc, 0L, n_moves) AS (location, n_out, n_in)",
    )
    totals = aggregate(
        endpoints, ["home_id", "location"], "sum(n_out) AS n_out", "sum(n_in) AS n_in"
    )
    order = text_order_exprs("location")
    totals = (
        ensure_sliced(checkpoint(totals), HOME_KEY, order)
        if handle_skew
        else Slicing(HOME_KEY, order).apply(totals)
    )
    return add_row_numbers(totals, HOME_KEY, ["location"], "position").selectExpr(
        "home_id", "location", "int(position) AS location_no", "n_out", "n_in"
    )


def build_segment_transition_grid(transitions: DataFrame) -> DataFrame:
    """Build a zero-filled heat map of transition counts by date, day segment, origin and target.

    Only dates with a transition are included. Grid rows (date, segment, origin) are shuffled
    before being exploded into cells, so the cells themselves are never shuffled.
    """
    row_keys = ["home_id", "move_date", "segment", "from_loc"]
    counts = checkpoint(
        count_transitions_by_route(
            label_transition_day_segments(transitions), row_keys[:3]
        )
    )
    endpoints = counts.selectExpr(
        "home_id", "move_date", "explode(array(from_loc, to_loc)) AS location"
    )
    axes = aggregate(
        endpoints,
        HOME_KEY,
        "collect_set(move_date) AS dates",
        "collect_set(location) AS locations",
    )
    grid_rows = (
        axes.selectExpr("home_id", "locations", "explode(dates) AS move_date")
        .repartition("home_id", "move_date")
        .selectExpr("*", f"explode(array({literals(DAY_SEGMENTS)})) AS segment")
        .selectExpr(
            "*",
            f"{day_name('move_date')} AS day_name",
            "explode(locations) AS from_loc",
        )
    )
    count_maps = aggregate(
        counts,
        row_keys,
        "map_from_entries(collect_list(struct(to_loc, n_moves))) AS moves",
    )
    cells = grid_rows.join(count_maps, row_keys, "left").selectExpr(
        "*", "explode(locations) AS to_loc"
    )
    return cells.selectExpr(
        *row_keys, "to_loc", "day_name", "coalesce(moves[to_loc], 0) AS n_moves"
    )


def count_daily_visits(
    transitions: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Count visits to each location per UTC date."""
    visit_keys = ["to_loc AS location", f"{utc_date('enter_time')} AS visit_date"]
    return aggregate(transitions, [*keys, *visit_keys], "count(*) AS n_visits")


def find_frequent_paths(transitions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each home's `top_n` most frequent paths of two consecutive transitions.

    Transitions are paired within fixed-size blocks of the sequence that overlap by one transition.
    """
    block = f"transition_seq div {_TRANSITIONS_PER_BLOCK}"
    blocks = f"sequence((transition_seq - 1) div {_TRANSITIONS_PER_BLOCK}, {block})"
    next_location = f"lead(to_loc) {over(['home_id', 'block'], ['transition_seq'])}"
    paths = (
        transitions.selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr(
            "home_id",
            "from_loc AS first_loc",
            "to_loc AS via_loc",
            f"{next_location} AS last_loc",
        )
        .where("last_loc IS NOT NULL")
    )
    path_columns = ["first_loc", "via_loc", "last_loc"]
    counts = checkpoint(
        aggregate(paths, ["home_id", *path_columns], "count(*) AS n_paths")
    )
    # Keep the rank as the only window function so each task can apply the top-N limit before the shuffle.
    rank = (
        f"row_number() {over(HOME_KEY, ['n_paths DESC', *path_columns])} AS path_rank"
    )
    top_paths = counts.selectExpr("*", rank).where(f"path_rank <= {top_n}")
    return top_paths.join(
        aggregate(counts, HOME_KEY, "sum(n_paths) AS n_all"), "home_id"
    ).selectExpr(
        "home_id", "path_rank", *path_columns, "n_paths", "n_paths / n_all AS share"
    )


def compute_weekly_movement_shift(
    transitions: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Compute the total variation distance between the route distributions of consecutive calendar weeks."""
    day = utc_date("leave_time")
    weekly_transitions = transitions.selectExpr(
        "*", f"date_sub({day}, weekday({day})) AS monday"
    )
    stacked_counts = count_transitions_by_route(
        weekly_transitions, ("home_id", "monday")
    ).selectExpr(
        "home_id",
        "from_loc",
        "to_loc",
        "stack(2, monday, n_moves, 0L, date_add(monday, 7), 0L, n_moves) AS (week_date, now, before)",
    )
    week_keys = ["home_id", "week_date"]
    routes = aggregate(
        stacked_counts if handle_skew else stacked_counts.repartition(*week_keys),
        [*week_keys, "from_loc", "to_loc"],
        "sum(now) AS now",
        "sum(before) AS before",
    )
    routes = _add_group_totals(
        routes, week_keys, handle_skew, n_moves="sum(now)", previous_moves="sum(before)"
    )
    # Summing over a common denominator is exact, so identical distributions give exactly 0.
    abs_diff = "abs(CAST(now AS DECIMAL(18)) * previous_moves - CAST(before AS DECIMAL(18)) * n_moves)"
    return aggregate(
        routes.where("n_moves > 0 AND previous_moves > 0"),
        [*week_keys, "n_moves", "previous_moves"],
        f"double(sum({abs_diff})) / (2D * n_moves * previous_moves) AS shift",
        "count_if(before = 0) AS new_routes",
        "count_if(now = 0) AS lost_routes",
    )
