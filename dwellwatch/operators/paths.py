"""Anomaly detection for movement paths through a home, delimited by sleep and time outside."""

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import TimeRange
from dwellwatch.functions.sql import aggregate, literals
from dwellwatch.operators.forest import compute_score_cutoffs
from dwellwatch.operators.ordered import add_window_columns
from dwellwatch.operators.slicing import ensure_sliced
from dwellwatch.settings import ASLEEP, HOME_KEY, OUTSIDE
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

_PATH_KEYS = ["home_id", "path_no"]
_ROUTE_KEYS = ["home_id", "from_loc", "to_loc"]
# Score differences below this tolerance are treated as rounding error.
_TOLERANCE = 1e-9


def aggregate_path_routes(transitions: DataFrame) -> DataFrame:
    """Compute `n_moves` and start and end times per path and route. A transition to sleep or outside ends a path."""
    path_end_flag = f"int(to_loc IN ({literals([ASLEEP, OUTSIDE])}))"
    sliced_transitions = ensure_sliced(
        checkpoint(transitions), HOME_KEY, ["transition_seq"]
    )
    return aggregate(
        add_window_columns(
            sliced_transitions,
            HOME_KEY,
            ["transition_seq"],
            totals={"n_ended": path_end_flag},
        ),
        [*_ROUTE_KEYS, f"n_ended - {path_end_flag} + 1 AS path_no"],
        "count(*) AS n_moves",
        "min(leave_time) AS start_time",
        "max(enter_time) AS end_time",
    )


def detect_path_anomalies(
    transitions: DataFrame, training_period: TimeRange, contamination: float = 0.01
) -> DataFrame:
    """Score paths by mean negative log-likelihood per transition and flag those above the home's `cutoff`.

    Each home's model is a Markov chain fitted on the paths entirely within `training_period`, with add-one
    smoothing and one extra category for all unseen targets. The cutoff is the exact `1 - contamination`
    quantile of the training scores. Homes with no training paths are omitted.
    """
    routes = checkpoint(aggregate_path_routes(transitions))
    paths = checkpoint(
        aggregate(
            routes,
            _PATH_KEYS,
            "min(start_time) AS start_time",
            "max(end_time) AS end_time",
        ).selectExpr(
            "*",
            f"{training_period.covers('start_time')} AND {training_period.covers('end_time')} AS trains",
        )
    )
    training_routes = routes.join(paths.where("trains"), _PATH_KEYS, "left_semi")
    route_counts = prepare_lookup(
        aggregate(training_routes, _ROUTE_KEYS, "sum(n_moves) AS n_route")
    )
    origin_counts = prepare_lookup(
        aggregate(route_counts, _ROUTE_KEYS[:2], "sum(n_route) AS n_origin")
    )
    target_counts = prepare_lookup(
        aggregate(route_counts, HOME_KEY, "count(DISTINCT to_loc) + 1 AS n_targets")
    )

    # Sum as decimals so that scores do not depend on summation order.
    neg_log_likelihood = "CAST(n_moves * ln((coalesce(n_origin, 0) + n_targets) / (coalesce(n_route, 0) + 1)) AS DECIMAL(28, 15))"
    scores = aggregate(
        routes.join(target_counts, "home_id")
        .join(origin_counts, _ROUTE_KEYS[:2], "left")
        .join(route_counts, _ROUTE_KEYS, "left"),
        _PATH_KEYS,
        "sum(n_moves) AS n_moves",
        f"double(sum({neg_log_likelihood})) / sum(n_moves) AS score",
    )
    scored = checkpoint(paths.join(scores, _PATH_KEYS))
    cutoffs = prepare_lookup(
        compute_score_cutoffs(scored.where("trains"), [contamination]).select(
            "home_id", "cutoff"
        )
    )
    is_anomaly = f"score - cutoff > {_TOLERANCE} AS is_anomaly"
    return scored.join(cutoffs, "home_id").selectExpr("* EXCEPT (trains)", is_anomaly)
