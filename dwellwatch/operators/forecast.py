"""Predict a resident's next locations from the home's transition history."""

from datetime import datetime

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import day_segment, instant
from dwellwatch.functions.sql import aggregate, union_all
from dwellwatch.settings import HOME_KEY
from dwellwatch.sources.scratch import broadcast_if_small, checkpoint, prepare_lookup


def fit_next_location_model(transitions: DataFrame, test_from: datetime) -> DataFrame:
    """Predict the most likely target per origin and day segment, and count the correct predictions.

    Transitions before `test_from` form the training set; the rest are held out as the test set.
    """
    group_keys = ["home_id", "from_loc", "segment"]
    route_counts = aggregate(
        transitions.selectExpr("*", f"{day_segment('leave_time')} AS segment"),
        [*group_keys, "to_loc"],
        f"count_if(leave_time < {instant(test_from)}) AS trained",
        f"count_if(leave_time >= {instant(test_from)}) AS tested",
    )
    predictions = aggregate(
        route_counts,
        group_keys,
        "sum(trained) AS n_train",
        "sum(tested) AS n_test",
        "min(struct(-trained, to_loc, trained, tested)) FILTER (WHERE trained > 0) AS best",
    )
    return predictions.selectExpr(
        *group_keys,
        "n_train",
        "n_test",
        "best.to_loc AS predicted_loc",
        "try_divide(best.trained, n_train) AS probability",
        "coalesce(best.tested, 0) AS n_correct",
    )


def forecast_locations(transitions: DataFrame, n_steps: int = 10) -> DataFrame:
    """Forecast the probability of each location after each of the next `n_steps` transitions using a Markov chain.

    The chain starts at the target of the latest transition, and a location with no outgoing transitions is an
    absorbing state. Each step is a sparse matrix product, computed as a join with the edges followed by a sum.
    """
    route_counts = checkpoint(
        aggregate(
            transitions,
            ["home_id", "from_loc", "to_loc"],
            "count(*) AS n_moves",
            "max(transition_seq) AS last_used",
        )
    )
    endpoints = route_counts.selectExpr(
        "home_id", "stack(2, from_loc, n_moves, to_loc, 0L) AS (location, n_moves)"
    )
    locations = checkpoint(
        aggregate(endpoints, ["home_id", "location"], "sum(n_moves) AS n_leaving")
    )
    outgoing_routes = route_counts.withColumnRenamed("from_loc", "location").join(
        broadcast_if_small(locations), ["home_id", "location"]
    )
    start_locations = prepare_lookup(
        aggregate(route_counts, HOME_KEY, "max_by(to_loc, last_used) AS start_loc")
    )
    # Add a self-loop to every location to carry the probabilities of earlier steps forward.
    edges = checkpoint(
        union_all(
            outgoing_routes.selectExpr(
                "home_id",
                "location",
                "to_loc",
                "n_moves / n_leaving AS chance",
                "0D AS carries",
            ),
            locations.selectExpr(
                "home_id",
                "location",
                "location AS to_loc",
                "double(n_leaving = 0) AS chance",
                "1D AS carries",
            ),
        )
    )
    probabilities = locations.join(start_locations, "home_id").selectExpr(
        "home_id", "location", "double(location = start_loc) AS p0"
    )
    for step in range(1, n_steps + 1):
        probabilities = aggregate(
            probabilities.join(edges, ["home_id", "location"]),
            ["home_id", "to_loc AS location"],
            *(
                f"sum(p{prior_step} * carries) AS p{prior_step}"
                for prior_step in range(1, step)
            ),
            f"sum(p{step - 1} * chance) AS p{step}",
        )
    stack_args = ", ".join(f"{step}, p{step}" for step in range(1, n_steps + 1))
    return (
        probabilities.join(start_locations, "home_id")
        .selectExpr("*", f"stack({n_steps}, {stack_args}) AS (step, probability)")
        .selectExpr("home_id", "step", "location", "start_loc", "probability")
    )
