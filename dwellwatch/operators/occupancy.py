"""Per-room stay duration statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import (
    WEEK,
    day_segment,
    micros,
    micros_between,
    utc_date,
)
from dwellwatch.functions.moments import MEAN_AND_STD, moment_sums
from dwellwatch.functions.sql import aggregate, union_all
from dwellwatch.operators.stays import STAY_DURATION_US, build_room_stays
from dwellwatch.settings import EMERGENCY_THRESHOLD, HOME_KEY
from dwellwatch.sources.scratch import broadcast_if_small, checkpoint, prepare_lookup

# A bound that changes by more than this factor in one retraining should be reviewed.
DRIFT_FACTOR = 1.25

_ROOM_KEYS = ("home_id", "room")


def compute_occupancy_stats(
    stays: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Compute the occupancy model: count, sum, mean and sample standard deviation of stay durations per room."""
    moments = aggregate(stays, [*keys, "room"], *moment_sums(STAY_DURATION_US))
    return moments.selectExpr(
        *keys, "room", "n_stays", "total_us / 1e6D AS total_seconds", *MEAN_AND_STD
    )


def compute_occupancy_by_day_segment(stays: DataFrame) -> DataFrame:
    """Compute occupancy statistics by the day segment each stay starts in, so nights get their own baseline."""
    labelled = stays.selectExpr("*", f"{day_segment('start_time')} AS segment")
    return compute_occupancy_stats(labelled, ("home_id", "segment")).selectExpr(
        *_ROOM_KEYS, "segment", "n_stays", "mean_seconds", "std_seconds"
    )


def compute_model_drift(
    old_model: DataFrame,
    new_model: DataFrame,
    threshold: float = EMERGENCY_THRESHOLD,
    factor: float = DRIFT_FACTOR,
) -> DataFrame:
    """Compare two occupancy models' upper bounds on normal stay duration and classify the `change` per room.

    A room is `gained` or `lost` if it appears in only one model. It is `loosened` or `tightened` if one bound
    exceeds `factor` times the other, and otherwise `steady`. With a single stay, the bound is its duration.
    """
    if not factor >= 1:
        raise ValueError("the factor must be at least 1")
    upper_bound = f"mean_seconds + {threshold}D * coalesce(std_seconds, 0)"
    old_bounds, new_bounds = (
        model.selectExpr(
            *_ROOM_KEYS,
            f"mean_seconds AS {prefix}_mean_seconds",
            f"{upper_bound} AS {prefix}_upper_bound",
        )
        for prefix, model in (("old", old_model), ("new", new_model))
    )
    change_expr = f"""CASE WHEN old_upper_bound IS NULL THEN 'gained' WHEN new_upper_bound IS NULL THEN 'lost'
        WHEN new_upper_bound > {factor}D * old_upper_bound THEN 'loosened'
        WHEN old_upper_bound > {factor}D * new_upper_bound THEN 'tightened' ELSE 'steady' END AS change"""
    return old_bounds.join(new_bounds, list(_ROOM_KEYS), "full").selectExpr(
        "*", change_expr
    )


def get_home_first_seen(readings: DataFrame) -> DataFrame:
    """Return each home's earliest reading timestamp. Duplicate writes do not affect the result."""
    return aggregate(readings, HOME_KEY, "min(ts) AS first_seen")


def compute_weekly_occupancy_stats(
    readings: DataFrame, home_first_seen: DataFrame
) -> DataFrame:
    """Compute occupancy statistics per week since each home's `first_seen`, with a one-standard-deviation band.

    Stays are built separately for each week, so a stay that crosses a week boundary is split in two.
    """
    home_first_seen = prepare_lookup(home_first_seen)
    week_no = f"int({micros_between('first_seen', 'ts')} div {micros(WEEK)}L)"
    keys = ("home_id", "week_no")
    weekly_readings = readings.join(home_first_seen, "home_id").selectExpr(
        "*", f"{week_no} AS week_no"
    )
    stats = compute_occupancy_stats(build_room_stays(weekly_readings, keys), keys)
    return stats.join(home_first_seen, "home_id").selectExpr(
        *keys,
        "room",
        f"date_add({utc_date('first_seen')}, 7 * week_no) AS week_date",
        "n_stays",
        "mean_seconds",
        "std_seconds",
        "mean_seconds - std_seconds AS band_low",
        "mean_seconds + std_seconds AS band_high",
    )


def compute_trimmed_occupancy_stats(
    stays: DataFrame, threshold: float = EMERGENCY_THRESHOLD, max_passes: int = 10
) -> DataFrame:
    """Iteratively drop outlier stays and refit each room until convergence or `max_passes`.

    A room's remaining stays always form a duration range. Each pass is therefore a single aggregation
    over the durations within the previous pass's bounds, limited to rooms that still have outliers.
    """
    durations = checkpoint(stays.selectExpr(*_ROOM_KEYS, f"{STAY_DURATION_US} AS us"))
    fits = [_fit_room_stats(durations, 0, threshold)]
    while (
        len(fits) <= max_passes
        and not (unconverged := fits[-1].where("NOT converged")).isEmpty()
    ):
        inliers = durations.join(
            broadcast_if_small(unconverged), list(_ROOM_KEYS)
        ).where(
            f"us BETWEEN shortest AND longest AND {_is_inlier_expr('us', threshold)}"
        )
        fits.append(_fit_room_stats(inliers, len(fits), threshold))
    return aggregate(
        union_all(*fits),
        _ROOM_KEYS,
        "max(n_stays) AS n_stays",
        "min(n_stays) AS n_kept",
        *(
            f"max_by({name}, n_rounds) AS {name}"
            for name in ("n_rounds", "mean_seconds", "std_seconds", "converged")
        ),
    )


def _is_inlier_expr(duration_us: str, threshold: float) -> str:
    return f"abs({duration_us} / 1e6D - mean_seconds) <= {threshold} * std_seconds"


def _fit_room_stats(durations: DataFrame, n_rounds: int, threshold: float) -> DataFrame:
    """Fit per-room statistics. A room has `converged` if its shortest and longest stays are both inliers."""
    moments = aggregate(
        durations,
        _ROOM_KEYS,
        *moment_sums("us"),
        "min(us) AS shortest",
        "max(us) AS longest",
    )
    stats = moments.selectExpr(
        *_ROOM_KEYS,
        "n_stays",
        "shortest",
        "longest",
        f"{n_rounds} AS n_rounds",
        *MEAN_AND_STD,
    )
    converged = f"{_is_inlier_expr('shortest', threshold)} AND {_is_inlier_expr('longest', threshold)} AS converged"
    return checkpoint(stats.selectExpr("*", converged))


def compute_fleet_stay_quantiles(stays: DataFrame) -> DataFrame:
    """Compute approximate stay duration percentiles per room across all homes, using mergeable sketches."""
    quantiles = aggregate(
        stays,
        ["room"],
        "count(*) AS n_stays",
        "max(duration_seconds) AS max_seconds",
        "percentile_approx(duration_seconds, array(0.5, 0.9, 0.99), 10000) AS at",
    )
    return quantiles.selectExpr(
        "room",
        "n_stays",
        "max_seconds",
        "at[0] AS p50_seconds",
        "at[1] AS p90_seconds",
        "at[2] AS p99_seconds",
    )
