"""Mean and standard deviation of stay durations, computed from exact integer sums.

The count, sum and sum of squares of microsecond durations are integers, so they can be added and
subtracted in any order without rounding error. Statistics are therefore independent of partitioning, equal
durations have a standard deviation of exactly 0, and a sliding-window model is a difference of running totals.
"""

MOMENTS = ("n_stays", "total_us", "square_us")
MOMENT_SUM_EXPRS = tuple(f"sum({name}) AS {name}" for name in MOMENTS)

_MEAN_QUOTIENT = "(total_us div n_stays)"
_MEAN_REMAINDER = "(total_us % n_stays)"
# total^2 / n = quotient * (total + remainder) + remainder^2 / n; only the small final term is not an integer.
_SQUARED_DEVIATIONS = (
    f"(double(square_us - CAST({_MEAN_QUOTIENT} AS DECIMAL(18)) * CAST(total_us + {_MEAN_REMAINDER} AS DECIMAL(19)))"
    f" - {_MEAN_REMAINDER} / n_stays * {_MEAN_REMAINDER})"
)

_MEAN_US = f"({_MEAN_QUOTIENT} + {_MEAN_REMAINDER} / n_stays)"
_STD_US = (
    f"IF(n_stays > 1, sqrt(greatest({_SQUARED_DEVIATIONS}, 0D) / (n_stays - 1)), 0D)"
)
MEAN_AND_STD = (
    f"{_MEAN_US} / 1e6D AS mean_seconds",
    f"{_STD_US} / 1e6D AS std_seconds",
)


def moment_terms(duration_us: str) -> dict[str, str]:
    """Return expressions for a single stay's contribution to each of the `MOMENTS`."""
    duration_decimal = f"CAST({duration_us} AS DECIMAL(18))"
    return dict(
        zip(MOMENTS, ("1L", duration_us, f"({duration_decimal} * {duration_decimal})"))
    )


def moment_sums(duration_us: str) -> list[str]:
    """Return aggregate expressions that compute the `MOMENTS` for a group of stays."""
    return [
        f"sum({term}) AS {name}" for name, term in moment_terms(duration_us).items()
    ]
