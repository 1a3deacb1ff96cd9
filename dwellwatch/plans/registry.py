"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dwellwatch.plans import (
    health,
    messaging,
    migration,
    movement,
    occupancy,
    telemetry,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        telemetry,
        occupancy,
        movement,
        health,
        messaging,
        migration,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
