"""Stays, visits and transitions, updated incrementally and corrected for late-arriving readings.

Each home's state is its open run: a stored row with the run's start, end and counts. Subsequent readings
extend the run from that row alone, however long ago it started. Only a late reading requires rereading the
log, and only for its own home, no further back than the run that contains it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellwatch.functions.clock import utc_date
from dwellwatch.functions.sql import aggregate, union_all
from dwellwatch.operators.movement import (
    TRANSITION_COLUMNS,
    derive_transitions_from_visits,
    visit_runs,
)
from dwellwatch.operators.stays import IS_STAY, STAY_COLUMNS, room_runs
from dwellwatch.settings import HOME_KEY
from dwellwatch.sources.scratch import broadcast_if_small, checkpoint
from dwellwatch.sources.table import TableSpec
from dwellwatch.sources.warehouse import Warehouse
from dwellwatch.streaming.arrivals import Arrival, follow_readings
from dwellwatch.streaming.log import Step


def _build_run_table_spec(name: str, columns: str) -> TableSpec:
    """Build a run table spec. The next run's first reading closes a run; open runs share the null-date partition."""
    return TableSpec(
        name,
        f"home_id BIGINT, {columns}, closed_at TIMESTAMP, closed_date DATE",
        partition="closed_date",
        partition_by=utc_date("closed_at"),
        time="closed_at",
    )


ROOM_RUNS = _build_run_table_spec(
    "room_runs",
    """group_id BIGINT, room STRING, start_time TIMESTAMP, end_time TIMESTAMP,
    duration_seconds DOUBLE, n_readings BIGINT, first_seq BIGINT""",
)
VISITS = _build_run_table_spec(
    "visits",
    """group_id BIGINT, location STRING, enter_time TIMESTAMP, leave_time TIMESTAMP,
    n_readings BIGINT, first_seq BIGINT, moves_before BIGINT""",
)
TRANSITIONS = _build_run_table_spec(
    "transitions",
    "transition_seq BIGINT, from_loc STRING, to_loc STRING, leave_time TIMESTAMP, enter_time TIMESTAMP",
)


@dataclass(frozen=True)
class _RunSpec:
    """A run type's builder function, its label, start and end columns, and each home's initial `counters`."""

    formed: Callable[..., DataFrame]
    label: str
    begins: str
    ends: str
    counters: Mapping[str, int]


_ROOM_RUN_SPEC = _RunSpec(room_runs, "room", "start_time", "end_time", {"group_id": 1})
_LOCATION_RUN_SPEC = _RunSpec(
    visit_runs,
    "location",
    "enter_time",
    "leave_time",
    {"group_id": 1, "moves_before": 0},
)


def _find_restart_points(
    spec: _RunSpec, arrival: Arrival, affected_runs_df: DataFrame
) -> DataFrame:
    """Return the earliest affected `run` and the `is_intact` and `is_late` flags for each home with new readings.

    That run keeps its counter values, and is intact if it ended before all new readings. If none of the
    readings are late, it is the open run.
    """
    run_expr = f"struct({spec.begins} AS began, {spec.ends} AS ended, {spec.label}, first_seq, n_readings)"
    restarts_df = aggregate(
        union_all(arrival.since, affected_runs_df),
        HOME_KEY,
        "min(since) AS since",
        f"min_by({run_expr}, group_id) AS run",
        f"(max({spec.ends}) >= min(since)) IS TRUE AS is_late",
        *(
            f"coalesce(min({name}) - {initial}, 0) AS {name}_offset"
            for name, initial in spec.counters.items()
        ),
    )
    return restarts_df.selectExpr("*", "(run.ended < since) IS TRUE AS is_intact")


def _recompute_runs(
    spec: _RunSpec, step: Step, arrival: Arrival, affected_runs_df: DataFrame
) -> DataFrame:
    """Recompute the affected runs, using an intact run's start and end in place of its readings.

    Readings are joined only with homes that have late data, which can be broadcast even when the full fleet cannot.
    """
    restarts_df = checkpoint(_find_restart_points(spec, arrival, affected_runs_df))
    endpoints_expr = "array_distinct(array(run.began, run.ended))"
    endpoints_df = restarts_df.where("is_intact").selectExpr(
        "home_id",
        f"explode({endpoints_expr}) AS ts",
        "run.first_seq AS seq",
        f"run.{spec.label}",
    )
    late_homes_df = restarts_df.where("is_late").selectExpr(
        "home_id",
        "IF(is_intact, since, least(since, run.began)) AS from_ts",
        "IF(NOT is_intact AND run.began < since, run.first_seq, NULL) AS from_seq",
    )
    late_homes_df = broadcast_if_small(late_homes_df)
    on_time_df = step.news.join(late_homes_df, "home_id", "left_anti")
    replay_df = step.readings.near(
        late_homes_df.selectExpr("home_id", "from_ts AS ts"), onward=True
    ).join(late_homes_df, "home_id")
    replay_df = replay_df.where(
        "ts > from_ts OR (ts = from_ts AND (seq < from_seq) IS NOT TRUE)"
    )

    readings_df = union_all(
        *(
            df.select("home_id", "ts", "seq", spec.label)
            for df in (endpoints_df, on_time_df, replay_df)
        )
    )
    runs_df = spec.formed(readings_df, also_first=["seq"])
    offset_exprs = {name: f"{name}_offset" for name in spec.counters}
    skipped_count_expr = (
        f"IF(is_intact, run.n_readings - size({endpoints_expr}), 0) AS n_skipped"
    )
    offsets_df = broadcast_if_small(
        restarts_df.selectExpr("home_id", *offset_exprs.values(), skipped_count_expr)
    )
    offset_exprs["n_readings"] = "IF(group_id = 1, n_skipped, 0)"
    return runs_df.join(offsets_df, "home_id").selectExpr(
        *(
            f"{name} + {offset_exprs[name]} AS {name}" if name in offset_exprs else name
            for name in runs_df.columns
        )
    )


def start_stays(
    warehouse: Warehouse, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Keep `ROOM_RUNS`, which backs `read_closed_stays`, up to date with the warehouse's readings."""

    def update_room_runs(step: Step, arrival: Arrival) -> None:
        runs = arrival.reopen(warehouse.table(ROOM_RUNS), "closed_at")
        runs.settle(_recompute_runs(_ROOM_RUN_SPEC, step, arrival, runs.in_doubt))

    return follow_readings(warehouse, "stays", update_room_runs, trigger_interval)


def read_closed_stays(warehouse: Warehouse) -> DataFrame:
    """Read the stored stays that were closed by a reading in another room."""
    runs_df = warehouse.table(ROOM_RUNS).read()
    return runs_df.where(f"closed_date IS NOT NULL AND {IS_STAY}").selectExpr(
        "home_id", *STAY_COLUMNS
    )


def start_transitions(
    warehouse: Warehouse, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Keep `VISITS` and `TRANSITIONS` up to date with the warehouse's readings."""

    def update_visits_and_transitions(step: Step, arrival: Arrival) -> None:
        visits = arrival.reopen(warehouse.table(VISITS), "closed_at")
        updated_visits_df = checkpoint(
            _recompute_runs(_LOCATION_RUN_SPEC, step, arrival, visits.in_doubt)
        )
        transitions = arrival.reopen(warehouse.table(TRANSITIONS), "closed_at")
        transitions.settle(
            derive_transitions_from_visits(updated_visits_df, ("home_id", "closed_at"))
        )
        visits.settle(updated_visits_df)

    return follow_readings(
        warehouse, "transitions", update_visits_and_transitions, trigger_interval
    )


def read_transitions(warehouse: Warehouse) -> DataFrame:
    """Read the stored transitions, including the one into each home's open visit."""
    return (
        warehouse.table(TRANSITIONS).read().selectExpr("home_id", *TRANSITION_COLUMNS)
    )
