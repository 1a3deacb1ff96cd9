"""Skew-aware window operators that never send all rows of a large key to one task.

Inputs must be sliced (see `ensure_sliced`) and have non-null keys. Regular keys use a plain window:
one shuffle and no checkpoint. For large keys, the windows run per slice and the last row of each
slice serves as its summary. A second window over just those summaries computes the state carried
over from neighbouring slices, which is then joined back to the rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from dwellwatch.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    ALL_PARTITION_ROWS,
    over,
)
from dwellwatch.operators.slicing import SLICE_COLUMN, get_slice_partition_keys
from dwellwatch.sources.scratch import checkpoint


def _repartition_large_keys(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Select the rows of large keys and repartition them by slice, even if already partitioned by key."""
    return df.where(f"{SLICE_COLUMN} IS NOT NULL").repartition(*partition_keys)


@dataclass(frozen=True)
class RunSpec:
    """Continuation condition and output columns for runs of consecutive rows.

    Each run outputs the `first` columns of its first row as `first_<name>`, the `last` columns of
    its last row as `last_<name>`, and the `following` columns of the row after it as
    `next_<name>`. `continues` is a predicate over `last_*` and `next_*`; null is treated as false.
    Each entry in `totals` sums an expression over those same columns across all preceding runs.
    """

    order: Sequence[str]
    continues: str
    first: Sequence[str]
    last: Sequence[str]
    following: Sequence[str]
    totals: Mapping[str, str] = field(default_factory=dict)

    @property
    def counters(self) -> dict[str, str]:
        return {"runs_before": "1L", **self.totals}


def find_runs(df: DataFrame, keys: Sequence[str], spec: RunSpec) -> DataFrame:
    """Return one row per maximal run of consecutive rows (gaps and islands), with a 1-based `run_no` and `n_rows`."""
    partition_keys = get_slice_partition_keys(df, keys)
    regular_runs = _find_runs_within_groups(
        df.where(f"{SLICE_COLUMN} IS NULL"), partition_keys, spec
    ).selectExpr(
        *keys,
        "runs_before + 1 AS run_no",
        "bigint(n_rows) AS n_rows",
        *(f"first_{c}" for c in spec.first),
        *(f"last_{c}" for c in spec.last),
        *(f"next_{c}" for c in spec.following),
        *spec.totals,
    )
    if SLICE_COLUMN not in partition_keys:
        return regular_runs
    partial_runs = checkpoint(
        _find_runs_within_groups(
            _repartition_large_keys(df, partition_keys), partition_keys, spec
        )
    )
    return regular_runs.unionByName(_merge_partial_runs(partial_runs, keys, spec))


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], spec: RunSpec
) -> DataFrame:
    """Merge runs across slice boundaries. Each merged run replaces its last partial run."""
    carryover = _link_runs_across_slices(partial_runs.where("is_tail"), keys, spec)
    is_continuation = "row_no = n_rows AND resumed IS NOT NULL"
    return (
        partial_runs.join(carryover, [*keys, SLICE_COLUMN])
        .where("NOT (is_tail AND goes_on)")
        .selectExpr(
            *keys,
            "runs_before + earlier_runs_before + 1 AS run_no",
            f"n_rows + IF({is_continuation}, earlier_rows - resumed.rows_before, 0L) AS n_rows",
            *(
                f"IF({is_continuation}, resumed.first_{c}, first_{c}) AS first_{c}"
                for c in spec.first
            ),
            *(f"last_{c}" for c in spec.last),
            *(f"IF(is_tail, beyond_{c}, next_{c}) AS next_{c}" for c in spec.following),
            *(f"{name} + earlier_{name} AS {name}" for name in spec.totals),
        )
    )


def _find_runs_within_groups(
    df: DataFrame, partition_keys: Sequence[str], spec: RunSpec
) -> DataFrame:
    """Find runs per window partition. The last run (`is_tail`) also holds the partition's first row as `head_*`."""
    window = over(partition_keys, spec.order)
    lead_columns = list(dict.fromkeys([*spec.first, *spec.following]))
    run_ends = df.selectExpr(
        *partition_keys,
        *spec.order,
        f"row_number() {window} AS row_no",
        f"lead(true) {window} IS NULL AS is_tail",
        *(f"{c} AS last_{c}" for c in spec.last),
        *(f"lead({c}) {window} AS next_{c}" for c in lead_columns),
        *(
            f"first({c}) {over(partition_keys, spec.order, ROWS_THROUGH_CURRENT)} AS head_{c}"
            for c in lead_columns
        ),
    ).where(f"is_tail OR ({spec.continues}) IS NOT TRUE")
    return run_ends.selectExpr(
        *partition_keys,
        "row_no",
        "is_tail",
        f"row_no - lag(row_no, 1, 0) {window} AS n_rows",
        *(
            f"IF(lag(row_no, 1, 0) {window} = 0, head_{c}, lag(next_{c}) {window}) AS first_{c}"
            for c in spec.first
        ),
        *(f"last_{c}" for c in spec.last),
        *(f"next_{c}" for c in spec.following),
        *(f"IF(is_tail, head_{c}, NULL) AS head_{c}" for c in spec.following),
        *(
            f"coalesce(sum({expr}) {over(partition_keys, spec.order, ROWS_BEFORE_CURRENT)}, 0) AS {name}"
            for name, expr in spec.counters.items()
        ),
    )


def _link_runs_across_slices(
    tail_runs: DataFrame, keys: Sequence[str], spec: RunSpec
) -> DataFrame:
    """For each slice, return the run it resumes, whether its last run continues, and the preceding slices' totals."""
    window = over(keys, [SLICE_COLUMN])
    preceding_window = over(keys, [SLICE_COLUMN], ROWS_BEFORE_CURRENT)
    linked = tail_runs.drop(*(f"next_{c}" for c in spec.following)).selectExpr(
        "*",
        f"lead({SLICE_COLUMN}) {window} IS NOT NULL AS has_next",
        f"coalesce(sum(row_no) {preceding_window}, 0) AS earlier_rows",
        *(f"lead(head_{c}) {window} AS next_{c}" for c in spec.following),
    )
    linked = linked.selectExpr(
        "*", f"has_next AND ({spec.continues}) IS TRUE AS goes_on"
    )
    linked = linked.selectExpr("*", f"lag(goes_on, 1, false) {window} AS resumes")
    start_fields = [
        "earlier_rows + row_no - n_rows AS rows_before",
        *(f"first_{c}" for c in spec.first),
    ]
    run_start = (
        f"IF(resumes AND row_no = n_rows, NULL, struct({', '.join(start_fields)}))"
    )
    return linked.selectExpr(
        *keys,
        SLICE_COLUMN,
        "goes_on",
        "earlier_rows",
        f"IF(resumes, last({run_start}, true) {preceding_window}, NULL) AS resumed",
        *(f"next_{c} AS beyond_{c}" for c in spec.following),
        *(
            f"coalesce(sum({name} + IF(goes_on, 0, {expr})) {preceding_window}, 0) AS earlier_{name}"
            for name, expr in spec.counters.items()
        ),
    )


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    highest: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    upcoming: Mapping[str, str] | None = None,
    keep: str = "true",
) -> DataFrame:
    """Add window columns and return the rows that match the `keep` predicate.

    Each mapping is from output column name to SQL expression. Up to and including the current row,
    `totals` computes a running sum, `highest` a running maximum and `latest` the last non-null value,
    which acts as an as-of join when the input is a union of both sides. `upcoming` takes the first non-null
    value after the current row. Each total is also computed over the whole key, as `overall_<name>`.
    """
    totals, highest, latest, upcoming = (
        totals or {},
        highest or {},
        latest or {},
        upcoming or {},
    )
    partition_keys = get_slice_partition_keys(df, keys)
    input_columns = [name for name in df.columns if name != SLICE_COLUMN]
    window = over(partition_keys, order)
    running_window = over(partition_keys, order, ROWS_THROUGH_CURRENT)
    full_window = over(partition_keys, order, ALL_PARTITION_ROWS)
    window_exprs = (
        "*",
        f"lead(true) {window} IS NULL AS is_tail",
        *(
            f"coalesce(sum({expr}) {running_window}, 0) AS {name}"
            for name, expr in totals.items()
        ),
        *(
            f"coalesce(sum({expr}) {full_window}, 0) AS overall_{name}"
            for name, expr in totals.items()
        ),
        *(f"max({expr}) {running_window} AS {name}" for name, expr in highest.items()),
        *(
            f"last({expr}, true) {running_window} AS {name}"
            for name, expr in latest.items()
        ),
        *(
            f"lead({expr}) IGNORE NULLS {window} AS {name}"
            for name, expr in upcoming.items()
        ),
        *(
            f"first({expr}, true) {running_window} AS head_{name}"
            for name, expr in upcoming.items()
        ),
    )
    overall_columns = [f"overall_{name}" for name in totals]
    regular_rows = (
        df.where(f"{SLICE_COLUMN} IS NULL").selectExpr(*window_exprs).where(keep)
    )
    regular_rows = regular_rows.selectExpr(
        *input_columns, *totals, *overall_columns, *highest, *latest, *upcoming
    )
    if SLICE_COLUMN not in partition_keys:
        return regular_rows

    partials = checkpoint(
        _repartition_large_keys(df, partition_keys)
        .selectExpr(*window_exprs)
        .where(f"is_tail OR ({keep})")
        .drop(*overall_columns)
    )
    preceding_window = over(keys, [SLICE_COLUMN], ROWS_BEFORE_CURRENT)
    following_window = over(keys, [f"{SLICE_COLUMN} DESC"], ROWS_BEFORE_CURRENT)
    carryover = partials.where("is_tail").selectExpr(
        *partition_keys,
        *(
            f"coalesce(sum({name}) {preceding_window}, 0) AS inherited_{name}"
            for name in totals
        ),
        *(f"sum({name}) {over(keys)} AS overall_{name}" for name in totals),
        *(f"max({name}) {preceding_window} AS inherited_{name}" for name in highest),
        *(
            f"last({name}, true) {preceding_window} AS inherited_{name}"
            for name in latest
        ),
        *(
            f"last(head_{name}, true) {following_window} AS inherited_{name}"
            for name in upcoming
        ),
    )
    large_key_rows = partials.where(keep).join(carryover, partition_keys)
    return regular_rows.unionByName(
        large_key_rows.selectExpr(
            *input_columns,
            *(f"{name} + inherited_{name} AS {name}" for name in totals),
            *overall_columns,
            *(f"greatest({name}, inherited_{name}) AS {name}" for name in highest),
            *(
                f"coalesce({name}, inherited_{name}) AS {name}"
                for name in [*latest, *upcoming]
            ),
        )
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return add_window_columns(df, keys, order, totals={output_column: "1L"}).drop(
        f"overall_{output_column}"
    )
