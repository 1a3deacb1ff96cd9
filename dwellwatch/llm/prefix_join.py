"""A sort-merge join of strings to their prefixes, using only built-in functions.

In byte order, the strings that start with a prefix form an interval, and any two such intervals are
nested or disjoint. A sweep over the sorted endpoints and strings can therefore track the open intervals
on a stack: a running sum gives its depth, and each slot holds the last interval opened at that
depth.

The key space is range-partitioned into roughly equal row counts and swept in parallel. Each interval
is replicated to every range it overlaps, and duplicate keys are salted so they can span multiple
ranges. Both sides can therefore be large or skewed.
"""

from pyspark.sql import DataFrame

from dwellwatch.functions.sql import ROWS_THROUGH_CURRENT, over, union_all
from dwellwatch.session import get_parallelism

_RANGES_PER_TASK = 4
_MAX_RANGES = 2**14
_SAMPLES_PER_RANGE = 8
_MAX_BOUNDARY_BYTES = 512
_MAX_SALT = 2**31


def prefix_join(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Left join `key, probe` rows to all `key, prefix` rows whose key is a prefix of theirs, returning `probe, prefix`.

    Join keys must be non-null strings; the other two columns may hold any non-null value. An unmatched
    probe appears once, with a null `prefix`. Both inputs are eagerly counted and sampled.
    """
    probes = probes.selectExpr(
        "CAST(key AS BINARY) AS key", "CAST(hash(probe) AS BIGINT) AS spread", "probe"
    )
    prefixes = prefixes.selectExpr(
        "CAST(key AS BINARY) AS key", f"{-_MAX_SALT}L AS spread", "prefix"
    )
    boundaries = _sample_range_boundaries(
        probes.drop("probe").union(prefixes.drop("prefix"))
    )

    # The byte 0xFF never occurs in UTF-8, so appending it gives the interval's upper bound.
    intervals = prefixes.selectExpr("*", "concat(key, X'FF') AS end_key")
    ranges_expr = f"sequence({_range_index_expr(boundaries, 'key', 'spread')}, {_range_index_expr(boundaries, 'end_key', 'spread')})"
    endpoints = intervals.selectExpr("*", f"explode({ranges_expr}) AS part").selectExpr(
        "part",
        "prefix",
        "inline(array(struct(key, 1 AS step), struct(end_key AS key, -1 AS step)))",
    )
    probe_points = probes.selectExpr(
        f"{_range_index_expr(boundaries, 'key', 'spread')} AS part",
        "key",
        "0 AS step",
        "probe",
    )

    order = ("key", "step DESC")
    return (
        union_all(endpoints, probe_points)
        .selectExpr(
            "*", f"sum(step) {over(['part'], order, ROWS_THROUGH_CURRENT)} AS depth"
        )
        .where("step >= 0")
        .selectExpr(
            "*",
            "explode(if(step = 0 AND depth > 0, sequence(1L, depth), array(depth))) AS slot",
        )
        .selectExpr(
            "step",
            "probe",
            f"last(prefix, true) {over(['part', 'slot'], order, ROWS_THROUGH_CURRENT)} AS prefix",
        )
        .where("step = 0")
        .drop("step")
    )


def _sample_range_boundaries(keys: DataFrame) -> list[tuple[bytes, int]]:
    """Choose each range's lower bound from a bounded sample. Boundaries affect load balancing, never the result."""
    n_ranges = min(get_parallelism(keys.sparkSession) * _RANGES_PER_TASK, _MAX_RANGES)
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(keys.count(), 1))
    sample = (
        keys.sample(fraction, seed=0)
        .selectExpr(f"substr(key, 1, {_MAX_BOUNDARY_BYTES}) AS cut", "spread")
        .collect()
    )
    sorted_keys = sorted((bytes(row.cut), row.spread) for row in sample)
    return [(b"", -_MAX_SALT), *sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]]


def _range_index_expr(
    boundaries: list[tuple[bytes, int]], key_col: str, salt_col: str
) -> str:
    """Build a SQL binary search for the index of the last boundary at or before a salted key."""
    boundary_structs = ", ".join(
        f"struct(X'{key.hex()}' AS key, {salt}L AS spread)" for key, salt in boundaries
    )
    strides = ", ".join(
        str(2**power) for power in reversed(range(len(boundaries).bit_length()))
    )
    can_advance = f"get(array({boundary_structs}), found + stride) <= struct({key_col} AS key, {salt_col} AS spread)"
    return f"aggregate(array({strides}), 0, (found, stride) -> if({can_advance}, found + stride, found))"
