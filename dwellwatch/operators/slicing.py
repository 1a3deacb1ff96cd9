"""Mitigate data skew by range-partitioning large keys into ordered slices.

Nearly every analysis processes a home's rows in time order, and one home may hold a third of all
rows, so rows are first counted per key. Regular keys are not split. Large keys are split into
equal-width slices, which are counted in turn; a slice that is still oversized, because of a burst or an
outlier timestamp, is split again. Slicing affects only how work is distributed, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import NullType

from dwellwatch.functions.sql import aggregate
from dwellwatch.session import get_parallelism, estimate_num_tasks

# Null for regular keys, and of type void if no key is large. Values are comparable only among rows
# that were sliced together, so drop the column before writing rows or combining them with others.
SLICE_COLUMN = "order_slice"
ORDER_BY_TIME = ("unix_micros(ts)",)
ORDER_BY_TIME_AND_SEQ = (*ORDER_BY_TIME, "seq")

# Row count above which a key is considered large. One task sorts this many rows in a second or two.
LARGE_KEY_SETTING = "spark.dwellwatch.largeKeyRows"
_LARGE_KEY_ROWS = 250_000
# Ratio of the maximum allowed slice size to the target slice size.
_SLICE_GRANULARITY = 8


def text_order_exprs(column: str, n_chunks: int = 8) -> tuple[str, ...]:
    """Encode a string's leading bytes as order-preserving bigint expressions, seven bytes each."""
    hex_chunks = (
        f"rpad(hex(substr(binary({column}), {1 + 7 * index}, 7)), 14, '0')"
        for index in range(n_chunks)
    )
    return tuple(f"bigint(conv({chunk}, 16, 10))" for chunk in hex_chunks)


@dataclass(frozen=True)
class Slicing:
    """A plan for splitting each key's rows into ordered slices.

    `order` holds integer expressions for the sort key, or a prefix of it. Each DataFrame in `cuts`
    lists the groups to split, the index of the sort expression to split on (`term`) and the slice
    `width`. `has_piles` is true if an oversized group cannot be split because its rows tie on all
    of `order`. `n_rows` is the input row count, if it was computed.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: tuple[DataFrame, ...] = ()
    has_piles: bool = False
    n_rows: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_BY_TIME
    ) -> "Slicing":
        """Build a plan by iteratively splitting oversized groups. Each pass scans only the key and sort columns.

        A pass splits at most the `max_splits` largest groups, which bounds the data collected and
        broadcast. Any remaining key is far smaller than an average shuffle partition.
        """
        spark = df.sparkSession
        max_rows = int(spark.conf.get(LARGE_KEY_SETTING, str(_LARGE_KEY_ROWS)))
        n_tasks = get_parallelism(spark)
        max_splits = _SLICE_GRANULARITY * n_tasks
        range_exprs = ", ".join(
            f"double(CAST(max({expr}) AS DECIMAL(20)) - min({expr}))" for expr in order
        )
        first_varying_index = (
            "int(array_position(transform(spreads, spread -> spread > 0), true)) - 1"
        )
        slicing = cls(keys, order)
        while True:
            candidates = slicing._numbered(df).where(
                "slice_0 IS NOT NULL" if slicing.cuts else "true"
            )
            sizes = aggregate(
                candidates,
                slicing._group,
                "count(*) AS n_rows",
                f"array({range_exprs}) AS spreads",
            )
            oversized = (
                sizes.where(f"n_rows > {max_rows}")
                .orderBy("n_rows", ascending=False)
                .limit(max_splits)
            )
            width = f"bigint(get(spreads, term) / least({_SLICE_GRANULARITY} * n_rows / {max_rows}, {max_splits})) + 1 AS width"
            oversized_table = (
                oversized.selectExpr("*", f"{first_varying_index} AS term")
                .selectExpr("*", width)
                .toArrow()
            )
            splittable = oversized_table.drop_null().drop_columns(["n_rows", "spreads"])
            if splittable.num_rows < oversized_table.num_rows:
                slicing = replace(slicing, has_piles=True)
            if not splittable.num_rows:
                return slicing
            slicing = replace(
                slicing,
                cuts=(
                    *slicing.cuts,
                    spark.createDataFrame(splittable).hint("broadcast"),
                ),
            )
            max_rows = max(
                max_rows, pc.sum(oversized_table["n_rows"]).as_py() // n_tasks
            )

    @property
    def _group(self) -> list[str]:
        return [*self.keys, *(f"slice_{level}" for level in range(len(self.cuts)))]

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add a slice ID column for each split level. `slice_0` is null for regular keys."""
        when_clauses = " ".join(
            f"WHEN {index} THEN bigint({expr})" for index, expr in enumerate(self.order)
        )
        for level, splits in enumerate(self.cuts):
            slice_id = f"coalesce(CASE term {when_clauses} END div width, {'0' if level else 'NULL'}) AS slice_{level}"
            df = df.join(
                splits, self._group[: len(self.keys) + level], "left"
            ).selectExpr(*df.columns, slice_id)
        return df

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`. `df` must be a subset of the measured rows unless `order` has a single expression."""
        slice_ids = self._group[len(self.keys) :] or ["NULL"]
        slice_expr = (
            slice_ids[0]
            if len(slice_ids) == 1
            else f"IF(slice_0 IS NULL, NULL, struct({', '.join(slice_ids)}))"
        )
        return self._numbered(df).selectExpr(
            *df.columns, f"{slice_expr} AS {SLICE_COLUMN}"
        )

    def dealt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Slice `df` and repartition by slice, scaling the partition count with `n_rows` to bound task size."""
        df, n_tasks = self.apply(df), estimate_num_tasks(df.sparkSession, self.n_rows)
        # Omitting the partition count lets adaptive query execution coalesce the partitions of a small input.
        partition_count_args = (
            [n_tasks] if n_tasks > get_parallelism(df.sparkSession) else []
        )
        return df.repartition(
            *partition_count_args, *get_slice_partition_keys(df, keys)
        )


def ensure_sliced(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_BY_TIME
) -> DataFrame:
    """Measure and slice `df`. Input that is already sliced is returned unchanged, preserving its partitioning."""
    return (
        df if SLICE_COLUMN in df.columns else Slicing.measure(df, keys, order).apply(df)
    )


def get_slice_partition_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the window partition keys for a sliced DataFrame."""
    return (
        list(keys)
        if df.schema[SLICE_COLUMN].dataType == NullType()
        else [*keys, SLICE_COLUMN]
    )


def slice_and_deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_BY_TIME_AND_SEQ
) -> DataFrame:
    """Slice and deduplicate `df`, reusing the shuffle that the ordered operators already need.

    Heavily duplicated input gets a separate shuffle instead, preceded by map-side deduplication.
    """
    slicing = Slicing.measure(df, keys, order)
    df = slicing.apply(df)
    return (
        df if slicing.has_piles else df.repartition(*get_slice_partition_keys(df, keys))
    ).distinct()
