"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_PARTITION_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `group_by` and compute `agg_exprs`, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def union_all(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
