"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellwatch.sources.inputs import SCHEMAS


def defined(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the raw tables in `folder`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def records(result: DataFrame | pa.Table) -> list[dict]:
    return to_arrow_table(result).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return sorted tuples of `columns` (default: all). Float and list keys sort last to tolerate rounding error."""
    table = to_arrow_table(result)
    table = table.select(columns or table.column_names)
    is_inexact = [
        pa.types.is_floating(c.type) or pa.types.is_list(c.type) for c in table.columns
    ]
    sort_indices = sorted(range(table.num_columns), key=is_inexact.__getitem__)
    row_tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        row_tuples, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            left != left and right != right
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _get_column_types(table: pa.Table) -> Sequence[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    row_pairs = zip(rows(actual), rows(expected))
    mismatches = [
        (left, right)
        for left, right in row_pairs
        if left != right and not _values_match(left, right)
    ]
    count_message = f"{actual.num_rows} rows, {expected.num_rows} expected"
    assert (
        not mismatches
    ), f"{count_message}; {len(mismatches)} differ, first {mismatches[0]}"
    assert actual.num_rows == expected.num_rows, count_message
