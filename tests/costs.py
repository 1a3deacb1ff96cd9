"""Helpers for measuring a job's reads and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame

from dwellwatch.sources.table import Table


@dataclass
class TableIOCost:
    """The `partitions` accessed and the `rows` written to new files for one table."""

    partitions: set[str] = field(default_factory=set)
    rows: list[dict] = field(default_factory=list)


@contextmanager
def cost_to(watched: Table) -> Iterator[TableIOCost]:
    cost = TableIOCost()
    original_located = Table.located

    def list_data_files() -> set[Path]:
        return set(Path(watched.path).glob("write=*/*/part-*"))

    def record_partition_access(table: Table, partitions):
        partitions = set(partitions)
        if table.path == watched.path:
            cost.partitions |= partitions.intersection(table.partitions())
        return original_located(table, partitions)

    existing_files = list_data_files()
    with patch.object(Table, "located", record_partition_access):
        yield cost
    cost.rows = [
        row
        for path in list_data_files() - existing_files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by file scans before Spark filters them. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@contextmanager
def checkpoint_sizes() -> Iterator[list[int]]:
    """Record the row count of each DataFrame checkpointed within the context."""
    row_counts = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_and_count(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    with patch.object(DataFrame, "checkpoint", checkpoint_and_count):
        yield row_counts
