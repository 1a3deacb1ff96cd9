"""Tests that fitting and scoring need only a few scans of the transitions of normal-sized homes."""

import pytest

from dwellwatch.operators import forest
from dwellwatch.sources.scratch import checkpoint
from tests.compare import rows

N_MOVES = 1000
SETTINGS = forest.ForestSettings(n_trees=10, shard_rows=150)


@pytest.fixture
def moves(spark):
    """Return transitions for eight homes with 100 rows each and one large home with 200."""
    return spark.range(N_MOVES, numPartitions=2).selectExpr(
        "least(id div 100, 8) AS home_id",
        "id AS transition_seq",
        "string(id % 3) AS from_loc",
        "string(id % 5) AS to_loc",
        "timestamp_seconds(4111 * id) AS leave_time",
        "timestamp_seconds(4111 * id + id % 17) AS enter_time",
    )


def test_transitions_are_scanned_three_times_to_fit_and_twice_to_score(
    spark, moves, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = moves.mapInArrow(count_rows, moves.schema)
    monkeypatch.setattr(
        forest, "checkpoint", lambda df: df if df is instrumented_df else checkpoint(df)
    )
    forests_df = checkpoint(forest.fit_forests(instrumented_df, SETTINGS))
    assert rows_read.value == 3 * N_MOVES
    assert (
        len(
            rows(
                forest.score_transitions(
                    instrumented_df, forests_df, shard_rows=SETTINGS.shard_rows
                )
            )
        )
        == N_MOVES
    )
    assert rows_read.value == 5 * N_MOVES
    assert rows(forests_df) == rows(
        forest.fit_forests(moves, forest.ForestSettings(n_trees=10))
    )
