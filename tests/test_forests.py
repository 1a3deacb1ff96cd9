"""Tests for isolation forests on Spark: sharding, score cutoffs, and queries that depend on random trees."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from dwellwatch.functions.clock import DAY, HOUR, SECOND
from dwellwatch.operators import forest
from dwellwatch.operators.draws import select_transitions_by_position
from dwellwatch.operators.movement import room_transitions
from dwellwatch.plans.fleet_sql import recent, transitions
from dwellwatch.sources import scratch
from dwellwatch.sources.scratch import checkpoint
from tests.compare import records, rows
from tests.fleets import at, create_df

TRANSITIONS_SCHEMA = """home_id BIGINT, transition_seq BIGINT, from_loc STRING, to_loc STRING,
    leave_time TIMESTAMP, enter_time TIMESTAMP"""
SMALL_SHARDS = forest.ForestSettings(shard_rows=1024)
TRAINING = transitions(recent(1008))


def collect_by_home(df) -> dict[int, list[dict]]:
    grouped = defaultdict(list)
    for record in sorted(
        records(df), key=lambda record: record.get("transition_seq", 0)
    ):
        grouped[record["home_id"]].append(record)
    return grouped


def generate_routine_transitions(
    home_id: int, count: int, seed: int = 0
) -> list[tuple]:
    """Generate short daytime transitions between three rooms."""
    rng, transition_rows = random.Random(seed), []
    for i in range(count):
        leave_time = at("2026-01-01T10:00") + i // 50 * DAY + rng.random() * 6 * HOUR
        locations = rng.sample(["kitchen", "bathroom", "bed"], 2)
        transition_rows.append(
            (
                home_id,
                i + 1,
                *locations,
                leave_time,
                leave_time + rng.expovariate(0.1) * SECOND,
            )
        )
    return transition_rows


@pytest.fixture(scope="module")
def history(spark):
    return checkpoint(
        create_df(
            spark,
            TRANSITIONS_SCHEMA,
            generate_routine_transitions(1, 5000)
            + generate_routine_transitions(2, 301)
            + generate_routine_transitions(3, 2)
            + generate_routine_transitions(4, 1),
        )
    )


@pytest.fixture(scope="module")
def forests(history):
    return checkpoint(forest.fit_forests(history, SMALL_SHARDS))


def test_cutoff_is_exact_score_quantile_with_or_without_sharding(history, forests):
    scored_by_home = collect_by_home(
        forest.score_transitions(history, forests, shard_rows=700)
    )
    assert {
        home_id: len(home_rows) for home_id, home_rows in scored_by_home.items()
    } == {1: 5000, 2: 301, 3: 2}
    for model in records(forests):
        scores = np.array([row["score"] for row in scored_by_home[model["home_id"]]])
        assert model["cutoff"] == pytest.approx(np.quantile(scores, 0.99), abs=1e-12)
        assert (model["n_transitions"], model["n_flagged"]) == (
            scores.size,
            (scores > model["cutoff"]).sum(),
        )
    assert (
        rows(forests.where("home_id < 3"), "n_features", "n_locations", "sample_size")
        == [(13, 3, 256)] * 2
    )


def test_forest_is_independent_of_shard_size(history, forests):
    assert rows(forest.fit_forests(history)) == rows(forests)
    assert rows(
        forest.fit_forests(history, forest.ForestSettings(shard_rows=100))
    ) == rows(forests)


def test_large_home_samples_and_vocabulary_use_all_shards(spark):
    transitions_df = spark.range(1, 200_001).selectExpr(
        "1L AS home_id",
        "id AS transition_seq",
        "IF(id % 10000 = 0, 'rare ' || id, 'room ' || id div 50001) AS from_loc",
        "'hall' AS to_loc",
        "timestamp_seconds(id * 61) AS leave_time",
        "timestamp_seconds(id * 61 + id % 7) AS enter_time",
    )
    (model,) = records(forest.fit_forests(transitions_df))
    assert (
        len(model["origins"]) + len(model["targets"]) + 7
        == model["n_features"]
        == 24 + 1 + 7
    )
    assert [model] == records(
        forest.fit_forests(transitions_df, forest.ForestSettings(shard_rows=200_000))
    )


@pytest.mark.parametrize(
    "kept",
    ["true", "transition_seq < 2000 OR transition_seq % 3 > 0"],
    ids=["whole", "holes"],
)
def test_selection_by_position_matches_global_sort(slicing_spark, monkeypatch, kept):
    monkeypatch.setattr("dwellwatch.operators.draws._BLOCK_MOVES", 64)
    transitions_df = create_df(
        slicing_spark,
        TRANSITIONS_SCHEMA,
        generate_routine_transitions(1, 5000)
        + generate_routine_transitions(-2, 301)
        + generate_routine_transitions(3, 1),
    )
    transitions_df = transitions_df.where(kept).selectExpr("*", "0L AS fleet_id")
    sorted_keys = rows(transitions_df, "home_id", "transition_seq")
    positions = sorted(
        {
            1,
            301,
            302,
            len(sorted_keys),
            *random.Random(1).sample(range(1, len(sorted_keys)), 200),
        }
    )
    selected_df = select_transitions_by_position(
        transitions_df,
        create_df(
            slicing_spark, "fleet_id BIGINT, move_no BIGINT", product([0], positions)
        ),
        ["fleet_id"],
    )
    assert rows(selected_df, "move_no", "home_id", "transition_seq") == [
        (n, *sorted_keys[n - 1]) for n in positions
    ]


def test_fleet_scoring_matches_single_task_and_avoids_shuffle_when_broadcast(
    history, capsys, monkeypatch
):
    single_task_rows = rows(
        forest.compute_training_scores(
            history.selectExpr("*", "0L AS fleet_id"), owner=["fleet_id"]
        )
    )
    for broadcast_limit, expect_shuffle in [
        (scratch.BROADCAST_LIMIT_BYTES, False),
        (0, True),
    ]:
        monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        scored_df = forest.compute_fleet_scores(history, SMALL_SHARDS)
        scored_df.explain()
        assert ("Exchange" in capsys.readouterr().out) == expect_shuffle
        assert rows(scored_df) == single_task_rows


def test_scores_are_independent_of_shard_fan_out(history, forests, monkeypatch):
    expected = rows(forest.score_transitions(history, forests))
    monkeypatch.setattr(forest, "_FAN_OUT", 4)
    assert rows(forest.score_transitions(history, forests, shard_rows=300)) == expected


def test_forest_depends_on_seed_but_not_row_order_or_other_homes(history, forests):
    reordered_df = history.where("home_id < 3").repartition(5)
    assert rows(forest.fit_forests(reordered_df, SMALL_SHARDS)) == rows(
        forests.where("home_id < 3")
    )
    reseeded_df = forest.fit_forests(
        history.where("home_id = 2"), forest.ForestSettings(seed=7)
    )
    assert rows(reseeded_df, "node_values") != rows(
        forests.where("home_id = 2"), "node_values"
    )


def test_flags_injected_intrusions_with_few_false_positives_on_holdout(spark, forests):
    night = at("2026-03-01T02:00")
    intrusions = [
        (home_id, 0, "bed", "kitchen", night, night + 1799 * SECOND)
        for home_id in (1, 2)
    ]
    holdout_df = create_df(
        spark,
        TRANSITIONS_SCHEMA,
        generate_routine_transitions(1, 400, seed=1)
        + generate_routine_transitions(2, 400, seed=1)
        + intrusions,
    )
    for intrusion, *routine_rows in collect_by_home(
        forest.score_transitions(holdout_df, forests)
    ).values():
        assert intrusion["is_anomaly"]
        assert sum(row["is_anomaly"] for row in routine_rows) <= 0.05 * len(
            routine_rows
        )


def test_cutoffs_with_tied_scores(slicing_spark):
    rng = random.Random(3)
    scores = {
        1: [rng.randint(400, 620) / 1000 for _ in range(901)],
        2: [0.5] * 7,
        3: [0.4, 0.7],
    }
    scores_df = create_df(
        slicing_spark,
        "home_id BIGINT, score DOUBLE",
        [(h, s) for h in scores for s in scores[h]],
    )
    cutoffs = rows(forest.compute_score_cutoffs(scores_df, [0.01, 0.2, forest.AUTO]))
    assert len(cutoffs) == 9
    for home_id, contamination, count, cutoff, n_flagged in cutoffs:
        assert cutoff == pytest.approx(
            0.5
            if contamination == "auto"
            else np.quantile(scores[home_id], 1 - float(contamination))
        )
        assert (count, n_flagged) == (
            len(scores[home_id]),
            sum(score > cutoff for score in scores[home_id]),
        )


@pytest.mark.parametrize(
    "changes", [{"contamination": 0}, {"contamination": 0.6}, {"shard_rows": 0}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        forest.ForestSettings(**changes)
