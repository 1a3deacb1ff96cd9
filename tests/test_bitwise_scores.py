"""Test that bitwise scoring, which traverses the trees 64 rows at a time, matches row-by-row scoring."""

from unittest.mock import patch

import numpy as np
import pytest

from dwellwatch.functions import isolation

N_ROWS, N_TREES = 2100, 10


def _build_forest(sample_size):
    rng = np.random.default_rng(0)
    feature_arrays = [
        *rng.integers(0, 6, (2, N_ROWS)),
        rng.normal(0, 9, N_ROWS),
        rng.integers(-3, 60, N_ROWS),
    ]
    matrix = np.array(feature_arrays, np.float32)
    return matrix, isolation.grow_trees(
        matrix, 2, isolation.draw_samples(N_ROWS, N_TREES, sample_size, rng), rng
    )


def _path_length(row, node, features, values) -> float:
    is_split = features != isolation.LEAF
    start = 0
    end = N_TREES
    depth = 0
    while is_split[node]:
        feature_value = row[features[node]]
        n_splits = is_split[start:end].sum()
        is_right_child = (
            feature_value == values[node]
            if features[node] < 2
            else feature_value > values[node]
        )
        node = end + is_split[start:node].sum() + is_right_child * n_splits
        start = end
        end = end + 2 * n_splits
        depth = depth + 1
    return depth + isolation.expected_depth(int(values[node]))


@pytest.mark.parametrize("sample_size", [2, 50, 256, 1000])
def test_scores_match_row_by_row_tree_traversal(sample_size):
    matrix, nodes = _build_forest(sample_size)
    path_lengths = [
        [_path_length(row, root, *nodes) for root in range(N_TREES)]
        for row in matrix.T[::31]
    ]
    expected = 2 ** (
        -np.mean(path_lengths, axis=1) / isolation.expected_depth(sample_size)
    )
    assert isolation.score(matrix, 2, N_TREES, sample_size, *nodes)[
        ::31
    ] == pytest.approx(expected, abs=1e-11)


def test_scoring_takes_under_two_lookups_per_row_and_tree():
    matrix, nodes = _build_forest(256)
    with patch.object(isolation, "_at", wraps=isolation._at) as lookup_spy:
        isolation.score(matrix, 2, N_TREES, 256, *nodes)
    assert (
        sum(call.args[1].size for call in lookup_spy.call_args_list)
        < 2 * N_TREES * N_ROWS
    )
