"""Tests that the vectorized isolation forest matches a naive recursive implementation on one-hot vectors."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellwatch.functions import isolation


def _expected_path_length(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def compute_reference_scores(
    x_train: np.ndarray, x_test: np.ndarray, n_trees: int, seed: int = 0
) -> np.ndarray:
    """Compute anomaly scores with the textbook algorithm, on dense vectors with one row per transition."""
    rng = random.Random(seed)
    path_lengths = np.zeros(len(x_test))
    sample_size = min(256, len(x_train))

    def split_node(sample: np.ndarray, test_indices: np.ndarray, depth: int) -> None:
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not splittable_columns.size:
            path_lengths[test_indices] += depth + _expected_path_length(len(sample))
            return
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for is_right in (False, True):
            child_indices = test_indices[
                (x_test[test_indices, column] > threshold) == is_right
            ]
            split_node(
                sample[(sample[:, column] > threshold) == is_right],
                child_indices,
                depth + 1,
            )

    for _ in range(n_trees):
        split_node(
            x_train[rng.sample(range(len(x_train)), sample_size)],
            np.arange(len(x_test)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / _expected_path_length(sample_size))


def _build_forest(matrix, forest_params, seed):
    rng = np.random.default_rng(seed)
    return isolation.grow_trees(
        matrix,
        forest_params[0],
        isolation.draw_samples(matrix.shape[1], *forest_params[1:], rng),
        rng,
    )


def _fit_and_score(x_train, x_test, n_trees=100):
    forest_params = (2, n_trees, min(256, x_train.shape[1]))
    return isolation.score(
        x_test, *forest_params, *_build_forest(x_train, forest_params, 1)
    )


def _generate_transition_features(n_rows: int, n_categories: int) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    category_codes = np.floor(n_categories * rng.random((2, n_rows)) ** 2)
    return np.array(
        [*category_codes, rng.exponential(60, n_rows), rng.integers(0, 24, n_rows)],
        np.float32,
    )


@pytest.mark.parametrize(
    "n_rows, n_categories", [(3, 2), (40, 4), (700, 7), (400, 300)]
)
def test_scores_match_reference_implementation(n_rows, n_categories):
    x_train = _generate_transition_features(n_rows, n_categories)
    x_test = np.hstack([x_train, np.array([[-1], [-1], [5000], [3]], np.float32)])
    x_dense = np.hstack(
        [
            *(codes[:, None] == np.arange(n_categories) for codes in x_test[:2]),
            x_test[2:].T,
        ]
    ).astype(float)
    abs_errors = np.abs(
        _fit_and_score(x_train, x_test, 1500)
        - compute_reference_scores(x_dense[:-1], x_dense, 600)
    )
    assert abs_errors.mean() < 0.008
    assert abs_errors.max() < 0.03


def test_single_tree_matches_hand_computed_scores():
    # The root isolates category 1; the other three rows are split at threshold 10.
    features = np.array([0, 2, isolation.LEAF, isolation.LEAF, isolation.LEAF], "i1")
    values = np.array([1, 10, 1, 2, 1], "f4")
    x_test = np.array([[1, 0, 2], [0, 0, 0], [0, 10, 11]], np.float32)
    expected = [
        2 ** (-path_length / _expected_path_length(4)) for path_length in (1, 3, 2)
    ]
    assert isolation.score(x_test, 2, 1, 4, features, values) == pytest.approx(expected)


@pytest.mark.parametrize("n_rows", [2, 3, 300])
def test_identical_rows_score_exactly_one_half(n_rows):
    matrix = np.ones((4, n_rows), np.float32)
    assert set(_fit_and_score(matrix, matrix)) == {0.5}


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 90), st.floats(0, 1800, width=32)),
        min_size=2,
    )
)
def test_leaves_partition_samples_and_scores_are_batch_independent(transitions):
    matrix = np.array(transitions, np.float32).T.copy()
    forest_params = (2, 10, min(8, len(transitions)))
    features, values = _build_forest(matrix, forest_params, 0)
    leaf_sizes = values[features == isolation.LEAF]
    assert (
        leaf_sizes.min() >= 1
        and leaf_sizes.sum() == forest_params[1] * forest_params[2]
    )
    scores = isolation.score(matrix, *forest_params, features, values)
    assert ((0 < scores) & (scores < 1)).all()
    assert (
        isolation.score(matrix[:, -1:], *forest_params, features, values)[0]
        == scores[-1]
    )
