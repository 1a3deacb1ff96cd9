"""Test that isolation forests need few array lookups per row and level, as lookups take much of their runtime."""

from unittest.mock import patch

import numpy as np
import pytest

from dwellwatch.functions import isolation

N_ROWS = 2000
N_TREES = 100
SAMPLE_SIZE = 256
DEPTH = 8


@pytest.fixture
def matrix() -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.array(
        [*rng.integers(0, 6, (2, N_ROWS)), *rng.integers(0, 60, (4, N_ROWS))],
        np.float32,
    )


def _build_forest(matrix):
    rng = np.random.default_rng(1)
    return isolation.grow_trees(
        matrix, 2, isolation.draw_samples(N_ROWS, N_TREES, SAMPLE_SIZE, rng), rng
    )


def _count_lookups(func, *args) -> int:
    with patch.object(isolation, "_at", wraps=isolation._at) as lookup_spy:
        func(*args)
    return sum(call.args[1].size for call in lookup_spy.call_args_list)


def test_training_takes_under_three_lookups_per_sampled_row_and_level(matrix):
    assert _count_lookups(_build_forest, matrix) < 3 * N_TREES * SAMPLE_SIZE * DEPTH


@pytest.mark.parametrize("n_words", [1, 3])
def test_split_samples_uniformly_from_set_bits(n_words):
    masks = (
        np.random.default_rng(0).random((500, 64 * n_words))
        < np.linspace(0, 1, 500)[:, None] ** 3
    )
    uniform_draws = np.random.default_rng(1).random(500)
    expected = [
        [*np.flatnonzero(mask), -1][int(draw * mask.sum())]
        for mask, draw in zip(masks, uniform_draws)
    ]
    packed_masks = np.packbits(masks, axis=1, bitorder="little").view("<u8")
    assert (
        isolation._sample_set_bit(packed_masks, np.random.default_rng(1)).tolist()
        == expected
    )


def test_scoring_takes_under_three_lookups_per_row_and_level(matrix):
    n_lookups = _count_lookups(
        isolation.score, matrix, 2, N_TREES, SAMPLE_SIZE, *_build_forest(matrix)
    )
    assert n_lookups < 3 * N_TREES * N_ROWS * DEPTH
