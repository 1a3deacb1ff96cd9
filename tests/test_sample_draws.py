"""Tests that the samples for all trees are drawn in a single RNG call."""

from unittest.mock import Mock

import numpy as np
import pytest

from dwellwatch.functions import isolation


@pytest.mark.parametrize(
    "n_rows", [2, 3, 255, 256, 257, 300, 700, 10_001, 3 * 10**9, 10**12]
)
def test_batched_sampling_matches_per_tree_sampling(n_rows):
    batched_rng = Mock(wraps=np.random.default_rng(7))
    per_tree_rng = np.random.default_rng(7)
    sample_size = min(256, n_rows)
    expected = [
        per_tree_rng.choice(n_rows, sample_size, False, shuffle=False).tolist()
        for _ in range(100)
    ]
    assert (
        isolation.draw_samples(n_rows, 100, sample_size, batched_rng).tolist()
        == expected
    )
    assert len(batched_rng.method_calls) == 1
    assert (
        batched_rng.random(3, np.float32).tolist()
        == per_tree_rng.random(3, np.float32).tolist()
    )
