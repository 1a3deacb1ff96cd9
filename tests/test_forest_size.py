"""Test that serialized forests are compact and give the same scores as uncompressed forests."""

import numpy as np
import pyarrow as pa
import pytest

from dwellwatch.functions import isolation
from dwellwatch.operators import forest
from dwellwatch.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

LOCATIONS = ["bathroom", "bed", "kitchen"]


@pytest.fixture(scope="module")
def grown():
    """Return one home's feature matrix, its serialized forest, and the same forest's uncompressed nodes."""
    rng = np.random.default_rng(0)
    settings = forest.ForestSettings()
    columns = {name: rng.choice(LOCATIONS, 600) for name in CATEGORICAL_FEATURES}
    columns |= {name: rng.integers(0, 24, 600) for name in NUMERIC_FEATURES}
    transitions = pa.table(columns | {"duration_seconds": rng.exponential(3, 600)})
    matrix = forest._build_feature_matrix(transitions, [pa.array(LOCATIONS)] * 2)
    return (
        matrix,
        forest.fit_local_forest(transitions, 1, settings),
        isolation.grow_trees(matrix, 2, *settings.draw(1, 600)),
    )


def test_serialized_forest_uses_under_two_bytes_per_node(grown):
    _, compressed, (features, _) = grown
    assert (
        len(compressed["node_features"]) + len(compressed["node_values"])
        < 2 * features.size
    )


def test_compressed_and_uncompressed_forests_give_same_scores(grown):
    matrix, compressed, (features, values) = grown
    uncompressed = compressed | {
        "node_features": features.tobytes(),
        "node_values": values.tobytes(),
    }
    expected = isolation.score(matrix, 2, 100, 256, features, values).tolist()
    assert (
        forest._scores(matrix, compressed).tolist()
        == forest._scores(matrix, uncompressed).tolist()
        == expected
    )
