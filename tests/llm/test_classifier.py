"""Tests for the quality classifier: optimiser convergence, held-out accuracy and edge cases."""

from collections import Counter

import numpy as np
import pytest

from dwellwatch.llm.classifier import (
    drop_low_quality,
    fit_hinge_loss,
    ngram_features,
    score_quality,
    train_quality_model,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    collect_sorted,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def corpus(doc_ids: range) -> list[tuple]:
    return [(n, (prose if n % 5 else junk)(n, 20 + n % 170)) for n in doc_ids]


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, corpus(range(300))), table(
        spark, LABELS_SCHEMA, [(n, int(n % 5 > 0)) for n in range(300)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_coordinate_descent_converges_to_minimum_loss():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((80, 12)) < 0.4
    ratios = rng.normal(size=12)
    labels = np.sign(feature_mask @ ratios + rng.normal(size=80))
    fitted_model = fit_hinge_loss(
        list(map(np.flatnonzero, feature_mask)), labels, ratios, 1.0, 0, 1e-9, 5000
    )
    scaled = feature_mask * ratios
    vectors = np.c_[
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30),
        np.ones(80),
    ]

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - labels * (vectors @ weights)).sum()
        )

    fitted_weights = np.append(fitted_model.weights, fitted_model.bias)
    assert all(
        compute_loss(fitted_weights + delta) > compute_loss(fitted_weights) - 1e-6
        for delta in rng.normal(scale=0.01, size=(2000, 13))
    )


def test_ratios_are_smoothed_log_count_ratios(spark):
    labels_df = table(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 0)])
    ratios = train_quality_model(
        documents(spark, enumerate(["aa", "aa", "bb"])), labels_df, min_count=1
    ).ratios
    # Both words share a word-shape feature. Smoothed counts are 3, 1, 3 (positive class) and 1, 2, 2 (negative class).
    assert sorted(np.exp(ratios[ngram_features(b"aa")])) == pytest.approx(
        [(3 / 7) / (2 / 5), (3 / 7) / (1 / 5)]
    )


def test_scores_match_dense_solver_on_same_features(spark, training, model):
    texts = [text for _, text in corpus(range(400))]
    features = [set(ngram_features(text.encode()).tolist()) for text in texts]
    doc_freqs = Counter(
        feature for doc_features in features[:300] for feature in doc_features
    )
    dense = np.array(
        [
            [
                feature in doc_features
                for feature in doc_freqs
                if doc_freqs[feature] >= 3
            ]
            for doc_features in features
        ]
    )
    labels = np.array([1 if n % 5 else -1 for n in range(300)])
    pos_counts, neg_counts = (
        1 + dense[:300][labels == label].sum(axis=0) for label in (1, -1)
    )
    scaled = dense * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    vectors = np.c_[
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(400)
    ]

    # Solve the dual problem by projected gradient ascent, updating all multipliers at once.
    signed_vectors = vectors[:300] * labels[:, None]
    multipliers = np.zeros(300)
    kernel = signed_vectors @ signed_vectors.T
    for step_size in [1 / np.linalg.norm(kernel, 2)] * 20_000:
        multipliers = np.clip(
            multipliers + step_size * (1 - kernel @ multipliers), 0, 4
        )
    expected = (1 + np.tanh(vectors @ (multipliers @ signed_vectors))) / 2
    scored_rows = collect_sorted(
        score_quality(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scored_rows] == pytest.approx(expected, abs=0.03)


def test_classifies_held_out_texts_accurately(spark, model):
    predictions = collect_sorted(
        score_quality(documents(spark, corpus(range(1000, 1400))), model),
        "doc_id",
        "predicted",
    )
    assert np.mean([label == (doc_id % 5 > 0) for doc_id, label in predictions]) >= 0.99


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, training, model
):
    docs_df, labels_df = training
    invalid_labels_df = table(
        spark, LABELS_SCHEMA, [(None, 0), (1, None), (2, 7), (5, 1), (9999, 0)]
    )
    retrained_model = train_quality_model(
        with_conflicting_columns(docs_df.union(docs_df).repartition(5), "good"),
        labels_df.union(invalid_labels_df),
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("bound", [{"max_examples": 60}, {"max_entries": 20_000}])
def test_training_sample_size_is_capped(training, model, bound):
    assert (
        0
        < np.count_nonzero(train_quality_model(*training, **bound).ratios)
        < np.count_nonzero(model.ratios) / 2
    )


def test_single_class_model_rejects_no_documents(training):
    docs_df, labels_df = training
    single_class_model = train_quality_model(docs_df, labels_df.where("quality = 0"))
    assert set(collect_sorted(score_quality(docs_df, single_class_model), "score")) == {
        (0.5,)
    }


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), junk(3, 100_000)]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*enumerate(texts), (None, prose(2, 90)), (None, prose(2, 90))]
        )
    )
    scored_rows = collect_sorted(
        score_quality(docs_df, model), "doc_id", "score", "predicted"
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    assert scored_rows[0][1] == scored_rows[1][1] == scored_rows[2][1]
    assert [predicted for *_, predicted in scored_rows[-4:]] == [1, 0, 1, 1]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "score") == [
        (doc_id, "score") for doc_id, _, predicted in scored_rows if predicted
    ]
