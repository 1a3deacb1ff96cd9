"""Text quality classifier: a support vector machine on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count
ratio between good and bad texts, and the vector is L2-normalized so that short and long texts get
comparable scores. A linear model with hinge loss is fitted to these vectors by dual coordinate
descent (Hsieh et al., ICML 2008).

Training uses a bounded sample of the labelled rows. Scoring is a single pass with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.sql import aggregate
from dwellwatch.llm.batches import distinct, combine_hashes, make_text_udf, hash_words
from dwellwatch.llm.corpus import resolve_quality_labels
from dwellwatch.sources.scratch import checkpoint

FEATURE_BITS = 20

_WORD_GRAMS, _SHAPE_GRAMS = 2, 3
# Word shapes preserve length and punctuation: "Hello," becomes "Aaaaa,".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPEAT_SHAPE = 0


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a log-count ratio and a weight per feature, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _l2_normalize(self.ratios[features]))
            + self.bias
        )


def ngram_features(text: bytes) -> np.ndarray:
    """Return the sorted distinct feature indices of a text's word n-grams and word-shape n-grams.

    A word that repeats the previous one gets a dedicated shape. Shapes let the model detect
    all-caps text, symbol noise and repetition even in out-of-vocabulary words.
    """
    words = hash_words(text.lower().split())
    shapes = ~hash_words(text.translate(_CHAR_SHAPE_TABLE).split())
    shapes[1:][words[1:] == words[:-1]] = _REPEAT_SHAPE
    ngrams = []
    for tokens, max_n in ((words, _WORD_GRAMS), (shapes, _SHAPE_GRAMS)):
        ngrams.append(tokens)
        for offset in range(1, max_n):
            ngrams.append(combine_hashes(~ngrams[-1][:-1], tokens[offset:]))
    return distinct((np.concatenate(ngrams) >> (64 - FEATURE_BITS)).astype(np.int32))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 12_000_000,
    min_count: int = 3,
    cost: float = 4.0,
    seed: int = 42,
) -> QualityModel:
    """Train a model to predict `labels.quality` from the text of `documents`, joined on `doc_id`.

    The model is fitted on a uniform sample of at most `max_examples` labelled documents. To bound memory
    use, the sample is reduced further if its total feature count exceeds `max_entries`. Sampled texts are
    never truncated. Features that occur in fewer than `min_count` of them are dropped to avoid
    overfitting. `cost` is the penalty for a margin violation.

    Null labels and ids are ignored, and documents with conflicting labels count as bad. Duplicate rows count
    as one example. If either class has no examples, the model scores every text 0.5 and rejects none.
    """
    sampled_labels = F.broadcast(
        _sample_labels(resolve_quality_labels(labels), max_examples, seed)
    )
    features_udf = make_text_udf(
        lambda texts: list(map(ngram_features, texts)), "ARRAY<INT>"
    )
    featurized = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("features", features_udf("text"))
    )
    examples = _within(
        checkpoint(
            aggregate(featurized, ("draw", "good"), "max(features) AS features")
        ),
        max_entries,
    )

    table = examples.toArrow().sort_by("draw")
    signed_labels = np.where(table["good"].to_numpy(), 1.0, -1.0)
    if len(set(signed_labels)) < 2:
        return QualityModel(
            np.zeros(2**FEATURE_BITS, np.float32),
            np.zeros(2**FEATURE_BITS, np.float32),
            0.0,
        )
    features = [example.values.to_numpy() for example in table["features"]]
    return fit_hinge_loss(
        features, signed_labels, _log_count_ratios(examples, min_count), cost, seed
    )


def fit_hinge_loss(
    features: Sequence[np.ndarray],
    signed_labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    seed: int,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent, updating one example's multiplier and the weights at each step.

    Stops early when no projected gradient exceeds `tolerance`. The bias is the weight of a constant feature.
    """
    vectors = [_l2_normalize(ratios[feature_indices]) for feature_indices in features]
    hessian_diag = [1 + float(vector @ vector) for vector in vectors]
    weights = np.zeros_like(ratios)
    bias = 0.0
    multipliers = np.zeros(len(signed_labels))
    rng = np.random.default_rng(seed)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(signed_labels)):
            gradient = signed_labels[i] * (weights[features[i]] @ vectors[i] + bias) - 1
            step = (
                min(max(multipliers[i] - gradient / hessian_diag[i], 0), cost)
                - multipliers[i]
            )
            if step:
                multipliers[i] += step
                weights[features[i]] += step * signed_labels[i] * vectors[i]
                bias += step * signed_labels[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return QualityModel(ratios, weights, float(bias))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    The score increases with the margin and depends only on the full `text`; it is not a calibrated
    probability. Null and blank texts are scored from the bias alone. All rows are preserved, including
    duplicates, and empty input returns no rows. Existing columns with these names are replaced, and all
    others pass through unchanged, including nulls.
    """
    scored = documents.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", F.expr("CAST(score >= 0.5 AS INT)"))


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_quality` classifies as good, unchanged."""
    return documents.where(_score_column(model) >= 0.5)


def _score_column(model: QualityModel) -> Column:
    margin_udf = make_text_udf(
        lambda texts: [model.margin(ngram_features(text)) for text in texts], "DOUBLE"
    )
    return (1 + F.tanh(margin_udf("text"))) / 2


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1)


def _sample_labels(labels: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest hash (`draw`). Prefilter so each task does not send that many."""
    hashed = labels.selectExpr(
        "*", f"shiftrightunsigned(xxhash64(doc_id, {seed}), 1) AS draw"
    )
    fraction = min(1.0, (2 * sample_size + 100) / max(labels.count(), 1))
    return (
        hashed.where(f"draw <= {fraction * 2**63}D").orderBy("draw").limit(sample_size)
    )


def _within(examples: DataFrame, max_entries: int) -> DataFrame:
    """Keep the examples with the lowest `draw`, up to a cumulative feature count of `max_entries`."""
    sizes = (
        examples.selectExpr("draw", "size(features) AS entries")
        .toArrow()
        .sort_by("draw")
    )
    draws_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["entries"].to_numpy()) > max_entries
    ]
    return (
        examples.where(F.col("draw") < int(draws_over_limit[0]))
        if len(draws_over_limit)
        else examples
    )


def _log_count_ratios(examples: DataFrame, min_count: int) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of good to bad texts, or 0 if its count is below `min_count`."""
    counts = aggregate(
        examples.selectExpr("good", "explode(features) AS feature"),
        ["feature"],
        "count_if(good) AS in_good",
        "count_if(NOT good) AS in_bad",
    )
    counts = counts.where(f"in_good + in_bad >= {min_count}").toArrow()
    good_counts = 1 + counts["in_good"].to_numpy()
    bad_counts = 1 + counts["in_bad"].to_numpy()
    ratios = np.zeros(2**FEATURE_BITS, np.float32)
    ratios[counts["feature"].to_numpy()] = np.log(
        good_counts / good_counts.sum()
    ) - np.log(bad_counts / bad_counts.sum())
    return ratios
