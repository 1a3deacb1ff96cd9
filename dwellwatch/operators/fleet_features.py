"""Encode transitions as sparse vectors over a fleet-wide location vocabulary, for models shared by all homes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.operators.features import NUMERIC_FEATURES
from dwellwatch.operators.ordered import add_row_numbers
from dwellwatch.operators.slicing import text_order_exprs, ensure_sliced
from dwellwatch.sources.scratch import checkpoint, is_broadcastable

_ENDPOINT_PREFIXES = ("from", "to")
_TRANSITION_KEYS = ("home_id", "transition_seq")


def build_fleet_vocabulary(training_transitions: DataFrame) -> DataFrame:
    """Return one row per distinct origin and one per distinct target. Each row has a null `from_loc` or `to_loc`."""
    return checkpoint(
        training_transitions.selectExpr(
            "stack(2, from_loc, NULL, NULL, to_loc) AS (from_loc, to_loc)"
        ).distinct()
    )


def fit_fleet_encoder(vocabulary: DataFrame) -> PipelineModel:
    """Fit a Spark ML pipeline that adds a `features` vector to each transition.

    The model can be saved or used to feed any estimator. The vector has one-hot blocks for the origin and the
    target (in code point order, all zeros for an unseen location), followed by the unscaled numeric features.

    `vocabulary` comes from `build_fleet_vocabulary`. Raises `ValueError` if it is empty or, because Spark ML
    keeps it on the driver, too large to broadcast.
    """
    if vocabulary.isEmpty() or not is_broadcastable(vocabulary):
        raise ValueError("an encoder needs some locations, and few enough to broadcast")
    label_cols, index_cols, one_hot_cols = (
        [f"{prefix}_{suffix}" for prefix in _ENDPOINT_PREFIXES]
        for suffix in ("label", "code", "block")
    )
    # Spark ML names vector attributes after the labels, so none may be empty or collide with its label for unseen values.
    derived_exprs = [
        f"'=' || {prefix}_loc AS {prefix}_label" for prefix in _ENDPOINT_PREFIXES
    ]
    derived_exprs += [f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items()]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(derived_exprs)} FROM __THIS__"),
        StringIndexer(
            inputCols=label_cols,
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
        VectorAssembler(
            inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol="features"
        ),
    ]
    fit_input = vocabulary.selectExpr(
        "*", "timestamp(NULL) AS leave_time", "timestamp(NULL) AS enter_time"
    )
    return Pipeline(stages=stages).fit(fit_input)


def encode_fleet_transitions(
    transitions: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Encode each transition as sparse vector columns: the size `n_features`, the nonzero `values` and their `indices`.

    `from_index` and `to_index` are the positions within each one-hot block, null if unseen. A vocabulary too large
    for `fit_fleet_encoder` falls back to joins, with the same result. An empty vocabulary yields no rows.
    """
    n_origins, n_targets = vocabulary.selectExpr(
        "count(from_loc)", "count(to_loc)"
    ).first()
    encode = (
        _encode_with_pipeline
        if n_origins and is_broadcastable(vocabulary)
        else _encode_with_joins
    )
    n_features = n_origins + n_targets + len(NUMERIC_FEATURES)
    return (
        encode(transitions.where(f"{n_origins} > 0"), vocabulary, n_origins, n_targets)
        .selectExpr(
            "*",
            "filter(entries, entry -> entry.index IS NOT NULL AND entry.value != 0) AS nonzero",
        )
        .selectExpr(
            *_TRANSITION_KEYS,
            *(
                f"int({prefix}_index) AS {prefix}_index"
                for prefix in _ENDPOINT_PREFIXES
            ),
            f"{n_features} AS n_features",
            "CAST(nonzero.index AS ARRAY<INT>) AS indices",
            "nonzero.value AS values",
        )
    )


def _encode_with_pipeline(
    transitions: DataFrame, vocabulary: DataFrame, *sizes: int
) -> DataFrame:
    vectors = (
        fit_fleet_encoder(vocabulary)
        .transform(transitions)
        .withColumn("v", F.unwrap_udt("features"))
    )
    # VectorAssembler emits a dense vector, which has no indices, when that is more compact.
    return vectors.selectExpr(
        *_TRANSITION_KEYS,
        *(
            f"nullif({prefix}_code, {size}) AS {prefix}_index"
            for prefix, size in zip(_ENDPOINT_PREFIXES, sizes)
        ),
        "transform(v.values, (value, at) -> struct(coalesce(v.indices[at], at) AS index, value AS value)) AS entries",
    )


def _encode_with_joins(
    transitions: DataFrame, vocabulary: DataFrame, n_origins: int, n_targets: int
) -> DataFrame:
    locations = vocabulary.selectExpr(
        "IF(to_loc IS NULL, 'from', 'to') AS side", "coalesce(from_loc, to_loc) AS name"
    )
    ranked_locations = checkpoint(
        add_row_numbers(
            ensure_sliced(locations, ["side"], text_order_exprs("name")),
            ["side"],
            ["name"],
            "rank",
        )
    )
    for prefix in _ENDPOINT_PREFIXES:
        index_lookup = ranked_locations.where(f"side = '{prefix}'").selectExpr(
            f"name AS {prefix}_loc", f"rank - 1 AS {prefix}_index"
        )
        transitions = transitions.join(index_lookup, f"{prefix}_loc", "left")
    numeric_entries = enumerate(NUMERIC_FEATURES.values(), start=n_origins + n_targets)
    entries = [("from_index", 1), (f"{n_origins} + to_index", 1), *numeric_entries]
    entries_sql = ", ".join(
        f"struct(bigint({index}) AS index, double({value}) AS value)"
        for index, value in entries
    )
    return transitions.selectExpr(
        *_TRANSITION_KEYS, "from_index", "to_index", f"array({entries_sql}) AS entries"
    )
