"""Transition feature extraction and encoding for the anomaly model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import seconds_between, utc_hour, utc_minute, utc_second
from dwellwatch.functions.sql import aggregate
from dwellwatch.session import get_parallelism
from dwellwatch.settings import HOME_KEY
from dwellwatch.sources.scratch import prepare_lookup

CATEGORICAL_FEATURES = ("from_loc", "to_loc")
NUMERIC_FEATURES = {
    "duration_seconds": seconds_between("leave_time", "enter_time"),
    "leave_hour": utc_hour("leave_time"),
    "leave_minute": utc_minute("leave_time"),
    "leave_second": utc_second("leave_time"),
    "enter_hour": utc_hour("enter_time"),
    "enter_minute": utc_minute("enter_time"),
    "enter_second": utc_second("enter_time"),
}


def add_transition_features(transitions: DataFrame) -> DataFrame:
    """Add each transition's duration and the UTC hour, minute and second of its leave and enter times."""
    return transitions.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items())
    )


def build_vocabularies(
    training_transitions: DataFrame, keys: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Collect each home's sorted `origins` and `targets`. Their combined length is at most that of one feature vector."""
    return aggregate(
        training_transitions.selectExpr(*keys, *CATEGORICAL_FEATURES).distinct(),
        keys,
        "sort_array(collect_set(from_loc)) AS origins",
        "sort_array(collect_set(to_loc)) AS targets",
    )


def _one_hot_expr(index_col: str, vocabulary_col: str) -> str:
    return f"""IF({index_col} IS NULL, array_repeat(0D, size({vocabulary_col})), concat(
        array_repeat(0D, {index_col}), array(1D), array_repeat(0D, size({vocabulary_col}) - {index_col} - 1)))"""


def _join_vocabulary(
    transitions: DataFrame, vocabulary: DataFrame, skewed_homes: DataFrame | None
) -> DataFrame:
    if skewed_homes is None:
        return transitions.join(prepare_lookup(vocabulary), "home_id")
    salt_counts = skewed_homes.selectExpr(
        "home_id", f"{4 * get_parallelism(transitions.sparkSession)} AS n_shares"
    )
    salted_transitions, salted_vocabulary = (
        df.join(salt_counts.hint("broadcast"), "home_id", "left")
        for df in (transitions, vocabulary)
    )
    salted_transitions = salted_transitions.selectExpr(
        *transitions.columns,
        "pmod(hash(transition_seq), coalesce(n_shares, 1)) AS share",
    )
    salted_vocabulary = salted_vocabulary.selectExpr(
        *vocabulary.columns, "explode(sequence(0, coalesce(n_shares, 1) - 1)) AS share"
    )
    return salted_transitions.join(
        prepare_lookup(salted_vocabulary), ["home_id", "share"]
    )


def encode_transitions(
    transitions: DataFrame, vocabulary: DataFrame, skewed_homes: DataFrame | None = None
) -> DataFrame:
    """Encode each transition as a vector: one-hot origin and target (all zeros if unseen), then the numeric features.

    The join key is salted for the few `skewed_homes`, so their transitions are spread across all tasks even when
    the vocabulary table is too large to broadcast.
    """
    indexed_transitions = _join_vocabulary(
        transitions, vocabulary, skewed_homes
    ).selectExpr(
        "*",
        "int(nullif(array_position(origins, from_loc), 0) - 1) AS from_index",
        "int(nullif(array_position(targets, to_loc), 0) - 1) AS to_index",
    )
    numeric_sql = ", ".join(f"double({expr})" for expr in NUMERIC_FEATURES.values())
    blocks_sql = f"{_one_hot_expr('from_index', 'origins')}, {_one_hot_expr('to_index', 'targets')}, array({numeric_sql})"
    return indexed_transitions.selectExpr(
        "home_id",
        "transition_seq",
        "from_index",
        "to_index",
        f"concat({blocks_sql}) AS features",
    )
