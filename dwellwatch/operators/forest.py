"""Isolation forests over transitions: one per home, or per any other owner such as the fleet.

Each tree samples from all of its owner's transitions, and the vocabularies cover all of them. A
forest is stored as one table row and depends only on those transitions and the seed.

No task processes more than one shard of an owner's transitions. A typical home fits in one shard, so
a single task fits its trees and computes its cutoff. For a large (multi-shard) owner, sampled transitions
are looked up by position, and the cutoff is the exact quantile of all scores, computed in parallel. Both
paths produce the same forest. The few forests of large owners, including the fleet, are broadcast so
that their transitions can be scored without a shuffle.

`owner` is the list of grouping key columns. The first must be an integer, as it seeds the sampling.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellwatch.functions import isolation
from dwellwatch.functions.sql import aggregate, union_all
from dwellwatch.operators.draws import select_transitions_by_position
from dwellwatch.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_vocabularies,
    add_transition_features,
)
from dwellwatch.operators.ordered import add_window_columns
from dwellwatch.operators.slicing import ensure_sliced
from dwellwatch.session import estimate_num_tasks
from dwellwatch.settings import HOME_KEY
from dwellwatch.sources.scratch import (
    broadcast_if_small,
    checkpoint,
    is_broadcastable,
    prepare_lookup,
)

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# AUTO contamination uses a fixed cutoff instead of deriving one from the training scores.
AUTO, AUTO_CUTOFF = "auto", 0.5

FOREST_COLUMNS = """n_transitions BIGINT, n_features INT, n_locations BIGINT, cutoff DOUBLE,
    n_flagged BIGINT, n_trees INT, sample_size INT, origins ARRAY<STRING>, targets ARRAY<STRING>,
    node_features BINARY, node_values BINARY"""
_TREE_COLUMNS = (
    "n_trees",
    "sample_size",
    "origins",
    "targets",
    "node_features",
    "node_values",
)
# The owner key added by `assign_fleet_owner`.
FLEET = ("fleet_id",)
_MOVE_ORDER = ("home_id", "transition_seq")
# Index of the only non-integer feature in the output of `_build_feature_matrix`.
_DURATION = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES].index("duration_seconds")
_IS_ANOMALY = "score > cutoff AS is_anomaly"

SHARD_ROWS = 50_000
# Maximum number of replicas of one forest that a single task creates.
_FAN_OUT = 1024


@dataclass(frozen=True)
class ForestSettings:
    """Training settings. `contamination` is the fraction of training transitions to flag, or `AUTO`."""

    contamination: float | str = 0.01
    seed: int = 42
    n_trees: int = 100
    max_samples: int = 256
    shard_rows: int = SHARD_ROWS

    def __post_init__(self):
        if self.contamination != AUTO and not 0 < self.contamination <= 0.5:
            raise ValueError(f"contamination must be '{AUTO}' or lie in (0, 0.5]")
        if min(self.n_trees, self.max_samples - 1, self.shard_rows) < 1:
            raise ValueError("a forest needs a tree, a tree two rows, and a shard one")

    def draw(
        self, owner_id: int, n_moves: int
    ) -> tuple[np.ndarray, np.random.Generator]:
        """Return each tree's sample indices and the random generator to reuse for its splits."""
        rng = np.random.default_rng([self.seed % 2**64, owner_id % 2**64])
        return (
            isolation.draw_samples(
                n_moves, self.n_trees, min(self.max_samples, n_moves), rng
            ),
            rng,
        )


@dataclass(frozen=True)
class _Shards:
    """Transitions (`moves`), their distinct `owners` and the metadata needed to shard them.

    `large` holds `n_moves` and `n_shards` for any multi-shard owners. `most` is the maximum shard count per owner.
    """

    owner: list[str]
    moves: DataFrame
    owners: DataFrame
    large: DataFrame | None
    most: int
    n_tasks: int
    is_mostly_ordinary: bool

    @classmethod
    def of(
        cls, moves: DataFrame, owner_counts: DataFrame, shard_rows: int
    ) -> "_Shards":
        """Plan the shards from `owner_counts`, which holds each owner's key columns and `n_moves`."""
        owner = owner_counts.drop("n_moves").columns
        owner_counts = owner_counts.selectExpr(
            "*", f"int(ceil(n_moves / {shard_rows})) AS n_shards"
        )
        max_shards, n_moves, n_large_moves = owner_counts.selectExpr(
            "coalesce(max(n_shards), 1)",
            "coalesce(sum(n_moves), 0)",
            "coalesce(sum(IF(n_shards > 1, n_moves, 0)), 0)",
        ).first()
        large_owners = (
            prepare_lookup(owner_counts.where("n_shards > 1"))
            if max_shards > 1
            else None
        )
        n_tasks = estimate_num_tasks(moves.sparkSession, n_moves)
        return cls(
            owner,
            moves,
            owner_counts.select(owner),
            large_owners,
            max_shards,
            n_tasks,
            2 * n_large_moves < n_moves,
        )

    def large_apart(self) -> "_Shards":
        """Checkpoint the large owners' transitions separately if they are the minority.

        Intended for steps that repeatedly read only those transitions.
        """
        if self.large is None or not self.is_mostly_ordinary:
            return self
        return replace(
            self, moves=checkpoint(self.moves.join(self.large, self.owner, "left_semi"))
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by shard. An explicit count keeps these small but CPU-heavy partitions from being coalesced."""
        return df.repartition(self.n_tasks, *self.owner, "shard")

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group by owner and shard."""
        return self._dealt(df).groupBy(*self.owner, "shard")

    def grouped_moves(self, df: DataFrame, columns: Sequence[str]) -> GroupedData:
        """Group transitions by owner and shard, keeping `columns`. Features are derived after the shuffle to keep it small."""
        moves = add_transition_features(self._dealt(df.drop(*NUMERIC_FEATURES)))
        return moves.select(*columns, "shard").groupBy(*self.owner, "shard")

    def with_shard_count(self, df: DataFrame) -> DataFrame:
        """Add the `n_shards` of each row's owner."""
        if self.large is None:
            return df.selectExpr("*", "1 AS n_shards")
        return df.join(self.large, self.owner, "left").selectExpr(
            *df.columns, "coalesce(n_shards, 1) AS n_shards"
        )

    @property
    def rows(self) -> DataFrame:
        """The transitions with their features and `shard`."""
        shard_expr = "int(pmod(xxhash64(home_id, transition_seq, leave_time), n_shards)) AS shard"
        return self.with_shard_count(add_transition_features(self.moves)).selectExpr(
            "*", shard_expr
        )


def _shard_transitions(
    transitions: DataFrame, owner: Sequence[str], shard_rows: int
) -> _Shards:
    moves = checkpoint(transitions)
    return _Shards.of(
        moves, checkpoint(aggregate(moves, owner, "count(*) AS n_moves")), shard_rows
    )


def _build_location_vocabularies(moves: pa.Table) -> list[pa.Array]:
    """Return the sorted distinct origins and the sorted distinct targets."""
    return [pc.unique(moves[name]).sort() for name in CATEGORICAL_FEATURES]


def _build_feature_matrix(
    moves: pa.Table, vocabularies: Sequence[pa.Array]
) -> np.ndarray:
    """Build a matrix with one row per feature. Out-of-vocabulary locations are encoded as -1."""
    codes = [
        pc.index_in(moves[name], value_set=vocabulary).fill_null(-1)
        for name, vocabulary in zip(CATEGORICAL_FEATURES, vocabularies)
    ]
    features = [*codes, *(moves[name] for name in NUMERIC_FEATURES)]
    return np.array([feature.to_numpy() for feature in features], dtype=np.float32)


def _compute_cutoff(scores: np.ndarray, contamination: float | str) -> float:
    """Compute the cutoff for in-memory scores, using the same arithmetic as `compute_score_cutoffs`."""
    if contamination == AUTO:
        return AUTO_CUTOFF
    position = (scores.size - 1) * (1 - contamination)
    lower, upper = np.sort(scores)[[int(position), int(np.ceil(position))]]
    return float(lower + (upper - lower) * (position - int(position)))


def _build_tree_nodes(
    matrix: np.ndarray, samples: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    features, values = isolation.grow_trees(
        matrix, len(CATEGORICAL_FEATURES), samples, rng
    )
    # Flooring the thresholds of integer features gives the same splits and compresses better.
    return features, np.where(features == _DURATION, values, np.floor(values))


def _build_forest_record(
    nodes: Sequence[np.ndarray], samples: np.ndarray, vocabularies: Sequence[pa.Array]
) -> dict[str, object]:
    node_features, node_values = isolation.serialize_nodes(*nodes)
    return {
        "n_features": sum(map(len, vocabularies)) + len(NUMERIC_FEATURES),
        "n_locations": len(pc.unique(pa.concat_arrays(vocabularies))),
        "n_trees": samples.shape[0],
        "sample_size": samples.shape[1],
        "origins": vocabularies[0].to_pylist(),
        "targets": vocabularies[1].to_pylist(),
        "node_features": node_features,
        "node_values": node_values,
    }


def _scores(matrix: np.ndarray, forest: Mapping) -> np.ndarray:
    nodes = isolation.deserialize_nodes(forest["node_features"], forest["node_values"])
    return isolation.score(
        matrix,
        len(CATEGORICAL_FEATURES),
        forest["n_trees"],
        forest["sample_size"],
        *nodes,
    )


def _score_arrow_table(
    moves: pa.Table, forest: Mapping, arrow_schema: pa.Schema
) -> pa.Table:
    """Append each transition's score and the forest's cutoff."""
    matrix = _build_feature_matrix(
        moves, [pa.array(forest[name], pa.string()) for name in ("origins", "targets")]
    )
    score_columns = [
        _scores(matrix, forest),
        pa.repeat(pa.scalar(forest["cutoff"], pa.float64()), moves.num_rows),
    ]
    return pa.table([*moves.columns, *score_columns], schema=arrow_schema)


def fit_local_forest(
    moves: pa.Table, owner_id: int, settings: ForestSettings, set_cutoff: bool = True
) -> dict:
    """Fit one owner's forest in memory and return its `FOREST_COLUMNS`.

    `moves` must be sorted, include the features and have at least two rows.
    """
    vocabularies = _build_location_vocabularies(moves)
    matrix = _build_feature_matrix(moves, vocabularies)
    samples, rng = settings.draw(owner_id, moves.num_rows)
    nodes = _build_tree_nodes(matrix, samples, rng)
    forest = _build_forest_record(nodes, samples, vocabularies) | {
        "n_transitions": moves.num_rows
    }
    if set_cutoff:
        scores = isolation.score(
            matrix, len(CATEGORICAL_FEATURES), *samples.shape, *nodes
        )
        forest["cutoff"] = _compute_cutoff(scores, settings.contamination)
        forest["n_flagged"] = int((scores > forest["cutoff"]).sum())
    return forest


def build_forest_schema(owners: DataFrame) -> StructType:
    return StructType(
        [*owners.schema.toNullable(), *StructType.fromDDL(FOREST_COLUMNS)]
    )


def _build_scored_schema(moves: DataFrame) -> StructType:
    return (
        moves.drop("shard", "n_shards")
        .schema.toNullable()
        .add("score", "double")
        .add("cutoff", "double")
    )


def _sample_training_transitions(
    shards: _Shards, moves: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return each large owner's sampled transitions, plus a summary row with its count and vocabularies."""
    owner = shards.owner

    def sample_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                samples, _ = settings.draw(
                    batch[0][i].as_py(), batch["n_moves"][i].as_py()
                )
                positions = pa.array(np.unique(samples) + 1)
                yield batch.select(owner).take([i] * len(positions)).append_column(
                    "move_no", positions
                )

    owner_counts = shards.large.select(*owner, "n_moves")
    sampled_positions = owner_counts.mapInArrow(
        sample_positions, owner_counts.withColumnRenamed("n_moves", "move_no").schema
    )
    return union_all(
        select_transitions_by_position(moves, prepare_lookup(sampled_positions), owner),
        build_vocabularies(moves, owner).join(owner_counts, owner),
    )


def _fit_sharded_forests(
    shards: _Shards,
    settings: ForestSettings,
    set_cutoff: bool,
    apart: _Shards | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the forests of single-shard owners and those of large owners (None if there are none).

    The large owners' forests have no cutoffs yet. Their transitions are read from `apart` if it is given.
    """
    owner = shards.owner
    schema = build_forest_schema(shards.moves.select(owner))
    arrow_schema = to_arrow_schema(schema)
    sort_keys = [(name, "ascending") for name in _MOVE_ORDER]

    def to_forest_table(moves: pa.Table, forest: dict) -> pa.Table:
        return pa.Table.from_pylist(
            [{name: moves[name][0].as_py() for name in owner} | forest], arrow_schema
        )

    def fit_single_shard(moves: pa.Table) -> pa.Table:
        if moves.num_rows < 2:
            return arrow_schema.empty_table()
        return to_forest_table(
            moves,
            fit_local_forest(
                moves.sort_by(sort_keys),
                moves[owner[0]][0].as_py(),
                settings,
                set_cutoff,
            ),
        )

    def fit_from_samples(table: pa.Table) -> pa.Table:
        moves, summary = (
            table.filter(table[name].is_valid()).sort_by(name)
            for name in ("move_no", "n_moves")
        )
        n_moves = summary["n_moves"][0].as_py()
        vocabularies = [summary[name][0].values for name in ("origins", "targets")]
        samples, rng = settings.draw(moves[owner[0]][0].as_py(), n_moves)
        local_indices = np.searchsorted(moves["move_no"].to_numpy(), samples + 1)
        nodes = _build_tree_nodes(
            _build_feature_matrix(moves, vocabularies), local_indices, rng
        )
        return to_forest_table(
            moves,
            _build_forest_record(nodes, local_indices, vocabularies)
            | {"n_transitions": n_moves},
        )

    required_columns = sorted(
        {*owner, *_MOVE_ORDER, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES}
    )
    single_shard_forests = shards.grouped_moves(
        shards.rows.where("n_shards = 1"), required_columns
    ).applyInArrow(fit_single_shard, schema)
    if shards.large is None:
        return single_shard_forests, None
    sampled = _sample_training_transitions(
        shards,
        (apart or shards).rows.where("n_shards > 1").select(required_columns),
        settings,
    )
    return single_shard_forests, shards.grouped(
        sampled.selectExpr("*", "0 AS shard")
    ).applyInArrow(fit_from_samples, schema)


def _score_with_broadcast(
    owner: Sequence[str], df: DataFrame, forests: DataFrame
) -> DataFrame:
    """Like `_score_shards`, but broadcast the forests to avoid shuffling `df`. Callers must check their size first."""
    forests_by_owner = {
        tuple(forest[name] for name in owner): forest
        for forest in forests.toArrow().to_pylist()
    }
    broadcast_forests = df.sparkSession.sparkContext.broadcast(forests_by_owner)
    schema = _build_scored_schema(df)
    arrow_schema = to_arrow_schema(schema)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for moves in map(pa.table, batches):
            indexed = moves.select(owner).append_column(
                "row", [np.arange(moves.num_rows)]
            )
            groups = indexed.group_by(owner, use_threads=False).aggregate(
                [("row", "list")]
            )
            for key, row_indices in zip(
                groups.select(owner).to_pylist(), groups["row_list"]
            ):
                if forest := broadcast_forests.value.get(tuple(key.values())):
                    yield from _score_arrow_table(
                        moves.take(row_indices.values), forest, arrow_schema
                    ).to_batches()

    return df.drop("shard", "n_shards").mapInArrow(score_batches, schema)


def _score_shards(shards: _Shards, df: DataFrame, forests: DataFrame) -> DataFrame:
    """Add `score` and `cutoff` to rows whose owner has a forest, replicating the forest to each shard."""
    replicas = shards.with_shard_count(
        forests.selectExpr(*shards.owner, "cutoff", *_TREE_COLUMNS)
    )
    replicas = replicas.selectExpr(
        "*", f"explode(sequence(0, n_shards - 1, {_FAN_OUT})) AS lowest"
    )
    if shards.most > _FAN_OUT:
        replicas = replicas.repartition(
            shards.most // _FAN_OUT + 1, *shards.owner, "lowest"
        )
    shard_expr = (
        f"explode(sequence(lowest, least(lowest + {_FAN_OUT}, n_shards) - 1)) AS shard"
    )
    replicas = replicas.selectExpr("*", shard_expr)

    schema = _build_scored_schema(df)
    arrow_schema = to_arrow_schema(schema)

    def score_shard(shard: pa.Table, forest_table: pa.Table) -> pa.Table:
        if not (shard.num_rows and forest_table.num_rows):
            return arrow_schema.empty_table()
        return _score_arrow_table(
            shard.drop_columns("shard"), forest_table.to_pylist()[0], arrow_schema
        )

    return (
        shards.grouped_moves(df, schema.names[:-2])
        .cogroup(shards.grouped(replicas))
        .applyInArrow(score_shard, schema)
    )


def compute_score_cutoffs(
    scores: DataFrame,
    contaminations: Sequence[float | str],
    owner: Sequence[str] = HOME_KEY,
) -> DataFrame:
    """Compute the `cutoff` and the number of scores above it, per owner and contamination.

    The cutoff is the exact, linearly interpolated quantile. A large owner's scores are ranked in
    range-partitioned slices, so no single task has to process all of them.
    """
    score_counts = checkpoint(aggregate(scores, [*owner, "score"], "count(*) AS times"))
    sliced = ensure_sliced(score_counts, owner, ["bigint(score * 1e12D)"])
    ranked = add_window_columns(sliced, owner, ["score"], totals={"rank": "times"})
    quantiles = ", ".join(
        f"'{c}', {'double(NULL)' if c == AUTO else f'{1 - c}D'}" for c in contaminations
    )
    with_positions = ranked.selectExpr(
        "*", f"stack({len(contaminations)}, {quantiles}) AS (contamination, quantile)"
    ).selectExpr("*", "(overall_rank - 1) * quantile AS position")
    # `rank` is the last 1-based position of a score; `position` is 0-based.
    bounds = aggregate(
        with_positions,
        [*owner, "contamination", "overall_rank AS n_transitions", "position"],
        "min(IF(rank > floor(position), score, NULL)) AS below",
        "min(IF(rank > floor(position), rank, NULL)) AS below_rank",
        "min(IF(rank > ceil(position), score, NULL)) AS above",
        "min(IF(rank > ceil(position), rank, NULL)) AS above_rank",
        f"sum(IF(score > {AUTO_CUTOFF}, times, 0)) AS n_above_auto",
    )
    cutoff_expr = "below + (above - below) * (position - floor(position))"
    return bounds.selectExpr(
        *owner,
        "contamination",
        "n_transitions",
        f"coalesce({cutoff_expr}, {AUTO_CUTOFF}D) AS cutoff",
        f"coalesce(n_transitions - IF({cutoff_expr} < above, below_rank, above_rank), n_above_auto) AS n_flagged",
    )


def fit_forests(
    transitions: DataFrame,
    settings: ForestSettings = ForestSettings(),
    owner: Sequence[str] = HOME_KEY,
) -> DataFrame:
    """Fit a forest per owner with at least two transitions. Each row holds its trees, vocabularies and cutoff."""
    shards = _shard_transitions(transitions, owner, settings.shard_rows)
    large_owner_shards = shards.large_apart()
    single_shard_forests, large_forests = _fit_sharded_forests(
        shards, settings, set_cutoff=True, apart=large_owner_shards
    )
    return (
        single_shard_forests
        if large_forests is None
        else single_shard_forests.unionByName(
            _add_cutoffs(large_owner_shards, large_forests, settings)
        )
    )


def fit_large_forests(
    transitions: DataFrame, owner_counts: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Like `fit_forests`, for owners known to exceed one shard. The transitions are not checkpointed."""
    shards = _Shards.of(transitions, owner_counts, settings.shard_rows)
    return _add_cutoffs(
        shards, _fit_sharded_forests(shards, settings, set_cutoff=True)[1], settings
    )


def _add_cutoffs(
    shards: _Shards, forests: DataFrame, settings: ForestSettings
) -> DataFrame:
    forests = checkpoint(forests)
    cutoff_columns = ("cutoff", "n_flagged")
    moves = shards.rows.where("n_shards > 1")
    scores = (
        _score_with_broadcast(shards.owner, moves, forests)
        if is_broadcastable(forests)
        else _score_shards(shards, moves, forests)
    )
    cutoffs = compute_score_cutoffs(scores, [settings.contamination], shards.owner)
    return forests.drop(*cutoff_columns).join(
        cutoffs.select(*shards.owner, *cutoff_columns), shards.owner
    )


def score_transitions(
    transitions: DataFrame,
    forests: DataFrame,
    owner: Sequence[str] = HOME_KEY,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Add the features, `score`, `cutoff` and `is_anomaly` to transitions whose owner has a forest.

    Only forests whose owner has transitions are shuffled. A broadcastable `FLEET` forest needs no shuffle.
    """
    if tuple(owner) == FLEET and is_broadcastable(forests := checkpoint(forests)):
        return _score_with_broadcast(
            FLEET, add_transition_features(transitions), forests
        ).selectExpr("*", _IS_ANOMALY)
    shards = _shard_transitions(transitions, owner, shard_rows)
    matched_forests = forests.join(
        broadcast_if_small(shards.owners), list(owner), "left_semi"
    )
    return _score_shards(shards, shards.rows, matched_forests).selectExpr(
        "*", _IS_ANOMALY
    )


def compute_training_scores(
    transitions: DataFrame,
    settings: ForestSettings = ForestSettings(),
    owner: Sequence[str] = HOME_KEY,
) -> DataFrame:
    """Fit the same trees as `fit_forests` and add each training transition's `score`, without a cutoff.

    A single-shard owner is fitted and scored in the same task, so its transitions are shuffled only once.
    """
    shards = _shard_transitions(transitions, owner, settings.shard_rows)
    schema = _build_scored_schema(shards.rows)[:-1]
    arrow_schema = to_arrow_schema(schema)
    sort_keys = [(name, "ascending") for name in _MOVE_ORDER]

    def fit_and_score(moves: pa.Table) -> pa.Table:
        if moves.num_rows < 2:
            return arrow_schema.empty_table()
        moves = moves.drop_columns("shard").sort_by(sort_keys)
        n_categorical = len(CATEGORICAL_FEATURES)
        matrix = _build_feature_matrix(moves, _build_location_vocabularies(moves))
        samples, rng = settings.draw(moves[owner[0]][0].as_py(), moves.num_rows)
        nodes = _build_tree_nodes(matrix, samples, rng)
        return pa.table(
            [
                *moves.columns,
                isolation.score(matrix, n_categorical, *samples.shape, *nodes),
            ],
            schema=arrow_schema,
        )

    single_shard_groups = shards.grouped_moves(
        shards.rows.where("n_shards = 1"), schema.names[:-1]
    )
    scores = single_shard_groups.applyInArrow(fit_and_score, schema)
    if shards.large is None:
        return scores
    _, large_forests = _fit_sharded_forests(shards, settings, set_cutoff=False)
    return scores.unionByName(
        _score_shards(shards, shards.rows.where("n_shards > 1"), large_forests).drop(
            "cutoff"
        )
    )


def assign_fleet_owner(df: DataFrame) -> DataFrame:
    """Add a constant `FLEET` key so that all rows share one owner."""
    return df.selectExpr("*", "0L AS fleet_id")


def compute_fleet_scores(
    transitions: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit one forest on the transitions of all homes and add each transition's `score`.

    Only the sampled transitions are shuffled, unless the whole input fits in one shard.
    """
    shards = _shard_transitions(
        assign_fleet_owner(transitions), FLEET, settings.shard_rows
    )
    single_shard_forests, large_forests = _fit_sharded_forests(
        shards, settings, set_cutoff=False
    )
    if is_broadcastable(
        forests := checkpoint(
            single_shard_forests if large_forests is None else large_forests
        )
    ):
        return _score_with_broadcast(
            shards.owner, add_transition_features(shards.moves), forests
        ).drop("cutoff")
    return _score_shards(shards, shards.rows, forests).drop("cutoff")
