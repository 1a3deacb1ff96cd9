"""Sample a data mix with target source weights, where a document may belong to multiple sources.

1. Group documents with the same set of sources into a pool, and sum each pool's word count in Spark.
2. Allocate each pool's words to its sources with a min-cost flow; see `quota_flow`. Each connected component
   of overlapping sources forms a flow network that is solved in a single task.
3. Split each pool into small buckets by a seeded hash, and sample whole documents to fill each bucket's share
   of the allocation. This handles skew: a very large pool just has more buckets and is never sorted as a whole.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.sql import aggregate, literal
from dwellwatch.llm.batches import offsets
from dwellwatch.llm.components import connected_components
from dwellwatch.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_EXPRS
from dwellwatch.llm.quota_flow import allocate_words
from dwellwatch.operators.ordered import add_row_numbers
from dwellwatch.operators.slicing import text_order_exprs, ensure_sliced
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

# Maximum number of pool-to-source arcs per network, since each network is solved in a single task.
MAX_NETWORK_ARCS = 1_000_000

_KEY = [*DOCUMENT_KEY, "pattern"]
_WORD_COUNT_EXPR = f"bigint(coalesce(regexp_count(text, {literal(r'\S+')}), 0)) AS size"
_SELECTION_SCHEMA = (
    "doc BIGINT, version BIGINT, pattern STRING, size BIGINT, uses ARRAY<STRING>"
)


def round_robin_weights(*weights: float) -> str:
    """Build a SQL expression that cycles through `weights` in source order."""
    return f"array({', '.join(f'double({weight})' for weight in weights)})[int((source_no - 1) % {len(weights)})]"


def weights_by_name(weights: Mapping[str | None, float]) -> str:
    """Build a SQL expression that looks up each source's weight by name, defaulting to 0."""
    names = ("NULL" if source is None else literal(source) for source in weights)
    cases = (
        f"IF(source <=> {name}, double('{weight}'), NULL)"
        for name, weight in zip(names, weights.values())
    )
    return f"coalesce({', '.join([*cases, '0D'])})"


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `documents` holds the input rows plus `size` (word count) and `uses` (the source of each sampled copy).
    `sources` holds each `source` with its `weight`, `source_size`, `target` and `routed` (allocated word
    count). `routed` falls short of the target only when sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame

    def copies(self) -> DataFrame:
        """Return one row per sampled copy, with a zero-based `copy_no` and its source in `used_for`."""
        df = self.documents.drop("copy_no", "used_for")
        return df.selectExpr("*", "posexplode(uses) AS (copy_no, used_for)").drop(
            "uses"
        )


def mix_sources(
    documents: DataFrame,
    weights: str,
    sources: str = "array(source)",
    total_words: int | None = None,
    max_copies: int = 3,
    seed: int = 42,
    bucket_documents: int = 1000,
) -> MixResult:
    """Sample whole documents, upsampling as needed, so that each source's share of words matches its weight.

    `documents` must have `doc_id, text`. `sources` is a SQL expression for a row's array of sources. `weights`
    is a SQL expression over `source`, `source_size` (in words) and `source_no` (one-based, in code point order
    with nulls last), e.g. `pow(source_size, 0.3)`. The mix targets `total_words`, which defaults to the corpus
    size, and includes each document at most `max_copies` times. Each target is capped at `max_copies` times
    the source size, and the excess is redistributed by weight. Within a bucket, each source deviates from its
    share by less than one document. The result is deterministic for a given `seed`, regardless of row order.
    The number of sources is unlimited, but `ValueError` is raised if overlapping sources form a network with
    more than `MAX_NETWORK_ARCS` arcs.

    Words are split on ASCII whitespace. Null and empty texts have no words and are never sampled; long texts
    are not truncated. Null is a valid source, and a null weight is treated as 0. Rows with a null or empty
    source array are never sampled. Null ids are allowed. Duplicate rows (same id, text and sources) are each
    counted and are sampled together; ties in the seeded order are broken by id. Existing `size` and `uses`
    columns are overwritten, and all others are preserved. Empty input returns an empty result.
    """
    if min(max_copies, bucket_documents) < 1 or (total_words or 0) < 0:
        raise ValueError(
            "a mix needs at least one copy and one document per bucket, and no negative total"
        )
    key_exprs = (
        *DOCUMENT_KEY_EXPRS,
        f"coalesce(to_json(array_sort(array_distinct(CAST({sources} AS ARRAY<STRING>)))), '[]') AS pattern",
    )
    unique_docs = checkpoint(
        aggregate(
            documents.selectExpr(*key_exprs, _WORD_COUNT_EXPR),
            [*_KEY, "size"],
            "sum(size) AS words",
        )
    )
    pools = checkpoint(
        aggregate(
            unique_docs, ["pattern"], "sum(words) AS pool_words", "count(*) AS n_units"
        )
    )
    pool_sources = pools.selectExpr(
        "*", "posexplode(from_json(pattern, 'ARRAY<STRING>')) AS (position, member)"
    )
    if total_words is None:
        (total_words,) = pools.selectExpr("coalesce(sum(pool_words), 0)").first()
    targets = prepare_lookup(
        _compute_source_targets(pool_sources, weights, total_words, max_copies)
    )
    flows = checkpoint(
        _compute_flows(
            pool_sources.join(targets, F.expr("member <=> source")), max_copies
        )
    )

    allocations = aggregate(
        flows,
        ["pattern"],
        "sort_array(collect_list(struct(position, given))).given AS given",
    )
    allocations = pools.join(allocations, "pattern", "left").selectExpr(
        "*", f"ceil(n_units / {bucket_documents}) AS n_buckets"
    )
    hashed_docs = unique_docs.selectExpr(
        "*", f"xxhash64({seed}L, doc, version) AS lot"
    ).join(prepare_lookup(allocations), "pattern")
    buckets = hashed_docs.selectExpr("*", "pmod(lot, n_buckets) AS bucket").groupBy(
        "pattern", "bucket"
    )
    selections = buckets.applyInArrow(_select_documents, _SELECTION_SCHEMA)

    passthrough_cols = [
        F.col("original")[name].alias(name)
        for name in documents.columns
        if name.lower() not in ("size", "uses")
    ]
    joined_docs = documents.selectExpr(*key_exprs, "struct(*) AS original").join(
        selections, _KEY
    )
    summary = targets.join(
        aggregate(flows, ["source_no"], "sum(given) AS routed"), "source_no"
    ).drop("source_no")
    return MixResult(
        joined_docs.select(*passthrough_cols, "size", "uses"), checkpoint(summary)
    )


def _compute_source_targets(
    pool_sources: DataFrame, weights: str, total_words: int, max_copies: int
) -> DataFrame:
    """Return one row per `source` with its `source_no`, `weight`, `source_size` and `target` word count.

    Weights are summed as decimals so that the targets do not depend on row order.
    """
    order_exprs = ["int(source IS NULL)", *text_order_exprs("nvl(source, '')")]
    sizes = aggregate(
        pool_sources,
        ["member AS source"],
        "sum(pool_words) AS source_size",
        "true AS everyone",
    )
    ranked = add_row_numbers(
        ensure_sliced(sizes, ["everyone"], order_exprs),
        ["everyone"],
        [order_exprs[0], "source"],
        "source_no",
    )
    sources = checkpoint(
        ranked.selectExpr(
            "*", f"try_cast(coalesce({weights}, 0) AS DECIMAL(38, 18)) AS weight"
        )
    )
    if not sources.where("(weight >= 0) IS NOT TRUE").isEmpty():
        raise ValueError("weights must be below 1e20 and not negative")

    # The scale (words per unit of weight) only increases between iterations, so a capped source stays capped.
    cap = f"{max_copies} * source_size"
    scale = 0.0
    prev_scale = -1.0
    while scale > prev_scale:
        is_capped = f"weight * {scale}D > {cap}"
        remaining_exprs = (
            f"{total_words} - sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        )
        remaining_words, remaining_weight = sources.selectExpr(*remaining_exprs).first()
        prev_scale = scale
        scale = float(remaining_words / remaining_weight) if remaining_weight else scale
    target_expr = f"least(weight * {prev_scale}D, {cap}) AS target"
    return sources.selectExpr(
        "source_no", "source", "double(weight) AS weight", "source_size", target_expr
    )


def _compute_flows(arcs: DataFrame, max_copies: int) -> DataFrame:
    """Compute the words allocated (`given`) on each arc from a pool (`pattern`) to its source at `position`."""
    arcs = checkpoint(
        arcs.selectExpr(
            "pattern",
            "position",
            "source_no",
            "pool_words",
            "bigint(rint(target)) quota",
        )
    )
    if arcs.where("position > 0").isEmpty():
        networks = arcs.selectExpr("*", "source_no AS network")
    else:
        first_sources = arcs.where("position = 0").selectExpr(
            "pattern", "source_no AS one"
        )
        components = connected_components(
            arcs.join(first_sources, "pattern").selectExpr("one", "source_no AS other")
        )
        networks = arcs.join(components, F.expr("source_no = node"), "left")
        networks = networks.selectExpr(
            *arcs.columns, "coalesce(root, source_no) AS network"
        )
        if (
            not aggregate(networks, ["network"], "count(*) AS n_arcs")
            .where(f"n_arcs > {MAX_NETWORK_ARCS}")
            .isEmpty()
        ):
            raise ValueError(
                f"the sources overlap in over {MAX_NETWORK_ARCS} ways; merge some of them"
            )

    def solve_network(network: pa.Table) -> pa.Table:
        network = network.sort_by([("pattern", "ascending"), ("position", "ascending")])
        pools, quotas = defaultdict(tuple), {}
        for arc in network.to_pylist():
            pools[arc["pattern"], arc["pool_words"]] += (arc["source_no"],)
            quotas[arc["source_no"]] = arc["quota"]
        flows = allocate_words(
            {sources: words for (_, words), sources in pools.items()},
            quotas,
            max_copies,
        )
        return network.append_column(
            "given", [[words for pool in flows.values() for words in pool.values()]]
        )

    return networks.groupBy("network").applyInArrow(
        solve_network, networks.selectExpr("*", "0L AS given").schema.toNullable()
    )


def _select_documents(bucket: pa.Table) -> pa.Table:
    """Assign documents to fill each source's quota in turn, making as many passes over the bucket as needed."""
    bucket = bucket.sort_by([(name, "ascending") for name in ("lot", *DOCUMENT_KEY)])
    pattern, pool_words, allocations = (
        bucket[name][0].as_py() for name in ("pattern", "pool_words", "given")
    )
    word_counts = bucket["words"].to_numpy()
    words_per_pass = max(int(word_counts.sum()), 1)
    quota_bounds = [
        end * words_per_pass // max(pool_words, 1)
        for end in accumulate(allocations or [], initial=0)
    ]
    assignments = np.full(
        (math.ceil(quota_bounds[-1] / words_per_pass), len(word_counts)), -1
    )
    for source_idx, (start, end) in enumerate(pairwise(quota_bounds)):
        for pass_idx in range(start // words_per_pass, math.ceil(end / words_per_pass)):
            available = np.flatnonzero((assignments[pass_idx] < 0) & (word_counts > 0))
            selected = available[
                _greedy_fill(
                    word_counts[available],
                    min(end, (pass_idx + 1) * words_per_pass) - start,
                )
            ]
            assignments[pass_idx, selected] = source_idx
            start += int(word_counts[selected].sum())
    source_names = pa.array(json.loads(pattern), pa.string()).take(
        assignments.T[assignments.T >= 0]
    )
    uses = pa.ListArray.from_arrays(
        offsets((assignments >= 0).sum(axis=0)), source_names
    )
    return bucket.select([*_KEY, "size"]).append_column("uses", uses)


def _greedy_fill(word_counts: np.ndarray, budget: int) -> np.ndarray:
    """Return a mask of the documents selected greedily, in order, to fill the word budget.

    The smallest remaining document is also selected if it brings the total closer to the budget.
    """
    selected = np.zeros(len(word_counts), bool)
    while len(candidates := np.flatnonzero(~selected & (word_counts <= budget))):
        batch = candidates[np.cumsum(word_counts[candidates]) <= budget]
        selected[batch] = True
        budget -= word_counts[batch].sum()
    if len(
        overflow_candidates := np.flatnonzero(~selected & (word_counts < 2 * budget))
    ):
        selected[overflow_candidates[word_counts[overflow_candidates].argmin()]] = True
    return selected
