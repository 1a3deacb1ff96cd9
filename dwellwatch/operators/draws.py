"""Select a few transitions by position from a large dataset without a full sort.

Within each group, transitions are ordered by home and `transition_seq`. Instead of being sorted, they are
counted in blocks of consecutive sequence numbers per home. Running totals of those counts give each block's
offset, which maps a position to a block and a rank within that block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import floor_div
from dwellwatch.functions.sql import aggregate, over
from dwellwatch.operators.ordered import add_window_columns
from dwellwatch.operators.slicing import ensure_sliced
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

_BLOCK_MOVES = 1024


def select_transitions_by_position(
    transitions: DataFrame, positions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the transitions whose `move_no` (1-based position within their group) is listed in `positions`.

    `transition_seq` must be unique per home. Only requested blocks with sequence gaps are sorted.
    """
    block_keys = list(dict.fromkeys([*group_keys, "home_id", "block"]))
    order_by = ["home_id", "block"]
    transitions_with_block = transitions.selectExpr(
        "*", f"{floor_div('transition_seq', _BLOCK_MOVES)} AS block"
    )
    block_counts = aggregate(
        transitions_with_block,
        block_keys,
        "count(*) AS n_held",
        "min(transition_seq) AS first_seq",
        "max(transition_seq) - min(transition_seq) >= count(*) AS has_holes",
    )
    offsets = add_window_columns(
        ensure_sliced(checkpoint(block_counts), group_keys, order_by),
        group_keys,
        order_by,
        totals={"last_no": "n_held"},
    )
    # Binned range join: a block's positions span one or two block-sized bins (`cell`), which serve as the join key.
    bins_expr = f"explode(sequence((last_no - n_held + 1) div {_BLOCK_MOVES}, last_no div {_BLOCK_MOVES})) AS cell"
    candidates = offsets.selectExpr(
        "*", "last_no - n_held AS n_before", bins_expr
    ).join(
        positions.selectExpr("*", f"move_no div {_BLOCK_MOVES} AS cell"),
        [*group_keys, "cell"],
    )
    requested_blocks = aggregate(
        candidates.where("move_no > n_before AND move_no <= last_no"),
        [*block_keys, "n_before", "first_seq", "has_holes"],
        "collect_list(int(move_no - n_before)) AS ranks",
    )
    rank_expr = "int(transition_seq - first_seq + 1)"
    return (
        transitions_with_block.join(prepare_lookup(requested_blocks), block_keys)
        .where(f"has_holes OR array_contains(ranks, {rank_expr})")
        .selectExpr("* EXCEPT (ranks)", "IF(has_holes, ranks, NULL) AS ranks")
        .selectExpr(
            "*",
            f"IF(has_holes, row_number() {over(block_keys, ['transition_seq'])}, {rank_expr}) AS rank",
        )
        .where("NOT has_holes OR array_contains(ranks, rank)")
        .selectExpr(*transitions.columns, "n_before + rank AS move_no")
    )
