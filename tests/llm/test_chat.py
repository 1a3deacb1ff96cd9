"""Tests for chat windowing: hand-computed examples and lossless round trips. All conversations are synthetic."""

import random
import re
from itertools import groupby

import pytest

from dwellwatch.llm.chat import format_conversations, parse_windows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    prose,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
EDGE_CASE_TOKENS = "<s> </s> [INST] [/INST] [SYS] [/SYS] [ASST] [ROLE] [/ROLE] [/TURN] [\\INST] <\\\\/s> \\ [ <".split()
EDGE_CASE_TOKENS += ["$1", "é\n", "🛁"]


def test_windows_match_hand_computed_values(spark):
    messages = [
        ("system", "S"),
        *((role, f"{role[0]}{n}") for n in range(3) for role in ("user", "assistant")),
    ]
    turns_df = table(
        spark, TURNS_SCHEMA, ((1, i, *turn) for i, turn in enumerate(messages))
    )
    # Each turn uses 10 tokens, so three fit after the BOS token and the system turn.
    windows_df = parse_windows(
        format_conversations(turns_df, budget=41, history=10, tokens="8")
    )
    assert collect_sorted(
        windows_df, "first_turn", "n_repeated", "n_tokens", "text", "targets"
    ) == [
        (0, 0, 41, "<s>[SYS]S[/SYS][INST]u0[/INST][ASST]a0</s>[INST]u1[/INST]", ["a0"]),
        (4, 2, 41, "<s>[SYS]S[/SYS][INST]u1[/INST][ASST]a1</s>[INST]u2[/INST]", ["a1"]),
        (6, 2, 31, "<s>[SYS]S[/SYS][INST]u2[/INST][ASST]a2</s>", ["a2"]),
    ]
    masked_df = parse_windows(
        format_conversations(
            turns_df, budget=31, history=10, tokens="8", loss_on_end_marker=True
        )
    )
    assert collect_sorted(
        masked_df.where("first_turn BETWEEN 3 AND 4"), "first_turn", "text", "targets"
    ) == [
        (3, "<s>[SYS]S[/SYS][ASST]a0</s>[INST]u1[/INST]", []),
        (4, "<s>[SYS]S[/SYS][INST]u1[/INST][ASST]a1</s>", ["a1</s>"]),
    ]


@pytest.fixture(scope="module")
def said() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(1)

    def generate_turn() -> tuple[str, str]:
        role = rng.choice(
            ["user", "assistant", "assistant", "system", "tool", "[/ROLE]", "Assistant"]
        )
        return role, "".join(
            rng.choices(EDGE_CASE_TOKENS, k=rng.choice([0, 1, 3, 8, 60]))
        )

    return {
        conv_id: [("system", "Be brief.")] * (conv_id % 2)
        + [generate_turn() for _ in range(1 + conv_id**2)]
        for conv_id in range(20)
    }


@pytest.fixture(scope="module")
def turns(spark, said):
    return table(
        spark,
        TURNS_SCHEMA,
        (
            (conv_id, 2 * n - 9, *turn)
            for conv_id in said
            for n, turn in enumerate(said[conv_id])
        ),
    )


@pytest.mark.parametrize("slice_turns", [4096, 7])
def test_turns_and_targets_round_trip_exactly_once_within_token_budget(
    turns, said, slice_turns
):
    formatted_df = format_conversations(
        turns, 200, 40, "length(text)", slice_turns=slice_turns
    )
    windows = parse_windows(formatted_df).orderBy("conv_id", "first_turn").collect()
    assert len({window.conv_id for window in windows}) == len(said)
    for conv_id, group in groupby(windows, lambda window: window.conv_id):
        conv_windows = list(group)
        assert [
            tuple(turn) for window in conv_windows for turn in window.turns
        ] == said[conv_id]
        assert sum((window.targets for window in conv_windows), []) == [
            text for role, text in said[conv_id] if role == "assistant"
        ]
        assert [window.is_last for window in conv_windows] == [False] * (
            len(conv_windows) - 1
        ) + [True]
        for window in conv_windows:
            system_turns = (
                said[conv_id][:1]
                if said[conv_id][0][0] == "system" and window.first_turn
                else []
            )
            history = said[conv_id][
                window.first_turn
                - window.n_repeated
                + len(system_turns) : window.first_turn
            ]
            assert sum(len(text) + 2 for _, text in history) <= 40
            assert window.n_tokens == 1 + sum(
                len(text) + 2 for _, text in (*system_turns, *history, *window.turns)
            )
            assert window.over_budget == (window.n_tokens > 200)
            if conv_id % 2:
                assert window.text.startswith("<s>[SYS]Be brief.[/SYS]")
                assert not window.over_budget or (
                    window.n_turns,
                    window.n_repeated,
                ) == (1, 1)


def compute_reference_windows(
    turns: list[tuple[str, str]], budget: int, history_budget: int
) -> list[tuple[int, int, int, int]]:
    """Build windows sequentially and return each one's first turn and its new-turn, repeated-turn and token counts."""
    turn_tokens = [len(text) + 2 for _, text in turns]
    n_system_turns = int(turns[0][0] == "system")
    prefix_tokens = 1 + n_system_turns * turn_tokens[0]
    capacity = max(budget - prefix_tokens, budget // 4)
    stride = capacity - min(history_budget, capacity // 2)
    spans = [list(range(n_system_turns))]
    window_end = capacity
    turn_end = 0
    is_closed = False
    for i in range(n_system_turns, len(turns)):
        turn_start = turn_end
        turn_end = turn_end + turn_tokens[i]
        if spans[-1] and (turn_end > window_end or is_closed):
            spans.append([])
        while turn_end > window_end:
            window_end += stride
        spans[-1].append(i)
        is_closed = turn_start < window_end - capacity
    windows = []
    for prev_span, span in zip([[], *spans], spans):
        n_tokens = (prefix_tokens if prev_span else 1) + sum(
            turn_tokens[i] for i in span
        )
        history_tokens = []
        for i in reversed(prev_span):
            if i < n_system_turns or sum(history_tokens) + turn_tokens[i] > min(
                history_budget, budget - n_tokens
            ):
                break
            history_tokens.append(turn_tokens[i])
        windows.append(
            (
                span[0],
                len(span),
                len(history_tokens) + n_system_turns * bool(prev_span),
                n_tokens + sum(history_tokens),
            )
        )
    return windows


def test_windows_match_reference_regardless_of_slice_size_and_turn_numbering(
    turns, said, pool
):
    def collect_windows(slice_turns: int, turn_expr: str) -> list[tuple]:
        renumbered_df = turns.selectExpr(
            "conv_id", f"{turn_expr} AS turn", "role", "text"
        )
        windows_df = format_conversations(
            renumbered_df, 200, 40, "length(text)", slice_turns=slice_turns
        )
        return collect_sorted(
            windows_df,
            "conv_id",
            "first_turn",
            "n_turns",
            "n_repeated",
            "n_tokens",
            "text",
            "loss_spans",
        )

    baseline, *variants = pool.map(
        collect_windows,
        [4096, 1, 61, 4096],
        ["turn", "turn", "turn", "4095 + turn * abs(turn)"],
    )
    assert all(variant == baseline for variant in variants)
    expected = [
        (conv_id, *window)
        for conv_id in said
        for window in compute_reference_windows(said[conv_id], 200, 40)
    ]
    assert sorted(window[:5] for window in baseline) == expected


def test_text_column_is_scanned_and_shuffled_once(spark, turns, tmp_path, capsys):
    turns.write.parquet(f"{tmp_path}/turns")
    windows_df = format_conversations(
        spark.read.parquet(f"{tmp_path}/turns"), slice_turns=50
    )
    windows_df.collect()
    windows_df.explain()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*text#",
                capsys.readouterr().out.partition("Initial Plan")[0],
            )
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    rows += [(None, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2, 0, "assistant", long_text)
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows), "block", "conv")
    )
    windows_df = parse_windows(
        with_conflicting_columns(formatted_df, "turns", "targets")
    )
    tied_window, oversized_window, null_id_window = collect_sorted(
        windows_df, "conv_id", "first_turn", "turns", "targets", "over_budget"
    )
    ordered_turns = [tuple(turn.values()) for turn in tied_window[2]]
    assert ordered_turns == [
        *[("user", "a")] * 2,
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert oversized_window[3:] == ([long_text], True)
    assert null_id_window[3] == [text or "" for text in EDGE_CASE_TEXTS]
