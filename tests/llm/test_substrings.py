"""Test recompression consistency, and compare passage deduplication with a brute-force sliding window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellwatch.llm import substrings
from dwellwatch.llm.batches import combine_hashes
from dwellwatch.llm.recompression import recompress, find_window_anchors
from dwellwatch.llm.substrings import deduplicate_passages, remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)

WORDS_STRATEGY = st.lists(st.integers(0, 3) | st.integers(0, 50), max_size=70)


def hash_word_ids(word_ids) -> np.ndarray:
    return combine_hashes(np.array(word_ids, np.uint64), 1)


def get_retained_words(texts: list[str | None], window: int) -> list[list[bytes]]:
    seen, retained = set(), []
    for words in ((text or "").encode().split() for text in texts):
        removed_indices = set()
        for i in range(len(words) - window + 1):
            if (passage := tuple(words[i : i + window])) in seen:
                removed_indices.update(range(i, i + window))
            seen.add(passage)
        retained.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return retained


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(WORDS_STRATEGY, WORDS_STRATEGY.filter(len), WORDS_STRATEGY, st.integers(0, 4))
def test_substring_symbols_are_independent_of_context(
    prefix, substring, suffix, rounds
):
    def get_inner_symbols(words: list[int], start: int) -> list[tuple]:
        symbols = zip(
            *(column.tolist() for column in recompress(hash_word_ids(words), rounds))
        )
        return [
            (symbol, low - start)
            for symbol, low, high in symbols
            if start <= low and high <= start + len(substring)
        ]

    assert get_inner_symbols(
        prefix + substring + suffix, len(prefix)
    ) == get_inner_symbols(substring, 0)


def test_about_seven_windows_share_an_anchor():
    _, anchors = find_window_anchors(hash_word_ids(range(50_000)), 20)
    assert anchors[:-19].min() >= 0
    assert len(set(anchors)) < 50_000 / 6


@pytest.mark.parametrize("window", [1, 8, 20, 50])
def test_passage_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    sources = [prose(seed, 300).split() for seed in range(4)] + [
        ["a"] * 90,
        ["a", "b"] * 60,
        list("abcdefg") * 20,
    ]
    sources += [rng.choices("xy", k=300)]

    def sample_excerpt() -> list[str]:
        source = rng.choice(sources)
        length = rng.choice([window - 1, window, window + 1, 70])
        start = rng.randrange(len(source))
        return (
            source[start : start + length]
            + prose(rng.randrange(10, 10**6), rng.randint(0, 25)).split()
        )

    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            sum((sample_excerpt() for _ in range(3)), [])
        )
        for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS
    actual = collect_sorted(
        remove_repeated_passages(
            documents(spark, rng.sample(list(enumerate(texts)), len(texts))), window
        )
    )
    assert [
        (text or "").encode().split() for _, text, *_ in actual
    ] == get_retained_words(texts, window)
    for (_, text, n_words, n_removed), original in zip(actual, texts):
        assert (
            n_words
            == len((original or "").encode().split())
            == n_removed + len((text or "").encode().split())
        )
        assert n_removed or text == original


def test_detects_passage_overlapping_its_only_duplicate(spark):
    texts = [
        " ".join(f"{period}.{i % period}" for i in range(20 + period))
        for period in range(1, 30)
    ]
    assert set(
        collect_sorted(
            remove_repeated_passages(documents(spark, enumerate(texts))), "n_removed"
        )
    ) == {(20,)}


def test_shared_passage_removal_is_independent_of_partitioning(spark):
    texts = [
        f"{prose(100 + n, n % 30)} {prose(1, 20 + n % 9)} {prose(900 + n, n % 7)}"
        for n in range(400)
    ]
    docs_df = documents(spark, enumerate(texts))
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(16)):
        assert [
            text.encode().split()
            for _, text, *_ in collect_sorted(remove_repeated_passages(partitioned_df))
        ] == get_retained_words(texts, 20)


def test_skewed_anchor_does_not_create_large_group(spark, monkeypatch):
    def record_max_group_size(spans_df):
        max_sizes.append(
            spans_df.where("anchor >= 0")
            .groupBy("anchor")
            .count()
            .selectExpr("max(count)")
            .first()[0]
        )
        return original_func(spans_df)

    max_sizes = []
    original_func = substrings._judge_stretches
    monkeypatch.setattr(substrings, "_judge_stretches", record_max_group_size)
    monkeypatch.setattr(substrings, "_CROWD", 8)
    texts = [
        f"{prose(100 + n, n % 30)} {prose(1, 40)} {prose(900 + n // 2, 30)}"
        for n in range(200)
    ]
    actual = collect_sorted(
        remove_repeated_passages(documents(spark, enumerate(texts)).repartition(16))
    )
    assert [text.encode().split() for _, text, *_ in actual] == get_retained_words(
        texts, 20
    )
    assert 2 <= max_sizes[0] < 8


def test_handles_edge_case_rows(spark):
    a = prose(1, 30)
    b = prose(2, 30)
    long_text = prose(3, 200_000)
    rows = [(-5, a), (-5, a), (None, f"new\n{a}\n\nend"), (1, a), (2, None)]
    rows += [(3, f"{long_text} {b}"), (4, f"x  y {b}"), (5, long_text)]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words")
    assert collect_sorted(
        remove_repeated_passages(docs_df), "doc_id", "n_words", "n_removed"
    ) == [
        (-5, 30, 0),
        (-5, 30, 0),
        (1, 30, 30),
        (2, 0, 0),
        (3, 200_030, 0),
        (4, 32, 30),
        (5, 200_000, 200_000),
        (None, 32, 30),
    ]
    deduplicated_df = deduplicate_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        *rows[:2],
        (2, None),
        rows[5],
        (4, "x  y"),
        (None, "new\nend"),
    ]


def test_keeps_shared_passage_once_across_distinct_texts_with_same_id(spark):
    rows = [(1, f"{prefix} {prose(1, 30)}") for prefix in ("first", "second", "third")]
    assert collect_sorted(
        remove_repeated_passages(documents(spark, rows)), "n_removed"
    ) == [(0,), (30,), (30,)]
