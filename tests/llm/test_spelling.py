"""Test spelling variant groups against pairwise edit distances. All words are synthetic or deliberately misspelt."""

import random
from collections.abc import Mapping
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellwatch.llm import spelling
from dwellwatch.llm.edit_scan import SortedWordLists
from dwellwatch.llm.spelling import group_variants, extract_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    compute_reference_edit_distance,
    documents,
    sort_rows,
    collect_sorted,
    table,
    with_conflicting_columns,
)

WORD_LISTS_STRATEGY = st.sets(
    st.text("ab\0🛁", min_size=1, max_size=5), min_size=1, max_size=40
).map(sorted)


def group_spellings_brute_force(
    counts: Mapping[str, int], dominance: int
) -> list[tuple]:
    neighbours = {
        word: [
            other
            for other in counts
            if compute_reference_edit_distance(word, other) == 1
        ]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def create_occurrences_df(spark, counts: Mapping[str | None, int]):
    return table(spark, "word STRING, times INT", counts.items()).selectExpr(
        "explode(array_repeat(word, times)) word"
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(WORD_LISTS_STRATEGY, WORD_LISTS_STRATEGY, st.integers(1, 7))
def test_scan_finds_exactly_the_neighbours_in_the_same_list(
    first, second, prefix_length
):
    words = first + second
    indices = np.arange(len(first + second))
    matches = SortedWordLists(words, np.array([0, len(first)])).near(
        indices, np.full(len(words), prefix_length)
    )
    assert sorted(zip(*matches)) == [
        (a, b)
        for a, b in product(indices, indices)
        if (a < len(first)) == (b < len(first))
        and compute_reference_edit_distance(words[a], words[b]) == 1
        and words[a][:prefix_length] != words[b][:prefix_length]
    ]


@pytest.mark.parametrize("list_words", [1, 12, 1024])
def test_groups_match_brute_force_for_any_list_size(spark, list_words):
    rng = random.Random(list_words)
    words = ("".join(rng.choices("aab～🛁", k=rng.randint(1, 7))) for _ in range(500))
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 45]) for word in words}
    expected = group_spellings_brute_force(
        {word: n for word, n in counts.items() if n >= 2}, dominance=2
    )
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert (
        collect_sorted(
            group_variants(create_occurrences_df(spark, counts), 1, 2, 2, list_words)
        )
        == expected
    )


def test_groups_match_hand_computed_values(spark):
    counts = {
        "kitchen": 625,
        "kitchem": 125,
        "kichem": 25,
        "kichems": 5,
        "kichez": 6,
        "kitcha": 4,
        "kiche": 900,
    }
    counts |= {"bedroom": 5, "bedroam": 25, "bedrooms": 25, "bderoom": 7}
    assert collect_sorted(group_variants(create_occurrences_df(spark, counts))) == [
        ("bderoom", None, "bderoom", 7, 0, None),
        ("bedroam", None, "bedroam", 25, 1, None),
        ("bedroom", "bedroam", "bedroam", 5, 2, 25),
        ("bedrooms", None, "bedrooms", 25, 1, None),
        ("kichem", "kitchem", "kitchen", 25, 3, 125),
        ("kichems", "kichem", "kitchen", 5, 1, 25),
        ("kichez", None, "kichez", 6, 1, None),
        ("kitchem", "kitchen", "kitchen", 125, 2, 625),
        ("kitchen", None, "kitchen", 625, 1, None),
    ]


def test_list_size_stays_bounded_with_common_prefix_and_suffix(spark):
    vocabulary_df = spark.range(10_000).selectExpr(
        "format_string('preposterous%04dlessness', id) AS word", "5L AS n"
    )
    word_lists_df = spelling._build_sorted_lists(vocabulary_df, 100)
    assert word_lists_df.selectExpr("max(size(words))").first()[0] <= 100
    assert set(
        collect_sorted(
            group_variants(vocabulary_df, min_count=1, list_words=100), "n_near"
        )
    ) == {(4 * 9,)}


def test_handles_edge_case_rows(spark):
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, "Été×2 DON'T"), (None, "Été×2 DON'T")]
    word_rows = collect_sorted(
        extract_words(with_conflicting_columns(documents(spark, texts), "word"))
    )
    assert [word for doc_id, word in word_rows if doc_id == 7] == [
        "elvin",
        "stanbul",
        "ÄÖÜ",
        "ß",
    ]
    assert [word for doc_id, word in word_rows if doc_id is None] == [
        "don",
        "don",
        "t",
        "t",
        "Été×",
        "Été×",
    ]

    long_word = "ab" * 10_000
    words_df = with_conflicting_columns(
        create_occurrences_df(spark, {None: 9, "": 9, long_word: 25, long_word[1:]: 5}),
        "n",
        "form",
        "n_near",
    )
    assert collect_sorted(group_variants(words_df)) == [
        (long_word, None, long_word, 25, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
    ]
    assert collect_sorted(group_variants(create_occurrences_df(spark, {}))) == []


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError):
        group_variants(create_occurrences_df(spark, {}), dominance=1)
