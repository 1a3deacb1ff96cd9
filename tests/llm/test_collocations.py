"""Tests for phrase counting and scoring, using brute-force counts as a reference. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellwatch.llm import collocations
from dwellwatch.llm.collocations import count_phrases, score_phrases, top_phrases
from dwellwatch.llm.multikey import Suffixes, find_frequent_prefixes
from dwellwatch.llm.parcels import (
    encode_suffix_metadata,
    serialize_suffixes,
    deserialize_suffixes,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted,
    prose,
    table,
    with_conflicting_columns,
)

TEXTS_SCHEMA = "lang STRING, text STRING"
COUNTS_SCHEMA = "lang STRING, phrase STRING, n_words INT, times BIGINT"
WEIGHTED_SEQUENCES_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 3)),
    min_size=1,
)


def count_phrases_brute_force(rows, max_words: int, min_count: int) -> list[tuple]:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = [word.decode() for word in re.findall(rb"[^ \t]+", clause)]
            counts.update((lang, "", 0) for _ in words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + size]), size)
                    for i in range(len(words) - size + 1)
                )
    return sort_rows(
        (*key, count)
        for key, count in counts.items()
        if count >= min_count or not key[2]
    )


def create_counts_df(spark, **counts_by_lang: dict[str, int]):
    rows = (
        (lang, p, len(p.split()), count)
        for lang, counts in counts_by_lang.items()
        for p, count in counts.items()
    )
    return table(spark, COUNTS_SCHEMA, rows)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(WEIGHTED_SEQUENCES_STRATEGY, WEIGHTED_SEQUENCES_STRATEGY, st.integers(1, 6))
def test_multikey_sort_returns_exactly_the_frequent_and_cross_partition_prefixes(
    first_group, second_group, min_count
):
    sequences, weights = zip(*first_group, *second_group)
    # Mark suffixes starting with token 0 as sharing that prefix with suffixes in other partitions.
    suffix_fields = (
        sum(sequences, []),
        list(map(len, sequences)),
        weights,
        [int(suffix[0] == 0) for suffix in sequences],
    )
    levels = find_frequent_prefixes(
        Suffixes(*map(np.array, suffix_fields)),
        np.array([len(first_group), len(second_group)]),
        min_count,
    )
    actual = [
        ((i < len(first_group), *sequences[i][:size]), n)
        for size, level in enumerate(levels)
        for i, n in zip(*level)
    ]
    counts = Counter()
    for i, suffix in enumerate(sequences):
        counts.update(
            {
                (i < len(first_group), *suffix[:size]): weights[i]
                for size in range(len(suffix) + 1)
            }
        )
    assert sorted(actual) == sorted(
        (key, n) for key, n in counts.items() if n >= min_count or key[1:] in [(), (0,)]
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.sampled_from([1, 4, 100]), st.data())
def test_suffix_serialization_round_trips(max_words, data):
    vocabulary = [b"7", b"A\n", b"\xff\x00", b"word"]
    words_strategy = st.lists(
        st.sampled_from(vocabulary), min_size=1, max_size=max_words
    )
    suffix_strategy = st.tuples(
        st.integers(0, 2),
        words_strategy,
        st.sampled_from([1, 1, 2, 2**40]),
        st.sampled_from([0, max_words]),
    )
    partition_ids, sequences, counts, split_depths = zip(
        *sorted(data.draw(st.lists(suffix_strategy, min_size=1)))
    )
    tokens = np.array(
        [
            [*map(vocabulary.index, row), *[-1] * (max_words - len(row))]
            for row in sequences
        ]
    )
    metadata = encode_suffix_metadata(
        np.int8(list(map(len, sequences))),
        np.array(counts),
        np.int8(split_depths),
        max_words,
    )
    _, batch_starts, batch_ids = np.unique(
        partition_ids, return_index=True, return_inverse=True
    )

    decoded, decoded_vocabulary, decoded_batch_ids = deserialize_suffixes(
        serialize_suffixes(tokens, metadata, batch_starts, pa.array(vocabulary)),
        max_words,
    )
    assert decoded_vocabulary.take(decoded.tokens).to_pylist() == sum(sequences, [])
    assert list(zip(decoded_batch_ids, *decoded[1:])) == list(
        zip(batch_ids, map(len, sequences), counts, split_depths)
    )


@pytest.mark.parametrize(
    "max_words, route_suffixes", [(4, 250_000), (4, 300), (6, 8), (1, 50)]
)
def test_counts_match_brute_force_regardless_of_partitioning(
    spark, max_words, route_suffixes
):
    rng = random.Random(route_suffixes)
    fragments = [
        "Of the",
        "of THE\tday",
        "la la la la la",
        "é",
        "É",
        "x,",
        "y.\r\n",
        "",
        *prose(1, 60).split(),
    ]
    rows = [
        (
            rng.choice(["en", "en", "d e", "", None]),
            " ".join(rng.choices(fragments, k=90)),
        )
        for _ in range(120)
    ]
    texts_df = table(spark, TEXTS_SCHEMA, rows).repartition(5)
    assert collect_sorted(
        count_phrases(texts_df, max_words, 3, route_suffixes)
    ) == count_phrases_brute_force(rows, max_words, 3)


@pytest.mark.parametrize(
    "text",
    ["'of the ' || id", "'all rights are reserved here'"],
    ids=["pair", "passage"],
)
def test_skewed_prefixes_are_split_across_partitions(spark, text):
    texts_df = spark.range(60_000, numPartitions=12).selectExpr(
        "'en' AS lang", f"{text} AS text"
    )
    routing = collocations._Routing.measure(texts_df, 4, 2000)
    batches = texts_df.mapInArrow(
        routing.parcels, collocations._SUFFIX_BATCH_SCHEMA
    ).toArrow()
    suffixes, _, batch_ids = deserialize_suffixes(
        batches["suffixes"].combine_chunks(), 4
    )
    partition_ids = batches["route"].to_numpy()[batch_ids]
    row_counts = np.bincount(partition_ids)
    occurrences = np.bincount(partition_ids, suffixes.times)
    assert row_counts.max() < 3000 and occurrences.max() <= occurrences.sum() / 12


def test_suffix_sampling_is_uniform_regardless_of_word_length():
    texts = [b"", b"a bb\t ccc, d", b"", b" .", b"e" * 5000]
    rng = np.random.default_rng(0)
    all_suffixes = sorted(
        (row, suffix.split())
        for row, suffix in collocations._sample_suffixes(texts, 2, 1, rng)
    )
    assert all_suffixes == [
        (1, [b"a", b"bb"]),
        (1, [b"bb", b"ccc"]),
        (1, [b"ccc"]),
        (1, [b"d"]),
        (4, [texts[4]]),
    ]
    sample = collocations._sample_suffixes([b"a." + b"b" * 200] * 10_000, 2, 0.1, rng)
    assert list(Counter(suffix for _, suffix in sample).values()) == pytest.approx(
        [1000, 1000], rel=0.1
    )


def test_words_do_not_collide_with_codes_when_dictionary_is_full(spark):
    ascii_pairs = [
        chr(first) + chr(second) for first in range(128) for second in range(128)
    ]
    rows = [
        (
            "en",
            " ".join([*ascii_pairs, *(f"word{i}" for i in range(12_000)), "long" * 20]),
        )
    ] * 2
    texts_df = table(spark, TEXTS_SCHEMA, rows)
    assert (
        len(collocations._Routing.measure(texts_df, 2, 64).coded)
        == len(set(collocations._SINGLE_BYTE_CODES))
        > 9000
    )
    assert collect_sorted(
        count_phrases(texts_df, 2, 2, route_suffixes=128)
    ) == count_phrases_brute_force(rows, 2, 2)


def test_scores_match_hand_computed_values(spark):
    english_counts = {
        "": 999,
        "new": 100,
        "york": 50,
        "city": 70,
        "new york": 50,
        "york city": 49,
        "new york city": 39,
    }
    # "a b c d" subsumes "a b c", which still subsumes "a b" despite being dropped itself.
    nested_counts = {
        "": 500,
        **dict.fromkeys("abcd", 100),
        "a b": 50,
        "b c": 60,
        "c d": 90,
        "a b c": 40,
        "b c d": 41,
    }
    scored_df = score_phrases(
        create_counts_df(spark, en=english_counts, xx=nested_counts | {"a b c d": 32})
    )
    assert collect_sorted(top_phrases(scored_df, 3)) == [
        ("en", 1, "york city", 49, 50, 70, 999, 816_666),
        ("en", 2, "new york", 50, 100, 50, 999, 666_666),
        ("en", 3, "new york city", 39, 100, 49, 999, 523_489),
        ("xx", 1, "c d", 90, 100, 100, 500, 900_000),
        ("xx", 2, "b c", 60, 100, 100, 500, 600_000),
        ("xx", 3, "a b c d", 32, 100, 41, 500, 453_900),
    ]


def test_large_counts_are_exact_and_ties_break_deterministically(spark):
    max_long = 2**63 - 1
    large_counts = dict.fromkeys(["", "a", "b", "c", "a b"], max_long) | {
        "b c": max_long - 1,
        "a b c": max_long - 2,
    }
    tied_counts = {
        "": 9,
        "x": 4,
        "y": 2,
        "～": 2,
        "🛁": 2,
        "x x": 4,
        "y 🛁": 2,
        "y ～": 2,
    }
    assert collect_sorted(
        top_phrases(
            score_phrases(
                with_conflicting_columns(
                    create_counts_df(spark, huge=large_counts, tied=tied_counts),
                    "a",
                    "n",
                )
            )
        )
    ) == [
        ("huge", 1, "a b c", max_long - 2, max_long, max_long - 1, max_long, 999_999),
        ("tied", 1, "x x", 4, 4, 4, 9, 10**6),
        ("tied", 2, "y ～", 2, 2, 2, 9, 10**6),
        ("tied", 3, "y 🛁", 2, 2, 2, 9, 10**6),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (lang, text) for lang in (None, "und", "en", "en") for text in EDGE_CASE_TEXTS
    ]
    rows += [("wordless", "... !"), ("long", prose(1, 700_000))]
    assert collect_sorted(
        count_phrases(
            with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows), "phrase"), 4, 2
        )
    ) == count_phrases_brute_force(rows, 4, 2)
    assert (
        collect_sorted(
            top_phrases(score_phrases(count_phrases(table(spark, TEXTS_SCHEMA, []))))
        )
        == []
    )
