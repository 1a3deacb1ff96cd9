"""Tests for retrieval against exhaustive scoring and detection of injected leaks. All benchmark items are synthetic."""

import math
import random

import numpy as np
import pytest

from dwellwatch.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    normal_words,
)
from dwellwatch.llm.wand import THRESHOLD, BlockMaxIndex
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def collect_leaks(spark, texts, benchmark_df, **options) -> list[list[dict]]:
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df, **options)
    return [leaks for _, leaks in collect_sorted(leaks_df, "doc_id", "leaks")]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_search_returns_exactly_the_scores_at_or_above_threshold(block_size):
    rng = np.random.default_rng(block_size)
    term_mask = rng.random((60, 300)) < np.linspace(0.05, 0.7, 60)[:, None]
    weights = term_mask * (
        1 + (rng.random(term_mask.shape) ** 4 * THRESHOLD / 2).astype(np.int64)
    )
    weights[0, 0] = THRESHOLD
    query_mask = rng.random((200, 60)) < rng.random((200, 1)) / 3
    query_mask[0] = np.arange(60) == 0
    index = BlockMaxIndex(*np.nonzero(weights), weights[weights > 0], block_size)
    scores = query_mask @ weights
    expected = [
        (query, item, scores[query, item])
        for query, item in zip(*np.nonzero(scores >= THRESHOLD))
    ]
    assert 100 < len(expected) < scores.size / 4
    assert sorted(index.search(*np.nonzero(query_mask))) == expected


def has_leak_brute_force(
    item_words: list[str], doc_words: list[str], passage_words: int
) -> bool:
    """Check for a leak by substring-matching each of the item's n-grams against every passage."""
    question_len = (
        len(item_words)
        if len(item_words) < 5
        else len(item_words) - len(item_words) // 3
    )
    parts = [
        part
        for part in (range(question_len), range(question_len, len(item_words)))
        if part
    ]
    ngram_spans = [range(i, i + 5) for i in range(len(item_words) - 4)] + [
        part for part in parts if len(part) < 5
    ]
    while passage_words < 4 * len(item_words):
        passage_words *= 4
    for start in range(0, len(doc_words), passage_words // 2):
        passage = f" {' '.join(doc_words[start : start + passage_words])} "
        matched_positions = {
            i
            for span in ngram_spans
            if f" {' '.join(item_words[span.start : span.stop])} " in passage
            for i in span
        }
        if all(
            5 * len(matched_positions.intersection(part)) >= 4 * len(part)
            for part in parts
        ):
            return True
    return False


@pytest.mark.parametrize("shard_words, passage_words", [(10**6, 256), (500, 16)])
def test_leaks_and_excerpts_match_brute_force(spark, shard_words, passage_words):
    rng = random.Random(1)
    items = [
        prose(seed, size).split()
        for seed, size in enumerate([*range(1, 16), *range(16, 90, 5), 300])
    ]
    items += [["la", "di"] * 9, items[20][5:] + items[21]]

    def perturb_item(item: list[str]) -> str:
        excerpt = item[rng.choice([0, 0, 2]) :][: rng.choice([13, 20, 999, 999, 999])]
        return " ".join(
            rng.choices([word, "oops", f"{word} {prose(77, 40)}"], [50, 1, 0.3])[0]
            for word in excerpt
        )

    def count_excerpt_words(words: list[str]) -> int:
        return len(
            {
                i + n
                for i in range(len(words))
                if tuple(words[i : i + 13]) in excerpts
                for n in range(13)
            }
        )

    seeds = range(100, 300)
    texts = [
        f"{prose(n, rng.randint(0, 300))} {perturb_item(rng.choice(items))} {prose(n + 500, n % 9)}"
        for n in seeds
    ]
    texts += texts[:9]
    excerpts = {
        tuple(item[i : i + 13]) for item in items for i in range(len(item) - 12)
    }
    expected = [
        (
            doc_id,
            [
                n
                for n, item in enumerate(items)
                if has_leak_brute_force(item, words, passage_words)
            ],
            count_excerpt_words(words),
        )
        for doc_id, words in enumerate(map(str.split, texts))
    ]
    assert 50 < sum(len(leaks) for _, leaks, _ in expected) < 180
    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    rule = LeakRule(passage_words=passage_words)
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark_df,
        rule=rule,
        shard_words=shard_words,
    )
    assert (
        collect_sorted(leaks_df, "doc_id", "leaks.item_id", "excerpt_words") == expected
    )


def test_common_phrases_and_shared_instruction_are_not_leaks(spark):
    instruction = "Read the following question with care and then answer it in a single short sentence only:"
    generic_question = "Which of the following is to make the president of the United States sign at the end of the day?"
    items = [(-1, generic_question, prose(1, 12))]
    items += [
        (n, f"{instruction} {prose(n, 4)}", prose(n + 5000, 6)) for n in range(2, 2002)
    ]
    benchmark_df = table(spark, f"{ITEMS_SCHEMA}, solution STRING", items)
    unrelated_text = "Which of the following is cake? Say at the end of the day. The president of the United States likes pie."
    docs_df = documents(
        spark,
        enumerate(
            [unrelated_text, f"{instruction} Is it raining?", " ".join(items[7][1:])]
        ),
    )
    actual = collect_sorted(
        find_leaks(docs_df, benchmark_df, "solution"),
        "doc_id",
        "leaks.item_id",
        "excerpt_words",
    )
    assert actual == [(0, [], 0), (1, [], 16), (2, [items[7][0]], 26)]


def test_very_short_items_require_exact_phrase_matches(spark):
    texts = [
        "Q: Capital of Zorblat? A: Quux.",
        "Capital of Zorblat? No idea.",
        "Quux, Zorblat capital",
        "Grib is flob",
    ]
    benchmark_df = table(
        spark,
        f"{ITEMS_SCHEMA}, solution STRING",
        [(1, "Capital of Zorblat?", "Quux"), (2, "grib", "flob")],
    )
    leaks_by_doc = collect_leaks(spark, texts, benchmark_df, answer="solution")
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_by_doc] == [
        [1],
        [],
        [],
        [2],
    ]


def test_short_item_requires_both_question_and_answer(spark):
    question = "How many moons does the planet Zorblat have?"
    benchmark_df = table(
        spark, f"{ITEMS_SCHEMA}, solution STRING", [(7, question, "Eleven")]
    )
    texts = [
        "Quiz: HOW many moons—does the\nplanet Ｚorblat have? Think first. It has eleven!",
        "How many moons does the planet Zorblat have? Nobody knows.",
        "Eleven moons have many planet the Zorblat does how.",
    ]
    # With a single benchmark item, each of the question's seven bigrams has a weight equal to its IDF.
    expected_leak = {
        "item_id": 7,
        "score": pytest.approx(7 * math.log(4 / 3)),
        "question_overlap": 1,
        "answer_overlap": 1,
    }
    assert collect_leaks(spark, texts, benchmark_df, answer="solution") == [
        [expected_leak | {"n_words": 9}],
        [],
        [],
    ]


def test_tokenization_ignores_case_punctuation_and_unicode_form():
    assert normal_words("Straße, ﬁn-de  e\u0301té!".encode()) == [
        "strasse",
        "fin",
        "de",
        "été",
    ]


def test_detects_item_without_spaces_within_sentence(spark):
    item = "蓝色的猫每天早上在屋顶上数七只鸽子"
    texts = [f"有人说{item}然后睡觉。", "屋顶上的鸽子每天早上看见七只蓝色的猫。"]
    leaks_by_doc = collect_leaks(spark, texts, table(spark, ITEMS_SCHEMA, [(1, item)]))
    assert [[leak["n_words"] for leak in leaks] for leaks in leaks_by_doc] == [
        [len(item)],
        [],
    ]


def test_handles_edge_case_rows(spark):
    item = prose(1, 30)
    edge_case_items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "words two"),
    ]
    benchmark_df = table(spark, ITEMS_SCHEMA, edge_case_items)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{prose(2, 200_000)} {item}"),
        (None, item),
        (None, item),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "leaks")
    actual = collect_sorted(
        find_leaks(docs_df, with_conflicting_columns(benchmark_df, "answer")),
        "doc_id",
        "leaks.item_id",
    )
    assert [item_ids for _, item_ids in actual] == [[]] * len(EDGE_CASE_TEXTS) + [
        [None, 1, 2]
    ] * 3
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == rows[:-3]


def test_empty_benchmark_yields_no_leaks(spark):
    assert collect_leaks(spark, [prose(1, 30)], table(spark, ITEMS_SCHEMA, [])) == [[]]
