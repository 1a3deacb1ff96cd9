"""Tests for license scanning against a brute-force search and for fuzzy matching of edited notices."""

import random
import re

import pytest

from dwellwatch.llm.license_texts import BASE_PHRASES, MIT_GRANT, NOTICES, Template
from dwellwatch.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    compute_reference_edit_distance,
    documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def collect_spans(spark, texts, **options) -> list[list[dict]]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [spans for _, spans in collect_sorted(scanned_df, "doc_id", "spans")]


def test_finds_every_phrase_occurrence(spark):
    rng = random.Random(1)
    fragments = [
        "under the",
        "MIT",
        "license",
        "Apache-License,",
        "version 2.0",
        "cc by",
        "CC_BY_NC",
        "nc",
    ]
    fragments += ["licenseé", "\n"]
    texts = (
        [" ".join(rng.choices(fragments, k=200)) for _ in range(30)]
        + EDGE_CASE_TEXTS
        + ["cc by nc " * 3000]
    )
    phrases = [words_of(phrase.text) for phrase in BASE_PHRASES]
    spans_by_doc = collect_spans(spark, texts, templates=BASE_PHRASES)
    assert {span["label"] for spans in spans_by_doc for span in spans} == {
        "mit",
        "apache-2",
        "cc-by-nc",
    }
    for words, spans in zip(map(words_of, texts), spans_by_doc, strict=True):
        expected = [
            (i, n)
            for i in range(len(words))
            for n, p in enumerate(phrases)
            if words[i : i + len(p)] == p
        ]
        assert [(span["first_word"], span["template"]) for span in spans] == expected


def test_edited_notice_yields_one_span_scored_by_edit_distance(spark):
    grant_words = words_of(MIT_GRANT)
    edited_words = [
        *grant_words[:10],
        "kindly",
        "also",
        *grant_words[10:30],
        "changed",
        *grant_words[31:50],
        *grant_words[53:],
    ]
    reordered_words = [
        word
        for i in reversed(range(0, len(grant_words), 6))
        for word in grant_words[i : i + 6]
    ]
    variants = (edited_words, edited_words * 2, grant_words[:40], reordered_words)
    texts = [f"{prose(1, 40)} {' '.join(words)} of the software" for words in variants]
    edited_spans, repeated_spans, truncated_spans, reordered_spans = collect_spans(
        spark, texts
    )
    assert [
        (span["label"], span["first_word"], span["n_words"]) for span in edited_spans
    ] == [("mit", 40, len(edited_words))]
    assert edited_spans[0]["score"] == pytest.approx(1 - 6 / len(grant_words))
    assert [span["first_word"] for span in repeated_spans] == [
        40,
        40 + len(edited_words),
    ]
    assert truncated_spans == reordered_spans == []


def test_randomly_edited_notice_scores_match_reference_edit_distance(spark):
    rng = random.Random(1)
    grant_words = words_of(MIT_GRANT)

    def apply_random_edits(edit_rate: float) -> list[str]:
        """Randomly delete, replace or insert after every fourth word, leaving all other words in intact n-grams."""
        edits = (
            [[], ["zz"], [word, "zz"], ["zz", "zz"]] if i % 4 == 3 else [[word]]
            for i, word in enumerate(grant_words)
        )
        fragments = (
            rng.choice(candidates) if rng.random() < edit_rate else [word]
            for word, candidates in zip(grant_words[:-3], edits)
        )
        return sum(fragments, []) + grant_words[-3:]

    variants = [apply_random_edits(step / 60) for step in range(80)]
    similarities = [
        1 - compute_reference_edit_distance(words, grant_words) / len(grant_words)
        for words in variants
    ]
    assert 5 < sum(similarity < 0.8 for similarity in similarities) < 60
    spans_by_doc = collect_spans(
        spark, [f"{prose(1, 9)} {' '.join(words)} zz" for words in variants]
    )
    expected = [
        [(9, len(words), pytest.approx(s))] * (s >= 0.8)
        for words, s in zip(variants, similarities)
    ]
    assert [
        [(span["first_word"], span["n_words"], span["score"]) for span in spans]
        for spans in spans_by_doc
    ] == expected


def test_keeps_only_best_match_among_similar_notices(spark):
    spans_by_doc = collect_spans(
        spark, [notice.text for notice in NOTICES], templates=NOTICES
    )
    assert [
        [(span["label"], span["score"]) for span in spans] for spans in spans_by_doc
    ] == [[(n.label, 1)] for n in NOTICES]


def test_short_phrase_requires_exact_match(spark):
    assert collect_spans(spark, ["GNU General Public License, version 9"]) == [[]]


def test_handles_edge_case_rows(spark):
    long_text = f"{prose(1, 100_000)} CC BY-NC"
    rows = [
        (1, None),
        *[(2, "all rights reserved")] * 2,
        (2, "cc by"),
        (None, "cc by nc"),
        (3, long_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "n_words", "spans")
    )
    assert collect_sorted(scanned_df, "doc_id", "n_words", "labels", "score") == [
        (1, 0, [], 0),
        (2, 2, [], 0),
        (2, 3, ["all-rights-reserved"], 1),
        (3, 100_003, ["cc-by-nc"], 1),
        (None, 3, ["cc-by-nc"], 1),
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [Template("mit", "MIT license")])
