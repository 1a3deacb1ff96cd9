"""Test quota allocation against brute force and source mixes against their targets, using synthetic documents."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellwatch.llm.mixing import mix_sources, weights_by_name, round_robin_weights
from dwellwatch.llm.quota_flow import allocate_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
PATTERNS_STRATEGY = (
    st.sets(st.sampled_from("abc"), min_size=1, max_size=2).map(sorted).map(tuple)
)


def count_words_by_source(mix) -> dict:
    return dict(collect_sorted(mix.copies().groupBy("used_for").sum("size")))


@settings(deadline=None, database=None, derandomize=True, max_examples=120)
@given(
    st.dictionaries(PATTERNS_STRATEGY, st.integers(0, 2), max_size=3),
    st.tuples(*[st.integers(0, 4)] * 3),
)
def test_allocation_maximizes_quota_fill_and_minimizes_repetition(pools, quotas):
    quotas, arcs = dict(zip("abc", quotas)), [
        (pattern, source) for pattern in pools for source in pattern
    ]

    def score_allocation(amounts) -> tuple | None:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if all(outflow[p] <= 2 * pools[p] for p in pools) and all(
            inflow[s] <= quotas[s] for s in quotas
        ):
            return sum(amounts), -sum(
                (word / pools[p]) ** 2
                for p in pools
                for word in range(1, outflow[p] + 1)
            )
        return None

    flows = allocate_words(pools, quotas, max_passes=2)
    best_score = max(
        filter(
            None,
            map(
                score_allocation,
                product(*(range(quotas[source] + 1) for _, source in arcs)),
            ),
        )
    )
    assert (
        score_allocation([flows[pattern][source] for pattern, source in arcs])
        == best_score
    )


def test_allocation_reroutes_through_overlapping_pools_to_avoid_repetition():
    pools = {("a", "b"): 160, ("b", "c"): 160, ("a",): 160}
    assert allocate_words(pools, dict.fromkeys("abc", 160), 3) == {
        ("a", "b"): {"a": 0, "b": 160},
        ("b", "c"): {"b": 0, "c": 160},
        ("a",): {"a": 160},
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 15, "c": 300, None: 300, "e": 3}
    weights = weights_by_name({"a": 5, "b": 2, "c": 1, None: 2})
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        ((0, source, "w " * size) for source, size in sizes.items()),
    )
    targets = collect_sorted(
        mix_sources(docs_df, weights, total_words=165).sources, "source", "target"
    )
    assert dict(targets) == {"a": 30, "b": 45, "c": 30, None: 60, "e": 0}


def test_assigns_weights_in_sort_order_with_many_sources(slicing_spark):
    df = slicing_spark.range(600).selectExpr(
        "id AS doc_id", "nullif('site ' || id, 'site 7') AS source", "'w' text"
    )
    mix = mix_sources(df, round_robin_weights(2, 1, 0))
    assert [
        copies
        for _, copies in collect_sorted(
            mix.documents.selectExpr("source", "size(uses)")
        )
    ] == [2, 1, 0] * 200


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus in which one source has two thirds of the documents."""
    rng = random.Random(1)
    sources = rng.choices(["books", "code", "web", None], [1, 6, 20, 3], k=3000)
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        ((n, source, "w " * rng.randint(1, 200)) for n, source in enumerate(sources)),
    )


@pytest.mark.parametrize("bucket_documents", [5000, 100])
def test_sources_approximate_targets_and_repeat_documents_evenly(
    corpus, bucket_documents
):
    mix = mix_sources(
        corpus, round_robin_weights(5, 2, 1), bucket_documents=bucket_documents
    )
    targets, sizes = (
        dict(collect_sorted(mix.sources, "source", name))
        for name in ("target", "source_size")
    )
    remaining = sum(sizes.values()) - 3 * sizes["books"] - 3 * sizes[None]
    expected = {
        "books": 3 * sizes["books"],
        None: 3 * sizes[None],
        "code": remaining * 2 / 3,
        "web": remaining / 3,
    }
    assert targets == pytest.approx(expected) and count_words_by_source(
        mix
    ) == pytest.approx(targets, rel=0.005)
    copy_counts = set(collect_sorted(mix.documents.selectExpr("source", "size(uses)")))
    assert copy_counts == {
        ("books", 3),
        (None, 3),
        ("code", 1),
        ("code", 2),
        ("web", 0),
        ("web", 1),
    }


def test_mix_depends_on_seed_but_not_row_order(corpus):
    def sample_mix(df, seed: int) -> list[tuple]:
        return collect_sorted(
            mix_sources(df, "pow(source_size, 0.3)", seed=seed).documents,
            "doc_id",
            "uses",
        )

    assert (
        sample_mix(corpus, 1)
        == sample_mix(corpus.repartition(7), 1)
        != sample_mix(corpus, 2)
    )


def test_overlapping_sources_share_documents_within_copy_limit(spark, monkeypatch):
    tag_lists = (
        [["web"]] * 300
        + [["news", "web", "news"]] * 100
        + [["law", "tax"]] * 50
        + [[], None]
    )
    tagged_rows = ((*row, "w " * 10) for row in enumerate(tag_lists))
    docs_df = table(
        spark, "doc_id BIGINT, tags ARRAY<STRING>, text STRING", tagged_rows
    )
    mix = mix_sources(
        docs_df,
        weights_by_name({"web": 3, "news": 2, "law": 1, "tax": 1}),
        "tags",
        total_words=7000,
    )
    # Law and tax each target 1,000 words from the same 500. Documents tagged both web and news all go to news.
    assert count_words_by_source(mix) == {
        "web": 3000,
        "news": 2000,
        "law": 1000,
        "tax": 500,
    }
    assert dict(
        collect_sorted(mix.sources, "source", "routed")
    ) == count_words_by_source(mix)
    usage_counts = Counter(
        tuple(uses) for _, uses in collect_sorted(mix.documents, "doc_id", "uses")
    )
    assert usage_counts == {
        ("web",): 300,
        ("news", "news"): 100,
        ("law", "law", "tax"): 50,
        (): 2,
    }
    monkeypatch.setattr("dwellwatch.llm.mixing.MAX_NETWORK_ARCS", 2)
    with pytest.raises(ValueError, match="overlap in over 2"):
        mix_sources(docs_df, "1", "tags")


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, 'a "b"', text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, "", "word " * 300_000)
    ]
    rows += [
        (21, "wordless", None),
        (None, None, "twice over"),
        (None, None, "twice over"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "size", "uses", "pattern", "used_for"
    )
    mix = mix_sources(docs_df, round_robin_weights(1), total_words=10**9)
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, _, text in rows]
    actual = collect_sorted(
        mix.documents.selectExpr("doc_id", "size", "size(uses)", "pattern", "`a.b`")
    )
    assert actual == [
        (doc_id, size, 3 if size else 0, "pattern", "a.b") for doc_id, size in sizes
    ]
    assert count_words_by_source(mix)[None] == 12
    assert (
        collect_sorted(
            mix_sources(
                table(spark, DOCUMENTS_SCHEMA, []), round_robin_weights(1)
            ).copies()
        )
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs_df, weights_by_name({"": -1}))
