"""Test SimHash fingerprints, the anchor join and connected components against brute-force implementations."""

import random
from itertools import combinations

import pytest
import xxhash

from dwellwatch.llm.components import connected_components
from dwellwatch.llm.queries import near_duplicates
from dwellwatch.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    collect_sorted,
    prose,
    table,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "max_distance, code_bits", [(2, 64), (1, 64), (3, 16), (2, 32)]
)
def test_anchor_join_finds_each_similar_pair_once(spark, max_distance, code_bits):
    rng = random.Random(max_distance)
    values = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        values |= {centre, *(centre ^ 1 << bit for bit in range(64))}
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            for _ in range(40)
        }
    fingerprints_df = table(
        spark, "fingerprint BIGINT", [(signed(value),) for value in values] * 2
    )
    expected_pairs = (
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    assert collect_sorted(
        find_similar_pairs(fingerprints_df, max_distance, code_bits)
    ) == sort_rows(sorted(map(signed, pair)) for pair in expected_pairs)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(-60, 0)]
        + [(999, node) for node in range(500, 700)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(220)
    ] + [(2**63 - 1, -(2**63))] * 2
    roots = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, "one BIGINT, other BIGINT", edges)
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark):
    words = prose(1, 600).split()
    overlapping_texts = [" ".join(words[i : i + 500]) for i in range(0, 40, 2)]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        "TWO words",
        prose(2, 70_000),
        *[prose(3, 80)] * 20,
        prose(4, 80),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = compute_reference_components(range(len(texts)), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 2
        for node, root in roots.items()
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[-1])]
    groups_df = group_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (node, signed(fingerprints[node]), root) for node, root in roots.items()
    ]
    assert collect_sorted(groups_df) == sort_rows(
        [*expected, expected[0], (None, *expected[-1][1:])]
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c = (prose(seed, 60) for seed in range(3))
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (3, b),
        (3, b),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, a.upper()), (3, b), (7, None), (None, c)]
    assert collect_sorted(deduplicated_df, "doc_id", "text", "root") == [
        (*row, "root") for row in expected
    ]


@pytest.mark.parametrize("options", [{"code_bits": 63}, {"max_distance": 5}])
def test_rejects_unsupported_code_bits_or_max_distance(spark, options):
    with pytest.raises(ValueError):
        find_similar_pairs(table(spark, "fingerprint BIGINT", []), **options)


def test_query_formats_fingerprints_as_sixteen_hex_digits(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, *(prose(seed, 30) for seed in range(60))]))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(doc_id, f"{plain_fingerprint(text):016x}") for doc_id, text in rows]
    assert (
        collect_sorted(near_duplicates(spark, str(tmp_path)), "doc_id", "fingerprint")
        == expected
    )
