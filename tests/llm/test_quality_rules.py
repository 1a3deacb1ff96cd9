"""Test quality signal counts, the binomial bound, and its false rejection guarantee on unseen documents."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from dwellwatch.llm import quality_rules
from dwellwatch.llm.quality_rules import (
    COUNT_COLUMNS,
    RiskConfig,
    allowed_rejections,
    count_signals,
    evaluate_quality,
)
from tests.llm.texts import junk, collect_sorted, prose, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id BIGINT, lang STRING, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_signal_counts_match_hand_computed_values():
    counts = count_signals("a b c É1\n \na b c É1\n \n#A\u00a0| b c a\r".encode())
    assert dict(zip(COUNT_COLUMNS, counts)) == {
        "n_words": 12,
        "word_chars": 17,
        "n_symbols": 2,
        "n_dup_lines": 1,
        "n_repeat_words": 8,
        "n_lines": 3,
        "n_capitals": 1,
        "n_digits": 2,
    }


@pytest.mark.parametrize("n", [0, 1, 58, 59, 400, 4000])
@pytest.mark.parametrize(
    "rate, level",
    [(Fraction(1, 20), 0.05), (Fraction(1, 100), 0.0025), (Fraction(1, 2), 1e-6)],
)
def test_binomial_bound_matches_exact_arithmetic(n, rate, level):
    hit = rate.numerator
    miss = rate.denominator - rate.numerator
    tails = accumulate(
        math.comb(n, k) * hit**k * miss ** (n - k)
        for k in range(math.ceil(n * rate) + 1)
    )
    limit = Fraction(level) * rate.denominator**n
    assert (
        allowed_rejections(n, float(rate), level)
        == sum(tail <= limit for tail in tails) - 1
    )


def test_binomial_bound_approaches_normal_approximation_for_large_holdout():
    n = 10**10
    assert allowed_rejections(n, 0.01, 0.025) == pytest.approx(
        n * 0.01 - 1.96 * math.sqrt(n * 0.0099), abs=20
    )


@pytest.mark.parametrize("n", [200, 700])
def test_joint_bound_across_rules_holds_and_is_tight(n):
    # Worst case: each document can fail only one rule, so the rules' false rejections add up.
    rng = np.random.default_rng(n)
    n_rules = 5
    n_trials = 2000
    rule_mask = (
        rng.integers(n_rules, size=(n_trials, 1, n)) == np.arange(n_rules)[:, None]
    )
    scores_desc = np.sort(rng.random(rule_mask.shape) * rule_mask)[..., ::-1]
    violation_rates = ((1 - scores_desc).mean(axis=1) > 0.05).mean(axis=0)
    n_allowed = quality_rules.allowed_rejections_per_rule(
        n, n_rules, rate=0.05, level=0.05
    )
    assert (
        n_allowed >= 0
        and violation_rates[n_allowed] <= 0.05 < violation_rates[n_allowed + 1]
    )


def test_calibrates_only_strata_with_enough_good_and_bad_labels(spark):
    sizes = {
        "a": (230, 11),
        "b": (230, 50),
        "one bad": (230, 1),
        "too few good": (200, 50),
    }
    rows = [
        row
        for name, (good, bad) in sizes.items()
        for row in [(name, 0.01, 1)] * good + [(name, 0.5, 0)] * bad
    ]
    schema = (
        "doc_id BIGINT, base_failed BOOLEAN, stratum STRING, share DOUBLE, quality INT"
    )
    signals_df = table(
        spark, schema, ((doc_id, False, *row) for doc_id, row in enumerate(rows))
    )
    rules = dict.fromkeys(quality_rules.RULES, "share")
    cutoffs_df = quality_rules.calibrate_cutoffs(
        signals_df.drop("quality"), signals_df, rules=rules
    )
    assert collect_sorted(cutoffs_df, "stratum", "rule") == [
        (name, rule) for name in "ab" for rule in sorted(rules)
    ]


def test_false_rejection_rate_stays_within_limit_per_stratum(spark):
    # Good shares are uniform up to the stratum's maximum, so a cutoff's true risk is known. Bad shares overlap them.
    rng = random.Random(1)
    max_shares = {f"s{n}": 0.2 + n / 40 for n in range(20)}
    rows = [
        (name, rng.random() * max_share, 1)
        for name, max_share in max_shares.items()
        for _ in range(600)
    ]
    rows += [(name, rng.random(), 0) for name in max_shares for _ in range(600)] + [
        ("few", 0.0, 1),
        ("few", 1.0, 0),
    ] * 20
    schema = (
        "doc_id BIGINT, base_failed BOOLEAN, stratum STRING, share DOUBLE, quality INT"
    )
    signals_df = table(
        spark, schema, ((doc_id, False, *row) for doc_id, row in enumerate(rows))
    )
    cutoffs_df = quality_rules.calibrate_cutoffs(
        signals_df.drop("quality"),
        signals_df,
        RiskConfig(0.1, cost=0),
        {"noise": "share"},
    )
    risks = {
        name: 1 - cutoff / max_shares[name]
        for name, cutoff in collect_sorted(cutoffs_df, "stratum", "cutoff")
    }
    assert risks.keys() == max_shares.keys()
    assert 0.02 < min(risks.values()) and max(risks.values()) <= 0.1
    assert set(collect_sorted(cutoffs_df, "n_allowed")) == {
        (allowed_rejections(600, 0.1, 0.05 / 21),)
    }


def test_cutoffs_match_best_grid_search_gain_despite_conflicting_columns(spark):
    rng = random.Random(2)
    risk_config = RiskConfig(0.1, cost=2)
    rules = {"noise": "share"}
    rows = [(name, rng.betavariate(2, 9), 1) for name in "abc" for _ in range(500)]
    rows += [
        (name, rng.betavariate(3, 4), 0)
        for name, n in zip("abc", (40, 200, 3000))
        for _ in range(n)
    ]
    schema = (
        "doc_id BIGINT, base_failed BOOLEAN, stratum STRING, share DOUBLE, quality INT"
    )
    signals_df = table(
        spark, schema, ((doc_id, False, *row) for doc_id, row in enumerate(rows))
    )
    signals_df = with_conflicting_columns(
        signals_df,
        "good",
        "failed_rules",
        "kept",
        "limits",
        "calibrated",
        "steps",
        "rule",
    )
    evaluated_df = quality_rules.apply_cutoffs(
        signals_df,
        quality_rules.calibrate_cutoffs(signals_df, signals_df, risk_config, rules),
        rules,
    )
    rejected = collect_sorted(
        evaluated_df.where("NOT kept AND limits = 'limits'"), "stratum", "quality"
    )

    def compute_gain(labels: list[int]) -> float:
        is_within_bound = labels.count(1) <= allowed_rejections(500, 0.1, 0.05 / 3)
        return labels.count(0) - 2 * labels.count(1) if is_within_bound else -math.inf

    for name in "abc":
        grid = (
            [
                label
                for stratum, share, label in rows
                if stratum == name and share > step / 200
            ]
            for step in range(200)
        )
        assert (
            compute_gain([label for stratum, label in rejected if stratum == name])
            == max(map(compute_gain, grid))
            > 1
        )


def test_calibrated_rules_reject_unlabelled_low_quality_docs_and_handle_edge_cases(
    spark,
):
    rows = [(n, None, prose(n, 60)) for n in range(700)] + [
        (n, None, junk(n, 60)) for n in range(700, 790)
    ]
    labels = (
        [(n, 1) for n in range(600)]
        + [(n, 0) for n in range(700, 760)]
        + [(1, 1), (2, None), (None, 0)]
    )
    edge_cases = [
        (800, None, None),
        (801, None, ""),
        (802, None, prose(802, 100_000)),
        (803, "rare", junk(3, 60)),
    ]
    edge_cases += [rows[5], (None, None, junk(3, 60))]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, rows + edge_cases), "kept"
        ),
        table(spark, LABELS_SCHEMA, labels),
    )
    results = collect_sorted(
        evaluated_df, "doc_id", "kept", "base_failed", "failed_rules"
    )
    assert [doc_id for doc_id, is_kept, *_ in results if is_kept] == sorted(
        [*range(700), 5, 802, 803]
    )
    assert results[-5:-3] == [(800, False, True, []), (801, False, True, [])]
    assert results[-1] == (None, False, False, ["symbols"])


def test_risk_config_rejects_zero_false_rejection_rate():
    with pytest.raises(ValueError):
        RiskConfig(false_rejection=0)
