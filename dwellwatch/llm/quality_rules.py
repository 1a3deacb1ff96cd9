"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The rules and the cutoff grid are fixed in advance, so all labelled documents serve as a holdout.
If each of d rules rejects at most k of a stratum's n good documents, then together they reject more
than a fraction p of unseen good documents with probability at most P(Binomial(n, p) < d(k + 1)). This
exact bound holds under any dependence between rules (Tukey, "Statistically equivalent blocks",
1947), and a Bonferroni correction extends it to all strata. It also covers every looser cutoff,
so the best certified cutoff can be selected without weakening the guarantee.

The texts are scanned once. Calibration shuffles histograms, whose size does not grow with stratum size.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.sql import ROWS_BEFORE_CURRENT, aggregate, literal, over
from dwellwatch.llm.batches import make_text_udf
from dwellwatch.llm.corpus import resolve_quality_labels
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

# Reject documents that are too short or more than half repetition. Requires no labels.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each rule is a ratio from 0 to 1, where higher values indicate lower quality.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}

GRID_STEPS = 200

_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RiskConfig:
    """Calibration settings: with probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.

    Within that limit, each rejected good document must be offset by `cost` rejected bad ones. A pseudocount
    of 0.5 is added to each cutoff's holdout false rejections, so that a single bad outlier does not set a cutoff.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    cost: float = 20.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def count_signals(text: bytes) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` values for one text."""

    def count_chars(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = np.fromiter(map(trigram_counts.get, trigrams), np.int64) > 1
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool)))
    return (
        len(words),
        len(text.decode(errors="replace")) - count_chars(string.whitespace.encode()),
        count_chars(_SYMBOLS),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
        count_chars(string.ascii_uppercase.encode()),
        count_chars(string.digits.encode()),
    )


def compute_quality_signals(
    documents: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return `doc_id`, `stratum`, the `COUNT_COLUMNS` and `base_failed` for each row.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_symbols` counts
    `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words`
    counts words covered by a trigram that occurs more than once in the text.
    """
    fields = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    count_udf = make_text_udf(
        lambda texts: list(map(count_signals, texts)), f"STRUCT<{fields}>"
    )
    counts = documents.select(
        "doc_id", F.col(stratum_col).alias("stratum"), count_udf("text").alias("counts")
    )
    return counts.select("doc_id", "stratum", "counts.*").selectExpr(
        "*", f"{BASE_RULE} AS base_failed"
    )


def allowed_rejections(n: int, rate: float, level: float) -> int:
    """Return the largest k with P(Binomial(n, rate) <= k) <= level, or -1 if none. `level` must be at most 0.5."""
    # Terms more than 40 standard deviations below the mean underflow a float.
    min_k = max(0, int(n * rate - 40 * math.sqrt(n * rate)))
    log_binom_coeff = (
        math.lgamma(n + 1) - math.lgamma(min_k + 1) - math.lgamma(n - min_k + 1)
    )
    log_first_term = (
        log_binom_coeff + min_k * math.log(rate) + (n - min_k) * math.log1p(-rate)
    )
    k = np.arange(min_k, math.ceil(n * rate))
    log_pmf = np.cumsum(
        [log_first_term, *np.log((n - k) / (k + 1) * rate / (1 - rate))]
    )
    return (
        min_k
        - 1
        + int(np.count_nonzero(np.logaddexp.accumulate(log_pmf) <= math.log(level)))
    )


def allowed_rejections_per_rule(n: int, n_rules: int, rate: float, level: float) -> int:
    """Return how many of `n` good documents each rule may reject, or -1 if `n` is too small to certify any cutoff.

    The combined false rejection rate then exceeds `rate` with probability at most `level`.
    """
    return (allowed_rejections(n, rate, level) + 1) // n_rules - 1


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    risk: RiskConfig = RiskConfig(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Select the best cutoffs, returning `stratum, rule, cutoff, n_good, n_allowed, good_rejected, bad_rejected`.

    `labels` has `doc_id, quality`. The guarantee applies to documents that pass the base rule and share
    the labelled data's distribution. A rule is omitted where no cutoff has a positive gain, or where the
    stratum has too few good documents to certify one (under about 220 with the defaults and four strata).
    Extra columns in either table are ignored, and rules cannot reference a column named `good`.
    """
    holdout = (
        signals.drop("good")
        .where("NOT base_failed")
        .join(resolve_quality_labels(labels), "doc_id")
        .distinct()
    )
    histogram = checkpoint(
        aggregate(
            holdout.selectExpr(
                "stratum", "good", f"explode({_grid_steps_expr(rules)}) AS (rule, step)"
            ),
            ("stratum", "rule", "step"),
            "count_if(good) AS good",
            "count_if(NOT good) AS bad",
        )
    )
    level = (1 - risk.confidence) / max(
        1, histogram.select("stratum").distinct().count()
    )

    @F.arrow_udf("BIGINT")
    def rejection_limit_udf(sizes: pa.Array) -> pa.Array:
        limits = {
            n: allowed_rejections_per_rule(n, len(rules), risk.false_rejection, level)
            for n in sizes.unique().to_pylist()
        }
        return pa.array(map(limits.get, sizes.to_pylist()), pa.int64())

    keys = ("stratum", "rule")
    gain_expr = f"bad_rejected - {risk.cost}D * (good_rejected + 0.5D)"
    # All cutoffs up to the next observed step reject the same documents; the midpoint maximises the margin.
    candidates = histogram.selectExpr(
        *keys,
        f"(step + lag(step) {over(keys, ['step DESC'])} - 1) div 2 / {GRID_STEPS} AS cutoff",
        f"sum(good) {over(keys)} AS n_good",
        f"sum(good) {over(keys, ['step DESC'], ROWS_BEFORE_CURRENT)} AS good_rejected",
        f"sum(bad) {over(keys, ['step DESC'], ROWS_BEFORE_CURRENT)} AS bad_rejected",
    ).withColumns(
        {"n_allowed": rejection_limit_udf("n_good"), "gain": F.expr(gain_expr)}
    )
    best_expr = "max_by(struct(cutoff, n_good, n_allowed, good_rejected, bad_rejected), struct(gain, cutoff)) AS best"
    return aggregate(
        candidates.where("good_rejected <= n_allowed AND gain > 0"), keys, best_expr
    ).select(*keys, "best.*")


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add `failed_rules` (the rules whose ratio exceeds the stratum's cutoff) and `kept`.

    Existing columns with these names are replaced; all other columns and all rows are preserved. Null ratios pass.
    """
    limit_expr = f"struct(rule, round(cutoff * {GRID_STEPS}))"
    limits = aggregate(
        cutoffs,
        ["stratum AS calibrated"],
        f"map_from_entries(collect_list({limit_expr})) AS limits",
    )
    failed_rules_expr = "map_keys(map_filter(steps, (rule, step) -> step > try_element_at(limits, rule)))"
    binned = signals.drop("failed_rules", "kept").selectExpr(
        "struct(*) AS original", f"{_grid_steps_expr(rules)} AS steps"
    )
    return (
        binned.join(
            prepare_lookup(limits), F.expr("original.stratum <=> calibrated"), "left"
        )
        .selectExpr("original.*", f"{failed_rules_expr} AS failed_rules")
        .selectExpr("*", "NOT base_failed AND size(failed_rules) = 0 AS kept")
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskConfig = RiskConfig(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the `compute_quality_signals` columns, `failed_rules` and `kept`, using cutoffs calibrated on `labels`.

    Null and empty texts have no words and fail the base rule; long texts are not truncated. Null is
    its own stratum. Strata without enough labels use only the base rule. Calibration ignores null labels
    and ids. Duplicate rows are preserved in the output but deduplicated in the holdout, and ties
    go to the looser cutoff. Other columns are ignored; empty input gives empty output.
    """
    signals = checkpoint(compute_quality_signals(documents, stratum_col))
    return apply_cutoffs(
        signals, calibrate_cutoffs(signals, labels, risk, rules), rules
    )


def _grid_steps_expr(rules: Mapping[str, str]) -> str:
    """Build a SQL map from each rule name to its ratio, rounded up to a grid step."""
    step_template = f"least(ceil(coalesce({{}}, 0) * {GRID_STEPS}), {GRID_STEPS})"
    return f"map({', '.join(f'{literal(name)}, {step_template.format(ratio)}' for name, ratio in rules.items())})"
