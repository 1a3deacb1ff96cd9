"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
Short blocks cannot be classified reliably, so the second pass labels them from the nearest good or
bad block on each side. Markup is used when available: blocks that `page_parts` identifies as menus,
ads or comments are bad regardless of their text, and the boundaries of a marked article count as good
neighbours. Pages with too few known stop words are classified by length and link density only.

Only splitting the HTML into blocks runs in Python. The rules are SQL expressions over each page's
block array, run in linear time, and need no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dwellwatch.functions.sql import literal, literals
from dwellwatch.llm.batches import make_text_udf
from dwellwatch.llm.html_blocks import split_blocks
from dwellwatch.llm.page_parts import BLOCK_TYPE, REGIONS, UNMARKED

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and any are as at be because been but by can could do for from had has have he her
    his how i if in into is it its more no not of on one or our she so some than that the their them then there these
    they this to was we were what when which while who will with would you
    aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im
    in ist mit nach nicht noch nur oder sich sie sind so über um und vom von vor war werden wie wir wird zu zum zur
    à au aux avec ce ces cette comme d dans de des du elle en est et il ils je l la le les leur mais ne nous on ou par
    pas plus pour qu que qui sa se ses son sont sur un une vous
    a al como con cuando de del el en entre es esta este ha la las le lo los más me no o para pero por que se si sin
    sobre son su sus un una y ya""".split()
)

_GOOD = "'G'"
_NEAR_GOOD = "'N'"
_SHORT = "'S'"
_BAD = "'B'"
_NON_LETTER_PATTERN = literal(r"\P{L}+")


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters; densities are fractions of characters or words.

    Article markup is trusted only if the marked region contains more than `min_article_share` of the
    page's prose, because teasers and bylines are often marked up as articles. Likewise, the page's
    language is treated as known only if more than that share of its prose reaches `low_stop_density`.
    """

    min_article_share: float = 0.2
    max_link_density: float = 0.35
    max_article_link_density: float = 0.75
    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from each `page_id, url, html` row and return `page_id, url, text`.

    The text consists of the good blocks in page order, separated by blank lines. Character references
    are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty HTML and pages without a good block produce an empty string; long pages are not
    truncated. Null ids and URLs pass through, and duplicate rows are preserved. Other columns are
    ignored. Empty input returns an empty result.
    """
    split_udf = make_text_udf(
        lambda htmls: list(map(split_blocks, htmls)), f"ARRAY<{BLOCK_TYPE}>"
    )
    is_prose = f"NOT b.furniture AND b.heading = 0 AND b.link_density <= {rules.max_link_density}"
    region_chars = f"aggregate(blocks, 0L, (sum, b) -> sum + if({is_prose} AND b.region & region = region, length(b.text), 0))"
    trusted_regions = f"filter(regions, r -> r.chars > {rules.min_article_share} * regions[0].chars).region"
    stop_words = f"filter(split(lower(b.text), {_NON_LETTER_PATTERN}), word -> word IN ({literals(sorted(rules.stop_words))}))"
    needs_density = f"NOT b.furniture AND length(b.text) >= {rules.short_length}"
    stop_density = (
        f"IF({needs_density}, size({stop_words}) / size(split(b.text, ' ')), NULL)"
    )
    block_score = f"IF({is_prose}, length(b.text) * (int(density >= {rules.low_stop_density}) - {rules.min_article_share}D), 0)"
    language_score = f"aggregate(zip_with(blocks, densities, (b, density) -> {block_score}), 0D, (sum, vote) -> sum + nvl(vote, 0))"
    classified_pages = (
        pages.select("page_id", "url", split_udf("html").alias("blocks"))
        .selectExpr(
            "*",
            f"transform(array{REGIONS}, region -> struct(region AS region, {region_chars} AS chars)) AS regions",
        )
        .selectExpr(
            "*", f"coalesce(array_max({trusted_regions}), {UNMARKED}) AS article_region"
        )
        .selectExpr("*", f"transform(blocks, b -> {stop_density}) AS densities")
        .selectExpr("*", f"{language_score} > 0 AS is_known")
        .selectExpr(
            "*",
            f"transform(array(is_known), known -> {_initial_labels_expr(rules)})[0] AS labels",
        )
    )
    good_texts = (
        f"zip_with(blocks, labels, (b, label) -> if(label = {_GOOD}, b.text, NULL))"
    )
    return _relabel_by_context(classified_pages).selectExpr(
        "page_id", "url", f"concat_ws('\\n\\n', {good_texts}) AS text"
    )


def _initial_labels_expr(rules: BlockRules) -> str:
    """Build a SQL expression for the context-free block labels, given whether the language is `known`.

    Low stop word density never makes a block bad inside a marked article.
    """
    in_article = f"(b.region & article_region > {UNMARKED})"
    return f"""zip_with(blocks, densities, (b, density) -> CASE
        WHEN b.furniture THEN {_BAD}
        WHEN b.heading = 1 AND ({in_article} OR b.link_density = 0) THEN {_SHORT}
        WHEN b.region & article_region < article_region OR NOT {in_article} AND contains(b.text, '©') THEN {_BAD}
        WHEN b.link_density > if({in_article}, {rules.max_article_link_density}, {rules.max_link_density}) THEN {_BAD}
        WHEN length(b.text) < {rules.short_length} THEN {_SHORT}
        WHEN (density >= {rules.high_stop_density} OR NOT known) AND length(b.text) >= {rules.long_length} THEN {_GOOD}
        WHEN density >= {rules.low_stop_density} OR NOT known OR {in_article} OR b.heading > 0 THEN {_NEAR_GOOD}
        WHEN length(b.text) >= {rules.long_length} AND b.link_density > 0 THEN {_BAD}
        ELSE {_SHORT} END)"""


def _relabel_by_context(classified_pages: DataFrame) -> DataFrame:
    """Resolve every entry in `labels` to good or bad using the neighbouring blocks.

    A block whose neighbours agree takes their label. If they disagree, the block is good when it is
    in a marked article, is near-good, or ends a sentence; a heading takes the label that follows it.
    Near-good blocks are always promoted to good inside a marked article, or when the page has no
    good blocks.
    """
    has_article = f"article_region > {UNMARKED}"
    boundary_label = f"array(if({has_article}, {_GOOD}, {_BAD}))"
    promoted_labels = (
        f"transform(labels, label -> if(label = {_NEAR_GOOD}, {_GOOD}, label))"
    )
    # Blocks outside a marked article, and boilerplate inside it, must not affect the labels of its blocks.
    is_excluded = (
        f"{has_article} AND (b.furniture OR b.region & article_region = {UNMARKED})"
    )
    context_labels = f"zip_with(blocks, labels, (b, label) -> if(label IN ({_GOOD}, {_BAD}) AND NOT ({is_excluded}), label, '?'))"
    # Gaps are the runs of unresolved blocks around resolved labels, so each label fills one gap plus one block.
    fill_template = "flatten(zip_with(gaps, {}, (gap, label) -> array_repeat(label, length(gap) + 1)))"
    sentence_end_pattern = literal(r"""[.!?…:]["'”»)]?$""")
    final_label = f"""CASE
        WHEN x.labels IN ({_GOOD}, {_BAD}) THEN x.labels
        WHEN x.blocks.region & article_region < article_region THEN if(x.following != {_BAD}, x.after, {_BAD})
        WHEN {has_article} AND x.labels = {_NEAR_GOOD} THEN {_GOOD}
        WHEN x.before = x.after THEN x.before
        WHEN {has_article} THEN {_GOOD}
        WHEN x.blocks.heading > 0 THEN x.after
        WHEN x.labels = {_NEAR_GOOD} OR x.blocks.text RLIKE {sentence_end_pattern} THEN {_GOOD}
        ELSE {_BAD} END"""
    block_contexts = (
        "slice(arrays_zip(blocks, labels, before, after, following), 1, size(blocks))"
    )
    return (
        classified_pages.selectExpr(
            "* EXCEPT (labels)",
            f"if(array_contains(labels, {_GOOD}), labels, {promoted_labels}) AS labels",
        )
        .selectExpr("*", f"{context_labels} AS deciding")
        .selectExpr(
            "*",
            "split(concat_ws('', deciding), '[^?]') AS gaps",
            "array_remove(deciding, '?') AS decided",
        )
        .selectExpr(
            "*",
            f"{fill_template.format(f'concat({boundary_label}, decided)')} AS before",
            f"{fill_template.format(f'concat(decided, {boundary_label})')} AS after",
            "slice(labels, 2, size(labels)) AS following",
        )
        .selectExpr(
            "page_id",
            "url",
            "blocks",
            f"transform({block_contexts}, x -> {final_label}) AS labels",
        )
    )
