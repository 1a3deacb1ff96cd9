"""Finding license notices in texts by diagonal voting, with built-in functions only.

Every run of `gram_words` words of a text is joined by its hash to the places where templates have
it. A hit votes for a diagonal: its position in the text minus its position in the template. A
verbatim copy puts all votes on one diagonal, and each inserted or dropped word moves the rest to a
neighbouring one. Diagonals therefore join their strongest neighbour, and the span that results is
verified against the template by its edit distance in words.

The corpus is read once, and only hits are shuffled. No group is larger than one document's hits.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    aggregate,
    literal,
    over,
)
from dwellwatch.llm.corpus import ascii_lower, literal_table
from dwellwatch.llm.license_texts import TEMPLATES, Template

# Digits, small letters and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# In a shorter template every word matters ("version 2"), so it must stand verbatim.
MIN_NOTICE_WORDS = 12

# Bounds the broadcast table of template positions.
MAX_TEMPLATE_WORDS = 500_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_FIRST_SYMBOL = 0x10000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Per document: `doc_id, n_words, spans, labels, score`.

    Each span has its `first_word` (from 0), `n_words`, `template` (an index into `templates`),
    `label` and `score`: one minus its edits per template word. Of notices that overlap, such as
    two versions of a license, the best fit stays. `labels` are the spans' sorted distinct labels,
    and `score` is their highest, or 0.

    A null text is empty and has no span; long texts are scanned whole. Rows equal in `doc_id` and
    `text` give one row, null ids included. Other columns are ignored; no rows give no rows.
    """
    shapes = _encode_templates(documents, templates, gram_words, min_similarity)
    bands = _merge_diagonals(
        _collect_diagonal_votes(documents, shapes, gram_words), gram_words
    )
    spans = _flag_best_matches(_with_edit_distance(bands, shapes, gram_words))
    span = "struct(first_word, end_word - first_word AS n_words, template, label, 1 - edits / length AS score)"
    return aggregate(
        spans,
        _DOCUMENT_COLUMNS,
        f"sort_array(collect_list({span}) FILTER (WHERE best)) AS spans",
    ).selectExpr(
        "doc_id",
        "n_words",
        "spans",
        "sort_array(array_distinct(spans.label)) AS labels",
        "coalesce(array_max(spans.score), 0D) AS score",
    )


def _encode_templates(
    documents: DataFrame,
    templates: Sequence[Template],
    gram_words: int,
    min_similarity: float,
) -> DataFrame:
    """Each template's words, the edits it tolerates, and its spelling with one character per word."""
    rows = []
    for number, (label, text) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        if len(words) < gram_words:
            raise ValueError(f"the template {text!r} has fewer than {gram_words} words")
        symbol = {
            word: chr(_FIRST_SYMBOL + at)
            for at, word in enumerate(dict.fromkeys(words))
        }
        slack = (
            len(words) - math.ceil(len(words) * min_similarity)
            if len(words) >= MIN_NOTICE_WORDS
            else 0
        )
        spelling = "".join(map(symbol.get, words))
        rows.append(
            {
                "template": number,
                "label": label,
                "words": words,
                "slack": slack,
                "spelling": spelling,
            }
        )
    if sum(len(row["words"]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_WORDS} words; scan for them in several runs"
        )
    schema = (
        "template INT, label STRING, words ARRAY<STRING>, slack INT, spelling STRING"
    )
    return literal_table(documents.sparkSession, rows, schema)


def _ngrams_expr(gram_words: int) -> str:
    """The gram that starts at each of `words`. The last few are padded with nulls."""
    return f"arrays_zip({', '.join(f'slice(words, {skip + 1}, size(words))' for skip in range(gram_words))})"


def _collect_diagonal_votes(
    documents: DataFrame, shapes: DataFrame, gram_words: int
) -> DataFrame:
    """The template positions that vote for each diagonal, and one row without a template per document."""
    places = shapes.selectExpr(
        "template",
        "slack",
        "size(words) AS length",
        f"posexplode({_ngrams_expr(gram_words)}) AS (place, wanted)",
    ).where(f"place <= length - {gram_words}")
    # A leading null word matches nothing and carries the document through, even if nothing else does.
    words = f"regexp_extract_all({ascii_lower('text')}, {literal(WORD_PATTERN)}, 0)"
    grams = (
        documents.selectExpr("doc_id", "coalesce(text, '') AS text")
        .selectExpr(
            "doc_id",
            "xxhash64(text) AS text_hash",
            f"concat(array(NULL), {words}) AS words",
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "size(words) - 1L AS n_words",
            f"posexplode({_ngrams_expr(gram_words)})",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "pos - 1L AS at",
            "col AS gram",
            "if(pos > 0, xxhash64(col), NULL) AS gram_hash",
        )
    )
    hits = grams.join(
        F.broadcast(places), F.expr("gram_hash = xxhash64(wanted)"), "left"
    )
    return aggregate(
        hits.where("at < 0 OR wanted = gram"),
        (*_DOCUMENT_COLUMNS, "template", "length", "slack", "at - place AS diagonal"),
        "collect_set(place) AS places",
    ).repartition("doc_id", "text_hash")


def _merge_diagonals(diagonals: DataFrame, gram_words: int) -> DataFrame:
    """Bands of the diagonals around a strongest one, no further from it than the tolerated edits.

    A band's span runs from its hit of the lowest template position to that of the highest. Where two
    diagonals have that hit, the one with more votes close to it counts; the other is a stray phrase.
    """
    nearby = over(
        (*_DOCUMENT_COLUMNS, "template"),
        ["diagonal / (slack + 0.5D)"],
        "RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING",
    )
    banded = diagonals.selectExpr("*", "size(places) AS votes").selectExpr(
        "*",
        f"""if(votes = length - {gram_words - 1}, diagonal, max_by(diagonal, struct(votes, -diagonal)) {nearby})
            AS band""",
        "array_min(places) AS lowest",
        "array_max(places) AS highest",
    )
    support = (
        f"size(filter(places, place -> abs(place - {{}}) < {MIN_NOTICE_WORDS})), votes"
    )
    return aggregate(
        banded,
        (*_DOCUMENT_COLUMNS, "template", "length", "slack", "band"),
        f"max_by(diagonal + lowest, struct(-lowest, {support.format('lowest')}, diagonal)) AS first_word",
        f"""max_by(diagonal + highest, struct(highest, {support.format('highest')}, -diagonal)) + {gram_words}
            AS end_word""",
        "flatten(collect_list(transform(places, place -> struct(diagonal + place AS at, place AS place)))) AS hits",
    ).where(f"template IS NULL OR size(hits) * {gram_words} >= length - slack")


def _with_edit_distance(
    bands: DataFrame, shapes: DataFrame, gram_words: int
) -> DataFrame:
    """Add each span's `edits`. Its words that lie in no matching gram count as changed."""
    matched = f"""flatten(transform(hits, hit -> transform(sequence(0, {gram_words - 1}), step ->
        struct(hit.at + step AS at, substr(spelling, hit.place + step + 1, 1) AS symbol))))"""
    within = f"filter({matched}, word -> word.at >= first_word AND word.at < end_word)"
    spelled = """concat_ws('', zip_with(matched, concat(array(NULL), matched), (word, prior) ->
        if(word.at = prior.at, '', repeat(' ', coalesce(CAST(word.at - prior.at - 1 AS INT), 0)) || word.symbol)))"""
    return (
        bands.join(
            F.broadcast(shapes.select("template", "label", "spelling")),
            "template",
            "left",
        )
        .selectExpr("*", f"sort_array({within}) AS matched")
        .selectExpr(
            "* EXCEPT (hits, matched, spelling)",
            f"levenshtein({spelled}, spelling) AS edits",
        )
        .where("template IS NULL OR edits <= slack")
    )


def _flag_best_matches(spans: DataFrame) -> DataFrame:
    """Add `best`: true for phrases, and for the notice that explains most among overlapping ones."""
    kind = (*_DOCUMENT_COLUMNS, "is_notice")
    order = ("first_word", "template", "band")
    fit = "length - 2 * edits"
    return (
        spans.selectExpr("*", f"length >= {MIN_NOTICE_WORDS} AS is_notice")
        .selectExpr(
            "*",
            f"first_word >= max(end_word) {over(kind, order, ROWS_BEFORE_CURRENT)} AS apart",
        )
        .selectExpr(
            "*", f"count_if(apart) {over(kind, order, ROWS_THROUGH_CURRENT)} AS island"
        )
        .selectExpr(
            "*",
            f"NOT is_notice OR {fit} = max({fit}) {over((*kind, 'island'))} AS best",
        )
    )
