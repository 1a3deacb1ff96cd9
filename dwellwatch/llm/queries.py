"""Query entry points for the text operators. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.functions.sql import literal
from dwellwatch.llm import (
    chat,
    classifier,
    collocations,
    decontamination,
    licenses,
    main_text,
    mixing,
    pieces,
    quality_rules,
    simhash,
    spelling,
    substrings,
)
from dwellwatch.llm.corpus import literal_table, read_table
from dwellwatch.llm.license_texts import BASE_PHRASES
from dwellwatch.llm.urls import apply_url_rules
from dwellwatch.sources.scratch import broadcast_if_small

# Host, path and verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Hold out a third of the labels from training to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its base phrase matches."""
    base_spans_expr = (
        f"filter(spans, span -> span.template < {len(BASE_PHRASES)}) AS base"
    )
    return (
        licenses.scan_licenses(read_table(spark, data_dir, "documents"))
        .selectExpr("*", base_spans_expr)
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS BIGINT) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from `URL_RULES`. Hosts are matched as they appear in the URL."""
    rows = (dict(zip(("host", "path", "verdict"), rule)) for rule in URL_RULES)
    rules = literal_table(spark, rows, "host STRING, path STRING, verdict STRING")
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, bare_hosts=False
    ).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the rules, with cutoffs calibrated per language."""
    evaluated = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = classifier.train_quality_model(
        documents,
        read_table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_CONDITION})"),
    )
    scored = classifier.score_quality(documents, model)
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return pieces.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    extracted = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning each document's removed word count and a digest of its retained words."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    retained_words_expr = (
        f"trim(regexp_replace(coalesce(text, ''), {literal(r'\s{2,}|[\t-\r]')}, ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({retained_words_expr}, 256) AS kept_sha256",
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training windows and compute digests of the turns and targets recovered from them."""
    return chat.compute_conversation_digests(
        chat.format_conversations(read_table(spark, data_dir, "conversations"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched items, maximum overlap scores and excerpt word count."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = ("score", "question_overlap", "answer_overlap")
    return decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS BIGINT) AS n_items",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',') AS items",
        *(f"coalesce(array_max(leaks.{name}), 0D) AS {name}" for name in metrics),
        "excerpt_words",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent spelling, any much more common form at edit distance 1, and the root of its group."""
    return spelling.group_variants(
        spelling.extract_words(read_table(spark, data_dir, "documents"))
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 phrases of two to four words per language, ranked by the Dice coefficient of their parts."""
    counts = collocations.count_phrases(read_table(spark, data_dir, "documents"))
    return collocations.top_phrases(collocations.score_phrases(counts))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with round-robin source weights 5, 2 and 1."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    mix = mixing.mix_sources(documents, mixing.round_robin_weights(5, 2, 1))
    targets = broadcast_if_small(mix.sources.withColumnRenamed("source", "name"))
    return mix.documents.join(targets, F.expr("source <=> name")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(uses) AS taken",
        "source",
        "size(uses) AS n_copies",
    )
