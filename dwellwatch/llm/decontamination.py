"""Benchmark contamination detection in training texts: BM25 retrieval, then a question and answer overlap check.

Benchmark items are indexed by bigram. Every passage of every text queries that index, retrieving all items
that score above their threshold. An item leaks if one passage contains enough of both its question and its
answer. Its threshold is a lower bound on the score of such a passage, so retrieval has no false negatives.

Spark computes the postings; the corpus is then scanned once and never shuffled. A benchmark that is too
large for one index is sharded. Each shard needs its own scan, which keeps only the matches, and these are
joined back to the corpus once.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.sql import aggregate, union_all
from dwellwatch.llm.batches import (
    HashIndex,
    distinct,
    combine_hashes,
    offsets,
    make_text_udf,
    hash_words,
)
from dwellwatch.llm.wand import THRESHOLD, BlockMaxIndex
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

LEAK_TYPE = "STRUCT<item_id BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE, n_words INT>"

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_RESULT_COLUMNS = ("leaks", "excerpt_words")
_WORD_PATTERN = re.compile(r"\w+")
# Unicode blocks of Han characters, which are written without spaces.
_HAN_PATTERN = re.compile(r"[㐀-䶿一-鿿\U00020000-\U0003ffff]")


@dataclass(frozen=True)
class LeakRule:
    """Leak criteria: a passage must match at least `min_overlap` of both an item's question words and answer words.

    A word matches if it is part of an n-gram of `gram_words` words that also occurs in the passage, or of a
    shorter question or answer that occurs there in full. Passages overlap by 50%. Their length is
    `passage_words`, scaled by powers of 4 until it is at least four times the item's length.

    An excerpt is any `excerpt_words` consecutive words of an item. Excerpts are counted but do not determine leaks.
    """

    gram_words: int = 5
    min_overlap: float = 0.8
    excerpt_words: int = 13
    passage_words: int = 256

    def __post_init__(self):
        if not (
            2 <= self.gram_words <= self.excerpt_words and 0 < self.min_overlap <= 1
        ):
            raise ValueError(
                "need 2 <= gram_words <= excerpt_words, and 0 < min_overlap <= 1"
            )
        if self.passage_words < 4 or self.passage_words % 2:
            raise ValueError("a passage needs an even number of words, at least 4")


def normal_words(text: bytes) -> list[str]:
    """Tokenize text into case-folded NFKC words, ignoring punctuation and spacing. Each Han character is a word."""
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return _WORD_PATTERN.findall(
        normalized if normalized.isascii() else _HAN_PATTERN.sub(r" \g<0> ", normalized)
    )


def check_overlap(
    item: list[str], n_question: int, passage: list[str], rule: LeakRule
) -> tuple | None:
    """Return (question overlap, answer overlap, matched word count) if the item leaks into the passage, else None."""
    matched = np.zeros(len(item), bool)
    parts = [(0, n_question), (n_question, len(item))]
    for start, end in [
        (0, len(item)),
        *(part for part in parts if 0 < part[1] - part[0] < rule.gram_words),
    ]:
        size = min(rule.gram_words, end - start)
        ngrams = set(zip(*(passage[offset:] for offset in range(size))))
        for pos in range(start, end - size + 1):
            if tuple(item[pos : pos + size]) in ngrams:
                matched[pos : pos + size] = True
    ratios = [
        float(part.mean()) if len(part) else None
        for part in (matched[:n_question], matched[n_question:])
    ]
    return (
        (*ratios, int(matched.sum()))
        if all(ratio is None or ratio >= rule.min_overlap for ratio in ratios)
        else None
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rule: LeakRule = LeakRule(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Add `leaks` (one `LEAK_TYPE` per item found in `text`) and `excerpt_words` (number of words in excerpts).

    `benchmark` has columns `item_id, text`. If `answer` names a column, `text` is the question. Otherwise each
    item is a completion task whose last third is the answer; items shorter than one n-gram must match in
    full. Each index shard holds about `shard_words` benchmark words, which bounds the data sent to tasks.

    Null and empty texts have no leaks; long texts are not truncated. For each item, the matching passage with
    the highest BM25 score is reported, the earliest on a tie. Every item with at least one word is searched for.
    Duplicate items count once, but identical items with different ids, or a null id, are all reported.
    All document rows are kept, including duplicates. Existing columns with the output names are replaced; all
    others are preserved, including nulls. An empty benchmark matches nothing, and empty input gives empty output.
    """
    results = _search(documents, benchmark, answer, rule, shard_words)
    input_cols = [
        F.col("original")[name].alias(name)
        for name in documents.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    return results.select(
        *input_cols, F.sort_array("leaks").alias("leaks"), "excerpt_words"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rule: LeakRule = LeakRule(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, unchanged."""
    return (
        _search(documents, benchmark, answer, rule, shard_words)
        .where("size(leaks) = 0")
        .select("original.*")
    )


def _search(
    documents: DataFrame,
    benchmark: DataFrame,
    answer: str | None,
    rule: LeakRule,
    shard_words: int,
) -> DataFrame:
    items = _items(benchmark, answer, rule)
    n_items, n_terms = items.selectExpr(
        "count(*)", "coalesce(sum(size(terms)), 0)"
    ).first()
    n_shards = max(1, math.ceil((n_items + n_terms) / shard_words))
    weighted = checkpoint(
        _with_bm25_weights(items, n_items, n_terms / max(n_items, 1), rule)
    )

    def search_shard(shard: int) -> Column:
        searcher = _ShardSearcher(
            weighted.where(f"pmod(item, {n_shards}) = {shard}").toArrow(), rule
        )
        return_type = f"STRUCT<leaks ARRAY<{LEAK_TYPE}>, excerpts ARRAY<INT>>"
        return make_text_udf(searcher.findings, return_type)("original.text")

    rows = documents.selectExpr(
        "struct(*) AS original", "sha2(coalesce(text, ''), 256) AS digest"
    )
    if n_shards == 1:
        results = rows.withColumn("found", search_shard(0)).select(
            "original", "found.*"
        )
    else:
        # Completing each scan releases its index before the next one is built.
        scans = (
            rows.withColumn("found", search_shard(shard)).select("digest", "found.*")
            for shard in range(n_shards)
        )
        hits = union_all(
            *(
                checkpoint(scan.where("size(leaks) + size(excerpts) > 0").distinct())
                for scan in scans
            )
        )
        merge_exprs = (
            f"flatten(collect_list({name})) AS {name}" for name in ("leaks", "excerpts")
        )
        results = rows.join(
            prepare_lookup(aggregate(hits, ["digest"], *merge_exprs)), "digest", "left"
        )
    # Truncate each excerpt at the start of the next to avoid double-counting overlapping words.
    excerpt_lengths = f"transform(starts, (start, number) -> least(get(starts, number + 1) - start, {rule.excerpt_words}))"
    return results.selectExpr("*", "sort_array(excerpts) AS starts").selectExpr(
        "original",
        "coalesce(leaks, array()) AS leaks",
        f"coalesce(aggregate({excerpt_lengths}, 0L, (sum, words) -> sum + words), 0) AS excerpt_words",
    )


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of `size` words."""
    if size == 1:
        return hashes.view(np.int64)
    half_hashes = _hash_ngrams(hashes, size - size // 2).view(np.uint64)
    return combine_hashes(half_hashes[: -(size // 2)], half_hashes[size // 2 :]).view(
        np.int64
    )


def _items(benchmark: DataFrame, answer: str | None, rule: LeakRule) -> DataFrame:
    """Return each distinct item's `words`, question length (`n_question`), `passage_words` and hashed `terms`.

    Terms are bigrams (`term_words` = 2), or unigrams if neither the question nor the answer has two words.
    """

    def extract_terms(size: int) -> Column:
        def hash_terms(texts: list[bytes]) -> list[np.ndarray]:
            return [_hash_ngrams(hash_words(text.split()), size) for text in texts]

        return make_text_udf(hash_terms, "ARRAY<BIGINT>")("words")

    tokenize = make_text_udf(
        lambda texts: list(map(normal_words, texts)), "ARRAY<STRING>"
    )
    answer_words = (
        tokenize(answer) if answer else F.expr("CAST(array() AS ARRAY<STRING>)")
    )
    n_answer = (
        "size(answered)"
        if answer
        else f"IF(size(asked) < {rule.gram_words}, 0, size(asked) div 3)"
    )
    passage_lengths = ", ".join(
        f"{rule.passage_words * 4**exponent}L" for exponent in range(16)
    )
    items = (
        benchmark.select(
            "item_id", tokenize("text").alias("asked"), answer_words.alias("answered")
        )
        .selectExpr(
            "CAST(item_id AS BIGINT)",
            "concat(asked, answered) AS words",
            f"{n_answer} AS n_answer",
        )
        .where("size(words) > 0")
        .selectExpr(
            "xxhash64(*) AS item",
            "item_id",
            "n_answer",
            "size(words) - n_answer AS n_question",
            "least(greatest(n_question, n_answer), 2) AS term_words",
            f"array_min(filter(array({passage_lengths}), length -> length >= 4L * size(words))) AS passage_words",
            "concat_ws(' ', words) AS words",
        )
    )
    return checkpoint(
        items.withColumn(
            "terms",
            F.when(items.term_words == 2, extract_terms(2)).otherwise(extract_terms(1)),
        ).distinct()
    )


def _with_bm25_weights(
    items: DataFrame, n_items: int, mean_terms: float, rule: LeakRule
) -> DataFrame:
    """Add each item's BM25-weighted `postings` and its retrieval `threshold`.

    Matched words form runs, and a run of k words has k - 1 bigrams. Every run is at least one n-gram long,
    except for a short question or answer. This gives the minimum number of matching terms in a leak, and
    summing that many of the item's lowest term weights gives a lower bound on its score.
    """
    term_freqs = aggregate(
        items.selectExpr("item", "size(terms) AS length", "explode(terms) AS term"),
        ("item", "length", "term"),
        "count(*) AS tf",
    )
    doc_freqs = aggregate(term_freqs, ["term"], "count(*) AS df")
    idf = f"ln(1 + ({n_items} - df + 0.5D) / (df + 0.5D))"
    weight = f"{idf} * tf * {K1 + 1}D / (tf + {K1}D * ({1 - B}D + {B}D * try_divide(length, {mean_terms}D)))"
    postings = aggregate(
        term_freqs.join(doc_freqs, "term"),
        ["item"],
        f"collect_list(struct(term, tf, {weight} AS weight)) AS postings",
    )

    min_words = f"floor({rule.min_overlap} * (n_question + n_answer))"
    short_runs = " + ".join(
        f"int({n} BETWEEN 1 AND {rule.gram_words - 1})"
        for n in ("n_question", "n_answer")
    )
    min_terms = (
        f"greatest(1, {min_words} - {min_words} div {rule.gram_words} - ({short_runs}))"
    )
    sorted_weights = "sort_array(flatten(transform(postings, p -> array_repeat(p.weight / p.tf, CAST(p.tf AS INT)))))"
    threshold = f"aggregate(slice({sorted_weights}, 1, CAST({min_terms} AS INT)), 0D, (sum, weight) -> sum + weight)"
    return items.join(postings, "item").selectExpr(
        "* EXCEPT (terms)", f"{threshold} AS threshold"
    )


class _PassageIndex:
    """Inverted index over items that share the same term length and passage length."""

    def __init__(self, items: pa.Table):
        self._term_words, self._passage_words = (
            items[name][0].as_py() for name in ("term_words", "passage_words")
        )
        postings = items["postings"].combine_chunks()
        item_indices = pc.list_parent_indices(postings).to_numpy()
        terms, _, weights = (
            column.to_numpy() for column in postings.flatten().flatten()
        )
        self._units = items["threshold"].to_numpy() / THRESHOLD
        self._index = BlockMaxIndex(
            terms,
            item_indices,
            (weights / self._units[item_indices]).astype(np.int64) + 1,
        )
        self._items = list(
            zip(
                *(
                    items[name].to_pylist()
                    for name in ("item_id", "words", "n_question")
                )
            )
        )

    def retrieve(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, slice, tuple, float]]:
        """Yield (text index, passage slice, item, score) candidates. `starts` holds each text's offset in `hashes`."""
        stride = self._passage_words // 2
        n_terms = len(self._index.terms.keys)
        passage_offsets = offsets(np.diff(starts) // stride + 1)
        row, pos, term = _find_ngrams(
            self._index.terms, hashes, starts, self._term_words
        )
        passages = passage_offsets[row] + np.stack(
            [pos // stride, np.maximum(pos // stride - 1, 0)]
        )
        queries = np.divmod(distinct((passages * n_terms + term).ravel()), n_terms)
        for passage, item, score in sorted(self._index.search(*queries)):
            text_index = np.searchsorted(passage_offsets, passage, side="right") - 1
            start = (passage - passage_offsets[text_index]) * stride
            yield text_index, slice(start, start + self._passage_words), self._items[
                item
            ], score * self._units[item]


class _ShardSearcher:
    """Searches texts against one benchmark shard on the executors."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        groups = items.group_by(["term_words", "passage_words"]).aggregate([])
        filters = (
            (pc.field("term_words") == a) & (pc.field("passage_words") == b)
            for a, b in zip(*groups.columns)
        )
        self._indexes = [
            _PassageIndex(items.filter(group_filter)) for group_filter in filters
        ]
        item_hashes = (
            hash_words(item.split(" ")) for item in items["words"].to_pylist()
        )
        excerpts = (_hash_ngrams(hashes, rule.excerpt_words) for hashes in item_hashes)
        self._excerpts = HashIndex(np.concatenate([np.empty(0, np.int64), *excerpts]))
        self._rule = rule

    def findings(self, texts: list[bytes]) -> list[tuple[list[tuple], list[int]]]:
        """Return each text's leaks and the word offsets at which its excerpts start."""
        text_hashes = [hash_words(normal_words(text)) for text in texts]
        hashes = np.concatenate([np.empty(0, np.uint64), *text_hashes])
        starts = offsets(list(map(len, text_hashes)))
        leaks, words = [{} for _ in texts], {}
        for index in self._indexes:
            for row, passage, item, score in sorted(
                index.retrieve(hashes, starts), key=lambda hit: -hit[-1]
            ):
                if item not in leaks[row]:
                    item_id, item_words, n_question = item
                    words[row] = words.get(row) or normal_words(texts[row])
                    if overlap := check_overlap(
                        item_words.split(" "),
                        n_question,
                        words[row][passage],
                        self._rule,
                    ):
                        leaks[row][item] = (item_id, score, *overlap)
        row, pos, _ = _find_ngrams(
            self._excerpts, hashes, starts, self._rule.excerpt_words
        )
        excerpts = np.split(pos, np.searchsorted(row, np.arange(1, len(texts))))
        return [
            (list(text_leaks.values()), positions.tolist())
            for text_leaks, positions in zip(leaks, excerpts)
        ]


def _find_ngrams(
    index: HashIndex, hashes: np.ndarray, starts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, word offset and id of each indexed n-gram that does not cross a text boundary."""
    pos, ngram_ids = index.find(_hash_ngrams(hashes, size))
    row = np.searchsorted(starts, pos, side="right") - 1
    in_bounds = pos + size <= starts[row + 1]
    return row[in_bounds], (pos - starts[row])[in_bounds], ngram_ids[in_bounds]
