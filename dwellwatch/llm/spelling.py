"""Map rare spelling variants to a much more frequent word at edit distance 1.

Neighbors are found by scanning sorted blocks of the vocabulary (see `edit_scan`), which Spark distributes.
A block holds the words of a given length and those one character shorter, and covers edits within a range
of positions, initially the whole word. Oversized blocks are split by halving that range, since two words
one edit apart can differ in one half only if they match in the other. A single-position block is bounded by
the alphabet size, so no prefix or suffix becomes a hot key, and each pair is found exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwellwatch.functions.sql import aggregate, literal, union_all
from dwellwatch.llm.batches import iter_chunk_slices, offsets, find_run_starts
from dwellwatch.llm.corpus import ascii_lower
from dwellwatch.llm.edit_scan import SortedWordLists
from dwellwatch.session import get_parallelism
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Shared by all words in a block. Edits fall within positions [low, high) of the longer word.
_BLOCKING_KEY = ["longest", "low", "high", "outside"]
_AFFIX_EXPR = "left(word, low) || right(word, longest - high) AS outside"
# Words per vectorized scan, sized to fit the CPU cache.
_WORDS_PER_BATCH = 30_000


def extract_words(documents: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Tokenize `text` into one `doc_id, word` row per maximal run of `letters`, lowercasing A-Z.

    Null and empty texts produce no rows, and long texts are not truncated. Null ids pass through,
    duplicate rows produce duplicate words, and other columns are ignored.
    """
    words_expr = (
        f"regexp_extract_all({ascii_lower('text')}, {literal(f'[{letters}]+')}, 0)"
    )
    return documents.selectExpr("doc_id", f"explode({words_expr}) AS word")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    list_words: int = 1024,
) -> DataFrame:
    """Group spelling variants, returning `word, form, root, n, n_near, form_n` for each distinct `word`.

    Only words with at least `min_length` code points and `min_count` occurrences (`n`) are included. `n_near`
    counts a word's neighbors: those exactly one code point insertion, deletion or substitution away. The most
    frequent neighbor is the word's `form` if its count (`form_n`) is at least `dominance` times `n`; otherwise
    both are null. `root` is `form` resolved transitively. `list_words` sets the block size and does not affect
    the result.

    Frequency ties are broken by code point order. Null and empty words are dropped, and long words are not
    truncated. Every input row counts as an occurrence, including duplicates. Other columns are ignored, and
    empty input gives empty output.
    """
    if min(min_length, min_count, dominance - 1, list_words) < 1:
        raise ValueError(
            "the dominance must be at least 2, and the other limits at least 1"
        )
    word_counts = aggregate(
        occurrences.where(f"length(word) >= {min_length}"), ["word"], "count(*) AS n"
    )
    vocabulary = checkpoint(word_counts.where(f"n >= {min_count}"))
    schema = "word STRING, n BIGINT, n_near BIGINT, best STRING, best_n BIGINT"
    words = aggregate(
        union_all(
            _build_sorted_lists(vocabulary, list_words).mapInArrow(_scan, schema),
            vocabulary,
        ),
        ["word", "n"],
        "coalesce(sum(n_near), 0) AS n_near",
        f"min(struct(-best_n AS rarity, best)) FILTER (WHERE best_n div {dominance} >= n) AS form",
    )
    resolved = _with_roots(
        words.selectExpr(
            "word", "form.best AS form", "n", "n_near", "-form.rarity AS form_n"
        )
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def _build_sorted_lists(vocabulary: DataFrame, max_block_size: int) -> DataFrame:
    """Split the vocabulary into blocks and return one row per block with its sorted `words`."""
    members = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS longest"
    )
    members = members.selectExpr("*", "0 AS low", "longest AS high", "'' AS outside")
    finalized = []
    while True:
        block_sizes = aggregate(
            members.where("high - low > 1"), _BLOCKING_KEY, "count(*) AS n_words"
        )
        oversized_blocks = prepare_lookup(
            block_sizes.where(f"n_words > {max_block_size}").select(_BLOCKING_KEY)
        )
        finalized.append(members.join(oversized_blocks, _BLOCKING_KEY, "left_anti"))
        if oversized_blocks.isEmpty():
            break
        bisect_expr = "stack(2, low, shiftright(low + high, 1), shiftright(low + high, 1), high) AS (low, high)"
        to_split = checkpoint(
            members.join(oversized_blocks, _BLOCKING_KEY, "left_semi").drop("outside")
        )
        members = to_split.selectExpr("word", "n", "longest", bisect_expr).selectExpr(
            "*", _AFFIX_EXPR
        )
    # The data is small but CPU-heavy, so fix the partition count to prevent coalescing.
    repartitioned = union_all(*finalized).repartition(
        get_parallelism(vocabulary.sparkSession), *_BLOCKING_KEY
    )
    blocks = aggregate(
        repartitioned,
        _BLOCKING_KEY,
        "sort_array(collect_list(struct(word, n))) AS words",
    )
    return blocks.where("size(words) > 1").select("longest", "high", "words")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbor count and most frequent neighbor per block and word, skipping words with none."""
    for batch in filter(len, batches):
        for chunk_slice in iter_chunk_slices(
            pc.list_value_length(batch["words"]), _WORDS_PER_BATCH
        ):
            blocks = batch[chunk_slice]
            sizes = pc.list_value_length(blocks["words"]).to_numpy()
            words, counts = blocks["words"].flatten().flatten()
            max_length, edit_end = (
                np.repeat(blocks[name].to_numpy(), sizes)
                for name in ("longest", "high")
            )
            word_lists = SortedWordLists(words.to_pylist(), offsets(sizes)[:-1])
            query_idx, match_idx = word_lists.near(
                np.flatnonzero(word_lists.lengths == max_length), edit_end
            )

            # Only the longer words are queried, so add the reverse pair for each shorter match.
            is_shorter = word_lists.lengths[match_idx] < max_length[match_idx]
            word_idx = np.append(query_idx, match_idx[is_shorter])
            neighbor_idx = np.append(match_idx, query_idx[is_shorter])
            order = np.lexsort(
                [neighbor_idx, -counts.to_numpy()[neighbor_idx], word_idx]
            )
            starts = find_run_starts(word_idx[order])
            word_idx = word_idx[order[starts]]
            best_idx = neighbor_idx[order[starts]]
            n_near = np.diff(starts, append=len(order))
            columns = [
                words.take(word_idx),
                counts.take(word_idx),
                n_near,
                words.take(best_idx),
                counts.take(best_idx),
            ]
            yield pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])


def _with_roots(words: DataFrame) -> DataFrame:
    """Resolve each `root` by pointer jumping. Counts at least double at each link, so six iterations suffice."""
    words = checkpoint(
        words.selectExpr(
            "*", "coalesce(form, word) AS root", "form IS NULL AS is_final"
        )
    )
    while not words.where("NOT is_final").isEmpty():
        parents = words.selectExpr("word AS root", "root AS further", "is_final")
        updated = (
            words.where("NOT is_final")
            .drop("is_final")
            .join(parents, "root")
            .drop("root")
        )
        words = checkpoint(
            words.where("is_final").unionByName(
                updated.withColumnRenamed("further", "root")
            )
        )
    return words
