"""Exact substring deduplication: remove passages that already occur earlier in the corpus.

1. Recompression assigns each window of words an anchor, a high-level symbol inside it. A span of
   about seven consecutive windows shares one anchor, and one row per span is shuffled by anchor.
2. Identical windows have identical anchors, so only spans that share an anchor can be duplicates.
   Candidates are verified with a 128-bit digest of their words: a later span with the same digest
   is a full duplicate. This resolves the interior of long repeated passages.
3. Where spans with the same anchor differ, as at the boundaries of a repeated passage, their windows
   are hashed individually. The first occurrence of each digest is kept, and all others are duplicates.

Even a passage shared by a third of the corpus causes no data skew. Hot anchors are detected from a sample
of the texts and their spans skip step 2, so no anchor receives more than roughly ten thousand rows. Step 3
pre-aggregates digests to their first occurrence before the shuffle. Sampling does not affect the result.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellwatch.functions.sql import aggregate, over
from dwellwatch.llm.batches import (
    distinct,
    combine_hashes,
    offsets,
    find_run_starts,
    iter_text_chunks,
    hash_words,
)
from dwellwatch.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_EXPRS
from dwellwatch.llm.crowds import Crowds, to_hash_buckets
from dwellwatch.llm.recompression import find_window_anchors
from dwellwatch.sources.scratch import checkpoint

WINDOW_WORDS = 20

_KEY = list(DOCUMENT_KEY)
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_NO_ANCHOR, _NO_WINDOW = -1, -2
# A span is packed into one integer (`stretch`): start offset in the high bits, window count in the low bits.
_STRETCH_BITS = 32
# The span count at which an anchor is a hot key, and the expected count of such an anchor in the sample.
_CROWD, _CROWD_IN_SAMPLE = 8192, 8


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts earlier; add `n_words, n_removed`.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a document
    with a smaller `doc_id`, or at a smaller offset in the same one; windows are compared on the original
    input. Remaining words keep their whitespace, and a text without duplicates is unchanged.

    Null, empty and short texts have no windows; long texts are not truncated. Null ids sort last, and
    ties on id are broken by a hash of the text. Rows with the same id and text count as one document:
    they get the same result and are not deduplicated against each other. Existing `n_words` and
    `n_removed` columns are replaced, and all others are preserved. Empty input produces empty output.
    """
    output_columns = [
        name
        for name in documents.columns
        if name.lower() not in ("n_words", "n_removed")
    ]
    return _remove_duplicate_windows(documents, window).select(
        *_restore_columns(output_columns), "n_words", "n_removed"
    )


def deduplicate_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Like `remove_repeated_passages`, but return only the input columns and drop rows with every word removed."""
    deduplicated_df = _remove_duplicate_windows(documents, window)
    return deduplicated_df.where("n_removed = 0 OR n_removed < n_words").select(
        *_restore_columns(documents.columns)
    )


def _restore_columns(names: list[str]) -> list[Column]:
    return [
        F.col("text") if name == "text" else F.col("rest")[name].alias(name)
        for name in names
    ]


def _remove_duplicate_windows(documents: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_df = documents.select(
        *map(F.expr, DOCUMENT_KEY_EXPRS),
        "text",
        F.struct("*").dropFields("text").alias("rest"),
    )

    schema = "doc BIGINT, version BIGINT, stretch BIGINT, repeats BOOLEAN, anchor BIGINT, digest BINARY"
    spans_df = keyed_df.drop("rest").mapInArrow(
        partial(_emit_anchor_spans, window, _find_hot_anchors(keyed_df, window)), schema
    )
    candidates_df = checkpoint(_judge_stretches(spans_df))

    # Both downstream steps read all columns of this join, so that Spark shuffles the texts only once.
    joined_df = keyed_df.join(candidates_df.hint("merge"), _KEY, "left")
    schema = "doc BIGINT, version BIGINT, at INT, high BIGINT, low BIGINT"
    digests_df = joined_df.mapInArrow(partial(_emit_window_digests, window), schema)
    earliest_df = aggregate(
        digests_df, ("high", "low"), "min(struct(doc, version, at)) AS place"
    ).select("place.*")
    originals_df = aggregate(earliest_df, _KEY, "collect_list(at) AS originals")

    output_schema = StructType(
        [
            keyed_df.schema["rest"],
            *StructType.fromDDL("text STRING, n_words BIGINT, n_removed BIGINT"),
        ]
    )
    return joined_df.join(originals_df.hint("merge"), _KEY, "left").mapInArrow(
        partial(_strip_duplicate_words, window), output_schema
    )


def _find_hot_anchors(keyed_df: DataFrame, window: int) -> Crowds:
    def emit_anchor_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch([to_hash_buckets(anchors)], ["mark"])
            for _, anchors, _ in _iter_anchored_chunks(window, batches)
        )

    sample_df = (
        keyed_df.drop("rest")
        .sample(_CROWD_IN_SAMPLE / _CROWD, seed=0)
        .mapInArrow(emit_anchor_buckets, "mark INT")
    )
    return Crowds.of(
        aggregate(sample_df, ["mark"], "count(*) AS times").where(
            f"times >= {_CROWD_IN_SAMPLE}"
        )
    )


def _judge_stretches(stretches: DataFrame) -> DataFrame:
    """Collect each document's fully duplicated spans (`repeated`) and those needing per-window checks (`doubtful`)."""
    over_anchor = over(["anchor"])
    candidates_df = stretches.selectExpr(
        "*", f"count(*) {over_anchor} AS copies"
    ).where("copies > 1 OR repeats IS NOT NULL")
    is_duplicate_expr = f"""CASE
        WHEN repeats IS NOT NULL THEN repeats
        WHEN rank() {over(("anchor", "digest"), (*_KEY, "stretch"))} > 1 THEN true
        WHEN min(digest) {over_anchor} != max(digest) {over_anchor} THEN false END"""
    return aggregate(
        candidates_df.selectExpr(
            *_KEY, "stretch", f"{is_duplicate_expr} AS repeats"
        ).where("repeats IS NOT NULL"),
        _KEY,
        "collect_set(stretch) FILTER (WHERE repeats) AS repeated",
        "collect_set(stretch) FILTER (WHERE NOT repeats) AS doubtful",
    )


def _emit_anchor_spans(
    window: int, crowds: Crowds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span of consecutive windows that share an anchor."""
    is_hot_key = crowds.tester()
    for locations, anchors, digests in _iter_anchored_chunks(window, batches):
        yield from _resolve_local_duplicates(
            locations, np.where(is_hot_key(anchors), _NO_ANCHOR, anchors), digests
        )


def _iter_anchored_chunks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array]]:
    """Yield the locations, anchors and content digests of the spans in each chunk."""
    for chunk, texts in iter_text_chunks(batches):
        words = [text.split() for text in texts]
        word_counts = np.array(list(map(len, words)))
        if word_counts.max() < window:
            continue
        words = list(chain.from_iterable(words))
        doc_offsets = offsets(word_counts)
        anchor_keys, anchor_idx = find_window_anchors(hash_words(words), window)
        anchor_idx[
            np.arange(len(words)) + window > np.repeat(doc_offsets[1:], word_counts)
        ] = _NO_WINDOW
        starts = distinct(
            np.concatenate(
                [find_run_starts(anchor_idx), doc_offsets[doc_offsets < len(words)]]
            )
        )
        n_windows = np.diff(starts, append=len(words))
        starts, n_windows = (
            starts[anchor_idx[starts] != _NO_WINDOW],
            n_windows[anchor_idx[starts] != _NO_WINDOW],
        )

        row_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
        packed_spans = pa.array(
            (starts - doc_offsets[row_indices]) << _STRETCH_BITS | n_windows
        )
        anchors = np.append((anchor_keys >> 1).view(np.int64), _NO_ANCHOR)[
            anchor_idx[starts]
        ]
        digests = pa.array(
            _hash_passages(words, starts, starts + n_windows - 1 + window), pa.binary()
        )
        yield chunk.select(_KEY).take(row_indices).append_column(
            "stretch", packed_spans
        ), anchors, digests


def _resolve_local_duplicates(
    places: pa.RecordBatch, anchors: np.ndarray, digests: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Set `repeats` for spans that can be classified within this chunk, and replace their anchors with a salt.

    A span needs per-window checks if its anchor is missing, hot, or shared by differing spans in the chunk.
    In the last case, one sentinel row with a null `stretch` flags the conflict to that anchor's rows from other chunks.
    """
    locations = np.stack([column.to_numpy() for column in places.columns])
    digest_ids = digests.dictionary_encode().indices.to_numpy()
    sort_order = np.lexsort([*locations[::-1], digest_ids])
    originals = sort_order[find_run_starts(digest_ids[sort_order])]
    is_duplicate = (locations != locations[:, originals[digest_ids]]).any(axis=0)
    unique_anchors, first_indices, group_ids, n_digests = np.unique_all(
        anchors[originals]
    )
    is_classified = (
        is_duplicate | (anchors == _NO_ANCHOR) | (n_digests > 1)[group_ids[digest_ids]]
    )

    salts = ~(combine_hashes(locations[0].view(np.uint64), locations[1]) >> 1).view(
        np.int64
    )
    column_names = [*places.column_names, "repeats", "anchor", "digest"]
    new_columns = (
        pa.array(is_duplicate, mask=~is_classified),
        np.where(is_classified, salts, anchors),
        pc.if_else(is_classified, b"", digests),
    )
    yield pa.record_batch([*places.columns, *new_columns], column_names)

    has_conflict = (n_digests > 1) & (unique_anchors != _NO_ANCHOR)
    keys = places.select(_KEY).take(originals[first_indices[has_conflict]])
    null_columns = (pa.nulls(len(keys), dtype) for dtype in (pa.int64(), pa.bool_()))
    yield pa.record_batch(
        [
            *keys.columns,
            *null_columns,
            unique_anchors[has_conflict],
            pa.repeat(b"", len(keys)),
        ],
        column_names,
    )


def _hash_passages(
    words: list[bytes], first: np.ndarray, end: np.ndarray
) -> list[bytes]:
    text = b" ".join(words)
    byte_offsets = offsets(np.fromiter(map(len, words), np.int64) + 1)
    passages = map(
        text.__getitem__,
        map(slice, byte_offsets[first].tolist(), (byte_offsets[end] - 1).tolist()),
    )
    return list(map(xxhash.xxh3_128_digest, passages))


def _expand_window_starts(stretches: pa.ListScalar) -> np.ndarray:
    """Return the starting word offset of every window in the packed spans."""
    starts, n_windows = np.divmod(stretches.values.to_numpy(), 2**_STRETCH_BITS)
    return np.repeat(starts - offsets(n_windows)[:-1], n_windows) + np.arange(
        n_windows.sum()
    )


def _emit_window_digests(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window in the `doubtful` spans, with its digest split into two 64-bit halves."""
    for chunk, texts in iter_text_chunks(batches):
        row_indices = np.flatnonzero(
            pc.list_value_length(chunk["doubtful"]).fill_null(0)
        )
        if len(row_indices):
            window_starts = [
                _expand_window_starts(chunk["doubtful"][row]) for row in row_indices
            ]
            digests = (
                _hash_passages(texts[row].split(), starts, starts + window)
                for row, starts in zip(row_indices, window_starts)
            )
            digest_halves = (
                np.frombuffer(b"".join(map(b"".join, digests)), "<i8").reshape(-1, 2).T
            )
            keys = chunk.select(_KEY).take(
                np.repeat(row_indices, list(map(len, window_starts)))
            )
            columns = [
                *keys.columns,
                np.concatenate(window_starts).astype(np.int32),
                *digest_halves,
            ]
            yield pa.record_batch(columns, [*_KEY, "at", "high", "low"])


def _strip_duplicate_words(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove words covered by `repeated` windows, or by `doubtful` windows that are not first occurrences."""
    for chunk, texts in iter_text_chunks(batches):
        n_words = np.array([len(text.split()) for text in texts])
        n_removed = np.zeros_like(n_words)
        cleaned_texts = [None] * len(texts)
        for row in np.flatnonzero(chunk["repeated"].is_valid()):
            is_duplicate = np.zeros(n_words[row] - window + 1, bool)
            is_duplicate[_expand_window_starts(chunk["repeated"][row])] = is_duplicate[
                _expand_window_starts(chunk["doubtful"][row])
            ] = True
            if (originals := chunk["originals"][row]).is_valid:
                is_duplicate[originals.values.to_numpy()] = False
            if is_duplicate.any():
                removal_mask = np.convolve(is_duplicate, np.ones(window, bool))
                n_removed[row] = np.count_nonzero(removal_mask)
                remaining_words = compress(
                    _WORD_AND_SPACE.findall(texts[row]), (~removal_mask).tolist()
                )
                cleaned_texts[row] = (
                    b"".join(remaining_words).rstrip().decode(errors="replace")
                )
        text = pc.coalesce(pa.array(cleaned_texts, chunk["text"].type), chunk["text"])
        yield pa.record_batch(
            [chunk["rest"], text, n_words, n_removed],
            ["rest", "text", "n_words", "n_removed"],
        )
