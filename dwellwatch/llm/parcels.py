"""Serialize suffixes into one binary payload per route, keeping rows small even for a single suffix.

A payload is a space-delimited sequence of words. Suffixes with the same metadata (length, count and spread)
are grouped after a header: a line feed, which never starts a word, followed by the metadata as an integer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellwatch.llm.batches import distinct, offsets, find_run_starts
from dwellwatch.llm.multikey import Suffixes

_LABEL = b"\n"


def encode_suffix_metadata(
    lengths: np.ndarray, counts: np.ndarray, n_spread: np.ndarray, max_words: int
) -> np.ndarray:
    """Pack each suffix's length, count and spread into one integer, which is small when the count is 1."""
    return (
        ((counts.astype(np.int64) - 1) * (max_words + 1) + n_spread) * max_words
        + lengths
        - 1
    )


def serialize_suffixes(
    tokens: np.ndarray,
    metadata: np.ndarray,
    payload_starts: np.ndarray,
    vocabulary: pa.Array,
) -> pa.Array:
    """Serialize suffixes into payloads split at `payload_starts`. Each suffix is a row of `tokens`, padded with -1."""
    token_offsets = offsets((tokens >= 0).sum(axis=1))
    header_rows = distinct(np.append(payload_starts, find_run_starts(metadata)))
    header_values = (
        pa.array(metadata[header_rows]).cast(pa.string()).cast(vocabulary.type)
    )
    dictionary = pa.concat_arrays(
        [vocabulary, pc.binary_replace_slice(header_values, 0, 0, _LABEL)]
    )
    token_ids = np.insert(
        tokens[tokens >= 0],
        token_offsets[header_rows],
        np.arange(len(vocabulary), len(dictionary)),
    )
    return joined(
        dictionary.take(token_ids),
        np.append(
            token_offsets[payload_starts]
            + np.searchsorted(header_rows, payload_starts),
            len(token_ids),
        ),
    )


def deserialize_suffixes(
    payloads: pa.Array, max_words: int
) -> tuple[Suffixes, pa.Array, np.ndarray]:
    """Return the decoded suffixes, the vocabulary that their tokens index, and each suffix's payload index."""
    word_lists = pc.split_pattern(payloads, " ")
    words = word_lists.flatten().dictionary_encode()
    token_ids = words.indices.to_numpy()
    is_header = pc.starts_with(words.dictionary, _LABEL).to_numpy(zero_copy_only=False)[
        token_ids
    ]
    header_positions = np.flatnonzero(is_header)
    header_values = pc.binary_replace_slice(
        words.dictionary.take(token_ids[header_positions]), 0, len(_LABEL), b""
    )
    count_and_spread, last_word_idx = np.divmod(
        header_values.cast(pa.string()).cast(pa.int64()).to_numpy(), max_words
    )
    repeats, n_spread = np.divmod(count_and_spread, max_words + 1)
    n_suffixes = (np.diff(header_positions, append=len(token_ids)) - 1) // (
        last_word_idx + 1
    )
    metadata_fields = (
        (last_word_idx + 1).astype(np.int8),
        repeats + 1,
        n_spread.astype(np.int8),
    )
    suffixes = Suffixes(
        token_ids[~is_header],
        *(np.repeat(field, n_suffixes) for field in metadata_fields)
    )
    return (
        suffixes,
        words.dictionary,
        np.repeat(
            pc.list_parent_indices(word_lists).to_numpy()[header_positions], n_suffixes
        ),
    )


def joined(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join the words between each pair of consecutive `bounds` with spaces."""
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, words), pa.scalar(b" ", words.type)
    )
