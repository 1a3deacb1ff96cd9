"""Recompression of word sequences (Jeż, JACM 2016), used to select anchors for sliding windows.

Each round first replaces every run of a symbol with a new symbol. It then pseudorandomly partitions the
alphabet into left and right symbols, and replaces each adjacent left-right pair with a new symbol.
Symbol ids and left/right assignments are derived from content hashes, so all tasks agree on them without
sharing a dictionary, and all rounds run in a single pass over the corpus.

Each decision depends only on a symbol's neighbours. Every symbol is therefore determined by a short context
of words, and identical substrings produce identical symbols wherever they contain that context.
"""

from typing import NamedTuple

import numpy as np

from dwellwatch.llm.batches import combine_hashes, find_run_starts

_INDEX_BITS = 32


class Symbols(NamedTuple):
    """A compressed text. Each symbol hash in `name` is fully determined by the words in its context `[low, high)`."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray


def max_rounds_for_window(window_size: int) -> int:
    """Return the maximum number of rounds for which a typical context spans at most half a window.

    Each round adds three symbols to a context and increases the average symbol length by a third.
    """
    rounds, context_size = 0, 1
    while (context_size := context_size + 3 * (4 / 3) ** rounds) <= window_size / 2:
        rounds += 1
    return rounds


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Compress a non-empty array of word hashes into symbols. Contexts at either end extend out of bounds."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1)
    for level in range(rounds):
        symbols = _compress_pairs(
            _compress_runs(symbols, len(word_hashes)), level, len(word_hashes)
        )
    return symbols


def find_window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-level symbol keys and the anchor index of the window starting at each word.

    A key hashes a symbol together with its context. A window's anchor is the symbol with the smallest key
    whose context lies inside it, or -1 if there is none, as in a long run. Identical windows therefore have
    the same anchor at the same offset, and adjacent windows usually share an anchor.
    """
    hashes, low, high = recompress(word_hashes, max_rounds_for_window(window_size))
    is_candidate = (low >= 0) & (high <= len(word_hashes)) & (high - low <= window_size)
    hashes = hashes[is_candidate]
    low = low[is_candidate]
    high = high[is_candidate]
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(combine_hashes(word_hashes[:-1], word_hashes[1:])),
        ]
    )
    keys = combine_hashes(hashes, prefix_sums[high - 1] - prefix_sums[low])

    # Pack the index into the low bits so that ties go to the leftmost symbol and the argmin can be recovered.
    packed_keys = keys >> _INDEX_BITS << _INDEX_BITS | np.arange(
        len(keys), dtype=np.uint64
    )
    min_keys = np.full(
        window_size + len(word_hashes), np.iinfo(np.uint64).max, np.uint64
    )
    start = low.astype(np.int64) + window_size
    slack = window_size - (high - low)
    for shift in range(slack.max(initial=-1) + 1):
        in_window = slack >= shift
        start = start[in_window]
        slack = slack[in_window]
        packed_keys = packed_keys[in_window]
        np.minimum.at(min_keys, start - shift, packed_keys)
    return keys, min_keys[window_size:].astype(np.uint32).view(np.int32)


def _neighbour_context_bounds(
    symbols: Symbols, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context start of each symbol's left neighbour and the context end of its right neighbour."""
    return np.insert(symbols.low[:-1], 0, -1), np.append(
        symbols.high[1:], np.int32(n_words + 1)
    )


def _compress_runs(symbols: Symbols, n_words: int) -> Symbols:
    """Collapse each run into one symbol. Its context includes both neighbours, since they delimit the run."""
    run_starts = find_run_starts(symbols.name)
    run_lengths = np.diff(run_starts, append=len(symbols.name))
    low, high = _neighbour_context_bounds(symbols, n_words)
    return Symbols(
        combine_hashes(symbols.name[run_starts], run_lengths),
        low[run_starts],
        high[run_starts + run_lengths - 1],
    )


def _compress_pairs(symbols: Symbols, level: int, n_words: int) -> Symbols:
    """Merge adjacent left-right pairs. A left symbol's context includes its right neighbour, and vice versa."""
    is_left = combine_hashes(symbols.name, level) >> 63 == 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes = symbols.name.copy()
    hashes[pair_starts] = combine_hashes(hashes[pair_starts], hashes[pair_starts + 1])
    low, high = _neighbour_context_bounds(symbols, n_words)
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[pair_starts + 1] = False
    low = np.where(is_left, symbols.low, low)
    high = np.where(is_left, high, symbols.high)
    return Symbols(hashes[keep_mask], low[keep_mask], high[keep_mask])
