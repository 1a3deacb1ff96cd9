"""Count frequent prefixes with multikey quicksort (Bentley and Sedgewick, SODA 1997).

A partition holds pointers to suffixes that share a prefix. It is split three ways around the next word
of a pivot. The less-than and greater-than partitions are split again at the same word position, and the
equal partition at the next one. The size of an equal partition is a phrase count, and partitions too small
to contain a frequent phrase are pruned without sorting. All partitions at a depth are processed together.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dwellwatch.llm.batches import offsets


class Suffixes(NamedTuple):
    """Suffixes concatenated in `tokens`, with their `lengths` and occurrence counts (`times`).

    The first `n_spread` words of a suffix are also a prefix of suffixes counted elsewhere, so their
    local count is partial and cannot be used for pruning.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    times: np.ndarray
    n_spread: np.ndarray


class _Partitions(NamedTuple):
    """Suffix pointers stored contiguously by partition, with each partition's size. Partitions are never empty."""

    pointers: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, *partitions: "_Partitions") -> "_Partitions":
        return cls(*map(np.concatenate, zip(*partitions)))

    @property
    def starts(self) -> np.ndarray:
        return offsets(self.sizes)[:-1]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights.take(self.pointers), self.starts, dtype=np.int64)

    def where(self, mask: np.ndarray) -> "_Partitions":
        """Filter the pointers by `mask`, dropping partitions that become empty."""
        indices = np.flatnonzero(mask)
        sizes = np.diff(np.searchsorted(indices, offsets(self.sizes)))
        return _Partitions(self.pointers.take(indices), sizes[sizes > 0])

    def weighing(self, weights: np.ndarray, min_weight: int) -> "_Partitions":
        """Return the partitions whose total weight is at least `min_weight`."""
        mask = self.totals(weights) >= min_weight
        return (
            self
            if mask.all()
            else _Partitions(
                self.pointers[np.repeat(mask, self.sizes)], self.sizes[mask]
            )
        )


def find_frequent_prefixes(
    suffixes: Suffixes, group_sizes: np.ndarray, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each prefix length from 0, yield a representative suffix index and the count for each prefix.

    `group_sizes` defines consecutive groups of suffixes that are counted separately. A prefix is reported if
    it is empty, has only a partial count (see `Suffixes.n_spread`) or reaches `min_count`.
    """
    rng = np.random.default_rng(0)
    starts = offsets(suffixes.lengths)[:-1]
    partitions = _Partitions(np.arange(len(starts)), group_sizes)
    for depth in range(int(suffixes.lengths.max()) + 1):
        yield partitions.pointers[partitions.starts], partitions.totals(suffixes.times)
        weights = np.where(suffixes.n_spread > depth, min_count, suffixes.times)
        words = suffixes.tokens.take(starts + depth, mode="clip")
        partitions = _partition_by_word(
            partitions.where(suffixes.lengths[partitions.pointers] > depth),
            words,
            weights,
            min_count,
            rng,
        )


def _partition_by_word(
    partitions: _Partitions,
    words: np.ndarray,
    weights: np.ndarray,
    min_weight: int,
    rng: np.random.Generator,
) -> _Partitions:
    """Split around random pivots until each partition has one distinct word, pruning those below `min_weight`."""
    equal_partitions = []
    while len((partitions := partitions.weighing(weights, min_weight)).sizes):
        keys = words.take(partitions.pointers)
        pivots = np.repeat(
            keys[partitions.starts + rng.integers(partitions.sizes)], partitions.sizes
        )
        equal_partitions.append(partitions.where(keys == pivots))
        partitions = _Partitions.joined(
            partitions.where(keys < pivots), partitions.where(keys > pivots)
        )
    return _Partitions.joined(partitions, *equal_partitions).weighing(
        weights, min_weight
    )
