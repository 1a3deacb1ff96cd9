"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, SIGIR 2011).

The search is vectorized across queries, so each step takes only a few array operations. Weights are
integers, scaled so that every item's threshold is `THRESHOLD`, which makes all bounds exact.
"""

import numpy as np

from dwellwatch.llm.batches import HashIndex, offsets, find_run_starts

THRESHOLD = 2**32


class BlockMaxIndex:
    """Inverted index of `(term, item, weight)` postings with 0-based item ids. Each list ends with the sentinel `_end`."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ):
        self.terms = HashIndex(terms)
        _, term_ids = self.terms.find(terms)
        self._end = int(items.max(initial=0)) + 1
        all_term_ids = np.arange(len(self.terms.keys))
        keys = np.concatenate(
            [self._key(term_ids, items), self._key(all_term_ids, self._end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.concatenate([weights, np.zeros_like(all_term_ids)])[order]
        term_ids, self._items = np.divmod(self._keys, self._end + 1)

        self._first = find_run_starts(term_ids)
        self._term_max = np.maximum.reduceat(self._weights, self._first)
        block_starts = np.flatnonzero(
            (np.arange(len(term_ids)) - self._first[term_ids]) % block_size == 0
        )
        block_ends = np.append(block_starts, len(term_ids))[1:] - 1
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_keys, self._block_last = (
            self._keys[block_ends],
            self._items[block_ends],
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return every `(query, item, score)` that reaches the threshold, given each query's distinct term ids."""
        results, cursors = [], self._first[term_ids]
        while len(cursors):
            order = np.argsort(
                self._key(query_ids, self._items[cursors]), kind="stable"
            )
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            pivots = self._pivots(query_ids, term_ids, self._items[cursors])
            is_active = (pivots < self._end) & (self._items[cursors] < self._end)
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            cursors = cursors[is_active]
            pivots = pivots[is_active]
            if not len(cursors):
                break
            item_ids = self._items[cursors]
            starts = find_run_starts(query_ids)
            n_cursors = np.diff(starts, append=len(query_ids))

            # Block maxima give a tighter upper bound on the pivot's score than posting list maxima.
            up_to_pivot = item_ids <= pivots
            block_idx = np.searchsorted(self._block_keys, self._key(term_ids, pivots))
            is_candidate = (
                np.add.reduceat(self._block_max[block_idx] * up_to_pivot, starts)
                >= THRESHOLD
            )
            is_aligned = item_ids[starts] == pivots[starts]
            scores = np.add.reduceat(self._weights[cursors] * up_to_pivot, starts)
            is_match = is_aligned & (scores >= THRESHOLD)
            results += zip(
                query_ids[starts][is_match].tolist(),
                pivots[starts][is_match].tolist(),
                scores[is_match].tolist(),
            )

            # If the bound is below the threshold, skip to the first item where another block or list could raise it.
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, self._block_last[block_idx] + 1, item_ids), starts
            )
            targets = np.repeat(
                np.minimum(
                    np.where(is_candidate, pivots[starts] + is_aligned, skip_to),
                    self._end,
                ),
                n_cursors,
            )
            cursors[up_to_pivot] = np.searchsorted(
                self._keys, self._key(term_ids[up_to_pivot], targets[up_to_pivot])
            )
        return results

    def _pivots(
        self, query_ids: np.ndarray, term_ids: np.ndarray, item_ids: np.ndarray
    ) -> np.ndarray:
        """Return each cursor's query pivot: the first item where the cumulative term upper bounds reach the threshold."""
        starts = find_run_starts(query_ids)
        n_cursors = np.diff(starts, append=len(query_ids))
        cumulative_bounds = offsets(self._term_max[term_ids])
        meets_threshold = (
            cumulative_bounds[1:] - np.repeat(cumulative_bounds[starts], n_cursors)
            >= THRESHOLD
        )
        return np.repeat(
            np.minimum.reduceat(np.where(meets_threshold, item_ids, self._end), starts),
            n_cursors,
        )

    def _key(self, group_ids: np.ndarray, item_ids: np.ndarray | int) -> np.ndarray:
        return group_ids * (self._end + 1) + item_ids
