"""Search for words at edit distance 1 from a query, using dynamic programming over a sorted list.

Row d of the edit distance matrix depends only on the candidate's first d characters, so a scan reuses the
rows for the prefix shared with the previous word and computes only the rest. A maximum distance of 1 needs
only a band of three cells around the diagonal. Once all three exceed 1, every word with that prefix is
pruned. The scan is vectorised across queries, so each step takes only a few array operations.
"""

from collections.abc import Sequence

import numpy as np

from dwellwatch.llm.batches import offsets

_PRUNE_DISTANCE = 2
# The band extends this far past the end of a query, so pad with a sentinel that matches no character.
_PADDING, _NO_LETTER = 3, -1


class SortedWordLists:
    """Concatenated sorted lists of distinct, non-empty words. `list_starts` holds the start index of each list.

    Each character after a word's common prefix with the previous word is one step. A scan visits steps in order.
    """

    def __init__(self, words: Sequence[str], list_starts: np.ndarray):
        self.lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        self._letters = np.insert(
            code_points, np.repeat(np.cumsum(self.lengths), _PADDING), _NO_LETTER
        )
        self._starts = offsets(self.lengths + _PADDING)[:-1]
        prefix_lengths = self._shared_prefixes()
        prefix_lengths[list_starts] = 0

        step_offsets = offsets(self.lengths - prefix_lengths)
        self._word = np.repeat(np.arange(len(words)), self.lengths - prefix_lengths)
        self._depth = (
            np.arange(step_offsets[-1])
            - (step_offsets[:-1] - prefix_lengths)[self._word]
        )
        self._letter = self._letters[self._starts[self._word] + self._depth]
        self._ends_word = self._depth + 1 == self.lengths[self._word]
        self._past_prefix = step_offsets[
            _next_at_most(prefix_lengths, self._word + 1, self._depth)
        ]
        bounds = np.append(list_starts, len(words))
        self._list_steps = np.repeat(
            [step_offsets[bounds[:-1]], step_offsets[bounds[1:]]],
            np.diff(bounds),
            axis=1,
        )

    def near(
        self, queries: np.ndarray, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and word indices of all pairs in the same list at an edit distance of exactly 1.

        Words that share the query's first `prefix_lengths[query]` characters are excluded.
        """
        # Row d of a query's matrix is stored at its character d, as the cells left of, on and right of the diagonal.
        rows = np.empty((3, len(self._letters)), np.int8)
        rows[:, self._starts] = [[_PRUNE_DISTANCE], [0], [1]]
        step, end = self._list_steps[:, queries]
        start = self._starts[queries]
        matches = [np.empty((2, 0), np.int64)]
        while len(queries):
            pos, letter = start + self._depth[step], self._letter[step]
            prev_row = [cells[pos] for cells in rows]
            left = np.minimum(
                prev_row[0] + (self._letters[pos - 1] != letter), prev_row[1] + 1
            )
            diagonal = np.minimum(
                prev_row[1] + (self._letters[pos] != letter),
                np.minimum(left, prev_row[2]) + 1,
            )
            right = np.minimum(
                prev_row[2] + (self._letters[pos + 1] != letter), diagonal + 1
            )
            for cells, distances in zip(rows, (left, diagonal, right)):
                cells[pos + 1] = distances
            is_viable = np.minimum(np.minimum(left, diagonal), right) < _PRUNE_DISTANCE

            at_word_end = np.flatnonzero(is_viable & self._ends_word[step])
            if len(at_word_end):
                matches.append(
                    self._one_edit_apart(
                        rows,
                        queries[at_word_end],
                        self._word[step[at_word_end]],
                        prefix_lengths,
                    )
                )
            step = np.where(is_viable, step + 1, self._past_prefix[step])
            if not (active := step < end).all():
                queries = queries[active]
                start = start[active]
                step = step[active]
                end = end[active]
        return tuple(np.concatenate(matches, axis=1))

    def _one_edit_apart(
        self,
        rows: np.ndarray,
        query: np.ndarray,
        word: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> np.ndarray:
        length = self.lengths[word]
        length_diff = self.lengths[query] - self.lengths[word]
        start = self._starts[query]
        is_one_edit = (abs(length_diff) <= 1) & (
            rows[length_diff.clip(-1, 1) + 1, start + length] == 1
        )
        prefix_differs = (prefix_lengths[query] > length) | (
            rows[1, start + np.minimum(prefix_lengths[query], length)] > 0
        )
        return np.stack([query, word])[:, is_one_edit & prefix_differs]

    def _shared_prefixes(self) -> np.ndarray:
        prefix_lengths = np.zeros_like(self.lengths)
        active = np.arange(1, len(self.lengths))
        while len(active):
            depth = prefix_lengths[active]
            is_match = (
                self._letters[self._starts[active] + depth]
                == self._letters[self._starts[active - 1] + depth]
            )
            active = active[
                is_match
                & (depth < np.minimum(self.lengths[active], self.lengths[active - 1]))
            ]
            prefix_lengths[active] += 1
        return prefix_lengths


def _next_at_most(
    values: np.ndarray, start: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """For each (`start`, `limit`) pair, return the first index >= `start` with a value <= `limit`, or `len(values)`."""
    sparse_table = [np.append(values, -1)]
    while (width := 2 ** (len(sparse_table) - 1)) < len(values):
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                np.append(sparse_table[-1][width:], np.full(width, -1)),
            )
        )
    for level in reversed(range(len(sparse_table))):
        start = start + (sparse_table[level][start] > limit) * 2**level
    return start
