"""Vectorized subword segmentation using Viterbi search.

Words of equal length are stacked into a matrix and processed together, one character per step. Each
word's lattice is built by looking up its substring hashes in the sorted piece keys. Each step takes
the maximum over the arcs ending at that position and stores the backpointers.

A unigram model selects the path with the highest total score. In a byte-pair encoding (BPE) model,
scores are merge priorities, so their sum is meaningless. The BPE segmentation is the only path on which
no two adjacent pieces would have been merged across their boundary (Berglund and van der Merwe,
NCMA 2023), so the same search runs with such arcs excluded.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_NO_MERGE_RANK = 2**30
_PART_LETTERS, _MAX_PARTS = 256, 32
# Unigram score penalty for an out-of-vocabulary character, relative to the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Merges:
    """BPE merge table indexed by piece id: length, merge rank (-1 for a single character), and left and right parts."""

    length: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray


class PieceTable:
    """Subword vocabulary built from a mapping of each piece to its id and score.

    Arrays indexed by id have two extra entries: `unknown` for out-of-vocabulary characters, and a
    trailing sentinel selected by id -1 ("no arc").
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], by_merges: bool):
        self.unknown = 1 + max(piece_id for piece_id, _ in pieces.values())
        self.longest = max(map(len, pieces))
        ids, scores = map(np.array, zip(*pieces.values()))

        lengths = np.array(list(map(len, pieces)))
        chars = code_points(
            "".join(piece.ljust(self.longest) for piece in pieces)
        ).reshape(len(pieces), -1)
        keys = np.ones(len(pieces), np.uint64)
        for pos in range(self.longest):
            keys = np.where(pos < lengths, (keys + chars[:, pos]) * _HASH_BASE, keys)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = ids[order].astype(np.int32)
        self._occupied = _build_slot_filter(keys >> (64 - _FILTER_BITS))
        self._joined = _build_slot_filter(
            _hash_char_pairs(chars)[np.arange(1, self.longest) < lengths[:, None]]
        )

        self._scores = np.full(self.unknown + 2, -np.inf)
        self._scores[ids] = scores
        self._scores[self.unknown] = scores.min() - _UNKNOWN_PENALTY
        self._merges = _replay_merges(pieces, self.unknown) if by_merges else None
        if self._merges:
            self._scores = np.where(self._merges.rank < _NO_MERGE_RANK, 0.0, -np.inf)

    def borders(self, chars: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent code point pairs that no piece can span. Words are split there."""
        return ~self._joined[_hash_char_pairs(chars)]

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Segment a code point matrix (one word per row), returning each piece's id at its last character, else -1."""
        if self._merges and words.shape[1] > 2 * _PART_LETTERS:
            return np.stack(list(map(self._search_in_parts, words)))
        return self._search(words)

    def _search_in_parts(self, word: np.ndarray) -> np.ndarray:
        """Find the BPE path of a very long, repetitive word, such as a line of dashes, in cached chunks.

        Each chunk starts at a piece of the previous chunk. If it reproduces that piece, every adjacent pair
        on the combined path has been validated, so the path is correct. Otherwise, fall back to a full search.
        """
        path = np.full(len(word), -1, np.int32)
        cache = {}
        start = 0
        while True:
            chunk = word[start : start + 2 * _PART_LETTERS]
            if (key := chunk.tobytes()) not in cache:
                cache[key] = self._search(chunk[None])[0]
            piece_ends = np.flatnonzero(cache[key] >= 0)
            if (
                len(cache) > _MAX_PARTS
                or start
                and path[start + piece_ends[0]] != cache[key][piece_ends[0]]
            ):
                return self._search(word[None])[0]
            path[start : start + len(chunk)] = cache[key]
            if start + len(chunk) == len(word):
                return path
            start += piece_ends[len(piece_ends) // 2 - 1] + 1

    def _search(self, words: np.ndarray) -> np.ndarray:
        n_words, length = words.shape
        lattice = self._lattice(np.ascontiguousarray(words.T))
        all_words = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.zeros((length + 1, n_words), np.int32)
        last_piece = np.full((length + 1, n_words), -1, np.int32)
        for end in range(1, length + 1):
            start = max(0, end - self.longest)
            arcs = lattice[end, end - start : 0 : -1]
            path_scores = best_scores[start:end] + self._scores[arcs]
            if self._merges:
                arc_idx, word_idx = np.nonzero(
                    (path_scores == 0) & (last_piece[start:end] >= 0)
                )
                is_invalid = self._merged_across(
                    lattice,
                    word_idx,
                    start + arc_idx,
                    last_piece[start + arc_idx, word_idx],
                    arcs[arc_idx, word_idx],
                )
                path_scores[arc_idx[is_invalid], word_idx[is_invalid]] = -np.inf
            best_arc = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end], last_piece[end] = (
                path_scores[best_arc, all_words],
                start + best_arc,
                arcs[best_arc, all_words],
            )

        path = np.full(words.shape, -1, np.int32)
        word_idx = all_words
        end = np.full(n_words, length)
        while len(word_idx):
            path[word_idx, end - 1] = last_piece[end, word_idx]
            end = backpointers[end, word_idx]
            word_idx, end = word_idx[end > 0], end[end > 0]
        return path

    def _lattice(self, chars: np.ndarray) -> np.ndarray:
        """Build the lattice, where `[end, size, word]` is the id of the piece of that size ending at `end`, or -1."""
        length, n_words = chars.shape
        max_size = min(length, self.longest)
        lattice = np.full((length + 1, max_size + 2, n_words), -1, np.int32)
        lattice[1:, 1] = self.unknown
        hashes = np.ones((length + 1, n_words), np.uint64)
        for size in range(1, max_size + 1):
            hashes = (hashes[:-1] + chars[size - 1 :]) * _HASH_BASE
            start, word_idx = np.nonzero(
                self._occupied[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            probes = hashes[start, word_idx]
            key_idx = np.searchsorted(self._keys[:-1], probes)
            is_match = self._keys[key_idx] == probes
            lattice[start[is_match] + size, size, word_idx[is_match]] = self._ids[
                key_idx[is_match]
            ]
        return lattice

    def _merged_across(
        self,
        lattice: np.ndarray,
        word_idx: np.ndarray,
        boundary: np.ndarray,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
    ) -> np.ndarray:
        """Check whether each pair of adjacent pieces would merge across its boundary before both are complete.

        Merges are undone in reverse order. At each step, the two parts at the boundary must not form a
        piece that ranks before the merge just undone. Rank ties go to the leftmost merge.
        """
        merges = self._merges
        is_invalid = np.zeros(len(word_idx), bool)
        pair_idx = np.arange(len(word_idx))
        rank_limit = _NO_MERGE_RANK
        while len(pair_idx):
            size = np.minimum(
                merges.length[left_ids] + merges.length[right_ids], lattice.shape[1] - 1
            )
            merges_earlier = (
                merges.rank[
                    lattice[
                        boundary[pair_idx] + merges.length[right_ids],
                        size,
                        word_idx[pair_idx],
                    ]
                ]
                < rank_limit
            )
            is_invalid[pair_idx[merges_earlier]] = True
            active = np.flatnonzero(~merges_earlier & (size > 2))
            pair_idx = pair_idx[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            left_is_later = merges.rank[left_ids] > merges.rank[right_ids]
            rank_limit = np.maximum(merges.rank[left_ids], merges.rank[right_ids] + 1)
            left_ids = np.where(left_is_later, merges.right[left_ids], left_ids)
            right_ids = np.where(left_is_later, right_ids, merges.left[right_ids])
        return is_invalid


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(chars: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters to a filter slot. A collision only causes a missed split point."""
    return (chars[..., :-1] * np.uint32(1031) + chars[..., 1:]) & np.uint32(
        2**_FILTER_BITS - 1
    )


def _build_slot_filter(slots: np.ndarray) -> np.ndarray:
    bitmap = np.zeros(2**_FILTER_BITS, bool)
    bitmap[slots] = True
    return bitmap


def _replay_merges(pieces: Mapping[str, tuple[int, float]], unknown_id: int) -> Merges:
    """Build the merge table by running BPE on each piece's characters to find the two parts of its final merge."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(
            sorted({score for _, score in pieces.values()}, reverse=True)
        )
    }
    ranks = {piece: rank_by_score[score] for piece, (_, score) in pieces.items()}
    merges = Merges(
        *(
            np.full(unknown_id + 2, fill_value, np.int32)
            for fill_value in (1, _NO_MERGE_RANK, -1, -1)
        )
    )
    merges.rank[unknown_id] = -1
    for piece, (piece_id, _) in pieces.items():
        parts, max_rank = list(piece), -1
        while len(parts) > 2 and max_rank < _NO_MERGE_RANK:
            rank, pos = min(
                (ranks.get(parts[pos] + parts[pos + 1], _NO_MERGE_RANK), pos)
                for pos in range(len(parts) - 1)
            )
            parts[pos : pos + 2], max_rank = [parts[pos] + parts[pos + 1]], max(
                max_rank, rank
            )
        merges.length[piece_id] = len(piece)
        if len(piece) == 1:
            merges.rank[piece_id] = -1
        elif max_rank <= ranks[piece]:
            merges.rank[piece_id] = ranks[piece]
            merges.left[piece_id], merges.right[piece_id] = (
                pieces.get(part, [unknown_id])[0] for part in parts
            )
        elif max_rank < _NO_MERGE_RANK:
            raise ValueError(f"the piece {piece!r} ranks before one of its own parts")
    return merges
