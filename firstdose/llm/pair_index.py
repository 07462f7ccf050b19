"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using an inverted index of pair positions.

Words are stored contiguously as linked lists of symbols. The index maps the merge rank of each pair present to all of
its positions. Each step applies the lowest-ranked merge across all words and reindexes only the adjacent pairs.
Entries invalidated by a merge are deleted lazily: they stay in the index and are skipped when their rank is processed.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from firstdose.llm.batches import lengths_to_offsets

_SENTINEL = -1


class Merges:
    """A vocabulary's BPE merge rules, given as ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.left, self.right, self.merged = np.array(rules, np.int32).reshape(-1, 3).T
        # Duplicate pairs use their last rank. A trailing sentinel key keeps binary search results in bounds.
        ranks = {
            key: rank
            for rank, key in enumerate(_pair_keys(self.left, self.right).tolist())
        }
        self._keys = np.array([*sorted(ranks), np.iinfo(np.int64).max])
        self._ranks = np.array(
            [ranks.get(key, _SENTINEL) for key in self._keys.tolist()], np.int32
        )
        min_rank_by_symbol: dict[int, int] = {}
        for rank, (left, right, _) in enumerate(rules):
            min_rank_by_symbol.setdefault(left, rank)
            min_rank_by_symbol.setdefault(right, rank)
        self.enables_lower = [
            min_rank_by_symbol.get(merged, rank) < rank
            for rank, (_, _, merged) in enumerate(rules)
        ]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or -1 if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _SENTINEL)


def merge_words(
    symbols: np.ndarray, word_offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges until none remain, and return the tokens and updated word offsets. Words must be non-empty."""
    index = _PairIndex(symbols, word_offsets, merges)
    while index.active_ranks:
        index.merge_lowest()
    is_token = index.symbols[:-1] != _SENTINEL
    return index.symbols[:-1][is_token], lengths_to_offsets(is_token)[word_offsets]


class _PairIndex:
    """Inverted index from merge rank to pair positions.

    A pair's position is that of its left symbol. Position -1 marks a word boundary and holds no symbol.
    """

    def __init__(
        self, symbols: np.ndarray, word_offsets: np.ndarray, merges: Merges
    ) -> None:
        self.symbols = np.append(symbols, np.int32(_SENTINEL))
        self.active_ranks: list[int] = []
        self._merges, self._bounds = merges, word_offsets
        self._positions: dict[int, list[np.ndarray]] = {}
        all_positions = np.arange(len(self.symbols), dtype=np.int32)
        self._before = all_positions - 1
        self._after = all_positions + 1
        self._before[word_offsets[:-1]] = self._after[word_offsets[1:] - 1] = _SENTINEL
        self._enter(all_positions[:-1])

    def merge_lowest(self) -> None:
        """Apply the lowest-ranked pending merge and index the pairs that the new tokens form with their neighbours."""
        rank = heapq.heappop(self.active_ranks)
        positions = self._take(rank)
        if not len(positions):
            return
        right_positions = self._after[positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self._merges.merged[rank],
            _SENTINEL,
        )
        self._after[positions] = next_positions = self._after[right_positions]
        self._before[next_positions] = positions
        prev_positions = self._before[positions]
        prev_positions[1:][prev_positions[1:] == positions[:-1]] = _SENTINEL
        self._enter(
            np.concatenate((prev_positions[prev_positions != _SENTINEL], positions))
        )

    def _take(self, rank: int) -> np.ndarray:
        """Pop the index entries for ``rank`` and return the sorted positions to merge in this step."""
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = np.sort(
            positions[
                (self.symbols[positions] == left)
                & (self.symbols[self._after[positions]] == right)
            ]
        )
        if self._merges.enables_lower[rank]:
            # This merge can create a lower-ranked pair that takes priority, so merge only the leftmost pair per word.
            is_first_in_word = (
                np.diff(self._bounds.searchsorted(positions, "right"), prepend=0) > 0
            )
            self._enter(positions[~is_first_in_word])
            return positions[is_first_in_word]
        if left == right and len(positions):
            # Pairs overlap in a run like "aaaaa", so merge alternate pairs starting from the left.
            indices = np.arange(len(positions))
            overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
            return positions[
                (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2
                == 0
            ]
        return positions

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks_of(
            self.symbols[positions], self.symbols[self._after[positions]]
        )
        positions = positions[ranks != _SENTINEL]
        ranks = ranks[ranks != _SENTINEL]
        if not len(positions):
            return
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)], strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self._positions[rank].append(positions[start:end])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
