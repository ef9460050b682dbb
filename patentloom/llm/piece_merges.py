"""Vectorised byte-pair encoding (BPE) merges for a batch of words, on flat NumPy arrays."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

ABSORBED = -1
# Each round applies one merge per word, so longer words would cost O(rounds * length).
MAX_VECTORIZED_WORD_LENGTH = 128


class MergeTable:
    """BPE merge rules, mapping each pair of pieces to its merged piece and rank.

    Args:
        ids: Mapping from the text of each non-special piece to its id.
        scores: Scores indexed by id. The highest-scoring pair merges first, leftmost on ties.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        self._nothing = vocab_size = len(scores)
        merges = {
            ids[piece[:split]] * vocab_size + ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        merges[vocab_size * vocab_size] = self._nothing
        self._pairs, self._joined = np.array(sorted(merges.items())).T.copy()
        bigrams = {
            ids[a] * vocab_size + ids[b] for piece in ids for a, b in pairwise(piece)
        }
        self._inner_pairs = np.array([*sorted(bigrams), vocab_size * vocab_size])
        self._ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1], vocab_size
        )

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Merge the character ids of concatenated words until no mergeable pair remains.

        Returns each final piece id at the index of its first character, and ``ABSORBED`` elsewhere.
        """
        # Split words at character bigrams that occur in no piece, since no merge can cross them.
        pair_keys = np.roll(symbols, 1) * self._nothing + symbols
        is_boundary = (
            self._inner_pairs[np.searchsorted(self._inner_pairs, pair_keys)]
            != pair_keys
        )
        is_word_start = is_word_start | is_boundary
        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(symbols))
        is_long = lengths > MAX_VECTORIZED_WORD_LENGTH

        pieces = np.empty_like(symbols)
        short_mask = np.repeat(~is_long, lengths)
        pieces[short_mask] = self._merge_in_rounds(
            symbols[short_mask], is_word_start[short_mask]
        )
        for start, end in zip(
            starts[is_long], (starts + lengths)[is_long], strict=True
        ):
            pieces[start:end] = self._merge_by_queue(symbols[start:end])
        return pieces

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * self._nothing + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._joined[indices], self._nothing
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Merge the best-ranked pair of each word per round, dropping words as they finish."""
        pieces = np.full_like(symbols, ABSORBED)
        source_indices = np.arange(len(symbols))
        merged_ids = np.empty_like(symbols)
        stale = np.ones(len(symbols), bool)
        while len(symbols):
            merged_ids[stale] = self._nothing
            left = np.flatnonzero(stale[:-1] & ~is_word_start[1:])
            merged_ids[left] = self._join(symbols[left], symbols[left + 1])

            starts = np.flatnonzero(is_word_start)
            priorities = self._ranks[merged_ids] << 32 | np.arange(len(symbols))
            rank, pos = np.divmod(np.minimum.reduceat(priorities, starts), 1 << 32)
            has_merge = rank < self._nothing
            active = np.repeat(has_merge, np.diff(starts, append=len(symbols)))
            pieces[source_indices[~active]] = symbols[~active]

            pos = pos[has_merge]
            symbols[pos] = merged_ids[pos]
            active[pos + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[pos] = stale[pos - 1] = True
            indices = np.flatnonzero(active)
            symbols, is_word_start, source_indices, merged_ids, stale = (
                arr[indices]
                for arr in (symbols, is_word_start, source_indices, merged_ids, stale)
            )
        return pieces

    def _merge_by_queue(self, word: np.ndarray) -> list[int]:
        """Merge one long word with a heap in O(n log n), in the same order as the batched path."""
        symbols, size = word.tolist(), len(word)
        next_pos = np.arange(1, size + 1)
        prev_pos = np.arange(-1, size)

        def get_merged_id(pos: int) -> int:
            if pos < 0 or symbols[pos] == ABSORBED or next_pos[pos] == size:
                return self._nothing
            pair_key = symbols[pos] * self._nothing + symbols[next_pos[pos]]
            index = self._pairs.searchsorted(pair_key)
            return (
                int(self._joined[index])
                if self._pairs[index] == pair_key
                else self._nothing
            )

        ranks = self._ranks[self._join(word[:-1], word[1:])]
        positions = np.flatnonzero(ranks < self._nothing)
        queue = np.sort(ranks[positions] * size + positions).tolist()
        while queue:
            rank, pos = divmod(heapq.heappop(queue), size)
            if self._ranks[merged_id := get_merged_id(pos)] != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = merged_id, ABSORBED
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (int(prev_pos[pos]), pos):
                if (merged_id := get_merged_id(changed_pos)) != self._nothing:
                    heapq.heappush(
                        queue, int(self._ranks[merged_id]) * size + changed_pos
                    )
        return symbols
