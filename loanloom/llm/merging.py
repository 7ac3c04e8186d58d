"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

Words are stored in one flat array. Each pass uses a segmented minimum to find every word's lowest-ranked pair (leftmost
on ties), merges all of these pairs at once, and compacts the array to the words that may have merges remaining.
"""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from loanloom.llm.ragged import Ragged, lengths_to_offsets

_NO_RANK = np.iinfo(np.int32).max
_DELETED = -1
# Each pass applies one merge per word, so a word with a million symbols would need a million full passes. After this
# many passes, unfinished words fall back to a priority queue, which applies the merges in the same order.
_ARRAY_PASSES = 128


class MergeTable:
    """BPE merge rules, mapping each symbol pair to a rank and a merged symbol. Lower ranks are applied first."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        """Build the table from (left symbol, right symbol, rank, merged symbol) tuples."""
        # The last row is the fallback for pairs with no merge rule.
        lefts, rights, ranks, merged = np.array(
            [*merges, (_NO_RANK, 0, _NO_RANK, _DELETED)], np.int64
        ).T
        self._pairs = pd.Index(lefts << 32 | rights)
        self._ranks = ranks.astype(np.int32)
        self._merged = merged.astype(np.int32)

    def merge(self, words: Ragged) -> Ragged:
        """Apply merges until none remain and return the resulting symbols of each word. Words must be non-empty."""
        result = np.full(len(words.values), _DELETED, np.int32)
        symbols = words.values.astype(np.int32)
        lengths = words.lengths
        orig_idx = np.arange(len(symbols), dtype=np.int32)
        ranks, merged = self._look_up(symbols, np.roll(symbols, -1))
        ranks[words.offsets[1:] - 1] = _NO_RANK
        for _ in range(_ARRAY_PASSES):
            if not len(lengths):
                break
            offsets = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            done_idx = np.flatnonzero(~keep_mask)
            result[orig_idx[done_idx]] = symbols[done_idx]

            pos = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[pos], ranks[pos], keep_mask[pos + 1] = merged[pos], _NO_RANK, False
            prev_pos = pos[pos > offsets[:-1][can_merge]] - 1
            inner_pos = pos[pos + 2 < offsets[1:][can_merge]]
            ranks[prev_pos], merged[prev_pos] = self._look_up(
                symbols[prev_pos], symbols[prev_pos + 1]
            )
            ranks[inner_pos], merged[inner_pos] = self._look_up(
                symbols[inner_pos], symbols[inner_pos + 2]
            )

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            orig_idx = orig_idx[keep_idx]
            ranks = ranks[keep_idx]
            merged = merged[keep_idx]
            lengths = lengths[can_merge] - 1
        for start, length in zip(lengths_to_offsets(lengths), lengths):
            word_slice = slice(start, start + length)
            result[orig_idx[word_slice]] = self._finish(symbols[word_slice].tolist())
        return words.with_values(result).keep(result != _DELETED)

    def _look_up(
        self, lefts: np.ndarray, rights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and merged symbol of each pair."""
        rows = self._pairs.get_indexer(lefts.astype(np.int64) << 32 | rights)
        return self._ranks[rows], self._merged[rows]

    def _finish(self, symbols: list[int]) -> list[int]:
        """Finish merging a long word using a heap. The right symbol of each merged pair is replaced with `_DELETED`."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < size:
                left, right = symbols[pos], symbols[next_pos[pos]]
                if (pair := left << 32 | right) in self._pairs:
                    row = self._pairs.get_loc(pair)
                    heapq.heappush(
                        heap,
                        (
                            int(self._ranks[row]),
                            pos,
                            left,
                            right,
                            int(self._merged[row]),
                        ),
                    )

        for pos in range(size):
            push_candidate(pos)
        while heap:
            _, pos, left, right, merged = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = merged, _DELETED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols
