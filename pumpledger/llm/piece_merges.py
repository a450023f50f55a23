"""Vectorised byte-pair encoding (BPE) merges, applied in rounds to a flat array of symbols from many words."""

import heapq
from collections.abc import Mapping

import numpy as np

from pumpledger.llm.key_index import KeyIndex
from pumpledger.llm.ragged import Ragged

_NO_MERGE = 2**30
# Each round applies one merge per word, which is quadratic in word length, so longer words use a heap instead.
_MAX_BATCH_MERGE_LENGTH = 512


class MergeTable:
    """BPE merge rules for adjacent symbols. The lowest rank merges first, with ties going to the leftmost pair."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        """``merges`` maps (left, right) to (rank, merged symbol)."""
        entries = sorted(
            (left << 32 | right, *rule) for (left, right), rule in merges.items()
        )
        self._pairs, self._ranks, self._merged = np.array(
            [*entries, (2**63 - 1, _NO_MERGE, 0)]
        ).T.copy()
        self._index = KeyIndex(self._pairs[:-1])

    def merge(self, words: Ragged) -> np.ndarray:
        """Apply merges until none remain. Return each final symbol at its start position, with -1 elsewhere."""
        result = np.full(len(words.values), -1)
        lengths = words.lengths
        is_short = lengths <= _MAX_BATCH_MERGE_LENGTH
        positions = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_in_rounds(
            words.values[positions], positions, lengths[is_short], result
        )
        for word_idx in np.flatnonzero(~is_short):
            span = slice(*words.offsets[word_idx : word_idx + 2])
            result[span] = self._merge_by_heap(words.values[span].tolist())
        return result

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's table index, or -1 (the trailing sentinel entry) if it has no merge rule."""
        return self._index.find(left << 32 | right)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        entries = self._find(symbols, np.roll(symbols, -1))
        while len(symbols):
            ends = np.cumsum(lengths)
            entries[ends - 1] = -1
            # Pack the position into the low bits so one minimum per word finds the lowest rank and its leftmost pair.
            best = np.minimum.reduceat(
                self._ranks.take(entries) << 32 | np.arange(len(symbols)),
                ends - lengths,
            )
            has_merge = best >> 32 < _NO_MERGE
            merge_idx = best[has_merge] & 0xFFFFFFFF
            symbols[merge_idx] = self._merged[entries[merge_idx]]

            is_active = np.repeat(has_merge, lengths)
            finished_idx = np.flatnonzero(~is_active)
            out[positions.take(finished_idx)] = symbols.take(finished_idx)
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols.take(active_idx)
            positions = positions.take(active_idx)
            entries = entries.take(active_idx)
            lengths = lengths[has_merge] - 1

            merge_idx += np.cumsum(lengths) + 1 - ends[has_merge]
            for changed_idx in (merge_idx - 1, merge_idx):
                entries[changed_idx] = self._find(
                    symbols[changed_idx], symbols.take(changed_idx + 1, mode="clip")
                )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Use a heap to apply the same merges in the same order to one very long word, such as a page of dashes."""
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair_key(left: int) -> int:
            return (
                symbols[left] << 32 | symbols[next_idx[left]]
                if left >= 0 and next_idx[left] < end
                else -1
            )

        def push_candidate(left: int) -> None:
            pair = get_pair_key(left)
            if self._pairs[entry := self._pairs.searchsorted(pair)] == pair:
                heapq.heappush(
                    heap,
                    (int(self._ranks[entry]), left, pair, int(self._merged[entry])),
                )

        for position in range(end):
            push_candidate(position)
        while heap:
            _, left, pair, merged = heapq.heappop(heap)
            if get_pair_key(left) == pair:
                right = next_idx[left]
                symbols[left], symbols[right] = merged, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols
