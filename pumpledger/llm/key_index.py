"""Vectorised lookups in a fixed set of integer keys."""

import numpy as np

# Fibonacci hashing: 2**64 divided by the golden ratio. The top bits of the product depend on all bits of the key.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# At this load factor, about 90% of lookups finish on the first probe.
_SLOTS_PER_KEY = 8


class KeyIndex:
    """A hash table with linear probing. Unlike binary search, lookup time does not grow with vocabulary size."""

    def __init__(self, keys: np.ndarray):
        """Build the index from ``keys``, which must be distinct 64-bit integers."""
        # Append a sentinel key for empty slots, which hold index -1.
        self._keys = np.append(keys.astype(np.int64), 0)
        self._bits = (_SLOTS_PER_KEY * len(self._keys)).bit_length()
        self._slots = np.full(2**self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._homes(self._keys[:-1])
        while len(pending):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = pending[is_empty]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each 64-bit query key among the indexed keys, or -1 if it is missing."""
        slots = self._homes(query_keys)
        indices = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero(self._is_another(indices, query_keys))
        while len(pending):
            slots[pending] += 1
            indices[pending] = self._slots.take(slots[pending], mode="wrap")
            pending = pending[self._is_another(indices[pending], query_keys[pending])]
        return indices

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _is_another(self, indices: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
        return (indices >= 0) & (self._keys.take(indices) != query_keys)
