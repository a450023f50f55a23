"""Variable-length rows stored in one flat NumPy array, for vectorised processing of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Ragged:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Ragged:
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_strings(cls, strings: pa.Array) -> Ragged:
        """Create a zero-copy view of the bytes in a string or binary array."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """The start offsets of the non-empty rows."""
        return self.offsets[:-1][self.lengths > 0]

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        return gather_spans(self.values, starts, self.offsets[indices + 1] - starts)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values with a boolean mask, preserving every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def runs(self) -> tuple[Ragged, np.ndarray]:
        """Run-length encode each row, returning the run values and run lengths."""
        is_run_start = np.ones(len(self.values), bool)
        is_run_start[1:] = self.values[1:] != self.values[:-1]
        is_run_start[self.firsts] = True
        starts = np.flatnonzero(is_run_start)
        run_values = Ragged(self.values[starts], np.searchsorted(starts, self.offsets))
        return run_values, np.diff(starts, append=len(self.values))

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows.runs()


def gather_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Gather spans of ``values`` into a ragged array with one row per span."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return Ragged(values[indices], offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
