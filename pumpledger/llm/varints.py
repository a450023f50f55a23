"""Varint encoding (seven bits per byte) for rows of non-negative integers, to reduce shuffle size for small values."""

import numpy as np
import pyarrow as pa

from pumpledger.llm.ragged import Ragged

_CONTINUATION_BIT = 0x80


def pack(numbers: Ragged) -> pa.BinaryArray:
    """Encode each row as one binary value. Varints are little-endian, with the top bit set on all but the last byte."""
    remaining = numbers.values
    byte_widths = np.ones(len(remaining), np.int8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_widths += remaining >= 1 << shift
    encoded = Ragged.from_lengths(
        np.empty(byte_widths.sum(dtype=np.int64), np.uint8), byte_widths
    )
    positions = encoded.offsets[:-1]
    while len(remaining):
        encoded.values[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        pending = np.flatnonzero(remaining >= _CONTINUATION_BIT)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    encoded.values[encoded.offsets[1:] - 1] ^= _CONTINUATION_BIT
    return (
        Ragged(encoded.values, encoded.offsets[numbers.offsets])
        .to_binary()
        .cast(pa.binary())
    )


def unpack(values: pa.Array) -> Ragged:
    """Decode rows encoded by :func:`pack`."""
    encoded = Ragged.from_strings(values)
    end_positions = np.flatnonzero(encoded.values < _CONTINUATION_BIT)
    numbers = encoded.values[end_positions].astype(np.int64)
    byte_widths = np.diff(end_positions, prepend=-1)
    pending = np.flatnonzero(byte_widths > 1)
    bytes_read = 1
    while len(pending):
        numbers[pending] = (
            numbers[pending] << 7
            | encoded.values[end_positions[pending] - bytes_read] ^ _CONTINUATION_BIT
        )
        bytes_read += 1
        pending = pending[byte_widths[pending] > bytes_read]
    return Ragged(numbers, np.searchsorted(end_positions, encoded.offsets))


def pack_ascending(numbers: Ragged) -> pa.BinaryArray:
    """Delta-encode rows that are sorted in ascending order, then encode the deltas with :func:`pack`."""
    deltas = np.diff(numbers.values, prepend=0)
    deltas[numbers.firsts] = numbers.values[numbers.firsts]
    return pack(Ragged(deltas, numbers.offsets))


def unpack_ascending(values: pa.Array) -> Ragged:
    """Decode rows encoded by :func:`pack_ascending`. Prefix sums may overflow, but their differences stay correct."""
    deltas = unpack(values)
    prefix_sums = np.concatenate(([0], np.cumsum(deltas.values)))
    return Ragged(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.lengths),
        deltas.offsets,
    )
