"""An adaptive context-mixing range coder for a block of token ids.

The block is split into *lanes* that advance in lockstep, so NumPy codes one id from every lane at once. Each lane
has its own range coder; all share one model, which is reset for every block and updated after every step.
All arithmetic is exact, so the encoded output is portable across machines.
"""

import struct

import numpy as np

MAX_VOCABULARY = 2**19

# Avoid a power of two, which would thrash the cache when transposing lanes and steps.
_LANE_IDS = 500
_HEADER = "<QI"

# Order-0 frequencies sum to at most 2**20 and the mixing weights to 2**7.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 7
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# A lane's range starts at 2**62. When it falls below 2**30, the lane emits a 32-bit digit and renormalises.
_DIGIT_BITS, _LOW_BITS = 32, 30
_FULL_RANGE = 1 << (_DIGIT_BITS + _LOW_BITS)

_ORDER2_BITS = 17
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
# Added to a context's confidence on a hit. A miss decrements the confidence, or replaces the prediction at zero.
_CONFIDENCE_GAIN = 3


class _MixtureModel:
    """Predicts the next id in each lane from a weighted mixture of three context orders.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict a single id from the previous one or
    two. The weights reflect each order's hit rate, given the confidence levels of the two and whether they agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._vocabulary = vocab_size
        self._counts = np.zeros(vocab_size, np.int64)
        # Order-1 contexts, then order-2 contexts. Each entry packs the predicted id, with confidence in the low bits.
        self._table = np.zeros(vocab_size + (1 << _ORDER2_BITS), np.int32)
        self._contexts = np.repeat([[0], [vocab_size]], n_lanes, axis=1)
        self._previous = np.zeros(n_lanes, np.int32)
        # Hit counts per mixer context (confidences and agreement): neither order, order 1 only, order 2 only, both.
        self._outcomes = np.zeros((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._steps = 0
        self._refresh()
        self._predict()

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Find the ids whose intervals contain ``targets``: subtract the order-1 and order-2 mass, then use order 0."""
        if self._id_at is None:
            ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._id_at = np.repeat(ids, self._widths)
        peak_mass = targets - self._weight * self._starts.take(
            self._guesses, mode="clip"
        )
        second_is_lower = (self._guesses[1] - self._guesses[0]) >> 31
        peak_mass[0] -= self._peaks[1] & second_is_lower
        peak_mass[1] -= self._peaks[0] & ~second_is_lower
        peak_mass = np.minimum(peak_mass & ~(peak_mass >> 31), self._peaks)
        # At this magnitude, float64 division gives the exact integer quotient and is faster than integer division.
        cum_freqs = ((targets - peak_mass[0] - peak_mass[1]) / self._weight).astype(
            np.intp
        )
        return self._id_at.take(cum_freqs, mode="clip").astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval in the cumulative mixture, and update the model."""
        # Bitmasks that are all ones where a prediction is less than the id and equal to the id, respectively.
        below = (self._guesses - ids) >> 31
        hits = ((self._guesses ^ ids) - 1) >> 31
        mass_below = self._peaks & below
        hit_mass = self._peaks & hits
        indices = ids.astype(np.intp)
        start = (
            self._weight * self._starts.take(indices, mode="clip")
            + mass_below[0]
            + mass_below[1]
        )
        width = (
            self._weight * self._widths.take(indices, mode="clip")
            + hit_mass[0]
            + hit_mass[1]
        )
        self._learn(ids, indices, hits)
        self._predict()
        return start, width

    def _learn(self, ids: np.ndarray, indices: np.ndarray, hits: np.ndarray) -> None:
        """Update the model with the observed ids. When lanes share a context, the last write wins."""
        np.add.at(self._counts, indices, 1)
        outcomes = (self._situation * 2 - hits[1]) * 2 - hits[0]
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )

        confidence = self._trust - 1 + (hits & (_CONFIDENCE_GAIN + 1))
        retained = (
            self._guesses << _CONFIDENCE_BITS
            | (confidence | -(confidence >> _CONFIDENCE_BITS)) & _MAX_CONFIDENCE
        )
        entries = retained ^ ((retained ^ ids << _CONFIDENCE_BITS) & confidence >> 31)
        self._table[self._contexts.reshape(-1)] = entries.reshape(-1)

        bigram_hash = (self._previous * 0x2C1B3C6D + ids * 0x297A2D39).view(
            np.uint32
        ) >> (32 - _ORDER2_BITS)
        self._contexts[0], self._contexts[1], self._previous = (
            indices,
            bigram_hash + self._vocabulary,
            ids,
        )
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._refresh()

    def _predict(self) -> None:
        entries = self._table.take(self._contexts, mode="clip")
        self._guesses, self._trust = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        agreement_mask = ((self._guesses[0] ^ self._guesses[1]) - 1) >> 31
        self._situation = (
            self._trust[0] << _CONFIDENCE_BITS | self._trust[1]
        ) * 2 - agreement_mask
        self._peaks = self._peak_table.take(self._situation, axis=1, mode="clip")
        self._weight = (
            (1 << _TOTAL_BITS) - self._peaks[0] - self._peaks[1]
        ) >> _FREQUENCY_BITS

    def _refresh(self) -> None:
        """Recompute frequencies and weights whenever the counts double. Every id keeps a non-zero probability."""
        frequency_budget = (1 << _FREQUENCY_BITS) - self._vocabulary
        smoothed_counts = self._counts * 256 + 1
        self._widths = (
            1 + smoothed_counts * frequency_budget // smoothed_counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._id_at = None
        _, order1_only, order2_only, both = self._outcomes.T
        weighted_hits = (
            np.stack((2 * order1_only + both, 2 * order2_only + both)) << _WEIGHT_BITS
        )
        self._peak_table = (
            weighted_hits // (2 * self._outcomes.sum(axis=1) + 4)
        ).astype(np.int32) << _FREQUENCY_BITS


def compress(ids: np.ndarray) -> bytes:
    """Range-encode token ids, which must be in ``[0, MAX_VOCABULARY)``."""
    vocab_size = int(ids.max(initial=0)) + 1
    if ids.min(initial=0) < 0 or vocab_size > MAX_VOCABULARY:
        raise ValueError(f"Token ids must lie between 0 and {MAX_VOCABULARY - 1}.")
    n_lanes, n_steps = _lane_shape(len(ids))
    model = _MixtureModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    digits, emitting_lanes = [], []

    for step_ids in (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    ):
        start, width = model.advance(step_ids)
        range_size >>= _TOTAL_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _LOW_BITS)
        digits.append(low[renorm_lanes])
        emitting_lanes.append(renorm_lanes)
        low[renorm_lanes] = (digits[-1] & ((1 << _LOW_BITS) - 1)) << _DIGIT_BITS
        range_size[renorm_lanes] <<= _DIGIT_BITS

    # Flush one last digit, rounded up so that the zero-padded value stays inside the final range.
    digits.append(low + (1 << _LOW_BITS) - 1)
    digit_lanes = np.concatenate([*emitting_lanes, np.arange(n_lanes)]).astype(
        np.min_scalar_type(n_lanes)
    )
    stream = np.concatenate(digits)[np.argsort(digit_lanes, kind="stable")] >> _LOW_BITS
    while (carries := stream >> _DIGIT_BITS).any():
        stream -= carries << _DIGIT_BITS
        stream[:-1] += carries[1:]
    header = struct.pack(_HEADER, len(ids), vocab_size)
    return (
        header
        + np.bincount(digit_lanes).astype("<u2").tobytes()
        + stream.astype("<u4").tobytes()
    )


def decompress(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`compress` into the original ids, as unsigned 32-bit integers."""
    n_tokens, vocab_size = struct.unpack_from(_HEADER, encoded)
    n_lanes, n_steps = _lane_shape(n_tokens)
    lengths = np.frombuffer(encoded, "<u2", n_lanes, struct.calcsize(_HEADER)).astype(
        np.int64
    )
    stream = np.frombuffer(
        encoded, "<u4", offset=struct.calcsize(_HEADER) + 2 * n_lanes
    ).astype(np.int64)
    stream = np.insert(stream, np.cumsum(lengths), 0)
    cursor = np.cumsum(lengths + 1) - lengths
    # The range ends two bits before a digit boundary, so each refill spans two digits.
    extra_bits = _DIGIT_BITS - _LOW_BITS
    refills = (stream[:-1] & ((1 << extra_bits) - 1)) << _LOW_BITS | stream[
        1:
    ] >> extra_bits
    offset = stream[cursor - 1] << _LOW_BITS | stream[cursor] >> extra_bits
    range_size = np.full(n_lanes, _FULL_RANGE)

    model = _MixtureModel(vocab_size, n_lanes)
    ids = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        range_size >>= _TOTAL_BITS
        ids[step] = step_ids = model.find((offset // range_size).astype(np.int32))
        start, width = model.advance(step_ids)
        offset -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _LOW_BITS)
        offset[renorm_lanes] = (
            offset[renorm_lanes] << _DIGIT_BITS | refills[cursor[renorm_lanes]]
        )
        cursor[renorm_lanes] += 1
        range_size[renorm_lanes] <<= _DIGIT_BITS
    return np.ascontiguousarray(ids.T).reshape(-1)[:n_tokens]


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane."""
    n_lanes = max(-(-n_tokens // _LANE_IDS), 1)
    return n_lanes, -(-n_tokens // n_lanes)
