"""Shingling, SuperMinHash signatures (Ertl, 2017), and LSH banding for finding similar sets."""

from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pumpledger.llm.ragged import Ragged, splitmix64
from pumpledger.llm.texts import hash_parts

_EMPTY_SLOT = np.iinfo(np.uint64).max
_MAX_ROWS_PER_BAND = 8


class Banding(NamedTuple):
    """LSH parameters: ``bands`` bands of ``rows`` signature values. Candidates match in at least ``shared`` bands."""

    bands: int
    rows: int
    shared: int


def choose_banding(threshold: float, bands: int, miss_rate: float) -> Banding:
    """Choose the most selective banding whose false negative rate at ``threshold`` is at most ``miss_rate``.

    Requiring several matching bands is preferred over longer bands, because it filters out the many documents
    that share only a single passage.
    """

    def max_required_matches(rows: int) -> int:
        match_prob = threshold**rows
        binomial_pmf = [
            comb(bands, k) * match_prob**k * (1 - match_prob) ** (bands - k)
            for k in range(bands)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate, "right"))

    options = [
        Banding(bands, rows, max_required_matches(rows))
        for rows in range(1, _MAX_ROWS_PER_BAND + 1)
    ]
    best = max(options, key=lambda option: (min(option.shared, 3), option.rows))
    if not best.shared:
        raise ValueError(
            f"{bands} bands are too few to find pairs at similarity {threshold}."
        )
    return best


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Splits on ASCII whitespace and lowercases A-Z. A text under ``width`` words has one shingle, or none if blank.
    """
    words, _ = hash_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    shingles = words.values.copy()
    for step in range(1, width):
        extended = splitmix64(shingles[:-step]) + words.values[step:]
        np.copyto(shingles[:-step], extended, where=remaining[:-step] > step)
    is_complete = remaining >= width
    is_complete[words.firsts] = True
    return Ragged(shingles, words.offsets).where(is_complete).distinct()[0]


def signatures(sets: Ragged, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` values for each set.

    Each element generates its own permutation of the slots and assigns ``rank + fraction`` to the slot at each rank;
    each slot keeps its minimum. An element can't have a low rank in many slots, which gives lower variance than
    independent hashes. Ranks are processed in ascending order, so a set can stop early once all its slots are filled.
    """
    slots = np.full((len(sets), size), _EMPTY_SLOT)
    elements, set_indices = sets.values, sets.owners
    swaps = np.empty((0, len(elements)), np.int16)
    is_active = sets.lengths > 0
    for rank, seed in enumerate(splitmix64(np.arange(1, size + 1, dtype=np.uint64))):
        if not len(elements):
            break
        hashes = splitmix64(elements + seed)
        swap_indices = (rank + (((hashes >> 32) * (size - rank)) >> 32)).astype(
            np.int16
        )
        # Undo the earlier Fisher-Yates swaps to find the slot at the swap index without storing permutations.
        slot_indices = swap_indices.copy()
        for prev_rank in reversed(range(rank)):
            slot_indices[slot_indices == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            slots.reshape(-1),
            set_indices * size + slot_indices,
            (hashes & 0xFFFFFFFF) | (rank << 32),
        )

        is_active[is_active] = (slots[is_active] == _EMPTY_SLOT).any(axis=1)
        active_indices = np.flatnonzero(is_active[set_indices])
        elements = elements[active_indices]
        set_indices = set_indices[active_indices]
        swaps = np.vstack((swaps, swap_indices)).take(active_indices, axis=1)
    return slots


def band_keys(sets: Ragged, banding: Banding) -> Ragged:
    """Hash each band of each set's signature to a signed 64-bit key."""
    values = signatures(sets, banding.bands * banding.rows).reshape(
        len(sets), banding.bands, banding.rows
    )
    keys = np.tile(np.arange(1, banding.bands + 1, dtype=np.uint64), (len(sets), 1))
    for row in range(banding.rows):
        keys = splitmix64(keys) + values[:, :, row]
    return Ragged(
        keys.view(np.int64).reshape(-1), np.arange(len(sets) + 1) * banding.bands
    )
