"""Document fingerprints based on locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are parsed recursively until
a single root hash remains. Phrase boundaries come from deterministic coin tossing (Cole and Vishkin, 1986), which
depends on only a few neighbouring symbols. Identical substrings are therefore parsed the same way at any offset,
except for a few phrases at either end.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
)

from pumpledger.llm.ragged import Ragged, splitmix64
from pumpledger.llm.texts import map_texts, chunk_slices, whole_text

# Level 2 phrases span about nine bytes. Shorter phrases identify the language rather than the document.
LOWEST_LEVEL = 2
_ROOT_BYTES, _BIN_BYTES = 8, 2
# Four rounds reduce 64-bit hashes to six labels, so a local minimum occurs at least every ten symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = splitmix64(np.arange(1, 17, dtype=np.uint64)) | 1
_RUN_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2**19


def fingerprints(*texts: Column | str, bins: int = 64) -> Column:
    """Return an array with the fingerprint of each full text. Duplicate texts in a chunk are parsed only once.

    A fingerprint is a hex string: the root hash of the text, followed by a MinHash sketch of its phrases with
    ``bins`` bins. It depends only on the text. Null is treated as an empty string, whose fingerprint is all zeros.
    """

    @arrow_udf("array<string>")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_bytes = (
                pc.binary_length(batch.flatten())
                .to_numpy()
                .reshape(len(batch), -1)
                .sum(axis=1)
            )
            for chunk in chunk_slices(row_bytes, _CHUNK_BYTES):
                encoded = batch[chunk].flatten().dictionary_encode()
                digests = _compute_fingerprints(encoded.dictionary, bins).take(
                    encoded.indices
                )
                yield pa.ListArray.from_arrays(
                    pc.subtract(batch[chunk].offsets, batch[chunk].offsets[0]), digests
                )

    return fingerprint_udf(array(*map(whole_text, texts)))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from fingerprints of the same size.

    Returns 1 for identical texts, including two empty ones, and null if either fingerprint is null.
    """
    empty_bin = lit(bytes(_BIN_BYTES))

    def compare_bins(pair: Column) -> Column:
        def bin_matches(start: Column) -> Column:
            left_bin, right_bin = (
                substring(pair[side], start, _BIN_BYTES) for side in ("mine", "theirs")
            )
            return when(left_bin != right_bin, False).when(left_bin != empty_bin, True)

        starts = sequence(lit(_ROOT_BYTES + 1), length(pair["mine"]), lit(_BIN_BYTES))
        return array_compact(transform(starts, bin_matches))

    def match_ratio(flags: Column) -> Column:
        return coalesce(
            try_divide(array_size(array_remove(flags, False)), array_size(flags)),
            lit(1.0),
        )

    # Pass the fingerprints as lambda arguments so they are decoded once rather than once per bin.
    pair = array(struct(unhex(left).alias("mine"), unhex(right).alias("theirs")))
    return when(
        left.isNotNull() & right.isNotNull(),
        transform(transform(pair, compare_bins), match_ratio)[0],
    )


def phrase_hashes(text: Column | str, min_level: int = 4) -> Column:
    """Return the distinct hashes of the text's phrases at ``min_level`` and above, including the root hash.

    A level n phrase spans about 3**n bytes. Texts that share a passage several times that long also share hashes,
    so exploding and joining on the hashes finds the passage. A null or empty text has no hashes.
    """

    def compute_hashes(texts: pa.Array) -> pa.Array:
        row_indices, hashes, _ = _extract_phrases(texts, min_level)
        grouped = hashes[np.argsort(row_indices, kind="stable")].view(np.int64)
        return (
            Ragged.from_lengths(grouped, np.bincount(row_indices, minlength=len(texts)))
            .distinct()[0]
            .to_lists()
        )

    return map_texts(text, compute_hashes, "array<long>")


def _compute_fingerprints(texts: pa.Array, bins: int) -> pa.Array:
    row_indices, hashes, roots = _extract_phrases(texts, LOWEST_LEVEL)
    empty_bin = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * bins, empty_bin)
    np.minimum.at(
        min_hashes,
        row_indices * bins + ((hashes >> 32) * bins >> 32).view(np.int64),
        hashes,
    )
    sketches = (
        np.where(min_hashes == empty_bin, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(-1, bins)
    )
    rows = np.hstack(
        (roots.astype(">u8")[:, None].view(np.uint8), sketches.view(np.uint8))
    )
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def _extract_phrases(
    texts: pa.Array, min_level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and hashes of all roots and phrases from ``min_level`` up, and each text's root hash."""
    symbols = Ragged.from_strings(texts)
    active_rows = np.arange(len(texts))
    roots = np.zeros(len(texts), np.uint64)
    row_indices, hashes, level = [], [], 0
    while len(symbols.values):
        symbols = _hash_next_level(symbols)
        level = level + 1
        lengths = symbols.lengths
        if level >= min_level:
            row_indices.append(np.repeat(active_rows, lengths))
            hashes.append(symbols.values)
        if (lengths == 1).any():
            roots[active_rows[lengths == 1]] = symbols.values[
                symbols.offsets[:-1][lengths == 1]
            ]
            symbols = Ragged.from_lengths(
                symbols.values[np.repeat(lengths > 1, lengths)], lengths[lengths > 1]
            )
            active_rows = active_rows[lengths > 1]
    nonempty_rows = np.flatnonzero(roots)
    return (
        np.concatenate([*row_indices, nonempty_rows]),
        np.concatenate([*hashes, roots[nonempty_rows]]),
        roots,
    )


def _hash_next_level(symbols: Ragged) -> Ragged:
    """Split the symbols into phrases and hash each phrase.

    Symbols are run-length encoded first, because coin tossing requires adjacent symbols to differ.
    """
    runs, run_lengths = symbols.runs()
    row_starts = runs.firsts
    labels = _toss_coins(runs.values, row_starts)
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    # Avoid single-symbol phrases at either end of a text, so each level is at most half as long as the previous one.
    is_boundary[row_starts - 1] = is_boundary[row_starts + 1] = False
    is_boundary[row_starts] = is_boundary[-1] = True

    boundaries = np.flatnonzero(is_boundary)
    positions = np.arange(len(labels)) - np.repeat(boundaries[:-1], np.diff(boundaries))
    terms = run_lengths.view(np.uint64) * _RUN_MULTIPLIER
    terms += runs.values
    terms *= _POSITION_MULTIPLIERS.take(positions)
    sums = np.diff(
        np.cumsum(terms, out=terms)[boundaries[1:] - 1], prepend=np.uint64(0)
    )
    return Ragged(splitmix64(sums), np.searchsorted(boundaries, runs.offsets))


def _toss_coins(labels: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Repeatedly relabel each symbol with the index and value of the lowest bit that differs from its predecessor."""
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[row_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = np.bitwise_count(lowest_bit - 1) * 2 + (labels & lowest_bit != 0)
    return labels
