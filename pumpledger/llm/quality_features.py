"""Surface-level text features that need no vocabulary, so they work for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pumpledger.llm.ragged import Ragged, splitmix64
from pumpledger.llm.texts import hash_parts

_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    bytes(range(0x80, 0x100)),
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|",
    b"#$%&*",
    b"+/<=>@[\\]^_`{}~",
)
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _CHARACTER_CLASSES] for byte in range(256)], float
)
# Inclusive upper bounds of the word length bins, in bytes. The last bin is unbounded.
_WORD_LENGTHS = (1, 2, 3, 5, 8, 12, 20)

FEATURE_COUNT = 2 * (len(_CHARACTER_CLASSES) + len(_WORD_LENGTHS) + 8) + 4


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``FEATURE_COUNT`` features for each text. An empty text yields all zeros.

    The features are the proportions of each character class, each word length bin, and duplicate words, bigrams
    and lines, along with their square roots and the log-scaled byte, word and line counts.
    """
    text_bytes = Ragged.from_strings(texts)
    words, word_sizes = hash_parts(pc.ascii_split_whitespace(texts))
    lines, _ = hash_parts(pc.split_pattern(texts, "\n"))
    has_previous = np.ones(len(words.values), bool)
    has_previous[words.firsts] = False
    bigrams = Ragged(
        splitmix64(np.roll(words.values, 1)) + words.values, words.offsets
    ).where(has_previous)

    byte_counts = np.array(
        [np.bincount(row, minlength=256) for row in text_bytes]
    ).reshape(-1, 256)
    n_bins = len(_WORD_LENGTHS) + 1
    bin_indices = words.owners * n_bins + np.searchsorted(_WORD_LENGTHS, word_sizes)
    word_counts = np.maximum(words.lengths, 1)
    ratios = np.column_stack(
        (
            np.einsum("tb,bc->tc", byte_counts, _CLASS_OF_BYTE)
            / np.maximum(text_bytes.lengths, 1)[:, None],
            np.bincount(bin_indices, minlength=len(words) * n_bins).reshape(-1, n_bins)
            / word_counts[:, None],
            (words.lengths - words.runs()[0].lengths) / word_counts,
            *_repetition_ratios(words),
            *_repetition_ratios(bigrams),
            *_repetition_ratios(lines),
        )
    )
    log_lengths = np.log1p(
        np.column_stack((text_bytes.lengths, words.lengths, lines.lengths))
    )
    return np.column_stack(
        (ratios, np.sqrt(ratios), log_lengths, np.sqrt(log_lengths[:, 1]))
    )


def _repetition_ratios(items: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row fractions of items that repeat any earlier item and that repeat the most frequent item."""
    distinct, counts = items.distinct()
    max_repeats = np.zeros(len(items), np.int64)
    np.maximum.at(max_repeats, distinct.owners, counts - 1)
    total = np.maximum(items.lengths, 1)
    return (items.lengths - distinct.lengths) / total, max_repeats / total
