"""A word-level cache that avoids tokenizing repeated words."""

from collections.abc import Callable
from itertools import islice, repeat

import numpy as np
import pyarrow as pa

from pumpledger.llm.ragged import Ragged

# Matches the second-to-last UTF-8 byte of all non-ASCII whitespace and of the space marker U+2581.
_MAY_BE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x96, 0x9A, 0xC2))
# Estimated memory per cached word and per token id (including the token's text).
_WORD_BYTES, _ID_BYTES = 120, 8


class WordCache:
    """Caches token ids by word. Above ``capacity`` bytes the newer half is evicted, which doesn't affect results.

    ``word_starts`` returns a mask of the bytes before which the tokenizer is guaranteed to split.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], Ragged],
        capacity: int = 5 * 2**25,
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._capacity = capacity
        self._rows: dict[bytes, int] = {}
        self._ids = Ragged.from_lengths(np.empty(0, np.int32), [])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        data = Ragged.from_strings(texts)
        split_mask = self._word_starts(data.values)
        split_mask[data.firsts] = True
        starts = np.flatnonzero(split_mask)
        words = (
            Ragged(data.values, np.append(starts, len(split_mask)))
            .to_binary()
            .dictionary_encode()
        )
        rows = self._rows_of(words.dictionary)
        token_ids = Ragged.from_lists(
            self._ids.take(rows).to_lists().take(words.indices)
        )
        return Ragged(
            token_ids.values, token_ids.offsets[np.searchsorted(starts, data.offsets)]
        )

    def _rows_of(self, unique_words: pa.Array) -> np.ndarray:
        while (
            _WORD_BYTES * len(self._ids) + _ID_BYTES * len(self._ids.values)
            > self._capacity
        ):
            # Keep the oldest entries, since frequent words tend to appear first.
            self._rows = dict(islice(self._rows.items(), len(self._rows) // 2))
            self._ids = self._ids.take(np.arange(len(self._rows)))
        words = unique_words.to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self._rows.get, words, repeat(-1)), np.int64, len(words))
        if len(cache_misses := words[rows < 0]):
            new_ids = self._encode_words(
                unique_words.filter(rows < 0).cast(pa.string())
            )
            cached_ids = self._ids
            offsets = np.concatenate(
                (cached_ids.offsets, cached_ids.offsets[-1] + new_ids.offsets[1:])
            )
            self._ids = Ragged(
                np.concatenate((cached_ids.values, new_ids.values), dtype=np.int32),
                offsets,
            )
            rows[rows < 0] = np.arange(len(cached_ids), len(self._ids))
            self._rows.update(zip(cache_misses, range(len(cached_ids), len(self._ids))))
        return rows


def spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces in UTF-8 text that are guaranteed not to follow whitespace."""
    split_mask = data == 0x20
    split_mask[1:] &= data[:-1] > 0x20
    multibyte_offsets = np.flatnonzero(split_mask[2:] & (data[1:-1] >= 0x80))
    split_mask[multibyte_offsets + 2] = ~_MAY_BE_SPACE[data[multibyte_offsets]]
    return split_mask
