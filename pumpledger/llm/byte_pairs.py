"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import re
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pumpledger.llm.ragged import Ragged
from pumpledger.llm.word_cache import WordCache, spaces_after_words

# Latin, Greek and Cyrillic letters long established in Unicode. No byte-level pre-tokenizer splits a word of these.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))


class TextEncoder:
    """Produces exactly the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    The tokenizer definition is serialized with the object, so executors don't need the file.
    """

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self._definition = json.dumps(definition)
        self._cache = (
            WordCache(_word_starts, self._encode_words)
            if _encodes_words_independently(definition)
            else None
        )
        self._loaded = None

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self._cache.encode(texts) if self._cache else self._encode_each(texts)

    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._definition)
        return self._loaded

    def _encode_each(self, texts: pa.Array) -> Ragged:
        token_ids = [
            self._tokenizer().encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return Ragged.from_lengths(
            np.fromiter(chain.from_iterable(token_ids), np.int32),
            list(map(len, token_ids)),
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words. Plain words skip pre-tokenization and go straight to the model, which is five times faster."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = Ragged.from_strings(words.filter(is_plain))
        other_ids = self._encode_each(words.filter(~is_plain))
        mapped_text = (
            np.insert(
                _BYTE_TO_UNICODE[plain_words.values], plain_words.offsets[1:], ord(" ")
            )
            .tobytes()
            .decode("utf-16-le")
        )
        tokens, lengths = [], []
        for word_tokens in map(self._tokenizer().model.tokenize, mapped_text.split()):
            tokens += word_tokens
            lengths.append(len(word_tokens))
        ids = np.concatenate(
            (
                np.fromiter(map(attrgetter("id"), tokens), np.int32, len(tokens)),
                other_ids.values,
            )
        )
        row_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return Ragged.from_lengths(ids, lengths + other_ids.lengths.tolist()).take(
            row_indices
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark byte-level pre-token boundaries: at spaces, between a letter and ``,`` or ``.``, and around lone newlines."""
    is_boundary = spaces_after_words(data)
    is_letter = (data | 0x20) - ord("a") < 26
    # Two-byte UTF-8 sequences starting with 0xC3 are letters, except for the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[1:] |= is_accented
    is_letter[:-1] |= is_accented
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:] |= is_letter[:-1] & is_punctuation[1:]
    is_visible = is_letter | is_punctuation
    is_lone_newline = is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[1:-1] |= is_lone_newline
    is_boundary[2:] |= is_lone_newline
    return is_boundary


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether a word, with its leading whitespace, encodes to the same ids in any context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", ())
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            re.search("[ \n.,]", token["content"]) or token["content"].isalpha()
            for token in added_tokens
        )
    )
