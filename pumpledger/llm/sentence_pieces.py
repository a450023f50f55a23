"""Column functions for SentencePiece BPE encoding and decoding that match the library's output exactly.

The library is only used to load the model. Tasks run vectorised BPE merges on all uncached words in a chunk of texts
(see ``piece_merges``), so there is no shuffle and executors don't need the model file.
"""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, arrow_udf, col
from sentencepiece import SentencePieceProcessor

from pumpledger.llm.key_index import KeyIndex
from pumpledger.llm.piece_merges import MergeTable
from pumpledger.llm.ragged import Ragged
from pumpledger.llm.texts import broadcast_with_code, map_texts, chunk_slices
from pumpledger.llm.word_cache import WordCache, spaces_after_words

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
# Idle workers retain their cache, so it is sized for common words only; rare words are re-encoded.
_CACHE_BYTES = 2**24
# Merging uses dozens of bytes of memory per byte of text.
_CHUNK_BYTES = 2**19


class PieceModel:
    """A BPE model with byte fallback that prepends a space to each text and applies no other normalisation."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        scores = np.array(processor.get_score(all_ids))
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        is_normal = ~(
            self._is_byte | self._is_control | np.array(processor.is_unknown(all_ids))
        )
        vocab = {
            pieces[piece_id].replace(_SPACE_MARK, " "): piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        if self._is_byte.sum() != 256 or any(
            " " in piece.lstrip(" ") for piece in vocab
        ):
            raise ValueError(
                f"{path} must have byte fallback, and no piece that spans two words."
            )

        self._size = len(all_ids)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        # Out-of-vocabulary characters get symbols above the id range, which byte fallback later expands.
        self._symbols = np.arange(self._size, self._size + _CODE_POINTS, dtype=np.int32)
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._symbols[list(char_ids)] = list(char_ids.values())
        char_bigrams = {
            ord(a) << 32 | ord(b) for piece in vocab for a, b in pairwise(piece)
        }
        self._neighbours = KeyIndex(np.fromiter(char_bigrams, np.int64))
        self._merges = MergeTable(
            dict(
                self._splits(vocab, np.unique(-scores, return_inverse=True)[1].tolist())
            )
        )
        self._surfaces = self._surface_table(vocab, processor)
        self._cache = WordCache(spaces_after_words, self._encode_words, _CACHE_BYTES)

        sample_texts = ["  ﬁne\tPrint ", *list(vocab)[:300], *list(vocab)[::100]]
        if self.encode(
            pa.array(sample_texts)
        ).to_lists().to_pylist() != processor.encode(sample_texts, num_threads=1):
            raise ValueError(
                f"{path} must be a BPE model without normalisation rules or user-defined symbols."
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of token ids."""
        texts = texts.cast(pa.string())
        return self._cache.encode(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self._size
        ):
            raise ValueError(f"Piece ids must lie between 0 and {self._size - 1}.")
        has_control = self._is_control[ids.values].any()
        first_indices = ids.firsts
        if has_control:
            non_control = Ragged(np.arange(len(ids.values)), ids.offsets).where(
                ~self._is_control[ids.values]
            )
            first_indices = non_control.values[non_control.firsts]
        surface_ids = Ragged(ids.values.copy(), ids.offsets)
        surface_ids.values[first_indices] += self._size

        surfaces = Ragged.from_strings(self._surfaces.take(surface_ids.values))
        text_bytes = Ragged(surfaces.values, surfaces.offsets[ids.offsets])
        decoded = (
            map(self._spell_around_controls, surface_ids)
            if has_control
            else map(_decode_utf8, text_bytes)
        )
        return pa.array(decoded, pa.string())

    def _splits(
        self, vocab: dict[str, int], ranks: list[int]
    ) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
        """Yield a merge rule for every pair of symbols that concatenates to a piece, using that piece's rank."""
        symbols = {
            character: int(self._symbols[ord(character)])
            for character in set("".join(vocab))
        } | vocab
        for piece, piece_id in vocab.items():
            for split_at in range(1, len(piece)):
                if piece[:split_at] in symbols and piece[split_at:] in symbols:
                    yield (symbols[piece[:split_at]], symbols[piece[split_at:]]), (
                        ranks[piece_id],
                        piece_id,
                    )

    def _surface_table(
        self, vocab: dict[str, int], processor: "SentencePieceProcessor"
    ) -> pa.Array:
        """Build the id-to-bytes lookup table: all regular surface forms, followed by their start-of-text variants."""
        surfaces = {
            piece_id: bytes([value])
            for value, piece_id in enumerate(self._byte_ids.tolist())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        regular = surfaces | {
            piece_id: piece.encode() for piece, piece_id in vocab.items()
        }
        initial = surfaces | {
            piece_id: piece.removeprefix(" ").encode()
            for piece, piece_id in vocab.items()
        }
        return pa.array(
            [
                table.get(n, b"")
                for table in (regular, initial)
                for n in range(self._size)
            ],
            pa.large_binary(),
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        utf32 = (
            str(Ragged.from_strings(words).values, "utf-8")
            .replace(_SPACE_MARK, " ")
            .encode("utf-32-le")
        )
        code_points = Ragged.from_lengths(
            np.frombuffer(utf32, "<u4").astype(np.int64),
            pc.utf8_length(words).to_numpy(),
        )
        # Split at character bigrams found in no piece, as no merge crosses them. This also splits text without spaces.
        is_boundary = (
            self._neighbours.find(
                np.roll(code_points.values, 1) << 32 | code_points.values
            )
            < 0
        )
        is_boundary[code_points.firsts] = True
        segments = Ragged(
            self._symbols[code_points.values].astype(np.int64),
            np.append(np.flatnonzero(is_boundary), len(is_boundary)),
        )
        merged = self._merges.merge(segments)
        return self._fall_back_to_bytes(
            Ragged(merged, code_points.offsets).where(merged >= 0)
        )

    def _fall_back_to_bytes(self, symbols: Ragged) -> Ragged:
        code_points = symbols.values - self._size
        widths = (
            1
            + (code_points >= 0x80).astype(np.int64)
            + (code_points >= 0x800)
            + (code_points >= 0x10000)
        )
        ids = Ragged.from_lengths(np.repeat(symbols.values, widths), widths)
        utf8 = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids.values[ids.values >= self._size] = self._byte_ids[
            np.frombuffer(utf8, np.uint8)
        ]
        return Ragged(ids.values.astype(np.int32), ids.offsets[symbols.offsets])

    def _spell_around_controls(self, surface_ids: np.ndarray) -> str:
        """Decode each run between control ids separately. They emit no text, but a UTF-8 sequence cannot span one."""
        runs = groupby(
            zip(
                self._is_control[surface_ids % self._size],
                self._surfaces.take(surface_ids),
            ),
            lambda pair: pair[0],
        )
        return "".join(
            _decode_utf8(b"".join(surface.as_py() for _, surface in run))
            for _, run in runs
        )


def _decode_utf8(data: bytes | np.ndarray) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))


class SentencePieces:
    """Column functions for the model at ``model_path``. It is broadcast once; its size is bounded by its vocabulary."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = broadcast_with_code(spark, PieceModel(model_path))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        model = self._model
        return map_texts(
            text,
            lambda texts: model.value.encode(texts).to_lists(),
            "array<int>",
            _CHUNK_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Nulls produce no text, and out-of-vocabulary ids raise an error."""
        model = self._model

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in chunk_slices(
                    4 * id_lists.value_lengths().fill_null(0).to_numpy()
                ):
                    yield model.value.decode(Ragged.from_lists(id_lists[row_slice]))

        return decode_batches(array_compact(ids))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode the text in a single Python worker, returning a struct of ``ids`` and ``decoded``."""
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids.to_lists(), model.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text,
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            _CHUNK_BYTES,
        )


def with_pieces(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text``, adding or replacing the ``ids``, ``n_tokens`` and ``decoded`` columns.

    ``decoded`` equals ``text``, except that null becomes an empty string and U+2581 a space. No rows are dropped.
    """
    encoded_df = docs_df.withColumn(
        "ids", SentencePieces(docs_df.sparkSession, model_path).round_trip("text")
    )
    ids = col("ids.ids")
    return encoded_df.withColumns(
        {
            "ids": ids,
            "n_tokens": array_size(ids).cast("long"),
            "decoded": col("ids.decoded"),
        }
    )
