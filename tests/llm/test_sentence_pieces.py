"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pumpledger.llm.piece_merges import MergeTable
from pumpledger.llm.queries import PIECE_MODEL, tokenizer_file
from pumpledger.llm.ragged import Ragged
from pumpledger.llm.sentence_pieces import PieceModel, SentencePieces, with_pieces
from pumpledger.llm.word_cache import WordCache, spaces_after_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support.rows import make_df

# The UNK and BOS ids, the byte-fallback ids for a space and for é, and the standalone space piece.
EDGE_CASE_TOKEN_IDS = [0, 1, 35, 198, 172, 28_705]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_file(PIECE_MODEL))


def test_with_pieces_matches_sentencepiece_ids_and_decoded_text(spark, library):
    docs = with_colliding_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    actual = (
        with_pieces(docs.union(docs), tokenizer_file(PIECE_MODEL))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = library.encode(
        [text or "" for text in EDGE_CASE_TEXTS for _ in range(2)]
    )
    assert (actual["ids"], actual["decoded"]) == (
        expected,
        [library.decode(ids) if ids else "" for ids in expected],
    )
    assert (actual["n_tokens"], set(actual["key"])) == (
        list(map(len, expected)),
        {"mine"},
    )


def test_encode_and_decode_work_as_standalone_column_functions(spark):
    tokenizer = SentencePieces(spark, tokenizer_file(PIECE_MODEL))
    rows = [(1, " é 🧪", None), (2, None, [1, None, 272, 2])]
    df = make_df(spark, "doc_id long, text string, stored array<int>", rows)
    assert collect_by_doc_id(
        df.withColumn("back", tokenizer.decode(tokenizer.encode("text"))), "back"
    ) == [" é 🧪", ""]
    assert collect_by_doc_id(
        df.withColumn("back", tokenizer.decode("stored")), "back"
    ) == ["", "the"]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\tthea-=.0é漢", max_size=80), min_size=1, max_size=6
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_shuffled_vocabulary(model, library):
    pieces = Random(1).sample(
        library.id_to_piece(list(range(library.get_piece_size()))),
        library.get_piece_size(),
    )
    texts = ["".join(pieces[start : start + 40]) for start in range(0, len(pieces), 40)]
    texts += [text.replace("▁", "") for text in texts] + [
        "".join(filter(str.isascii, filter(str.isalpha, pieces)))
    ]
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 262)
        | st.sampled_from(EDGE_CASE_TOKEN_IDS),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(
        Ragged.from_lengths(np.array(ids), [0, len(ids)])
    ).to_pylist() == ["", library.decode(ids)]


def test_decode_rejects_out_of_vocabulary_id(model):
    with pytest.raises(ValueError, match="must lie between"):
        model.decode(Ragged.from_lengths(np.array([32_000]), [1]))


@pytest.mark.parametrize("length", [7, 1_000])
def test_equal_rank_merges_apply_sequentially_left_to_right(length):
    table = MergeTable({(1, 1): (0, 2), (2, 1): (0, 3)})
    merged = table.merge(
        Ragged.from_lengths(np.ones(length + 2, np.int64), [length, 2])
    )
    assert merged[merged >= 0].tolist() == [*[3] * (length // 3), 1, 2]


def test_encoding_unchanged_when_cache_is_full():
    cache = WordCache(spaces_after_words, Ragged.from_strings, capacity=2_000)
    for text in map(prose, range(5)):
        assert cache.encode(pa.array([text])).values.tolist() == list(text.encode())
