"""Tests for token files: lossless round trips, parity with the tokenizers library, and simulated corruption."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pumpledger.llm.byte_pairs import TextEncoder
from pumpledger.llm.queries import BYTE_PAIR_MODEL, tokenizer_file
from pumpledger.llm.range_coder import MAX_VOCABULARY, compress, decompress
from pumpledger.llm.token_files import read_token_files, write_token_files
from pumpledger.session import setting
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support.rows import make_df, values

FRAGMENTS = [
    *" \n\t.,'aZé×÷ß1\u00a0\u2003Ωя",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_PAIR_MODEL, "word_bpe_49k.json"])
def encoder_and_library(request):
    return TextEncoder(tokenizer_file(request.param)), Tokenizer.from_file(
        tokenizer_file(request.param)
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference_tokenizer_for_arbitrary_text(
    encoder_and_library, texts
):
    encoder, tokenizer = encoder_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize("count", [0, 1, 2, 499, 501, 150_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, MAX_VOCABULARY])
def test_range_coder_round_trips_token_ids(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.3, vocabulary - 1, rng.integers(vocabulary, size=count)
    )
    assert np.array_equal(decompress(compress(ids)), ids)


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(1), 200_000

    def bits_per_token(ids: np.ndarray) -> float:
        return 8 * len(compress(ids)) / len(ids)

    # In a cycle of all pairs, an order-1 context cannot predict the next id, but an order-2 context determines it.
    all_pairs = [
        token_id
        for first in range(16)
        for second in range(first, 16)
        for token_id in dict.fromkeys((first, second))
    ]
    assert 4 < bits_per_token(rng.integers(16, size=count) * 3_000) < 4.4
    assert bits_per_token(np.resize(rng.permutation(1_009), count)) < 0.6
    assert bits_per_token(np.resize(all_pairs, count)) < 0.6


def test_compress_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="must lie between"):
        compress(np.array([1, MAX_VOCABULARY]))


def test_documents_round_trip_in_id_order_across_shards_and_blocks(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_PAIR_MODEL))
    output_dir = str(tmp_path / "token files")
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *[(3, "again")] * 2,
        *enumerate(EDGE_CASE_TEXTS, 10),
        (2**63 - 1, "z"),
    ]
    docs = with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, reversed(rows)))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_files(
            docs, output_dir, tokenizer_file(BYTE_PAIR_MODEL), end_id=2, block_tokens=8
        )
    assert len(list((tmp_path / "token files/shards").iterdir())) > 1

    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = [
        (
            start,
            doc_id,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for start, (doc_id, _), token_ids in zip(
            accumulate(map(len, ids_per_doc), initial=0), rows, ids_per_doc
        )
    ]
    stored_df = read_token_files(spark, output_dir).select(
        "start", "doc_id", "n_tokens", "ids_crc32", "ids"
    )
    assert sorted(stored_df.collect()) == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_file(BYTE_PAIR_MODEL), end_id=2)


def test_corrupt_block_is_reported_and_other_blocks_remain_readable(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, map(prose, range(3))),
        str(tmp_path),
        tokenizer_file(BYTE_PAIR_MODEL),
        2,
        1,
    )
    shard = min((tmp_path / "shards").iterdir())
    content = bytearray(shard.read_bytes())
    content[60] ^= 1
    shard.write_bytes(content)
    with pytest.raises(
        Exception, match="block at byte 0: the stored bytes don't match"
    ):
        read_token_files(spark, str(tmp_path)).collect()
    assert values(
        read_token_files(spark, str(tmp_path), col("first_doc_id") > 0), "doc_id"
    ) == [(1,), (2,)]
