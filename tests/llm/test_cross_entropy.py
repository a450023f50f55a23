"""Tests for cross-entropy difference against reference n-gram models in plain Python."""

import re
import string
from collections import Counter
from dataclasses import replace
from math import log2

import numpy as np
import pytest

from pumpledger.llm import cross_entropy, varints
from pumpledger.llm.cross_entropy import cross_entropy_difference
from pumpledger.llm.ragged import Ragged
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support.rows import make_df, values

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
END, UNKNOWN = "<end>", "<unknown>"


def reference_tokenize(texts: list) -> tuple[list[list[str]], int]:
    token_lists = [
        re.findall(
            rf"[{ESCAPED_PUNCTUATION}]+|[^{ESCAPED_PUNCTUATION}\x00-\x20]+", text or ""
        )
        for text in texts
    ]
    vocabulary = {
        token
        for token, count in Counter(
            token for tokens in token_lists for token in tokens
        ).items()
        if count > 1
    }
    return [
        [*(token if token in vocabulary else UNKNOWN for token in tokens), END]
        for tokens in token_lists
    ], len(vocabulary) + 2


def ngrams(tokens: list[str], order: int) -> list[list[tuple]]:
    """Return the n-grams of length 1 to `order` that end at each token."""
    padded = [END] * (order - 1) + tokens
    return [
        [tuple(padded[i + order - n : i + order]) for n in range(1, order + 1)]
        for i in range(len(tokens))
    ]


def reference_cross_entropy(
    tokens: list[str],
    training_docs: list[list[str]],
    scale: float,
    order: int,
    vocab_size: int,
) -> float:
    counts = Counter(
        gram for doc in training_docs for grams in ngrams(doc, order) for gram in grams
    )
    context_counts = Counter(gram[:-1] for gram in counts.elements())
    loss = 0.0
    for unigram, *higher_order_grams in ngrams(tokens, order):
        probability = (counts[unigram] * scale + 1) / (
            context_counts[()] * scale + vocab_size
        )
        for gram in higher_order_grams:
            probability = (counts[gram] * scale + 5 * probability) / (
                context_counts[gram[:-1]] * scale + 5
            )
        loss -= log2(probability)
    return loss / len(tokens)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 2**22), (2, 1_500), (3, 4_000)])
def test_cross_entropies_match_leave_one_out_reference(spark, order, block_bytes):
    texts = [
        *(prose(seed % 9, 50) for seed in range(12)),
        *EDGE_CASE_TEXTS[:-1],
        prose(0, 3_000),
    ]
    target_ids = {0, 2, 3, 12, 17}
    token_lists, vocab_size = reference_tokenize(texts)
    scale = sum(len(token_lists[doc_id]) for doc_id in target_ids) / sum(
        map(len, token_lists)
    )

    def leave_one_out_entropy(doc_id: int, training_ids: set, scale: float) -> float:
        return reference_cross_entropy(
            token_lists[doc_id],
            [token_lists[i] for i in training_ids - {doc_id}],
            scale,
            order,
            vocab_size,
        )

    target_ids_df = make_df(
        spark, "doc_id long", [(doc_id,) for doc_id in (*target_ids, 0, 999, None)]
    )
    docs = with_colliding_columns(make_documents_df(spark, texts))
    rows = values(
        cross_entropy_difference(
            docs, target_ids_df, order, prior=5, block_bytes=block_bytes
        )
    )
    assert [row[:3] for row in rows] == [
        (i, i in target_ids, len(tokens)) for i, tokens in enumerate(token_lists)
    ]
    for doc_id, (*_, target, background, score) in enumerate(rows):
        expected = leave_one_out_entropy(doc_id, target_ids, 1), leave_one_out_entropy(
            doc_id, set(range(len(texts))), scale
        )
        assert np.allclose(
            (target, background, score), (*expected, expected[0] - expected[1])
        )


def test_unseen_in_domain_documents_score_lowest(spark):
    texts = [
        prose(seed, 300) if seed % 2 else prose(seed, 300).upper() for seed in range(20)
    ]
    target_ids_df = make_df(spark, "doc_id long", [(1,), (3,), (5,), (7,)])
    scores = collect_by_doc_id(
        cross_entropy_difference(make_documents_df(spark, texts), target_ids_df),
        "score",
    )
    assert max(scores[1::2]) < 0 < min(scores[::2])


def test_large_vocabulary_keeps_exact_counts_per_word(spark):
    words = [f"w{i}" for i in range(270_000)]
    texts = [" ".join(words), " ".join(words[::-1]), " ".join([*words[::90], "once"])]
    token_lists, vocab_size = reference_tokenize(texts)
    scored_df = cross_entropy_difference(
        make_documents_df(spark, texts), make_df(spark, "doc_id long", [(0,)]), prior=5
    )
    scale = len(token_lists[0]) / sum(map(len, token_lists))
    expected = reference_cross_entropy(
        token_lists[2], token_lists[:1], 1, 2, vocab_size
    ), reference_cross_entropy(token_lists[2], token_lists[:2], scale, 2, vocab_size)
    assert np.allclose(sorted(scored_df.collect())[2][3:5], expected, rtol=1e-10)


def test_scores_unchanged_when_token_ids_are_too_large_for_packed_keys(
    spark, monkeypatch
):
    docs = make_documents_df(spark, [None, *(prose(seed % 4, 60) for seed in range(8))])
    expected = sorted(
        cross_entropy_difference(docs, docs.where("doc_id > 5"), 3).collect()
    )
    original_vocabulary = cross_entropy._vocabulary

    def vocabulary_with_large_id_limit(*args):
        ranks, vocabulary = original_vocabulary(*args)
        return ranks, replace(vocabulary, id_limit=2**40)

    monkeypatch.setattr(cross_entropy, "_vocabulary", vocabulary_with_large_id_limit)
    assert (
        sorted(cross_entropy_difference(docs, docs.where("doc_id > 5"), 3).collect())
        == expected
    )


def test_empty_target_set_gives_zero_scores(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "a b"), (1, "a b"), (1, "a b"), (2, EDGE_CASE_TEXTS[-1])],
    )
    scored_df = cross_entropy_difference(docs, make_df(spark, "doc_id long", []))
    assert values(scored_df, "doc_id", "score") == [(1, 0), (1, 0), (2, 0), (None, 0)]


def test_varint_packing_round_trips_boundary_values():
    rows = [[], [0, 127, 128, 2**14, 2**63 - 1], [], [2**62, 2**63 - 1], [5]]
    numbers = Ragged.from_lengths(np.array(sum(rows, [])), list(map(len, rows)))
    for pack, unpack in (
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ):
        assert unpack(pack(numbers)).to_lists().to_pylist() == rows


def test_scores_are_independent_of_request_fan_in(spark):
    docs = make_documents_df(
        spark, [None, "", *(prose(seed, 30) for seed in range(12))]
    )
    options = {"target_ids": docs.where("doc_id > 8"), "block_bytes": 600}
    direct_df, pooled_df = (
        cross_entropy_difference(docs, fan_in=fan_in, **options)
        for fan_in in (1_000, 3)
    )
    assert sorted(pooled_df.collect()) == sorted(direct_df.collect())
