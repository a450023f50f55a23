"""Tests for near-duplicate grouping and SuperMinHash against brute-force reference implementations."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from pumpledger.llm import near_duplicates
from pumpledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pumpledger.llm.ragged import Ragged, splitmix64
from pumpledger.llm.superminhash import choose_banding, signatures
from pumpledger.llm.union_find import merge_groups
from pumpledger.session import setting
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_colliding_columns,
    random_words,
)
from tests.support.rows import make_df, values


def brute_force_duplicate_groups(
    texts: list, width: int, threshold: Fraction
) -> list[tuple]:
    token_lists = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        - {()}
        for tokens in token_lists
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts() -> list:
    """Build variants above and below the threshold, a transitive chain, exact duplicates and texts sharing a passage."""
    rng, base_words = Random(1), random_words(1, 160)

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    variants = [make_variant(rng.randint(1, 4)) for _ in range(50)]
    chain = [
        " ".join(random_words(2, 400)[start : start + 100])
        for start in range(0, 150, 5)
    ]
    shared_prefix_texts = [
        f"{prose(3, 60)} {prose(seed, 25)}" for seed in range(10, 25)
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *[prose(4)] * 20,
        prose(4).upper(),
        "ONE",
        "É a b",
        "é a b",
        *EDGE_CASE_TEXTS[:-1] * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, "0.85", 2**20), (5, "0.8", 4_000)]
)
def test_groups_match_brute_force_regardless_of_block_size(
    spark, width, threshold, block
):
    texts = make_near_duplicate_texts()
    groups = near_duplicate_groups(
        make_documents_df(spark, texts), width, float(threshold), block_shingles=block
    )
    assert values(groups) == brute_force_duplicate_groups(
        texts, width, Fraction(threshold)
    )


def test_templated_pages_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    def make_page(page_id: int, num_unique_words: int) -> str:
        return " ".join(
            [prose(5, 150), *(f"own{page_id}-{i}" for i in range(num_unique_words))]
        )

    texts = [
        *(make_page(page_id, 25 + page_id % 9) for page_id in range(400)),
        *(make_page(page_id, 60) for page_id in range(30)),
    ]
    original_verify = near_duplicates._verify
    block_row_counts = []

    def verify_spy(candidates, blocks, rule):
        block_row_counts.append(blocks.count())
        return original_verify(candidates, blocks, rule)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    groups = near_duplicate_groups(
        make_documents_df(spark, texts), block_shingles=4_000
    )
    assert values(groups) == brute_force_duplicate_groups(texts, 5, Fraction("0.8"))
    assert block_row_counts[1] < 10 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    long_text = make_text("c", 30_000)
    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    texts += [long_text, f"{long_text} x", f"{long_text} {make_text('d', 9_000)}"]
    groups = near_duplicate_groups(make_documents_df(spark, texts), 1, 0.85)
    assert collect_by_doc_id(groups, "component_id") == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1), None),
        (3, prose(1), None),
        (7, prose(1), "b"),
        (None, prose(1), "c"),
        (9, None, "d"),
    ]
    docs = with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "leader") == [
        (3, "mine"),
        (9, "mine"),
        (None, "mine"),
    ]


def test_signatures_match_full_permutation_reference():
    def reference_signature(elements: np.ndarray, size: int) -> list[int]:
        slots = [2**64 - 1] * size
        for element in elements:
            permutation = list(range(size))
            for rank, random_bits in enumerate(
                splitmix64(
                    splitmix64(np.arange(1, size + 1, dtype=np.uint64)) + element
                ).tolist()
            ):
                swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                slots[permutation[rank]] = min(
                    slots[permutation[rank]], rank << 32 | random_bits % 2**32
                )
        return slots

    lengths = [1, 0, 2, 7, 40, 300]
    sets = Ragged.from_lengths(
        np.random.default_rng(1).integers(2**64, size=sum(lengths), dtype=np.uint64),
        lengths,
    )
    assert signatures(sets, 48).tolist() == [
        reference_signature(elements, 48) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(2).integers(
        2**64, size=(2_000, 60), dtype=np.uint64
    )
    left, right = (
        Ragged.from_lengths(side.ravel(), [45] * 2_000)
        for side in (elements[:, :45], elements[:, 15:])
    )
    estimates = (signatures(left, 64) == signatures(right, 64)).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_lsh_banding_depends_on_threshold():
    assert choose_banding(0.5, 40, 1e-6).rows < choose_banding(0.9, 40, 1e-6).rows
    with pytest.raises(ValueError, match="too few"):
        choose_banding(0.1, 40, 1e-6)


def test_chain_and_star_components_merge_across_partitions(spark):
    edges = [
        *((node, node - 1) for node in range(1, 600)),
        *((1_999, leaf) for leaf in range(1_000, 1_999)),
    ]
    members_df = make_df(
        spark, "node long, root long", [*edges, *((root, root) for _, root in edges)]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        merged = values(merge_groups(members_df))
    assert merged == [
        *((node, 0) for node in range(600)),
        *((node, 1_000) for node in range(1_000, 2_000)),
    ]
