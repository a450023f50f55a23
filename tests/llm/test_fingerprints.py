"""Tests for locally consistent parsing and the fingerprints derived from it."""

import pytest
from pyspark.sql.functions import array_intersect, array_union, col, size, try_divide

from pumpledger.llm.fingerprints import fingerprints, estimate_similarity, phrase_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support.rows import make_df


def collect_fingerprints(docs) -> list[str]:
    return collect_by_doc_id(docs.withColumn("print", fingerprints("text")[0]), "print")


def test_fingerprint_depends_only_on_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + ".",
        "a",
        "aa",
        "aaa",
        "ab",
        "ba",
        "\x00",
        "\x00\x00",
        "ab" * 500,
        "ab" * 501,
    ]
    baseline = collect_fingerprints(
        with_colliding_columns(make_documents_df(spark, texts)).coalesce(1)
    )
    assert (
        baseline
        == collect_fingerprints(
            make_documents_df(spark, reversed(texts)).repartition(7)
        )[::-1]
    )
    assert baseline[0] == baseline[1] == "0" * 272
    assert len(set(baseline)) == len(texts) - 1


def test_interior_phrase_hashes_are_independent_of_offset(spark):
    passage = prose(1, 600)
    texts = [
        passage,
        *(prose(seed)[:seed] + passage + prose(seed + 50) for seed in range(1, 30)),
    ]
    passage_hashes, *embedded_hashes = map(
        set,
        collect_by_doc_id(
            make_documents_df(spark, texts).withColumn(
                "names", phrase_hashes("text", 2)
            ),
            "names",
        ),
    )
    assert len(passage_hashes) > 500
    assert all(len(passage_hashes - hashes) <= 40 for hashes in embedded_hashes)


def test_estimated_similarity_approximates_phrase_jaccard(spark):
    text = prose(1, 2_000)
    other_text = prose(2, 2_000).upper()
    pairs = [
        (
            text,
            text[: len(text) * quarters // 4] + other_text[len(text) * quarters // 4 :],
        )
        for quarters in range(4)
    ]
    pairs_df = make_df(
        spark,
        "one string, other string",
        [*pairs, (text, text), (text, f"x{text}"), (None, ""), ("", "a")],
    )
    left = phrase_hashes("one", 2)
    right = phrase_hashes("other", 2)
    jaccard_col = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    pairs_df = pairs_df.withColumn("prints", fingerprints("one", "other", bins=512))
    for estimate, jaccard in pairs_df.select(
        estimate_similarity(col("prints")[0], col("prints")[1]), jaccard_col
    ).collect():
        assert estimate == pytest.approx(1 if jaccard is None else jaccard, abs=0.06)
