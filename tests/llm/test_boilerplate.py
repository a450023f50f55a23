"""Tests for removing boilerplate lines repeated across sites."""

import pytest
from pyspark.sql.functions import lit, upper

from pumpledger.llm.boilerplate import remove_boilerplate, strip_boilerplate
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_colliding_columns,
)
from tests.support.rows import make_df, values


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    rows = [
        (1, "shared\nmenu\n\npair\nshared", "a"),
        (2, "menu\n  shared\r\n", "b"),
        (3, "shared", "c"),
        (4, "pair\n\nshared", None),
        (5, "menu\nmenu\nShared", "a"),
        (6, "\npair", "c"),
        (7, None, "d"),
    ]
    cleaned_df = remove_boilerplate(make_df(spark, DOCUMENTS_SCHEMA, rows), min_sites=3)
    assert values(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == [
        (1, "menu\n\npair", 5, 2),
        (2, "menu\n", 3, 1),
        (3, "", 1, 1),
        (4, "pair\n", 3, 1),
        (5, "menu\nmenu\nShared", 3, 0),
        (6, "\npair", 2, 0),
        (7, None, 0, 0),
    ]


@pytest.mark.parametrize("sketch_bits", [7, 12])
def test_threshold_is_exact_with_low_precision_sketches(spark, sketch_bits):
    site_counts = [5, 150, *range(290, 311), 450, 900]
    texts = [
        "\n".join(f"on {count} sites" for count in site_counts if site < count)
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, texts), min_sites=300, sketch_bits=sketch_bits
    )
    assert collect_by_doc_id(cleaned_df, "text")[0].split("\n") == [
        f"on {count} sites" for count in site_counts if count < 300
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_doc_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (None, "x\nfooter", "a"),
        (None, "footer\ny", "b"),
        *[(1, "z\nfooter", "b")] * 2,
        (1, "footer\nw", "b"),
    ]
    rows += [
        (2, "\nfooter\n".join(long_doc_lines), "a"),
        *((3, text, "a") for text in EDGE_CASE_TEXTS),
    ]
    docs = with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).withColumn(
        "n_lines", lit("mine")
    )
    cleaned_df = remove_boilerplate(docs, upper("source"), min_sites=2)
    assert cleaned_df.columns == [*docs.columns, "n_removed"]
    expected = sorted(
        ["x", "y", "z", "z", "w", "\n".join(long_doc_lines), *EDGE_CASE_TEXTS[1:]],
        key=str.encode,
    )
    assert values(cleaned_df, "text", "at") == [
        (text, "mine") for text in (*expected, None)
    ]


@pytest.mark.parametrize(("mirrors_count_once", "articles"), [(False, 0), (True, 3)])
def test_strip_drops_boilerplate_only_documents_and_optionally_keeps_mirrors(
    spark, mirrors_count_once, articles
):
    texts = [*["an article\nfooter"] * 3, "footer\n\nfooter", "news\nfooter", "", None]
    docs = with_colliding_columns(make_documents_df(spark, texts))
    cleaned_df = strip_boilerplate(
        docs, min_sites=3, mirrors_count_once=mirrors_count_once
    )
    assert (cleaned_df.columns, collect_by_doc_id(cleaned_df, "text")) == (
        docs.columns,
        [*["an article"] * articles, "news", "", None],
    )
