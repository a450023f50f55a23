"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from pumpledger.llm import contamination
from pumpledger.llm.contamination import (
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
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

ITEMS_SCHEMA = "item_id long, text string"


def make_question(
    buyer="Tom",
    seller="Ann",
    buyer_again="Tom",
    length="12",
    unit="km",
    price="$3.50",
    unit_again="km",
) -> str:
    return (
        f"{buyer} walks {length} {unit} to the market and pays {price} for a basket that {seller} has woven. "
        f"How many {unit_again} has {buyer_again} walked by the time he is home?"
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    names = "Alpha Beta Gamma Delta Epsilon Zeta Eta Theta Iota Kappa Lambda Mu Nu Xi"
    rows = [
        (1, make_question()),
        (1, make_question()),
        (2, prose(1, 40)),
        (3, "why do owls hunt quietly?"),
        (4, names),
    ]
    return make_df(
        spark,
        ITEMS_SCHEMA,
        [*rows, (5, None), (6, ""), (7, "the market"), (None, prose(2, 20))],
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_detects_copies_and_consistent_variants_without_false_positives(
    spark, benchmark, broadcast_bytes
):
    expected = {
        f"{prose(7)} {make_question()}\n{prose(8)}": ([1], False),
        make_question().upper(): ([1], False),
        make_question().lower().replace(" ", " ,\n"): ([1], False),
        make_question("Zoë", "Émile", "Zoë", "seven", "miles", "€1,200", "miles"): (
            [1],
            True,
        ),
        make_question("Mary Jane", "Jo", "Mary Jane", "twenty five"): ([1], True),
        f"{prose(1, 9)} put in {' '.join(random_words(1, 18)[9:])}": ([2], False),
        make_question("Bob", "Eve", "Bob", "9", price="$4"): ([1], True),
        make_question("Bob", "Eve", "Joe", "9", price="$4"): ([], False),
        make_question("Bob", "Bob", "Bob", "9", price="$4"): ([], False),
        make_question("Bob", "Eve", "Bob", "9", price="$4", unit_again="hours"): (
            [],
            False,
        ),
        # These have the same substitution conflicts, but still match at least 14 consecutive words verbatim.
        make_question("Bob", "Eve", "Joe"): ([1], False),
        make_question("Bob", "Bob", "Bob"): ([1], False),
        make_question(unit_again="hours"): ([1], False),
        f"{prose(0, 30_000)} {prose(1, 40)} Why do owls hunt quietly": ([2, 3], False),
        prose(1, 13): ([2], False),
        prose(1, 12): ([], False),
        "Aa Bb Cc Dd Ee Ff Gg Hh Ii Jj Kk Ll Nn Oo Pp went to the market": ([], False),
        **dict.fromkeys(EDGE_CASE_TEXTS[:-1], ([], False)),
    }
    docs = make_documents_df(spark, expected)
    report = contamination_report(
        docs, benchmark_matches(docs, benchmark, broadcast_bytes=broadcast_bytes)
    )
    rows = sorted(report.collect())
    assert [(row.item_ids, row.reparameterised) for row in rows] == list(
        expected.values()
    )
    assert [row.contaminated for row in rows] == [
        bool(item_ids) for item_ids, _ in expected.values()
    ]


def test_match_reports_position_and_coverage(spark, benchmark):
    docs = make_documents_df(
        spark,
        [
            f"so then: {make_question(length='9')}",
            prose(1, 20),
            make_question("Bob", "Eve", "Joe"),
        ],
    )
    matches = benchmark_matches(docs, benchmark, max_conflicts=1).drop("text_hash")
    assert values(matches) == [
        (0, 1, 2, 30, 1, 1),
        (1, 2, 0, 20, 0.5, 0),
        (2, 1, 0, 30, 1, 3),
    ]


def test_detects_verbatim_match_followed_by_conflicting_word(spark):
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (size, f"The {prose(size, size - 1)}. The {prose(5, 9)}")
            for size in (30, 13, 12)
        ],
    )
    docs = make_documents_df(
        spark,
        [
            f"so: The {prose(size, size - 1)}. Then {prose(6, 9)}"
            for size in (30, 13, 12)
        ],
    )
    matches = benchmark_matches(docs, items).drop("text_hash")
    assert values(matches) == [(0, 30, 1, 30, 30 / 40, 0), (1, 13, 1, 13, 13 / 23, 0)]


def test_repeated_item_phrase_counts_once_per_occurrence_in_document(spark):
    phrase = prose(3, 9)
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, f"{phrase} and once more {phrase}"), (2, prose(4, 30))],
    )
    docs = make_documents_df(
        spark, [phrase, f"{phrase} or {prose(4, 9)}", f"{phrase} again {phrase}"]
    )
    assert collect_by_doc_id(
        contamination_report(docs, benchmark_matches(docs, items)), "item_ids"
    ) == [[], [], [1]]


def test_common_phrase_does_not_cause_join_fan_out(spark, monkeypatch):
    common_prefix = "which of the following statements about this is true"
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, f"{common_prefix} {prose(item_id, 20)}") for item_id in range(50)],
    )
    docs = make_documents_df(
        spark, [f"{common_prefix} {prose(7, 20)}", *[f"{common_prefix} of owls"] * 200]
    )
    captured_hits = []
    original_alignments = contamination._alignments
    monkeypatch.setattr(
        contamination,
        "_alignments",
        lambda hits: captured_hits.append(hits) or original_alignments(hits),
    )
    assert values(benchmark_matches(docs, items), "doc_id", "item_id") == [(0, 7)]
    assert values(captured_hits[0].select("row.doc_id").distinct()) == [(0,)]


def test_prefilter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(contamination, "_FILTER_ROWS", 2**10)
    windows = spark.range(105_000).selectExpr("id", "xxhash64(id) AS key")
    filtered_df = contamination._prefilter_windows(
        windows, windows.where("id < 5000").select("key")
    )
    assert filtered_df.where("id < 5000").count() == 5_000
    assert filtered_df.where("id >= 5000").count() < 2_000


def test_preserves_clean_rows_with_null_or_duplicate_ids(spark, benchmark):
    rows = [
        (None, make_question(), "a"),
        (None, "clean", None),
        (1, prose(2, 20), "b"),
        *[(1, "clean", "b")] * 2,
    ]
    docs = with_colliding_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (2, None, "c")])
    )
    clean_df = drop_contaminated(
        docs, benchmark_matches(docs, with_colliding_columns(benchmark))
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (1, "clean"),
        (2, None),
        (None, "clean"),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    docs = make_documents_df(spark, [make_question()])
    assert collect_by_doc_id(
        contamination_report(
            docs, benchmark_matches(docs, make_df(spark, ITEMS_SCHEMA, []))
        ),
        "coverage",
    ) == [0]
