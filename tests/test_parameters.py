"""Tests for queries with non-default thresholds and dates, on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from pumpledger.queries import history, marts, quality, reports, streams
from pumpledger.sources.dataset import TABLES
from tests.support.rows import (
    day,
    make_feed_document,
    instant,
    make_raw_row,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    prices = {"a": 140, "b": 141, "c": 144}
    periods = [
        ("a", 140, day(1), day(3)),
        ("a", 150, day(4), None),
        ("b", 160, day(3), day(2)),
        ("c", 170, None, None),
    ]
    tables = {
        "retailers": [("Acme", "", True)],
        "raw_prices": [
            make_raw_row(site, n, prices[site], postcode="AB1 2CD")
            for site in prices
            for n in (1, 4)
        ]
        + [make_raw_row("typo", 1, "0", extracted_date="0224_01_20")],
        "feed_files": [
            (f"Acme/{day(n):%Y_%m_%d}.json", instant(n), "") for n in (1, 3, 9)
        ],
        "feed_pushes": [
            (n, "Acme", instant(n), make_feed_document({"a": 140 + n * n}, instant(n)))
            for n in range(3)
        ],
        "stored_periods": [
            dict(zip(("site_id", "price_e10_pence", "valid_from", "valid_to"), row))
            for row in periods
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("few"), dict.fromkeys(TABLES, ()) | tables
    )


@pytest.mark.parametrize(
    ("query", "options", "column", "expected"),
    [
        (
            quality.check_price_range,
            {"low": 145, "high": 160},
            "price_e10_pence",
            [140, 170],
        ),
        (quality.price_outliers, {"factor": 2}, "site_id", ["c", "c"]),
        (quality.feed_status, {"run_date": day(8)}, "status", ["silent"]),
        (reports.cheapest_by_district, {"places": 1}, "site_id", ["a", "a"]),
        (history.frozen_prices, {"min_days": 3}, "site_id", ["a", "b", "c"]),
        (history.current_prices, {"run_date": day(5)}, "site_id", []),
        (
            history.prices_as_of,
            {"days": [day(9), day(0), day(3), day(3), day(4)]},
            "price_e10_pence",
            [140, 150, 150],
        ),
        (streams.stream_price_jumps, {"min_pence": 2}, "change_pence", [3]),
    ],
)
def test_query_parameter_overrides_default(
    spark, data, query, options, column, expected
):
    assert [
        value for (value,) in values(query(spark, data, **options), column)
    ] == expected


def test_audit_thresholds_are_configurable(spark, data):
    audited_df = marts.audit_suspicious_prices(spark, data, low=140.5, high=141)
    assert set(values(audited_df.where("is_suspicious_price"), "site_id")) == {
        ("a",),
        ("c",),
    }


def test_mistyped_year_produces_one_gap_without_exploding_date_range(
    spark, data, capsys
):
    gaps_df = quality.feed_coverage_gaps(spark, data)
    assert values(gaps_df, "gap_from", "gap_to", "days_with_file") == [
        (date(224, 1, 21), day(0), 0),
        (day(2), day(3), 1),
    ]
    gaps_df.explain()
    assert "Generate" not in capsys.readouterr().out
