"""Tests for data quality audits, using rows with known defects."""

from decimal import Decimal

import pytest

from pumpledger.models.staging import price_snapshots
from pumpledger.quality.prices import find_price_outliers, find_unit_errors
from pumpledger.quality.raw import find_uncastable_rows
from pumpledger.quality.stations import find_misplaced_stations
from pumpledger.schemas import FEED_RESPONSES, RAW, RETAILERS, STATIONS
from tests.support.rows import make_df, make_raw_row, staged, values


def test_sentinel_value_is_not_corrected_to_implausible_price(spark):
    assert find_unit_errors(
        price_snapshots(
            staged(
                spark, [make_raw_row("a", 1, "109.9"), make_raw_row("a", 2, "999.9")]
            )
        )
    ).isEmpty()


def test_unit_error_is_corrected_only_when_close_to_earlier_price(spark):
    prices = ["1.409", "140.9", "1.419", "999.9", "1429", "-1", "2.5"]
    unit_errors_df = find_unit_errors(
        price_snapshots(
            staged(
                spark, [make_raw_row("a", n, price) for n, price in enumerate(prices)]
            )
        )
    )
    assert values(unit_errors_df, "unit", "corrected_price") == [
        ("pounds", Decimal("141.9")),
        ("tenths", Decimal("142.9")),
    ]


def test_coordinates_are_validated_against_other_stations_in_district(spark):
    valid_coords = {"a": (-33.8, 151.2), "b": (-33.81, 151.21), "c": (-34.2, 151.0)}
    invalid_coords = {
        "far_from_district": (33.8, 151.2),
        "impossible": (0, 0),
        "missing": (1, None),
        "swapped": (151.2, -33.8),
    }
    rows = [
        (site_id, "Acme", None, None, "AB1 2CD", *coords, None)
        for site_id, coords in (valid_coords | invalid_coords).items()
    ]
    isolated_station = ("alone", "Acme", None, None, "ZZ9 9ZZ", 10, 10, None)
    misplaced_df = find_misplaced_stations(
        make_df(spark, STATIONS, [*rows, isolated_station])
    )
    assert values(misplaced_df, "site_id", "fault") == [
        (fault, fault) for fault in invalid_coords
    ]


def test_outlier_threshold_is_exclusive_even_when_zero(spark):
    prices_by_day = {
        1: (135, 139, 140, 140, 140, 141, "145.001"),
        2: (140, 140, "140.001"),
    }
    rows = [
        make_raw_row(str(site), day_number, price)
        for day_number in prices_by_day
        for site, price in enumerate(prices_by_day[day_number])
    ]
    outliers_df = find_price_outliers(price_snapshots(staged(spark, rows)))
    assert values(outliers_df, "price", "median_deviation") == [
        (Decimal("140.001"), 0),
        (Decimal("145.001"), 1),
    ]


def test_quarantined_row_reports_all_cast_failures(spark):
    rows = [
        make_raw_row("sound", 1, " 139.9 ", "0", price_e5=None),
        make_raw_row("faulty", 1, "139,9", latitude=""),
    ]
    (quarantined_row,) = find_uncastable_rows(make_df(spark, RAW, rows)).collect()
    assert (quarantined_row.site_id, quarantined_row.failures) == (
        "faulty",
        {"latitude": "", "price_e10": "139,9"},
    )
