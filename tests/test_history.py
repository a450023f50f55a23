"""Tests for snapshots, periods and merges on small examples, and for the incremental ledger against full rebuilds."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from pumpledger.models import history
from pumpledger.models.averages import daily_averages
from pumpledger.models.staging import (
    daily_snapshots,
    flag_suspicious,
    price_snapshots,
    stage_prices,
)
from pumpledger.operators.merge import newer_than, upsert
from pumpledger.plans.marts import merge_periods, merge_stations
from pumpledger.schemas import RAW
from tests.support import awkward
from tests.support.compare import assert_same_rows, run_specification
from tests.support.rows import (
    make_arrow_table,
    day,
    make_df,
    instant,
    make_raw_row,
    staged,
    values,
)

# E10 and B7 prices for days 1 to 7. B7 is missing on day 3, and E10 from day 6 onwards.
WEEK_PRICES = [
    (100, 145),
    (100, 145),
    (100, 0),
    (100, 145),
    (110, 145),
    (0, 145),
    (0, 145),
]


@pytest.fixture
def week(spark):
    return daily_snapshots(
        staged(
            spark,
            [
                make_raw_row("a", day_num, *prices)
                for day_num, prices in enumerate(WEEK_PRICES, 1)
            ],
        )
    )


def collect_period_ranges(periods_df, *columns: str) -> list[tuple]:
    """Collect each period's ``valid_from`` and ``valid_to`` as day numbers, followed by ``columns``."""
    rows = values(periods_df, "valid_from", "valid_to", *columns)
    return [
        ((start - day(0)).days, end and (end - day(0)).days, *rest)
        for start, end, *rest in rows
    ]


def test_missing_fuel_creates_overlap_and_null_e10_creates_single_day_periods(week):
    periods = collect_period_ranges(
        history.price_periods(week, day(7)), "price_e10_pence", "price_b7_pence"
    )
    assert periods == [
        (1, 4, 100, 145),
        (3, 3, 100, None),
        (5, 5, 110, 145),
        (6, 6, None, 145),
        (7, None, None, 145),
    ]


def test_null_safe_periods_are_contiguous(week):
    periods = collect_period_ranges(
        history.null_safe_periods(week, day(7)), "price_e10_pence", "price_b7_pence"
    )
    assert periods == [
        (1, 2, 100, 145),
        (3, 3, 100, None),
        (4, 4, 100, 145),
        (5, 5, 110, 145),
        (6, None, None, 145),
    ]


def test_current_prices_is_empty_when_run_date_has_no_feed(week):
    assert (
        collect_period_ranges(
            history.current_prices(history.price_periods(week, day(8)))
        )
        == []
    )


def test_gap_splits_period_only_above_max_gap_days(spark):
    snapshots_df = daily_snapshots(
        staged(spark, [make_raw_row("a", day_num) for day_num in (1, 4, 8)])
    )
    gap_limited_df = history.gap_limited_periods(snapshots_df, day(9), max_gap_days=3)
    assert collect_period_ranges(history.price_periods(snapshots_df, day(9))) == [
        (1, 8)
    ]
    assert collect_period_ranges(gap_limited_df, "days_seen", "start_reason") == [
        (1, 4, 2, "first"),
        (8, 8, 1, "gap"),
    ]


def test_snapshots_keep_latest_load_and_treat_null_timestamp_as_latest(spark):
    rerun_rows = [
        make_raw_row("rerun", 1, 150),
        make_raw_row("rerun", 1, 0, processed_at=instant(5)),
    ]
    null_timestamp_rows = [
        make_raw_row("untimed", 1, 150),
        make_raw_row("untimed", 1, 120, processed_at=None),
    ]
    tied_rows = [make_raw_row(None, 1, price) for price in (99, 130, 0)]
    snapshots_df = daily_snapshots(
        staged(spark, rerun_rows + null_timestamp_rows + tied_rows)
    )
    assert values(snapshots_df, "site_id", "price_e10") == [
        ("rerun", None),
        ("untimed", 120),
        (None, 130),
    ]


def test_prices_at_audit_thresholds_are_not_flagged(spark):
    expected = {
        "99.9": True,
        "100": False,
        "250": False,
        "250.1": True,
        "0": False,
        "0.0": True,
    }
    audited_df = flag_suspicious(
        staged(spark, [make_raw_row(price, 1, price) for price in expected])
    )
    assert dict(values(audited_df, "site_id", "is_suspicious_price")) == expected


def test_gbp_average_uses_unrounded_mean(spark):
    staged_df = staged(
        spark,
        [make_raw_row("a", 1, "138.5")] * 29_999 + [make_raw_row(None, 1, "138.499")],
    )
    averages = values(
        daily_averages(staged_df),
        "avg_price_e10_pence",
        "avg_price_e10_gbp",
        "station_count",
    )
    assert averages == [(Decimal("138.5"), Decimal("1.38"), 1)]


def test_upsert_updates_all_matches_and_never_matches_null_keys(spark):
    schema = "id string, value int"
    target_df = make_df(
        spark, schema, [("twice", 1), ("twice", 2), ("kept", 3), (None, 4)]
    )
    source_df = make_df(spark, schema, [("twice", None), ("new", 5), (None, 6)])
    expected = [
        ("kept", 3),
        ("new", 5),
        ("twice", None),
        ("twice", None),
        (None, 4),
        (None, 6),
    ]
    assert values(upsert(target_df, source_df, ["id"])) == expected


def test_watermark_is_exclusive_and_empty_target_returns_no_rows(spark):
    source_df = make_df(
        spark, "time timestamp", [(instant(1),), (instant(2),), (instant(3),), (None,)]
    )
    target_df = source_df.where(col("time") < instant(3))
    assert values(newer_than(source_df, "time", target_df, col("time"))) == [
        (instant(3),)
    ]
    assert (
        values(newer_than(source_df, "time", target_df.where("false"), col("time")))
        == []
    )


def test_merge_stations_is_idempotent(spark, warehouse):
    initial_rows = [
        make_raw_row("a", 1, station_name="Old"),
        make_raw_row("b", 2, station_name="Kept"),
    ]
    new_rows = [
        make_raw_row("a", 3, station_name="New"),
        make_raw_row("c", 1, station_name="Before the mark"),
        make_raw_row(None, 3),
    ]
    for rows in (initial_rows, initial_rows + new_rows, initial_rows + new_rows):
        merge_stations(warehouse.stations, staged(spark, rows))
    assert values(warehouse.stations.read(), "site_id", "station_name") == [
        ("a", "New"),
        ("b", "Kept"),
        (None, None),
    ]


def test_merge_periods_leaves_stale_open_period_but_ledger_does_not(spark, warehouse):
    initial_rows = [make_raw_row("a", 1), make_raw_row("a", 20), make_raw_row("b", 20)]
    for rows, run_date in (
        (initial_rows, day(20)),
        ([*initial_rows, make_raw_row("a", 21), make_raw_row("b", 21)], day(21)),
    ):
        merge_periods(warehouse.periods, staged(spark, rows), run_date)
        warehouse.ledger.refresh(staged(spark, rows), run_date)
    assert collect_period_ranges(warehouse.periods.read(), "site_id") == [
        (1, None, "a"),
        (20, None, "a"),
        (20, None, "b"),
    ]
    assert collect_period_ranges(warehouse.ledger.read(), "site_id") == [
        (1, None, "a"),
        (20, None, "b"),
    ]


def test_price_corrections_split_and_then_merge_periods(spark, warehouse):
    ledger = warehouse.ledger
    ledger.refresh(
        staged(
            spark,
            [make_raw_row("a", day_num) for day_num in (1, 20, 60)]
            + [make_raw_row("a", 90, 160)],
        )
    )
    ledger.refresh(
        staged(spark, [make_raw_row("a", 20, 150, processed_at=instant(91))])
    )
    assert collect_period_ranges(ledger.read()) == [
        (1, 1),
        (20, 20),
        (60, 60),
        (90, None),
    ]
    ledger.refresh(
        staged(
            spark,
            [make_raw_row("a", 20, processed_at=instant(92)), make_raw_row("b", 91)],
        )
    )
    assert collect_period_ranges(ledger.read()) == [(1, 60), (90, 90), (91, None)]


def test_refresh_does_not_rewrite_earlier_month_partitions(spark, warehouse):
    ledger = warehouse.ledger
    ledger.refresh(
        staged(
            spark,
            [make_raw_row("a", day_num, 100 + day_num) for day_num in (1, 5, 20, 50)],
        )
    )
    files_before = set(ledger.read().inputFiles())
    ledger.refresh(staged(spark, [make_raw_row("a", 51)]))
    unchanged_files = files_before & set(ledger.read().inputFiles())
    assert {file.split("/")[-2].partition("@")[0] for file in unchanged_files} == {
        "part=2024-01-01",
        "part=2024-02-01",
    }


def test_late_arriving_row_rewrites_one_month_of_one_bucket(spark, warehouse):
    rows = [
        make_raw_row(str(site), day_num, 100 + day_num)
        for site in range(40)
        for day_num in (1, 5, 20, 50, 80)
    ]
    warehouse.ledger.refresh(staged(spark, rows))
    files_before = set(warehouse.ledger.read().inputFiles())
    warehouse.ledger.refresh(staged(spark, [late_row := make_raw_row("7", 2, 199)]))
    assert (
        len(files_before) > 30
        and len(files_before - set(warehouse.ledger.read().inputFiles())) == 1
    )
    assert_same_rows(
        warehouse.ledger.read(),
        run_specification(
            "price_periods", raw_prices=make_arrow_table(RAW, [*rows, late_row])
        ),
    )


def test_explain_price_changes_assigns_start_reasons(spark):
    rows = [
        make_raw_row("a", day_num, price)
        for day_num, price in enumerate(["140", "140", "141", "0", "141"])
    ]
    changes_df = history.explain_price_changes(price_snapshots(staged(spark, rows)))
    start_reasons = values(changes_df, "extraction_date", "start_reason")
    assert [reason for _, reason in start_reasons] == [
        "first",
        None,
        "price",
        None,
        "no_previous_e10",
    ]


def test_numeric_zero_is_null_applies_to_any_zero_format(spark):
    raw_df = make_df(
        spark, RAW, [make_raw_row("a", 1, price) for price in ("0", "0.0", "1")]
    )
    assert values(stage_prices(raw_df), "price_e10") == [(0,), (1,), (None,)]
    assert values(stage_prices(raw_df, numeric_zero_is_null=True), "price_e10") == [
        (1,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("late_share", [0.03, 1])
def test_ledger_matches_full_rebuild_after_each_batch(spark, warehouse, late_share):
    rng = Random(late_share)
    rows = sorted(awkward.generate_raw_rows(rng), key=lambda row: row["extracted_date"])
    batches, loaded_rows = [[] for _ in range(5)], []
    for index, row in enumerate(rows):
        on_time_batch = batches[index * len(batches) // len(rows)]
        (rng.choice(batches) if rng.random() < late_share else on_time_batch).append(
            row
        )
    for batch in [*batches, batches[1]]:
        loaded_rows += batch
        warehouse.ledger.refresh(staged(spark, batch))
        assert_same_rows(
            warehouse.ledger.read(),
            run_specification(
                "price_periods", raw_prices=make_arrow_table(RAW, loaded_rows)
            ),
        )


def test_daily_station_counts_match_spec_for_long_series(spark):
    rows = [
        make_raw_row(site, day_num)
        for day_num in range(1, 140)
        for site in (None, "a", "a", "b", "c")[: 1 + day_num % 5]
    ]
    rows += [
        make_raw_row(site, 1, extracted_date=date_str)
        for date_str in ("None", "1969_12_31", "9999_12_31")
        for site in "aab"
    ]
    expected = run_specification(
        "daily_brand_averages", raw_prices=make_arrow_table(RAW, rows)
    )
    assert_same_rows(daily_averages(staged(spark, rows)), expected)
