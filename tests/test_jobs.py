"""Tests for batch job reruns, failure recovery and interactions between jobs."""

from pathlib import Path

import pytest

from pumpledger import session
from pumpledger.operators.merge import newer_than
from pumpledger.plans import maintenance, marts, publication
from pumpledger.plans.daily import DailyRun
from pumpledger.plans.warehouse import Warehouse
from pumpledger.quality.checks import MART_CHECKS, Check, parse_checks, run_checks
from pumpledger.quality.history import find_overlapping_periods, repair_history
from pumpledger.schemas import FEED_RESPONSES, RAW, RETAILERS
from tests.support.compare import assert_same_rows, read_tables, run_specification
from tests.support.faults import stopping_at
from tests.support.rows import (
    day,
    make_feed_document,
    make_df,
    instant,
    make_raw_row,
    values,
)

RESPONSES = [
    (1, "Acme", day(1), instant(1), 200, make_feed_document({"a": 140, "b": 141})),
    (2, "Acme", day(2), instant(2), 200, make_feed_document({"a": 140, "b": 145})),
    (3, "Acme", day(3), instant(3), 200, make_feed_document({"a": 999})),
    (4, "Blank", day(1), instant(1), 200, "{}"),
    (5, "Down", day(1), instant(1), 503, None),
    (6, "Paused", day(1), instant(1), 200, make_feed_document({"c": 140})),
]


@pytest.fixture
def run_of(spark, warehouse):
    """Return a factory for daily runs that start from persisted state only, as a new process would."""
    responses_df = make_df(spark, FEED_RESPONSES, RESPONSES)
    retailers_df = make_df(
        spark,
        RETAILERS,
        [(name, "", name != "Paused") for name in ("Acme", "Blank", "Down", "Paused")],
    )

    def make_run(day_num: int, attempt: int = 1) -> DailyRun:
        return DailyRun(
            Warehouse(spark, warehouse.path),
            day(day_num),
            responses_df,
            retailers_df,
            instant(day_num),
            attempt,
        )

    return make_run


def assert_ledger_matches_rebuild(warehouse):
    raw_table = maintenance.read_all_raw_rows(warehouse).toArrow()
    assert_same_rows(
        warehouse.ledger.read(),
        run_specification("price_periods", raw_prices=raw_table),
    )


def test_failed_mart_skips_only_downstream_steps(run_of):
    with stopping_at("periods"):
        run_of(1).run()
    assert run_of(1).finished_steps() == ["land", "load", "stations", "daily_averages"]


def test_failed_checks_do_not_roll_back_or_record_success(warehouse, run_of):
    run = run_of(3)
    assert not run.run()
    assert not warehouse.successes.contains(run.run_id)
    failed_checks_df = marts.check_results(warehouse, run.run_id).where("NOT passed")
    assert values(failed_checks_df, "check_name") == [("periods_e10_range",)]
    assert values(warehouse.current_prices.read(), "price_e10_pence") == [(999,)]


def test_refreshed_averages_match_rebuild_with_late_archived_and_undated_rows(
    spark, warehouse, awkward_data
):
    warehouse.raw.create(adopt=str(Path(awkward_data, "raw_prices.parquet")))
    for rows in (
        [],
        [make_raw_row("a", 51), make_raw_row("a", 2)],
        [make_raw_row("b", 2, extracted_date="None")],
        [],
    ):
        warehouse.raw.append(make_df(spark, RAW, rows))
        maintenance.archive_old_rows(warehouse, day(51))
        marts.refresh_averages(warehouse)
        expected = run_specification(
            "daily_brand_averages",
            raw_prices=maintenance.read_all_raw_rows(warehouse).toArrow(),
        )
        assert_same_rows(warehouse.daily_averages.read(), expected)


def test_ledger_closes_open_periods_on_day_without_loads(spark, warehouse):
    warehouse.raw.append(make_df(spark, RAW, [make_raw_row("a", 1)]))
    marts.refresh_ledger(warehouse, day(1))
    marts.refresh_ledger(warehouse, day(2))
    assert values(warehouse.ledger.read(), "valid_to") == [(day(1),)]


@pytest.mark.parametrize("table", ["archive", "raw"])
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(spark, warehouse, table):
    rows = [
        make_raw_row("old", 9),
        make_raw_row("old", 9),
        make_raw_row("edge", 10),
        make_raw_row("undated", 1, extracted_date="None"),
    ]
    warehouse.raw.append(make_df(spark, RAW, rows))
    with stopping_at(table):
        maintenance.archive_old_rows(warehouse, day(40))
    assert_same_rows(
        maintenance.read_all_raw_rows(warehouse), make_df(spark, RAW, rows)
    )

    warehouse.raw.append(make_df(spark, RAW, [make_raw_row("late", 2)]))
    for _ in range(2):
        maintenance.archive_old_rows(warehouse, day(40))
    assert values(maintenance.read_archived_rows(warehouse), "site_id") == [
        ("late",),
        ("old",),
        ("old",),
    ]
    assert values(warehouse.raw.read(), "site_id") == [("edge",), ("undated",)]


@pytest.mark.parametrize("model", ["daily_snapshots", "station_dimension"])
def test_compaction_preserves_snapshots_and_stations(warehouse, awkward_data, model):
    warehouse.raw.create(adopt=str(Path(awkward_data, "raw_prices.parquet")))
    compacted_table = maintenance.compact_raw(warehouse).read().toArrow()
    assert_same_rows(
        run_specification(model, raw_prices=compacted_table),
        run_specification(model, **read_tables(awkward_data)),
    )


def test_compaction_scales_task_count_with_row_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    warehouse.raw.append(
        make_df(
            spark, RAW, [make_raw_row(str(site % 3_900), 1) for site in range(4_000)]
        )
    )
    with session.setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        compacted_df = maintenance.compact_raw(warehouse).read()
    assert max(values(compacted_df.groupBy("_metadata.file_path").count(), "count")) < (
        300,
    )
    assert values(compacted_df.groupBy("copies").count()) == [(1, 3_800), (2, 100)]
    assert session.get_shuffle_partitions(spark) == 4


def test_repair_history_accounts_for_all_rows_and_is_idempotent(spark, awkward_data):
    stored_df = spark.read.parquet(str(Path(awkward_data, "stored_periods.parquet")))
    repaired_df, rejected_df = repair_history(stored_df)
    assert (
        repaired_df.count() + sum(copies for (copies,) in values(rejected_df, "copies"))
        == stored_df.count()
    )
    assert find_overlapping_periods(repaired_df).isEmpty()
    assert (
        repair_history(repaired_df.drop("end_changed"))
        .periods.where("end_changed")
        .isEmpty()
    )


def test_daily_merges_prune_old_raw_and_archive_partitions(
    spark, warehouse, monkeypatch
):
    warehouse.raw.append(
        make_df(
            spark,
            RAW,
            [make_raw_row("a", day_num, 100 + day_num) for day_num in (1, 20, 40, 41)],
        )
    )
    maintenance.archive_old_rows(warehouse, day(41))
    marts.build_marts(warehouse, day(41))
    warehouse.raw.append(
        make_df(
            spark,
            RAW,
            [make_raw_row("a", 42), make_raw_row("late", 2, processed_at=instant(42))],
        )
    )
    scanned_partitions = []

    def spy_newer_than(*args):
        df = newer_than(*args)
        scanned_partitions.append({Path(file).parent.name for file in df.inputFiles()})
        return df

    monkeypatch.setattr(marts, "newer_than", spy_newer_than)
    marts.build_marts(warehouse, day(42))
    assert (
        scanned_partitions
        == [
            {
                f"part={day(feed_day)}@{day(load_day)}"
                for feed_day, load_day in ((41, 41), (42, 42), (2, 42))
            }
        ]
        * 2
    )
    assert values(warehouse.stations.read(), "site_id") == [("a",), ("late",)]


def test_full_refresh_corrects_drift_and_incremental_merges_resume(warehouse, run_of):
    run_of(1).run()
    warehouse.periods.append(warehouse.periods.read().replace({"a": "gone"}))
    with stopping_at("periods"):
        marts.full_refresh(warehouse, day(1))
    assert warehouse.periods.read().count() == 4
    report_df = marts.full_refresh(warehouse, day(1)).where("table_name = 'periods'")
    assert values(report_df, "site_id", "outcome") == [
        ("a", "unchanged"),
        ("b", "replaced"),
        ("gone", "removed"),
    ]
    assert set(values(marts.full_refresh(warehouse, day(1)), "outcome")) == {
        ("unchanged",)
    }
    run_of(2).run()
    assert values(warehouse.current_prices.read(), "site_id", "price_e10_pence") == [
        ("a", 140),
        ("b", 145),
    ]
    assert warehouse.daily_averages.read().count() == 2


def test_publish_replaces_previous_version_and_keeps_it_readable_on_failure(
    spark, warehouse, run_of, monkeypatch
):
    def get_row_counts() -> list[int]:
        return [
            spark.newSession().table(f"fuel_test.{name}").count()
            for name in ("stage_prices", "price_periods")
        ]

    run_of(1).run()
    publication.publish(warehouse, "fuel_test")
    run_of(2).run()
    assert get_row_counts() == [2, 2]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken off"):
        periods_df = warehouse.periods.read()
        patch.setattr(
            warehouse.periods,
            "read",
            lambda: periods_df.where("raise_error('broken off') IS NULL"),
        )
        publication.publish(warehouse, "fuel_test")
    assert get_row_counts() == [4, 2]
    publication.publish(warehouse, "fuel_test")
    assert (get_row_counts(), warehouse.raw.read().count()) == ([4, 3], 4)


def test_quality_gate_runs_all_checks_and_fails_only_on_errors(spark, warehouse):
    tables = {
        "prices": make_df(
            spark,
            "pence double",
            [(float("nan"),), (None,), (1.0,), (150.0,), (150.0,)],
        )
    }
    warning_checks = [
        Check("low", "prices", "range", ["pence"], "warn", low=100),
        Check("once", "prices", "unique", ["pence"], "warn"),
    ]
    error_check = Check("given", "prices", "not_null", ["pence"])
    assert marts.run_mart_quality_gate(warehouse, "warned", warning_checks, tables)
    assert not marts.run_mart_quality_gate(
        warehouse, "failed", [error_check, *warning_checks], tables
    )
    assert [
        warehouse.successes.contains(run_id) for run_id in ("warned", "failed")
    ] == [True, False]
    results = values(
        marts.check_results(warehouse, "failed"),
        "check_name",
        "rows_checked",
        "failures",
    )
    assert results == [("given", 5, 1), ("low", 5, 2), ("once", 5, 1)]


def test_row_level_checks_share_one_scan(spark, awkward_data, capsys):
    periods_df = spark.read.parquet(str(Path(awkward_data, "stored_periods.parquet")))
    run_checks(MART_CHECKS[:4], {"periods": periods_df}).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_parse_checks_uses_defaults_for_empty_config_and_rejects_invalid_config():
    assert parse_checks("# nothing yet") == MART_CHECKS
    with pytest.raises(ValueError, match="known needs a parent"):
        parse_checks('[known]\ntable = "raw"\nkind = "reference"\ncolumns = ["brand"]')
