"""End-to-end CLI tests covering multi-day operator workflows."""

import pytest

from pumpledger.cli import CHECKS_FAILED, main
from pumpledger.schemas import RAW
from tests.support.rows import (
    day,
    make_feed_document,
    instant,
    make_raw_row,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner for the warehouse. ``{inputs}`` expands to a directory containing responses and retailers."""
    prices = {1: 140, 2: 141, 3: 999}
    responses = [
        (n, "Acme", day(n), instant(n), 200, make_feed_document({"a": price}))
        for n, price in prices.items()
    ]
    input_dir = write_tables(
        tmp_path, {"feed_responses": responses, "retailers": [("Acme", "", True)]}
    )
    return lambda command, *options: main(
        [
            command,
            warehouse.path,
            *(option.format(inputs=input_dir) for option in options),
        ]
    )


RESPONSES = "--responses={inputs}/feed_responses.parquet"
RETAILERS = "--retailers={inputs}/retailers.parquet"


def test_daily_runs_can_be_queried_archived_and_cleaned_up(run, capsys):
    assert run("daily", RESPONSES, RETAILERS, f"--date={day(1)}", "--days=2") == 0
    run("archive", f"--date={day(2)}", "--keep-days=0")
    run("refresh", f"--date={day(2)}")
    run(
        "sql",
        "SELECT sum(price_e10_gbp) FROM ledger JOIN audited_prices ON valid_from = extraction_date",
    )
    assert "2.81" in capsys.readouterr().out
    run("tidy")
    assert any(
        "/raw/" in line and f"part={day(1)}@" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_pipeline_steps_can_run_individually(run, warehouse):
    run("land", RESPONSES)
    run("load", RETAILERS, f"--date={day(9)}", f"--target-date={day(3)}")
    run("build", f"--date={day(3)}")
    assert run("check") == CHECKS_FAILED
    run("backfill", f"--date={day(3)}")
    assert values(warehouse.ledger.read(), "price_e10_pence") == [
        (140,),
        (141,),
        (999,),
    ]


def test_marts_can_be_checked_with_custom_rules_rebuilt_and_published(
    spark, run, tmp_path
):
    (tmp_path / "rules.toml").write_text(
        '[dated]\ntable = "periods"\nkind = "not_null"\ncolumns = ["valid_from"]'
    )
    run("init", "--site-buckets=2")
    assert (
        run(
            "daily",
            RESPONSES,
            RETAILERS,
            f"--date={day(3)}",
            "--checks={inputs}/rules.toml",
        )
        == 0
    )
    run("rebuild", f"--date={day(4)}")
    run("publish", "fuel_cli")
    assert values(
        spark.table("fuel_cli.price_periods"), "price_e10_pence", "valid_to"
    ) == [(999, day(3))]


def test_streams_process_available_data_and_terminate(run, warehouse, tmp_path_factory):
    raw_dir = write_tables(
        tmp_path_factory.mktemp("raw"), {"raw_prices": [make_raw_row("b", 1)]}
    )
    message = (1, "Acme", instant(1), make_feed_document({"c": 150}))
    pushes_dir = write_tables(
        tmp_path_factory.mktemp("pushes"), {"feed_pushes": [message]}
    )
    run("land", RESPONSES)
    run("stream-feeds")
    run("stream-marts", f"--inbox={raw_dir}")
    run("stream-pushes", f"--inbox={pushes_dir}")
    tables = (
        warehouse.raw,
        warehouse.stations,
        warehouse.ledger,
        warehouse.price_updates,
    )
    assert [values(table.read(), "site_id") for table in tables] == [
        [("a",)] * 3,
        [("b",)],
        [("b",)],
        [("c",)],
    ]


def test_query_writes_full_result_and_refuses_to_overwrite(
    spark, awkward_data, tmp_path
):
    command = [
        "query",
        "raw_column_profile",
        awkward_data,
        f"--output={tmp_path}/out",
        "--format=csv",
        "--preview=1",
    ]
    main(command)
    assert spark.read.csv(f"{tmp_path}/out", header=True).count() == 12
    with pytest.raises(Exception, match="already exists"):
        main(command)
