"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col

from pumpledger import session
from pumpledger.models.averages import daily_averages
from pumpledger.models.history import current_prices, price_periods
from pumpledger.models.staging import price_series, price_snapshots, stage_prices
from pumpledger.models.stations import station_dimension
from pumpledger.plans.marts import build_periods_after_watermark
from pumpledger.queries import history, quality, reports
from pumpledger.schemas import RAW
from pumpledger.sources.dataset import Dataset
from pumpledger.sources.feeds import flatten_feeds, parse_feeds
from tests.support.rows import day, make_df, make_raw_row


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, sample_data):
    return Dataset(spark, sample_data)


@pytest.fixture
def staged(data):
    return stage_prices(data.table("raw_prices"))


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput(.*)", plan, re.MULTILINE)


def test_price_periods_prunes_columns_and_shuffles_twice(plan_of, staged):
    plan = plan_of(price_periods(price_snapshots(staged), day(1)))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "site_id",
        "price_b7",
        "price_e10",
        "price_e5",
        "price_sdv",
        "extracted_date",
        "processed_at",
    ]
    assert get_plan_operators(plan).count("Exchange") == 2


@pytest.mark.parametrize("model", [price_snapshots, station_dimension])
def test_skewed_site_id_is_partially_aggregated_before_shuffle(plan_of, staged, model):
    operators = get_plan_operators(plan_of(model(staged)))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_plan_is_independent_of_data_size_and_file_count(
    spark, plan_of, data_root, data, tmp_path
):
    data.raw.repartition(3).write.parquet(str(tmp_path / "raw_prices.parquet"))
    data_dirs = (data_root / "sf0.01", data_root / "sf0.1", tmp_path)
    small_plan, large_plan, multi_file_plan = (
        get_plan_operators(
            plan_of(history.price_periods_null_safe(spark, str(data_dir)))
        )
        for data_dir in data_dirs
    )
    assert small_plan == large_plan == multi_file_plan
    assert small_plan[small_plan.index("Exchange") - 1].endswith("Aggregate")


def test_watermark_and_open_period_filters_are_pushed_down(plan_of, data, staged):
    stored_df = data.table("stored_periods")
    assert "GreaterThan(processed_at," in plan_of(
        build_periods_after_watermark(stored_df, staged, day(1))
    )
    assert "PushedFilters: [IsNull(valid_to)]" in plan_of(current_prices(stored_df))


def test_documents_are_parsed_once_without_shuffle(plan_of, data):
    plan = plan_of(
        flatten_feeds(parse_feeds(data.table("feed_files"))).where(col("brand") != "")
    )
    assert len(re.findall(r"RLIKE\(body#", plan)) == 1
    assert len(re.findall(r"regexp_extract_all\(entry#", plan)) == 2
    assert "Exchange" not in get_plan_operators(plan)


@pytest.mark.parametrize(
    "query",
    [
        history.periods_with_station_versions,
        history.prices_as_of,
        quality.period_overlaps,
        quality.price_outliers,
        quality.reconcile_pushes_with_snapshots,
        quality.feed_coverage_gaps,
        reports.brand_ranking,
        reports.cheapest_by_district,
        reports.local_price_position,
    ],
)
def test_queries_avoid_nested_loop_joins_single_partitions_and_python_udfs(
    spark, plan_of, awkward_data, query
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python",
        plan_of(query(spark, awkward_data)),
    )


def test_site_id_and_neighbour_prices_are_not_shuffled_together(
    spark, plan_of, awkward_data
):
    plan = plan_of(reports.local_price_position(spark, awkward_data))
    shuffle_columns = get_shuffle_columns(plan)
    assert shuffle_columns and not any(
        "site_id#" in columns and re.search("histogram#|own#", columns)
        for columns in shuffle_columns
    )
    assert [
        op for op in get_plan_operators(plan) if op == "Exchange" or op.endswith("Join")
    ][-1] != "Exchange"


def test_daily_averages_do_not_shuffle_at_site_day_grain(plan_of, staged):
    shuffle_columns = get_shuffle_columns(plan_of(daily_averages(staged)))
    assert shuffle_columns and not any(
        "site_id#" in columns and "extraction_date#" in columns
        for columns in shuffle_columns
    )


def test_price_periods_from_price_series_shuffles_once(plan_of, staged):
    assert (
        len(get_shuffle_columns(plan_of(price_periods(price_series(staged), day(1)))))
        == 1
    )


def test_ledger_refresh_joins_periods_once_and_does_not_shuffle_by_date(
    spark, plan_of, warehouse, monkeypatch
):
    plans = []
    write_and_read = session._write_and_read

    def spy_write_and_read(df, folder):
        plans.append(plan_of(df))
        return write_and_read(df, folder)

    monkeypatch.setattr(session, "_write_and_read", spy_write_and_read)
    for day_nums in ((1, 3), (2, 4)):
        warehouse.ledger.refresh(
            stage_prices(
                make_df(
                    spark, RAW, [make_raw_row("a", day_num) for day_num in day_nums]
                )
            )
        )
    assert "".join(plans).count("Join type: LeftOuter") == 1
    assert not re.search(r"hashpartitioning\(.*extraction_date#", "".join(plans))
