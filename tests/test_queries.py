"""End-to-end tests of each query against its SQL specification, a Python reference implementation or held-out data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from pumpledger.queries.catalog import get_all_queries, has_specification
from tests.support import plain
from tests.support.compare import assert_same_rows, read_tables, run_specification

QUERIES = get_all_queries()
QUERIES_WITH_SQL_SPEC = [name for name in QUERIES if has_specification(name)]
QUERIES_WITH_PYTHON_REFERENCE = [name for name in QUERIES if hasattr(plain, name)]

parametrize_sample_data = pytest.mark.parametrize("data", ["sample_data"])
parametrize_both_datasets = pytest.mark.parametrize(
    "data", ["awkward_data", "sample_data"]
)


def parametrize_queries(*names: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def running(request, spark):
    """Submit the selected queries to a thread pool ahead of their tests, since a small query uses only one core."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name, data):
    return running[name, data].result()


@pytest.fixture
def tables(request, data):
    return read_tables(request.getfixturevalue(data))


@parametrize_both_datasets
@parametrize_queries(*QUERIES_WITH_SQL_SPEC)
def test_result_matches_sql_spec(name, result, tables):
    assert len(result) > 0
    assert_same_rows(result, run_specification(name, **tables))


@parametrize_both_datasets
@parametrize_queries(*QUERIES_WITH_PYTHON_REFERENCE)
def test_result_matches_python_reference(name, result, tables):
    assert len(result) > 0
    assert_same_rows(result, getattr(plain, name)(tables))


@parametrize_both_datasets
@parametrize_queries("daily_brand_averages")
def test_averages_are_sorted_by_date_desc_then_price_asc(name, result, tables):
    sort_columns = ["extraction_date", "avg_price_e10_pence"]
    assert (
        result.select(sort_columns).to_pylist()
        == run_specification(name, **tables).select(sort_columns).to_pylist()
    )


@parametrize_both_datasets
@parametrize_queries("approx_active_stations")
def test_approx_active_station_counts_are_within_tolerance(result, tables):
    expected = run_specification("exact_active_stations", **tables)
    assert_same_rows(
        result.drop_columns("active_sites"), expected.drop_columns("active_sites")
    )
    sort_keys = [("retailer_brand", "ascending"), ("extraction_date", "ascending")]
    approx_counts, exact_counts = (
        np.array(table.sort_by(sort_keys)["active_sites"])
        for table in (result, expected)
    )
    assert (
        abs(approx_counts - exact_counts) <= np.maximum(0.05 * exact_counts, 2)
    ).all()


def get_fuel_prices(tables, fuel: str):
    """Return the prices for ``fuel``, indexed by site and day."""
    quotes = run_specification("fuel_quotes", **tables).to_pandas(date_as_object=False)
    return (
        quotes[quotes["fuel"] == fuel]
        .set_index(["site_id", "extraction_date"])["price"]
        .astype(float)
        .sort_index()
    )


def days_to_end(prices):
    dates = prices.index.get_level_values("extraction_date")
    return (dates.max() - dates).days


def get_lagged_price(prices, lag_days: int):
    """Return each site's price exactly ``lag_days`` days earlier, or NaN if there is none."""
    return prices.rename(
        lambda day: day + np.timedelta64(lag_days, "D"), level="extraction_date"
    ).reindex(prices.index)


def index_by_site_and_day(result, date_column: str = "extraction_date"):
    return (
        result.to_pandas(date_as_object=False)
        .set_index(["site_id", date_column])
        .astype(float)
        .sort_index()
    )


@pytest.mark.parametrize("data", ["empty_data"])
@parametrize_queries(*QUERIES)
def test_empty_input_returns_only_fixed_rows(name, result):
    fixed_row_counts = {
        "build_marts": 6,
        "declared_checks": 8,
        "publish_marts": 64,
        "quality_gate": 8,
        "raw_column_profile": 12,
    }
    assert len(result) == fixed_row_counts.get(name, 0)
