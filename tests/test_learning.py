"""Tests that the ML models avoid target leakage and handle small or constant datasets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when
from pumpledger.learning.forecasts import forecast_prices, predict_changes
from pumpledger.learning.imputation import impute_e10
from pumpledger.learning.segments import station_segments
from pumpledger.models.quotes import fuel_quotes
from pumpledger.models.staging import daily_snapshots
from pumpledger.schemas import PENCE
from pumpledger.session import materialize
from pumpledger.sources.dataset import Dataset
from tests.support.compare import assert_same_rows
from tests.support.rows import make_raw_row, staged, values


@pytest.fixture(scope="module")
def quotes(spark, awkward_data):
    return materialize(Dataset(spark, awkward_data).quotes())


@pytest.mark.parametrize(
    ("model", "hidden_days", "outcome"),
    [
        (forecast_prices, 7, "actual_price"),
        (predict_changes, 1, "price_changed"),
        (impute_e10, 14, "actual_e10"),
    ],
)
def test_holdout_prices_do_not_leak_into_predictions(
    quotes, model, hidden_days, outcome
):
    last_day = quotes.select(F.max("extraction_date")).first()[0]
    is_holdout = (datediff(lit(last_day), "extraction_date") < hidden_days) & (
        col("fuel") == "E10"
    )
    perturbed_df = quotes.withColumn(
        "price", (col("price") + when(is_holdout, 33).otherwise(0)).cast(PENCE)
    )
    before = model(quotes).toArrow()
    after = model(perturbed_df).toArrow()
    assert before.columns[-1].null_count == 0
    assert sorted(before[outcome].drop_null().to_pylist()) != sorted(
        after[outcome].drop_null().to_pylist()
    )
    assert_same_rows(before.drop_columns(outcome), after.drop_columns(outcome))


def test_models_handle_constant_prices(spark):
    rows = [
        make_raw_row(site_id, day_num, 140, 150)
        for site_id in "ab"
        for day_num in range(1, 50)
    ]
    constant_quotes_df = materialize(fuel_quotes(daily_snapshots(staged(spark, rows))))
    assert set(values(forecast_prices(constant_quotes_df), "predicted_price")) == {
        (140,)
    }
    assert set(values(predict_changes(constant_quotes_df), "change_probability")) == {
        (0.5,)
    }
    assert set(values(impute_e10(constant_quotes_df), "estimated_e10")) == {(140,)}
    assert values(station_segments(constant_quotes_df), "segment") == [(1,), (1,)]


def test_segments_are_ordered_with_fewer_stations_than_segments(spark):
    rows = [
        make_raw_row(str(price), day_num, price)
        for price in (140, 150)
        for day_num in range(1, 30)
    ]
    segments_df = station_segments(fuel_quotes(daily_snapshots(staged(spark, rows))))
    assert values(segments_df, "site_id", "segment") == [("140", 1), ("150", 2)]
