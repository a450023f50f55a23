"""Queries that build price histories and the reports derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pumpledger.models import history
from pumpledger.models.intraday import intraday_history
from pumpledger.models.staging import price_snapshots
from pumpledger.models.stations import station_versions
from pumpledger.plans.marts import merge_periods
from pumpledger.quality.history import detect_period_drift
from pumpledger.queries.workspace import at_utc, create_warehouse
from pumpledger.reports import timelines
from pumpledger.sources.dataset import Dataset
from pumpledger.sources.pushes import parse_pushes, price_updates


def price_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with the previous prices, showing why it does or doesn't start a new period."""
    return history.explain_price_changes(
        Dataset(spark, data_dir).prices.drop("loaded_at_utc")
    )


def price_periods(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Build and return the price history. ``run_date`` defaults to the latest date in the data."""
    dataset = Dataset(spark, data_dir)
    table = create_warehouse(dataset).periods
    merge_periods(table, dataset.staged, run_date or dataset.run_date)
    return table.read()


def price_periods_merge(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Merge the periods of newly loaded rows into ``stored_periods``, and return the merged history."""
    dataset = Dataset(spark, data_dir)
    table = create_warehouse(dataset, periods="stored_periods").periods
    merge_periods(table, dataset.staged, run_date or dataset.run_date)
    return table.read()


def current_prices(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Build the price history, then write and return the prices effective on the run date."""
    table = create_warehouse(Dataset(spark, data_dir)).current_prices
    table.replace(history.current_prices(price_periods(spark, data_dir, run_date)))
    return table.read()


def _loaded_before(day: date) -> Column:
    return coalesce(col("loaded_at_utc") < at_utc(day), lit(False))


def price_periods_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger as of the day before the run date, refresh it with all later loads, and return it."""
    dataset = Dataset(spark, data_dir)
    ledger = create_warehouse(dataset).ledger
    is_prior_load = _loaded_before(dataset.run_date)
    ledger.refresh(dataset.staged.where(is_prior_load), dataset.run_date - timedelta(1))
    ledger.refresh(dataset.staged.where(~is_prior_load), dataset.run_date)
    return ledger.read()


def period_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods where an incremental merge of the latest day differs from a full rebuild."""
    dataset = Dataset(spark, data_dir)
    merged = create_warehouse(dataset).periods
    merge_periods(
        merged,
        dataset.staged.where(_loaded_before(dataset.run_date)),
        dataset.run_date - timedelta(1),
    )
    merge_periods(merged, dataset.staged, dataset.run_date)
    return detect_period_drift(
        merged.read(), history.price_periods(dataset.prices, dataset.run_date)
    )


def price_periods_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a null-safe price history whose periods never overlap."""
    dataset = Dataset(spark, data_dir)
    return history.null_safe_periods(dataset.prices, dataset.run_date)


def price_periods_gap_limited(
    spark: SparkSession, data_dir: str, max_gap_days: int = 3
) -> DataFrame:
    """Return a price history whose periods don't span reporting gaps longer than ``max_gap_days``."""
    dataset = Dataset(spark, data_dir)
    return history.gap_limited_periods(dataset.prices, dataset.run_date, max_gap_days)


def price_periods_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history keyed by retailer and site, to handle site IDs shared across retailers."""
    dataset = Dataset(spark, data_dir)
    station_keys = ("retailer_brand", "site_id")
    return history.price_periods(
        price_snapshots(dataset.staged, station_keys), dataset.run_date, station_keys
    )


def intraday_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily feeds and pushed updates into a history with one-second resolution, then write and return it."""
    dataset = Dataset(spark, data_dir)
    updates = price_updates(parse_pushes(dataset.table("feed_pushes")))
    return create_warehouse(dataset).publish(
        "intraday_history", intraday_history(dataset.quotes(), updates)
    )


def periods_with_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price periods with the station's point-in-time owner and name."""
    dataset = Dataset(spark, data_dir)
    periods = history.null_safe_periods(dataset.prices, dataset.run_date)
    return timelines.split_periods_by_version(periods, station_versions(dataset.staged))


def prices_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Return each site's prices from ``stored_periods`` as of the given days, defaulting to every Monday."""
    periods = Dataset(spark, data_dir).table("stored_periods")
    return timelines.get_prices_as_of(
        periods, timelines.list_mondays(periods) if days is None else days
    )


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's monthly mean prices, weighted by the number of days each price was in effect."""
    dataset = Dataset(spark, data_dir)
    return timelines.compute_time_weighted_prices(
        history.null_safe_periods(dataset.prices, dataset.run_date), dataset.run_date
    )


def daily_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily price series for each site, with missing days forward-filled."""
    return timelines.forward_fill_daily_prices(Dataset(spark, data_dir).quotes())


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change, with its size and how long the previous price was in effect."""
    return timelines.detect_price_changes(Dataset(spark, data_dir).quotes())


def frozen_prices(spark: SparkSession, data_dir: str, min_days: int = 21) -> DataFrame:
    """Return stale prices that were unchanged for at least ``min_days`` days."""
    return timelines.find_stale_prices(Dataset(spark, data_dir).quotes(), min_days)
