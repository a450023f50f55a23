"""Queries for the staging views, the marts and the jobs that maintain them."""

from __future__ import annotations

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from pumpledger.functions.calendar import date_literal, add_days_clamped
from pumpledger.models import averages, history, staging, stations
from pumpledger.plans import maintenance, marts, publication
from pumpledger.plans.daily import DailyRun
from pumpledger.plans.warehouse import Warehouse
from pumpledger.queries.workspace import at_utc, create_warehouse
from pumpledger.schemas import BIGINT, DAY, PENCE_PRICES, TEXT, schema
from pumpledger.session import materialize, empty_dataframe, run_concurrently
from pumpledger.sources.dataset import Dataset


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the typed raw rows as the ``staged_prices`` view and return it."""
    marts.register_views(Dataset(spark, data_dir).table("raw_prices"))
    return spark.table(marts.STAGED_VIEW)


def audit_suspicious_prices(
    spark: SparkSession, data_dir: str, low: float = 100, high: float = 250
) -> DataFrame:
    """Register and return the ``audited_prices`` view: the staged rows with suspicious E10 prices flagged."""
    marts.register_views(
        Dataset(spark, data_dir).table("raw_prices"), low=low, high=high
    )
    return spark.table(marts.AUDIT_VIEW)


def daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded row for each site and day."""
    return Dataset(spark, data_dir).snapshots


def fuel_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one plausible price per site, day and fuel."""
    data = Dataset(spark, data_dir)
    return create_warehouse(data).publish("quotes", data.quotes())


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the station dimension."""
    data = Dataset(spark, data_dir)
    table = create_warehouse(data).stations
    marts.merge_stations(table, data.staged)
    return table.read()


def station_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly loaded station attributes into ``stored_stations`` and return the merged dimension."""
    data = Dataset(spark, data_dir)
    table = create_warehouse(data, stations="stored_stations").stations
    marts.merge_stations(table, data.staged)
    return table.read()


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each station's owner, name, address and coordinates."""
    return stations.station_versions(Dataset(spark, data_dir).staged)


def station_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each site id to a physical station."""
    return stations.station_identity(Dataset(spark, data_dir).staged)


def daily_brand_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each retailer's daily mean prices, sorted by date descending, then price ascending."""
    data = Dataset(spark, data_dir)
    table = create_warehouse(data).daily_averages
    table.replace(averages.daily_averages(data.staged))
    return averages.sort_by_date_and_price(table.read())


def daily_brand_averages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retailer averages after deduplicating to one row per site and day."""
    return averages.daily_averages(Dataset(spark, data_dir).snapshots)


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the price history, denormalized with each station's latest attributes."""
    data = Dataset(spark, data_dir)
    periods = history.price_periods(data.prices, data.run_date)
    return create_warehouse(data).publish(
        "export", history.with_station(periods, stations.station_dimension(data.staged))
    )


def build_marts(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Build both views and all four marts from scratch, and return control totals for each."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(data)
    marts.build_marts(warehouse, run_date or data.run_date, raw=data.raw)

    def compute_control_totals(
        name: str, df: DataFrame, e10_column: str | None
    ) -> DataFrame:
        site_count = count_distinct("site_id") if "site_id" in df.columns else lit(None)
        return df.agg(
            lit(name).alias("model_name"),
            count("*").alias("row_count"),
            site_count.cast("long").alias("site_count"),
            (F.sum(e10_column) if e10_column else lit(None))
            .cast("decimal(38,7)")
            .alias("e10_total"),
        )

    model_totals = [
        compute_control_totals(
            "stage_prices", spark.table(marts.STAGED_VIEW), "price_e10"
        ),
        compute_control_totals(
            "audit_suspicious_prices",
            spark.table(marts.AUDIT_VIEW).where("is_suspicious_price"),
            "price_e10",
        ),
        compute_control_totals("station_dimension", warehouse.stations.read(), None),
        compute_control_totals(
            "price_periods", warehouse.periods.read(), "price_e10_pence"
        ),
        compute_control_totals(
            "current_prices", warehouse.current_prices.read(), "price_e10_pence"
        ),
        compute_control_totals(
            "daily_brand_averages",
            warehouse.daily_averages.read(),
            "avg_price_e10_pence",
        ),
    ]
    return reduce(DataFrame.unionByName, model_totals)


def full_refresh_marts(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Rebuild the stored marts from the live and archived raw rows, and return a per-key report."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(
        data, raw="raw_prices", stations="stored_stations", periods="stored_periods"
    )
    maintenance.archive_old_rows(warehouse, data.run_date)
    return marts.full_refresh(warehouse, run_date or data.run_date)


def publish_marts(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish yesterday's marts and then today's to one namespace, and describe the result from a new session."""
    data = Dataset(spark, data_dir)
    namespace = namespace or f"fuel_{uuid4().hex}"
    previous_warehouse = create_warehouse(data)
    current_warehouse = create_warehouse(data, raw="raw_prices")
    previous_warehouse.raw.append(
        data.raw.where(col("processed_at") < at_utc(data.run_date)), bulk=True
    )
    for warehouse, run_date in (
        (previous_warehouse, add_days_clamped(data.run_date, -1)),
        (current_warehouse, data.run_date),
    ):
        marts.build_marts(warehouse, run_date)
        publication.publish(warehouse, namespace)
    return publication.describe_published(spark.newSession(), namespace)


def _create_seeded_warehouse(data: Dataset) -> Warehouse:
    """Create a warehouse for a daily run, seeded with the raw rows, station dimension and price history."""
    warehouse = create_warehouse(data, raw="raw_prices")
    staged = data.staged
    run_concurrently(
        data.spark,
        lambda: marts.merge_stations(warehouse.stations, staged),
        lambda: marts.merge_periods(warehouse.periods, staged, data.run_date),
    )
    return warehouse


def _get_fetch_dates(data: Dataset) -> list[date]:
    return sorted(
        day
        for (day,) in data.table("feed_responses")
        .select("target_date")
        .distinct()
        .collect()
    )


def _create_daily_run(data: Dataset, warehouse: Warehouse, day: date) -> DailyRun:
    return DailyRun(
        warehouse,
        day,
        data.table("feed_responses"),
        data.table("retailers"),
        at_utc(day, 9, 30),
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Run the daily job, by default for the latest fetch date, and return the open periods with their retailer."""
    data = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(data)
    _create_daily_run(
        data, warehouse, run_date or max(_get_fetch_dates(data), default=data.run_date)
    ).run()
    station_columns = ["retailer_brand", "last_updated_at"]
    current_prices = history.with_station(
        warehouse.current_prices.read(), warehouse.stations.read(), station_columns
    )
    return current_prices.select(
        "site_id", *PENCE_PRICES, "valid_from", *station_columns
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every fetch date and return each dataset's row count after each run.

    To exercise failure recovery, the last run is interrupted after its dimension merge and restarted.
    """
    data = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(data)
    fetch_dates = _get_fetch_dates(data)
    row_counts = empty_dataframe(
        spark, schema(run_date=DAY, dataset=TEXT, row_count=BIGINT)
    )
    for day in fetch_dates:
        if day == fetch_dates[-1]:
            interrupted_run = _create_daily_run(data, warehouse, day)
            interrupted_run.land()
            interrupted_run.load()
            marts.merge_stations(
                warehouse.stations,
                staging.stage_prices(warehouse.raw.read()),
                interrupted_run.batch,
            )
            warehouse = Warehouse(spark, warehouse.path)
        _create_daily_run(data, warehouse, day).run()
        datasets = {
            "landed_files": materialize(warehouse.landing.listing()),
            "raw": warehouse.raw.read(),
            "stations": warehouse.stations.read(),
            "periods": warehouse.periods.read(),
            "current": warehouse.current_prices.read(),
            "averages": warehouse.daily_averages.read(),
        }
        for name, df in datasets.items():
            row_counts = row_counts.union(
                df.agg(date_literal(day), lit(name), count("*"))
            )
    return row_counts
