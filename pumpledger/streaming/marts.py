"""Incremental mart updates from a stream of raw rows, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pumpledger.models.averages import averages_from_totals, site_totals
from pumpledger.models.staging import stage_prices
from pumpledger.models.stations import (
    select_station_attributes,
    latest_station_attributes,
)
from pumpledger.plans.marts import replace_averages
from pumpledger.plans.revision import merge_into
from pumpledger.plans.warehouse import Warehouse
from pumpledger.sources.table import BatchId, partition_by_day, partitions_named
from pumpledger.streaming.runner import start


def start_stations(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into the station dimension. Incoming attributes replace existing ones only if they were loaded later."""

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return latest_station_attributes(existing_df.unionByName(new_df))

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        merge_into(
            warehouse.stations, latest_station_attributes(batch_df), merge, batch
        )

    return start(
        warehouse,
        "stations",
        select_station_attributes(stage_prices(raw)),
        write_batch,
        every,
    )


def start_ledger(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the price ledger, using the latest date seen so far as the run date."""

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        warehouse.ledger.refresh(batch_df, batch=batch)

    return start(warehouse, "ledger", stage_prices(raw), write_batch, every)


def start_averages(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily averages from persisted per-site totals, which keep the station counts exact."""
    staged_df = stage_prices(raw).select(
        "extraction_date", "retailer_brand", "site_id", "price_e10", "price_b7"
    )
    totals = warehouse.table(
        "site_totals",
        site_totals(staged_df).schema,
        partition_by_day(col("extraction_date")),
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        totals.append(site_totals(batch_df), batch)
        appended = totals.unseen_by(warehouse.daily_averages)
        replace_averages(
            warehouse.daily_averages,
            averages_from_totals(totals.read(partitions_named(appended.partitions))),
            appended,
        )

    return start(warehouse, "averages", staged_df, write_batch, every)
