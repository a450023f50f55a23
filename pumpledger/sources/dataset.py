"""A directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pumpledger import schemas
from pumpledger.models.quotes import fuel_quotes
from pumpledger.models.staging import daily_snapshots, price_snapshots, stage_prices
from pumpledger.sources.raw import get_latest_feed_date

TABLES = {
    "retailers": schemas.RETAILERS,
    "feed_responses": schemas.FEED_RESPONSES,
    "feed_files": schemas.FEED_FILES,
    "feed_pushes": schemas.FEED_PUSHES,
    "raw_prices": schemas.RAW,
    "stored_stations": schemas.STATIONS,
    "stored_periods": schemas.PERIODS,
}


class Dataset:
    """The input tables under ``path``, read with their declared schemas, and the base models derived from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.location(name))

    @cached_property
    def files(self) -> DataFrame:
        return self.table("feed_files")

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_prices")

    @cached_property
    def staged(self) -> DataFrame:
        return stage_prices(self.raw)

    @cached_property
    def snapshots(self) -> DataFrame:
        return daily_snapshots(self.staged)

    @cached_property
    def prices(self) -> DataFrame:
        return price_snapshots(self.staged)

    def quotes(self, fuels: Sequence[str] = schemas.FUELS) -> DataFrame:
        return fuel_quotes(self.snapshots, fuels)

    @cached_property
    def run_date(self) -> date:
        """The latest feed date in the raw table."""
        return get_latest_feed_date(self.raw)
