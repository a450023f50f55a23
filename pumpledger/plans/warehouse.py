"""Warehouse layout: a root directory containing the landing area and all stored tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pumpledger import schemas
from pumpledger.functions.calendar import utc_day
from pumpledger.plans.ledger import PriceLedger
from pumpledger.sources.folder import Folder
from pumpledger.sources.landing import LandingFolder
from pumpledger.sources.raw import RawTable
from pumpledger.sources.table import (
    MIXED_PARTITION,
    Table,
    partition_by_day,
    partition_by_month,
    partition_by_site_bucket,
)

_BUCKETS_FILE = "site_buckets"


class Warehouse:
    """Provides access to the tables under ``path``. Each table is created on first write.

    Tables updated per site are partitioned into ``site_buckets`` buckets, so an update rewrites only the affected
    buckets. The bucket count is persisted when the warehouse is first opened and is fixed from then on.
    """

    TABLES = (
        "raw",
        "stations",
        "periods",
        "current_prices",
        "daily_averages",
        "price_updates",
        "failed_fetches",
        "rejected_feeds",
        "rejected_pushes",
        "check_results",
    )

    def __init__(self, spark: SparkSession, path: str, site_buckets: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        folder = Folder(spark, self.path)
        if not folder.contains(_BUCKETS_FILE):
            folder.create_text(_BUCKETS_FILE, str(site_buckets))
        self.site_bucket = partition_by_site_bucket(
            int(folder.read_text(_BUCKETS_FILE))
        )

    def table(
        self, name: str, schema: StructType, partition: Column | str = MIXED_PARTITION
    ) -> Table:
        """Return the table stored in the ``name`` subdirectory."""
        return Table(self.spark, f"{self.path}/{name}", schema, partition)

    def tables(self) -> dict[str, Table]:
        """Return the standard tables, keyed by name."""
        return {name: getattr(self, name) for name in self.TABLES}

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    @cached_property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.spark, f"{self.path}/landing")

    @cached_property
    def raw(self) -> RawTable:
        return RawTable(self.spark, f"{self.path}/raw")

    @cached_property
    def stations(self) -> Table:
        return self.table("stations", schemas.STATIONS, self.site_bucket)

    @cached_property
    def periods(self) -> Table:
        """The price history table that the daily job merges into."""
        return self.table(
            "periods", schemas.PERIODS, partition_by_month(col("valid_from"))
        )

    @cached_property
    def ledger(self) -> PriceLedger:
        """The incrementally maintained price history, which always matches a full rebuild."""
        return PriceLedger(self.spark, f"{self.path}/ledger", self.site_bucket)

    @cached_property
    def current_prices(self) -> Table:
        return self.table("current_prices", schemas.PERIODS)

    @cached_property
    def daily_averages(self) -> Table:
        return self.table(
            "daily_averages",
            schemas.DAILY_AVERAGES,
            partition_by_month(col("extraction_date")),
        )

    @cached_property
    def price_updates(self) -> Table:
        """The deduplicated log of real-time updates, partitioned by UTC change date."""
        return self.table(
            "price_updates",
            schemas.PRICE_UPDATES,
            partition_by_day(utc_day("changed_at")),
        )

    @cached_property
    def failed_fetches(self) -> Table:
        return self.table("quarantine/failed_fetches", schemas.FAILED_FETCHES)

    @cached_property
    def rejected_feeds(self) -> Table:
        return self.table("quarantine/rejected_feeds", schemas.REJECTED_FEEDS)

    @cached_property
    def rejected_pushes(self) -> Table:
        return self.table("quarantine/rejected_pushes", schemas.REJECTED_PUSHES)

    @cached_property
    def check_results(self) -> Table:
        return self.table("check_results", schemas.CHECK_RESULTS)

    @cached_property
    def successes(self) -> Folder:
        """Success markers: one file, named after the run, for each run that passed all checks."""
        return Folder(self.spark, f"{self.path}/successes")
