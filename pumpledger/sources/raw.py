"""The append-only raw table, which stores every station entry from every load as strings."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from pumpledger.functions.calendar import utc_day
from pumpledger.functions.casts import to_day
from pumpledger.functions.fields import optional_field
from pumpledger.schemas import RAW
from pumpledger.sources.table import (
    SUBPARTITION_SEPARATOR,
    UNDATED,
    BatchId,
    PartitionFilter,
    Table,
    partition_by_day,
    with_subpartition,
    partitions_named,
)


def load_time(loaded_at: datetime | Column | None) -> Column:
    """Return ``loaded_at`` as a column, defaulting to the current timestamp, which Spark evaluates once per query."""
    return current_timestamp() if loaded_at is None else lit(loaded_at)


def conform_to_raw_schema(
    df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Select the 13 raw columns, filling missing ones with null and defaulting ``processed_at`` to the load time."""
    columns = {
        field.name: optional_field(df, field.name, field.dataType) for field in RAW
    }
    columns["processed_at"] = coalesce(columns["processed_at"], load_time(loaded_at))
    return df.select(*(expr.alias(name) for name, expr in columns.items()))


def get_latest_feed_date(raw: DataFrame) -> date:
    """Return the default run date: the latest parseable feed date, or today (UTC) if there is none."""
    feed_dates = raw.select("extracted_date").distinct()
    return (
        feed_dates.select(F.max(to_day("extracted_date"))).first()[0]
        or datetime.now(UTC).date()
    )


def in_partitions(partition_names: Collection[str]) -> Column:
    """Build a filter for raw rows in the given date partitions. Compares strings to allow Parquet predicate pushdown."""
    matches_date = col("extracted_date").isin(
        [name.replace("-", "_") for name in partition_names if name != UNDATED]
    )
    return (
        matches_date | to_day("extracted_date").isNull()
        if UNDATED in partition_names
        else matches_date
    )


def partitions_loaded_since(start_date: date) -> PartitionFilter:
    """Build a filter for raw and archive partitions that may contain rows loaded on or after ``start_date``."""
    return (
        lambda name: name.partition(SUBPARTITION_SEPARATOR)[2] >= start_date.isoformat()
    )


class RawTable(Table):
    """The raw table, partitioned by feed date and load date, with files clustered by retailer."""

    def __init__(self, spark: SparkSession, path: str):
        partitioning = with_subpartition(
            partition_by_day(to_day("extracted_date")),
            partition_by_day(utc_day("processed_at")),
        )
        super().__init__(spark, path, RAW, partitioning, ["brand", "site_id"])

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        loaded_at: datetime | None = None,
        *,
        bulk: bool = False,
    ) -> None:
        """Append rows without deduplicating. A missing ``processed_at`` defaults to ``loaded_at`` or the current time."""
        super().append(conform_to_raw_schema(df, loaded_at), batch, bulk=bulk)

    def for_day(self, feed_date: date) -> DataFrame:
        """Read the rows for one feed date, pruning all other partitions."""
        return self.read(partitions_named([feed_date])).where(
            in_partitions([feed_date.isoformat()])
        )

    def for_retailer(self, retailer: str | None) -> DataFrame:
        """Read the rows for one retailer, using Parquet min/max statistics to skip other files and pages."""
        return self.read().where(col("brand") == lit(retailer))
