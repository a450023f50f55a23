"""Daily average prices per retailer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc_nulls_first,
    explode,
    expr,
    lit,
    pmod,
    unix_date,
)

from pumpledger.functions.money import decimal_mean, pence_to_pounds
from pumpledger.schemas import MEAN_PENCE

_PRICE_COLUMNS = ("price_e10", "price_b7")
_RETAILER_DAY_KEYS = ("extraction_date", "retailer_brand")
_BLOCK_DAYS = 64


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    totals = [F.sum(name).alias(f"{name}_total") for name in _PRICE_COLUMNS]
    counts = [count(name).alias(f"{name}_count") for name in _PRICE_COLUMNS]
    return df.groupBy(*keys).agg(*totals, *counts)


def site_totals(df: DataFrame) -> DataFrame:
    """Compute price sums and counts per day, retailer and site. Results from separate loads can be unioned."""
    return _aggregate_totals(df, *_RETAILER_DAY_KEYS, "site_id")


def _count_distinct_sites(df: DataFrame) -> DataFrame:
    """Count distinct ``sites`` per day and retailer, packing each site's days into bitmaps to reduce shuffle size."""
    day_number = unix_date("extraction_date")
    offset = coalesce(pmod(day_number, lit(_BLOCK_DAYS)), lit(0))
    bitmaps = (
        df.withColumns({"block": day_number - offset, "offset": offset})
        .groupBy("retailer_brand", "site_id", "block")
        .agg(bit_or(expr("shiftleft(1L, offset)")).alias("days"))
    )
    days = bitmaps.withColumn("offset", explode(lit(list(range(_BLOCK_DAYS))))).where(
        "bit_get(days, offset) = 1"
    )
    day = date_from_unix_date(col("block") + col("offset")).alias("extraction_date")
    return days.groupBy(day, "retailer_brand").agg(count("site_id").alias("sites"))


def _compute_averages(totals: DataFrame, station_count: Column) -> DataFrame:
    means = []
    for name in _PRICE_COLUMNS:
        mean = decimal_mean(F.sum(f"{name}_total"), F.sum(f"{name}_count"))
        means += [
            mean.cast(MEAN_PENCE).alias(f"avg_{name}_pence"),
            pence_to_pounds(mean).alias(f"avg_{name}_gbp"),
        ]
    return totals.groupBy(*_RETAILER_DAY_KEYS).agg(
        *means, station_count.alias("station_count")
    )


def averages_from_totals(totals: DataFrame) -> DataFrame:
    """Compute daily averages from the union of any number of :func:`site_totals` results."""
    return _compute_averages(totals, count_distinct("site_id"))


def daily_averages(df: DataFrame) -> DataFrame:
    """Compute the mean E10 and B7 prices and the site count per day and retailer.

    All rows are weighted equally. Pass staged rows to include duplicates from reruns, or snapshots to exclude them.
    """
    totals = _aggregate_totals(df, *_RETAILER_DAY_KEYS).unionByName(
        _count_distinct_sites(df), allowMissingColumns=True
    )
    return _compute_averages(totals, coalesce(F.sum("sites"), lit(0)))


def sort_by_date_and_price(averages: DataFrame) -> DataFrame:
    """Sort the averages for display: date descending, then E10 price ascending."""
    return averages.orderBy(
        desc_nulls_first("extraction_date"), asc_nulls_last("avg_price_e10_pence")
    )
