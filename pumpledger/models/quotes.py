"""Quotes: one plausible price per site, day and fuel. The base dataset for reports and models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from pumpledger.functions.money import double_mean
from pumpledger.functions.postcodes import postcode_district
from pumpledger.models.staging import filter_with_site_id
from pumpledger.schemas import FUELS, PRICE_COLUMNS

# Valid range in pence per litre. Values outside it are typos, placeholders or in a different unit.
LOWEST_PRICE, HIGHEST_PRICE = 100, 300
MARKET_KEYS = ("extraction_date", "fuel")


def is_plausible(price: Column) -> Column:
    """Check whether a price in pence is within the valid range."""
    return price.between(LOWEST_PRICE, HIGHEST_PRICE)


def unpivot_fuel_prices(
    df: DataFrame, id_columns: Sequence[str], columns: Mapping[str, str] = PRICE_COLUMNS
) -> DataFrame:
    """Unpivot the per-fuel price columns into rows of ``fuel`` and ``price``."""
    # Unlike unpivot, the stack generator preserves the input partitioning.
    stack_args = ", ".join(f"'{fuel}', {name}" for fuel, name in columns.items())
    return df.selectExpr(
        *id_columns, f"stack({len(columns)}, {stack_args}) AS (fuel, price)"
    )


def fuel_quotes(snapshots: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Return plausible prices with a non-null site id, including the retailer and postcode district."""
    with_district = snapshots.withColumn("district", postcode_district(col("postcode")))
    return quoted_prices(with_district, fuels, ["retailer_brand", "district"])


def quoted_prices(
    snapshots: DataFrame,
    fuels: Sequence[str] = FUELS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return plausible prices with a non-null site id, including ``extra_columns`` from the snapshots."""
    columns = {fuel: PRICE_COLUMNS[fuel] for fuel in fuels}
    prices = unpivot_fuel_prices(
        filter_with_site_id(snapshots),
        ["site_id", "extraction_date", *extra_columns],
        columns,
    )
    return prices.where(is_plausible(col("price"))).select(
        "site_id", "extraction_date", "fuel", "price", *extra_columns
    )


def filter_with_district(quotes: DataFrame) -> DataFrame:
    """Keep rows with a non-null postcode district."""
    return quotes.where(col("district").isNotNull())


def price_totals(quotes: DataFrame, *keys: str) -> DataFrame:
    """Compute ``quote_count`` and the exact ``price_total`` per group, so that means can be rolled up."""
    return quotes.groupBy(*keys).agg(
        count("*").alias("quote_count"), F.sum("price").alias("price_total")
    )


def market_prices(quotes: DataFrame) -> DataFrame:
    """Compute the ``market`` price, the mean quote per day and fuel."""
    return quotes.groupBy(*MARKET_KEYS).agg(
        double_mean(F.sum("price"), count("*")).alias("market")
    )


def with_market(df: DataFrame, market_stats: DataFrame) -> DataFrame:
    """Join ``market_stats`` onto ``df`` by day and fuel.

    ``market_stats`` has one row per day for each of the four fuels, regardless of the station count. It is
    therefore safe to broadcast, which avoids shuffling ``df`` on low-cardinality join keys.
    """
    return df.join(broadcast(market_stats), list(MARKET_KEYS))
