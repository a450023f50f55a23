"""Reports on retailers, the market and local competition."""

from pyspark.sql import DataFrame, SparkSession

from pumpledger.models.quotes import quoted_prices
from pumpledger.models.staging import price_series
from pumpledger.models.stations import station_dimension
from pumpledger.queries.workspace import create_warehouse
from pumpledger.reports import competition, market, retailers, timelines
from pumpledger.sources.dataset import Dataset


def brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by mean price for each day and fuel."""
    return retailers.rank_retailers(Dataset(spark, data_dir).quotes())


def brand_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's 7-day and 28-day moving average prices."""
    return retailers.compute_moving_averages(Dataset(spark, data_dir).quotes())


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like price index for each retailer and fuel."""
    return retailers.compute_matched_price_index(Dataset(spark, data_dir).quotes())


def station_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, dropped and returning stations in each retailer's feed."""
    return retailers.compute_station_churn(Dataset(spark, data_dir).staged)


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leader-follower pairs of retailers from their local price changes."""
    return retailers.find_price_followers(
        timelines.detect_price_changes(Dataset(spark, data_dir).quotes())
    )


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by month, retailer and postcode area, with all subtotals."""
    return market.compute_price_rollup(Dataset(spark, data_dir).quotes())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market price percentiles by week and over the full history."""
    return market.compute_price_quantiles(Dataset(spark, data_dir).quotes())


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a HyperLogLog sketch per retailer and day, and estimate rolling 30-day station counts from them."""
    data = Dataset(spark, data_dir)
    return market.estimate_active_stations(
        create_warehouse(data).publish(
            "site_sketches", market.build_site_sketches(data.staged)
        )
    )


def cheapest_by_district(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the cheapest stations for each postcode district, day and fuel."""
    return competition.find_cheapest_by_district(
        Dataset(spark, data_dir).quotes(), places
    )


def nearest_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's nearest neighbour that belongs to another retailer."""
    return competition.find_nearest_competitor(
        station_dimension(Dataset(spark, data_dir).staged)
    )


def local_price_position(
    spark: SparkSession, data_dir: str, radius_m: float = 5_000
) -> DataFrame:
    """Compare each station's daily prices with those of other stations within ``radius_m``."""
    data = Dataset(spark, data_dir)
    quotes = quoted_prices(price_series(data.staged))
    return competition.local_price_position(
        quotes, station_dimension(data.staged), radius_m
    )


def local_markets(
    spark: SparkSession, data_dir: str, link_m: float = 2_000
) -> DataFrame:
    """Assign each station to a local market and report that market's concentration."""
    return competition.local_markets(
        station_dimension(Dataset(spark, data_dir).staged), link_m
    )
