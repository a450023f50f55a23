"""Reports on retailer pricing and station churn.

Quotes are aggregated per retailer and day before retailer-level window functions run, so large retailers
don't skew the window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    lag,
    lit,
    log,
    sequence,
    unix_date,
    when,
)

from pumpledger.functions.money import decimal_mean, double_mean
from pumpledger.models.quotes import (
    MARKET_KEYS,
    filter_with_district,
    price_totals,
    with_market,
)
from pumpledger.models.staging import filter_with_date, filter_with_site_id
from pumpledger.operators.pairs import salted_join
from pumpledger.operators.ranking import banded_rank
from pumpledger.operators.series import so_far, trailing_days_window, with_previous
from pumpledger.schemas import MEAN_PENCE
from pumpledger.session import materialize

_RETAILER_FUEL_KEYS = ("retailer_brand", "fuel")


def rank_retailers(quotes: DataFrame) -> DataFrame:
    """Rank retailers by mean price per day and fuel, with their premium over the market and previous day's rank."""
    totals = materialize(price_totals(quotes, *MARKET_KEYS, "retailer_brand"))
    market_price = decimal_mean(F.sum("price_total"), F.sum("quote_count")).cast(
        MEAN_PENCE
    )
    means = totals.withColumn(
        "mean_price",
        decimal_mean(col("price_total"), col("quote_count")).cast(MEAN_PENCE),
    )
    ranked = banded_rank(
        means, MARKET_KEYS, "mean_price", floor(col("mean_price") * 100), "price_rank"
    )
    lagged_ranks = with_previous(
        ranked,
        _RETAILER_FUEL_KEYS,
        "extraction_date",
        ["extraction_date", "price_rank"],
    )
    is_consecutive_day = datediff("extraction_date", "previous_extraction_date") == 1
    return with_market(
        lagged_ranks,
        totals.groupBy(*MARKET_KEYS).agg(market_price.alias("market_price")),
    ).select(
        *MARKET_KEYS,
        "retailer_brand",
        col("quote_count").alias("site_count"),
        "mean_price",
        "market_price",
        (col("mean_price") - col("market_price"))
        .cast(MEAN_PENCE)
        .alias("premium_pence"),
        "price_rank",
        when(is_consecutive_day, col("previous_price_rank")).alias("previous_rank"),
    )


def compute_moving_averages(quotes: DataFrame) -> DataFrame:
    """Compute each retailer's mean price over the trailing 1, 7 and 28 calendar days, weighting quotes equally."""
    daily_stats = quotes.groupBy(*_RETAILER_FUEL_KEYS, "extraction_date").agg(
        count("*").alias("quotes"),
        F.sum("price").alias("total"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    windows = {
        days: trailing_days_window(_RETAILER_FUEL_KEYS, "extraction_date", days)
        for days in (1, 7, 28)
    }
    return daily_stats.select(
        *_RETAILER_FUEL_KEYS,
        "extraction_date",
        *(
            double_mean(
                F.sum("total").over(window), F.sum("quotes").over(window)
            ).alias(f"mean_{days}d")
            for days, window in windows.items()
        ),
        F.min("low").over(windows[28]).alias("low_28d"),
        F.max("high").over(windows[28]).alias("high_28d"),
        F.sum("quotes").over(windows[28]).alias("quotes_28d"),
    )


def _previous_extraction_date(keys: Sequence[str]) -> Column:
    """Return the latest earlier ``extraction_date`` for the same ``keys``, with unbounded lookback."""
    window = Window.partitionBy(*keys).orderBy(unix_date("extraction_date"))
    return F.max("extraction_date").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )


def compute_matched_price_index(quotes: DataFrame) -> DataFrame:
    """Compute a chained price index per retailer and fuel, starting at 100.

    Each link is the geometric mean price ratio of the sites quoted on two consecutive extraction dates,
    so station churn doesn't affect the index.
    """
    lagged_quotes = with_previous(
        quotes,
        ["site_id", *_RETAILER_FUEL_KEYS],
        "extraction_date",
        ["extraction_date", "price"],
    )
    cohorts = lagged_quotes.groupBy(
        *_RETAILER_FUEL_KEYS, "extraction_date", "previous_extraction_date"
    ).agg(
        count("*").alias("sites"),
        F.sum(
            log(col("price").cast("double") / col("previous_price").cast("double"))
        ).alias("log_ratios"),
    )
    is_matched = col("previous_extraction_date") == col("previous_delivery")
    links = (
        cohorts.withColumn(
            "previous_delivery", _previous_extraction_date(_RETAILER_FUEL_KEYS)
        )
        .groupBy(*_RETAILER_FUEL_KEYS, "extraction_date")
        .agg(
            F.sum(when(is_matched, col("sites")).otherwise(0)).alias("matched_sites"),
            F.sum(
                when(is_matched, col("log_ratios") / col("sites")).otherwise(0.0)
            ).alias("log_link"),
        )
    )
    return links.select(
        *_RETAILER_FUEL_KEYS,
        "extraction_date",
        "matched_sites",
        exp("log_link").alias("link_ratio"),
        (
            100
            * exp(
                F.sum("log_link").over(so_far(_RETAILER_FUEL_KEYS, "extraction_date"))
            )
        ).alias("index_value"),
    )


def compute_station_churn(staged: DataFrame) -> DataFrame:
    """Count new, returning and dropped sites per retailer and day, relative to its previous extraction date."""
    group_keys = ["retailer_brand", "extraction_date"]
    listings = (
        filter_with_site_id(filter_with_date(staged))
        .select(*group_keys, "site_id")
        .distinct()
    )
    lagged_listings = with_previous(
        listings, ["retailer_brand", "site_id"], "extraction_date", ["extraction_date"]
    )
    last_seen = col("previous_extraction_date")

    def count_sites_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    daily_counts = (
        lagged_listings.groupBy(*group_keys, last_seen)
        .count()
        .withColumn("previous_date", _previous_extraction_date(["retailer_brand"]))
        .groupBy(*group_keys, "previous_date")
        .agg(
            F.sum("count").alias("site_count"),
            count_sites_where(last_seen.isNull()).alias("new_sites"),
            count_sites_where(last_seen < col("previous_date")).alias("returned_sites"),
        )
    )
    previous_count = lag("site_count", default=0).over(
        Window.partitionBy("retailer_brand").orderBy("extraction_date")
    )
    retained_count = col("site_count") - col("new_sites") - col("returned_sites")
    return daily_counts.withColumn("dropped_sites", previous_count - retained_count)


def find_price_followers(changes: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Measure how often and how quickly one retailer follows another's price changes in the same district.

    Station changes are aggregated per retailer before the join, so it produces retailer-level leader-follower
    pairs rather than station pairs. The join is salted to spread skewed districts across tasks.
    """
    join_keys = ["district", "fuel", "is_rise", "change_date"]
    change_counts = materialize(
        filter_with_district(changes)
        .withColumn("is_rise", col("change_pence") > 0)
        .groupBy(*join_keys, "retailer_brand")
        .count()
    )
    leader_changes = change_counts.withColumnRenamed("retailer_brand", "leader")
    follower_changes = (
        change_counts.withColumn("lag", explode(sequence(lit(1), lit(max_lag_days))))
        .withColumn("change_date", date_sub("change_date", "lag"))
        .groupBy(*join_keys, col("retailer_brand").alias("follower"))
        .agg(F.min("lag").alias("lag"))
    )
    pair_stats = (
        salted_join(leader_changes, follower_changes, join_keys)
        .where(col("leader") != col("follower"))
        .groupBy("leader", "follower", "fuel")
        .agg(
            F.sum("count").alias("followed_changes"),
            (F.sum(col("count") * col("lag")) / F.sum("count")).alias("mean_lag_days"),
        )
    )
    leader_totals = leader_changes.groupBy("leader", "fuel").agg(
        F.sum("count").alias("leader_changes")
    )
    return pair_stats.join(leader_totals, ["leader", "fuel"]).select(
        "leader",
        "follower",
        "fuel",
        "followed_changes",
        "leader_changes",
        "mean_lag_days",
    )
