"""Estimation of market, retailer and location effects on prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regr_r2, regr_slope

from pumpledger.functions.money import decimal_mean, double_mean
from pumpledger.models.quotes import (
    MARKET_KEYS,
    filter_with_district,
    market_prices,
    price_totals,
    with_market,
)
from pumpledger.schemas import MEAN_PENCE
from pumpledger.session import materialize

_PASSES_PER_CHECKPOINT = 2


def pass_through(quotes: DataFrame, min_quotes: int = 14) -> DataFrame:
    """Regress each site's price on the market price by least squares. A slope of 1 means full pass-through."""
    mean = decimal_mean(col("price_total"), col("quote_count")).cast(MEAN_PENCE)
    market = price_totals(quotes, *MARKET_KEYS).select(
        *MARKET_KEYS, mean.alias("market")
    )
    regressions = (
        with_market(quotes, market)
        .groupBy("site_id", "fuel")
        .agg(
            count("*").alias("quote_count"),
            regr_slope("price", "market").alias("slope"),
            double_mean(F.sum("price"), count("*")).alias("mean_price"),
            double_mean(F.sum("market"), count("*")).alias("mean_market"),
            regr_r2("price", "market").alias("r_squared"),
            (
                (F.min("price") < F.max("price")) & (F.min("market") < F.max("market"))
            ).alias("both_vary"),
        )
    )
    return regressions.where(
        col("both_vary") & (col("quote_count") >= min_quotes)
    ).drop("both_vary")


def price_effects(quotes: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate retailer and district price levels, each controlling for the other.

    Effects on a quote's deviation from the daily mean are estimated by backfitting: each factor's effect is the
    mean residual after removing the other's. This only needs totals per retailer and district, so the iterations
    never rescan the quotes.
    """
    district_quotes = filter_with_district(quotes)
    group_totals = materialize(
        with_market(district_quotes, market_prices(district_quotes))
        .groupBy("fuel", col("retailer_brand").alias("retailer"), "district")
        .agg(
            count("*").alias("quote_count"),
            F.sum("price").alias("price_total"),
            F.sum(col("price") - col("market")).alias("excess_total"),
        )
    )

    def fit(
        factor: str, other_factor: str, other_effects: DataFrame | None
    ) -> DataFrame:
        if other_effects is None:
            with_effects = group_totals.withColumn("effect", lit(0.0))
        else:
            with_effects = group_totals.join(
                other_effects.drop("quote_count"), ["fuel", other_factor]
            )
        residual_sum = F.sum(col("excess_total") - col("quote_count") * col("effect"))
        return with_effects.groupBy("fuel", factor).agg(
            F.sum("quote_count").alias("quote_count"),
            (residual_sum / F.sum("quote_count")).alias("effect"),
        )

    retailers = fit("retailer", "district", None)
    for iteration in range(2, iterations + 1):
        retailers = fit("retailer", "district", fit("district", "retailer", retailers))
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            retailers = materialize(retailers)
    districts = fit("district", "retailer", retailers)

    def label_factor(effects: DataFrame, factor: str) -> DataFrame:
        return effects.withColumnRenamed(factor, "factor_value").withColumn(
            "factor", lit(factor)
        )

    levels = group_totals.groupBy("fuel").agg(
        double_mean(F.sum("price_total"), F.sum("quote_count")).alias("level")
    )
    effects = (
        label_factor(retailers, "retailer")
        .unionByName(label_factor(districts, "district"))
        .join(levels, "fuel")
    )
    adjusted = (col("level") + col("effect")).alias("adjusted_price")
    return effects.select("fuel", "factor", "factor_value", "quote_count", adjusted)
