"""Imputation of E10 prices from diesel prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    max_by,
    when,
)

from pumpledger.functions.calendar import date_literal
from pumpledger.functions.money import clamp
from pumpledger.models.quotes import HIGHEST_PRICE, LOWEST_PRICE
from pumpledger.session import materialize, materialize_with_metrics

_DAY = "extraction_date"
_PRICES = {"B7": "b7_price", "E10": "actual_e10"}
# Clamp differences to this many pence, since larger ones are data entry errors.
_MAX_EFFECT = 25
# Prior strength: an effect observed on this many days is shrunk by half.
_PRIOR_DAYS = 3


def impute_e10(quotes: DataFrame, test_days: int = 14) -> DataFrame:
    """Impute E10 wherever B7 is quoted without it, and for every B7 quote in the last ``test_days``.

    The estimate is the B7 price plus three fitted components of the E10-B7 spread: the latest known market spread,
    a retailer effect and a site effect. Both effects are shrunk towards zero when there are few observations.
    E10 quotes in the test period are held out, and only returned as ``actual_e10`` for evaluation.
    """
    prices = (
        F.max(when(col("fuel") == fuel, col("price"))).alias(name)
        for fuel, name in _PRICES.items()
    )
    site_days, metrics = materialize_with_metrics(
        quotes.groupBy("site_id", _DAY, "retailer_brand").agg(*prices),
        last_day=F.max(_DAY),
    )
    is_test = datediff(date_literal(metrics["last_day"]), _DAY) < test_days
    examples = site_days.where(isnotnull("b7_price")).withColumn(
        "known_e10", when(~is_test, col("actual_e10"))
    )
    baseline = _with_baseline_estimate(examples)
    retailers, sites = _fit_residual_effects(baseline.where(isnotnull("known_e10")))

    estimate = clamp(
        col("guess") + col("retailer_effect") + col("site_effect"),
        LOWEST_PRICE,
        HIGHEST_PRICE,
    )
    return (
        baseline.where(isnull("known_e10"))
        .join(retailers, "retailer_brand", "left")
        .join(sites, "site_id", "left")
        .fillna(0.0, ["retailer_effect", "site_effect"])
        .select(
            "site_id", _DAY, "b7_price", "actual_e10", estimate.alias("estimated_e10")
        )
    )


def _with_baseline_estimate(examples: DataFrame) -> DataFrame:
    """Add ``guess``: the B7 price plus that day's E10-B7 market spread, falling back to the latest known spread."""
    spread = avg(col("known_e10") - col("b7_price")).cast("double").alias("spread")
    daily = materialize(
        examples.groupBy(_DAY).agg(
            spread, avg("b7_price").cast("double").alias("market_b7")
        )
    )
    latest_spread = (
        daily.dropna(subset="spread").select(max_by("spread", _DAY)).first()[0]
    )
    market = daily.fillna({"spread": latest_spread or 0.0})
    b7_margin = clamp(col("b7_price") - col("market_b7"), -_MAX_EFFECT, _MAX_EFFECT)
    return examples.join(market, _DAY).withColumn(
        "guess", col("market_b7") + b7_margin + col("spread")
    )


def _fit_residual_effects(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit retailer effects on the baseline's residuals, then site effects on the remaining residuals."""
    error = clamp(col("known_e10") - col("guess"), -_MAX_EFFECT, _MAX_EFFECT)
    errors = training.groupBy("site_id", "retailer_brand").agg(
        F.sum(error).alias("error"), count("*").alias("days")
    )
    smoothed_count = F.sum("days") + _PRIOR_DAYS
    retailers = errors.groupBy("retailer_brand").agg(
        (F.sum("error") / smoothed_count).alias("retailer_effect")
    )
    residual_sum = F.sum(col("error") - col("days") * col("retailer_effect"))
    by_site = errors.join(retailers, "retailer_brand").groupBy("site_id")
    return retailers, by_site.agg((residual_sum / smoothed_count).alias("site_effect"))
