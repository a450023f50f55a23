"""E10 price forecasting. Each model is trained on earlier days and scored on a holdout of the most recent days.

All features are computed over trailing windows to prevent leakage of future data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    least,
    lit,
    log,
    unix_date,
    when,
)

from pumpledger.functions.calendar import date_literal
from pumpledger.functions.money import clamp
from pumpledger.models.quotes import (
    HIGHEST_PRICE,
    LOWEST_PRICE,
    market_prices,
    with_market,
)
from pumpledger.operators.series import trailing_days_window, with_previous
from pumpledger.session import materialize, materialize_with_metrics

_DAY = "extraction_date"
_LOOKBACK_DAYS = 28
_TRENDS = {f"trend_{days}d": days for days in (4, 10, _LOOKBACK_DAYS)}
# Normal deviation from a station's average margin, in pence. Larger gaps are short-lived data entry errors.
_NORMAL_GAP = 4.0
_RIDGE = 1e-3


def _build_e10_series(quotes: DataFrame) -> DataFrame:
    """Return E10 quotes with market trends and ``gap``, the deviation from the site's mean margin over the market."""
    e10 = quotes.where(col("fuel") == "E10")

    def compute_trend(days: int) -> Column:
        return col("market") - avg("market").over(
            trailing_days_window(["fuel"], _DAY, days)
        )

    market = market_prices(e10).withColumns(
        {name: compute_trend(days) for name, days in _TRENDS.items()}
    )
    margin = col("price") - col("market")
    avg_margin = avg(margin).over(
        trailing_days_window(["site_id"], _DAY, _LOOKBACK_DAYS)
    )
    return with_market(e10, market).withColumn("gap", margin - avg_margin)


def _materialize_examples(
    df: DataFrame, features: Sequence[Column], *keep_cols: str
) -> tuple[DataFrame, Column]:
    """Materialize the examples for reuse across training iterations, and return them with their latest date."""
    values = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    examples, metrics = materialize_with_metrics(
        df.select(*keep_cols, values.alias("features")), last_day=F.max(_DAY)
    )
    return examples.withColumn("features", array_to_vector("features")), date_literal(
        metrics["last_day"]
    )


def _has_multiple_labels(training: DataFrame) -> bool:
    """Return whether the training set has more than one distinct label."""
    return bool(training.select(F.min("label") < F.max("label")).first()[0])


def forecast_prices(
    quotes: DataFrame, horizon_days: int = 7, test_days: int = 28
) -> DataFrame:
    """Forecast each E10 quote in the last ``test_days`` using data available ``horizon_days`` earlier.

    A single ridge regression across all stations models market momentum and the mean reversion of each station's
    margin. Falls back to a no-change forecast if there is insufficient training data.
    """
    site_window = Window.partitionBy("site_id").orderBy(unix_date(_DAY))
    future_price = F.max("price").over(
        site_window.rangeBetween(horizon_days, horizon_days)
    )
    series = _build_e10_series(quotes).withColumn("actual_price", future_price)
    clamped_gap = clamp(col("gap"), -_NORMAL_GAP, _NORMAL_GAP)
    features = [clamped_gap, col("gap") - clamped_gap, *map(col, _TRENDS)]
    examples, last_day = _materialize_examples(
        series, features, "site_id", _DAY, "price", "actual_price"
    )

    delta = (col("actual_price") - col("price")).cast("double")
    labelled = examples.where(delta.isNotNull()).withColumns(
        {"forecast_date": date_add(_DAY, horizon_days), "label": delta}
    )
    days_to_end = datediff(last_day, "forecast_date")
    training = labelled.where(days_to_end >= test_days - 1 + horizon_days)
    test = labelled.where(days_to_end < test_days)

    if _has_multiple_labels(training):
        scored = (
            LinearRegression(solver="normal", regParam=_RIDGE, fitIntercept=False)
            .fit(training)
            .transform(test)
        )
    else:
        scored = test.withColumn("prediction", lit(0.0))
    predicted = clamp(
        col("price") + col("prediction"), LOWEST_PRICE, HIGHEST_PRICE
    ).alias("predicted_price")
    return scored.select(
        "site_id",
        "forecast_date",
        col("price").alias("base_price"),
        "actual_price",
        predicted,
    )


def predict_changes(quotes: DataFrame, test_days: int = 14) -> DataFrame:
    """Predict the day-ahead probability that a site's E10 price changes on each of the last ``test_days``.

    Uses logistic regression on historical site, retailer and retailer-weekday change rates, price age and market
    trend magnitude. Falls back to a probability of 0.5 unless the training set contains both classes.
    """
    site_days = materialize(_build_site_features(_build_e10_series(quotes)))
    features_df = site_days.join(
        _build_retailer_features(site_days), ["retailer", _DAY], "left"
    )
    feature_names = [
        "site_habit",
        "retailer_habit",
        "retailer_weekday_habit",
        "price_age",
        "gap",
        "market_pace",
    ]
    features = [
        *map(col, feature_names),
        *(F.weekday(_DAY) == weekday for weekday in range(6)),
    ]
    examples, last_day = _materialize_examples(
        features_df, features, "site_id", _DAY, "label"
    )

    labelled = examples.where(isnotnull("label"))
    is_test = datediff(last_day, _DAY) < test_days
    training = labelled.where(~is_test)
    test = labelled.where(is_test)

    if _has_multiple_labels(training):
        model = LogisticRegression(regParam=_RIDGE, maxIter=20, tol=1e-4).fit(training)
        scored = model.transform(test).withColumn(
            "change_probability", vector_to_array("probability")[1]
        )
    else:
        scored = test.withColumn("change_probability", lit(0.5))
    return scored.select(
        "site_id",
        _DAY,
        (col("label") == 1).alias("price_changed"),
        "change_probability",
    )


def _build_site_features(series: DataFrame) -> DataFrame:
    """Build lagged site features for each quote. ``label`` is 1 for a price change, and null after a missing day."""
    lagged = with_previous(
        series, ["site_id"], _DAY, [_DAY, "price", "retailer_brand", "gap", "trend_4d"]
    )
    changed = col("price") != col("previous_price")
    last_change = F.max(when(coalesce(changed, lit(True)), col(_DAY))).over(
        _prior_days_window("site_id")
    )
    return lagged.withColumn(
        "label", when(datediff(_DAY, f"previous_{_DAY}") == 1, changed.cast("int"))
    ).select(
        "site_id",
        _DAY,
        "label",
        col("previous_retailer_brand").alias("retailer"),
        _historical_log_odds(
            col("label"), isnotnull("label").cast("int"), "site_id"
        ).alias("site_habit"),
        log(datediff(_DAY, last_change)).alias("price_age"),
        least(F.abs("previous_gap"), lit(_NORMAL_GAP)).alias("gap"),
        F.abs("previous_trend_4d").alias("market_pace"),
    )


def _build_retailer_features(site_days: DataFrame) -> DataFrame:
    """Compute each retailer's log-odds of a price change from prior days, overall and by weekday."""
    daily = site_days.groupBy("retailer", _DAY).agg(
        F.sum("label").alias("changes"), F.count("label").alias("cases")
    )
    totals = col("changes"), col("cases")
    return daily.select(
        "retailer",
        _DAY,
        _historical_log_odds(*totals, "retailer").alias("retailer_habit"),
        _historical_log_odds(*totals, "retailer", F.weekday(_DAY)).alias(
            "retailer_weekday_habit"
        ),
    )


def _prior_days_window(*keys: str | Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_DAY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _historical_log_odds(
    changes: Column, trials: Column, *keys: str | Column
) -> Column:
    """Return the log-odds of a change over earlier rows per ``keys``, smoothed with a prior of one change in five."""
    changed, total = (
        coalesce(F.sum(count).over(_prior_days_window(*keys)), lit(0))
        for count in (changes, trials)
    )
    return log((changed + 1) / (total - changed + 4))
