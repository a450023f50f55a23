"""Audits of daily prices against the market and against real-time updates."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_from_unix_date,
    inline,
    last,
    lit,
    struct,
    unix_seconds,
    when,
)

from pumpledger.models.quotes import (
    MARKET_KEYS,
    unpivot_fuel_prices,
    is_plausible,
    with_market,
)
from pumpledger.models.staging import filter_with_site_id
from pumpledger.operators.quantiles import with_median
from pumpledger.operators.ranking import latest_per_key
from pumpledger.operators.series import as_of_join, so_far
from pumpledger.schemas import PENCE

# Incorrect units seen in feeds, and the multiplier that converts each to pence.
_UNIT_CORRECTION_FACTORS = {"pounds": Decimal(100), "tenths": Decimal("0.1")}


def find_price_outliers(snapshots: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Return prices more than ``mad_threshold`` median absolute deviations from the median for their day and fuel."""
    prices = unpivot_fuel_prices(snapshots, ["site_id", "extraction_date"]).where(
        col("price").isNotNull()
    )
    deviation = F.abs(col("price") - col("median_price"))

    price_medians = with_median(
        prices.groupBy(*MARKET_KEYS, "price").count(),
        MARKET_KEYS,
        "price",
        "median_price",
    )
    deviation_medians = with_median(
        price_medians.withColumn("deviation", deviation),
        MARKET_KEYS,
        "deviation",
        "median_deviation",
    )
    market_stats = deviation_medians.groupBy(*MARKET_KEYS).agg(
        F.max("median_price").cast("decimal(11,4)").alias("median_price"),
        F.max("median_deviation").cast("decimal(13,5)").alias("median_deviation"),
    )
    outliers = with_market(prices, market_stats).where(
        deviation > col("median_deviation") * lit(Decimal(str(mad_threshold)))
    )
    return outliers.select(
        "site_id", *MARKET_KEYS, "price", "median_price", "median_deviation"
    )


def find_unit_errors(snapshots: DataFrame, tolerance_pence: int = 15) -> DataFrame:
    """Return prices reported in pounds or tenths of a penny, with the corrected price in pence.

    A correction is suggested only if it is plausible and within ``tolerance_pence`` of the site's last plausible
    price, which excludes sentinel values such as ``999.9`` and ``-1``.
    """
    price = col("price")
    previous_price = col("previous_price")
    last_plausible = last(when(is_plausible(price), price), ignorenulls=True)
    units = (
        struct(lit(name).alias("unit"), lit(factor).alias("pence"))
        for name, factor in _UNIT_CORRECTION_FACTORS.items()
    )
    corrected_price = price * col("pence")
    return (
        unpivot_fuel_prices(
            filter_with_site_id(snapshots), ["site_id", "extraction_date"]
        )
        .where(price > 0)
        .withColumn(
            "previous_price",
            last_plausible.over(so_far(["site_id", "fuel"], "extraction_date")),
        )
        .select("*", inline(array(*units)))
        .where(
            is_plausible(corrected_price)
            & (F.abs(corrected_price - previous_price) <= tolerance_pence)
        )
        .withColumn("corrected_price", corrected_price.cast(PENCE))
        .select(
            "site_id",
            "extraction_date",
            "fuel",
            "price",
            "unit",
            "corrected_price",
            "previous_price",
        )
    )


def reconcile_with_updates(
    quotes: DataFrame, updates: DataFrame, fetch_time: timedelta = timedelta(hours=9)
) -> DataFrame:
    """Compare each quote with the site's latest pushed price as of ``fetch_time`` after midnight UTC that day."""
    series_keys = ["site_id", "fuel"]
    next_fetch_epoch_day = ceil(
        (unix_seconds("changed_at") - fetch_time.total_seconds()) / 86_400
    )
    updates_by_fetch_date = updates.select(
        *series_keys,
        date_from_unix_date(next_fetch_epoch_day.cast("int")).alias("extraction_date"),
        col("price").alias("pushed_price"),
        "changed_at",
        "push_id",
    )
    latest_updates = latest_per_key(
        updates_by_fetch_date,
        [*series_keys, "extraction_date"],
        "changed_at",
        ["push_id"],
    )
    snapshot_prices = quotes.select(
        *series_keys, "extraction_date", col("price").alias("snapshot_price")
    )
    return as_of_join(
        snapshot_prices, latest_updates, series_keys, "extraction_date"
    ).select(
        "site_id",
        "extraction_date",
        "fuel",
        "snapshot_price",
        "pushed_price",
        "changed_at",
        "push_id",
        (col("snapshot_price") == col("pushed_price")).alias("agrees"),
    )
