"""Time series reports on each site's price history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    trunc,
)

from pumpledger.functions.arrays import count_leading_matches
from pumpledger.functions.calendar import date_literal, date_array_literal
from pumpledger.functions.money import double_mean
from pumpledger.models.quotes import unpivot_fuel_prices, is_plausible
from pumpledger.models.staging import filter_with_site_id
from pumpledger.operators.series import (
    change_points,
    differs_from_previous,
    number_runs,
    so_far,
    with_previous,
)
from pumpledger.schemas import PENCE, PENCE_COLUMNS, PENCE_PRICES

_SERIES_KEYS = ("site_id", "fuel")


def detect_price_changes(quotes: DataFrame) -> DataFrame:
    """Return each price change per site and fuel, with its amount and the days the old price was in effect."""
    changes = change_points(quotes, _SERIES_KEYS, "extraction_date", ["price"])
    previous_change_date = lag("extraction_date").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("extraction_date")
    )
    return changes.select(
        *_SERIES_KEYS,
        col("extraction_date").alias("change_date"),
        "retailer_brand",
        "district",
        col("previous_price").alias("old_price"),
        col("price").alias("new_price"),
        (col("price") - col("previous_price")).cast(PENCE).alias("change_pence"),
        datediff("extraction_date", previous_change_date).alias("days_held"),
    ).where(col("old_price").isNotNull())


def find_stale_prices(quotes: DataFrame, min_days: int = 21) -> DataFrame:
    """Return prices unchanged for at least ``min_days``, a sign that a station is no longer updated."""
    lagged = with_previous(quotes, _SERIES_KEYS, "extraction_date", ["price"])
    runs = (
        number_runs(
            lagged, _SERIES_KEYS, "extraction_date", differs_from_previous(["price"])
        )
        .groupBy(*_SERIES_KEYS, "run_number")
        .agg(
            F.min("extraction_date").alias("first_date"),
            F.max("extraction_date").alias("last_date"),
            F.max("price").alias("price"),
            count("*").alias("quote_count"),
            max_by("retailer_brand", "extraction_date").alias("retailer_brand"),
        )
    )
    latest_date = quotes.select(F.max("extraction_date")).scalar()
    stale_runs = runs.where(datediff("last_date", "first_date") >= min_days)
    return stale_runs.drop("run_number").withColumn(
        "ongoing", col("last_date") == latest_date
    )


def forward_fill_daily_prices(quotes: DataFrame) -> DataFrame:
    """Forward-fill daily prices from a site's first quote to its last. ``age_days`` is 0 for observed prices."""
    next_quote_date = lead("extraction_date").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("extraction_date")
    )
    spans = quotes.withColumn(
        "days_carried",
        coalesce(datediff(next_quote_date, "extraction_date") - 1, lit(0)),
    )
    daily = spans.withColumn("age_days", explode(sequence(lit(0), "days_carried")))
    return daily.select(
        *_SERIES_KEYS,
        date_add("extraction_date", "age_days").alias("price_date"),
        "price",
        "age_days",
    )


def list_mondays(periods: DataFrame) -> list[date]:
    """Return every Monday between the earliest and latest ``valid_from``, inclusive."""
    min_date, max_date = periods.agg(F.min("valid_from"), F.max("valid_from")).first()
    if min_date is None:
        return []
    return [
        min_date + timedelta(offset)
        for offset in range(-min_date.weekday() % 7, (max_date - min_date).days + 1, 7)
    ]


def get_prices_as_of(periods: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each site's prices on each of ``as_of_dates``. If periods overlap, use the latest ``valid_from``."""
    # Two binary searches find each period's dates, so the cost scales with output size, not the number of dates.
    dates = date_array_literal(as_of_dates)
    start_index = count_leading_matches(
        dates, len(as_of_dates), lambda day: day < col("valid_from")
    )
    end_index = count_leading_matches(
        dates, len(as_of_dates), lambda day: day <= coalesce("valid_to", day)
    )
    covered_dates = F.slice(
        dates, col("before") + 1, greatest(end_index - col("before"), lit(0))
    )
    return (
        filter_with_site_id(periods)
        .where(isnotnull("valid_from"))
        .withColumn("before", start_index)
        .withColumn("as_of_date", explode(covered_dates))
        .groupBy("as_of_date", "site_id")
        .agg(
            F.max(struct("valid_from", *PENCE_PRICES)).alias("period"),
            count("*").alias("covering_rows"),
        )
        .select("as_of_date", "site_id", "period.*", "covering_rows")
    )


def compute_time_weighted_prices(periods: DataFrame, run_date: date) -> DataFrame:
    """Compute monthly means of plausible prices, weighted by days in effect. Periods must not overlap."""
    closed_periods = filter_with_site_id(periods).withColumn(
        "valid_to", coalesce("valid_to", date_literal(run_date))
    )
    first_month = trunc("valid_from", "month")
    max_month_offset = months_between(trunc("valid_to", "month"), first_month).cast(
        "int"
    )
    overlap_days = (
        datediff(
            least("valid_to", last_day("month_start")),
            greatest("valid_from", "month_start"),
        )
        + 1
    )
    segments = (
        closed_periods.withColumn(
            "month_number", explode(sequence(lit(0), max_month_offset))
        )
        .withColumn("month_start", add_months(first_month, "month_number"))
        .withColumn("days", overlap_days)
    )
    prices = unpivot_fuel_prices(
        segments, ["site_id", "month_start", "days"], PENCE_COLUMNS
    ).where(is_plausible(col("price")))
    return prices.groupBy(*_SERIES_KEYS, "month_start").agg(
        F.sum("days").alias("days_covered"),
        count("*").alias("period_count"),
        double_mean(F.sum(col("price") * col("days")), F.sum("days")).alias(
            "mean_price"
        ),
    )


def split_periods_by_version(periods: DataFrame, versions: DataFrame) -> DataFrame:
    """Split non-overlapping periods at station version boundaries and attach each version's attributes.

    A segment can only start where a period or a version starts. Forward-filling both over the combined
    start dates therefore finds all segments in one pass, without a range join.
    """
    version_columns = ["version_number", "retailer_brand", "station_name", "postcode"]
    period_starts = filter_with_site_id(periods).select(
        "site_id", "valid_from", struct("valid_to", *PENCE_PRICES).alias("period")
    )
    version_starts = versions.select(
        "site_id", "valid_from", struct("valid_to", *version_columns).alias("version")
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(so_far(["site_id"], "valid_from"))
        for name in ("period", "version")
    }
    segments = period_starts.join(
        version_starts, ["site_id", "valid_from"], "full"
    ).withColumns(forward_filled)
    is_within_period = col("period").isNotNull() & (
        col("valid_from") <= coalesce("period.valid_to", "valid_from")
    )
    return segments.where(is_within_period & col("version").isNotNull()).select(
        "site_id",
        "valid_from",
        least("period.valid_to", "version.valid_to").alias("valid_to"),
        *(f"version.{name}" for name in version_columns),
        *(f"period.{name}" for name in PENCE_PRICES),
    )
