"""Price histories: daily snapshots collapsed into periods of unchanged prices.

A period spans the first to the last day on which its prices were observed, inclusive. It is open
(``valid_to`` is null) if that last day is the run date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, row_number, when

from pumpledger.functions.calendar import date_literal
from pumpledger.functions.money import pence_to_pounds
from pumpledger.models.staging import SITE_KEYS
from pumpledger.operators.series import (
    differs_from_previous,
    number_runs,
    so_far,
    with_previous,
)
from pumpledger.schemas import STATION_ATTRIBUTES, PENCE_PRICES, PRICES


def flag_price_changes(
    snapshots: DataFrame, station_keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Add the previous snapshot's prices, ``starts_run`` and ``run_number`` using standard change detection.

    A run starts when a price that is non-null in both snapshots changes, or when the previous E10 price is null.
    Other fuel prices can change to or from null without starting a run.
    """
    starts_run = coalesce(
        col("previous_price_e10").isNull() | _has_price_changed(), lit(False)
    )
    flagged = with_previous(
        snapshots, station_keys, "extraction_date", PRICES
    ).withColumn("starts_run", starts_run)
    return number_runs(flagged, station_keys, "extraction_date", col("starts_run"))


def explain_price_changes(snapshots: DataFrame) -> DataFrame:
    """Apply :func:`flag_price_changes` and add ``start_reason``: ``first``, ``price``, ``no_previous_e10`` or null."""
    is_first = row_number().over(so_far(SITE_KEYS, "extraction_date")) == 1
    reason = (
        when(is_first, "first")
        .when(_has_price_changed(), "price")
        .when(col("starts_run"), "no_previous_e10")
    )
    return flag_price_changes(snapshots).withColumn("start_reason", reason)


def _has_price_changed() -> Column:
    return reduce(or_, (col(name) != col(f"previous_{name}") for name in PRICES))


def period_end(last_day: Column, run_date: date) -> Column:
    """Return a period's ``valid_to``: ``last_day``, or null if it equals the run date."""
    return when(~last_day.eqNullSafe(date_literal(run_date)), last_day)


def collapse_runs(
    runs: DataFrame, station_keys: Sequence[str], run_date: date, **extra_aggs: Column
) -> DataFrame:
    """Aggregate to one period per station, ``run_number`` and price combination, including any ``extra_aggs``."""
    periods = runs.groupBy(*station_keys, "run_number", *PRICES).agg(
        F.min("extraction_date").alias("valid_from"),
        period_end(F.max("extraction_date"), run_date).alias("valid_to"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    price_columns = [
        column
        for name in PRICES
        for column in (
            col(name).alias(f"{name}_pence"),
            pence_to_pounds(col(name)).alias(f"{name}_gbp"),
        )
    ]
    return periods.select(
        *station_keys, *price_columns, "valid_from", "valid_to", *extra_aggs
    )


def price_periods(
    snapshots: DataFrame, run_date: date, station_keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Build the standard price history using :func:`flag_price_changes`.

    Days with a missing fuel price form a separate period nested in the surrounding one, so periods
    can overlap. Use :func:`null_safe_periods` for non-overlapping periods.
    """
    return collapse_runs(
        flag_price_changes(snapshots, station_keys), station_keys, run_date
    )


def _number_null_safe_runs(snapshots: DataFrame, max_gap_days: int | None) -> DataFrame:
    previous_day = col("previous_extraction_date")
    reason = when(previous_day.isNull(), "first").when(
        differs_from_previous(PRICES), "price"
    )
    if max_gap_days is not None:
        reason = reason.when(
            datediff("extraction_date", previous_day) > max_gap_days, "gap"
        )
    lagged = with_previous(
        snapshots, SITE_KEYS, "extraction_date", ["extraction_date", *PRICES]
    )
    flagged = lagged.withColumn("start_reason", reason)
    return number_runs(
        flagged, SITE_KEYS, "extraction_date", col("start_reason").isNotNull()
    )


def null_safe_periods(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Build a price history in which a change to or from null starts a new period, so periods never overlap."""
    return collapse_runs(_number_null_safe_runs(snapshots, None), SITE_KEYS, run_date)


def gap_limited_periods(
    snapshots: DataFrame, run_date: date, max_gap_days: int = 3
) -> DataFrame:
    """Build the null-safe history, also splitting periods where snapshots are more than ``max_gap_days`` apart.

    ``start_reason`` is ``first``, ``price`` or ``gap``, and ``days_seen`` counts the period's snapshots.
    """
    runs = _number_null_safe_runs(snapshots, max_gap_days)
    periods = collapse_runs(
        runs,
        SITE_KEYS,
        run_date,
        days_seen=count("*"),
        start_reason=F.max("start_reason"),
    )
    return periods.select(
        "site_id", *PENCE_PRICES, "valid_from", "valid_to", "days_seen", "start_reason"
    )


def current_prices(periods: DataFrame) -> DataFrame:
    """Return the open periods, which hold the prices in effect on the run date."""
    return periods.where(col("valid_to").isNull())


def with_station(
    periods: DataFrame, stations: DataFrame, columns: Sequence[str] = STATION_ATTRIBUTES
) -> DataFrame:
    """Left join ``columns`` from the station dimension onto each period. Unmatched sites get nulls."""
    return periods.join(stations.select("site_id", *columns), "site_id", "left")
