"""Intraday price history at one-second resolution, combining daily feeds and real-time pushes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    timestamp_seconds,
    unix_seconds,
)

from pumpledger.functions.calendar import utc_day, utc_midnight
from pumpledger.operators.ranking import greatest_per_key
from pumpledger.operators.series import number_runs, with_previous
from pumpledger.session import materialize

_SERIES_KEYS = ("site_id", "fuel")
_COUNT_COLUMNS = {"snapshot": "snapshot_count", "push": "push_count"}


def intraday_history(
    quotes: DataFrame, updates: DataFrame, fetch_time: timedelta = timedelta(hours=9)
) -> DataFrame:
    """Return one row per run of an unchanged price, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Quotes are timestamped at ``fetch_time`` after midnight UTC and updates at ``changed_at``. On ties, the quote
    takes precedence, then the highest push id. ``source`` comes from the run's first observation, and
    a ``snapshot_count`` of 0 indicates a price that was only in effect between fetches.

    Runs are computed per day, and only each day's first and last runs are merged across days, so no single task
    sorts all observations of a high-volume site.
    """
    daily_keys = [*_SERIES_KEYS, "day"]
    observations = _build_observations(quotes, updates, fetch_time).withColumn(
        "day", utc_day("valid_from")
    )
    lagged = with_previous(observations, daily_keys, "valid_from", ["price"])
    price_changed = ~col("price").eqNullSafe(col("previous_price"))
    daily_runs = materialize(_merge_runs(lagged, daily_keys, price_changed))

    is_boundary = (col("run_number") == 1) | isnull("valid_to")
    boundary_runs = with_previous(
        daily_runs.where(is_boundary), _SERIES_KEYS, "valid_from", ["price", "valid_to"]
    )
    merged_runs = _merge_runs(
        boundary_runs, _SERIES_KEYS, price_changed | isnotnull("previous_valid_to")
    )
    history = merged_runs.unionByName(daily_runs.where(~is_boundary).drop("day"))
    return history.select(
        *_SERIES_KEYS,
        "valid_from",
        "valid_to",
        "price",
        "source",
        *_COUNT_COLUMNS.values(),
    )


def _build_observations(
    quotes: DataFrame, updates: DataFrame, fetch_time: timedelta
) -> DataFrame:
    """Union and deduplicate quotes and updates, representing each observation as an open-ended run."""
    fetched_at = timestamp_seconds(
        unix_seconds(utc_midnight("extraction_date")) + int(fetch_time.total_seconds())
    )
    snapshots = quotes.select(
        *_SERIES_KEYS,
        "price",
        fetched_at.alias("valid_from"),
        lit("snapshot").alias("source"),
    )
    pushes = updates.select(
        *_SERIES_KEYS, "price", col("changed_at").alias("valid_from"), "push_id"
    )
    combined = snapshots.unionByName(
        pushes.withColumn("source", lit("push")), allowMissingColumns=True
    )
    deduplicated = greatest_per_key(
        combined,
        [*_SERIES_KEYS, "valid_from"],
        [col("source") == "snapshot", "push_id"],
    )
    counts = {
        name: (col("source") == source).cast("long")
        for source, name in _COUNT_COLUMNS.items()
    }
    return deduplicated.withColumns({"valid_to": lit(None).cast("timestamp"), **counts})


def _merge_runs(
    intervals: DataFrame, keys: list[str] | tuple[str, ...], starts_run: Column
) -> DataFrame:
    """Merge consecutive intervals into runs, each ending at its latest ``valid_to`` or else the next run's start."""
    runs = number_runs(intervals, keys, "valid_from", starts_run).groupBy(
        *keys, "run_number", "price"
    )
    merged_runs = runs.agg(
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        min_by("source", "valid_from").alias("source"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS.values()),
    )
    next_start = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return merged_runs.withColumn("valid_to", coalesce("valid_to", next_start))
