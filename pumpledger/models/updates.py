"""Models built on real-time price updates. The input may be heavily skewed towards one site or retailer."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from pumpledger.functions.calendar import slot_start, time_slot
from pumpledger.functions.money import double_mean
from pumpledger.operators.pairs import salted_join
from pumpledger.operators.series import number_runs, with_previous
from pumpledger.schemas import PENCE
from pumpledger.session import materialize

_SERIES_KEYS = ("site_id", "fuel")
_ORDER_COLUMNS = ("changed_at", "push_id")
_HOUR = timedelta(hours=1)


def live_prices(updates: DataFrame) -> DataFrame:
    """Return the latest price per site and fuel. Each input row represents ``update_count`` updates."""
    latest_update = F.max(struct(*_ORDER_COLUMNS, "price", "retailer"))
    prices = updates.groupBy(*_SERIES_KEYS).agg(
        latest_update.alias("newest"), F.sum("update_count").alias("update_count")
    )
    return prices.select(
        *_SERIES_KEYS,
        *(f"newest.{name}" for name in ("price", "retailer", *_ORDER_COLUMNS)),
        "update_count",
    )


def is_late(allowed_lateness: timedelta) -> Column:
    """Check whether an update arrived more than ``allowed_lateness`` after its event time."""
    return unix_micros("received_at") - unix_micros(
        "changed_at"
    ) > allowed_lateness // timedelta(microseconds=1)


def hourly_prices(updates: DataFrame) -> DataFrame:
    """Compute the update count and min, max, mean and last price per retailer, fuel and event-time hour (UTC)."""
    return updates.groupBy(
        "retailer", "fuel", slot_start("changed_at", _HOUR).alias("hour_start")
    ).agg(
        count("*").alias("update_count"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        double_mean(F.sum("price"), count("*")).alias("mean_price"),
        F.max(struct(*_ORDER_COLUMNS, "price"))["price"].alias("last_price"),
    )


def price_steps(prior_steps: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Add the previous update's price as ``old_price`` and flag the last update of each series.

    ``prior_steps`` is the tail of an earlier call's output and must start before ``new_updates``. Updates are sorted
    per hour and prices carried across hour boundaries, so no single task sorts all updates of a high-volume site.
    """
    history = prior_steps.select(
        *_SERIES_KEYS,
        *_ORDER_COLUMNS,
        "price",
        struct(*_ORDER_COLUMNS, "old_price").alias("known"),
    )
    updates = history.unionByName(
        new_updates.select(*_SERIES_KEYS, *_ORDER_COLUMNS, "price"),
        allowMissingColumns=True,
    )
    updates = updates.withColumn("hour", time_slot("changed_at", _HOUR))

    series_window = Window.partitionBy(*_SERIES_KEYS)
    hourly_summary = updates.groupBy(*_SERIES_KEYS, "hour").agg(
        F.max(struct(*_ORDER_COLUMNS, "price")).alias("last"),
        F.min("known").alias("first_known"),
    )
    initial_price = F.min("first_known").over(series_window)["old_price"]
    hour_boundaries = hourly_summary.select(
        *_SERIES_KEYS,
        "hour",
        coalesce(
            lag("last.price").over(series_window.orderBy("hour")), initial_price
        ).alias("opening_price"),
        F.max("last").over(series_window)["push_id"].alias("last_push_id"),
    )
    hour_window = Window.partitionBy(*_SERIES_KEYS, "hour").orderBy(*_ORDER_COLUMNS)
    return updates.join(hour_boundaries, [*_SERIES_KEYS, "hour"]).select(
        *_SERIES_KEYS,
        *_ORDER_COLUMNS,
        "price",
        coalesce(lag("price").over(hour_window), "opening_price").alias("old_price"),
        (col("push_id") == col("last_push_id")).alias("is_last"),
    )


def price_jumps(steps: DataFrame, min_pence: float = 5) -> DataFrame:
    """Return price changes of at least ``min_pence`` in either direction."""
    change = (col("price") - col("old_price")).cast(PENCE)
    return steps.where(F.abs(change) >= min_pence).select(
        *_SERIES_KEYS,
        "push_id",
        "changed_at",
        "old_price",
        col("price").alias("new_price"),
        change.alias("change_pence"),
    )


def repricing_waves(updates: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each retailer's updates into waves, separated by inactivity gaps longer than ``max_gap``.

    A time slot of length ``max_gap`` can't contain such a gap, so only the slots need to be sorted.
    """
    slotted = updates.withColumn("slot", time_slot("changed_at", max_gap))
    seconds = unix_seconds("changed_at")
    slots = slotted.groupBy("retailer", "slot").agg(
        F.min(seconds).alias("first"), F.max(seconds).alias("last")
    )
    starts_wave = col("first") - col("previous_last") > max_gap.total_seconds()
    waves = number_runs(
        with_previous(slots, ["retailer"], "slot", ["last"]),
        ["retailer"],
        "slot",
        starts_wave,
    )
    return (
        slotted.join(waves, ["retailer", "slot"])
        .groupBy("retailer", "run_number")
        .agg(
            F.min("changed_at").alias("wave_start"),
            F.max("changed_at").alias("wave_end"),
            count("*").alias("update_count"),
            count_distinct("push_id").alias("push_count"),
            count_distinct("site_id").alias("site_count"),
        )
        .drop("run_number")
    )


def undercuts(
    updates: DataFrame,
    max_delay: timedelta,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Find updates followed within ``max_delay`` by a lower price from another retailer and site in the ``district``.

    Only pairs where at least one side has ``is_new`` set are returned. Candidate site pairs are first generated
    from per-slot aggregates, so a high-volume site's updates join only to sites that could undercut it, never to
    each other. Joins are salted to handle skewed districts and sites. ``persist`` stores reused intermediate results.
    """
    market_keys = ["district", "fuel"]
    slotted = persist(updates.withColumn("slot", time_slot("changed_at", max_delay)))
    site_stats = slotted.groupBy(*market_keys, "slot", "site_id").agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        when(F.min("retailer") == F.max("retailer"), F.min("retailer")).alias(
            "only_retailer"
        ),
        bool_or("is_new").alias("is_new"),
    )

    def add_rival_prefix(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"rival_{name}" for name in df.columns if name not in market_keys}
        )

    either_is_new = col("is_new") | col("rival_is_new")
    rival_stats = add_rival_prefix(site_stats).withColumn(
        "slot", explode(array(col("rival_slot") - 1, "rival_slot"))
    )
    candidates = (
        salted_join(site_stats, rival_stats, [*market_keys, "slot"])
        .where(
            either_is_new
            & (col("site_id") != col("rival_site_id"))
            & (col("rival_low") < col("high"))
        )
        .where(coalesce(col("only_retailer") != col("rival_only_retailer"), lit(True)))
        .select(*market_keys, "slot", "site_id", "rival_slot", "rival_site_id")
    )
    candidate_updates = persist(
        salted_join(slotted, persist(candidates), [*market_keys, "slot", "site_id"])
    )
    delay = unix_seconds("rival_changed_at") - unix_seconds("changed_at")
    return (
        salted_join(
            candidate_updates,
            add_rival_prefix(slotted),
            [*market_keys, "rival_slot", "rival_site_id"],
        )
        .where(
            either_is_new
            & (col("retailer") != col("rival_retailer"))
            & (col("rival_price") < col("price"))
        )
        .where((delay > 0) & (delay <= max_delay.total_seconds()))
        .select(
            "push_id",
            "site_id",
            "fuel",
            "rival_push_id",
            "rival_site_id",
            "district",
            "price",
            "rival_price",
            "changed_at",
            "rival_changed_at",
        )
    )
