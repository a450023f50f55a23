"""Tables maintained incrementally from the price update log. Late updates correct earlier results.

Each table tracks its offset in the log and recomputes only the days affected by new updates.
"""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date, timedelta
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, explode, lit, sequence, when

from pumpledger.functions.calendar import date_array_literal, add_days_clamped, utc_day
from pumpledger.models import updates
from pumpledger.models.stations import station_districts
from pumpledger.plans.revision import merge_into, replace_rows
from pumpledger.plans.warehouse import Warehouse
from pumpledger.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INSTANT,
    PENCE,
    PRICE_UPDATES,
    TEXT,
    schema,
)
from pumpledger.session import materialize, stored
from pumpledger.sources.table import (
    OPEN,
    AppendedRows,
    Table,
    partition_by_day,
    with_subpartition,
    partitions_named,
    partitions_since,
)


class LiveTable(Protocol):
    """A materialized ``table`` derived from the price update log."""

    table: Table

    def follow(self, log: Table) -> None:
        """Apply the updates logged since the last call. This is a no-op if there are none."""


def _utc_day_partition(timestamp_col: str) -> Column:
    return partition_by_day(utc_day(timestamp_col))


def _get_changed_days(appended: AppendedRows) -> list[date]:
    return [date.fromisoformat(name) for name in appended.partitions]


def _get_days_within(interval: timedelta, appended: AppendedRows) -> set[date]:
    """Return the days that may contain a timestamp within ``interval`` of a new update."""
    margin_days = ceil(interval / timedelta(days=1))
    return {
        add_days_clamped(day, offset)
        for day in _get_changed_days(appended)
        for offset in range(-margin_days, margin_days + 1)
    }


class PriceBoard:
    """The latest price for each site and fuel."""

    SCHEMA = schema(
        site_id=TEXT,
        fuel=TEXT,
        price=PENCE,
        retailer=TEXT,
        changed_at=INSTANT,
        push_id=BIGINT,
        update_count=BIGINT,
    )

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("live_prices", self.SCHEMA, warehouse.site_bucket)

    def follow(self, log: Table) -> None:
        appended = log.unseen_by(self.table)
        if appended.partitions:
            latest_df = updates.live_prices(
                appended.rows.withColumn("update_count", lit(1))
            )
            merge_into(
                self.table,
                latest_df,
                lambda existing_df, new_df: updates.live_prices(
                    existing_df.unionByName(new_df)
                ),
                appended.batch,
            )


class HourlyPrices:
    """Hourly price aggregates per retailer and fuel. Updates exceeding ``allowed_lateness`` are routed to ``late``."""

    SCHEMA = schema(
        retailer=TEXT,
        fuel=TEXT,
        hour_start=INSTANT,
        update_count=BIGINT,
        low_price=PENCE,
        high_price=PENCE,
        mean_price=DOUBLE,
        last_price=PENCE,
    )

    def __init__(
        self, warehouse: Warehouse, allowed_lateness: timedelta = timedelta(hours=24)
    ):
        self.table = warehouse.table(
            "hourly_prices", self.SCHEMA, _utc_day_partition("hour_start")
        )
        self.late = warehouse.table("quarantine/late_updates", PRICE_UPDATES)
        self._is_late = updates.is_late(allowed_lateness)

    def follow(self, log: Table) -> None:
        appended = log.unseen_by(self.table)
        if appended.partitions:
            partition_filter = partitions_named(appended.partitions)
            self.table.replace(
                updates.hourly_prices(log.read(partition_filter).where(~self._is_late)),
                partition_filter,
                appended.batch,
            )
        appended = log.unseen_by(self.late)
        if appended.partitions:
            self.late.append(appended.rows.where(self._is_late), appended.batch)


class PriceJumps:
    """Alerts for price changes of at least ``min_pence``. A late update may add or retract alerts.

    Each update is stored with its previous price, and the latest update of each series is partitioned separately.
    A micro-batch therefore recomputes only the affected series, each from its earliest new change onward.
    """

    _UPDATE = schema(site_id=TEXT, fuel=TEXT, push_id=BIGINT, changed_at=INSTANT)
    _STEPS = schema(_UPDATE, price=PENCE, old_price=PENCE, is_last=BOOLEAN)
    SCHEMA = schema(_UPDATE, old_price=PENCE, new_price=PENCE, change_pence=PENCE)

    def __init__(self, warehouse: Warehouse, min_pence: float = 5):
        day_partition = _utc_day_partition("changed_at")
        self.table = warehouse.table("price_jumps", self.SCHEMA, day_partition)
        steps_partition = when(
            col("is_last"), with_subpartition(lit(OPEN), warehouse.site_bucket)
        ).otherwise(day_partition)
        self._steps = warehouse.table("price_steps", self._STEPS, steps_partition)
        self._min_pence = min_pence

    def follow(self, log: Table) -> None:
        appended = log.unseen_by(self._steps)
        if appended.partitions:
            steps = self._affected(self._steps, appended, always=col("is_last"))
            replace_rows(
                self._steps,
                steps,
                updates.price_steps(steps, appended.rows),
                appended.batch,
            )
        appended = log.unseen_by(self.table)
        if appended.partitions:
            alerts = updates.price_jumps(
                self._affected(self._steps, appended), self._min_pence
            )
            replace_rows(
                self.table, self._affected(self.table, appended), alerts, appended.batch
            )

    @staticmethod
    def _affected(
        table: Table, appended: AppendedRows, always: Column | bool = False
    ) -> DataFrame:
        """Return each updated series' rows from its earliest new update onward, plus those matching ``always``."""
        updated_series = appended.rows.groupBy("site_id", "fuel").agg(
            F.min("changed_at").alias("earliest")
        )
        series_df = table.read(partitions_since(min(_get_changed_days(appended)))).join(
            updated_series, ["site_id", "fuel"]
        )
        return series_df.where((col("changed_at") >= col("earliest")) | always)


class RepricingWaves:
    """Session windows of each retailer's updates, split by gaps over ``session_gap``. A late update may merge two."""

    SCHEMA = schema(
        retailer=TEXT,
        wave_start=INSTANT,
        wave_end=INSTANT,
        update_count=BIGINT,
        push_count=BIGINT,
        site_count=BIGINT,
    )

    def __init__(
        self, warehouse: Warehouse, session_gap: timedelta = timedelta(minutes=30)
    ):
        self.table = warehouse.table(
            "repricing_waves", self.SCHEMA, _utc_day_partition("wave_end")
        )
        self._quiet = session_gap

    def follow(self, log: Table) -> None:
        """Recompute the waves near new updates, reading only the log partitions they span."""
        appended = log.unseen_by(self.table)
        if not appended.partitions:
            return
        nearby_days = _get_days_within(self._quiet, appended)
        wave_days = sequence(utc_day("wave_start"), utc_day("wave_end"))
        is_affected = arrays_overlap(wave_days, date_array_literal(nearby_days))
        spanned_days = (
            self.table.read(partitions_since(min(nearby_days)))
            .where(is_affected)
            .select(explode(wave_days))
            .distinct()
        )
        partition_filter = partitions_named(
            nearby_days.union(day for (day,) in spanned_days.collect())
        )

        recomputed_df = updates.repricing_waves(
            log.read(partition_filter), self._quiet
        ).where(is_affected)
        self.table.replace(
            recomputed_df.unionByName(
                self.table.read(partition_filter).where(~is_affected)
            ),
            partition_filter,
            appended.batch,
        )


class UndercutAlerts:
    """Alerts for updates undercut by a competitor in the same district within ``time_window``.

    Each alert is emitted exactly once, when the second of its two updates is logged. Districts are
    snapshotted from ``stations`` when the job starts.
    """

    SCHEMA = schema(
        push_id=BIGINT,
        site_id=TEXT,
        fuel=TEXT,
        rival_push_id=BIGINT,
        rival_site_id=TEXT,
        district=TEXT,
        price=PENCE,
        rival_price=PENCE,
        changed_at=INSTANT,
        rival_changed_at=INSTANT,
    )

    def __init__(
        self,
        warehouse: Warehouse,
        stations: DataFrame,
        time_window: timedelta = timedelta(hours=2),
    ):
        self.table = warehouse.table("undercut_alerts", self.SCHEMA)
        self._districts = materialize(station_districts(stations))
        self._within = time_window

    def follow(self, log: Table) -> None:
        appended = log.unseen_by(self.table)
        if not appended.partitions:
            return
        partition_filter = partitions_named(_get_days_within(self._within, appended))
        existing_df = log.read(partition_filter, appended.seen_version).withColumn(
            "is_new", lit(False)
        )
        enriched_df = existing_df.unionByName(
            appended.rows.withColumn("is_new", lit(True))
        ).join(self._districts, "site_id")
        with ExitStack() as stack:
            alerts = updates.undercuts(
                enriched_df, self._within, lambda df: stack.enter_context(stored(df))
            )
            self.table.append(alerts, appended.batch)
