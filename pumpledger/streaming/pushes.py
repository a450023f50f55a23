"""Streaming ingestion of push messages into the price update log, which the live tables consume."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pumpledger.functions.calendar import utc_day
from pumpledger.plans.warehouse import Warehouse
from pumpledger.session import cached, run_concurrently
from pumpledger.sources.pushes import parse_pushes, price_updates
from pumpledger.sources.table import BatchId, Table, partitions_named
from pumpledger.streaming.live import LiveTable
from pumpledger.streaming.runner import start


def start_update_stream(
    warehouse: Warehouse,
    pushes: DataFrame,
    live_tables: Sequence[LiveTable] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append the updates in ``pushes`` to the log, quarantine invalid messages and refresh ``live_tables``.

    A live table that is added later, or was temporarily omitted, catches up from the log.
    """
    spark = warehouse.spark
    log = warehouse.price_updates

    def append_and_refresh(
        messages: DataFrame, days: Collection[date], batch: BatchId
    ) -> None:
        _append_new_updates(log, messages, days, batch)
        run_concurrently(spark, *(partial(table.follow, log) for table in live_tables))

    def write_batch(messages: DataFrame, batch: BatchId) -> None:
        with cached(messages):
            event_date = when(isnull("reason"), utc_day("last_updated"))
            first_arrival_by_day = dict(
                messages.groupBy(event_date)
                .agg(F.min(unix_micros("received_at")))
                .collect()
            )
            first_invalid_arrival_us = first_arrival_by_day.pop(None, None)
            run_concurrently(
                spark,
                partial(
                    append_and_refresh, messages, first_arrival_by_day.keys(), batch
                ),
                partial(
                    _quarantine_invalid_messages,
                    warehouse.rejected_pushes,
                    messages,
                    first_invalid_arrival_us,
                    batch,
                ),
            )

    return start(warehouse, "pushes", parse_pushes(pushes), write_batch, every)


def _append_new_updates(
    log: Table, messages: DataFrame, days: Collection[date], batch: BatchId
) -> None:
    """Deduplicate updates against the log and append the new ones.

    A redelivered message has the same event time as the original, so checking that day's partition
    is enough to drop it, however late it arrives.
    """
    if days:
        existing_df = log.read(partitions_named(days))
        log.append(
            price_updates(messages).join(
                existing_df, ["push_id", "site_id", "fuel"], "left_anti"
            ),
            batch,
        )


def _quarantine_invalid_messages(
    quarantine: Table, messages: DataFrame, first_arrival_us: int | None, batch: BatchId
) -> None:
    """Deduplicate and quarantine invalid messages. Duplicates share an arrival time, so older rows needn't be read."""
    if first_arrival_us is not None:
        recent_df = quarantine.read().where(
            col("received_at") >= timestamp_micros(lit(first_arrival_us))
        )
        invalid_df = (
            messages.where(isnotnull("reason"))
            .select(*quarantine.schema.names)
            .distinct()
        )
        quarantine.append(invalid_df.join(recent_df, "push_id", "left_anti"), batch)
