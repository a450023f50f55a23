"""Start streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pumpledger.plans.warehouse import Warehouse
from pumpledger.sources.table import BatchId


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, BatchId], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, resuming from the warehouse's checkpoint for ``name``.

    On restart, Spark retries the unfinished micro-batch with the same ID. ``write_batch`` must pass that ID to
    its writes, so tables that already committed it skip them. ``every`` is the trigger interval (such as
    ``"1 minute"``); if omitted, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is tied to the checkpoint, so batches from a fresh stream aren't mistaken for retries.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchId(f"{name}-{query_id}", batch_number))

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.path}/checkpoints/{name}"
    ).start()
