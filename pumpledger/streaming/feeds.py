"""Incremental ingestion of feed files from the landing folder.

Spark's file source lists the whole tree and tracks every path on the driver, skips some file names and fails
on others. The stream is therefore used only as a trigger. On each trigger the executors list the landing folder,
and new files are identified by an anti-join against a persisted log of known paths.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pumpledger.plans.ingest import load_files
from pumpledger.plans.warehouse import Warehouse
from pumpledger.schemas import BIGINT, TEXT, schema
from pumpledger.session import stored
from pumpledger.sources.table import Table
from pumpledger.streaming.runner import start

MAX_BATCH_BYTES = 2**35


def start_feed_ingestion(
    warehouse: Warehouse, every: str | None = None, max_bytes: int = MAX_BATCH_BYTES
) -> StreamingQuery:
    """Start a stream that appends each new landing file to the raw table exactly once, or quarantines it."""
    triggers = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        warehouse,
        "feeds",
        triggers,
        lambda _df, _batch: load_new_files(warehouse, max_bytes),
        every,
    )


def load_new_files(warehouse: Warehouse, max_bytes: int = MAX_BATCH_BYTES) -> None:
    """Load or quarantine all unprocessed files, splitting a backlog into batches of about ``max_bytes``."""
    file_log = warehouse.table("taken_files", schema(file_path=TEXT, body_bytes=BIGINT))
    _load_recorded_files(warehouse, file_log)
    with stored(
        warehouse.landing.listing().join(file_log.read(), "file_path", "anti")
    ) as new_files:
        file_count, total_bytes = new_files.agg(count("*"), F.sum("body_bytes")).first()
        num_batches = min(max(ceil((total_bytes or 0) / max_bytes), 1), file_count)
        for batch_index in range(num_batches):
            file_log.append(
                new_files.where(
                    pmod(xxhash64("file_path"), lit(num_batches)) == batch_index
                )
            )
            _load_recorded_files(warehouse, file_log)
    file_log.consolidate(max_folders=64)


def _load_recorded_files(warehouse: Warehouse, file_log: Table) -> None:
    """Load pending files. Paths are logged before loading, so an interrupted batch resumes with the same files."""
    pending = file_log.unseen_by(warehouse.raw)
    if pending.partitions:
        total_bytes = pending.rows.agg(F.sum("body_bytes")).first()[0] or 0
        load_files(
            warehouse,
            warehouse.landing.read(pending.rows, total_bytes),
            batch=pending.batch,
        )
