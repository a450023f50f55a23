"""Maintenance of the raw table and stored histories: archiving, compaction, quarantine and repair."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, greatest, lit, when
from pyspark.sql.types import MapType

from pumpledger.functions.calendar import date_literal, add_days_clamped, utc_day
from pumpledger.functions.casts import to_day
from pumpledger.plans.warehouse import Warehouse
from pumpledger.quality.history import repair_history
from pumpledger.quality.raw import find_uncastable_rows
from pumpledger.schemas import (
    BIGINT,
    BOOLEAN,
    PERIODS,
    RAW,
    RAW_TEXT_LIMITS,
    TEXT,
    schema,
)
from pumpledger.session import bounded_tasks
from pumpledger.sources.raw import partitions_loaded_since
from pumpledger.sources.table import (
    SUBPARTITION_SEPARATOR,
    MIXED_PARTITION,
    BatchId,
    PartitionFilter,
    Table,
    partitions_named,
)

_ARCHIVE_WRITER = "archive"


def _get_archive_table(warehouse: Warehouse, partition: str = MIXED_PARTITION) -> Table:
    """Return the archive table. Each batch is a partition, named by its number and latest feed or load date."""
    return warehouse.table("archive", RAW, partition)


def _committed_archive_partitions(warehouse: Warehouse, since: date) -> PartitionFilter:
    last_batch_number = warehouse.raw.last_batch(_ARCHIVE_WRITER)
    return lambda name: int(
        name.partition(SUBPARTITION_SEPARATOR)[0]
    ) <= last_batch_number and partitions_loaded_since(since)(name)


def read_archived_rows(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Read archived rows with a feed or load date on or after ``since``. Earlier rows may also be included.

    Rows from an uncommitted archive batch are excluded, as they are still in the raw table.
    """
    return _get_archive_table(warehouse).read(
        _committed_archive_partitions(warehouse, since)
    )


def read_all_raw_rows(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Read all live and archived raw rows, skipping files that contain only loads before ``since``."""
    return warehouse.raw.read(partitions_loaded_since(since)).unionByName(
        read_archived_rows(warehouse, since)
    )


def get_raw_locations(warehouse: Warehouse) -> list[str]:
    """Return the Parquet directories read by :func:`read_all_raw_rows`."""
    return warehouse.raw.locations() + _get_archive_table(warehouse).locations(
        _committed_archive_partitions(warehouse, date.min)
    )


def archive_old_rows(
    warehouse: Warehouse, run_date: date, retention_days: int = 30
) -> None:
    """Move raw rows extracted more than ``retention_days`` before ``run_date`` to the archive.

    The batch is committed by the second write, which deletes the rows from the raw table. If it is interrupted
    before then, the next run reuses the batch number and overwrites the uncommitted copy, so no row is lost
    or duplicated.
    """
    cutoff = add_days_clamped(run_date, -retention_days)
    batch_number = warehouse.raw.last_batch(_ARCHIVE_WRITER) + 1

    def is_expired_partition(name: str) -> bool:
        return name < cutoff.isoformat()

    candidates = warehouse.raw.read(is_expired_partition)
    is_expired = coalesce(to_day("extracted_date") < date_literal(cutoff), lit(False))
    latest_date = (
        candidates.where(is_expired)
        .agg(F.max(greatest(to_day("extracted_date"), utc_day("processed_at"))))
        .first()[0]
    )
    _get_archive_table(
        warehouse, f"{batch_number}{SUBPARTITION_SEPARATOR}{latest_date or date.min}"
    ).replace(candidates.where(is_expired), partitions_named([batch_number]))
    warehouse.raw.replace(
        candidates.where(~is_expired),
        is_expired_partition,
        BatchId(_ARCHIVE_WRITER, batch_number),
    )


def compact_raw(warehouse: Warehouse) -> Table:
    """Write a deduplicated copy of the raw table, with each row's latest load time and its count in ``copies``.

    A null load time counts as latest. The copy yields the same snapshots and station dimension. The raw table
    itself is left unchanged because the daily averages count every duplicate.
    """
    raw = warehouse.raw.read()
    processed_at = col("processed_at")
    deduplicated = raw.groupBy(*RAW_TEXT_LIMITS).agg(
        when(every(processed_at.isNotNull()), F.max(processed_at)).alias(
            "processed_at"
        ),
        count("*").alias("copies"),
    )
    compacted = warehouse.table("compacted_raw", schema(RAW, copies=BIGINT))
    # Nearly every row is its own group, so tasks on both sides of the shuffle buffer their entire input.
    with bounded_tasks(raw):
        compacted.replace(deduplicated)
    return compacted


def quarantine_uncastable_rows(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Write raw rows containing a value that staging can't cast to a quarantine table."""
    quarantine = warehouse.table(
        "quarantine/untypable_rows", schema(RAW, failures=MapType(TEXT, TEXT))
    )
    quarantine.replace(find_uncastable_rows(raw))
    return quarantine


def repair_periods(warehouse: Warehouse) -> Table:
    """Write a repaired copy of the merged history, after quarantining the rejected rows."""
    result = repair_history(warehouse.periods.read())
    warehouse.table(
        "quarantine/periods", schema(PERIODS, reason=TEXT, copies=BIGINT)
    ).replace(result.set_aside)
    repaired = warehouse.table("repaired_periods", schema(PERIODS, end_changed=BOOLEAN))
    repaired.replace(result.periods)
    return repaired
