"""Versioned Parquet tables with atomic commits.

Spark can't merge into plain Parquet, and overwriting a folder deletes the old rows before the new ones
exist. Each write therefore goes to a new folder and is then committed by a small numbered manifest listing
the writes that make up the table. A failed job leaves the table unchanged, a DataFrame keeps reading the
snapshot it was created from, and no data is ever deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    spark_partition_id,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from pumpledger.session import bounded_tasks, empty_dataframe, setting
from pumpledger.sources.folder import Folder

PartitionFilter = Callable[[str], bool]

# Partition names are ISO days or months. These two sort after all of them.
OPEN, UNDATED = "open", "undated"
# Marks folders that may contain rows from any partition.
MIXED_PARTITION = ""
# Separates a partition name from its subpartition (load day or site).
SUBPARTITION_SEPARATOR = "@"
COMPRESSION = "zstd"
# A page is the smallest unit Parquet can skip, so clustered tables use smaller pages than the default.
_CLUSTERED_PAGE_ROWS = 1_000
# In a bulk write, a partition is shuffled only if its files would otherwise average fewer rows than this.
_BULK_FILE_ROWS = 5_000


def partition_by_day(day: Column) -> Column:
    """Return the partition expression for a table partitioned by day."""
    return coalesce(day.cast("string"), lit(UNDATED))


def partition_by_month(day: Column) -> Column:
    """Return the partition expression for monthly partitions, named after the first day of the month."""
    return partition_by_day(trunc(day, "month"))


def partition_by_site_bucket(num_buckets: int) -> Column:
    """Return a partition expression that hashes ``site_id`` into ``num_buckets`` buckets."""
    return pmod(xxhash64("site_id"), lit(num_buckets)).cast("string")


def with_subpartition(name: Column, subpartition: Column) -> Column:
    """Append a subpartition suffix to a partition name."""
    return concat(name, lit(SUBPARTITION_SEPARATOR), subpartition)


def partitions_since(day: date) -> PartitionFilter:
    """Return a filter for partitions on or after ``day``, plus the open and undated partitions."""
    return lambda name: name >= day.isoformat()


def partitions_named(names: Iterable[object]) -> PartitionFilter:
    """Return a filter for the given partition names or dates, including their subpartitions."""
    selected = frozenset(map(str, names))
    return (
        lambda name: name in selected
        or name.partition(SUBPARTITION_SEPARATOR)[0] in selected
    )


def partitions_for_months(days: Iterable[str]) -> PartitionFilter:
    """Return a filter for the monthly partitions that cover the given daily partitions."""
    return partitions_named(
        day if day == UNDATED else date.fromisoformat(day).replace(day=1)
        for day in days
    )


def _all_partitions(name: str) -> bool:
    return True


class BatchId(NamedTuple):
    """Idempotency key for a write, so that retrying it after a restart is a no-op.

    Batch numbers increase monotonically per writer. A writer without one, such as a daily run, writes only once.
    """

    writer: str
    number: int | None = None


class AppendedRows(NamedTuple):
    """The ``rows`` appended to a table after ``seen_version``, and the names of their ``partitions``.

    Writing the result with ``batch`` marks them as processed in the same commit.
    """

    rows: DataFrame
    partitions: frozenset[str]
    seen_version: int
    batch: BatchId


@dataclass
class _VersionManifest:
    """The folders added by one commit and, per partition, the version ranges whose folders are ``live``."""

    number: int = 0
    written: dict[str, str] = field(default_factory=dict)
    live: dict[str, list[list[int]]] = field(default_factory=dict)
    is_append: bool = False
    batches: dict[str, int] = field(default_factory=dict)
    single_writer: str | None = None


class Table:
    """A versioned Parquet table that reads as empty until its first write.

    ``partition`` is an expression for each row's partition name, or a string naming the partition of all new rows.
    It enables partition pruning in reads and rewrites. ``cluster_by`` sorts rows within a partition, so that
    Parquet statistics can be used for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | str = MIXED_PARTITION,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self._cluster_by = cluster_by
        self._folder = Folder(spark, path)
        self._as_writer = f"table-{posixpath.basename(self._folder.location)}"
        self._known = _VersionManifest()
        self._written: dict[int, tuple[dict[str, str], bool]] = {}

    def exists(self) -> bool:
        return self._current().number > 0

    def last_batch(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._current().batches.get(writer, -1)

    def has(self, batch: BatchId | None) -> bool:
        if batch is None:
            return False
        if batch.number is None:
            return (
                self._current().single_writer == batch.writer
                or self._folder.contains(_commit_marker_path(batch.writer))
            )
        return self.last_batch(batch.writer) >= batch.number

    def read(
        self,
        partition_filter: PartitionFilter = _all_partitions,
        version: int | None = None,
    ) -> DataFrame:
        """Read the matching partitions. Adopted (external) files are always read, so callers must still filter."""
        return self._scan(
            self._folders(
                self._current() if version is None else self._version(version),
                partition_filter,
            )
        )

    def locations(
        self, partition_filter: PartitionFilter = _all_partitions
    ) -> list[str]:
        """Return the paths of the plain Parquet folders that :meth:`read` would scan."""
        folders = self._folders(self._current(), partition_filter)
        return [
            self._folder.locate(folder) if _is_managed_folder(folder) else folder
            for folder in folders
        ]

    def unseen_by(self, downstream: Table) -> AppendedRows:
        """Return the rows appended since ``downstream`` last consumed this table, or all rows the first time.

        Unlike a high-water mark on a timestamp column, this neither misses late rows nor rereads old ones.
        """
        current = self._current()
        seen_version = max(downstream.last_batch(self._as_writer), 0)
        if seen_version:
            writes = map(self._write_of, range(seen_version + 1, current.number + 1))
            added = {
                folder: name
                for written, is_append in writes
                if is_append
                for name, folder in written.items()
            }
        else:
            added = self._folders(current)
        partitions = frozenset(
            name.partition(SUBPARTITION_SEPARATOR)[0] for name in added.values()
        )
        return AppendedRows(
            self._scan(added),
            partitions,
            seen_version,
            BatchId(self._as_writer, current.number),
        )

    def partitions_of(self, df: DataFrame) -> PartitionFilter:
        """Return a filter for the partitions in ``df``. The collect is bounded by the number of dates and site buckets."""
        return partitions_named(
            name for (name,) in df.select(self.partition).distinct().collect()
        )

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it doesn't exist, either empty or referencing the Parquet data at ``adopt`` in place."""
        if not self.exists():
            external_folders = (
                {MIXED_PARTITION: Folder(self.spark, adopt).location} if adopt else {}
            )
            self._commit(
                _VersionManifest(
                    1, external_folders, {name: [[1, 1]] for name in external_folders}
                )
            )

    def append(
        self, df: DataFrame, batch: BatchId | None = None, *, bulk: bool = False
    ) -> None:
        """Append ``df``, unless ``batch`` is already committed.

        Use ``bulk`` for large, materialized inputs. It scans the input several times to avoid shuffling
        partitions whose rows are already co-located.
        """
        self._change(df, None, batch, bulk)

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter = _all_partitions,
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite exactly the rows returned by ``read(partition_filter)`` with ``df``."""
        self._change(
            df, lambda name: name == MIXED_PARTITION or partition_filter(name), batch
        )

    def consolidate(self, max_folders: int = 16) -> None:
        """Compact partitions that appends have fragmented across more than ``max_folders`` folders."""
        live = self._current().live
        if fragmented := [
            name
            for name in live
            if sum(last - first + 1 for first, last in live[name]) > max_folders
        ]:
            self.replace(
                self.read(partitions_named(fragmented)), partitions_named(fragmented)
            )

    def retired_folders(self) -> Iterator[str]:
        """Yield folders used only by older versions. They can be deleted once all readers and consumers catch up."""
        current = self._current()
        live_folders = self._folders(current)
        for number in range(1, current.number):
            for folder in sorted(self._version(number).written.values()):
                if _is_managed_folder(folder) and folder not in live_folders:
                    yield self._folder.locate(folder)

    def _folders(
        self,
        version: _VersionManifest,
        partition_filter: PartitionFilter = _all_partitions,
    ) -> dict[str, str]:
        """Map each live folder of the matching partitions to its partition name."""
        return {
            self._write_of(number)[0][name]: name
            for name, ranges in version.live.items()
            if name == MIXED_PARTITION or partition_filter(name)
            for first, last in ranges
            for number in range(first, last + 1)
        }

    def _write_of(self, number: int) -> tuple[dict[str, str], bool]:
        """Return the folders written by a version and whether the write was an append."""
        if number not in self._written:
            version = self._version(number)
            self._written[number] = version.written, version.is_append
        return self._written[number]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        managed_paths, external_paths = [], []
        for folder in folders:
            if _is_managed_folder(folder):
                managed_paths.append(self._folder.locate(folder))
            else:
                external_paths.append(folder)
        # Scan external files separately: a large one wouldn't be split if read alongside many small files.
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        scans = [
            reader.parquet(*paths) for paths in (managed_paths, external_paths) if paths
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, self.schema)
        )

    def _change(
        self,
        df: DataFrame,
        overwrite_filter: PartitionFilter | None,
        batch: BatchId | None,
        bulk: bool = False,
    ) -> None:
        if self.has(batch):
            return
        current = self._current()
        # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
        with setting(
            df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            written = self._write_bulk(df) if bulk else self._write(df)
        version = _VersionManifest(
            current.number + 1,
            written,
            is_append=not overwrite_filter,
            batches=current.batches,
        )
        version.live = {
            name: ranges
            for name, ranges in current.live.items()
            if not (overwrite_filter and overwrite_filter(name))
        }
        for name in version.written:
            *earlier_ranges, (first, last) = version.live.get(
                name, [[version.number, current.number]]
            )
            tail_ranges = (
                [[first, version.number]]
                if last == current.number
                else [[first, last], [version.number] * 2]
            )
            version.live[name] = earlier_ranges + tail_ranges

        if batch and batch.number is None:
            version.single_writer = batch.writer
        elif batch:
            version.batches = current.batches | {batch.writer: batch.number}
        # A one-time writer is recorded only in its own manifest; after that, a commit marker tracks it.
        if current.single_writer and not self._folder.contains(
            _commit_marker_path(current.single_writer)
        ):
            self._folder.create_text(
                _commit_marker_path(current.single_writer), current.single_writer
            )
        self._commit(version)

    def _write_bulk(self, df: DataFrame) -> dict[str, str]:
        with bounded_tasks(df):
            file_row_counts = df.groupBy(
                lit(self.partition).alias("part"), spark_partition_id()
            ).count()
            colocated = (
                file_row_counts.groupBy("part")
                .agg(avg("count").alias("rows"))
                .where(col("rows") >= _BULK_FILE_ROWS)
            )
            return self._write(df, [name for name, _ in colocated.collect()])

    def _write(
        self, df: DataFrame, colocated_partitions: Sequence[str] = ()
    ) -> dict[str, str]:
        """Write ``df`` to a new folder and return a mapping of partition names to relative paths."""
        folder = f"data/{uuid4().hex}"
        df = df.selectExpr(*self.schema.names).to(self.schema)
        if isinstance(self.partition, str):
            df.write.parquet(self._folder.locate(folder), compression=COMPRESSION)
            return {self.partition: folder}

        keyed_df = df.withColumn("part", self.partition)
        is_colocated = col("part").isin(*colocated_partitions)
        # Rebalancing splits a large partition across tasks and coalesces a small one into a single file.
        if colocated_partitions:
            rebalanced_df = keyed_df.where(is_colocated).union(
                keyed_df.where(~is_colocated).hint("rebalance", "part")
            )
        else:
            rebalanced_df = keyed_df.hint("rebalance", "part")
        writer = rebalanced_df.sortWithinPartitions(
            "part", *self._cluster_by
        ).write.partitionBy("part")
        if self._cluster_by:
            writer = writer.option("parquet.page.row.count.limit", _CLUSTERED_PAGE_ROWS)
        writer.parquet(self._folder.locate(folder), compression=COMPRESSION)
        partition_dirs = (
            name for name in self._folder.names(folder) if name.startswith("part=")
        )
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_dirs
        }

    def _current(self) -> _VersionManifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        number, step = self._known.number, 1
        while step:
            if self._folder.contains(_version_file_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._known = self._version(number)
        return self._known

    def _version(self, number: int) -> _VersionManifest:
        if number == self._known.number:
            return self._known
        return (
            _VersionManifest(
                **json.loads(self._folder.read_text(_version_file_path(number)))
            )
            if number
            else _VersionManifest()
        )

    def _commit(self, version: _VersionManifest) -> None:
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._known = version


def _is_managed_folder(folder: str) -> bool:
    """Return whether the table wrote this folder. External folders are recorded by absolute path."""
    return folder.startswith("data/")


def _commit_marker_path(writer: str) -> str:
    return f"receipts/{sha256(writer.encode()).hexdigest()}"


def _version_file_path(number: int) -> str:
    return f"versions/{number:012}.json"
