"""The landing directory: one JSON file per retailer and day, at ``<retailer>/<YYYY_MM_DD>.json``.

Spark's built-in writers can't set file names, and its readers skip empty and hidden files, treat names as globs
and fail on colons. Executors therefore list, read and write these files directly, using the session's settings.

Any file path is accepted. If it isn't a plain ``<directory>/<name>`` (for example, ``../x`` or an existing
directory), the file is stored in ``_escaped`` under the path's hash, with the original path as a header line.
"""

from __future__ import annotations

import json
import posixpath
import sys
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from pumpledger.session import materialize_with_metrics
from pumpledger.sources.store import DRAFTS_DIR, FileStore, open_file_store

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_ESCAPED_DIR = "_escaped"
_MAX_NAME_LENGTH = 255
_BATCH_BYTES = 2**24
_TASK_BYTES = 2**26
_LISTING_SCHEMA = "file_path string, body_bytes long"


class LandingFolder:
    """A directory of feed files on any file system supported by both Spark and Arrow."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = _ExecutorFileIO(open_file_store(spark, path))

    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``body_bytes`` for every file, listing retailer directories in parallel."""
        root = self.spark.sql(
            "SELECT '' AS file_path, CAST(NULL AS LONG) AS body_bytes"
        )
        root_entries = self._spread(
            root.mapInArrow(self._files.open_folders, _LISTING_SCHEMA)
        )
        return root_entries.mapInArrow(self._files.open_folders, _LISTING_SCHEMA).where(
            col("body_bytes").isNotNull()
        )

    def read(self, paths: DataFrame | None = None, total_bytes: int = 0) -> DataFrame:
        """Read ``file_path``, ``landed_at`` and ``body`` for all files, or for those in ``paths`` that exist.

        ``total_bytes`` is the combined size of those files, if known, and is used to choose the partition count.
        """
        if paths is None:
            paths, metrics = materialize_with_metrics(
                self.listing(), size=F.sum("body_bytes")
            )
            total_bytes = metrics["size"] or 0
        partitioned_paths = self._spread(paths.select("file_path"), total_bytes)
        content = partitioned_paths.mapInArrow(
            self._files.read, "file_path string, landed_us long, body binary"
        )
        return content.select(
            "file_path",
            timestamp_micros("landed_us").alias("landed_at"),
            col("body").cast("string"),
        )

    def write(self, documents: DataFrame) -> None:
        """Write each ``body`` to its ``file_path``, overwriting any file there and leaving other files unchanged.

        Each file write is atomic, and task retries are idempotent.
        """
        repartitioned = documents.select("file_path", "body").repartition("file_path")
        repartitioned.mapInArrow(self._files.write, "file_path string").write.format(
            "noop"
        ).mode("append").save()

    def _spread(self, paths: DataFrame, total_bytes: int = 0) -> DataFrame:
        """Repartition paths into at least one partition per core: rows are small, but each needs an I/O request."""
        task_count = max(
            self.spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
        )
        return paths.repartition(task_count, "file_path")


class _ExecutorFileIO:
    """File operations that run on executors through ``mapInArrow``."""

    def __init__(self, store: FileStore):
        self._store = store

    def write(self, batches: Batches) -> Batches:
        for batch in batches:
            for path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
                use_original_path = self._has_room_for(path)
                with self._store.create(
                    path if use_original_path else _escape_path(path)
                ) as file:
                    file.write(
                        b"" if use_original_path else f"{json.dumps(path)}\n".encode()
                    )
                    file.write(body.as_buffer())
            yield batch.select(["file_path"])

    def read(self, batches: Batches) -> Batches:
        filesystem, root = self._store.connect()
        schema = pa.schema(
            {"file_path": pa.string(), "landed_us": pa.int64(), "body": pa.binary()}
        )
        buffer, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            for name in (
                [path, _escape_path(path)]
                if _is_safe_relative_path(path)
                else [_escape_path(path)]
            ):
                if (info := filesystem.get_file_info(f"{root}/{name}")).is_file:
                    buffer.append(
                        {
                            "file_path": path,
                            "landed_us": info.mtime_ns // 1000,
                            "body": self._content(name)[1],
                        }
                    )
                    buffered_bytes += info.size
                    break
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    def open_folders(self, batches: Batches) -> Batches:
        """Expand each directory (an entry with a null size) into its contents, recursively except for the root."""
        filesystem, root = self._store.connect()
        for batch in batches:
            yield batch.drop_null()
            for subdir in batch.filter(batch["body_bytes"].is_null())[
                "file_path"
            ].to_pylist():
                selector = FileSelector(
                    posixpath.join(root, subdir),
                    allow_not_found=True,
                    recursive=bool(subdir),
                )
                sizes_by_path = {
                    posixpath.relpath(info.path, root): info.size
                    for info in filesystem.get_file_info(selector)
                }
                if subdir == _ESCAPED_DIR:
                    sizes_by_path = {
                        path: len(body)
                        for path, body in map(self._content, sizes_by_path)
                    }
                sizes_by_path.pop(DRAFTS_DIR, None)
                yield pa.record_batch(
                    [list(sizes_by_path), list(sizes_by_path.values())], batch.schema
                )

    def _content(self, name: str) -> tuple[str, bytes]:
        """Read a stored file and return its original path and body."""
        with self._store.open(name) as file:
            content = file.read()
        if not name.startswith(f"{_ESCAPED_DIR}/"):
            return name, content
        header, _, body = content.partition(b"\n")
        return json.loads(header), body

    def _has_room_for(self, path: str) -> bool:
        if path.count("/") != 1 or not _is_safe_relative_path(path):
            return False
        filesystem, root = self._store.connect()
        parent_info, target_info = filesystem.get_file_info(
            [f"{root}/{posixpath.dirname(path)}", f"{root}/{path}"]
        )
        return not parent_info.is_file and target_info.type != FileType.Directory


def _is_safe_relative_path(path: str) -> bool:
    """Return whether ``path`` is a valid, non-reserved file path that stays within the landing directory."""
    parts = path.split("/")
    is_allowed = (
        "\0" not in path
        and len(path.encode()) <= 4 * _MAX_NAME_LENGTH
        and parts[0] not in (_ESCAPED_DIR, DRAFTS_DIR)
    )
    return is_allowed and all(
        part not in ("", ".", "..") and len(part.encode()) <= _MAX_NAME_LENGTH
        for part in parts
    )


def _escape_path(path: str) -> str:
    return f"{_ESCAPED_DIR}/{sha256(path.encode()).hexdigest()}"
