"""Spark session helpers and shared temporary storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from math import ceil
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Target rows per task. Sorting or aggregating this many takes a few hundred megabytes of memory.
TASK_ROWS = 500_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default launches one task per directory or file, so startup overhead far exceeds the listing time.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streaming and iterative jobs repeat their query plans; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_lock = Lock()
_conf_override_ref_counts: Counter[tuple[int, str]] = Counter()
_original_conf_values: dict[tuple[int, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("pumpledger").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting. With concurrent overrides, the last thread to exit restores it."""
    key = (id(spark), name)
    with _conf_override_lock:
        _original_conf_values.setdefault(key, spark.conf.get(name))
        _conf_override_ref_counts[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            _conf_override_ref_counts[key] -= 1
            if not _conf_override_ref_counts[key]:
                del _conf_override_ref_counts[key]
                if (original_value := _original_conf_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and limits each task to about ``TASK_ROWS`` rows."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / TASK_ROWS))


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Size scan and shuffle partitions within this block by the row count of the materialized ``rows``.

    Spark sizes scans by compressed bytes and uses a fixed shuffle partition count, so a task processing
    highly compressible text would otherwise need gigabytes of memory.
    """
    spark = rows.sparkSession
    task_count = estimate_task_count(spark, rows.count())
    with (
        setting(spark, "spark.sql.files.minPartitionNum", task_count),
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            max(task_count, get_shuffle_partitions(spark)),
        ),
    ):
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pumpledger-", ignore_cleanup_errors=True)


def new_local_temp_path(purpose: str) -> str:
    """Return a unique local temporary path that is cleaned up on process exit. For local sessions only."""
    return f"{_get_process_temp_dir().name}/{purpose}-{uuid4().hex}"


def new_shared_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path that all executors can access.

    The path is under ``spark.checkpoint.dir``, which only a local session may leave unset.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return f"{root.rstrip('/')}/{purpose}-{uuid4().hex}"
    if is_local(spark):
        return new_local_temp_path(purpose)
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).where("false")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared temporary storage and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_shared_temp_path(rows.sparkSession, "step"))


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the temporary directory when the block exits."""
    spark = rows.sparkSession
    folder = new_shared_temp_path(spark, "step")
    try:
        yield _write_and_read(rows, folder)
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named ``metrics`` aggregated over all rows."""
    materialized = materialize(rows)
    (metrics_row,) = materialized.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).collect()
    return materialized, metrics_row.asDict()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent jobs concurrently, wait for all of them, then raise any failures as an ``ExceptionGroup``."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    if failures := [future.exception() for future in futures if future.exception()]:
        raise ExceptionGroup(
            f"{len(failures)} of {len(steps)} steps failed: {failures[0]}", failures
        )
