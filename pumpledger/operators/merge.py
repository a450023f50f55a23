"""Incremental loading: selecting new rows and merging them into a target."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from pumpledger.functions.calendar import utc_day

# A DataFrame, or a reader function that may skip rows before a given UTC date.
Source = DataFrame | Callable[[date], DataFrame]


def newer_than(
    source: Source, time_col: str, target: DataFrame, watermark: Column
) -> DataFrame:
    """Return the rows whose ``time_col`` is strictly after the target's maximum ``watermark``.

    Rows with a null timestamp are excluded. If the target has no watermark, the result is empty.
    """
    # Collect the watermark as a literal so the filter can be pushed down to Parquet and database sources.
    watermark_us, watermark_date = (
        target.select(F.max(watermark).alias("mark"))
        .select(unix_micros("mark"), utc_day("mark"))
        .first()
    )
    return rows_since(source, watermark_date or date.max).where(
        col(time_col) > timestamp_micros(lit(watermark_us).cast("long"))
    )


def rows_since(source: Source, start_date: date = date.min) -> DataFrame:
    """Return the rows from ``start_date`` onward. Earlier rows may also be included."""
    return source if isinstance(source, DataFrame) else source(start_date)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of a SQL ``MERGE``: update matched target rows and insert unmatched source rows.

    ``source`` must be unique on ``keys``. Duplicate target rows are preserved, null keys never match,
    and nothing is deleted. Uses a left join and an anti join because Spark can split skewed keys in those,
    but not in a full outer join.
    """
    keys = list(keys)
    value_cols = [name for name in target.columns if name not in keys]
    changes = source.select(*keys, struct(*value_cols).alias("change"))
    updated = (
        target.join(changes, keys, "left")
        .select(*keys, coalesce("change", struct(*value_cols)).alias("merged"))
        .select(*keys, "merged.*")
    )
    inserted = source.join(target.select(*keys).distinct(), keys, "left_anti")
    return updated.unionByName(inserted).select(*target.columns)
