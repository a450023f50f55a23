"""Top-N selection, deduplication and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lead,
    lit,
    rank,
    struct,
    when,
    xxhash64,
)

from pumpledger.session import estimate_task_count


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``. Null keys form their own group.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so even a heavily
    skewed key shuffles at most ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    Map-side aggregation reduces each key to one row per input partition before the shuffle, regardless of skew.
    """
    key_and_order_cols = {
        *keys,
        *(column for column in order_by if isinstance(column, str)),
    }
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in key_and_order_cols)
    )
    # Spark uses a sort-based aggregate here, and a leading hash avoids nearly all comparisons of long keys.
    max_rows = df.groupBy(xxhash64(*keys), *keys).agg(F.max(row_struct).alias("winner"))
    return max_rows.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the row with the latest ``time_col`` for each key. Null keys form their own group.

    A null timestamp counts as latest. Ties go to the row with the greatest ``tiebreakers``, so the result
    doesn't depend on input order.
    """
    return greatest_per_key(df, keys, [isnull(time_col), time_col, *tiebreakers])


def latest_per_step(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    time_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key` per key and non-null ``step_col``, for series with few rows per step.

    Each series ends up sorted in one partition, so windows and aggregates over ``keys`` need no further shuffle.
    """
    next_step = lead(step_col).over(
        Window.partitionBy(*keys).orderBy(
            step_col, isnull(time_col), time_col, *tiebreakers
        )
    )
    return (
        df.withColumn("is_latest", ~next_step.eqNullSafe(col(step_col)))
        .where("is_latest")
        .drop("is_latest")
    )


def latest_series(
    df: DataFrame,
    key: str,
    step_col: str,
    time_col: str,
    tiebreakers: Sequence[str],
    skew_threshold: int = 20_000,
) -> DataFrame:
    """Apply :func:`latest_per_step` to series of any size. Eagerly counts rows per key, then rereads ``df`` later.

    Skewed keys, those with more than ``skew_threshold`` rows, are deduplicated before repartitioning. All other
    rows are sorted before their single shuffle, so values repeated between steps compress well.
    """
    key_hash = xxhash64(key)
    key_counts = df.groupBy(key_hash.alias("hashed")).count()
    total_rows, skewed_hashes = key_counts.agg(
        F.sum("count"),
        collect_list(when(key_counts["count"] > skew_threshold, key_counts.hashed)),
    ).first()
    is_skewed = key_hash.isin(skewed_hashes)
    skewed_latest = latest_per_key(
        df.where(is_skewed), [key, step_col], time_col, tiebreakers
    )
    combined = (
        df.where(~is_skewed)
        .sortWithinPartitions(key, step_col)
        .unionByName(skewed_latest)
    )
    return latest_per_step(
        combined.repartition(
            estimate_task_count(df.sparkSession, total_rows or 0), key
        ),
        [key],
        step_col,
        time_col,
        tiebreakers,
    )


def banded_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, band: Column, rank_col: str
) -> DataFrame:
    """Add the SQL ``RANK()`` of ``value_col`` within non-null ``keys``, without sorting a whole key in one task.

    ``band`` must be non-decreasing in ``value_col`` and have bounded cardinality. Each band is ranked
    independently, then offset by the number of rows in lower bands.
    """
    banded = df.withColumn("band", band)
    lower_bands_window = (
        Window.partitionBy(*keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        banded.groupBy(*keys, "band")
        .count()
        .select(
            *keys,
            "band",
            coalesce(F.sum("count").over(lower_bands_window), lit(0)).alias("offset"),
        )
    )
    rank_in_band = rank().over(Window.partitionBy(*keys, "band").orderBy(value_col))
    with_offsets = banded.join(offsets, [*keys, "band"])
    return with_offsets.select(
        *df.columns, (col("offset") + rank_in_band).cast("int").alias(rank_col)
    )
