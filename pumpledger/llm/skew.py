"""Aggregation and join helpers for skewed data, where one hot key may account for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

SALTS = 4096
BROADCAST_BYTES = 2**25

# An aggregate function and its input column. The function must be able to merge its own partial results, like ``F.sum``.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def salt(id_col: str) -> Column:
    """Return a salt that splits a group into up to ``SALTS`` buckets and is deterministic across task retries."""
    return pmod(xxhash64(id_col), lit(SALTS)).cast("int")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    having: str = "true",
    **aggs: AggregateSpec
) -> DataFrame:
    """Add the group aggregates ``aggs`` to each row, keeping only groups that satisfy the SQL condition ``having``.

    Unlike a plain window, the aggregation and join are salted by ``id_col``, so no task receives an entire hot key.
    """
    salted_df = df.withColumn("salt", salt(id_col))
    partial_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(totals_df.where(having), [*keys, "salt"]).drop("salt")


def with_leader(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the rows with a duplicate ``key``, adding each group's minimum ``id_col`` as ``leader``."""
    return with_group_aggregates(
        df, [key], id_col, "size > 1", leader=(F.min, id_col), size=(F.sum, lit(1))
    ).drop("size")


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int = 64, max_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``max_bytes`` (default ``BROADCAST_BYTES``).

    This avoids shuffling the texts on the other side of the join. Above the limit, the join shuffles as usual.
    """
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(df)
        if total_bytes <= (BROADCAST_BYTES if max_bytes is None else max_bytes)
        else df
    )
