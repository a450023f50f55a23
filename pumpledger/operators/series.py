"""Operators on ordered series.

Callers first reduce a series to one row per day or time slot, so window size is bounded by the
date range regardless of how many raw rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, lag, last, struct, unix_date, when


def so_far(keys: Sequence[str], *order_by: str | Column) -> WindowSpec:
    """Return a cumulative window over each key's rows, up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def trailing_days_window(keys: Sequence[str], date_col: str, days: int) -> WindowSpec:
    """Return a per-key window covering the current row's date and the ``days - 1`` calendar days before it."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - days, Window.currentRow)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, the value in the key's preceding row, for each of ``columns``."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumns(
        {f"previous_{name}": lag(name).over(window) for name in columns}
    )


def differs_from_previous(columns: Sequence[str]) -> Column:
    """Return whether any of ``columns`` differs from its ``previous_<column>``, using null-safe comparison."""
    return struct(*columns) != struct(
        *(col(f"previous_{name}").alias(name) for name in columns)
    )


def number_runs(
    df: DataFrame, keys: Sequence[str], order_col: str, is_run_start: Column
) -> DataFrame:
    """Add ``run_number``, a per-key counter that increments on each row where ``is_run_start`` is true."""
    return df.withColumn(
        "run_number", count(when(is_run_start, 1)).over(so_far(keys, order_col))
    )


def change_points(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's first row and the rows where ``columns`` change, with their ``previous_`` values."""
    is_first = col(f"previous_{order_col}").isNull()
    return with_previous(df, keys, order_col, [order_col, *columns]).where(
        is_first | differs_from_previous(columns)
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``order_col``.

    Unmatched left rows are dropped. ``right`` must be unique on ``keys`` and ``order_col``. Both sides
    share one shuffle and one sort, which avoids the row explosion of a range join.
    """
    join_cols = [*keys, order_col]

    def pack_values(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select(
            *join_cols,
            struct(*(c for c in df.columns if c not in join_cols)).alias(struct_col),
        )

    timeline = pack_values(left, "asked").unionByName(
        pack_values(right, "known"), allowMissingColumns=True
    )
    is_left = col("asked").isNotNull()
    forward_filled = last("known", ignorenulls=True).over(
        so_far(keys, order_col, is_left)
    )
    matched = timeline.withColumn("known", forward_filled).where(
        is_left & col("known").isNotNull()
    )
    return matched.select(*join_cols, "asked.*", "known.*")
