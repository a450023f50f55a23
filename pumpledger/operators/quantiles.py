"""Exact quantiles from histograms.

A market has millions of prices but few distinct values. Counting each value first, with map-side
aggregation, leaves a small table to sort regardless of group size.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pumpledger.operators.series import so_far


def _with_running_count(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return histogram.withColumns(
        {
            "count_so_far": F.sum("count").over(so_far(keys, value_col)),
            "total_count": F.sum("count").over(Window.partitionBy(*keys)),
        }
    )


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's median of ``value_col``, weighted by ``count``. Decimals stay exact."""
    group_window = Window.partitionBy(*keys)
    doubled_running_count = col("count_so_far") * 2
    total_count = col("total_count")
    lower = F.min(when(doubled_running_count >= total_count, col(value_col))).over(
        group_window
    )
    upper = F.min(when(doubled_running_count > total_count, col(value_col))).over(
        group_window
    )
    median = (lower + upper) * lit(Decimal("0.5"))
    return _with_running_count(histogram, keys, value_col).select(
        *histogram.columns, median.alias(output_col)
    )


def percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents_by_name: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``total_count`` and a nearest-rank percentile for each entry in ``percents_by_name``."""
    percentile_exprs = [
        F.min(
            when(
                col("count_so_far") * 100 >= col("total_count") * percent,
                col(value_col),
            )
        ).alias(name)
        for name, percent in percents_by_name.items()
    ]
    running_counts = _with_running_count(histogram, keys, value_col)
    return running_counts.groupBy(*keys).agg(
        F.sum("count").alias("total_count"), *percentile_exprs
    )
