"""Audits and repairs of a stored price history."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    every,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from pumpledger.models.staging import filter_with_site_id
from pumpledger.operators.ranking import greatest_per_key
from pumpledger.operators.series import as_of_join
from pumpledger.schemas import PENCE_PRICES, PERIODS

_PERIOD_KEY = ["site_id", "valid_from"]


class RepairResult(NamedTuple):
    """A repaired history and the rejected rows, each with its ``reason`` and number of ``copies``."""

    periods: DataFrame
    set_aside: DataFrame


def find_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Return pairs of overlapping periods per site. Periods with the same start are deduplicated to the longest.

    Each site's periods are numbered by start date, and each is paired with the following ones up to the last that
    starts on or before its end. This generates only overlapping pairs instead of comparing every pair.
    """
    start = col("valid_from")
    end = col("valid_to")
    site_window = Window.partitionBy("site_id").orderBy(start)
    numbered = (
        periods.dropna(subset=_PERIOD_KEY)
        .where(end.isNull() | (end >= start))
        .groupBy(*_PERIOD_KEY)
        .agg(when(every(end.isNotNull()), F.max(end)).alias("valid_to"))
        .withColumn("number", row_number().over(site_window))
    )
    last_start = F.max(start).over(Window.partitionBy("site_id"))
    ends = numbered.withColumn("day", coalesce(end, last_start))
    starts = numbered.select(
        "site_id", start.alias("day"), col("number").alias("last_number")
    )
    earlier_periods = (
        as_of_join(ends, starts, ["site_id"], "day")
        .where(col("last_number") > col("number"))
        .select(
            "site_id",
            start.alias("first_from"),
            end.alias("first_to"),
            explode(sequence(col("number") + 1, "last_number")).alias("number"),
        )
    )
    overlap_to = least("first_to", end)
    return earlier_periods.join(numbered, ["site_id", "number"]).select(
        "site_id",
        "first_from",
        start.alias("second_from"),
        overlap_to.alias("overlap_to"),
        (datediff(overlap_to, start) + 1).alias("overlap_days"),
    )


def repair_history(periods: DataFrame) -> RepairResult:
    """Repair an inconsistent history without rebuilding it from raw data.

    Deduplicate by site and start date, keeping the greatest row in column order. An end date before its start is
    clamped to the start, and a period that overlaps the next is truncated to the day before. Gaps are preserved.
    """
    deduplicated = greatest_per_key(
        periods.dropna(subset=_PERIOD_KEY),
        _PERIOD_KEY,
        [name for name in PERIODS.names if name not in _PERIOD_KEY],
    )

    start = col("valid_from")
    end = col("valid_to")
    next_start = lead(start).over(Window.partitionBy("site_id").orderBy(start))
    new_end = least(when(end < start, start).otherwise(end), date_sub(next_start, 1))
    repaired = deduplicated.withColumns(
        {"valid_to": new_end, "end_changed": ~new_end.eqNullSafe(end)}
    )

    signed = periods.withColumn("copies", lit(1)).unionByName(
        deduplicated.withColumn("copies", lit(-1))
    )
    reason = when(col("site_id").isNull() | start.isNull(), "null_key").otherwise(
        "repeated_key"
    )
    rejected = signed.groupBy(*PERIODS.names).agg(
        reason.alias("reason"), F.sum("copies").alias("copies")
    )
    return RepairResult(
        repaired.select(*PERIODS.names, "end_changed"),
        rejected.where(col("copies") > 0),
    )


def detect_period_drift(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare a merged history with a full rebuild and return its ``extra``, ``missing`` or ``different`` periods."""

    def pack_values(periods: DataFrame, alias: str) -> DataFrame:
        return filter_with_site_id(periods).select(
            *_PERIOD_KEY, struct(*PENCE_PRICES, "valid_to").alias(alias)
        )

    drift_type = (
        when(col("rebuilt").isNull(), "extra")
        .when(col("merged").isNull(), "missing")
        .when(col("merged") != col("rebuilt"), "different")
    )
    joined = pack_values(merged, "merged").join(
        pack_values(rebuilt, "rebuilt"), _PERIOD_KEY, "full"
    )
    return joined.where(drift_type.isNotNull()).select(
        *_PERIOD_KEY,
        drift_type.alias("drift"),
        col("merged.valid_to").alias("merged_valid_to"),
        col("rebuilt.valid_to").alias("rebuilt_valid_to"),
    )


def diff_by_key(
    table_name: str, before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two table snapshots, returning ``rows_before``, ``rows_after`` and the new column values for each key.

    The ``outcome`` is ``added``, ``removed``, ``unchanged`` (one identical row on each side) or ``replaced``.
    """
    values = struct(*(name for name in after.columns if name not in keys))
    combined = before.select(*keys, values.alias("old")).unionByName(
        after.select(*keys, values.alias("new")), True
    )
    rows_before = count("old")
    rows_after = count("new")
    outcome = (
        when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .when(
            (rows_before + rows_after == 2) & (F.max("old") == F.max("new")),
            "unchanged",
        )
        .otherwise("replaced")
    )
    diff = combined.groupBy(*keys).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        outcome.alias("outcome"),
        F.max("new").alias("new"),
    )
    return diff.select(lit(table_name).alias("table_name"), "*", "new.*").drop("new")
