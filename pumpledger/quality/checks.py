"""Data quality checks: find rows or keys that violate a rule, and run user-defined check suites."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from pumpledger.models.quotes import HIGHEST_PRICE, LOWEST_PRICE

_CHECK_KINDS = ("not_null", "range", "reference", "unique", "unique_combination")
_SEVERITIES = ("error", "warn")


@dataclass(frozen=True)
class Check:
    """A named rule on one column of a table, or on several columns for ``unique_combination``.

    A ``range`` check has inclusive bounds ``low`` and ``high``, one of which may be omitted. A ``reference`` check
    requires values to exist in ``parent`` (``table.column``). Only ``error`` failures fail the quality gate.
    """

    name: str
    table: str
    kind: str
    columns: Sequence[str]
    severity: str = "error"
    low: float | None = None
    high: float | None = None
    parent: str = ""

    def __post_init__(self) -> None:
        column_count = 0 if isinstance(self.columns, str) else len(self.columns)
        requirements = {
            f"a kind out of {', '.join(_CHECK_KINDS)}": self.kind in _CHECK_KINDS,
            "the severity error or warn": self.severity in _SEVERITIES,
            "a list of one column": column_count == 1
            or (column_count > 1 and self.kind == "unique_combination"),
            "a low or high limit": self.kind != "range"
            or (self.low, self.high) != (None, None),
            "a parent written as table.column": self.kind != "reference"
            or "." in self.parent,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The check {self.name} needs {' and '.join(unmet)}.")


MART_CHECKS = (
    Check("periods_site_not_null", "periods", "not_null", ["site_id"]),
    Check("periods_from_not_null", "periods", "not_null", ["valid_from"]),
    Check("periods_e10_not_null", "periods", "not_null", ["price_e10_pence"]),
    Check(
        "periods_e10_range",
        "periods",
        "range",
        ["price_e10_pence"],
        low=LOWEST_PRICE,
        high=HIGHEST_PRICE,
    ),
    Check(
        "periods_site_known",
        "periods",
        "reference",
        ["site_id"],
        parent="stations.site_id",
    ),
    Check(
        "periods_key_unique", "periods", "unique_combination", ["site_id", "valid_from"]
    ),
    Check("stations_site_not_null", "stations", "not_null", ["site_id"]),
    Check("stations_site_unique", "stations", "unique", ["site_id"]),
)


def parse_checks(toml_text: str) -> Sequence[Check]:
    """Parse one check per TOML section, named after the section. Fall back to ``MART_CHECKS`` if there are none."""
    return [
        Check(name, **fields) for name, fields in tomllib.loads(toml_text).items()
    ] or MART_CHECKS


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.where(col(column).isNull())


def find_out_of_range_rows(
    df: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Return the rows outside the inclusive bounds, with ``breach`` set to ``low`` or ``high``. Nulls pass."""
    breach = when(col(column) < low, "low").otherwise("high")
    return df.where(_is_out_of_range(column, low, high)).withColumn("breach", breach)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, treating nulls as equal. A ``distinct_rows`` of 1 means exact duplicate rows."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.where(col("row_count") > 1)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Apply :func:`find_duplicate_keys` to one column, ignoring nulls (see :func:`find_null_rows`)."""
    return find_duplicate_keys(df.where(col(column).isNotNull()), [column])


def find_orphan_rows(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose non-null ``column`` has no match in ``parent_df``."""
    return df.where(col(column).isNotNull()).join(
        parent_df.select(column).distinct(), column, "left_anti"
    )


def get_required_tables(checks: Sequence[Check]) -> set[str]:
    """Return the names of the tables that the checks read."""
    return {
        name
        for check in checks
        for name in (check.table, check.parent.rpartition(".")[0])
        if name
    }


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with ``failures``, ``passed`` and ``gate_open`` (all ``error`` checks passed).

    ``failures`` counts rows, or keys for the two uniqueness checks. Row-level checks share one scan per table.
    """
    counts = [
        _count_key_failures(check, tables)
        for check in checks
        if _failure_condition(check) is None
    ]
    for table in dict.fromkeys(check.table for check in checks):
        counts.append(
            _count_row_failures(
                [check for check in checks if check.table == table], tables[table]
            )
        )
    results = (
        reduce(DataFrame.union, counts)
        .groupBy("check")
        .agg(
            F.sum("rows_checked").alias("rows_checked"),
            F.sum("failures").alias("failures"),
        )
        .select(
            "check.*",
            "rows_checked",
            "failures",
            (col("failures") == 0).alias("passed"),
        )
    )
    gate_open = bool_and(col("passed") | (col("severity") != "error"))
    summary = results.agg(
        collect_list(struct("*")).alias("results"), gate_open.alias("gate_open")
    )
    return summary.select(inline(sort_array("results")), "gate_open")


def _is_out_of_range(column: str, low: float | None, high: float | None) -> Column:
    """Test for out-of-range values. Spark sorts NaN above infinity, so NaN fails even without an upper bound."""
    return (col(column) < lit(low)) | (
        col(column) > lit(float("inf") if high is None else high)
    )


def _failure_condition(check: Check) -> Column | None:
    """Return the failure predicate for a row-level check, or None if the check compares rows."""
    if check.kind == "range":
        return _is_out_of_range(check.columns[0], check.low, check.high)
    return isnull(check.columns[0]) if check.kind == "not_null" else None


def _build_result_struct(
    check: Check, rows_checked: Column, failures: Column
) -> Column:
    metadata = {
        "check_name": check.name,
        "table_name": check.table,
        "severity": check.severity,
    }
    check_struct = struct(*(lit(value).alias(name) for name, value in metadata.items()))
    return struct(
        check_struct.alias("check"),
        rows_checked.alias("rows_checked"),
        failures.alias("failures"),
    )


def _count_row_failures(checks: Sequence[Check], df: DataFrame) -> DataFrame:
    conditions = (
        lit(False) if condition is None else condition
        for condition in map(_failure_condition, checks)
    )
    results = (
        _build_result_struct(check, count("*"), count_if(condition))
        for check, condition in zip(checks, conditions)
    )
    return df.agg(array(*results).alias("tallies")).select(inline("tallies"))


def _count_key_failures(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count uniqueness or reference failures. Keys are pre-aggregated, so a hot key doesn't skew the shuffle."""
    key = (
        struct(*check.columns)
        if check.kind == "unique_combination"
        else col(check.columns[0])
    )
    key_counts = (
        tables[check.table]
        .select(key.alias("key"))
        .where(col("key").isNotNull())
        .groupBy("key")
        .count()
    )
    if check.kind == "reference":
        parent_table, _, column = check.parent.rpartition(".")
        violations = find_orphan_rows(
            key_counts, tables[parent_table].select(col(column).alias("key")), "key"
        )
        failures = F.sum("count")
    else:
        violations = key_counts.where("count > 1")
        failures = count("*")
    return violations.agg(
        _build_result_struct(check, lit(0), coalesce(failures, lit(0))).alias("tally")
    ).select("tally.*")
