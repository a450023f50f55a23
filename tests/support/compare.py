"""Helpers for comparing results as multisets of rows, with each other or with their SQL specification."""

from collections.abc import Mapping

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame

from pumpledger.queries.catalog import build_specification_sql
from pumpledger.sources.dataset import TABLES
from tests.support.rows import make_arrow_table


def read_tables(data_dir: str) -> dict[str, pa.Table]:
    return {name: parquet.read_table(f"{data_dir}/{name}.parquet") for name in TABLES}


def run_sql(sql: str, tables: Mapping[str, pa.Table]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql).arrow())


def run_specification(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named SQL specification on the given input tables. Omitted tables default to empty."""
    return run_sql(
        build_specification_sql(name),
        {table: make_arrow_table(schema, ()) for table, schema in TABLES.items()}
        | tables,
    )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by all columns, with float columns as the last sort keys so rounding errors don't affect the order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def _columns_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> bool:
    if not pa.types.is_floating(left.type):
        return left.equals(right)
    nulls_match = left.is_null().equals(right.is_null())
    return nulls_match and np.allclose(
        left.drop_null(), right.drop_null(), rtol=1e-9, atol=1e-9
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    schemas = [
        [f"{column.name} {column.type}" for column in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    if all(map(_columns_match, actual.columns, expected.columns)):
        return
    for index in range(min(len(actual), len(expected)) + 1):
        actual_row = actual.slice(index, 1)
        expected_row = expected.slice(index, 1)
        if not all(map(_columns_match, actual_row.columns, expected_row.columns)):
            break
    count_summary = f"{len(actual)} rows against {len(expected)}"
    raise AssertionError(
        f"{count_summary}: got {actual_row.to_pylist()}, expected {expected_row.to_pylist()}"
    )
