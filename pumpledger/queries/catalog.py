"""Look up queries and their SQL specifications by name.

A specification is a reference implementation of a query in plain DuckDB SQL over the input tables, written for
clarity rather than speed. The tests compare the two results. A file in ``sql/`` may select from another by name.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from pumpledger.queries import (
    history,
    ingest,
    learning,
    marts,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("pumpledger.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, marts, history, quality, reports, learning, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_specification(name: str) -> bool:
    """Return whether a SQL file exists for the named query or shared CTE."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_specification_sql(name: str) -> str:
    """Build a self-contained statement from the named SQL file, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and has_specification(cte_name):
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
