"""Publish the views and marts to the Spark catalog for consumers that don't use this library.

Marts are published as plain Parquet tables and views as plain SQL, so they live as long as the catalog does:
configure a metastore to persist them. Each relation is swapped with a single catalog statement after its new
data is fully written, so a failed publish never leaves a relation partially updated.
"""

from __future__ import annotations

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from pumpledger.models.staging import STAGED_COLUMNS_SQL, suspicious_sql
from pumpledger.plans.maintenance import get_raw_locations
from pumpledger.plans.warehouse import Warehouse
from pumpledger.schemas import RAW
from pumpledger.session import run_concurrently
from pumpledger.sources.folder import Folder

# Maps each published table name to its warehouse mart.
TABLES = {
    "station_dimension": "stations",
    "price_periods": "periods",
    "current_prices": "current_prices",
    "daily_brand_averages": "daily_averages",
}
VIEWS = ("stage_prices", "audit_suspicious_prices")
_RAW_FILES = "raw_files"


def publish(warehouse: Warehouse, namespace: str) -> None:
    """Publish the current state of the warehouse to the catalog ``namespace``."""
    spark, edition = warehouse.spark, uuid4().hex
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(_get_publish_location(warehouse))}"
    )
    table_tasks = (
        partial(_publish_table, warehouse, namespace, edition, name) for name in TABLES
    )
    run_concurrently(
        spark, partial(_publish_views, warehouse, namespace, edition), *table_tasks
    )


def describe_published(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the position, data type, null count and row count for each column of the published relations."""

    def describe_relation(name: str) -> DataFrame:
        relation = _quote_identifier(namespace, name)
        df = spark.table(relation)
        is_view = spark.catalog.getTable(relation).tableType == "VIEW"
        column_stats = (
            struct(
                lit(name).alias("relation_name"),
                lit(column).alias("column_name"),
                lit("view" if is_view else "table").alias("kind"),
                lit(position).alias("column_number"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return reduce(DataFrame.union, map(describe_relation, (*VIEWS, *TABLES)))


def _publish_table(
    warehouse: Warehouse, namespace: str, edition: str, name: str
) -> None:
    spark = warehouse.spark
    table = _quote_identifier(namespace, name)
    df = warehouse.tables()[TABLES[name]].read()
    location = f"{_get_publish_location(warehouse)}/{name}/{edition}"
    df.write.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
    else:
        spark.sql(
            f"CREATE TABLE {table} USING parquet LOCATION {_quote_literal(location)}"
        )


def _publish_views(warehouse: Warehouse, namespace: str, edition: str) -> None:
    """Register the raw directories as table partitions to avoid copying them, and point the views at ``edition``."""
    spark = warehouse.spark
    raw_table = _quote_identifier(namespace, _RAW_FILES)
    staging_view, audit_view = (_quote_identifier(namespace, name) for name in VIEWS)
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {raw_table} ({RAW.toDDL()}, edition STRING, folder INT) USING parquet
        PARTITIONED BY (edition, folder) LOCATION {_quote_literal(_get_publish_location(warehouse) + "/" + _RAW_FILES)}"""
    )
    existing_partitions = spark.sql(f"SHOW PARTITIONS {raw_table}").collect()
    old_specs = [
        _partition_spec(*(part.partition("=")[2] for part in row.partition.split("/")))
        for row in existing_partitions
    ]

    folders = (
        _ensure_directory_location(warehouse, location)
        for location in get_raw_locations(warehouse)
    )
    if new_specs := [
        f"{_partition_spec(edition, index)} LOCATION {_quote_literal(folder)}"
        for index, folder in enumerate(folders)
    ]:
        spark.sql(f"ALTER TABLE {raw_table} ADD {' '.join(new_specs)}")
    _create_or_alter_view(
        spark,
        staging_view,
        f"SELECT {', '.join(STAGED_COLUMNS_SQL)} FROM {raw_table} WHERE edition = '{edition}'",
    )
    _create_or_alter_view(
        spark, audit_view, f"SELECT *, {suspicious_sql()} FROM {staging_view}"
    )
    # The table is external, so dropping the old partitions removes only metadata, not files.
    if old_specs:
        spark.sql(f"ALTER TABLE {raw_table} DROP {', '.join(old_specs)}")


def _ensure_directory_location(warehouse: Warehouse, location: str) -> str:
    """Return a directory for ``location``, copying a single file because it can't be a partition location."""
    if not Folder(warehouse.spark, location).is_file():
        return location
    copy_location = f"{_get_publish_location(warehouse)}/adopted/{uuid4().hex}"
    warehouse.spark.read.schema(RAW).parquet(location).write.parquet(copy_location)
    return copy_location


def _partition_spec(edition: str, folder_index: int | str) -> str:
    return (
        f"PARTITION (edition = {_quote_literal(edition)}, folder = {int(folder_index)})"
    )


def _create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create the view or alter it in place. Replacing it would drop it first, making it briefly unavailable."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _get_publish_location(warehouse: Warehouse) -> str:
    return Folder(warehouse.spark, f"{warehouse.path}/published").location


def _quote_identifier(namespace: str, *name: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in (*namespace.split("."), *name)
    )


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
