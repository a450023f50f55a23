"""Helpers for building test rows and DataFrames."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pumpledger.models.staging import stage_prices
from pumpledger.schemas import RAW
from pumpledger.sources.dataset import TABLES

Rows = Iterable[Mapping | tuple]


def day(day_number: int) -> date:
    """Return the date of a test day. Day 1 is 20 January 2024, so longer series span month boundaries and a leap day."""
    return date(2024, 1, 19) + timedelta(day_number)


def day_name(day_number: int) -> str:
    return f"{day(day_number):%Y_%m_%d}"


def instant(day_number: int, hours: float = 9) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time(), UTC) + timedelta(
        hours=hours
    )


def make_raw_row(
    site_id: str | None,
    day_number: int,
    e10: object = "140.9",
    b7: object = "0",
    **overrides: object,
) -> dict:
    """Build a raw row for the given day, processed at 09:00 UTC that day by default."""
    prices = {
        "price_e10": str(e10),
        "price_b7": str(b7),
        "price_e5": "0",
        "price_sdv": "0",
    }
    load_metadata = {
        "brand": "Acme",
        "extracted_date": day_name(day_number),
        "processed_at": instant(day_number),
    }
    return {"site_id": site_id, **prices, **load_metadata, **overrides}


def make_feed_document(
    prices: Mapping[str, float], last_updated: datetime = instant(1)
) -> str:
    """Build a JSON feed document with the given E10 price for each site."""
    stations = [
        {"site_id": site_id, "prices": {"E10": price}}
        for site_id, price in prices.items()
    ]
    return json.dumps(
        {"last_updated": f"{last_updated:%d/%m/%Y %H:%M:%S}", "stations": stations}
    )


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def staged(spark: SparkSession, raw_rows: Rows) -> DataFrame:
    return stage_prices(make_df(spark, RAW, raw_rows))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    for name, rows in tables.items():
        parquet.write_table(
            make_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
