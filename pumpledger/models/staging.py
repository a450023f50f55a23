"""The typed staging view of the raw table, and the deduplicated daily site snapshots used to build histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, nullifzero

from pumpledger.functions.casts import coordinate_sql, day_sql, price_sql
from pumpledger.operators.ranking import latest_per_key, latest_series
from pumpledger.schemas import PRICES

SITE_KEYS = ("site_id",)
# SQL expression builders for the raw string columns that need parsing.
COLUMN_PARSERS = {
    "latitude": coordinate_sql,
    "longitude": coordinate_sql,
    **dict.fromkeys(PRICES, price_sql),
    "extracted_date": day_sql,
}
_COLUMN_RENAMES = {
    "brand": "retailer_brand",
    "extracted_date": "extraction_date",
    "processed_at": "loaded_at_utc",
}
STAGED_COLUMNS_SQL = [
    f"{COLUMN_PARSERS.get(name, str)(name)} AS {_COLUMN_RENAMES.get(name, name)}"
    for name in (
        "site_id",
        "brand",
        "station_name",
        "address",
        "postcode",
        *COLUMN_PARSERS,
        "processed_at",
    )
]


def stage_prices(raw: DataFrame, numeric_zero_is_null: bool = False) -> DataFrame:
    """Cast raw rows to the staging schema. Text is unchanged, unparseable values become null and no rows are dropped.

    The price ``0`` is treated as null. With ``numeric_zero_is_null``, so is any other representation of zero.
    """
    staged = raw.selectExpr(*STAGED_COLUMNS_SQL)
    return (
        staged.withColumns({name: nullifzero(name) for name in PRICES})
        if numeric_zero_is_null
        else staged
    )


def suspicious_sql(low: float = 100, high: float = 250) -> str:
    """Build the SQL for ``is_suspicious_price``, which flags non-null E10 prices outside ``[low, high]`` pence."""
    return f"coalesce(price_e10 NOT BETWEEN {low} AND {high}, false) AS is_suspicious_price"


def flag_suspicious(
    staged: DataFrame, low: float = 100, high: float = 250
) -> DataFrame:
    """Add the ``is_suspicious_price`` column defined by :func:`suspicious_sql`."""
    return staged.selectExpr("*", suspicious_sql(low, high))


def filter_with_date(staged: DataFrame) -> DataFrame:
    """Keep rows with a successfully parsed extraction date."""
    # The generator blocks predicate pushdown, which would duplicate the date parsing in the filter.
    parsed_once = staged.withColumn(
        "extraction_date", expr("explode(array(extraction_date))")
    )
    return parsed_once.where("extraction_date IS NOT NULL")


def filter_with_site_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null site id."""
    return df.where(col("site_id").isNotNull())


def daily_snapshots(staged: DataFrame) -> DataFrame:
    """Deduplicate to the most recently loaded row per site and day, so that reruns supersede earlier loads."""
    return _get_latest_loads(
        staged, SITE_KEYS, [*PRICES, "retailer_brand", "postcode"]
    ).select(
        "site_id",
        "extraction_date",
        "retailer_brand",
        "postcode",
        *PRICES,
        "loaded_at_utc",
    )


def price_snapshots(staged: DataFrame, station: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Return daily snapshots pruned to the price data that histories need, reducing scan and shuffle size."""
    return _get_latest_loads(staged, station, PRICES)


def price_series(staged: DataFrame) -> DataFrame:
    """Return the rows of :func:`price_snapshots` partitioned by site, for downstream per-site processing."""
    loads = filter_with_date(staged).select(
        "site_id", "extraction_date", *PRICES, "loaded_at_utc"
    )
    return latest_series(loads, "site_id", "extraction_date", "loaded_at_utc", PRICES)


def _get_latest_loads(
    staged: DataFrame, station: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    keys = [*station, "extraction_date"]
    return latest_per_key(
        filter_with_date(staged).select(*keys, *columns, "loaded_at_utc"),
        keys,
        "loaded_at_utc",
        columns,
    )
