"""Strict casts for string columns, passed by name. Invalid input returns null and never raises.

Spark's built-in casts are too lenient: they accept ``NaN``, ``1d``, tabs, non-ASCII digits and ``2024-1-5``.
Each cast is therefore guarded by a regex for the allowed characters or format.
"""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

# Sentinel for a missing fuel price in the raw table.
NO_PRICE = "0"

_PLAIN_NUMBER_PATTERN = rf"\A[{digits} .+-]*\z"
_NUMBER_PATTERN = rf"\A[{digits} .eE+-]*\z"
_DAY_PATTERN = r"\A(?!0000)\d{4}_\d\d_\d\d\z"
_FEED_TIME_PATTERN = r"\A(\d\d)/(\d\d)/((?!0000)\d{4}) (\d\d:\d\d:\d\d)\z"


def coordinate_sql(column: str) -> str:
    """Build SQL that parses degrees as a finite double, without a range check."""
    number = f"CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({column} AS DOUBLE) END"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def price_sql(column: str) -> str:
    """Build SQL that parses a price in pence to three decimal places.

    Only the exact ``NO_PRICE`` sentinel marks a missing price: ``0.0`` is a price of zero.
    """
    # Rescaling a decimal such as 1e-99999999 takes minutes, so detect near-zero values as doubles first.
    is_near_zero = f"abs(try_cast({column} AS DOUBLE)) < 1e-4"
    return f"""
        try_cast(
            CASE WHEN {column} = '{NO_PRICE}' THEN NULL
                 WHEN {column} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {column}
                 WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN if({is_near_zero}, '0', {column})
            END AS DECIMAL(10, 3))"""


def day_sql(column: str) -> str:
    """Build SQL that parses a valid date in ``YYYY_MM_DD`` format."""
    return f"CASE WHEN {column} RLIKE r'{_DAY_PATTERN}' THEN try_cast(replace({column}, '_', '-') AS DATE) END"


def to_coordinate(column: str) -> Column:
    """Parse a coordinate column using :func:`coordinate_sql`."""
    return expr(coordinate_sql(column))


def to_price(column: str) -> Column:
    """Parse a price column using :func:`price_sql`."""
    return expr(price_sql(column))


def to_day(column: str) -> Column:
    """Parse a date column using :func:`day_sql`."""
    return expr(day_sql(column))


def format_day(day: Column) -> Column:
    """Format a date as ``YYYY_MM_DD``, the format used in file names and the raw table."""
    return translate(day.cast("string"), "-", "_")


def to_feed_time(column: str) -> Column:
    """Parse a valid UTC timestamp in ``DD/MM/YYYY hh:mm:ss`` format."""
    iso = f"regexp_replace({column}, r'{_FEED_TIME_PATTERN}', '$3-$2-$1T$4Z')"
    return expr(
        f"CASE WHEN {column} RLIKE r'{_FEED_TIME_PATTERN}' THEN try_cast({iso} AS TIMESTAMP_LTZ) END"
    )
