"""Date and timestamp conversions, in UTC regardless of the session time zone. Columns are passed by name."""

import json
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    from_json,
    lit,
    timestamp_seconds,
    unix_seconds,
)


def time_slot(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the tumbling window of ``duration`` containing a timestamp."""
    return floor(unix_seconds(timestamp_col) / duration.total_seconds())


def slot_start(timestamp_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` containing a timestamp."""
    return timestamp_seconds(
        time_slot(timestamp_col, duration) * int(duration.total_seconds())
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_midnight(date_col: str) -> Column:
    """Return the timestamp for 00:00 UTC on a date."""
    return expr(f"timestamp_seconds(unix_date({date_col}) * 86400L)")


def add_days_clamped(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping to ``date.min`` and ``date.max`` since feeds can contain extreme dates."""
    return day + timedelta(min(max(days, (date.min - day).days), (date.max - day).days))


def date_literal(day: date | None) -> Column:
    """Build a date literal. Unlike ``F.lit``, this supports the very early years found in mistyped dates."""
    return expr(f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)")


def date_array_literal(days: Iterable[date]) -> Column:
    """Build a sorted, deduplicated array column from any number of dates."""
    return from_json(
        lit(json.dumps(sorted({day.isoformat() for day in days}))), "array<date>"
    )
