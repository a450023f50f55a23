"""Convert fetched responses to feed files, and feed files to raw rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from pumpledger.functions.casts import NO_PRICE, format_day, to_day
from pumpledger.functions.json_text import is_json_value
from pumpledger.schemas import PRICE_COLUMNS, RAW, REJECTED_FEEDS
from pumpledger.sources.documents import parse_documents, with_station
from pumpledger.sources.raw import load_time

_FEED_PATH_PATTERN = r"\A([^/]+)/(\d{4}_\d\d_\d\d)\.json\z"
_MIN_HTTP_ERROR_STATUS = 400


def feed_path(retailer: Column, feed_date: Column) -> Column:
    """Build the path of a retailer's daily feed, relative to the landing directory."""
    return concat(retailer, lit("/"), format_day(feed_date), lit(".json"))


def with_feed_path_columns(files: DataFrame) -> DataFrame:
    """Add ``retailer`` and ``feed_date`` parsed from ``file_path``. Both are null if the path is invalid."""
    feed_date = to_day(f"regexp_extract(file_path, r'{_FEED_PATH_PATTERN}', 2)")
    retailer = when(
        feed_date.isNotNull(), regexp_extract("file_path", _FEED_PATH_PATTERN, 1)
    )
    return files.withColumns({"retailer": retailer, "feed_date": feed_date})


def resolve_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate fetch attempts into one outcome per retailer and target date.

    If any attempt succeeded, ``reason`` is null and ``response_id`` and ``body`` come from the latest successful
    response, regardless of later failures. Otherwise ``reason`` says why the last attempt failed.
    """
    path = feed_path(col("retailer"), col("target_date"))
    reason = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") >= _MIN_HTTP_ERROR_STATUS, "error_status")
        .when(~is_json_value("body"), "not_json")
    )
    is_success = col("reason").isNull()
    attempt = struct(
        "response_id",
        col("http_status").alias("last_status"),
        "reason",
        when(is_success, col("body")).alias("body"),
    )
    return (
        responses.withColumn("reason", reason)
        .groupBy("retailer", "target_date")
        .agg(
            count("*").alias("attempts"),
            max_by(attempt, struct(is_success, "fetched_at", "response_id")).alias(
                "best"
            ),
        )
        .select(
            "retailer", "target_date", path.alias("file_path"), "attempts", "best.*"
        )
    )


def parse_feeds(files: DataFrame) -> DataFrame:
    """Parse feed files (``file_path``, ``body``), rejecting invalid paths as ``bad_path`` regardless of content."""
    feeds = with_feed_path_columns(parse_documents(files))
    return feeds.withColumn(
        "reason", when(col("feed_date").isNull(), "bad_path").otherwise(col("reason"))
    )


def rejected_feeds(feeds: DataFrame) -> DataFrame:
    """Return the parsed feeds that produce no station rows, with the rejection reason."""
    return feeds.where(col("reason").isNotNull()).select(*REJECTED_FEEDS.names)


def filter_valid_feeds(feeds: DataFrame) -> DataFrame:
    """Return the parsed feeds that produce at least one station row."""
    return feeds.where(col("reason").isNull())


def explode_station_entries(feeds: DataFrame) -> DataFrame:
    """Explode valid feeds into one row per ``entry``, with a 1-based ``entry_number``."""
    entries = filter_valid_feeds(feeds).select(
        "*", posexplode("entries").alias("position", "entry")
    )
    return entries.withColumn("entry_number", col("position") + 1).drop(
        "position", "entries", "body"
    )


def flatten_feeds(
    feeds: DataFrame, loaded_at: datetime | Column | None = None
) -> DataFrame:
    """Flatten feeds into one raw row per station entry, with its source ``file_path`` and ``entry_number``.

    The retailer in the path maps to ``brand``; the entry's own ``brand`` field maps to ``station_name``.
    """
    metadata_columns = {
        "extracted_date": format_day(col("feed_date")),
        "processed_at": load_time(loaded_at),
    }
    stations = with_station(
        explode_station_entries(feeds.withColumns(metadata_columns))
    )
    station = col("station")
    raw_columns = {
        "brand": col("retailer"),
        "station_name": station["brand"],
        **{name: station[name] for name in ("site_id", "address", "postcode")},
        **{name: station["location"][name] for name in ("latitude", "longitude")},
        **{
            name: coalesce(station["prices"][fuel], lit(NO_PRICE))
            for fuel, name in PRICE_COLUMNS.items()
        },
    }
    return stations.withColumns(raw_columns).select(
        *RAW.names, "file_path", "entry_number"
    )
