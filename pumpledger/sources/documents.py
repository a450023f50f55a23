"""Parsing for the JSON feed format shared by daily files and real-time pushes::

    {"last_updated": "DD/MM/YYYY hh:mm:ss",
     "stations": [{"site_id": "..", "brand": "..", "address": "..", "postcode": "..",
                   "location": {"latitude": 53.1, "longitude": -0.2}, "prices": {"E10": 141.9}}]}

Any field may be missing or have an unexpected type, so documents are parsed one nesting level at a time. This
avoids schema inference, preserves values as written, and keeps a malformed entry from affecting the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    struct,
    transform,
    when,
)

from pumpledger.functions.arrays import evaluate_once
from pumpledger.functions.casts import to_feed_time
from pumpledger.functions.json_text import (
    as_text,
    elements,
    is_json_object,
    get_member,
    members,
)
from pumpledger.schemas import FUELS


def parse_documents(df: DataFrame) -> DataFrame:
    """Parse each ``body``, adding ``last_updated``, ``entries`` (the stations as raw JSON values) and ``reason``.

    ``reason`` is null if there are entries; otherwise it is ``malformed``, ``no_stations``, ``not_a_list`` or
    ``empty``. The station list is read from the first key that matches ``stations`` case-insensitively.
    """
    extracted = (
        df.withColumn("members", when(is_json_object("body"), members(col("body"))))
        .selectExpr(
            "*",
            "get(filter(members, member -> lower(member.key) = 'stations'), 0).value AS listed",
            "get(filter(members, member -> member.key = 'last_updated'), 0).value AS updated",
        )
        .withColumns(
            {"updated": as_text(col("updated")), "entries": elements(col("listed"))}
        )
        .withColumn("last_updated", to_feed_time("updated"))
    )
    reason = expr("""
        CASE WHEN members IS NULL THEN 'malformed'
             WHEN listed IS NULL THEN 'no_stations'
             WHEN entries IS NULL THEN 'not_a_list'
             WHEN size(entries) = 0 THEN 'empty'
        END AS reason""")
    parsed = struct("last_updated", "entries", reason)
    # The generator blocks predicate pushdown. With a plain projection, each filter would parse the body again.
    return extracted.select(*df.columns, inline(array(parsed)))


def with_station(entries: DataFrame) -> DataFrame:
    """Add a ``station`` struct of the known ``entry`` fields as strings. Missing or malformed fields are null."""

    def extract_strings(pairs: Column, keys: Sequence[str]) -> list[Column]:
        return [
            evaluate_once(get_member(pairs, key), as_text).alias(key) for key in keys
        ]

    def extract_struct(pairs: Column, key: str, nested_keys: Sequence[str]) -> Column:
        return evaluate_once(
            evaluate_once(get_member(pairs, key), members),
            lambda nested: struct(*extract_strings(nested, nested_keys)),
        ).alias(key)

    def parse_station(pairs: Column) -> Column:
        scalar_fields = extract_strings(
            pairs, ("site_id", "brand", "address", "postcode")
        )
        return struct(
            *scalar_fields,
            extract_struct(pairs, "location", ("latitude", "longitude")),
            extract_struct(pairs, "prices", FUELS)
        )

    return entries.withColumn(
        "station", explode(transform(array(members(col("entry"))), parse_station))
    )
