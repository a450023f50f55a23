"""Spark-free reference implementations for results that have no single-statement SQL specification."""

import json
import re
from collections import Counter
from datetime import UTC, date, datetime, time, timedelta

import pandas as pd
import pyarrow as pa
from pyarrow import compute
from pyspark.sql.pandas.types import from_arrow_schema

from pumpledger.schemas import (
    BIGINT,
    DAY,
    DOUBLE,
    INT,
    PRICE_COLUMNS,
    RAW,
    TEXT,
    schema,
)
from tests.support.compare import run_sql, run_specification
from tests.support.rows import make_arrow_table

Tables = dict[str, pa.Table]


def _member(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return json.dumps(value) if isinstance(value, bool) else value


def _parse_feed_path(path: str) -> tuple[str, date] | None:
    match = re.fullmatch(r"([^/]+)/(\d{4}_\d\d_\d\d)\.json", path)
    try:
        return match and (match[1], date.fromisoformat(match[2].replace("_", "-")))
    except ValueError:
        return None


def parse_file_rows(
    path: str, body: str, loaded_at: datetime | None = None
) -> list[dict]:
    """Parse a feed file into raw rows with Python's JSON parser, preserving the original text of numbers."""
    try:
        feed = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return []
    station_lists = (
        [value for key, value in feed.items() if key.lower() == "stations"]
        if isinstance(feed, dict)
        else []
    )
    if not (
        _parse_feed_path(path) and station_lists and isinstance(station_lists[0], list)
    ):
        return []
    retailer, feed_date = _parse_feed_path(path)
    load_metadata = {
        "brand": retailer,
        "extracted_date": f"{feed_date:%Y_%m_%d}",
        "processed_at": loaded_at,
    }
    rows = []
    for entry in station_lists[0]:
        prices = {
            name: _member(entry, "prices", fuel) for fuel, name in PRICE_COLUMNS.items()
        }
        row = {name: "0" if price is None else price for name, price in prices.items()}
        row |= {
            name: _member(entry, name) for name in ("site_id", "address", "postcode")
        }
        row |= {
            name: _member(entry, "location", name) for name in ("latitude", "longitude")
        }
        rows.append({**load_metadata, **row, "station_name": _member(entry, "brand")})
    return rows


def _append_rows(raw: pa.Table, rows: list[dict]) -> pa.Table:
    return pa.concat_tables([raw, make_arrow_table(RAW, rows).cast(raw.schema)])


def _last_day(raw: pa.Table) -> date:
    return max(
        run_specification("feed_days", raw_prices=raw)["extraction_date"]
        .drop_null()
        .to_pylist()
    )


def _get_active_retailers(tables: Tables) -> list[str]:
    return [
        row["retailer"] for row in tables["retailers"].to_pylist() if row["is_active"]
    ]


def loaded_feeds(tables: Tables) -> pa.Table:
    """Return the raw rows parsed from all feed files, without ``processed_at``."""
    rows = [
        row
        for file in tables["feed_files"].to_pylist()
        for row in parse_file_rows(file["file_path"], file["body"])
    ]
    return make_arrow_table(RAW, rows).drop_columns("processed_at")


def load_run_day(tables: Tables) -> pa.Table:
    run_date = _last_day(tables["raw_prices"]) + timedelta(1)
    body_by_path = {
        file["file_path"]: file["body"] for file in tables["feed_files"].to_pylist()
    }
    existing_counts = Counter(tables["raw_prices"]["brand"].to_pylist())
    report = []
    for retailer in _get_active_retailers(tables):
        path = f"{retailer}/{run_date:%Y_%m_%d}.json"
        row_count = len(parse_file_rows(path, body_by_path.get(path, "")))
        outcome = (
            "loaded" if row_count else "rejected" if path in body_by_path else "missing"
        )
        report += [
            (
                run,
                retailer,
                run_date,
                outcome,
                row_count,
                existing_counts[retailer] + run * row_count,
            )
            for run in (1, 2)
        ]
    output_schema = schema(
        run_number=INT,
        retailer=TEXT,
        run_day=DAY,
        outcome=TEXT,
        rows_appended=BIGINT,
        rows_after=BIGINT,
    )
    return make_arrow_table(output_schema, report)


def backfill_feeds(tables: Tables) -> pa.Table:
    raw = tables["raw_prices"]
    loaded_keys = set(zip(raw["brand"].to_pylist(), raw["extracted_date"].to_pylist()))
    last_day = _last_day(raw)
    backfill_rows = [
        row
        for file in tables["feed_files"].to_pylist()
        for row in parse_file_rows(file["file_path"], file["body"], file["landed_at"])
        if (row["brand"], row["extracted_date"]) not in loaded_keys
        and row["extracted_date"] <= f"{last_day:%Y_%m_%d}"
    ]
    return run_specification(
        "price_periods", raw_prices=_append_rows(raw, backfill_rows)
    )


def _run_history_specification(
    name: str, raw: pa.Table, run_date: date, **tables: pa.Table
) -> pa.Table:
    """Run a history specification, injecting ``run_date`` through a sentinel row that is excluded from the result."""
    sentinel_row = {
        "brand": "-",
        "site_id": "run date",
        "extracted_date": f"{run_date:%Y_%m_%d}",
    }
    periods = run_specification(
        name, raw_prices=_append_rows(raw, [sentinel_row]), **tables
    )
    return run_sql(
        "FROM periods WHERE site_id IS DISTINCT FROM 'run date'", {"periods": periods}
    )


def period_drift_report(tables: Tables) -> pa.Table:
    raw = tables["raw_prices"]
    last_day = _last_day(raw)
    previous_raw = raw.filter(
        compute.field("processed_at") < datetime.combine(last_day, time(), UTC)
    )
    stored_periods = _run_history_specification(
        "price_periods", previous_raw, last_day - timedelta(1)
    )
    histories = {
        "merged": run_specification(
            "price_periods_merge", raw_prices=raw, stored_periods=stored_periods
        ),
        "rebuilt": run_specification("price_periods", raw_prices=raw),
    }
    diff_sql = """
        SELECT site_id, valid_from,
               CASE WHEN r.site_id IS NULL THEN 'extra' WHEN m.site_id IS NULL THEN 'missing'
                    ELSE 'different' END AS drift,
               m.valid_to AS merged_valid_to, r.valid_to AS rebuilt_valid_to
        FROM (FROM merged EXCEPT FROM rebuilt) m
        FULL JOIN (FROM rebuilt EXCEPT FROM merged) r USING (site_id, valid_from)
        WHERE site_id IS NOT NULL"""
    return run_sql(diff_sql, histories)


def _get_fetch_dates(tables: Tables) -> list[date]:
    return sorted(set(tables["feed_responses"]["target_date"].to_pylist()))


def brand_price_effects(tables: Tables) -> pa.Table:
    quotes = (
        run_specification("fuel_quotes", **tables)
        .to_pandas()
        .dropna(subset="district")
        .astype({"price": float})
    )
    rows = []
    for fuel, group in quotes.rename(columns={"retailer_brand": "retailer"}).groupby(
        "fuel"
    ):
        demeaned_price = group["price"] - group.groupby("extraction_date")[
            "price"
        ].transform("mean")
        effects = {"district": pd.Series(0.0, group.index)}
        for factor, other_factor in [
            ("retailer", "district"),
            ("district", "retailer"),
        ] * 10:
            effects[factor] = (
                (demeaned_price - effects[other_factor])
                .groupby(group[factor])
                .transform("mean")
            )
        for factor, effect in effects.items():
            for level, level_effects in effect.groupby(group[factor]):
                rows.append(
                    (
                        fuel,
                        factor,
                        level,
                        len(level_effects),
                        level_effects.iloc[0] + group["price"].mean(),
                    )
                )
    output_schema = schema(
        fuel=TEXT,
        factor=TEXT,
        factor_value=TEXT,
        quote_count=BIGINT,
        adjusted_price=DOUBLE,
    )
    return make_arrow_table(output_schema, rows)


def publish_marts(tables: Tables) -> pa.Table:
    views = dict.fromkeys(("stage_prices", "audit_suspicious_prices"), "view")
    marts = dict.fromkeys(
        (
            "station_dimension",
            "price_periods",
            "current_prices",
            "daily_brand_averages",
        ),
        "table",
    )
    rows = []
    for name, kind in (views | marts).items():
        relation = run_specification(name, **tables)
        for position, column in enumerate(from_arrow_schema(relation.schema), start=1):
            null_count = relation[column.name].null_count
            rows.append(
                (
                    name,
                    column.name,
                    kind,
                    position,
                    column.dataType.simpleString(),
                    len(relation),
                    null_count,
                )
            )
    identifier_schema = schema(
        relation_name=TEXT, column_name=TEXT, kind=TEXT, column_number=INT
    )
    return make_arrow_table(
        schema(identifier_schema, data_type=TEXT, row_count=BIGINT, null_count=BIGINT),
        rows,
    )
