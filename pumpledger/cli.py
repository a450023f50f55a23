"""Keep a fuel price warehouse up to date, and report on it.

Each command runs as one Spark application, suitable for a scheduler. The exit status is 3 if data tests fail.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pumpledger import schemas
from pumpledger.plans import ingest, maintenance, marts, publication
from pumpledger.plans.daily import DailyRun
from pumpledger.plans.warehouse import Warehouse
from pumpledger.quality.checks import Check, parse_checks
from pumpledger.queries.catalog import get_all_queries
from pumpledger.session import build_session
from pumpledger.sources.database import RawDatabase
from pumpledger.sources.landing import LandingFolder
from pumpledger.streaming import feeds, live, pushes
from pumpledger.streaming.marts import start_averages, start_ledger, start_stations

CHECKS_FAILED = 3

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a warehouse with the given number of site buckets. Other commands default to eight."""
    Warehouse(spark, options.warehouse, options.site_buckets)


def daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land, load, build and test one or more days. Rerun the same command to resume an interrupted run."""
    warehouse = Warehouse(spark, options.warehouse)
    responses = spark.read.schema(schemas.FEED_RESPONSES).parquet(options.responses)
    retailers = spark.read.schema(schemas.RETAILERS).parquet(options.retailers)
    days = (options.date + timedelta(offset) for offset in range(options.days))
    settings = {"attempt": options.attempt, "checks": options.checks}
    passed = [
        DailyRun(warehouse, day, responses, retailers, **settings).run() for day in days
    ]
    return 0 if all(passed) else CHECKS_FAILED


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store fetched responses as one file per retailer and day."""
    responses = spark.read.schema(schemas.FEED_RESPONSES).parquet(options.responses)
    ingest.land_responses(Warehouse(spark, options.warehouse), responses)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append one day's landed files to the raw table, and report on each retailer."""
    retailers = spark.read.schema(schemas.RETAILERS).parquet(options.retailers)
    warehouse = Warehouse(spark, options.warehouse)
    _write_or_show(
        ingest.load_day(warehouse, retailers, options.date, options.target_date),
        options,
    )


def transfer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append one day of the raw table to the database at PUMPLEDGER_JDBC_URL."""
    RawDatabase.from_environment(spark).append(
        Warehouse(spark, options.warehouse).raw.for_day(options.date)
    )


def load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append each landed file atomically to the database at PUMPLEDGER_JDBC_URL."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = (
        LandingFolder(spark, options.landing) if options.landing else warehouse.landing
    )
    ingest.load_into_database(
        warehouse, landing.read(), RawDatabase.from_environment(spark)
    )


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge into the station dimension and price history, and rebuild current prices and daily averages."""
    raw = RawDatabase.from_environment(spark).read() if options.database else None
    marts.build_marts(
        Warehouse(spark, options.warehouse),
        options.date,
        options.run_id or uuid4().hex,
        raw,
    )


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a full refresh of the marts from all raw rows, and report the keys that changed."""
    report = marts.full_refresh(Warehouse(spark, options.warehouse), options.date)
    _write_or_show(report.where("outcome != 'unchanged'"), options)


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the views and marts to the session catalog, replacing the previously published version."""
    publication.publish(Warehouse(spark, options.warehouse), options.namespace)


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the data tests on the stored marts."""
    warehouse = Warehouse(spark, options.warehouse)
    run_id = f"check-{uuid4().hex}"
    passed = marts.run_mart_quality_gate(warehouse, run_id, options.checks)
    _write_or_show(marts.check_results(warehouse, run_id), options)
    return 0 if passed else CHECKS_FAILED


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create or refresh the ledger, the price history that always matches a full rebuild."""
    marts.refresh_ledger(Warehouse(spark, options.warehouse), options.date)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill historical landed files missing from the raw table, and update the ledger."""
    ingest.backfill(Warehouse(spark, options.warehouse), options.date)


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move old raw rows to the archive table."""
    maintenance.archive_old_rows(
        Warehouse(spark, options.warehouse), options.date, options.keep_days
    )


def tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small appends, and print the folders no longer referenced by any table."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in (*warehouse.tables().values(), warehouse.ledger.table):
        table.consolidate()
        for folder in table.retired_folders():
            print(folder)


def stream_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest each feed file exactly once as it lands."""
    feeds.start_feed_ingestion(
        Warehouse(spark, options.warehouse), options.every
    ).awaitTermination()


def stream_marts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the station dimension, ledger and daily averages from a stream of raw rows."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = spark.readStream.schema(schemas.RAW).parquet(options.inbox)
    running = [
        start(warehouse, raw, options.every)
        for start in (start_stations, start_ledger, start_averages)
    ]
    while running:
        running = [
            stream for stream in running if not stream.awaitTermination(timeout=1)
        ]


def stream_pushes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Log incoming push messages as price updates, and keep the live tables and alerts up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = [
        cls(warehouse)
        for cls in (
            live.PriceBoard,
            live.HourlyPrices,
            live.PriceJumps,
            live.RepricingWaves,
        )
    ]
    if warehouse.stations.exists():
        tables.append(live.UndercutAlerts(warehouse, warehouse.stations.read()))
    messages = spark.readStream.schema(schemas.FEED_PUSHES).parquet(options.inbox)
    pushes.start_update_stream(
        warehouse, messages, tables, options.every
    ).awaitTermination()


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and views of a warehouse."""
    marts.register_warehouse(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job or report on a folder of input tables."""
    _write_or_show(get_all_queries()[options.name](spark, options.data), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.format(options.format).options(header=True, escape='"').save(
            options.output
        )
    else:
        df.show(options.preview, truncate=False)


def _declared_checks(path: str) -> Sequence[Check]:
    return parse_checks(Path(path).read_text(encoding="utf-8"))


def _argument_specs() -> dict[str, dict]:
    return {
        "warehouse": {"help": "the folder that holds the landing area and the tables"},
        "name": {
            "choices": get_all_queries(),
            "metavar": "name",
            "help": "one of the names below",
        },
        "data": {"help": "a folder of input tables, each as <name>.parquet"},
        "statement": {"help": "a SELECT statement"},
        "namespace": {"help": "a database of the session's catalog"},
        "--site-buckets": {
            "type": int,
            "required": True,
            "help": "about one for each million sites",
        },
        "--checks": {
            "type": _declared_checks,
            "default": (),
            "help": "a TOML file of data tests (the standard eight)",
        },
        "--landing": {
            "help": "a landing area outside the warehouse, such as s3a://feeds"
        },
        "--responses": {"required": True, "help": "a Parquet table of fetch attempts"},
        "--retailers": {
            "required": True,
            "help": "a Parquet table of the configured feeds",
        },
        "--inbox": {"required": True, "help": "a folder in which Parquet files arrive"},
        "--date": {
            "type": date.fromisoformat,
            "default": datetime.now(UTC).date(),
            "help": "the run date (today)",
        },
        "--target-date": {
            "type": date.fromisoformat,
            "help": "load this day instead of the run date",
        },
        "--days": {
            "type": int,
            "default": 1,
            "help": "how many days to run, from the run date on (1)",
        },
        "--attempt": {
            "type": int,
            "default": 1,
            "help": "raise this to process a finished day again (1)",
        },
        "--run-id": {
            "help": "a retry under the same id skips the tables that are done"
        },
        "--database": {
            "action": "store_true",
            "help": "read the raw rows from PUMPLEDGER_JDBC_URL",
        },
        "--keep-days": {
            "type": int,
            "default": 30,
            "help": "the days that stay in the raw table (30)",
        },
        "--every": {
            "help": "keep running at this interval, such as '1 minute', instead of ending"
        },
        "--output": {
            "help": "write the whole result to this new folder instead of showing its start"
        },
        "--format": {
            "choices": ["parquet", "csv", "json"],
            "default": "parquet",
            "help": "of the output",
        },
        "--preview": {"type": int, "default": 20, "help": "how many rows to show (20)"},
    }


_OUTPUT_OPTIONS = ("--output", "--format", "--preview")
_COMMANDS: dict[Command, tuple[str, ...]] = {
    init: ("warehouse", "--site-buckets"),
    daily: (
        "warehouse",
        "--responses",
        "--retailers",
        "--date",
        "--days",
        "--attempt",
        "--checks",
    ),
    land: ("warehouse", "--responses"),
    load: ("warehouse", "--retailers", "--date", "--target-date", *_OUTPUT_OPTIONS),
    transfer: ("warehouse", "--date"),
    load_database: ("warehouse", "--landing"),
    build: ("warehouse", "--date", "--run-id", "--database"),
    rebuild: ("warehouse", "--date", *_OUTPUT_OPTIONS),
    check: ("warehouse", "--checks", *_OUTPUT_OPTIONS),
    publish: ("warehouse", "namespace"),
    refresh: ("warehouse", "--date"),
    backfill: ("warehouse", "--date"),
    archive: ("warehouse", "--date", "--keep-days"),
    tidy: ("warehouse",),
    stream_feeds: ("warehouse", "--every"),
    stream_marts: ("warehouse", "--inbox", "--every"),
    stream_pushes: ("warehouse", "--inbox", "--every"),
    sql: ("warehouse", "statement", *_OUTPUT_OPTIONS),
    query: ("name", "data", *_OUTPUT_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "pumpledger", description=__doc__, formatter_class=formatter
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    argument_specs = _argument_specs()
    for command, argument_names in _COMMANDS.items():
        name, summary = command.__name__.replace("_", "-"), command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, formatter_class=formatter
        )
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    commands.choices["query"].epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in get_all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active Spark session, or in a new one, and return the exit status."""
    options = _build_parser().parse_args(argv)
    return (
        options.command(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )
