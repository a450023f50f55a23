"""Data quality checks on the stored marts, and audits of the upstream data."""

from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pumpledger.functions.fields import optional_field
from pumpledger.models.quotes import HIGHEST_PRICE, LOWEST_PRICE
from pumpledger.models.stations import station_dimension
from pumpledger.plans import maintenance, marts
from pumpledger.quality import checks, feeds, history, prices, raw, stations
from pumpledger.queries.workspace import create_warehouse
from pumpledger.sources.dataset import Dataset
from pumpledger.sources.feeds import parse_feeds
from pumpledger.sources.pushes import parse_pushes, price_updates

_INPUT_CHECKS = Path(__file__).with_name("input_checks.toml")
_STORED_MARTS = {"periods": "stored_periods", "stations": "stored_stations"}
_REQUIRED_COLUMNS = {
    "stored_periods": ("site_id", "valid_from", "price_e10_pence"),
    "stored_stations": ("site_id",),
}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight data quality checks on ``stored_periods`` and ``stored_stations``."""
    warehouse = create_warehouse(
        Dataset(spark, data_dir), periods="stored_periods", stations="stored_stations"
    )
    marts.run_mart_quality_gate(warehouse, "gate")
    return marts.check_results(warehouse, "gate").select(
        "check_name", "failures", "passed", "gate_open"
    )


def declared_checks(
    spark: SparkSession, data_dir: str, declaration: Path = _INPUT_CHECKS
) -> DataFrame:
    """Run the input table checks declared in a TOML file. Only error-severity checks can fail the quality gate."""
    data = Dataset(spark, data_dir)
    parsed_checks = checks.parse_checks(declaration.read_text(encoding="utf-8"))
    warehouse = create_warehouse(data)
    tables = {
        name: data.table(_STORED_MARTS.get(name, name))
        for name in checks.get_required_tables(parsed_checks)
    }
    marts.run_mart_quality_gate(warehouse, "declared", parsed_checks, tables)
    return marts.check_results(warehouse, "declared")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null value in a required column of the stored marts."""
    data, violations = Dataset(spark, data_dir), []
    for table, columns in _REQUIRED_COLUMNS.items():
        df = data.table(table)
        key_columns = [
            "site_id",
            optional_field(df, "valid_from", "date").alias("valid_from"),
        ]
        for column in columns:
            label_columns = [
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
            ]
            violations.append(
                checks.find_null_rows(df, column).select(*label_columns, *key_columns)
            )
    return reduce(DataFrame.unionByName, violations)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate period keys and station ids."""
    data = Dataset(spark, data_dir)
    duplicate_periods = checks.find_duplicate_keys(
        data.table("stored_periods"), marts.PERIOD_KEY
    )
    duplicate_sites = checks.find_duplicate_values(
        data.table("stored_stations"), "site_id"
    )
    return duplicate_periods.select(
        lit("stored_periods").alias("table_name"), "*"
    ).unionByName(
        duplicate_sites.withColumn("table_name", lit("stored_stations")),
        allowMissingColumns=True,
    )


def check_orphan_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored periods whose site is missing from the station dimension."""
    data = Dataset(spark, data_dir)
    orphans = checks.find_orphan_rows(
        data.table("stored_periods"), data.table("stored_stations"), "site_id"
    )
    return orphans.select("site_id", "valid_from", "valid_to")


def check_price_range(
    spark: SparkSession,
    data_dir: str,
    low: float = LOWEST_PRICE,
    high: float = HIGHEST_PRICE,
) -> DataFrame:
    """Return stored periods with an out-of-range E10 price."""
    violations = checks.find_out_of_range_rows(
        Dataset(spark, data_dir).table("stored_periods"), "price_e10_pence", low, high
    )
    return violations.select("site_id", "valid_from", "price_e10_pence", "breach")


def period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of stored periods that overlap for the same site."""
    return history.find_overlapping_periods(
        Dataset(spark, data_dir).table("stored_periods")
    )


def repair_stored_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix duplicate keys, stale open periods and overlaps in ``stored_periods``, then write and return the result."""
    return maintenance.repair_periods(
        create_warehouse(Dataset(spark, data_dir), periods="stored_periods")
    ).read()


def stage_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with values that fail to cast, and count the occurrences of each such value."""
    data = Dataset(spark, data_dir)
    return raw.count_cast_failures(
        maintenance.quarantine_uncastable_rows(
            create_warehouse(data), data.table("raw_prices")
        ).read()
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw table."""
    return raw.profile_columns(Dataset(spark, data_dir).raw)


def load_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, duplicates and lateness of each load batch."""
    return raw.summarize_load_batches(Dataset(spark, data_dir).raw)


def fuel_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a usable price for each fuel in each feed delivery."""
    return raw.summarize_fuel_availability(Dataset(spark, data_dir).raw)


def site_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site ids used by more than one retailer."""
    return raw.find_site_id_collisions(Dataset(spark, data_dir).staged)


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Return prices that are market outliers for their day and fuel."""
    return prices.find_price_outliers(Dataset(spark, data_dir).prices, factor)


def price_unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices reported in pounds or tenths of a penny, with their corrected values."""
    return prices.find_unit_errors(Dataset(spark, data_dir).prices)


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose coordinates are missing, swapped, invalid or far from their postcode district."""
    return stations.find_misplaced_stations(
        station_dimension(Dataset(spark, data_dir).staged)
    )


def reconcile_pushes_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily price with the latest real-time update before that morning's fetch."""
    data = Dataset(spark, data_dir)
    updates = price_updates(parse_pushes(data.table("feed_pushes")))
    return prices.reconcile_with_updates(data.quotes(), updates)


def feed_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed values that exceed the column length limits of a database's raw table."""
    return feeds.length_violations(parse_feeds(Dataset(spark, data_dir).files))


def feed_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each feed document as of the date it was fetched for."""
    return feeds.staleness(parse_feeds(Dataset(spark, data_dir).files))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each retailer's feed, and when they were seen."""
    return feeds.schema_drift(Dataset(spark, data_dir).files)


def feed_all_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices of every fuel grade in the landed files."""
    return feeds.all_grades(Dataset(spark, data_dir).files)


def feed_status(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Classify each retailer's feed as healthy, blocked, failing, silent, paused or not configured."""
    data = Dataset(spark, data_dir)
    return feeds.feed_status(
        *map(data.table, ("retailers", "feed_responses", "raw_prices")), run_date
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which an active retailer has no raw rows."""
    data = Dataset(spark, data_dir)
    return feeds.coverage_gaps(
        data.table("retailers"), data.table("raw_prices"), data.table("feed_files")
    )


def reconcile_files_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with mismatches between a landed file and the loaded raw rows."""
    data = Dataset(spark, data_dir)
    return feeds.reconcile_with_raw(parse_feeds(data.files), data.table("raw_prices"))
