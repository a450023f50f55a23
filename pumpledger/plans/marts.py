"""Building the marts from the raw table and running data quality checks on them."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pumpledger.functions.calendar import utc_midnight
from pumpledger.models.averages import daily_averages
from pumpledger.models.history import current_prices, price_periods
from pumpledger.models.staging import (
    flag_suspicious,
    price_series,
    price_snapshots,
    stage_prices,
)
from pumpledger.models.stations import station_dimension
from pumpledger.operators.merge import Source, newer_than, rows_since, upsert
from pumpledger.plans.maintenance import read_all_raw_rows, read_archived_rows
from pumpledger.plans.revision import merge_into
from pumpledger.plans.warehouse import Warehouse
from pumpledger.quality.checks import (
    MART_CHECKS,
    Check,
    run_checks,
    get_required_tables,
)
from pumpledger.quality.history import diff_by_key
from pumpledger.session import run_concurrently
from pumpledger.sources.raw import in_partitions
from pumpledger.sources.table import (
    UNDATED,
    AppendedRows,
    BatchId,
    Table,
    partition_by_day,
    partitions_for_months,
    partitions_named,
)

STAGED_VIEW = "staged_prices"
AUDIT_VIEW = "audited_prices"
PERIOD_KEY = ("site_id", "valid_from")

log = logging.getLogger(__name__)


def register_views(raw: DataFrame, **audit_thresholds: float) -> DataFrame:
    """Register the staging and audit temp views, and return the staged rows."""
    staged = stage_prices(raw)
    staged.createOrReplaceTempView(STAGED_VIEW)
    flag_suspicious(staged, **audit_thresholds).createOrReplaceTempView(AUDIT_VIEW)
    return staged


def register_warehouse(warehouse: Warehouse) -> None:
    """Register temp views over the current snapshots of the standard tables, ledger, and staging and audit data."""
    for name, table in {**warehouse.tables(), "ledger": warehouse.ledger}.items():
        table.read().createOrReplaceTempView(name)
    register_views(read_all_raw_rows(warehouse))


def merge_stations(table: Table, staged: Source, batch: BatchId | None = None) -> None:
    """Upsert station attributes loaded after the dimension's watermark, or build the dimension if it doesn't exist."""
    if not table.exists():
        table.replace(station_dimension(rows_since(staged)), batch=batch)
    elif not table.has(batch):
        changes = station_dimension(
            newer_than(staged, "loaded_at_utc", table.read(), col("last_updated_at"))
        )
        merge_into(table, changes, partial(upsert, keys=["site_id"]), batch)


def build_periods_after_watermark(
    existing_periods: DataFrame, staged: Source, run_date: date
) -> DataFrame:
    """Build periods using only the rows loaded after midnight UTC on the history's latest ``valid_from``."""
    new_rows = newer_than(
        staged, "loaded_at_utc", existing_periods, utc_midnight("valid_from")
    )
    return price_periods(price_snapshots(new_rows), run_date)


def merge_periods(
    table: Table, staged: Source, run_date: date, batch: BatchId | None = None
) -> None:
    """Upsert periods from recent loads into the history, or build the history if it doesn't exist.

    Only the months in which a new period starts are rewritten. The merge doesn't read earlier prices, so it never
    extends or closes an older period. Unlike ``PriceLedger``, it therefore drifts from a full rebuild.
    """
    if not table.exists():
        table.replace(
            price_periods(price_series(rows_since(staged)), run_date), batch=batch
        )
    elif not table.has(batch):
        merge_into(
            table,
            build_periods_after_watermark(table.read(), staged, run_date),
            partial(upsert, keys=PERIOD_KEY),
            batch,
        )


def replace_averages(
    table: Table, recomputed: DataFrame, appended: AppendedRows
) -> None:
    """Write the ``recomputed`` averages for dates with ``appended`` rows, preserving all other dates."""
    month_filter = partitions_for_months(appended.partitions)
    unchanged = table.read(month_filter).where(
        ~partition_by_day(col("extraction_date")).isin(*appended.partitions)
    )
    table.replace(recomputed.unionByName(unchanged), month_filter, appended.batch)


def refresh_averages(warehouse: Warehouse) -> None:
    """Recompute the daily averages only for dates with new raw rows. The result matches a full rebuild."""
    table = warehouse.daily_averages
    appended = warehouse.raw.unseen_by(table)
    if not appended.seen_version:
        table.replace(
            daily_averages(stage_prices(read_all_raw_rows(warehouse))),
            batch=appended.batch,
        )
    elif appended.partitions:
        start_date = min(
            map(date.fromisoformat, appended.partitions - {UNDATED}), default=date.max
        )
        raw = warehouse.raw.read(partitions_named(appended.partitions)).unionByName(
            read_archived_rows(warehouse, start_date)
        )
        replace_averages(
            table,
            daily_averages(stage_prices(raw.where(in_partitions(appended.partitions)))),
            appended,
        )


def build_marts(
    warehouse: Warehouse,
    run_date: date,
    run_id: str | None = None,
    raw: DataFrame | None = None,
) -> None:
    """Register the staging and audit views and update the four marts from ``raw`` or the warehouse's raw rows.

    Independent tables are built concurrently. A failure skips only its downstream tables, and is raised once
    the others finish. Each table records ``run_id`` (the run date by default), so a retry runs only the
    remaining steps; pass a different ID to build the same date again.
    """
    staged = register_views(read_all_raw_rows(warehouse) if raw is None else raw)
    batch = BatchId(run_id or str(run_date))

    def read_staged_since(start_date: date) -> DataFrame:
        return (
            stage_prices(read_all_raw_rows(warehouse, start_date))
            if raw is None
            else staged
        )

    def update_stations() -> None:
        merge_stations(warehouse.stations, read_staged_since, batch)

    def update_periods_and_current_prices() -> None:
        merge_periods(warehouse.periods, read_staged_since, run_date, batch)
        warehouse.current_prices.replace(
            current_prices(warehouse.periods.read()), batch=batch
        )

    def update_averages() -> None:
        if raw is None:
            refresh_averages(warehouse)
        else:
            warehouse.daily_averages.replace(daily_averages(staged), batch=batch)

    run_concurrently(
        warehouse.spark,
        update_periods_and_current_prices,
        update_stations,
        update_averages,
    )


def full_refresh(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Rebuild the four marts from all live and archived raw rows, and return a diff of stations and periods.

    No existing rows are retained, and later merges continue from the new tables. Each table is replaced atomically.
    """
    staged = stage_prices(read_all_raw_rows(warehouse))
    old_stations = warehouse.stations.read()
    old_periods = warehouse.periods.read()

    def rebuild_periods_and_current_prices() -> None:
        warehouse.periods.replace(price_periods(price_series(staged), run_date))
        warehouse.current_prices.replace(current_prices(warehouse.periods.read()))

    def rebuild_averages() -> None:
        table = warehouse.daily_averages
        source_batch = warehouse.raw.unseen_by(table).batch
        table.replace(
            daily_averages(staged),
            batch=None if table.has(source_batch) else source_batch,
        )

    rebuild_stations = partial(warehouse.stations.replace, station_dimension(staged))
    run_concurrently(
        warehouse.spark,
        rebuild_periods_and_current_prices,
        rebuild_stations,
        rebuild_averages,
    )
    diffs = (
        diff_by_key("stations", old_stations, warehouse.stations.read(), ["site_id"]),
        diff_by_key("periods", old_periods, warehouse.periods.read(), PERIOD_KEY),
    )
    summary_cols = ("rows_before", "rows_after", "outcome")
    detail_cols = ("price_e10_pence", "valid_to", "last_updated_at")
    return DataFrame.unionByName(*diffs, allowMissingColumns=True).select(
        "table_name", *PERIOD_KEY, *summary_cols, *detail_cols
    )


def refresh_ledger(warehouse: Warehouse, run_date: date) -> None:
    """Update the ledger as of ``run_date`` with the raw rows appended since its last refresh, including late rows."""
    appended = warehouse.raw.unseen_by(warehouse.ledger.table)
    raw = (
        appended.rows
        if appended.seen_version
        else appended.rows.unionByName(read_archived_rows(warehouse))
    )
    # Refresh even without new rows, since a different run date can open or close periods.
    warehouse.ledger.refresh(
        stage_prices(raw), run_date, appended.batch if appended.partitions else None
    )


def run_mart_quality_gate(
    warehouse: Warehouse,
    run_id: str,
    checks: Sequence[Check] = (),
    tables: Mapping[str, DataFrame] | None = None,
) -> bool:
    """Run all ``checks``, by default ``MART_CHECKS``, on the warehouse's tables or on ``tables``.

    Stores the results. Writes a success marker and returns ``True`` only if no check of severity ``error`` failed.
    """
    checks = checks or MART_CHECKS
    if tables is None:
        tables = {
            name: getattr(warehouse, name).read()
            for name in get_required_tables(checks)
        }
    warehouse.check_results.append(
        run_checks(checks, tables).withColumn("run_id", lit(run_id)), BatchId(run_id)
    )

    results = check_results(warehouse, run_id).collect()
    failure_counts = {row.check_name: row.failures for row in results}
    if failed_checks := {
        name: count for name, count in failure_counts.items() if count
    }:
        log.warning("Run %s failed checks: %s", run_id, failed_checks)
    if not all(row.gate_open for row in results):
        return False
    if not warehouse.successes.contains(run_id):
        warehouse.successes.create_text(
            run_id, json.dumps({"run_id": run_id, "checks": list(failure_counts)})
        )
    return True


def check_results(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the stored data quality check results for ``run_id``."""
    return warehouse.check_results.read().where(col("run_id") == run_id).drop("run_id")
