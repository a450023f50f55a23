"""The daily job: land responses, load the raw table, build the marts and run data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpledger.functions.calendar import date_literal
from pumpledger.plans.ingest import (
    active_retailers,
    files_of_day,
    land_responses,
    load_files,
)
from pumpledger.plans.marts import build_marts, run_mart_quality_gate, refresh_ledger
from pumpledger.plans.warehouse import Warehouse
from pumpledger.quality.checks import Check
from pumpledger.sources.table import BatchId

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """An idempotent pipeline run for one date, resumable after an interruption at any point.

    Each table commits the batch ID atomically with its rows, so recorded progress always matches the data
    and completed steps are never repeated. To deliberately reprocess a date, increment ``attempt``.
    """

    warehouse: Warehouse
    run_date: date
    responses: DataFrame
    retailers: DataFrame
    loaded_at: datetime | None = None
    attempt: int = 1
    checks: Sequence[Check] = ()

    @property
    def run_id(self) -> str:
        return f"daily-{self.run_date}-{self.attempt}"

    @property
    def batch(self) -> BatchId:
        return BatchId(self.run_id)

    def run(self) -> bool:
        """Run the remaining steps and return whether the checks passed. Bad feeds and failed checks cause no rollback."""
        if completed_steps := self.finished_steps():
            log.info(
                "Resuming %s, which has finished: %s",
                self.run_id,
                ", ".join(completed_steps),
            )
        self.land()
        self.load()
        self.build()
        return run_mart_quality_gate(self.warehouse, self.run_id, self.checks)

    def land(self) -> None:
        """Write the active retailers' responses for the run date to landing files."""
        if not self.warehouse.failed_fetches.has(self.batch):
            daily_responses = self.responses.where(
                col("target_date") == date_literal(self.run_date)
            )
            active_responses = daily_responses.join(
                active_retailers(self.retailers), "retailer", "left_semi"
            )
            land_responses(self.warehouse, active_responses, self.batch)

    def load(self) -> None:
        """Append the day's files to the raw table."""
        if not self.warehouse.raw.has(self.batch):
            files = files_of_day(self.warehouse, self.retailers, self.run_date)
            load_files(self.warehouse, files, self.loaded_at, self.batch)

    def build(self) -> None:
        """Merge and rebuild the marts, and refresh the ledger if it exists."""
        build_marts(self.warehouse, self.run_date, self.run_id)
        if self.warehouse.ledger.exists():
            refresh_ledger(self.warehouse, self.run_date)

    def finished_steps(self) -> list[str]:
        """Return the names of the steps this run has committed."""
        warehouse = self.warehouse
        is_loaded = warehouse.raw.has(self.batch)
        steps = {
            "land": warehouse.failed_fetches.has(self.batch),
            "load": is_loaded,
            "stations": warehouse.stations.has(self.batch),
            "periods": warehouse.periods.has(self.batch),
            "current_prices": warehouse.current_prices.has(self.batch),
            "daily_averages": is_loaded
            and not warehouse.raw.unseen_by(warehouse.daily_averages).partitions,
            "checks": warehouse.check_results.has(self.batch),
        }
        return [step for step, is_done in steps.items() if is_done]
