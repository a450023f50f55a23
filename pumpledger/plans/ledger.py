"""An incremental price history that handles new, late-arriving and revised rows and always matches a full rebuild."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from pumpledger.models.history import collapse_runs, flag_price_changes, period_end
from pumpledger.models.staging import SITE_KEYS, price_series
from pumpledger.operators.ranking import latest_per_step
from pumpledger.plans.revision import replace_rows
from pumpledger.schemas import DAY, INSTANT, PERIODS, PRICES, schema
from pumpledger.session import stored
from pumpledger.sources.table import (
    SUBPARTITION_SEPARATOR,
    OPEN,
    BatchId,
    Table,
    partition_by_month,
    with_subpartition,
    partitions_named,
    partitions_since,
)

_OBSERVATION_SCHEMA = schema(extraction_date=DAY, loaded_at_utc=INSTANT)
_LEDGER_SCHEMA = schema(
    PERIODS, sightings=ArrayType(_OBSERVATION_SCHEMA), next_run_from=DAY
)


class PriceLedger:
    """Price periods stored with enough metadata to be corrected without reading the raw table.

    Each period stores ``sightings`` (the date and load time of each snapshot) and ``next_run_from``, the start
    date of the site's next run of unchanged prices. A new row can only affect runs that weren't superseded
    before its date, so only those are exploded into snapshots and collapsed again. Runs are partitioned
    by site bucket and by the month in which they were superseded. A refresh reads each bucket back to its
    earliest new row, and rewrites only the partitions in which a period actually changes.
    """

    def __init__(self, spark: SparkSession, path: str, site_bucket: Column):
        is_open = col("valid_to").isNull() | col("next_run_from").isNull()
        time_partition = when(is_open, OPEN).otherwise(
            partition_by_month(col("next_run_from"))
        )
        self.table = Table(
            spark,
            path,
            _LEDGER_SCHEMA,
            with_subpartition(time_partition, site_bucket),
            ["site_id", "valid_from"],
        )
        self._site_bucket = site_bucket

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        """Return the price periods for all rows ingested so far."""
        return self.table.read().select(*PERIODS.names)

    def refresh(
        self,
        staged: DataFrame,
        run_date: date | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Merge staged rows for any dates into the ledger. Previously ingested rows have no effect.

        ``run_date`` determines which periods are open and defaults to the latest extraction date seen so far.
        """
        if self.table.has(batch):
            return
        new_snapshots = price_series(staged)
        if run_date and not self.exists():
            self.table.replace(_build_periods(new_snapshots, run_date), batch=batch)
            return

        with stored(new_snapshots) as snapshots:
            by_bucket = snapshots.groupBy(self._site_bucket)
            date_ranges = by_bucket.agg(
                F.min("extraction_date"), F.max("extraction_date")
            ).collect()
            min_date_by_bucket = {
                bucket: min_date for bucket, min_date, _ in date_ranges
            }
            run_date = run_date or max(
                [
                    self._last_day() or date.min,
                    *(max_date for *_, max_date in date_ranges),
                ]
            )
            if not self.exists():
                self.table.replace(_build_periods(snapshots, run_date), batch=batch)
                return

            def is_candidate_partition(name: str) -> bool:
                min_date = min_date_by_bucket.get(
                    name.partition(SUBPARTITION_SEPARATOR)[2], run_date
                )
                return partitions_since(min(min_date, run_date).replace(day=1))(name)

            with stored(
                _find_stale_periods(
                    self.table.read(is_candidate_partition), snapshots, run_date
                )
            ) as stale_periods:
                replace_rows(
                    self.table,
                    stale_periods,
                    _apply_snapshot_corrections(stale_periods, snapshots, run_date),
                    batch,
                    SITE_KEYS,
                )

    def _last_day(self) -> date | None:
        return (
            self.table.read(partitions_named([OPEN]))
            .agg(F.max(_last_seen_date()))
            .first()[0]
        )


def _last_seen_date() -> Column:
    return array_max("sightings.extraction_date")


def _build_periods(snapshots: DataFrame, run_date: date) -> DataFrame:
    observations = sort_array(collect_list(struct(*_OBSERVATION_SCHEMA.names)))
    periods = collapse_runs(
        flag_price_changes(snapshots),
        SITE_KEYS,
        run_date,
        sightings=observations,
        run=col("run_number"),
    )
    next_run_window = Window.partitionBy("site_id").orderBy("run").rangeBetween(1, 1)
    return periods.withColumn(
        "next_run_from", F.min("valid_from").over(next_run_window)
    ).drop("run")


def _find_stale_periods(
    periods: DataFrame, new_snapshots: DataFrame, run_date: date
) -> DataFrame:
    """Return the periods affected by ``new_snapshots`` (flagged ``is_affected``) or opened or closed by ``run_date``."""
    updated_sites = new_snapshots.groupBy(col("site_id").alias("touched_site")).agg(
        F.min("extraction_date").alias("first_new_day")
    )
    joined = periods.join(
        updated_sites, col("site_id").eqNullSafe(col("touched_site")), "left"
    )
    first_new_day = col("first_new_day")
    expected_valid_to = period_end(_last_seen_date(), run_date)
    is_affected = first_new_day.isNotNull() & (
        coalesce("next_run_from", first_new_day) >= first_new_day
    )
    stale_periods = joined.where(
        is_affected | ~expected_valid_to.eqNullSafe(col("valid_to"))
    )
    return stale_periods.select(*_LEDGER_SCHEMA.names, is_affected.alias("is_affected"))


def _apply_snapshot_corrections(
    stale_periods: DataFrame, new_snapshots: DataFrame, run_date: date
) -> DataFrame:
    """Recompute ``stale_periods`` with ``new_snapshots``. Each input has at most one snapshot per site and date."""
    price_cols = (col(f"{name}_pence").alias(name) for name in PRICES)
    existing_snapshots = stale_periods.where("is_affected").select(
        "site_id", *price_cols, inline("sightings")
    )
    end_date_updates = stale_periods.where("NOT is_affected").withColumn(
        "valid_to", period_end(_last_seen_date(), run_date)
    )
    snapshots = latest_per_step(
        existing_snapshots.unionByName(new_snapshots),
        SITE_KEYS,
        "extraction_date",
        "loaded_at_utc",
        PRICES,
    )
    return _build_periods(snapshots, run_date).unionByName(
        end_date_updates.select(*_LEDGER_SCHEMA.names)
    )
