"""Incremental table updates that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from pumpledger.session import stored
from pumpledger.sources.table import BatchId, Table


def merge_into(
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: BatchId | None,
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``."""
    if not table.has(batch_id):
        with stored(changes) as materialized_changes:
            partitions = table.partitions_of(materialized_changes)
            table.replace(
                merge_fn(table.read(partitions), materialized_changes),
                partitions,
                batch_id,
            )


def replace_rows(
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    batch_id: BatchId | None,
    cluster_by: Sequence[str] = (),
) -> None:
    """Replace the table's ``old_df`` rows with ``new_df``. The table must not contain duplicate rows.

    Rows present in both cancel out, so only partitions with a net insert or delete are rewritten. Rows with the
    same ``cluster_by`` values are co-located for better compression, so each group must be small.
    """
    columns = table.schema.names
    row_struct = struct(*columns)
    signed = old_df.select(*columns, lit(-1).alias("sign")).union(
        new_df.select(*columns, lit(1))
    )
    clustered = signed.repartition(*cluster_by) if cluster_by else signed
    net_changes = (
        clustered.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign != 0")
    )

    def apply_changes(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        deletes = changes.where("sign < 0").select(row_struct.alias("lost"))
        return existing_df.join(deletes, row_struct == col("lost"), "anti").union(
            changes.where("sign > 0").drop("sign")
        )

    merge_into(table, net_changes, apply_changes, batch_id)
