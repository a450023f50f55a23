"""Replay a stored table through a streaming job."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from pumpledger.session import new_shared_temp_path
from pumpledger.sources.table import COMPRESSION

_MIN_ROWS_PER_FILE = 2_000


class Replay:
    """Splits stored rows into up to ``num_batches`` similarly sized batches, ordered by ``timestamp_col``, nulls last."""

    def __init__(self, df: DataFrame, timestamp_col: str, num_batches: int = 3):
        quantiles = [i / num_batches for i in range(1, num_batches)]
        bounds, row_count = df.select(
            percentile_approx(unix_micros(timestamp_col), quantiles, 100), count("*")
        ).first()
        self._rows = df
        self._time = timestamp_col
        self._bounds = sorted(set(bounds or ()))
        # Aim for one file per core in each batch, so that it can be read in parallel.
        self._file_rows = max(
            row_count
            // (num_batches * df.sparkSession.sparkContext.defaultParallelism),
            _MIN_ROWS_PER_FILE,
        )

    def deliveries(self) -> Iterator[DataFrame]:
        """Yield the batches in order. Every row appears in exactly one batch."""
        remaining_df = self._rows
        for bound in self._bounds:
            in_batch = col(self._time) <= timestamp_micros(lit(bound))
            yield remaining_df.where(in_batch)
            remaining_df = remaining_df.where(~in_batch | isnull(self._time))
        yield remaining_df

    def feed(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run the batches through a streaming query, which stops after each and resumes from its checkpoint."""
        spark = self._rows.sparkSession
        source_path = new_shared_temp_path(spark, "inbox")
        for batch_df in self.deliveries():
            writer = batch_df.write.option("maxRecordsPerFile", self._file_rows)
            writer.parquet(source_path, mode="append", compression=COMPRESSION)
            start_query(
                spark.readStream.schema(batch_df.schema).parquet(source_path)
            ).awaitTermination()
