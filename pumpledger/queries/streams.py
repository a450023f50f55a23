"""Streaming jobs, each run by replaying its input table in batches and stopping the query after every batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pumpledger.plans.warehouse import Warehouse
from pumpledger.queries.workspace import create_warehouse
from pumpledger.sources.dataset import Dataset
from pumpledger.streaming import feeds, live, marts, pushes
from pumpledger.streaming.replay import Replay


def stream_load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files as they land and return the raw table."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(data)
    for batch in Replay(data.files, "landed_at").deliveries():
        warehouse.landing.write(batch)
        feeds.start_feed_ingestion(warehouse).awaitTermination()
    return warehouse.raw.read()


def _run_raw_stream(
    data: Dataset, start: Callable[[Warehouse, DataFrame], StreamingQuery]
) -> Warehouse:
    warehouse = create_warehouse(data)
    Replay(data.table("raw_prices"), "processed_at").feed(
        lambda raw: start(warehouse, raw)
    )
    return warehouse


def stream_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension incrementally from a stream of raw rows."""
    return _run_raw_stream(
        Dataset(spark, data_dir), marts.start_stations
    ).stations.read()


def stream_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history incrementally from a stream of raw rows."""
    return _run_raw_stream(Dataset(spark, data_dir), marts.start_ledger).ledger.read()


def stream_daily_brand_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily retailer averages incrementally from a stream of raw rows."""
    return _run_raw_stream(
        Dataset(spark, data_dir), marts.start_averages
    ).daily_averages.read()


def _stream_pushes(
    data: Dataset, warehouse: Warehouse, *tables: live.LiveTable
) -> None:
    replay = Replay(data.table("feed_pushes"), "received_at")
    replay.feed(lambda stream: pushes.start_update_stream(warehouse, stream, tables))


def _build_live_table(
    data: Dataset, kind: Callable[..., live.LiveTable], *table_args: object
) -> DataFrame:
    warehouse = create_warehouse(data)
    live_table = kind(warehouse, *table_args)
    _stream_pushes(data, warehouse, live_table)
    return live_table.table.read()


def stream_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the push messages and return the log of cleaned price updates."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(data)
    _stream_pushes(data, warehouse)
    return warehouse.price_updates.read()


def stream_live_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pushed prices for each site."""
    return _build_live_table(Dataset(spark, data_dir), live.PriceBoard)


def stream_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pushed prices by hour, retailer and fuel, dropping updates that arrive more than a day late."""
    return _build_live_table(Dataset(spark, data_dir), live.HourlyPrices)


def stream_price_jumps(
    spark: SparkSession, data_dir: str, min_pence: float = 5
) -> DataFrame:
    """Return alerts for jumps in pushed prices, using ``min_pence`` as the threshold."""
    return _build_live_table(Dataset(spark, data_dir), live.PriceJumps, min_pence)


def stream_repricing_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each retailer's price updates into repricing waves."""
    return _build_live_table(Dataset(spark, data_dir), live.RepricingWaves)


def stream_undercut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price updates that a local competitor undercut within two hours."""
    data = Dataset(spark, data_dir)
    return _build_live_table(data, live.UndercutAlerts, data.table("stored_stations"))
