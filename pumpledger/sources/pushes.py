"""Real-time push messages: small feed documents containing incremental price updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, when

from pumpledger.functions.casts import to_price
from pumpledger.models.quotes import unpivot_fuel_prices, is_plausible
from pumpledger.schemas import FUELS, PRICE_UPDATES
from pumpledger.sources.documents import parse_documents, with_station


def parse_pushes(pushes: DataFrame) -> DataFrame:
    """Parse push messages. ``reason`` is ``bad_time`` if an otherwise valid one has no parseable ``last_updated``."""
    timestamp_error = when(col("last_updated").isNull(), "bad_time")
    return parse_documents(pushes).withColumn(
        "reason", coalesce("reason", timestamp_error)
    )


def price_updates(parsed_pushes: DataFrame) -> DataFrame:
    """Return the highest plausible price per valid push, site and fuel.

    Redelivered messages are exact copies, so the aggregation also deduplicates them.
    """
    message_columns = ["push_id", "retailer", "received_at", "changed_at"]
    stations = (
        parsed_pushes.where(col("reason").isNull())
        .withColumnRenamed("last_updated", "changed_at")
        .select(*message_columns, explode("entries").alias("entry"))
        .transform(with_station)
        .select(*message_columns, "station.site_id", "station.prices.*")
        .where(col("site_id").isNotNull())
        .withColumns({fuel: to_price(fuel) for fuel in FUELS})
    )
    prices = unpivot_fuel_prices(
        stations, [*message_columns, "site_id"], {fuel: fuel for fuel in FUELS}
    )
    plausible_prices = prices.where(is_plausible(col("price")))
    updates = plausible_prices.groupBy(*message_columns, "site_id", "fuel").agg(
        F.max("price").alias("price")
    )
    return updates.select(*PRICE_UPDATES.names)
