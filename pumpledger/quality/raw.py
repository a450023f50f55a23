"""Audits of the raw table: load history, column profiles and cast failures."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    map_from_entries,
    row_number,
    struct,
    trim,
    when,
)

from pumpledger.functions.calendar import utc_day
from pumpledger.functions.casts import NO_PRICE, to_day, to_price
from pumpledger.functions.money import decimal_mean
from pumpledger.models.quotes import unpivot_fuel_prices
from pumpledger.models.staging import COLUMN_PARSERS, filter_with_site_id
from pumpledger.schemas import MEAN_PENCE, PRICES, RAW, RAW_TEXT_LIMITS


def find_uncastable_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail a staging cast, with a ``failures`` map of column name to raw value."""

    def cast_fails(name: str) -> Column:
        has_value = col(name) != NO_PRICE if name in PRICES else isnotnull(name)
        return has_value & expr(COLUMN_PARSERS[name](name)).isNull()

    failures = (
        when(cast_fails(name), struct(lit(name).alias("key"), col(name).alias("value")))
        for name in COLUMN_PARSERS
    )
    uncastable_rows = raw.where(reduce(or_, map(cast_fails, COLUMN_PARSERS)))
    return uncastable_rows.withColumn(
        "failures", map_from_entries(array_compact(array(*failures)))
    )


def count_cast_failures(uncastable_rows: DataFrame) -> DataFrame:
    """Count the affected rows and sites per retailer, column and uncastable value."""
    values = uncastable_rows.select(
        "brand", "site_id", explode("failures").alias("column_name", "raw_value")
    )
    return values.groupBy("brand", "column_name", "raw_value").agg(
        F.count("*").alias("row_count"), count_distinct("site_id").alias("site_count")
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each string column: null and blank counts, exact cardinality, max length and most frequent value."""
    columns = list(RAW_TEXT_LIMITS)
    value, count = col("value"), col("count")
    value_counts = (
        raw.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # An uncounted placeholder row per column keeps all twelve in the profile even if the table is empty.
    placeholders = raw.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name")
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(lit(True)).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def summarize_load_batches(raw: DataFrame) -> DataFrame:
    """Return one row per retailer, feed date and load time. A ``load_number`` above 1 indicates a rerun."""
    batch_keys = ["brand", "extracted_date", "processed_at"]
    row_counts = raw.groupBy(*RAW.names).count()
    batches = row_counts.groupBy(*batch_keys).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        count_distinct("site_id").alias("site_count"),
    )
    feed_window = Window.partitionBy("brand", "extracted_date").orderBy(
        asc_nulls_last("processed_at")
    )
    return batches.select(
        "brand",
        "extracted_date",
        row_number().over(feed_window).alias("load_number"),
        "processed_at",
        "row_count",
        "distinct_rows",
        "site_count",
        datediff(utc_day("processed_at"), to_day("extracted_date")).alias("delay_days"),
    )


def summarize_fuel_availability(raw: DataFrame) -> DataFrame:
    """Count priced, ``NO_PRICE`` sentinel, other zero and unparseable rows per retailer, feed date and fuel."""
    raw_prices = unpivot_fuel_prices(raw, ["brand", "extracted_date"])
    parsed_prices = raw_prices.withColumns(
        {"is_marker": col("price").eqNullSafe(NO_PRICE), "pence": to_price("price")}
    )
    pence = col("pence")
    priced_rows = count_if(pence != 0)
    return parsed_prices.groupBy("brand", "extracted_date", "fuel").agg(
        priced_rows.alias("priced_rows"),
        count_if("is_marker").alias("marker_rows"),
        count_if(pence == 0).alias("zero_rows"),
        count_if(pence.isNull() & ~col("is_marker")).alias("unreadable_rows"),
        decimal_mean(F.sum(pence), priced_rows).cast(MEAN_PENCE).alias("mean_price"),
    )


def find_site_id_collisions(staged: DataFrame) -> DataFrame:
    """Return site IDs used by multiple retailers. Zero ``shared_days`` usually means a change of ownership."""
    listings = (
        filter_with_site_id(staged)
        .groupBy("site_id", "retailer_brand", "extraction_date")
        .count()
    )
    min_retailer = F.min("retailer_brand")
    max_retailer = F.max("retailer_brand")
    sites = listings.groupBy("site_id").agg(
        count_distinct("retailer_brand").alias("retailer_count"),
        min_retailer.alias("first_retailer"),
        max_retailer.alias("last_retailer"),
    )
    daily_counts = listings.groupBy("site_id", "extraction_date").agg(
        F.sum("count").alias("count"),
        ((min_retailer != max_retailer) & isnotnull("extraction_date")).alias(
            "is_shared"
        ),
    )
    site_counts = daily_counts.groupBy("site_id").agg(
        F.sum("count").alias("row_count"), count_if("is_shared").alias("shared_days")
    )
    return sites.where(col("retailer_count") > 1).join(site_counts, "site_id")
