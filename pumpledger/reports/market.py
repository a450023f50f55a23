"""Market-wide aggregates for dashboards."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile,
    struct,
    trunc,
    xxhash64,
)

from pumpledger.functions.money import double_mean
from pumpledger.functions.postcodes import postcode_area
from pumpledger.models.staging import filter_with_date, filter_with_site_id
from pumpledger.operators.quantiles import percentiles
from pumpledger.operators.series import trailing_days_window

# 2^14 registers: at most about 8 kB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14
_ROLLUP_WEIGHTS = {"month_start": 4, "retailer_brand": 2, "area": 1}
_PERCENTILES = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}


def compute_price_rollup(quotes: DataFrame) -> DataFrame:
    """Compute exact price statistics per fuel for every grouping set of month, retailer and postcode area.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for retailer and 1 for area.
    Quotes are pre-aggregated by price, and by site, before expanding to the eight grouping sets, so a median
    needs at most one counter for each of the 200,001 plausible prices.
    """
    dimensions = list(_ROLLUP_WEIGHTS)
    month = trunc("extraction_date", "month")
    enriched_quotes = quotes.withColumns(
        {"month_start": month, "area": postcode_area(col("district"))}
    )
    grouping_sets = [
        ["fuel", *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    level = sum(
        grouping(name) * weight for name, weight in _ROLLUP_WEIGHTS.items()
    ).cast("int")
    group_key = struct("fuel", level.alias("rollup_level"), *dimensions).alias("group")

    def summarize(detail_column: str, *measures: Column) -> DataFrame:
        counts = enriched_quotes.groupBy("fuel", *dimensions, detail_column).count()
        return (
            counts.groupingSets(grouping_sets, "fuel", *dimensions)
            .agg(group_key, *measures)
            .drop("fuel", *dimensions)
        )

    price_stats = summarize(
        "price",
        F.sum("count").alias("quote_count"),
        double_mean(F.sum(col("price") * col("count")), F.sum("count")).alias(
            "mean_price"
        ),
        percentile("price", 0.5, col("count")).alias("median_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    site_counts = summarize("site_id", count_distinct("site_id").alias("site_count"))
    return price_stats.join(site_counts, "group").select(
        "group.*",
        "quote_count",
        "site_count",
        "mean_price",
        "median_price",
        "low_price",
        "high_price",
    )


def compute_price_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute five price percentiles per fuel and week, and across all weeks (null ``week_start``).

    Plausible prices have low cardinality, so a full histogram is as small as a sketch and gives exact results.
    """
    weekly_counts = quotes.groupBy(
        "fuel", trunc("extraction_date", "week").alias("week_start"), "price"
    ).count()
    histogram = weekly_counts.groupingSets(
        [["fuel", "week_start", "price"], ["fuel", "price"]],
        "fuel",
        "week_start",
        "price",
    ).agg(F.sum("count").alias("count"))
    result = percentiles(histogram, ["fuel", "week_start"], "price", _PERCENTILES)
    return result.withColumnRenamed("total_count", "quote_count")


def build_site_sketches(staged: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of site ids for each retailer and day."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("site_id"), _SKETCH_BITS)
    by_retailer_day = filter_with_site_id(filter_with_date(staged)).groupBy(
        "retailer_brand", "extraction_date"
    )
    return by_retailer_day.agg(count("*").alias("row_count"), sketch.alias("sites"))


def estimate_active_stations(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct site count over the trailing ``days``, per retailer and overall (null retailer)."""
    group_keys = ["retailer_brand", "extraction_date"]
    daily_sketches = sketches.groupingSets(
        [group_keys, ["extraction_date"]], *group_keys
    ).agg(F.sum("row_count").alias("row_count"), hll_union_agg("sites").alias("sites"))
    window = trailing_days_window(["retailer_brand"], "extraction_date", days)
    return daily_sketches.select(
        *group_keys,
        F.sum("row_count").over(window).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sites").over(window)).alias("active_sites"),
    )
