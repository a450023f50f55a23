"""Clustering of stations by pricing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from pumpledger.models.quotes import market_prices, with_market
from pumpledger.operators.series import with_previous
from pumpledger.session import materialize_with_metrics

_FEATURE_COLUMNS = ("relative_price", "change_rate")
# A smaller standard deviation is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def station_segments(
    quotes: DataFrame, num_segments: int = 4, min_quotes: int = 28, seed: int = 1
) -> DataFrame:
    """Cluster sites with k-means on relative E10 price and price change rate. Segment 1 is the cheapest."""
    e10 = quotes.where(col("fuel") == "E10")
    series = with_previous(
        with_market(e10, market_prices(e10)), ["site_id"], "extraction_date", ["price"]
    )
    site_features = series.groupBy("site_id").agg(
        avg(col("price") / col("market")).alias("relative_price"),
        avg((col("price") != col("previous_price")).cast("int")).alias("change_rate"),
        count("*").alias("quote_count"),
    )
    sites, metrics = materialize_with_metrics(
        site_features.where(col("quote_count") >= min_quotes).drop("quote_count"),
        sites=count("*"),
        **{f"mean_{name}": avg(name) for name in _FEATURE_COLUMNS},
        **{f"spread_{name}": stddev_pop(name) for name in _FEATURE_COLUMNS},
    )
    varying_cols = [
        name
        for name in _FEATURE_COLUMNS
        if metrics["sites"] and metrics[f"spread_{name}"] > _MIN_STDDEV
    ]
    if not varying_cols:
        return sites.withColumn("segment", lit(1))

    z_scores = (
        (col(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
        for name in varying_cols
    )
    standardized = sites.withColumn("features", array_to_vector(array(*z_scores)))
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01)
        .fit(standardized)
        .transform(standardized)
    )
    cluster_means = (
        clustered.groupBy("prediction")
        .agg(avg("relative_price").alias("level"))
        .collect()
    )
    cheapest_first = [
        cluster.prediction
        for cluster in sorted(cluster_means, key=lambda cluster: cluster.level)
    ]
    segment = array_position(lit(cheapest_first), col("prediction")).cast("int")
    return clustered.select("site_id", *_FEATURE_COLUMNS, segment.alias("segment"))
