"""Local competition reports, by postcode district and by distance between stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_from_unix_date,
    explode,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from pumpledger.functions.geo import has_valid_coordinates
from pumpledger.models.quotes import filter_with_district
from pumpledger.models.staging import filter_with_site_id
from pumpledger.operators.ranking import top_per_key
from pumpledger.operators.spatial import (
    SplitThresholds,
    with_nearest_other_label,
    find_neighbourhoods,
    with_spatial_component,
    with_location,
    with_tile,
)
from pumpledger.schemas import PENCE
from pumpledger.session import (
    materialize,
    materialize_with_metrics,
    estimate_task_count,
)

_BLOCK, _BLOCK_DAYS = ("fuel", "block"), 32
_TILE_BLOCK_KEYS = ("tile", *_BLOCK)
_BIN_COLUMNS = ("offset", "mills", "count")


def find_cheapest_by_district(quotes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cheapest stations per day, district and fuel, with savings against the highest price."""
    market_keys = ["extraction_date", "district", "fuel"]
    district_quotes = filter_with_district(quotes)
    market_stats = district_quotes.groupBy(*market_keys).agg(
        F.max("price").alias("dearest"), F.count("*").alias("site_count")
    )
    return (
        top_per_key(district_quotes, market_keys, ["price", "site_id"], top_n, "place")
        .join(market_stats, market_keys)
        .withColumn("saving_pence", (col("dearest") - col("price")).cast(PENCE))
        .select(
            *market_keys,
            "place",
            "site_id",
            "retailer_brand",
            "price",
            "saving_pence",
            "site_count",
        )
    )


def _get_located_stations(stations: DataFrame) -> DataFrame:
    valid_stations = filter_with_site_id(stations).where(
        has_valid_coordinates("latitude", "longitude")
    )
    return materialize(
        with_location(valid_stations).select("site_id", "retailer_brand", "place", "at")
    )


def find_nearest_competitor(
    stations: DataFrame, rule: SplitThresholds = SplitThresholds()
) -> DataFrame:
    """For each station with valid coordinates, find the nearest station of another retailer at any distance."""
    return with_nearest_other_label(
        _get_located_stations(stations), "site_id", "retailer_brand", rule
    ).select(
        "site_id",
        "retailer_brand",
        col("nearest.site_id").alias("rival_site_id"),
        col("nearest.retailer_brand").alias("rival_brand"),
        "nearest.distance_m",
    )


def local_markets(
    stations: DataFrame,
    link_m: float = 2_000,
    rule: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Cluster stations into markets (connected components within ``link_m``) and count their sites and retailers."""
    members = materialize(
        with_spatial_component(_get_located_stations(stations), link_m, rule).select(
            "site_id", "retailer_brand", "component"
        )
    )
    brand_counts = members.groupBy("component", "retailer_brand").agg(
        F.count("*").alias("own_brand_sites")
    )
    markets = members.groupBy("component").agg(
        F.min("site_id").alias("market_id"),
        F.count("*").alias("market_sites"),
        count_distinct("retailer_brand").alias("market_retailers"),
    )
    return (
        members.join(brand_counts, ["component", "retailer_brand"])
        .join(markets, "component")
        .select(
            "site_id",
            "market_id",
            "market_sites",
            "market_retailers",
            "own_brand_sites",
        )
    )


def local_price_position(
    quotes: DataFrame,
    stations: DataFrame,
    radius_m: float = 5_000,
    rule: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Compare each geolocated station's quotes with the same-day quotes of other stations within ``radius_m``.

    Co-located stations, and dense groups (``crowds``) entirely within the radius, are pre-aggregated into price
    histograms. Prices are shuffled in multi-day blocks, once per tile of stations that needs them. Stations are
    paired with neighbouring prices only inside the aggregating task, so the pairs are never shuffled or stored.
    """
    located_stations = _get_located_stations(stations)
    neighbourhoods = find_neighbourhoods(located_stations, radius_m, rule)
    tiled_stations = materialize(
        with_tile(located_stations, "site_id", radius_m, rule).select(
            "site_id", "place", "tile", "seat"
        )
    )
    query_stations = (
        tiled_stations.join(neighbourhoods.reach, "place")
        .groupBy("group", "tile")
        .agg(collect_list("seat").alias("seats"))
    )
    dense_groups = neighbourhoods.crowds.groupBy("place").agg(
        collect_list("group").alias("crowds")
    )
    price_blocks, metrics = materialize_with_metrics(
        _pack_price_blocks(quotes).join(
            tiled_stations.join(dense_groups, "place", "left"), "site_id"
        ),
        blocks=F.count("*"),
    )
    num_partitions = estimate_task_count(
        quotes.sparkSession, metrics["blocks"] * _BLOCK_DAYS
    )
    tiled_prices = price_blocks.repartition(num_partitions, *_TILE_BLOCK_KEYS)

    station_price_map = map_from_entries(
        collect_list(struct("seat", struct("site_id", "prices")))
    )
    own_prices = tiled_prices.groupBy(*_TILE_BLOCK_KEYS).agg(
        station_price_map.alias("by_seat")
    )
    histograms = (
        _build_histograms(tiled_prices, num_partitions)
        .join(query_stations, "group")
        .drop("group")
        .repartition(num_partitions, *_TILE_BLOCK_KEYS)
    )
    return _aggregate_price_positions(
        histograms.join(own_prices.hint("merge"), list(_TILE_BLOCK_KEYS))
        .withColumn("histogram", arrays_zip(*_BIN_COLUMNS))
        .withColumn("seat", explode("seats"))
        .select(
            *_TILE_BLOCK_KEYS,
            "histogram",
            try_element_at("by_seat", "seat").alias("station"),
        )
        .select(*_TILE_BLOCK_KEYS, "station", inline("histogram"))
        .withColumns(
            {"site_id": col("station.site_id"), "own": get("station.prices", "offset")}
        )
        .where(col("own").isNotNull())
    )


def _pack_price_blocks(quotes: DataFrame) -> DataFrame:
    """Pack daily prices (thousandths of a penny, null if missing) into arrays per site and fuel, from day ``block``."""
    epoch_day = unix_date("extraction_date")
    offset = pmod(epoch_day, lit(_BLOCK_DAYS))
    block_columns = {
        "block": epoch_day - offset,
        "offset": offset,
        "mills": (col("price") * 1000).cast("int"),
    }
    daily_prices = (
        F.max(when(col("offset") == day, col("mills"))) for day in range(_BLOCK_DAYS)
    )
    return (
        quotes.withColumns(block_columns)
        .groupBy("site_id", *_BLOCK)
        .agg(array(*daily_prices).alias("prices"))
    )


def _build_histograms(tiled_prices: DataFrame, num_partitions: int) -> DataFrame:
    """Build daily price histograms per group and block, pre-aggregating by tile to avoid skew from dense groups."""

    def aggregate_bins(bins: DataFrame, *keys: str) -> DataFrame:
        bin_counts = bins.groupBy(*keys, "offset", "mills").agg(
            F.sum("count").alias("count")
        )
        histograms = bin_counts.groupBy(*keys).agg(
            sort_array(collect_list(struct(*_BIN_COLUMNS))).alias("bins")
        )
        # Three numeric arrays are much smaller than one array of structs.
        return histograms.select(
            "group", *_BLOCK, *(f"bins.{name}" for name in _BIN_COLUMNS)
        )

    groups = array_append(coalesce("crowds", array()), col("place"))
    exploded_prices = tiled_prices.withColumn("group", explode(groups)).select(
        "group",
        *_TILE_BLOCK_KEYS,
        posexplode("prices").alias("offset", "mills"),
        lit(1).alias("count"),
    )
    partial_histograms = aggregate_bins(
        exploded_prices.where(col("mills").isNotNull()), "group", *_TILE_BLOCK_KEYS
    ).repartition(num_partitions, "group")
    return aggregate_bins(
        partial_histograms.select("group", *_BLOCK, inline(arrays_zip(*_BIN_COLUMNS))),
        "group",
        *_BLOCK,
    )


def _aggregate_price_positions(comparisons: DataFrame) -> DataFrame:
    """Aggregate neighbouring prices per quote. The histograms include the station's ``own`` price, so subtract it."""
    mills = col("mills")
    count = col("count")
    own_mills = col("own")
    neighbour_count = F.sum(count) - 1
    has_price_tie = F.sum(when(mills == own_mills, count)) > 1
    min_neighbour_mills = least(
        F.min(when(mills != own_mills, mills)), when(has_price_tie, own_mills)
    )
    positions = comparisons.groupBy(*_TILE_BLOCK_KEYS, "site_id", "offset", "own").agg(
        neighbour_count.alias("neighbour_count"),
        F.sum(when(mills < own_mills, count).otherwise(0)).alias("cheaper_count"),
        (min_neighbour_mills / 1000).cast(PENCE).alias("neighbour_low"),
        try_divide(F.sum(mills * count) - own_mills, neighbour_count * 1000).alias(
            "neighbour_mean"
        ),
    )
    return positions.select(
        "site_id",
        date_from_unix_date(col("block") + col("offset")).alias("extraction_date"),
        "fuel",
        (own_mills / 1000).cast(PENCE).alias("price"),
        "neighbour_count",
        "cheaper_count",
        "neighbour_low",
        "neighbour_mean",
    )
