"""The station dimension, its version history, and entity resolution across site ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    date_sub,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from pumpledger.functions.postcodes import postcode_district, normalize_match_key
from pumpledger.models.quotes import filter_with_district
from pumpledger.models.staging import filter_with_date, filter_with_site_id
from pumpledger.operators.components import with_component
from pumpledger.operators.ranking import latest_per_key
from pumpledger.operators.series import change_points
from pumpledger.schemas import STATION_ATTRIBUTES
from pumpledger.session import materialize


def select_station_attributes(staged: DataFrame) -> DataFrame:
    """Select the station dimension columns from the staged rows."""
    return staged.select(
        "site_id", *STATION_ATTRIBUTES, col("loaded_at_utc").alias("last_updated_at")
    )


def latest_station_attributes(candidates: DataFrame) -> DataFrame:
    """Return the most recently loaded attributes for each site."""
    return latest_per_key(
        candidates, ["site_id"], "last_updated_at", STATION_ATTRIBUTES
    )


def station_dimension(staged: DataFrame) -> DataFrame:
    """Build the station dimension: one row per site id, with the attributes from its latest load."""
    return latest_station_attributes(select_station_attributes(staged))


def station_versions(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of site attributes. Each version is valid until the day before the next."""
    keys = ["site_id", "extraction_date"]
    attributes = filter_with_site_id(filter_with_date(staged)).select(
        *keys, "loaded_at_utc", *STATION_ATTRIBUTES
    )
    snapshots = latest_per_key(attributes, keys, "loaded_at_utc", STATION_ATTRIBUTES)
    site_window = Window.partitionBy("site_id").orderBy("extraction_date")
    return change_points(
        snapshots, ["site_id"], "extraction_date", STATION_ATTRIBUTES
    ).select(
        "site_id",
        row_number().over(site_window).alias("version_number"),
        *STATION_ATTRIBUTES,
        col("extraction_date").alias("valid_from"),
        date_sub(lead("extraction_date").over(site_window), 1).alias("valid_to"),
    )


def station_districts(stations: DataFrame) -> DataFrame:
    """Return each site's latest ``district``, omitting nulls. ``stations`` may contain duplicate site ids."""
    postcodes = filter_with_site_id(stations).select(
        "site_id", "last_updated_at", "postcode"
    )
    latest = latest_per_key(postcodes, ["site_id"], "last_updated_at", ["postcode"])
    return filter_with_district(
        latest.select("site_id", postcode_district(col("postcode")).alias("district"))
    )


def station_identity(staged: DataFrame, max_addresses: int = 5) -> DataFrame:
    """Map each site id to a canonical ``station_id``, the minimum site id of the same physical station.

    Ids match if they have ever shared coordinates or a postal address, directly or transitively.
    An id with more than ``max_addresses`` addresses is treated as a placeholder and excluded from
    matching, since it would link unrelated stations.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    postcode = normalize_match_key(col("postcode"))
    street = normalize_match_key(col("address"))
    has_position = (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
    # Adding zero normalizes -0.0 to 0.0, so that equal coordinates produce the same match key.
    position = when(has_position, concat_ws(",", latitude + 0.0, longitude + 0.0))
    match_keys = materialize(
        filter_with_site_id(staged)
        .select("site_id", "latitude", "longitude", "postcode", "address")
        .distinct()
        .select(
            "site_id",
            position.alias("position"),
            concat(postcode, lit(" "), street).alias("address"),
        )
    )
    sites = match_keys.groupBy("site_id").agg(
        (count_distinct("address") > max_addresses).alias("is_placeholder")
    )
    valid_match_keys = (
        match_keys.join(sites.where("is_placeholder"), "site_id", "left_anti")
        .select("site_id", explode(array("position", "address")).alias("clue"))
        .where(col("clue").isNotNull())
    )
    # Link each id to the minimum id with the same match key, connecting the group without generating all pairs.
    min_site_ids = valid_match_keys.groupBy("clue").agg(F.min("site_id").alias("b"))
    edges = valid_match_keys.join(min_site_ids, "clue").select(
        col("site_id").alias("a"), "b"
    )

    components = with_component(sites, "site_id", edges)
    stations = components.groupBy("component").agg(
        F.min("site_id").alias("station_id"), count("*").alias("id_count")
    )
    return components.join(stations, "component").select(
        "site_id", "station_id", "id_count", "is_placeholder"
    )
