"""Audits of the station dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, isnull, when

from pumpledger.functions.geo import distance_m, has_valid_coordinates, to_cartesian
from pumpledger.functions.postcodes import postcode_district
from pumpledger.models.quotes import filter_with_district
from pumpledger.models.staging import filter_with_site_id
from pumpledger.operators.ranking import greatest_per_key

_GRID_CELLS_PER_DEGREE = 8


def find_misplaced_stations(
    stations: DataFrame, max_distance_m: int = 100_000
) -> DataFrame:
    """Return stations whose bad coordinates would exclude them from, or distort, the local competition reports.

    ``fault`` is ``missing``, ``swapped``, ``impossible`` (out of range, or both zero) or ``far_from_district``.
    Coordinates count as swapped if they are within ``max_distance_m`` of the district centre only when transposed.
    """
    with_district = filter_with_site_id(stations).withColumn(
        "district", postcode_district(col("postcode"))
    )
    axis_orders = {
        "as_given": ("latitude", "longitude"),
        "swapped": ("longitude", "latitude"),
    }

    def is_near_district(axis_order: str) -> Column:
        return has_valid_coordinates(*axis_orders[axis_order]) & (
            distance_m(axis_order, "centre") <= max_distance_m
        )

    fault = (
        when(isnull("latitude") | isnull("longitude"), "missing")
        .when(~is_near_district("as_given") & is_near_district("swapped"), "swapped")
        .when(~has_valid_coordinates("latitude", "longitude"), "impossible")
        .when(~is_near_district("as_given"), "far_from_district")
    )
    return (
        with_district.join(
            _estimate_district_centres(with_district), "district", "left"
        )
        .withColumns(
            {
                axis_order: to_cartesian(*columns)
                for axis_order, columns in axis_orders.items()
            }
        )
        .select(
            "site_id",
            "retailer_brand",
            "district",
            "latitude",
            "longitude",
            fault.alias("fault"),
        )
        .dropna(subset="fault")
    )


def _estimate_district_centres(stations: DataFrame) -> DataFrame:
    """Return the centre of each district's densest grid cell (at least two stations), which is robust to outliers."""
    cell_centre_cols = (
        (
            (floor(col(name) * _GRID_CELLS_PER_DEGREE) + 0.5) / _GRID_CELLS_PER_DEGREE
        ).alias(name)
        for name in ("latitude", "longitude")
    )
    cell_counts = (
        filter_with_district(stations)
        .where(has_valid_coordinates("latitude", "longitude"))
        .groupBy("district", *cell_centre_cols)
        .count()
    )
    densest_cells = greatest_per_key(
        cell_counts.where("count > 1"), ["district"], ["count"]
    )
    return densest_cells.select(
        "district", to_cartesian("latitude", "longitude").alias("centre")
    )
