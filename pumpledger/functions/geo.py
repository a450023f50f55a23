"""Geometry on a spherical Earth, in degrees and metres. Columns are passed by name."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import atan2, expr, floor

EARTH_RADIUS_M = 6_371_000


def has_valid_coordinates(latitude: str, longitude: str) -> Column:
    """Check that coordinates are in range and not (0, 0), which feeds send for an unknown location."""
    return expr(
        f"abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND ({latitude} != 0 OR {longitude} != 0)"
    )


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert to Earth-centred ``x``, ``y``, ``z``, avoiding special cases at the poles and the antimeridian."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return expr(f"""
        struct({EARTH_RADIUS_M} * cos({lat_rad}) * cos({lon_rad}) AS x,
               {EARTH_RADIUS_M} * cos({lat_rad}) * sin({lon_rad}) AS y,
               {EARTH_RADIUS_M} * sin({lat_rad}) AS z)""")


def vector_norm(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template in which ``{axis}`` is replaced by x, y and z."""
    squares = (f"pow({component_template.format(axis=axis)}, 2)" for axis in "xyz")
    return expr(f"sqrt({' + '.join(squares)})")


def chord_distance(point_a: str, point_b: str) -> Column:
    """Return the straight-line distance between two points."""
    return vector_norm(f"{point_a}.{{axis}} - {point_b}.{{axis}}")


def distance_m(point_a: str, point_b: str) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    half_angle = atan2(
        chord_distance(point_a, point_b),
        vector_norm(f"{point_a}.{{axis}} + {point_b}.{{axis}}"),
    )
    return floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5)


def arc_to_chord(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))
