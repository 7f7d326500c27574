"""Geospatial helpers for coordinates, grids and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions import ColumnOrName, column

EARTH_RADIUS_METRES = 6_371_000.0


def has_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are in range and neither is 0, the sentinel for unknown.

    Spark orders NaN above every number, so the upper bounds also exclude NaN.
    """
    latitude = column(latitude)
    longitude = column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & (latitude != 0) & (longitude != 0)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return a row's `cell_y` and `cell_x` indices on a regular latitude/longitude grid."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def cartesian(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates `x`, `y` and `z`, in metres.

    A 3D grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_METRES
    return [
        (axis_distance * F.cos(lon_rad)).alias("x"),
        (axis_distance * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_METRES).alias("z"),
    ]


def chord_metres(arc_length: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_length / (2 * EARTH_RADIUS_METRES))


def arc_metres(chord_length: ColumnOrName) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in metres."""
    return F.asin(column(chord_length) / (2 * EARTH_RADIUS_METRES)) * (
        2 * EARTH_RADIUS_METRES
    )
