"""Geometry on a spherical Earth.

A position is a struct of Earth-centred Cartesian coordinates (x, y, z) in kilometres. Chord
(straight-line) distance gives the same ordering as great-circle distance, and a 3D grid over
positions has no discontinuity at the antimeridian or the poles. A bounding box is a struct of
two corner positions.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
MAX_LATITUDE = 90.0
MAX_LONGITUDE = 180.0
AXES = ("x", "y", "z")


def build_xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return struct(*[component_fn(axis).alias(axis) for axis in AXES])


def has_coordinates() -> Column:
    """Check that the ``latitude`` and ``longitude`` columns are within their valid ranges."""
    return (F.abs("latitude") <= MAX_LATITUDE) & (F.abs("longitude") <= MAX_LONGITUDE)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to a Cartesian position. Longitude is ignored at the poles."""
    lat_rad = radians(latitude)
    lon_rad = when(F.abs(latitude) < MAX_LATITUDE, radians(longitude)).otherwise(0.0)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return build_xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions."""
    return _euclidean_norm(lambda axis: a[axis] - b[axis])


def to_grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the index of the cubic grid cell that contains a position."""
    return build_xyz_struct(lambda axis: floor(point[axis] / cell_size_km))


def bounding_box(point: Column) -> Column:
    """Aggregate a group's positions into their axis-aligned bounding box."""
    return struct(
        build_xyz_struct(lambda axis: F.min(point[axis])).alias("low"),
        build_xyz_struct(lambda axis: F.max(point[axis])).alias("high"),
    )


def point_box(point: Column) -> Column:
    """Return the zero-size bounding box of a single position."""
    return struct(point.alias("low"), point.alias("high"))


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between points in two bounding boxes."""
    return _euclidean_norm(
        lambda axis: greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
    )


def max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum distance between points in two bounding boxes."""
    return _euclidean_norm(
        lambda axis: greatest(
            a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis]
        )
    )


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = (component_fn(axis) ** 2 for axis in AXES)
    return sqrt(x + y + z)
