"""Geospatial helpers using Earth-centred Cartesian coordinates (in km) and a 3D grid index.

Cartesian coordinates need no special handling at the antimeridian or the poles, and the chord
(straight-line) distance between two points increases monotonically with great-circle distance.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ["x", "y", "z"]
CELL_COLUMNS = ["cell_x", "cell_y", "cell_z"]

VALID_COORDINATES_SQL = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def to_cartesian_points(cities: DataFrame) -> DataFrame:
    """Return ``city_id``, ``site`` and ``x, y, z`` for cities with valid coordinates.

    Cities share a ``site`` if and only if they are at the same point. It interleaves the bits of
    latitude and longitude (Z-order), so sites with similar values tend to be close together.
    """
    normalized_longitude = "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END"

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return f"bigint(conv(bin(bigint(({degrees}) * 1000000)), 4, 10))"

    return (
        cities.filter(VALID_COORDINATES_SQL)
        .selectExpr("city_id", "latitude AS north", f"{normalized_longitude} AS east")
        .selectExpr(
            "city_id",
            f"{spread_bits('north + 90')} * 2 + {spread_bits('east + 180')} AS site",
            f"{EARTH_RADIUS_KM}D * cos(radians(north)) * cos(radians(east)) AS x",
            f"{EARTH_RADIUS_KM}D * cos(radians(north)) * sin(radians(east)) AS y",
            f"{EARTH_RADIUS_KM}D * sin(radians(north)) AS z",
        )
    )


def arc_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def length(component_template: str) -> str:
    """Build SQL for a vector's Euclidean norm from a component template containing ``{axis}``."""
    components = [component_template.format(axis=axis) for axis in AXES]
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def chord_distance_sql(left_prefix: str, right_prefix: str) -> str:
    """Build SQL for the chord distance between two points, given their ``x, y, z`` prefixes."""
    return length(f"{left_prefix}{{axis}} - {right_prefix}{{axis}}")


def distance_km(left_prefix: str, right_prefix: str) -> Column:
    """Return the great-circle distance, accurate for points from millimetres apart to antipodal."""
    sum_norm_sql = length(f"{left_prefix}{{axis}} + {right_prefix}{{axis}}")
    return F.expr(
        f"2 * {EARTH_RADIUS_KM}D * atan2({chord_distance_sql(left_prefix, right_prefix)}, {sum_norm_sql})"
    )


def assign_cells(points: DataFrame, cell_size: float | str) -> DataFrame:
    """Set ``CELL_COLUMNS`` to each point's grid cell. ``cell_size`` is a length or column name."""
    return points.withColumns(
        {
            f"cell_{axis}": F.expr(f"floor({axis} / double({cell_size}))")
            for axis in AXES
        }
    )


def explode_nearby_cells(
    points: DataFrame, radius: float | str, cell_size: float | str
) -> DataFrame:
    """Explode each point into one row per grid cell within ``radius`` along every axis.

    If ``cell_size`` is at least twice ``radius``, each point yields at most eight rows.
    """
    for axis in AXES:
        min_cell, max_cell = (
            f"floor(({axis} {sign} {radius}) / double({cell_size}))" for sign in "-+"
        )
        points = points.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({min_cell}, {max_cell}))")
        )
    return points


def explode_child_cells(cells: DataFrame, prefix: str = "") -> DataFrame:
    """Explode each row into its cell's eight octree children, each with half the edge length."""
    for name in (prefix + name for name in CELL_COLUMNS):
        cells = cells.withColumn(
            name, F.expr(f"explode(array(2 * {name}, 2 * {name} + 1))")
        )
    return cells
