"""Exact k-nearest-neighbour search on the globe, at any distance and any density."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import globe
from skyledger.functions.globe import AXES, CELL_COLUMNS
from skyledger.operators.ranking import with_range_buckets
from skyledger.sources.scratch import materialize

# Distances are compared in whole metres, so pad the search radius to include ties.
_TIE_MARGIN_KM = 0.002
WHOLE_METRES = "floor(distance_km * 1000 + 0.5)"

_GRID_SIDE = "power(2, ceil(log2(2 * reach))) AS side"


def nearest_neighbours(cities: DataFrame, k: int) -> DataFrame:
    """Find each city's ``k`` nearest neighbours, ranked by distance in whole metres, then by id.

    Returns ``city_id``, ``place`` (1-based rank), ``neighbour_id`` and ``distance_km``. Each site
    searches a grid whose cell size matches its own search radius, so cities in dense areas
    generate no more candidates than cities in sparse areas.
    """
    points = globe.to_cartesian_points(cities)
    n_nearest = k + 1  # a site's neighbour list includes the query city itself

    # Cities at the same site always tie on distance, so only the lowest ids can be neighbours.
    id_window = Window.partitionBy("site").orderBy("city_id")
    eligible_points = with_range_buckets(
        points.withColumn("nth", F.row_number().over(id_window)).filter(
            f"nth <= {n_nearest}"
        ),
        "site",
        "city_id",
    )
    candidates = _find_candidates_in_radius(
        materialize(_with_search_radius(eligible_points, n_nearest)), eligible_points
    )

    distance_window = Window.partitionBy("site").orderBy("metres", "neighbour_id")
    neighbour_lists = (
        candidates.withColumn("metres", F.expr(WHOLE_METRES))
        .withColumn("nth", F.row_number().over(distance_window))
        .filter(f"nth <= {n_nearest}")
        .groupBy("site")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(nth, neighbour_id, distance_km))) AS closest"
            )
        )
    )
    neighbours_sql = (
        f"slice(filter(closest, entry -> entry.neighbour_id != city_id), 1, {k})"
    )
    return (
        points.join(materialize(neighbour_lists), "site")
        .selectExpr("city_id", f"posexplode({neighbours_sql}) AS (pos, entry)")
        .selectExpr(
            "city_id", "pos + 1 AS place", "entry.neighbour_id", "entry.distance_km"
        )
    )


def neighbours_within(cities: DataFrame, radii: DataFrame) -> DataFrame:
    """Find the neighbours of each ``city_id`` within its ``radius_km``, at metre precision."""
    points = globe.to_cartesian_points(cities)
    query_points = points.join(radii, "city_id").selectExpr(
        "city_id AS site", *AXES, f"radius_km + {_TIE_MARGIN_KM} AS reach"
    )
    return (
        _find_candidates_in_radius(
            materialize(query_points.selectExpr("*", _GRID_SIDE)), points
        )
        .filter(f"site != neighbour_id AND {WHOLE_METRES} < reach * 1000 - 1")
        .selectExpr("site AS city_id", "neighbour_id", "distance_km")
    )


def _with_search_radius(points: DataFrame, n_nearest: int) -> DataFrame:
    """Compute each site's search radius (``reach``) and the matching grid cell size (``side``).

    The radius is guaranteed to cover the ``n_nearest`` closest cities. Any ``n_nearest`` cities
    give an upper bound; using those adjacent in Z-order keeps the bound tight.
    """
    z_order_window = (
        Window.partitionBy("band")
        .orderBy("site")
        .rowsBetween(-2 * n_nearest, 2 * n_nearest)
    )
    distances_sql = f"sort_array(transform(around, other -> {globe.chord_distance_sql('', 'other.')}))"
    radius_sql = f"coalesce(get({distances_sql}, {n_nearest - 1}), {2 * globe.EARTH_RADIUS_KM}) + {_TIE_MARGIN_KM}"
    return (
        points.withColumn(
            "around", F.collect_list(F.struct(*AXES)).over(z_order_window)
        )
        .filter("nth = 1")
        .selectExpr("site", *AXES, f"{radius_sql} AS reach")
        .selectExpr("*", _GRID_SIDE)
    )


def _find_candidates_in_radius(sites: DataFrame, points: DataFrame) -> DataFrame:
    # Cell sizes are powers of two from 4 m to twice the Earth's diameter, so there are at most 24.
    cell_sizes = sites.select(F.collect_set("side")).scalar()
    grid_index = globe.assign_cells(
        points.withColumn("side", F.explode(cell_sizes)), "side"
    ).selectExpr(
        "side",
        *CELL_COLUMNS,
        "city_id AS neighbour_id",
        *[f"{axis} AS other_{axis}" for axis in AXES],
    )
    return (
        globe.explode_nearby_cells(sites, "reach", "side")
        .join(grid_index, ["side", *CELL_COLUMNS])
        .filter(f"{globe.chord_distance_sql('', 'other_')} <= reach")
        .withColumn("distance_km", globe.distance_km("", "other_"))
        .select("site", "reach", "neighbour_id", "distance_km")
    )
