"""Fixed-radius neighbour search that avoids enumerating every pair in dense areas."""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import globe
from skyledger.functions.globe import AXES, CELL_COLUMNS
from skyledger.session import spread
from skyledger.sources.scratch import materialize

SMALL_CELL_SITES = 64


@dataclass(frozen=True)
class Neighbourhoods:
    """The sites within the radius of each site (including itself), grouped into disjoint blocks.

    A block is either a single site or all sites in a dense grid cell, so per-block aggregates can
    be reused by every site that has the block in range.
    """

    placed: DataFrame  # city_id, site, x, y, z
    in_range: DataFrame  # site, block
    members: DataFrame  # block, site

    def city_pairs(self) -> DataFrame:
        """Each pair within the radius, as ``city_id < neighbour_id``, for reports on pairs."""
        cities = self.in_range.join(self.placed, "site").select("block", "city_id")
        neighbours = self.members.join(self.placed, "site").selectExpr(
            "block", "city_id neighbour_id"
        )
        pairs = spread(cities, "city_id").join(materialize(neighbours), "block")
        return pairs.filter("city_id < neighbour_id").drop("block")


def find_neighbourhoods(
    cities: DataFrame, radius_km: float, small_cell: int = SMALL_CELL_SITES
) -> Neighbourhoods:
    """Find the blocks within ``radius_km`` of each site.

    Each site probes the nearby grid cells. Sites in sparse cells are compared individually.
    A dense cell is matched as one block if it is entirely in range, and is otherwise split into
    eight child cells for the next iteration. With no dense cells, a single iteration suffices.
    """
    chord_radius = globe.arc_to_chord(radius_km)
    points = globe.to_cartesian_points(cities)
    sites = points.drop("city_id").distinct()
    in_range_dfs = []
    member_dfs = [sites.selectExpr("site AS block", "site")]

    probes = globe.explode_nearby_cells(sites, chord_radius, 2 * chord_radius)
    for depth in count():
        sites = globe.assign_cells(sites, 2 * chord_radius / 2**depth)
        dense_cells = materialize(_find_dense_cells(sites, small_cell, depth))
        sparse_sites = sites.join(dense_cells, CELL_COLUMNS, "left_anti").selectExpr(
            *CELL_COLUMNS,
            "site AS block",
            *[f"{axis} AS other_{axis}" for axis in AXES],
        )
        site_matches = probes.join(sparse_sites, CELL_COLUMNS).filter(
            f"{globe.chord_distance_sql('', 'other_')} <= {chord_radius}"
        )
        in_range_dfs.append(site_matches.select("site", "block"))
        if dense_cells.isEmpty():
            break

        min_distance = globe.length(
            "greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)"
        )
        max_distance = globe.length(
            "greatest({axis} - low_{axis}, high_{axis} - {axis})"
        )
        overlaps = probes.join(dense_cells, CELL_COLUMNS).filter(
            f"{min_distance} <= {chord_radius}"
        )
        overlaps = materialize(
            overlaps.selectExpr(
                *probes.columns,
                "block",
                f"{max_distance} <= {chord_radius} AS is_whole",
            )
        )
        in_range_dfs.append(overlaps.filter("is_whole").select("site", "block"))
        probes = globe.explode_child_cells(
            overlaps.filter("NOT is_whole").select(probes.columns)
        )
        dense_sites = materialize(
            sites.join(dense_cells, CELL_COLUMNS).select("block", "site", *AXES)
        )
        member_dfs.append(dense_sites.select("block", "site"))
        sites = dense_sites.drop("block")

    in_range = materialize(reduce(DataFrame.union, in_range_dfs))
    cell_members = [
        blocks.join(in_range, "block", "left_semi") for blocks in member_dfs[1:]
    ]
    return Neighbourhoods(
        points, in_range, reduce(DataFrame.union, cell_members, member_dfs[0])
    )


def _find_dense_cells(sites: DataFrame, small_cell: int, depth: int) -> DataFrame:
    """Return the bounding box and a negative ``block`` id for cells over ``small_cell`` sites."""
    return (
        sites.groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("count(*) AS n_sites"),
            F.expr(f"~(min(site) * 64 + {depth}) AS block"),
            *[F.expr(f"min({axis}) AS low_{axis}") for axis in AXES],
            *[F.expr(f"max({axis}) AS high_{axis}") for axis in AXES],
        )
        .filter(f"n_sites > {small_cell}")
    )
