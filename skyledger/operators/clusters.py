"""Grid-based single-linkage clustering that avoids comparing all pairs of points."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import globe
from skyledger.functions.globe import AXES, CELL_COLUMNS
from skyledger.operators.components import connected_components, with_component
from skyledger.sources.scratch import materialize

SAMPLES_PER_CELL = 16

_NODE_KEY = ["day", *CELL_COLUMNS]
_OTHER_KEY = [f"other_{name}" for name in _NODE_KEY]
_CELLS_PER_TILE = 8


def with_cluster(
    points: DataFrame, radius_km: float, n_samples: int = SAMPLES_PER_CELL
) -> DataFrame:
    """Add a ``cluster`` column to points with coordinates ``x, y, z`` and an integer ``day``.

    Points are linked if they are at most ``radius_km`` and one day apart. Grid cells are small
    enough that all points in the same cell and day are linked, so they form a single graph node
    regardless of their count.
    """
    max_chord = globe.arc_to_chord(radius_km)
    cell_size = max_chord / math.sqrt(3)
    distinct_points = points.select("day", *AXES).distinct()
    # Give nearby nodes nearby IDs so that most merging can happen within a single task.
    nodes = materialize(
        _sample_cells(distinct_points, cell_size, n_samples)
        .repartition(
            *[F.expr(f"floor({name} / {_CELLS_PER_TILE})") for name in CELL_COLUMNS]
        )
        .sortWithinPartitions(*CELL_COLUMNS, "day")
        .withColumn("node", F.monotonically_increasing_id())
    )
    labels = connected_components(
        _build_edges(nodes, distinct_points, max_chord, cell_size, n_samples)
    )
    clusters = with_component(nodes, "node", labels).selectExpr(
        *_NODE_KEY, "component AS cluster"
    )
    return (
        globe.assign_cells(points, cell_size)
        .join(clusters, _NODE_KEY)
        .drop(*CELL_COLUMNS)
    )


def _sample_cells(points: DataFrame, cell_size: float, n_samples: int) -> DataFrame:
    """Sample points per occupied cell and day; ``has_more`` flags counts above ``n_samples``."""
    sample_window = Window.partitionBy(*_NODE_KEY).orderBy(F.xxhash64(*AXES))
    return (
        globe.assign_cells(points, cell_size)
        .withColumn("nth", F.row_number().over(sample_window))
        .filter(f"nth <= {n_samples + 1}")
        .groupBy(*_NODE_KEY)
        .agg(
            F.expr("collect_list(struct(x, y, z)) AS witnesses"),
            F.expr(f"count(*) > {n_samples} AS has_more"),
        )
    )


def _build_edges(
    nodes: DataFrame,
    points: DataFrame,
    max_chord: float,
    cell_size: float,
    n_samples: int,
) -> DataFrame:
    """Return the node pairs ``a, b`` that have a pair of points within ``max_chord``.

    Samples from two cells can confirm an edge, but rule it out only if they cover every point.
    Unresolved pairs are retested at half the cell size until none remain.
    """
    cell_gap = globe.length("greatest(abs(cell_{axis} - other_cell_{axis}) - 1D, 0)")
    in_range = f"exists(witnesses, p -> exists(other_witnesses, q -> {globe.chord_distance_sql('p.', 'q.')}"
    in_range += f" <= {max_chord}))"
    pairs, edges = _find_candidate_pairs(nodes), []
    while True:
        tested = materialize(
            pairs.filter(f"{cell_gap} * {cell_size} <= {max_chord}").selectExpr(
                "a",
                "b",
                *_NODE_KEY,
                *_OTHER_KEY,
                f"{in_range} AS is_linked",
                "has_more OR other_has_more AS has_more",
            )
        )
        edges.append(tested.filter("is_linked").select("a", "b"))
        unresolved = tested.filter("has_more AND NOT is_linked")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)

        unresolved = unresolved.join(edges[-1], ["a", "b"], "left_anti").drop(
            "is_linked", "has_more"
        )
        cell_keys = unresolved.select(_NODE_KEY).union(unresolved.select(_OTHER_KEY))
        points = materialize(
            globe.assign_cells(points, cell_size).join(
                cell_keys, _NODE_KEY, "left_semi"
            )
        )
        cell_size /= 2
        cells = materialize(_sample_cells(points, cell_size, n_samples))
        pairs = globe.explode_child_cells(unresolved).join(cells, _NODE_KEY)
        pairs = globe.explode_child_cells(pairs, "other_").join(
            _with_other_prefix(cells), _OTHER_KEY
        )


def _find_candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Return unique candidate pairs covering all nodes at most two cells and one day apart.

    Nodes are joined on fixed-size tiles of cells, which bounds the join regardless of density.
    """
    probes = nodes.selectExpr("*", "explode(array(day, day + 1)) AS other_day")
    others = _with_other_prefix(nodes)
    for axis in AXES:
        low, high = (
            f"floor((cell_{axis} {sign} 2) / {_CELLS_PER_TILE})" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS tile_{axis}"
        )
        others = others.selectExpr(
            "*", f"floor(other_cell_{axis} / {_CELLS_PER_TILE}) tile_{axis}"
        )
    return (
        probes.join(others, ["other_day", *[f"tile_{axis}" for axis in AXES]])
        .filter("day < other_day OR node < other_node")
        .withColumnsRenamed({"node": "a", "other_node": "b"})
    )


def _with_other_prefix(cells: DataFrame) -> DataFrame:
    return cells.toDF(*[f"other_{name}" for name in cells.columns])
