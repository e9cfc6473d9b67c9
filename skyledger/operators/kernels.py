"""NumPy kernels that Spark tasks run on bounded partitions or groups of rows."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTS_PER_BATCH = 1024


def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` in a partition with its ``leader``, the lowest-hash connected node.

    Edges have columns ``a, b`` and node hashes ``lot_a, lot_b``, which must be unique per node.
    """
    partition = list(batches)
    if not partition:
        return
    a, b, hash_a, hash_b = _columns_to_numpy(
        pa.Table.from_batches(partition), "a", "b", "lot_a", "lot_b"
    )
    _, first, endpoints = np.unique(
        np.r_[hash_a, hash_b], return_index=True, return_inverse=True
    )
    nodes = np.r_[a, b][first]
    leader = label_components(endpoints.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "leader": nodes[leader]})


def label_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0, 1, ... with their lowest reachable node. ``edges`` has one edge per column."""
    # Alternate hooking each edge's higher endpoint onto the lower one with path compression.
    parent = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    return parent


def middle_values(ranges: pa.Table, rows: pa.Table) -> pa.Table:
    """Compute the count ``n`` and ``middles`` of the other in-range values for each city and day.

    ``ranges`` maps each ``seeing_city`` to every ``seen_block`` in range. ``rows`` holds both
    values per ``city_id`` and each value's ``count`` per ``block``. ``middles`` is twice the median.
    """
    cities, city_index = np.unique(
        ranges["seeing_city"].to_numpy(), return_inverse=True
    )
    blocks, block_index = np.unique(
        ranges["seen_block"].to_numpy(), return_inverse=True
    )
    in_range = np.zeros((len(blocks), len(cities)), bool)
    in_range[block_index, city_index] = True

    rows = rows.sort_by([("day", "ascending"), ("value", "ascending")])
    city_rows = rows.select(["city_id", "day", "value"]).drop_null()
    block_rows = rows.filter(pc.is_in(rows["block"], pa.array(blocks)))
    city, city_days, city_values = _columns_to_numpy(
        city_rows, "city_id", "day", "value"
    )
    block, days, values, counts = _columns_to_numpy(
        block_rows, "block", "day", "value", "count"
    )
    city = np.searchsorted(cities, city)
    block = np.searchsorted(blocks, block)

    n, middle_sums = np.zeros((2, len(city_values)), np.int64)
    for day in np.unique(city_days):
        city_slice, block_slice = (
            slice(*np.searchsorted(arr, [day, day + 1])) for arr in (city_days, days)
        )
        distinct, weights = _build_histograms(
            values[block_slice], counts[block_slice], block[block_slice], in_range
        )
        n[city_slice], middle_sums[city_slice] = _leave_one_out_median_stats(
            distinct, weights[:, city[city_slice]], city_values[city_slice]
        )
    return city_rows.append_column("n", pa.array(n)).append_column(
        "middles", pa.array(middle_sums)
    )


def _build_histograms(
    sorted_values: np.ndarray,
    counts: np.ndarray,
    block: np.ndarray,
    in_range: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their in-range frequencies, with one column per city.

    Block counts are accumulated in batches, so the matrix size is bounded by the temperature
    range rather than by the number of blocks in a dense district.
    """
    distinct, rank = np.unique(sorted_values, return_inverse=True)
    histograms = np.zeros((len(distinct), in_range.shape[1]), np.int64)
    for start in range(0, len(rank), _COUNTS_PER_BATCH):
        batch = slice(start, start + _COUNTS_PER_BATCH)
        ranks, offsets = np.unique(rank[batch], return_index=True)
        histograms[ranks] += np.add.reduceat(
            in_range[block[batch]] * counts[batch, None], offsets
        )
    return distinct, histograms


def _leave_one_out_median_stats(
    sorted_values: np.ndarray, weights: np.ndarray, excluded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's count and middle-pair sum, leaving out one ``excluded`` value."""
    cum_counts = weights.cumsum(axis=0) - (sorted_values[:, None] >= excluded)
    n = cum_counts[-1]
    lower = (2 * cum_counts >= n).argmax(axis=0)
    upper = (2 * cum_counts > n).argmax(axis=0)
    return n, sorted_values[lower] + sorted_values[upper]


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]
