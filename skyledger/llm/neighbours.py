"""Approximate nearest-neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe
leaves in best-bin-first order. The probe count is calibrated by finding the exact neighbours of
sampled queries by brute force and choosing the smallest count that reaches the target recall.

Each leaf's vectors and queries are cogrouped into tiles of bounded size, so a skewed leaf is
distributed across many tasks and is still searched exhaustively.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import to_matrix
from skyledger.llm.kmeans_tree import KMeansTree, normalize_rows, rescale_rows
from skyledger.session import spread
from skyledger.sources.scratch import materialize

RECALL = 0.95
BRANCHING = 16
LEAF_ROWS = 512
MIN_LEAVES = 16
SAMPLE_VALUES = 2_000_000
CALIBRATION_QUERIES = 400
TILE_ROWS = 1024

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, its indexed ``vec_id, embedding, leaf`` rows, and the row count per node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimension: int


def build_index(
    vectors: DataFrame,
    branching: int = BRANCHING,
    leaf_rows: int = LEAF_ROWS,
    sample_values: int = SAMPLE_VALUES,
) -> VectorIndex:
    """Index ``vec_id, embedding`` rows in a tree fitted on ``sample_values`` vector components.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has null or
    non-finite components, or differs from the most common dimension. Duplicate ids keep the
    lexicographically smallest vector.
    """
    valid_df = materialize(_filter_valid_vectors(vectors))
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, n_rows = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.filter(F.size("embedding") == dimension)

    _, sample = _sample_vectors(valid_df, max(sample_values // dimension, 1), dimension)
    n_leaves = max(n_rows / leaf_rows, MIN_LEAVES)
    tree = KMeansTree(
        normalize_rows(sample), branching, max(len(sample) / n_leaves, branching)
    )

    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(normalize_rows(to_matrix(embeddings, dimension)))
        )

    indexed_df = materialize(valid_df.withColumn("leaf", assign_leaf("embedding")))
    leaf_sizes = np.zeros(tree.n_nodes, np.int64)
    for node, size in indexed_df.groupBy("leaf").count().collect():
        leaf_sizes[node] = size
    return VectorIndex(tree, indexed_df, leaf_sizes, dimension)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the approximate k nearest neighbours of each query.

    The output columns are ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.
    Queries are ``vec_id, embedding`` rows, filtered as in ``build_index``. Self-matches by id are
    excluded. If fewer than k other rows exist, all are returned. Ties go to the smaller id.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    dimension = index.dimension
    queries = materialize(
        _filter_valid_vectors(queries).filter(F.size("embedding") == dimension)
    )
    n_probes = calibrate_probes(index, queries, k, recall, calibration_queries)

    @F.arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(embeddings, dimension))
        routes = [
            _select_probe_leaves(tree, leaf_sizes, point, n_probes, k + 1)
            for point in points
        ]
        return pa.array(routes, pa.list_(pa.int32()))

    def search_tile(query_rows: pa.Table, candidates: pa.Table) -> pa.Table:
        points = to_matrix(query_rows["embedding"], dimension)
        return pa.table(
            _find_nearest_in_batch(
                query_rows["vec_id"].to_numpy(), points, k, candidates
            )
        )

    routed_df = materialize(
        spread(queries, "vec_id").withColumn("route", route_queries("embedding"))
    )
    probes = routed_df.select("vec_id", "embedding", F.explode("route").alias("leaf"))
    return _select_top_k(
        _cogroup_tiles(probes, index.rows, tile_rows).applyInArrow(
            search_tile, _NEIGHBOURS_SCHEMA
        ),
        k,
    ).select("query_id", "rank", "vec_id", "score")


def calibrate_probes(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, n: int
) -> int:
    """Return the minimum number of leaf probes that reaches ``recall`` on ``n`` sampled queries."""
    ids, points = _sample_vectors(queries, n, index.dimension)
    candidates = index.rows.mapInArrow(
        partial(_brute_force_search, ids, points, k), _NEIGHBOURS_SCHEMA
    )
    neighbour_leaves = dict(
        _select_top_k(candidates, k)
        .groupBy("query_id")
        .agg(F.collect_list("leaf"))
        .collect()
    )
    probe_counts = []
    for query_id, point in zip(ids.tolist(), normalize_rows(points)):
        unprobed = neighbour_leaves.get(query_id, [])
        for n_probes, leaf in enumerate(index.tree.best_bins_first(point), 1):
            probe_counts += [n_probes] * unprobed.count(leaf)
            if not (unprobed := [other for other in unprobed if other != leaf]):
                break
    return (
        sorted(probe_counts)[math.ceil(recall * len(probe_counts)) - 1]
        if probe_counts
        else 1
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        vectors.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(
    vectors: DataFrame, n: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most n rows by id hash and return their ids and vectors."""
    sample_ids = vectors.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(n)
    rows = (
        vectors.join(F.broadcast(sample_ids), "vec_id", "left_semi")
        .toArrow()
        .sort_by("vec_id")
    )
    return rows["vec_id"].to_numpy(), to_matrix(rows["embedding"], dimension)


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    point: np.ndarray,
    n_probes: int,
    n_rows: int,
) -> list[int]:
    """Return a query's first ``n_probes`` leaves, adding more until they cover ``n_rows`` rows."""
    leaves = []
    for leaf in tree.best_bins_first(point):
        leaves.append(leaf)
        n_rows -= leaf_sizes[leaf]
        if len(leaves) >= n_probes and n_rows <= 0:
            break
    return leaves


def _cogroup_tiles(probes: DataFrame, vectors: DataFrame, tile_rows: int):
    """Salt each leaf's probes into panels and its vectors into blocks, then cogroup every pair."""

    def count_splits(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy("leaf").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"n_{salt_col}s")
        )

    # Safe to broadcast: there is one row per leaf, and the sample size bounds the leaf count.
    grid = F.broadcast(
        materialize(
            count_splits(probes, "panel").join(count_splits(vectors, "block"), "leaf")
        )
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        tiled_df = df.join(grid, "leaf").selectExpr(
            "vec_id",
            "embedding",
            "leaf",
            f"pmod(xxhash64(vec_id), n_{salt_col}s) AS {salt_col}",
            f"explode(sequence(0L, n_{replica_col}s - 1)) AS {replica_col}",
        )
        return spread(tiled_df, "leaf", "panel", "block").groupBy(
            "leaf", "panel", "block"
        )

    return group_by_tile(probes, "panel", "block").cogroup(
        group_by_tile(vectors, "block", "panel")
    )


def _brute_force_search(
    ids: np.ndarray, points: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _find_nearest_in_batch(ids, points, k, batch)


def _find_nearest_in_batch(
    query_ids: np.ndarray, queries: np.ndarray, k: int, batch: pa.Table | pa.RecordBatch
) -> pa.RecordBatch:
    """Return each query's k nearest neighbours within a batch.

    A matrix product selects the candidates. Its rounding depends on row position, so candidates
    are rescored pairwise to give identical vectors exactly the same score in any tile.
    """
    ids = batch["vec_id"].to_numpy()
    queries = rescale_rows(queries)
    vectors = rescale_rows(to_matrix(batch["embedding"], queries.shape[1]))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    approx_scores = normalize_rows(queries) @ (vectors / norms[:, None]).T
    approx_scores[query_ids[:, None] == ids] = -np.inf
    thresholds = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if len(ids) > k
        else np.full(len(approx_scores), -2)
    )

    neighbour_indices = [np.zeros(0, int)]
    scores = [np.zeros(0)]
    for query, candidates in zip(
        queries, approx_scores >= thresholds[:, None] - _ROUNDING_TOLERANCE
    ):
        candidates = np.flatnonzero(candidates)
        exact_scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.sqrt((query * query).sum())
        )
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        neighbour_indices.append(candidates[top_k])
        scores.append(exact_scores[top_k])
    row_indices = np.concatenate(neighbour_indices)
    return pa.record_batch(
        {
            "query_id": np.repeat(
                query_ids,
                np.array([len(indices) for indices in neighbour_indices[1:]], int),
            ),
            "vec_id": ids[row_indices],
            "score": np.concatenate(scores),
            "leaf": batch["leaf"].to_numpy()[row_indices],
        }
    )


def _select_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return neighbours.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )
