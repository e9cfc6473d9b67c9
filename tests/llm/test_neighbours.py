import math

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.kmeans_tree import KMeansTree, normalize_rows
from skyledger.llm.neighbours import (
    build_index,
    calibrate_probes,
    find_nearest_neighbours,
)
from skyledger.llm.queries import nearest_embeddings, read_table
from tests.llm.corpora import collect_rows, table

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
    [1.0, 2.0, 3.0],
]


def make_vectors_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        leaf=pa.string(),
    )


def cosine(a, b):
    return math.fsum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))


def exact_neighbours(vectors, query_id, k):
    candidates = [
        (-cosine(vectors[query_id], v), vec_id)
        for vec_id, v in vectors.items()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id)
        for rank, (_, vec_id) in enumerate(sorted(candidates)[:k], 1)
    ]


def test_recall_and_scores_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    exact_pairs = {
        (q, n)
        for i in vectors
        if i % 50 == 0
        for q, _, n in exact_neighbours(vectors, i, 5)
    }
    actual = nearest_embeddings(spark, data_dir).collect()
    assert len(actual) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(exact_pairs)
    for row in actual:
        assert row.score == pytest.approx(
            cosine(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_clustered_data_needs_few_probes_and_oversized_leaf_is_fully_scanned(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 8)).repeat(20, axis=0) + 0.02 * rng.normal(
        size=(600, 8)
    )
    vectors = dict(enumerate(np.vstack([points, np.ones((300, 8))]).tolist()))
    vectors_df = make_vectors_df(spark, [*vectors.items()])
    index = build_index(vectors_df, branching=4, leaf_rows=30)
    queries_df = vectors_df.filter("vec_id % 9 = 0")
    assert (
        calibrate_probes(index, queries_df, 5, 0.95, 40)
        < np.count_nonzero(index.leaf_sizes) / 4
    )
    actual = (
        find_nearest_neighbours(index, queries_df, 5, recall=1, tile_rows=16)
        .drop("score")
        .collect()
    )
    expected = [
        row
        for query_id in range(0, 900, 9)
        for row in exact_neighbours(vectors, query_id, 5)
    ]
    assert sorted(actual) == expected


def test_search_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = normalize_rows(np.random.default_rng(2).normal(size=(500, 6)))
    tree = KMeansTree(points, branching=3, leaf_size=20)
    leaves = tree.leaves_of(points)
    for point, leaf in zip(points[:20], leaves):
        probe_order = list(tree.best_bins_first(point))
        assert probe_order[0] == leaf and sorted(probe_order) == sorted(set(leaves))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(INVALID_VECTORS, 10)]
    )
    assert collect_rows(
        find_nearest_neighbours(build_index(vectors_df), vectors_df, 5)
    ) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 1.0),
        (1, 2, 2, -1.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -1.0),
    ]


def test_handles_empty_index_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    vectors_df = make_vectors_df(spark, [(0, [1.0]), (1, [2.0])])
    assert find_nearest_neighbours(build_index(empty_df), vectors_df, 5).isEmpty()
    assert find_nearest_neighbours(build_index(vectors_df), empty_df, 5).isEmpty()
