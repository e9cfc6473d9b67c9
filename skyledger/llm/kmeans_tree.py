"""Hierarchical spherical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 10


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row of a matrix."""
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid norm overflow or underflow."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


class KMeansTree:
    """A k-means tree whose root has node ID 0. ``branches`` maps each internal node to the ID of
    its first child and the centroids of all its children, which have consecutive IDs.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: float):
        """Split a sample of unit vectors until leaves have at most ``leaf_size`` distinct ones."""
        self.branches: dict[int, tuple[int, np.ndarray]] = {}
        self.n_nodes = 1
        queue = deque([(0, sample)])
        while queue:
            node, points = queue.popleft()
            if len(points) <= leaf_size:
                continue
            centroids = _fit_kmeans(
                points, min(branching, int(np.ceil(len(points) / leaf_size)))
            )
            labels = (points @ centroids.T).argmax(axis=1)
            if len(clusters := np.unique(labels)) > 1:
                self.branches[node] = self.n_nodes, centroids[clusters]
                queue.extend(
                    enumerate((points[labels == c] for c in clusters), self.n_nodes)
                )
                self.n_nodes += len(clusters)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each unit vector by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if node in self.branches:
                first_child, centroids = self.branches[node]
                labels = (points[rows] @ centroids.T).argmax(axis=1)
                stack += [
                    (first_child + c, rows[labels == c])
                    for c in np.unique(labels).tolist()
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend to a leaf, queue the unexplored
        branches, and resume at the queued branch with the nearest centroid."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self.branches:
                first_child, centroids = self.branches[node]
                children = range(first_child, first_child + len(centroids))
                (_, node), *unexplored = sorted(
                    zip((centroids @ -query).tolist(), children)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to k unit-length centroids using Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(len(points))
    centroids = points[:1]
    while len(centroids) < k:
        dists = np.maximum(1 - (points @ centroids.T).max(axis=1) - 1e-12, 0)
        if not dists.any():
            break
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=dists / dists.sum())]]
        )
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        centroids = normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids
