"""Balanced clustering and an in-memory graph index for nearest-centroid search."""

from typing import NamedTuple

import numpy as np

from playhead.llm.arrays import run_start_mask, positions_in_run

_MAX_CELLS_PER_BATCH = 2**21
_ENTRY_POINTS = 16


class NearestCentroids(NamedTuple):
    """Search results sorted by vector, then distance; ``ratios`` are distances divided by the nearest distance."""

    vectors: np.ndarray
    centroids: np.ndarray
    ranks: np.ndarray
    ratios: np.ndarray


def fit_balanced_centroids(
    points: np.ndarray, max_clusters: int, iterations: int = 8, seed: int = 0
) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids using bisecting k-means constrained to equal-sized clusters."""
    rng, centroids = np.random.default_rng(seed), []
    stack = [(points, min(max_clusters, len(points)))]
    while stack:
        members, n_clusters = stack.pop()
        if n_clusters == 1:
            centroids.append(members.mean(axis=0))
            continue
        split_index = len(members) * (n_clusters // 2) // n_clusters
        direction = rng.normal(size=points.shape[1])
        for _ in range(iterations):
            left, right = np.split(
                members[np.argsort(members @ direction, kind="stable")], [split_index]
            )
            direction = right.mean(axis=0) - left.mean(axis=0)
        stack += [(left, n_clusters // 2), (right, n_clusters - n_clusters // 2)]
    return np.array(centroids)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows via a matrix product, which incurs rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def paired_distances(
    left: np.ndarray, left_ids: np.ndarray, right: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Compute exact Euclidean distances between corresponding rows of ``left[left_ids]`` and ``right[right_ids]``."""
    distances = np.empty(len(left_ids))
    chunk_size = max(1, 2**16 // left.shape[1])
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(left_ids), chunk_size)
    ):
        distances[chunk] = ((left[left_ids[chunk]] - right[right_ids[chunk]]) ** 2).sum(
            axis=1
        )
    return np.sqrt(distances)


class CentroidGraph:
    """Graph linking each centroid to its ``degree`` nearest neighbors and to power-of-two offsets on a ring.

    Centroids are numbered in the leaf order of the bisection tree, so the ring links connect all regions
    of the space in a few hops, regardless of the distance between clusters.
    """

    def __init__(self, centroids: np.ndarray, degree: int = 16) -> None:
        self.centroids = centroids
        n_centroids = len(centroids)
        chunks = np.array_split(
            centroids, 1 + n_centroids * n_centroids // _MAX_CELLS_PER_BATCH
        )
        k = min(degree, n_centroids - 1)
        neighbors = [
            np.argpartition(squared_distances(chunk, centroids), k)[:, : k + 1].copy()
            for chunk in chunks
        ]
        ring_links = (
            np.arange(n_centroids)[:, None] + 2 ** np.arange(n_centroids.bit_length())
        ) % n_centroids
        self.links = np.hstack([np.vstack(neighbors), ring_links])

    @property
    def batch_size(self) -> int:
        """Maximum vectors per search call, assuming the worst case where each visits every centroid."""
        return max(1, _MAX_CELLS_PER_BATCH // self.links.size)

    def search(
        self, vectors: np.ndarray, beam: int, ratio: float = 1.0
    ) -> NearestCentroids:
        """Run best-first search for the ``beam`` nearest centroids and all within ``ratio`` times the nearest distance."""
        n = len(self.centroids)
        visited = np.zeros(len(vectors) * n, bool)
        frontier = (
            np.arange(len(vectors))[:, None] * n
            + np.arange(0, n, max(1, n // _ENTRY_POINTS))
        ).ravel()
        candidates, distances = frontier[:0], np.zeros(0)
        while len(frontier):
            visited[frontier], n_existing = True, len(candidates)
            candidates = np.append(candidates, frontier)
            distances = np.append(
                distances,
                paired_distances(vectors, frontier // n, self.centroids, frontier % n),
            )
            order = np.lexsort([distances, candidates // n])
            ranks = positions_in_run(candidates[order] // n)
            min_distances = distances[order[np.arange(len(order)) - ranks]]
            ratios = distances[order] / np.maximum(
                min_distances, np.sqrt(np.finfo(float).tiny)
            )
            keep_mask = (ranks < beam) | (ratios <= ratio)
            to_expand = candidates[order[keep_mask & (order >= n_existing)]]
            candidates = candidates[order[keep_mask]]
            distances = distances[order[keep_mask]]
            frontier = (
                (to_expand - to_expand % n)[:, None] + self.links[to_expand % n]
            ).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[run_start_mask(frontier)]
        return NearestCentroids(
            candidates // n, candidates % n, ranks[keep_mask], ratios[keep_mask]
        )
