"""The in-memory part of a vector index: balanced centroids and a nearest-neighbour graph for searching them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Matrices are computed in chunks of about this many elements.
CHUNK_CELLS = 1 << 21

GRAPH_DEGREE = 24
BEAM_WIDTH = 16
ENTRY_NODES = 8
SPLIT_STEPS = 8
REFINE_STEPS = 6


def chunks(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    step = max(1, CHUNK_CELLS // max(1, cells_per_row))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    sq_norms = np.square(centroids).sum(axis=1)
    nearest = np.empty((len(points), k), np.int64)
    sq_distances = np.empty((len(points), k))
    for rows in chunks(len(points), len(centroids)):
        pairwise_sq = (
            np.square(points[rows]).sum(axis=1, keepdims=True)
            - 2 * points[rows] @ centroids.T
            + sq_norms
        )
        top_k = np.argpartition(pairwise_sq, k - 1, axis=1)[:, :k]
        nearest[rows] = np.take_along_axis(
            top_k, np.take_along_axis(pairwise_sq, top_k, 1).argsort(axis=1), 1
        )
        sq_distances[rows] = np.take_along_axis(pairwise_sq, nearest[rows], 1)
    return nearest, np.sqrt(np.maximum(sq_distances, 0))


def _balanced_split(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of ``k`` equal-sized clusters, using recursive 2-means that splits at a fixed rank."""
    if k == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (k // 2) // k
    direction = rng.normal(size=points.shape[1])
    for _ in range(SPLIT_STEPS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _balanced_split(low, k // 2, rng) + _balanced_split(high, k - k // 2, rng)


@dataclass(frozen=True)
class CentroidGraph:
    """A k-NN graph of centroids. ``neighbours`` also links each centroid to the next, so that all are reachable."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, k: int) -> CentroidGraph:
        """Fit balanced clusters and refine them with a few Lloyd iterations. Requires at least ``k`` points."""
        centroids = np.unique(
            _balanced_split(points, k, np.random.default_rng(0)), axis=0
        )
        for _ in range(REFINE_STEPS):
            labels = _nearest_centroids(points, centroids, 1)[0][:, 0]
            sizes = np.bincount(labels, minlength=len(centroids))
            sums = np.column_stack(
                [np.bincount(labels, coords, len(centroids)) for coords in points.T]
            )
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        next_ids = np.roll(np.arange(len(centroids)), -1)
        return cls(
            centroids,
            np.column_stack(
                [
                    _nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)[0],
                    next_ids,
                ]
            ),
        )

    def assign(
        self, points: np.ndarray, max_replicas: int, closure_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point with its nearest cluster and with others at most ``closure_ratio`` times as far.

        A cluster is skipped if its distance to an already selected one is less than half its distance to the point,
        since searches probe those two together.
        """
        nearest, distances = _nearest_centroids(points, self.centroids, max_replicas)
        selected = distances <= closure_ratio * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            for prev_rank in range(rank):
                deltas = (
                    self.centroids[nearest[:, rank]]
                    - self.centroids[nearest[:, prev_rank]]
                )
                max_distance = 2 * np.linalg.norm(deltas, axis=1)
                selected[:, rank] &= ~selected[:, prev_rank] | (
                    max_distance >= distances[:, rank]
                )
        return np.nonzero(selected)[0], nearest[selected]

    def select(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Return a point-by-cluster mask of the clusters found within ``ratio`` times the nearest distance."""
        masks = [
            self._search(points[rows], ratio)
            for rows in chunks(len(points), self.centroids.size)
        ]
        return np.concatenate([np.empty((0, len(self.centroids)), bool), *masks])

    def _search(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Run a beam search for all points at once, expanding every node that is in the beam or within ``ratio``."""
        shape = len(points), len(self.centroids)
        distances = np.full(shape, np.inf)
        expanded = np.zeros(shape, bool)
        discovered = np.zeros(shape, bool)
        discovered[:, :: max(1, shape[1] // ENTRY_NODES)] = True
        beam_index = min(BEAM_WIDTH, shape[1]) - 1
        while True:
            rows, nodes = np.nonzero(discovered & np.isinf(distances))
            deltas = points[rows] - self.centroids[nodes]
            distances[rows, nodes] = np.sqrt(
                np.einsum("ij,ij->i", deltas, deltas) + np.finfo(float).eps
            )
            radius = ratio * distances.min(axis=1, keepdims=True)
            is_candidate = distances <= np.maximum(
                radius, np.partition(distances, beam_index, axis=1)[:, [beam_index]]
            )
            rows, nodes = np.nonzero(is_candidate & discovered & ~expanded)
            if not len(rows):
                return distances <= radius
            expanded[rows, nodes] = True
            discovered[rows[:, None], self.neighbours[nodes]] = True
