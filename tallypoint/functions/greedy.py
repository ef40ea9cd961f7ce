"""Greedy ball cover (Charikar et al., 2001) for point sets that fit in a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallypoint.functions import geometry

# Up to this many points, precomputing the distance matrix is cheaper than a new search per radius.
MATRIX_POINTS = 1024

# Floating-point sums depend on summation order, so quantize them to this fraction of the total weight.
WEIGHT_RESOLUTION = 2.0**-40

# Base sample size for the heavy-neighborhood search; a few points are added per requested neighborhood.
SITES = 256


class Cover(NamedTuple):
    """Greedy cover result: center indexes, per-center ball and covered weights, uncovered weight and covered radius."""

    centers: list[int]
    ball_weights: list[float]
    covered_weights: list[float]
    uncovered_weight: float
    covered_radius: float


class WeightedPointSet:
    """Weighted points in tie-breaking order, reusable for covers at different radii."""

    def __init__(self, points: np.ndarray, weights: np.ndarray) -> None:
        self.points = points
        self.weights = weights
        self.total_weight = weights.sum()
        use_matrix = len(points) <= MATRIX_POINTS
        self._matrix = (
            np.sqrt(geometry.squared_distances(points, points)) if use_matrix else None
        )

    def cover(
        self, k: int, ball: float, reach: float, ball_weights: np.ndarray | None = None
    ) -> Cover:
        """Greedily select up to ``k`` centers.

        Each step picks the point with the most uncovered weight within radius ``ball``, then covers
        all points within radius ``reach``. Pass ``ball_weights`` to reuse precomputed initial weights.
        """
        centers = []
        selected_weights = []
        covered_weights = []
        min_distances = np.full(len(self.points), np.inf)
        uncovered = np.flatnonzero(self.weights)
        ball_weights = (
            self._ball_weights(uncovered, ball)
            if ball_weights is None
            else ball_weights.copy()
        )
        while len(centers) < k and len(uncovered):
            best = int(quantize_weights(ball_weights, self.total_weight).argmax())
            np.minimum(min_distances, self.distances(best), out=min_distances)
            is_covered = min_distances[uncovered] <= reach
            newly_covered = uncovered[is_covered]
            uncovered = uncovered[~is_covered]
            centers.append(best)
            selected_weights.append(ball_weights[best])
            covered_weights.append(self.weights[newly_covered].sum())
            if len(centers) < k and len(uncovered):
                ball_weights -= self._ball_weights(newly_covered, ball)
        return Cover(
            centers,
            selected_weights,
            covered_weights,
            self.weights[uncovered].sum(),
            min_distances[min_distances <= reach].max(initial=0.0),
        )

    def spread(self, count: int) -> float:
        """Return the minimum separation of ``count`` farthest-first points of weight >= 1, or 0 if there are fewer."""
        min_distances = np.where(self.weights >= 1, np.inf, 0.0)
        separation = 0.0
        for _ in range(count if count <= len(min_distances) else 0):
            farthest = min_distances.argmax()
            separation = min_distances[farthest]
            min_distances = np.minimum(min_distances, self.distances(farthest))
        return separation

    def distances(self, index: int) -> np.ndarray:
        """Return the distance from every point to the point at ``index``."""
        return (
            geometry.distances_to(self.points, self.points[index])
            if self._matrix is None
            else self._matrix[index]
        )

    def _ball_weights(self, members: np.ndarray, radius: float) -> np.ndarray:
        if self._matrix is None:
            return geometry.ball_sums(
                self.points, self.points[members], self.weights[members], radius
            )
        return self.weights[members] @ (self._matrix[members] <= radius)


def quantize_weights(ball_weights: np.ndarray, total_weight: float) -> np.ndarray:
    """Quantize ball weights to integer scores so that sums differing only by rounding error compare equal."""
    if ball_weights.dtype.kind != "f":
        return ball_weights
    return np.rint(ball_weights / (total_weight or 1.0) / WEIGHT_RESOLUTION).astype(
        np.int64
    )


def find_heaviest_ball(
    queries: np.ndarray,
    ids: np.ndarray,
    base_weights: np.ndarray,
    parts: list[tuple[np.ndarray, np.ndarray]],
    radius: float,
    total_weight: float,
) -> tuple[int, int, int, float]:
    """Return the negated quantized weight, id, index and weight of the heaviest ball, breaking ties by lowest id.

    A ball's weight is its ``base_weights`` entry plus the weight of the points in ``parts`` within ``radius``.
    Balls are evaluated in descending order of upper bound until no remaining candidate can beat the best.
    """
    upper_bounds = quantize_weights(
        base_weights
        + sum(geometry.ball_sum_upper_bounds(queries, *part, radius) for part in parts),
        total_weight,
    )
    pending = np.lexsort((ids, -upper_bounds))
    batch_size = 4
    best_per_batch = []
    while len(pending):
        batch, pending, batch_size = (
            pending[:batch_size],
            pending[batch_size:],
            8 * batch_size,
        )
        weights = base_weights[batch] + sum(
            geometry.ball_sums(queries[batch], *part, radius) for part in parts
        )
        neg_scores = -quantize_weights(weights, total_weight)
        best = np.lexsort((ids[batch], neg_scores))[0]
        best_per_batch.append(
            (neg_scores[best], ids[batch[best]], batch[best], weights[best])
        )
        neg_bounds = -upper_bounds[pending]
        pending = pending[
            (neg_bounds < neg_scores[best])
            | (neg_bounds == neg_scores[best]) & (ids[pending] < ids[batch[best]])
        ]
    return min(best_per_batch)


def heavy_neighborhood_separation(
    points: np.ndarray, weights: np.ndarray, count: int, weight: float
) -> float:
    """Return a lower bound on the separation of ``count`` neighborhoods each heavier than ``weight``; 0 if not found."""
    points = np.asfortranarray(points)
    tolerance_factor = 1 + geometry.ROUNDING
    if count > len(points) or weights.sum() <= weight * tolerance_factor:
        return 0.0
    samples = points[:: -(-len(points) // (SITES + 4 * count))]
    radii = []
    for sample in samples:
        distances = geometry.distances_to(points, sample)
        order = np.argsort(distances)
        radii.append(
            tolerance_factor
            * distances[order][
                np.cumsum(weights[order]) > weight * tolerance_factor
            ].min(initial=np.inf)
        )
    radii = np.array(radii)
    separations = np.full(len(samples), np.inf)
    selected = radii.argmin()
    for _ in range(count - 1):
        center_distances = (
            np.minimum(
                geometry.distances_to(samples, samples[selected]),
                geometry.TRUSTED_SCALE,
            )
            / tolerance_factor
        )
        separations = np.minimum(
            separations, center_distances - radii - radii[selected]
        )
        selected = separations.argmax()
    return max(float(separations[selected]), 0.0)


def min_nonzero_distance(points: np.ndarray) -> float:
    """Return the smallest nonzero pairwise distance, or 0 if all points coincide."""
    batch_size = max(1, geometry.BLOCK_PAIRS // len(points))
    blocks = (
        geometry.squared_distances(points[start : start + batch_size], points[start:])
        for start in range(0, len(points), batch_size)
    )
    return float(
        np.sqrt(
            min(
                (block[block > 0].min() for block in blocks if block.any()), default=0.0
            )
        )
    )


def estimate_initial_radius(points: np.ndarray, prefix: int) -> float:
    """Return half the smallest nonzero distance among the first ``prefix`` points.

    Falls back to the first ``prefix`` distinct vectors if those points all coincide.
    """
    if min_distance := min_nonzero_distance(points[:prefix]):
        return min_distance / 2
    _, first_seen = np.unique(points + 0.0, axis=0, return_index=True)
    return min_nonzero_distance(points[np.sort(first_seen)[:prefix]]) / 2
