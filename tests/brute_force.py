"""Brute-force reference implementations for validating the point algorithms on small inputs."""

from itertools import combinations, count

import numpy as np

from tests.support import run_sql


def distances(points, other_points):
    points, other_points = np.asarray(points, dtype=float), np.asarray(
        other_points, dtype=float
    )
    return np.sqrt(
        sum(
            (points[:, axis, None] - other_points[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
    )


def farthest_first_traversal(points, max_centers):
    """Return the indices of the selected centers, starting from the first point."""
    center_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(center_indices) < max_centers and min_distances.max() > 0:
        center_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, distances(points[center_indices[-1:]], points)[0]
        )
    return center_indices


def radius_excluding_outliers(min_distances, z, weights=None):
    """Return the smallest radius that leaves a total weight of at most ``z`` uncovered."""
    weights = np.ones(len(min_distances)) if weights is None else weights
    order = np.argsort(-min_distances)
    return min_distances[order][np.cumsum(weights[order]) > z].max(initial=0.0)


def optimal_radius(points, k, z, weights=None):
    """Return the minimum radius over all choices of ``k`` points as centers, by exhaustive search."""
    distance_matrix = distances(points, points)
    center_sets = combinations(range(len(points)), min(k, len(points)))
    return min(
        radius_excluding_outliers(
            distance_matrix[list(centers)].min(axis=0), z, weights
        )
        for centers in center_sets
    )


def greedy_cover(distance_matrix, weights, k, ball, reach):
    """Run one greedy cover and return its center indices and the total uncovered weight."""
    uncovered_weights = np.array(weights, dtype=float)
    centers = []
    while len(centers) < k and uncovered_weights.sum() > 0:
        centers.append(int(((distance_matrix <= ball) @ uncovered_weights).argmax()))
        uncovered_weights[distance_matrix[centers[-1]] <= reach] = 0
    return centers, uncovered_weights.sum()


def radius_search(points, weights, k, z, alpha=0):
    """Double the radius until the greedy cover succeeds; return the center indices and the iteration count."""
    distance_matrix = distances(points, points)
    distinct_indices = [
        index for index in range(len(points)) if distance_matrix[index, :index].all()
    ][: k + z + 1]
    positive_distances = [
        block[block > 0]
        for block in (
            distance_matrix[: k + z + 1, : k + z + 1],
            distance_matrix[np.ix_(distinct_indices, distinct_indices)],
        )
    ]
    radius = next(
        (values.min() / 2 for values in positive_distances if len(values)), 0.0
    )
    for iteration in count(1):
        centers, uncovered_weight = greedy_cover(
            distance_matrix,
            weights,
            k,
            (1 + 2 * alpha) * radius,
            (3 + 4 * alpha) * radius,
        )
        if uncovered_weight <= z:
            return centers, iteration
        radius *= 2


def two_round_clustering(ids, points, k, z, num_shards):
    """Run two-round clustering and return the center vectors and the number of radius search iterations."""
    coresets, weights = [], []
    for shard in np.unique(np.mod(ids, num_shards)):
        shard_points = points[np.mod(ids, num_shards) == shard]
        coresets.append(shard_points[farthest_first_traversal(shard_points, k + z + 1)])
        weights.append(
            np.bincount(distances(shard_points, coresets[-1]).argmin(axis=1))
        )
    centers, num_iterations = radius_search(
        np.vstack(coresets), np.hstack(weights), k, z, alpha=2
    )
    return np.vstack(coresets)[centers], num_iterations


def radius_lower_bound(points, k, z, weights=None):
    """Return a lower bound on the optimal radius, by binary search for where the greedy cover stops failing."""
    weights = np.ones(len(points)) if weights is None else weights
    distance_matrix = distances(points, points)
    radii = np.unique(distance_matrix)
    low, high = -1, len(radii) - 1
    while high - low > 1:
        middle = (low + high) // 2
        if (
            greedy_cover(distance_matrix, weights, k, radii[middle], 3 * radii[middle])[
                1
            ]
            > z
        ):
            low = middle
        else:
            high = middle
    return radii[high]


def enclosing_radius(points):
    """Return the radius of the minimum enclosing circle of 2D points, using nested ternary search."""

    def minimize(cost, low, high):
        for _ in range(45):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    x, y = np.unique(points, axis=0).T
    return minimize(
        lambda cx: minimize(
            lambda cy: np.hypot(x - cx, y - cy).max(), y.min(), y.max()
        ),
        x.min(),
        x.max(),
    )


class Points:
    """Points loaded from a DuckDB query whose first columns are an id and ``features``, sorted by id."""

    def __init__(self, statement, folder):
        self.table = run_sql(f"{statement} order by 1", folder)
        self.ids = self.table[0].to_pylist()
        self.features = np.array(self.table["features"].to_pylist())
        self._place = {point_id: index for index, point_id in enumerate(self.ids)}

    def __len__(self):
        return len(self.ids)

    def __getitem__(self, column):
        return self.table[column].to_numpy()

    def at(self, ids):
        return self.features[[self._place[point_id] for point_id in ids]]

    def gaps_to(self, centers):
        return distances(self.features, centers).min(axis=1)
