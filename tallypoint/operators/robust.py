"""k-center with outliers on a table of any size, using a bounded summary with an approximation guarantee.

A greedy cover that counts weight within b and covers within 2b succeeds once b reaches the diameter
of the optimal clusters. Narrowing b to within 2% thus gives at most 4.08 times the optimal radius on
the summary. In two dimensions, a grid summary sized by ``compute_grid_capacity`` moves no point by
more than 0.36 times the optimal radius, so the result is a 6-approximation on the full table.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from tallypoint.errors import validate_integer
from tallypoint.functions import geometry
from tallypoint.functions.greedy import WeightedPointSet, min_nonzero_distance
from tallypoint.functions.shards import hash_shard
from tallypoint.operators.cover import TiledPointSet
from tallypoint.operators.kcenter import RADII_PER_PASS
from tallypoint.operators.nearest import assign_nearest
from tallypoint.operators.scoring import BUCKETS_PER_DOUBLING, build_distance_histogram
from tallypoint.operators.summaries import PivotSummary, build_grid_summary
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.limits import limit
from tallypoint.runtime.tasks import Columns, map_groups
from tallypoint.runtime.workspace import CountedFrame

APPROXIMATION_FACTOR = 6
RADIUS_TOLERANCE_FACTOR = 1.02
MAX_REFINEMENT_STEPS = 8

# Points per center in each random shard used to compute the radius lower bound.
WITNESSES_PER_CENTER = 200

# Number of cells an optimal cluster would overlap if it were 16 cells wide on the next finer grid.
CELLS_PER_CENTER = 17 * 17


def compute_grid_capacity(k: int, z: int) -> int:
    """Return the grid summary size the approximation guarantee requires for ``k`` centers and ``z`` outliers."""
    return CELLS_PER_CENTER * validate_integer("k", k, 1) + validate_integer("z", z, 0)


def fit_robust_centers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Select 1 to ``k`` points as centers, allowing a total weight of up to ``z`` to remain uncovered."""
    capacity = compute_grid_capacity(k, z)
    if "weight" in points.columns:
        # Zero-weight points must not consume grid cells. Keep one so that there is always a center.
        points = points.filter("weight > 0").union(
            points.filter("weight = 0").orderBy("point_id").limit(1)
        )
        capacity += 1
    return fit_centers(build_grid_summary(points, capacity), k, z, capacity)


def fit_bicriteria_centers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Fit centers for an outlier count ``z`` that grows with the table, allowing up to ``2 * z`` outliers.

    ``z`` points are excluded while summarizing and ``z`` more while solving, which keeps the summary
    size independent of ``z``. The centers are then scored on all points, and the summary grows until
    that radius is provably within 6 times the optimal radius with only ``z`` outliers.
    """
    lower_bound = compute_radius_lower_bound(points, k, z)
    summary = PivotSummary(points, [z])
    while True:
        centers = CountedFrame.of(
            fit_centers(summary.weighted(), k, z, summary.size)
        ).frame
        radius = _compute_radius_upper_bound(
            assign_nearest(points.select("point_id", "features"), centers), 2 * z
        )
        # summary.reach bounds the displacement of each point, in both the optimal solution and this one.
        summary_lower_bound = (radius - summary.reach[z]) / (
            4 * RADIUS_TOLERANCE_FACTOR**2
        ) - summary.reach[z]
        if radius <= APPROXIMATION_FACTOR * max(lower_bound, summary_lower_bound):
            return centers
        summary.grow(2 * summary.size)


def compute_radius_lower_bound(points: DataFrame, k: int, z: int) -> float:
    """Return a lower bound on the optimal radius for ``k`` centers and ``z`` outliers, valid in any dimension.

    Runs farthest-first traversal on random shards. Each pick after a shard's k-th that is more than twice
    the radius from all earlier picks forces another outlier, and at most ``z`` outliers are allowed.
    """
    k = validate_integer("k", k, 1)
    z = validate_integer("z", z, 0)
    num_shards = points.count() // (WITNESSES_PER_CENTER * k) + 1
    sharded = points.select(
        "point_id", "features", hash_shard("point_id", num_shards).alias("shard")
    )
    picks = farthest_first(sharded, ["shard"], k + 2 * (z // num_shards + 1)).filter(
        col("pick") > k
    )
    return _compute_radius_upper_bound(picks.selectExpr("gap as distance"), z) / 2 ** (
        1 + 1 / BUCKETS_PER_DOUBLING
    )


def fit_centers(summary: DataFrame, k: int, z: int, rows: int) -> DataFrame:
    """Fit 1 to ``k`` centers to a summary of at most ``rows`` rows and return ``center_id, features``.

    A summary within the ``solver_rows`` limit is solved in a single task. Larger ones use a tiled cover.
    """
    summary, max_task_rows = summary.select("point_id", "features", "weight"), limit(
        summary.sparkSession, "solver_rows"
    )
    counted = (
        CountedFrame(summary, rows)
        if rows <= max_task_rows
        else CountedFrame.stored(summary)
    )
    if counted.rows > max_task_rows:
        return _fit_by_tiles(counted.frame, k, z)

    def fit_group(points: Columns) -> Columns:
        ids, point_set = to_weighted_set(points)
        centers = fit_centers_locally(point_set, k, z)
        return {"center_id": ids[centers], "features": point_set.points[centers]}

    return map_groups(
        counted.frame, [], fit_group, "center_id bigint, features array<double>"
    )


def to_weighted_set(summary: Columns) -> tuple[np.ndarray, WeightedPointSet]:
    """Return a summary's sorted point ids and its weighted points in the same order."""
    order = np.argsort(summary["point_id"])
    return summary["point_id"][order], WeightedPointSet(
        summary["features"][order], summary["weight"][order]
    )


def fit_centers_locally(point_set: WeightedPointSet, k: int, z: int) -> list[int]:
    """Return the indexes of 1 to ``k`` centers within 4.08 times the optimal radius, computed in a single task."""
    return _refine_centers(
        point_set, _bisect_cover_radius(point_set, k, z) or [0], k, z
    )


def _compute_radius_upper_bound(assignments: DataFrame, z: int) -> float:
    """Return the maximum distance excluding the ``z`` largest, overestimated by at most one histogram bucket."""
    return (
        build_distance_histogram(assignments, [])
        .filter(f"beyond + weight > {z}")
        .agg(F.max("largest"))
        .first()[0]
        or 0.0
    )


def _fit_by_tiles(summary: DataFrame, k: int, z: int) -> DataFrame:
    """Fit centers by searching the full range of a double for the ball radius, testing log-spaced radii per pass."""
    tiled = TiledPointSet(summary)
    low = -1080.0
    high = 1022.0
    while high - low > math.log2(RADIUS_TOLERANCE_FACTOR):
        exponents = np.linspace(low, high, RADII_PER_PASS + 2).tolist()
        covers = tiled.covers(
            k, [(2**exponent, 2 * 2**exponent) for exponent in exponents]
        )
        is_feasible = expr(f"uncovered_weight <= {z} or guess = {RADII_PER_PASS + 1}")
        first_feasible = covers.filter(is_feasible).agg(F.min("guess")).first()[0]
        low = exponents[max(first_feasible - 1, 0)]
        high = exponents[first_feasible]
    centers = covers.filter(col("guess") == first_feasible).select(inline("centers"))
    selected = summary.orderBy("point_id").limit(1) if centers.isEmpty() else centers
    return selected.selectExpr("point_id as center_id", "features")


def _bisect_cover_radius(point_set: WeightedPointSet, k: int, z: int) -> list[int]:
    """Bisect between an infeasible and a feasible ball radius, and return the last feasible cover's centers."""
    cover = point_set.cover(k, 0.0, 0.0)
    if cover.uncovered_weight <= z:
        return cover.centers
    low = min_nonzero_distance(point_set.points) / 2
    high = np.nan_to_num(point_set.distances(0).max())
    centers = [0]
    while high > low * RADIUS_TOLERANCE_FACTOR:
        ball_radius = np.sqrt(low) * np.sqrt(high)
        cover = point_set.cover(k, ball_radius, 2 * ball_radius)
        if cover.uncovered_weight <= z:
            high, centers = ball_radius, cover.centers
        else:
            low = ball_radius
    return centers


def _refine_centers(
    point_set: WeightedPointSet, centers: list[int], k: int, z: int
) -> list[int]:
    """Add centers until there are ``k``, then iteratively recenter each cluster. Return the best solution seen."""
    points = point_set.points
    best = (np.inf, centers)
    seen = set()
    for _ in range(min(k, len(points)) + MAX_REFINEMENT_STEPS):
        (labels,), (squared_distances,) = geometry.find_nearest_centers(
            points, points[centers]
        )
        descending_order = np.argsort(-squared_distances, kind="stable")
        inliers = descending_order[np.cumsum(point_set.weights[descending_order]) > z]
        squared_radius = squared_distances[inliers[0]] if len(inliers) else 0.0
        best = min(best, (squared_radius, centers))
        if squared_radius == 0 or tuple(centers) in seen:
            break
        seen.add(tuple(centers))
        if len(centers) < k:
            centers = [*centers, int(inliers[0])]
        else:
            centers = [
                _find_central_member(points, inliers[labels[inliers] == cluster])
                for cluster in np.unique(labels[inliers])
            ]
    return sorted(set(best[1]))


def _find_central_member(points: np.ndarray, member_indexes: np.ndarray) -> int:
    """Return the index of the member that minimizes the maximum distance to the cluster's axis and diagonal extremes."""
    members = points[member_indexes]
    projections = np.hstack(
        [
            members,
            members + np.roll(members, 1, axis=1),
            members - np.roll(members, 1, axis=1),
        ]
    )
    extremes = members[
        np.union1d(projections.argmin(axis=0), projections.argmax(axis=0))
    ]
    return int(
        member_indexes[
            geometry.squared_distances(members, extremes).max(axis=1).argmin()
        ]
    )
