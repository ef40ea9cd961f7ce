"""Select k and z based on how the k-center objective decreases as centers and outliers are added."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tallypoint.functions.greedy import WeightedPointSet
from tallypoint.operators.nearest import assign_nearest, assign_per_plan
from tallypoint.operators.robust import to_weighted_set, fit_centers_locally
from tallypoint.operators.scoring import (
    compute_covering_radius,
    build_distance_histogram,
)
from tallypoint.operators.summaries import PivotSummary
from tallypoint.runtime.limits import limit
from tallypoint.runtime.tasks import Columns, map_groups
from tallypoint.runtime.workspace import materialize

# Outlier fractions at which solutions are fitted and scored.
OUTLIER_FRACTIONS = (0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05)

# Pivots a summary needs per cluster, which bounds the number of clusters it can detect.
PIVOTS_PER_GROUP = 4

# A solution is at an elbow if its last center reduces the objective by at least this factor.
ELBOW_THRESHOLD = 1.5


class SolutionScore(NamedTuple):
    """A solution with ``k`` centers, scored with ``z`` outliers."""

    solution: str
    k: int
    z: int
    objective: float


def compute_center_penalty(k: int) -> float:
    """Return the objective multiplier for ``k`` centers. The second center raises it 1.19x, the eleventh 1.09x."""
    return (k + 7) ** 1.5


def choose_parameters(points: DataFrame, outlier_penalty: float = 1.3) -> DataFrame:
    """Find the k and z that minimize the penalized objective, and return that solution.

    Centers are penalized by ``compute_center_penalty``, and each percent of outliers must reduce the objective
    by a factor of ``outlier_penalty``. The summary size bounds k. The summary grows until the best solution
    is at an elbow, or until it contains every point or reaches the single-task solver limit.

    Returns one row per center: ``center_id, features, k, z, point_count``, the exact ``objective``,
    ``has_elbow`` (false if no elbow was found) and ``largest_k`` (the upper bound of the search).
    """
    points, point_count = points.select("point_id", "features"), points.count()
    # Round up so that a single isolated point in a small dataset can be an outlier instead of needing a center.
    outlier_budgets = sorted(
        {
            min(math.ceil(fraction * point_count), point_count // 2)
            for fraction in OUTLIER_FRACTIONS
        }
    )
    summary = PivotSummary(points, outlier_budgets)
    max_task_rows = limit(points.sparkSession, "solver_rows")

    def compute_penalized_cost(score: SolutionScore) -> tuple:
        penalty = compute_center_penalty(score.k) * outlier_penalty ** (
            100 * score.z / point_count
        )
        return score.objective * penalty, penalty, score.solution

    target_size = 2 * summary.size
    while True:
        summary.grow(min(target_size, max_task_rows))
        largest_k = max(summary.size // PIVOTS_PER_GROUP, 1)
        solutions = build_candidate_solutions(summary, largest_k)
        scores = [
            SolutionScore(*row)
            for row in compute_objective_curves(
                points, solutions, outlier_budgets
            ).collect()
        ]
        best = min(
            scores, key=compute_penalized_cost, default=SolutionScore("", 0, 0, 0.0)
        )
        smaller_k_objectives = [
            score.objective
            for score in scores
            if score.z == best.z and score.k < best.k
        ]
        has_elbow = (
            min(smaller_k_objectives, default=0.0) >= ELBOW_THRESHOLD * best.objective
        )
        if has_elbow or summary.is_exact or target_size >= max_task_rows:
            break
        target_size *= 4

    centers = solutions.filter(col("solution") == best.solution).drop("solution")
    exact_objective = compute_covering_radius(
        assign_nearest(points, centers), lit(best.z)
    ).agg(F.max("radius"))
    result = centers.selectExpr(
        "*", f"{best.k} as k", f"{best.z}L as z", f"{point_count}L as point_count"
    )
    return result.withColumns(
        {
            "objective": exact_objective.scalar(),
            "has_elbow": lit(has_elbow),
            "largest_k": lit(largest_k),
        }
    )


def build_candidate_solutions(summary: PivotSummary, largest_k: int) -> DataFrame:
    """Return ``solution, center_id, features`` for each outlier budget, fitted with its estimated best k and one center fewer."""
    problems = summary.weighted().withColumn("allowance", col("z"))
    fit = partial(_fit_candidates, reach=summary.reach, largest_k=largest_k)
    fitted = map_groups(
        problems,
        ["allowance"],
        fit,
        "solution string, center_id bigint, features array<double>",
    )
    return materialize(fitted.drop("allowance"))


def compute_objective_curves(
    points: DataFrame, solutions: DataFrame, outlier_budgets: Sequence[int]
) -> DataFrame:
    """Return ``solution, k, z, objective`` over all points, overestimating each objective by at most about 1%."""
    histogram = build_distance_histogram(
        assign_per_plan(points, solutions, "solution"), ["solution"]
    )
    bins_by_budget = histogram.withColumn(
        "z", explode(lit(sorted(set(outlier_budgets))).cast("array<bigint>"))
    )
    center_counts = solutions.groupBy("solution").agg(
        F.count("*").cast("int").alias("k")
    )
    cutoff_bins = bins_by_budget.filter("beyond <= z and z < beyond + weight")
    return cutoff_bins.join(center_counts, "solution").selectExpr(
        "solution", "k", "z", "largest as objective"
    )


def _fit_candidates(
    summary: Columns, reach: dict[int, float], largest_k: int
) -> Columns:
    (ids, point_set), z = to_weighted_set(summary), int(summary["z"][0])
    best_k_centers = fit_centers_locally(
        point_set, _estimate_best_k(point_set, z, reach[z], largest_k), z
    )
    smaller_k_centers = (
        fit_centers_locally(point_set, len(best_k_centers) - 1, z)
        if len(best_k_centers) > 1
        else []
    )
    names = [
        f"{z} outliers, {len(centers)} centers"
        for centers in (best_k_centers, smaller_k_centers)
        for _ in centers
    ]
    return {
        "solution": names,
        "center_id": ids[best_k_centers + smaller_k_centers],
        "features": point_set.points[best_k_centers + smaller_k_centers],
    }


def _estimate_best_k(
    point_set: WeightedPointSet, z: int, reach: float, largest_k: int
) -> int:
    """Return the k with the sharpest drop in radius or, if that is not an elbow, the lowest penalized radius.

    For nested clusters, this selects the most clearly separated level.
    """
    radii = np.nan_to_num(_compute_radii_by_k(point_set, z, largest_k) + reach)
    reduction_ratios = radii[:-1] / np.maximum(radii[1:], np.finfo(float).tiny)
    if reduction_ratios.max(initial=0) >= ELBOW_THRESHOLD:
        return int(reduction_ratios.argmax()) + 2
    return (
        int((radii * compute_center_penalty(np.arange(1, largest_k + 1))).argmin()) + 1
    )


def _compute_radii_by_k(
    point_set: WeightedPointSet, z: int, largest_k: int
) -> np.ndarray:
    """Compute the radius with at most k centers for every k up to ``largest_k``, in one farthest-first traversal.

    After each step, the lowest-weight clusters with a total weight of at most ``z`` count as outliers, not centers.
    """
    min_distances = np.full(len(point_set.points), np.inf)
    assignments = np.zeros(len(point_set.points), np.int64)
    radii = np.full(largest_k, np.inf)
    for center_index in count():
        new_distances = point_set.distances(int(min_distances.argmax()))
        assignments[new_distances < min_distances], min_distances = (
            center_index,
            np.minimum(min_distances, new_distances),
        )
        weights = np.bincount(assignments, point_set.weights)
        weight_order = np.argsort(weights, kind="stable")
        is_center = np.ones(len(weights), bool)
        is_center[weight_order[:-1]] = np.cumsum(weights[weight_order[:-1]]) > z
        k = int(is_center.sum())
        radii[k - 1 :] = np.minimum(
            radii[k - 1 :], min_distances[is_center[assignments]].max()
        )
        if k >= largest_k or not min_distances.any():
            return radii
