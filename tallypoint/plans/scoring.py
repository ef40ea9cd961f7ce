"""Queries that score the manually defined center plans against the pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallypoint.operators import scoring
from tallypoint.operators.coresets import with_shards
from tallypoint.operators.enclosing import recenter
from tallypoint.operators.nearest import CenterIndex, assign_per_plan
from tallypoint.operators.selection import compute_optimality_gaps
from tallypoint.plans.inputs import (
    NUM_OUTLIERS,
    NUM_SHARDS,
    pickups,
    read_plan_centers,
    read_weighted_pickups,
)

ALLOWANCES = [0, 1, 3, 100, 300]
RADIUS_LADDER = [1000 * 2**step for step in range(16)]
PERMILLES = [500, 900, 990, 999]


def cluster_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pickups nearest to each center of the current plan."""
    return scoring.compute_cluster_sizes(
        pickups(spark, folder), _load_center_index(spark, folder)
    )


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, radius and mean distance of the current plan's clusters, excluding the 100 outliers."""
    return scoring.compute_cluster_profiles(
        pickups(spark, folder), _load_center_index(spark, folder), NUM_OUTLIERS
    )


def shard_farthest_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's 101 pickups farthest from the current plan's centers, which suffice to score the plan."""
    assigned_df = _load_center_index(spark, folder).assign(
        with_shards(pickups(spark, folder), NUM_SHARDS)
    )
    farthest_df = scoring.farthest(assigned_df, NUM_OUTLIERS + 1, ["shard"])
    return farthest_df.selectExpr("shard", "int(position)", "point_id", "distance")


def farthest_point(spark: SparkSession, folder: str) -> DataFrame:
    """For each plan, return the pickup farthest from its nearest center, the candidate for the next center."""
    assigned_df = assign_per_plan(
        pickups(spark, folder),
        read_plan_centers(spark, folder),
        "plan_name",
        farthest=1,
    )
    return scoring.farthest(assigned_df, 1, ["plan_name"]).select(
        "plan_name", "point_id", "center_id", "distance"
    )


def kcenter_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plan's k-center objective for five outlier budgets."""
    points_df = pickups(spark, folder)
    objectives_df = scoring.compute_objectives(
        points_df, read_plan_centers(spark, folder), "plan_name", ALLOWANCES
    )
    return objectives_df.select(
        "plan_name",
        "z",
        points_df.agg(count("*")).scalar().alias("point_count"),
        "objective",
    )


def plan_optimality_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an upper bound on each plan's gap to the optimal objective for the same number of centers."""
    return compute_optimality_gaps(
        pickups(spark, folder),
        read_plan_centers(spark, folder),
        "plan_name",
        NUM_OUTLIERS,
    )


def uncovered_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plan's uncovered weight at doubling radii, flagging radii where it is at most 100 as feasible."""
    uncovered_df = scoring.count_uncovered_by_radius(
        _compute_weighted_distances(spark, folder), RADIUS_LADDER, ["plan_name"]
    )
    is_feasible = col("uncovered_weight") <= NUM_OUTLIERS
    return uncovered_df.withColumns(
        {"radius": col("radius").cast("bigint"), "is_feasible": is_feasible}
    )


def weighted_plan_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact radius that each plan needs to cover at least 99% of the total weight."""
    radii_df = scoring.compute_covering_radius(
        _compute_weighted_distances(spark, folder),
        expr("total_weight div 100"),
        ["plan_name"],
    )
    return radii_df.drop("total_weight")


def plan_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how pickups are reassigned between clusters when the proposed plan replaces the current one."""
    return scoring.count_reassignments(
        pickups(spark, folder),
        _load_center_index(spark, folder),
        _load_center_index(spark, folder, "proposed"),
    )


def center_removal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current plan's objective with each of its centers removed in turn."""
    return scoring.compute_removal_impact(
        pickups(spark, folder), _load_center_index(spark, folder), NUM_OUTLIERS
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of the distances in each cluster of the current plan."""
    return scoring.compute_distance_quantiles(
        _load_center_index(spark, folder).assign(pickups(spark, folder)), PERMILLES
    )


def recenter_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each center of the current plan to reduce its cluster's radius."""
    return recenter(
        pickups(spark, folder), _load_center_index(spark, folder), NUM_OUTLIERS
    )


def _load_center_index(
    spark: SparkSession, folder: str, name: str = "current"
) -> CenterIndex:
    return CenterIndex(read_plan_centers(spark, folder, name))


def _compute_weighted_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pickup's weight and nearest-center distance per plan. Zero-weight rows retain plans with no pickups."""
    centers_df = read_plan_centers(spark, folder)
    assigned_df = assign_per_plan(
        read_weighted_pickups(spark, folder), centers_df, "plan_name"
    )
    return assigned_df.select("plan_name", "weight", "distance").union(
        centers_df.selectExpr("plan_name", "0L", "0D")
    )
