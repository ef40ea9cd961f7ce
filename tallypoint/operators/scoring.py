"""Score a clustering from its assignments: points with a ``center_id`` and a ``distance``.

The k-center objective is the maximum distance after excluding the z largest. When distances tie,
the lowest ``point_id`` ranks as the farthest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tallypoint.errors import validate_integer
from tallypoint.functions.vectors import get_weight_column, weight_type
from tallypoint.operators.nearest import CenterIndex, assign_per_plan
from tallypoint.operators.ranking import top_n_per_group, with_exclusive_prefix_sum
from tallypoint.runtime.tasks import GLOBAL_GROUP_KEY
from tallypoint.runtime.workspace import CountedFrame, materialize

# Distance histograms have this many buckets per doubling, so each is about 1% wide.
BUCKETS_PER_DOUBLING = 64


def farthest(assignments: DataFrame, count: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``count`` farthest points with their 1-based ``position``."""
    return top_n_per_group(assignments, keys, [desc("distance"), "point_id"], count)


def objective(assignments: DataFrame, z: int) -> Column:
    """Return the objective as a scalar subquery; null if every point is an outlier."""
    cutoff_rank = validate_integer("z", z, 0) + 1
    farthest_inlier = farthest(
        assignments.select("point_id", "distance"), cutoff_rank
    ).filter(col("position") == cutoff_rank)
    return farthest_inlier.agg(F.max("distance")).scalar().alias("objective")


def compute_objectives(
    points: DataFrame, centers: DataFrame, plan_col: str, z_values: Sequence[int]
) -> DataFrame:
    """Return ``plan_col, z, objective`` for every plan in ``centers`` and each outlier count in ``z_values``."""
    cutoff_rank = max(z_values, default=0) + 1
    tail = farthest(
        assign_per_plan(
            points.select("point_id", "features"), centers, plan_col, cutoff_rank
        ),
        cutoff_rank,
        [plan_col],
    )
    objectives = tail.select(
        plan_col, (col("position") - 1).alias("z"), col("distance").alias("objective")
    )
    exploded_z = explode(lit(sorted(set(z_values))).cast("array<int>"))
    return (
        centers.select(plan_col)
        .distinct()
        .withColumn("z", exploded_z)
        .join(objectives, [plan_col, "z"], "left")
    )


def with_outlier_flag(assignments: DataFrame, z: int) -> DataFrame:
    """Flag the ``z`` farthest points as ``is_outlier`` by comparing each point with the z-th farthest."""
    if not validate_integer("z", z, 0):
        return assignments.withColumn("is_outlier", lit(False))
    sort_key = expr("struct(-distance as nearness, point_id)")
    cutoff_key = (
        farthest(assignments.select("point_id", "distance"), z)
        .agg(F.max(sort_key))
        .scalar()
    )
    return assignments.withColumn("is_outlier", sort_key <= cutoff_key)


def compute_cluster_sizes(points: DataFrame, index: CenterIndex) -> DataFrame:
    """Return ``center_id, point_count`` for every center, including empty clusters."""
    counts = (
        index.assign(points).groupBy("center_id").agg(F.count("*").alias("point_count"))
    )
    return (
        index.centers.select("center_id")
        .join(counts, "center_id", "left")
        .fillna(0, ["point_count"])
    )


def compute_cluster_profiles(
    points: DataFrame, index: CenterIndex, z: int
) -> DataFrame:
    """Compute each center's member and outlier counts, and its members' maximum and mean distance."""
    member_distance = when(~col("is_outlier"), col("distance"))
    cluster_stats = (
        with_outlier_flag(index.assign(points), z)
        .groupBy("center_id")
        .agg(
            F.count(member_distance).alias("member_count"),
            count_if("is_outlier").alias("outlier_count"),
            F.max(member_distance).alias("radius"),
            avg(member_distance).alias("mean_distance"),
        )
    )
    profiles = index.centers.select("center_id").join(
        cluster_stats, "center_id", "left"
    )
    return profiles.fillna(0, ["member_count", "outlier_count"])


def count_reassignments(
    points: DataFrame, old_index: CenterIndex, new_index: CenterIndex
) -> DataFrame:
    """Count the points that move from each old center to each new one, and how many end up closer."""
    old_assignments = old_index.assign(points).withColumnsRenamed(
        {"center_id": "old_center_id", "distance": "old_distance"}
    )
    return (
        new_index.assign(old_assignments)
        .groupBy("old_center_id", col("center_id").alias("new_center_id"))
        .agg(
            F.count("*").alias("point_count"),
            expr("count_if(distance < old_distance) as closer_count"),
            avg("old_distance").alias("mean_old_distance"),
            avg("distance").alias("mean_new_distance"),
        )
    )


def compute_removal_impact(points: DataFrame, index: CenterIndex, z: int) -> DataFrame:
    """Compute ``moved_points`` and ``objective_without`` for each center's removal, plus the baseline ``objective``.

    Removing a center only affects its own points, which fall back to their second-nearest center. The new
    z + 1 farthest are thus among those points and the old z + 1 farthest, so no reassignment pass is needed.
    """
    cutoff_rank = validate_integer("z", z, 0) + 1
    assignments = index.assign(points, runner_up=True)
    old_tail = materialize(
        farthest(
            assignments.selectExpr("point_id", "center_id as owner", "distance"),
            cutoff_rank,
        )
    )
    tail_array = old_tail.agg(
        collect_list(struct("point_id", "owner", "distance"))
    ).scalar()
    unaffected = index.centers.select("center_id", tail_array.alias("tail")).selectExpr(
        "center_id", "inline(tail)"
    )
    unaffected = unaffected.filter("owner != center_id").drop("owner")
    reassigned = assignments.selectExpr(
        "center_id", "point_id", "runner_up as distance"
    )

    new_objectives = farthest(
        reassigned.unionByName(unaffected), cutoff_rank, ["center_id"]
    ).filter(col("position") == cutoff_rank)
    has_multiple_centers = index.centers.agg(F.count("*") > 1).scalar()
    return (
        compute_cluster_sizes(points, index)
        .join(new_objectives, "center_id", "left")
        .select(
            "center_id",
            col("point_count").alias("moved_points"),
            when(has_multiple_centers, col("distance")).alias("objective_without"),
            old_tail.filter(col("position") == cutoff_rank)
            .agg(F.max("distance"))
            .scalar()
            .alias("objective"),
        )
    )


def count_uncovered_by_radius(
    assignments: DataFrame, radii: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count and total weight of each group's points beyond each ``radius``.

    Points are pre-aggregated by the number of radii they exceed, so only the aggregates are exploded per radius.
    """
    num_exceeded = expr(
        " + ".join(f"int(distance > {float(radius)!r}D)" for radius in radii)
    ).alias("exceeded")
    buckets = assignments.groupBy(*keys, num_exceeded).agg(
        F.count("*").alias("points"), F.sum("weight").alias("weight")
    )
    return (
        buckets.select("*", posexplode(lit(sorted(radii))).alias("rung", "radius"))
        .groupBy(*keys, "radius")
        .agg(
            expr("sum(if(exceeded > rung, points, 0L)) as uncovered_count"),
            expr("sum(if(exceeded > rung, weight, 0L)) as uncovered_weight"),
        )
    )


def compute_distance_quantiles(
    assignments: DataFrame, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Approximate each center's distance quantile per ``permille``, with relative rank error at most 1/``accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = assignments.groupBy("center_id").agg(
        F.count("*").alias("point_count"),
        percentile_approx("distance", probabilities, accuracy).alias("distance"),
    )
    exploded = inline(arrays_zip(lit(list(permilles)).alias("permille"), "distance"))
    return quantiles.select("center_id", "point_count", exploded).select(
        "center_id", "permille", "point_count", "distance"
    )


def build_distance_histogram(assignments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a log-scale distance histogram per group. The range of a double bounds the number of buckets.

    Each ``bucket`` has its count of ``points``, their ``weight``, its ``largest`` distance, the weight
    ``beyond`` it and the group's ``total_weight``.
    """
    buckets = (
        _with_bucket(assignments)
        .groupBy(*keys, "bucket")
        .agg(
            F.count("*").alias("points"),
            F.sum("weight").alias("weight"),
            F.max("distance").alias("largest"),
        )
    )
    window = Window.partitionBy(*keys)
    weight_beyond = F.sum("weight").over(window.orderBy(desc("bucket"))) - col("weight")
    return buckets.withColumns(
        {"beyond": weight_beyond, "total_weight": F.sum("weight").over(window)}
    )


def compute_covering_radius(
    assignments: DataFrame, allowed_weight: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact minimum radius that leaves at most ``allowed_weight`` uncovered in each group.

    ``allowed_weight`` may reference ``total_weight`` to scale with the data. A histogram locates the bucket
    where the cumulative weight exceeds it, and only that bucket's distances are sorted. Returns one row per
    non-empty group: ``total_weight, allowed_weight, radius, uncovered_weight``.
    """
    group_keys = list(keys) or [GLOBAL_GROUP_KEY]
    assignments = assignments.withColumn(GLOBAL_GROUP_KEY, lit(0))
    is_cutoff = "beyond <= allowed_weight and allowed_weight < beyond + weight"

    weight_cols = ["total_weight", "allowed_weight"]
    cutoff_buckets = CountedFrame.of(
        build_distance_histogram(assignments, group_keys)
        .withColumn("allowed_weight", allowed_weight.cast("bigint"))
        .groupBy(*group_keys, *weight_cols)
        .agg(
            *[
                expr(f"max({name}) filter (where {is_cutoff}) as {name}")
                for name in ("bucket", "beyond", "points")
            ],
            expr("sum(if(largest > 0, weight, 0L)) as beyond_zero"),
        )
    )
    distances = (
        _with_bucket(assignments)
        .join(cutoff_buckets.for_join(), [*group_keys, "bucket"])
        .groupBy(*group_keys, *weight_cols, "beyond", "distance")
        .agg(F.sum("weight").alias("weight"))
    )
    max_bucket_rows = cutoff_buckets.frame.agg(F.max("points")).first()[0] or 0
    exact_radii = (
        with_exclusive_prefix_sum(
            distances,
            group_keys,
            [desc("distance")],
            "weight",
            "farther",
            max_bucket_rows,
        )
        .withColumn("beyond", expr("beyond + farther"))
        .filter(is_cutoff)
        .selectExpr(
            *keys, *weight_cols, "distance as radius", "beyond as uncovered_weight"
        )
    )
    # Groups whose entire weight may remain uncovered have no cutoff bucket, so their radius is 0.
    radii = exact_radii.union(
        cutoff_buckets.frame.filter("bucket is null").selectExpr(
            *keys, *weight_cols, "0D", "beyond_zero"
        )
    )
    weight_dtype = weight_type(assignments)
    return radii.withColumns(
        {
            name: col(name).cast(weight_dtype)
            for name in ("total_weight", "uncovered_weight")
        }
    )


def _with_bucket(assignments: DataFrame) -> DataFrame:
    bucket = expr(
        f"coalesce(rint(log2(distance) * {BUCKETS_PER_DOUBLING}), double('-inf'))"
    )
    # Decimal sums are order-independent, so the cumulative weight crosses the allowed weight exactly once.
    exact_dtype = (
        "bigint" if weight_type(assignments) == "bigint" else "decimal(38, 18)"
    )
    return assignments.withColumns(
        {"bucket": bucket, "weight": get_weight_column(assignments).cast(exact_dtype)}
    )
