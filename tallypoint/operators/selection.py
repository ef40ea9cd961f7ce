"""Compare multiple clusterings of the same points in one query plan and select the best."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    transform,
    try_divide,
    xxhash64,
)

from tallypoint.errors import validate_integer
from tallypoint.functions.shards import balanced_shard_count, hash_shard
from tallypoint.functions.vectors import distance
from tallypoint.operators.coresets import (
    coreset_size,
    build_shard_coresets,
    solve_on_coresets,
    with_shards,
)
from tallypoint.operators.kcenter import explode_centers, radius_search
from tallypoint.operators.nearest import assign_nearest
from tallypoint.operators.scoring import farthest, compute_objectives
from tallypoint.operators.skew import join_salted_aggregates, collect_salts
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.workspace import CountedFrame, materialize


def run_multi_start(
    points: DataFrame, k: int, z: int, runs: int, seed: int = 0
) -> DataFrame:
    """Run the two-round clustering ``runs`` times, with seeded random shards and starting points.

    Returns one row per run and center: ``run, pick, point_id, features``, the run's ``guesses`` and
    ``objective``, ``is_best``, ``objective_ratio`` relative to the best run, and ``distance_to_best``,
    the distance from the center to the nearest center of the best run.
    """
    size = coreset_size(k, z)
    points = points.select("point_id", "features")
    seed_cols = [lit(seed), col("run")]
    run_points = points.withColumn(
        "run", explode(sequence(lit(1), lit(validate_integer("runs", runs, 1))))
    )
    run_points = run_points.withColumn(
        "shard",
        hash_shard("point_id", balanced_shard_count(points.count(), size), *seed_cols),
    )
    coresets = build_shard_coresets(
        run_points, size, ["run"], start=xxhash64("point_id", *seed_cols)
    )
    solutions = explode_centers(solve_on_coresets(coresets, k, z, ["run"]))
    centers = materialize(
        solutions.selectExpr(
            "run", "pick", "point_id as center_id", "features", "guess as guesses"
        )
    )

    scores = materialize(compute_objectives(points, centers, "run", [z]))
    best_objective, best_run = scores.orderBy("objective", "run").select(
        "objective", "run"
    ).first() or (None, None)
    is_best = col("run") == lit(best_run)
    distances_to_best = assign_nearest(
        centers.withColumnRenamed("center_id", "point_id"), centers.filter(is_best)
    )
    return distances_to_best.join(scores, "run").select(
        "run",
        "pick",
        "point_id",
        "features",
        "guesses",
        "objective",
        is_best.alias("is_best"),
        try_divide("objective", lit(best_objective).cast("double")).alias(
            "objective_ratio"
        ),
        col("distance").alias("distance_to_best"),
    )


def compute_optimality_gaps(
    points: DataFrame, centers: DataFrame, plan_col: str, z: int
) -> DataFrame:
    """Compute each plan's ``objective`` and a ``lower_bound`` on the optimum for the same number of centers.

    Of k + z + 1 farthest-first picks, at most z are outliers, so two share a center. The optimal radius is
    thus at least half the last pick's gap, and the plan is within a factor of ``worst_ratio`` of optimal.
    """
    center_counts = CountedFrame.of(
        centers.groupBy(plan_col).agg(count("*").alias("center_count"))
    )
    max_centers = center_counts.frame.agg(F.max("center_count")).first()[0] or 1
    picks = farthest_first(points, [], coreset_size(max_centers, z))
    bounds = picks.select(
        (col("pick") - z - 1).alias("center_count"),
        (col("gap") / 2).alias("lower_bound"),
    )
    return (
        compute_objectives(points, centers, plan_col, [z])
        .join(center_counts.for_join(), plan_col)
        .join(bounds, "center_count", "left")
        .fillna(0.0, ["lower_bound"])
        .select(plan_col, "center_count", "objective", "lower_bound")
        .withColumn("worst_ratio", try_divide("objective", "lower_bound"))
    )


def compare_coreset_to_direct(
    points: DataFrame, key: str, k: int, z: int, shards: int
) -> DataFrame:
    """Solve each group both directly and through coresets, and score both solutions on all its points.

    Returns one row per group: ``point_count, coreset_size, direct_objective, coreset_objective`` and their ``ratio``.
    """
    points = materialize(points.select(key, "point_id", "features"))
    coresets = materialize(
        build_shard_coresets(with_shards(points, shards), coreset_size(k, z), [key])
    )
    direct_centers = radius_search(points, [key], k, z).selectExpr(
        key, "centers.features as direct"
    )
    coreset_centers = solve_on_coresets(coresets, k, z, [key]).selectExpr(
        key, "centers.features as coreset"
    )
    coreset_sizes = coresets.groupBy(key).agg(
        count("*").cast("int").alias("coreset_size")
    )
    group_stats = points.groupBy(key).agg(
        count("*").alias("point_count"), collect_salts("point_id")
    )

    joined = join_salted_aggregates(
        points,
        group_stats.join(direct_centers, key).join(coreset_centers, key),
        [key],
        "point_id",
    )
    unpivoted = joined.selectExpr(
        "*", "stack(2, true, direct, false, coreset) as (is_direct, centers)"
    )
    min_distance = array_min(
        transform("centers", lambda center: distance(col("features"), center))
    ).alias("distance")
    farthest_inliers = farthest(
        unpivoted.select(key, "is_direct", "point_id", min_distance),
        z + 1,
        [key, "is_direct"],
    ).filter(f"position > {z}")
    scores = farthest_inliers.groupBy(key).agg(
        expr("max(distance) filter (where is_direct) as direct_objective"),
        expr("max(distance) filter (where not is_direct) as coreset_objective"),
    )
    comparison = (
        group_stats.drop("salts").join(coreset_sizes, key).join(scores, key, "left")
    )
    return comparison.withColumn(
        "ratio", try_divide("coreset_objective", "direct_objective")
    )
