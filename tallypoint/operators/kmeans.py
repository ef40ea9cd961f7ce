"""Lloyd's k-means from given initial centers, with optional trimming (Chawla and Gionis, 2013)."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallypoint.errors import positive
from tallypoint.functions.vectors import squared_distance
from tallypoint.operators.nearest import CenterIndex
from tallypoint.operators.ranking import top_n_per_group
from tallypoint.operators.scoring import with_outlier_flag
from tallypoint.runtime.workspace import materialize


def refine_means(
    points: DataFrame,
    centers: DataFrame,
    dimension: int,
    z: int = 0,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Move centers to their cluster means until the relative cost reduction would be at most ``tolerance``.

    The ``z`` points farthest from their centers are excluded as outliers and reselected in every iteration.
    The cost never exceeds that of the initial centers. Returns one row per non-empty cluster:
    ``cluster_id`` (1-based), ``features, member_count, squared_cost, radius``.

    Each iteration uses map-side aggregation, so only one row per center and partition is shuffled.
    """
    positive("tolerance", tolerance)
    mean = expr(
        f"array({', '.join(f'avg(features[{axis}])' for axis in range(dimension))}) as mean"
    )
    cost_reduction = col("member_count") * squared_distance(
        col("mean"), col("features")
    )
    best_clusters = None
    best_count = 0
    best_cost = inf
    while True:
        index = CenterIndex(centers)
        inliers = with_outlier_flag(index.assign(points), z).filter("not is_outlier")
        clusters = inliers.groupBy("center_id").agg(
            count("*").alias("member_count"),
            expr("sum(distance * distance) as squared_cost"),
            F.max("distance").alias("radius"),
            mean,
        )
        clusters = materialize(clusters.join(index.centers, "center_id"))
        cluster_count, cost, total_reduction = clusters.agg(
            count("*"), F.sum("squared_cost"), F.sum(cost_reduction)
        ).first()
        # Only floating-point error can increase the cost; if it does, keep the previous iteration.
        if best_clusters is not None and not cost < best_cost:
            break
        best_clusters = clusters
        best_count = cluster_count
        best_cost = cost
        if not cluster_count or not total_reduction > tolerance * cost:
            break
        centers = clusters.selectExpr("center_id", "mean as features")
    numbered = top_n_per_group(
        best_clusters, [], ["center_id"], best_count, name="cluster_id"
    )
    return numbered.select(
        col("cluster_id").cast("int"),
        "features",
        "member_count",
        "squared_cost",
        "radius",
    )
