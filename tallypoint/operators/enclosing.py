"""Recenter the clusters of a 2D solution to minimize each cluster's radius.

Each cluster is summarized by its extents in 32 directions, computed with simple max aggregates. The
smallest regular 32-gon with those extents is at most 0.5% wider than the minimum enclosing circle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from tallypoint.functions.grid import planar_distance
from tallypoint.operators.nearest import CenterIndex
from tallypoint.operators.scoring import with_outlier_flag
from tallypoint.runtime.tasks import to_arrow, to_numpy
from tallypoint.runtime.workspace import CountedFrame
from tallypoint.sources.points import to_xy_columns

ANGLES = np.linspace(0, 2 * np.pi, 32, endpoint=False)
DIRECTIONS = np.column_stack([np.cos(ANGLES), np.sin(ANGLES)])


def recenter(points: DataFrame, index: CenterIndex, z: int) -> DataFrame:
    """Return ``center_id, member_count, old_radius, x, y, new_radius``, excluding the ``z`` farthest points.

    Both radii are exact. A center is moved only if that reduces its radius.
    """
    members = to_xy_columns(
        with_outlier_flag(index.assign(points), z).filter("not is_outlier")
    )
    extents = ", ".join(
        f"max(x * {dx!r}D + y * {dy!r}D)" for dx, dy in DIRECTIONS.tolist()
    )
    cluster_bounds = members.groupBy("center_id").agg(
        expr(f"array({extents}) as extents"),
        expr(
            "(min(x) as west, max(x) as east, min(y) as south, max(y) as north) as box"
        ),
    )
    polygon_centers = cluster_bounds.withColumn(
        "middle", arrow_udf(_polygon_centers, "array<double>")("extents")
    )
    # Clamping to the bounding box never increases the radius, and gives single-position clusters an exact center.
    clamped_centers = polygon_centers.selectExpr(
        "center_id",
        "least(greatest(middle[0], box.west), box.east) as other_x",
        "least(greatest(middle[1], box.south), box.north) as other_y",
    )
    cluster_stats = (
        members.join(CountedFrame.of(clamped_centers).for_join(), "center_id")
        .groupBy("center_id", "other_x", "other_y")
        .agg(
            count("*").alias("member_count"),
            F.max("distance").alias("old_radius"),
            F.max(planar_distance()).alias("moved_radius"),
        )
    )
    return cluster_stats.join(to_xy_columns(index.centers), "center_id").selectExpr(
        "center_id",
        "member_count",
        "old_radius",
        "if(moved_radius < old_radius, other_x, x) as x",
        "if(moved_radius < old_radius, other_y, y) as y",
        "least(moved_radius, old_radius) as new_radius",
    )


def _polygon_centers(extents: pa.Array) -> pa.Array:
    """Return the center of each cluster's smallest enclosing regular polygon.

    That polygon touches the cluster on three sides, so every triple of directions gives a candidate center.
    """
    triples = np.array(list(combinations(range(len(DIRECTIONS)), 3)))
    inverses = np.linalg.inv(
        np.column_stack([DIRECTIONS, np.ones(len(DIRECTIONS))])[triples]
    )[:, :2]
    centers = np.empty((len(extents), 2))
    for row, cluster_extents in enumerate(to_numpy(extents)):
        candidates = np.einsum("tij,tj->ti", inverses, cluster_extents[triples])
        centers[row] = candidates[
            (cluster_extents - candidates @ DIRECTIONS.T).max(axis=1).argmin()
        ]
    return to_arrow(centers, pa.list_(pa.float64()))
