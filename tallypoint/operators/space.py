"""Radius joins and ball weights for ``features`` of any fixed dimension.

Above two dimensions a grid has too many neighboring cells, so points are split into tiles, and each
tile is compared only with points within the radius of its bounding box. Balls include their boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from tallypoint.errors import non_negative
from tallypoint.functions import geometry
from tallypoint.functions.vectors import get_weight_column
from tallypoint.operators.balls import with_quantized_weight
from tallypoint.operators.skew import (
    SkewedGroups,
    join_salted_aggregates,
    collect_salts,
)
from tallypoint.operators.tiles import (
    CURVE_KEY_COLUMN,
    partition_for_ball_tiles,
    pack_ball_tiles,
    compute_ball_totals_by_tiles,
    exchange_with_neighbors,
    build_neighbor_links,
    iter_receivers,
)
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.tasks import GLOBAL_GROUP_KEY, Columns, rebatch_columns
from tallypoint.runtime.workspace import materialize

GROUP_KEYS = [GLOBAL_GROUP_KEY]
MEMBER_COLUMNS = ["point_id", "features"]


def find_vector_ball_members(
    points: DataFrame,
    centers: DataFrame | None,
    radius: float,
    include_self: bool = True,
) -> DataFrame:
    """Return ``center_id, point_id, distance`` for each point within ``radius`` of each center.

    If ``centers`` is None, every point is used as a center. If ``include_self`` is False, a center
    that is also one of the points is excluded from its own ball.
    """
    spark = points.sparkSession
    radius = non_negative("radius", radius)

    def build_tiles(df: DataFrame, id_column: str) -> DataFrame:
        return pack_ball_tiles(
            df.selectExpr(
                f"0 as {GLOBAL_GROUP_KEY}",
                f"bigint({id_column}) as point_id",
                "features",
            ),
            GROUP_KEYS,
        )

    point_tiles = build_tiles(points, "point_id")
    center_tiles = (
        point_tiles if centers is None else build_tiles(centers, "center_id")
    ).withColumn("radius", lit(radius))
    process_fn = partial(_find_tile_members, rows=limit(spark, "group_rows"))
    schema = "center_id bigint, point_id bigint, distance double"
    links = build_neighbor_links(center_tiles, point_tiles, GROUP_KEYS)
    members = exchange_with_neighbors(
        center_tiles,
        point_tiles,
        links,
        GROUP_KEYS,
        _emit_nearby_points,
        MEMBER_COLUMNS,
        process_fn,
        schema,
    ).drop(*GROUP_KEYS, "tile")
    return members if include_self else members.filter("center_id != point_id")


def compute_vector_ball_weights(points: DataFrame, radius: float) -> DataFrame:
    """Return ``point_id, ball_weight, weight_without_center, is_densest`` for each point.

    ``is_densest`` flags the point with the highest ball weight, with ties broken by lowest id.
    """
    position_keys = ["digest", "features"]
    points = points.select(
        "point_id",
        "features",
        get_weight_column(points),
        _hash_features().alias("digest"),
    )
    # Positions with too many points for one task are pre-aggregated to one row each, then restored with a salted join.
    skewed_groups = SkewedGroups(
        points, ["digest"], limit(points.sparkSession, "bucket_rows")
    )
    skewed_points = skewed_groups.inside(points)
    skewed_totals = materialize(
        skewed_points.groupBy(*position_keys).agg(
            F.min("point_id").alias("point_id"),
            F.sum("weight").alias("weight"),
            count("*").alias("crowd"),
            collect_salts("point_id"),
        )
    )
    points_with_totals = _with_position_totals(
        skewed_groups.outside(points)
        .unionByName(skewed_totals, allowMissingColumns=True)
        .drop("digest", "salts")
    )
    distinct_positions = points_with_totals.filter("is_first").selectExpr(
        "features", "place as point_id", "place_weight as weight", "copies"
    )
    tiles = pack_ball_tiles(
        distinct_positions.withColumn(GLOBAL_GROUP_KEY, lit(0)),
        GROUP_KEYS,
        is_sorted=True,
    )
    ball_totals = compute_ball_totals_by_tiles(
        tiles.withColumn("radius", lit(non_negative("radius", radius))),
        None,
        GROUP_KEYS,
    )
    ball_totals = materialize(
        ball_totals.selectExpr("point_id as place", "ball_weight")
    )
    densest = (
        with_quantized_weight(ball_totals)
        .orderBy(desc("standing"), "place")
        .limit(1)
        .select("place")
    )

    def join_ball_weights(rows: DataFrame) -> DataFrame:
        # Narrow rows compress so well that size-based partition coalescing would give a task too many rows to sort.
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), "place"
        ).join(ball_totals.hint("merge"), "place")

    unskewed_points = join_ball_weights(
        points_with_totals.filter("crowd is null")
    ).select("point_id", "weight", "ball_weight")
    skewed_totals = join_ball_weights(
        skewed_totals.selectExpr(*position_keys, "salts", "point_id as place")
    )
    skewed_points = join_salted_aggregates(
        skewed_points, skewed_totals, position_keys, "point_id"
    )
    return unskewed_points.union(skewed_points.select(*unskewed_points.columns)).select(
        "point_id",
        "ball_weight",
        expr("ball_weight - weight as weight_without_center"),
        (col("point_id") == densest.scalar()).alias("is_densest"),
    )


def _hash_features() -> Column:
    """Hash the feature vector so that counts, sorts and joins avoid most full-vector comparisons."""
    return xxhash64("features")


def _with_position_totals(points: DataFrame) -> DataFrame:
    """Sort rows for ``pack_ball_tiles`` and add per-position totals, reusing the shuffle that co-locates duplicates.

    Each row is a single point or an aggregate of ``crowd`` points. Adds the lowest id (``place``), total weight
    (``place_weight``) and point count (``copies``) of its position. ``is_first`` flags one row per position.
    """
    ordered_window = Window.partitionBy(CURVE_KEY_COLUMN, "digest", "features").orderBy(
        "point_id"
    )
    position_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary_columns = {
        "place": F.min("point_id").over(position_window),
        "place_weight": F.sum("weight").over(position_window),
        "copies": F.sum(coalesce("crowd", lit(1))).over(position_window),
        "is_first": row_number().over(ordered_window) == 1,
    }
    points_with_totals = (
        partition_for_ball_tiles(points, _hash_features())
        .withColumn("digest", _hash_features())
        .withColumns(summary_columns)
    )
    return materialize(
        points_with_totals.sortWithinPartitions(CURVE_KEY_COLUMN).drop(
            CURVE_KEY_COLUMN, "digest"
        )
    )


def _emit_nearby_points(source: Columns) -> Iterator[Columns]:
    points = np.asfortranarray(source["features"])
    for tile_id, box, radius, _ in iter_receivers(source):
        nearby_indices = np.flatnonzero(geometry.gaps_to(points, box) <= radius)
        if len(nearby_indices):
            yield {"tile": [tile_id]} | {
                name: [source[name][nearby_indices]] for name in MEMBER_COLUMNS
            }


def _find_tile_members(batches: Iterator[Columns], rows: int) -> Iterator[Columns]:
    tile = next(batches)
    members = (
        {
            "center_id": tile["point_id"][center_indices],
            "point_id": batch["point_id"][point_indices],
            "distance": distances,
        }
        for batch in rebatch_columns(batches, MEMBER_COLUMNS, rows)
        for center_indices, point_indices, distances in geometry.ball_pair_batches(
            tile["features"], batch["features"], tile["radius"]
        )
    )
    return rebatch_columns(members, ["center_id", "point_id", "distance"], rows)
