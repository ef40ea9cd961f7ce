"""Distances between vectors in a table, and lossless vector deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from tallypoint.functions.vectors import (
    distance,
    squared_distance,
    unrolled_distance,
    get_weight_column,
)
from tallypoint.operators.skew import (
    skew_aware_join,
    join_salted_aggregates,
    collect_salts,
)
from tallypoint.runtime.limits import limit
from tallypoint.runtime.workspace import CountedFrame


def squared_distance_to_first(points: DataFrame) -> DataFrame:
    """Add the ``squared_distance`` to the vector with the lowest id; null where ``features`` is null."""
    query_vector = (
        points.filter("features is not null")
        .orderBy("point_id")
        .limit(1)
        .select("features")
    )
    distance_col = squared_distance(col("features"), col("_query")).alias(
        "squared_distance"
    )
    return points.withColumn("_query", query_vector.scalar()).select(
        *points.columns, distance_col
    )


def distance_to_anchor(points: DataFrame, group_col: str) -> DataFrame:
    """Add ``anchor_id``, the lowest id in the point's group, and the ``distance`` to that point."""
    anchor_aggs = [
        F.min("point_id").alias("anchor_id"),
        min_by("features", "point_id").alias("anchor"),
    ]
    anchors = CountedFrame.of(
        points.groupBy(group_col).agg(*anchor_aggs, collect_salts("point_id"))
    )
    if anchors.is_small:
        joined = points.join(anchors.for_join(), group_col).drop("salts")
    else:
        joined = join_salted_aggregates(points, anchors.frame, [group_col], "point_id")
    return joined.withColumn("distance", distance(col("features"), col("anchor"))).drop(
        "anchor"
    )


def distance_matrix(
    points: DataFrame, keys: Sequence[str], dimension: int
) -> DataFrame:
    """Return the upper triangle of each group's distance matrix as ``id_a, id_b, distance``.

    The output size is quadratic, so this is meant for exporting small sets and no other operator
    depends on it. Large groups are split into square blocks, each with its own join key.
    """
    pairs = skew_aware_join(
        points.select(*keys, col("point_id").alias("id_a"), col("features").alias("a")),
        points.select(*keys, col("point_id").alias("id_b"), col("features").alias("b")),
        keys,
        expr("id_a < id_b"),
        ids=("id_a", "id_b"),
        rows=limit(points.sparkSession, "block_rows"),
    )
    return pairs.select(
        *keys, "id_a", "id_b", unrolled_distance("a", "b", dimension).alias("distance")
    )


def deduplicate_points(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one point per distinct vector, with the lowest id and total ``weight`` of its duplicates."""
    total_weight = F.sum(get_weight_column(points)).alias("weight")
    deduplicated = points.groupBy(*keys, "features").agg(
        F.min("point_id").alias("point_id"), total_weight
    )
    return deduplicated.select(*keys, "point_id", "features", "weight")
