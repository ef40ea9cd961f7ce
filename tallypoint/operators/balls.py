"""Radius joins and ball weights in 2D, for joins where both sides are large.

Input tables have ``x`` and ``y`` columns. Balls are closed: they include their boundary. Each point is
keyed by its grid bucket and each ball by the few buckets it overlaps, so a radius join becomes an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log2,
    rint,
    try_divide,
)

from tallypoint.errors import non_negative, positive, validate_integer
from tallypoint.functions.greedy import WEIGHT_RESOLUTION
from tallypoint.functions.grid import (
    bucket_key,
    bucket_index,
    bucket_indexes_within,
    cell_index,
    planar_distance,
    max_cell_side,
)
from tallypoint.functions.vectors import get_weight_column
from tallypoint.operators.ranking import top_n_per_group
from tallypoint.operators.skew import (
    SkewedGroups,
    skew_aware_join,
    join_salted_aggregates,
    collect_salts,
    full_parallelism_join,
)
from tallypoint.operators.tiles import compute_ball_totals_by_tiles, pack_tiles
from tallypoint.runtime.limits import limit
from tallypoint.runtime.workspace import CountedFrame, materialize

CELL_COLUMNS = ["cell_x", "cell_y"]

# Ratio of bucket side to radius. Wider buckets replicate each ball less but compare more non-matching pairs.
BUCKET_RATIO = 2.5


def with_grid_cell(points: DataFrame, side: float) -> DataFrame:
    """Add each point's grid cell coordinates, ``cell_x`` and ``cell_y``."""
    return points.withColumns(
        {"cell_x": cell_index(col("x"), side), "cell_y": cell_index(col("y"), side)}
    )


def with_grid_bucket(points: DataFrame, radius: float) -> DataFrame:
    """Add each point's ``bucket`` on a grid sized for balls of the given ``radius``."""
    side = _bucket_side(radius)
    return points.withColumn(
        "bucket", bucket_key(bucket_index(col("x"), side), bucket_index(col("y"), side))
    )


def explode_overlapping_buckets(balls: DataFrame, radius: float) -> DataFrame:
    """Explode each ball into one row per ``bucket`` it may overlap (at most four)."""
    side = _bucket_side(radius)
    for axis in "xy":
        balls = balls.withColumn(
            f"_{axis}", explode(bucket_indexes_within(col(axis), radius, side))
        )
    return balls.withColumn("bucket", bucket_key(col("_x"), col("_y"))).drop("_x", "_y")


def aggregate_by_position(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct position with its lowest ``point_id``, total ``weight`` and row count (``copies``)."""
    return points.groupBy(*keys, "x", "y").agg(
        F.min("point_id").alias("point_id"),
        F.sum(get_weight_column(points)).alias("weight"),
        count("*").alias("copies"),
        collect_salts("point_id"),
    )


def members(
    points: DataFrame, balls: DataFrame, radius: float, ball_id_col: str
) -> DataFrame:
    """Join each point to every ball containing it, returning the point's columns, ``ball_id_col`` and ``distance``."""
    pairs = _radius_join(
        points,
        _filed(balls.select(ball_id_col, "x", "y"), radius),
        radius,
        ball_id_col,
        "inner",
    )
    return pairs.select(
        *points.columns, ball_id_col, planar_distance().alias("distance")
    )


def filter_outside_balls(
    points: DataFrame, balls: DataFrame, radius: float
) -> DataFrame:
    """Return the points that lie outside every ball."""
    bucketed_balls = _filed(balls.select("x", "y").distinct(), radius)
    return _radius_join(points, bucketed_balls, radius, None, "left_anti").select(
        *points.columns
    )


class BallIndex:
    """Grid index of balls, built once and reused to filter multiple point tables."""

    def __init__(self, balls: DataFrame, radius: float) -> None:
        self._radius = radius
        self._filed = CountedFrame.stored(
            _filed(balls.select("x", "y").distinct(), radius)
        )

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the points that lie outside every ball, like ``filter_outside_balls``.

        A small index is broadcast. Otherwise, only balls that share a bucket with a point are shuffled.
        """
        bucketed_points = with_grid_bucket(points, self._radius)
        if self._filed.is_small:
            balls = self._filed.for_join().withColumnRenamed("bucket", "other_bucket")
            join_condition = expr("bucket = other_bucket") & (
                planar_distance() <= self._radius
            )
            return bucketed_points.join(balls, join_condition, "left_anti").drop(
                "bucket"
            )
        point_buckets = CountedFrame.of(bucketed_points.select("bucket").distinct())
        candidate_balls = self._filed.frame.join(
            point_buckets.for_join(), "bucket", "left_semi"
        )
        return _radius_join(
            points, candidate_balls, self._radius, None, "left_anti"
        ).drop("bucket")


def with_quantized_weight(totals: DataFrame) -> DataFrame:
    """Add the sort key ``standing``: ``ball_weight`` quantized so that sums differing only by rounding error tie."""
    if dict(totals.dtypes)["ball_weight"] == "bigint":
        return totals.withColumn("standing", col("ball_weight"))
    step = F.pow(2.0, ceil(log2("ball_weight"))) * WEIGHT_RESOLUTION
    return totals.withColumn(
        "standing",
        coalesce(rint(try_divide("ball_weight", step)) * step, "ball_weight"),
    )


def with_ball_totals(
    probes: DataFrame, sources: DataFrame, radius: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``ball_weight`` and ``ball_points`` to each probe, summed over sources within ``radius`` with matching keys.

    Both inputs come from ``aggregate_by_position`` and should be materialized. Non-skewed buckets are
    joined and aggregated in one stage. Skewed buckets are split into tiles, so a ball's interior is
    summed per tile and only its boundary needs per-point distance checks.
    """
    join_keys = ["bucket", *keys]
    bucketed_probes = with_grid_bucket(probes.drop("weight", "copies"), radius)
    bucketed_sources = explode_overlapping_buckets(
        sources.select(*keys, "point_id", "x", "y", "weight", "copies"), radius
    )
    key_rows = bucketed_probes.select(*join_keys).union(
        bucketed_sources.select(*join_keys)
    )
    skewed = SkewedGroups(
        key_rows, join_keys, limit(probes.sparkSession, "bucket_rows")
    )

    unskewed_sources = skewed.outside(bucketed_sources).selectExpr(
        *join_keys, "x as other_x", "y as other_y", "weight", "copies"
    )
    totals = (
        full_parallelism_join(
            skewed.outside(bucketed_probes),
            unskewed_sources,
            join_keys,
            planar_distance() <= radius,
            "left",
        )
        .groupBy(*bucketed_probes.columns)
        .agg(F.sum("weight").alias("ball_weight"), F.sum("copies").alias("ball_points"))
    )
    if skewed:
        skewed_totals = _skewed_bucket_totals(
            skewed.inside(bucketed_probes),
            skewed.inside(bucketed_sources),
            join_keys,
            radius,
        )
        totals = totals.union(skewed_totals.select(*totals.columns))
    return totals.drop("bucket").fillna(0, ["ball_weight", "ball_points"])


def ball_weights(points: DataFrame, radius: float) -> DataFrame:
    """Return ``point_id, ball_weight``: the total weight within ``radius`` of each point, including its own."""
    positions = materialize(aggregate_by_position(points))
    totals = with_ball_totals(positions, positions.filter("weight > 0"), radius)
    joined = join_salted_aggregates(
        points.select("point_id", "x", "y"),
        totals.drop("point_id"),
        ["x", "y"],
        "point_id",
    )
    return joined.select("point_id", "ball_weight")


def estimate_ball_weights(
    points: DataFrame, radius: float, tolerance: float
) -> DataFrame:
    """Approximate ``ball_weights``, bounded by the exact values at ``radius - tolerance`` and ``radius + tolerance``.

    Points are snapped to a grid, moving each by at most half the tolerance. This bounds the number
    of distinct positions in a ball, regardless of how many points it contains.
    """
    side = max_cell_side(positive("tolerance", tolerance))
    return ball_weights(
        points.withColumns({axis: cell_index(col(axis), side) * side for axis in "xy"}),
        radius,
    )


def find_heaviest_balls(
    points: DataFrame, radius: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the point with the highest ball weight within each group, breaking ties by lowest id."""
    positions = materialize(aggregate_by_position(points, keys).drop("salts"))
    totals = with_ball_totals(positions, positions, radius, keys)
    heaviest = top_n_per_group(
        with_quantized_weight(totals), keys, [desc("standing"), "point_id"], 1
    )
    return heaviest.select(*keys, "point_id", "ball_weight", "ball_points")


def find_sparse_points(
    points: DataFrame, radius: float, min_neighbors: int
) -> DataFrame:
    """Return ``point_id, neighbor_count`` for points with fewer than ``min_neighbors`` others within ``radius``.

    Cells are sized so that all points in a cell are neighbors, so dense cells can be pruned. Only
    the few points in the remaining cells need a neighbor search, which keeps the join linear.
    """
    min_points = validate_integer("min_neighbors", min_neighbors, 1) + 1
    points = points.select("point_id", "x", "y")
    first_points = top_n_per_group(
        with_grid_cell(points, max_cell_side(positive("radius", radius))),
        CELL_COLUMNS,
        ["point_id"],
        min_points,
    )
    with_cell_counts = first_points.withColumn(
        "company", count("*").over(Window.partitionBy(*CELL_COLUMNS))
    )
    candidates = materialize(
        with_cell_counts.filter(col("company") < min_points).selectExpr(
            "point_id as owner", "x", "y"
        )
    )
    pairs = members(points, candidates, radius, "owner")
    counts = pairs.groupBy("owner").count().filter(col("count") < min_points)
    return counts.selectExpr(
        "owner as point_id", "cast(count - 1 as int) as neighbor_count"
    )


def _bucket_side(radius: float) -> float:
    return BUCKET_RATIO * non_negative("radius", radius) or 1.0


def _filed(balls: DataFrame, radius: float) -> DataFrame:
    return explode_overlapping_buckets(balls, radius).withColumnsRenamed(
        {"x": "other_x", "y": "other_y"}
    )


def _radius_join(
    points: DataFrame,
    bucketed_balls: DataFrame,
    radius: float,
    ball_id_col: str | None,
    how: str,
) -> DataFrame:
    return skew_aware_join(
        with_grid_bucket(points, radius),
        bucketed_balls,
        ["bucket"],
        planar_distance() <= radius,
        ids=("point_id", ball_id_col),
        rows=limit(points.sparkSession, "bucket_rows"),
        how=how,
    )


def _skewed_bucket_totals(
    probes: DataFrame, sources: DataFrame, join_keys: Sequence[str], radius: float
) -> DataFrame:
    vector_exprs = [*join_keys, "point_id", "array(x, y) as features"]
    probe_tiles = pack_tiles(probes.selectExpr(*vector_exprs), join_keys).withColumn(
        "radius", lit(float(radius))
    )
    source_tiles = pack_tiles(
        sources.selectExpr(*vector_exprs, "weight", "copies"), join_keys
    )
    return probes.join(
        compute_ball_totals_by_tiles(probe_tiles, source_tiles, join_keys).drop(
            *join_keys
        ),
        "point_id",
        "left",
    )
