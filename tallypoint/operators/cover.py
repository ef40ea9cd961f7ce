"""Fixed-radius greedy cover over an entire table of points."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit

from tallypoint.errors import non_negative, validate_integer
from tallypoint.functions.greedy import WeightedPointSet
from tallypoint.functions.vectors import weight_type
from tallypoint.operators.balls import (
    with_ball_totals,
    with_grid_bucket,
    aggregate_by_position,
    explode_overlapping_buckets,
    with_quantized_weight,
)
from tallypoint.operators.distances import deduplicate_points
from tallypoint.operators.kcenter import ball_ratios, explode_centers
from tallypoint.operators.ranking import top_n_per_group
from tallypoint.operators.tiled_cover import CENTER_TYPE, cover_by_tiles
from tallypoint.operators.tiles import pack_ball_tiles
from tallypoint.runtime.limits import limit
from tallypoint.runtime.tasks import GLOBAL_GROUP_KEY, Columns, map_groups
from tallypoint.runtime.workspace import CountedFrame, materialize


def cover_greedily(
    points: DataFrame, k: int, radius: float, alpha: float = 0.0
) -> DataFrame:
    """Select up to ``k`` centers, each time choosing the point whose ball contains the most uncovered weight.

    Returns one row per center: ``pick, point_id, features``, its ``ball_weight`` when selected, the
    ``covered_weight`` it added and the remaining ``uncovered_weight``. Points have either ``features``
    of any dimension, or ``x`` and ``y``, in which case most of them are pruned after one pass.
    """
    k = validate_integer("k", k, 1)
    ball, reach = (
        ratio * non_negative("radius", radius) for ratio in ball_ratios(alpha)
    )
    if "features" in points.columns:
        candidates = CountedFrame.stored(deduplicate_points(points))
        positions = candidates.frame
    else:
        positions = materialize(aggregate_by_position(points).drop("salts"))
        candidates = CountedFrame.stored(
            _find_candidate_positions(positions, k, ball, reach)
        )

    weight_dtype = weight_type(positions)
    if candidates.rows <= limit(points.sparkSession, "solver_rows"):
        schema = f"centers array<{CENTER_TYPE.format(weight=weight_dtype)}>"
        cover = map_groups(
            candidates.frame,
            [],
            partial(_cover_in_task, k=k, ball=ball, reach=reach),
            schema,
        )
    else:
        cover = TiledPointSet(candidates.frame).covers(k, [(ball, reach)])
    centers = explode_centers(
        cover.selectExpr("centers", "centers.covered_weight as gains")
    )
    cumulative_weight = expr(
        f"aggregate(slice(gains, 1, pick), cast(0 as {weight_dtype}), (total, gain) -> total + gain)"
    )
    uncovered_weight = greatest(
        positions.agg(F.sum("weight")).scalar() - cumulative_weight, lit(0)
    ).alias("uncovered_weight")
    return centers.select(
        "pick",
        "point_id",
        "features",
        "ball_weight",
        "covered_weight",
        uncovered_weight,
    )


class TiledPointSet:
    """A materialized set of weighted points too large for one task, reusable for covers at different radii."""

    def __init__(self, points: DataFrame) -> None:
        keyed_points = points.withColumns(
            {GLOBAL_GROUP_KEY: lit(0), "given_id": col("point_id")}
        )
        self._tiles = pack_ball_tiles(keyed_points, [GLOBAL_GROUP_KEY])
        self._problem = CountedFrame.of(
            keyed_points.groupBy(GLOBAL_GROUP_KEY).agg(
                F.sum("weight").alias("total_weight")
            )
        ).frame

    def covers(self, k: int, radii: list[tuple[float, float]]) -> DataFrame:
        """Run ``cover_by_tiles`` for each ``(ball, reach)`` pair, using its zero-based index as ``guess``."""
        radii_sql = ", ".join(
            f"({guess}, double('{ball}'), double('{reach}'))"
            for guess, (ball, reach) in enumerate(radii)
        )
        guesses = self._problem.selectExpr(
            "*", f"{k} as _k", f"inline(array({radii_sql})) as (guess, ball, reach)"
        )
        return cover_by_tiles(
            self._tiles, CountedFrame(guesses, k * len(radii)), [GLOBAL_GROUP_KEY]
        )


def _find_candidate_positions(
    positions: DataFrame, k: int, ball: float, reach: float
) -> DataFrame:
    """Return the positions that could be one of the ``k`` centers or be covered by one, with ball weights as ``totals``.

    Only one self-join is needed. A center affects ball weights in at most four coarse buckets, so
    at least one of the top 4k buckets by maximum ball weight is always unaffected and outranks every
    bucket outside that set. All centers therefore lie in the top 4k buckets.
    """
    totals = with_ball_totals(
        positions.withColumn("own_weight", col("weight")),
        positions.filter("weight > 0"),
        ball,
    )
    totals = materialize(totals.drop("ball_points"))
    sort_order = [desc("standing"), "point_id"]
    top_per_bucket = top_n_per_group(
        with_grid_bucket(with_quantized_weight(totals), ball + reach),
        ["bucket"],
        sort_order,
        1,
    ).drop("position")
    top_buckets = CountedFrame.of(
        top_n_per_group(top_per_bucket, [], sort_order, 4 * k).select("bucket")
    )
    candidates = explode_overlapping_buckets(totals, ball + reach).join(
        top_buckets.for_join(), "bucket", "left_semi"
    )
    return candidates.selectExpr(
        "point_id",
        "array(x, y) as features",
        "own_weight as weight",
        "ball_weight as totals",
    ).distinct()


def _cover_in_task(candidates: Columns, k: int, ball: float, reach: float) -> Columns:
    order = np.argsort(candidates["point_id"])
    candidates = {name: values[order] for name, values in candidates.items()}
    cover = WeightedPointSet(candidates["features"], candidates["weight"]).cover(
        k, ball, reach, candidates.get("totals")
    )
    center_columns = (
        candidates[name][cover.centers] for name in ("point_id", "features")
    )
    return {
        "centers": [
            list(zip(*center_columns, cover.ball_weights, cover.covered_weights))
        ]
    }
