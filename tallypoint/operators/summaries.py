"""Compact weighted summaries of a table of points, computed from every point."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallypoint.errors import validate_integer
from tallypoint.functions.vectors import get_weight_column, weight_type
from tallypoint.operators.nearest import assign_nearest
from tallypoint.operators.scoring import build_distance_histogram
from tallypoint.operators.skew import merge_in_stages
from tallypoint.runtime.tasks import Columns
from tallypoint.runtime.workspace import CountedFrame, materialize

GRID_SCHEMA = "point_id bigint, features array<double>, weight {weight}, side double"

INITIAL_PIVOTS = 512

# 0 (merge identical positions only), followed by every power of two that a double can represent.
CELL_SIDES = [0.0] + [math.ldexp(1.0, exponent) for exponent in range(-1074, 1024)]


def build_grid_summary(
    points: DataFrame, capacity: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep one point per cell of the finest power-of-two grid with at most ``capacity`` occupied cells.

    The point with the lowest id represents its cell and gets the cell's total ``weight``; ``side`` is
    the cell's side length. The grids are nested, so summaries can be merged with new points in any
    order with the same result as summarizing everything at once. Merging therefore adds no error.
    """
    side = col("side") if "side" in points.columns else lit(0.0)
    prepared = points.select(
        *keys, "point_id", "features", get_weight_column(points), side.alias("side")
    )
    coarsen_fn = partial(
        _coarsen_grid, capacity=validate_integer("capacity", capacity, 1)
    )
    return merge_in_stages(
        prepared,
        keys,
        coarsen_fn,
        GRID_SCHEMA.format(weight=weight_type(points)),
        capacity,
    )


class PivotSummary:
    """A growable sample of pivot points, each weighted by the number of points nearest to it.

    Pivots are sampled by hash. They follow the data distribution in any dimension and, unlike a grid
    or a farthest-first coreset, are not exhausted by a growing number of outliers. Each outlier budget
    in ``allowances`` has its own weights, which exclude at most that many of the points farthest from
    the pivots; ``reach`` is the maximum distance of the remaining points. Additional pivots are sampled
    from points that are still far away, so a cluster missed by one sample is found by the next.
    """

    def __init__(self, points: DataFrame, allowances: Sequence[int]) -> None:
        self._points = points.select("point_id", "features")
        self._allowances = allowances
        self.size = 0
        self._adopt(self._draw(self._points, INITIAL_PIVOTS))

    @property
    def is_exact(self) -> bool:
        return not any(self.reach.values())

    def grow(self, size: int) -> None:
        """Add pivots up to ``size``, sampling for each outlier budget from points at least half its ``reach`` away."""
        radii = sorted(set(self.reach.values()) - {0})
        sample_size = max((size - self.size) // max(len(radii), 1), 1)
        samples = [
            self._draw(
                self._assigned.filter(col("distance") >= radius / 2),
                sample_size,
                radius,
            )
            for radius in radii
        ]
        if samples:
            self._adopt(reduce(DataFrame.union, samples, self._pivots.frame).distinct())

    def weighted(self) -> DataFrame:
        """Return ``z, point_id, features, weight``, with at most ``size`` rows per outlier budget."""
        radii_sql = ", ".join(
            f"({z}L, double('{radius}'))" for z, radius in self.reach.items()
        )
        exploded = self._assigned.selectExpr(
            "center_id", "distance", f"inline(array({radii_sql})) as (z, reach)"
        )
        weights = (
            exploded.filter("distance <= reach")
            .groupBy("z", "center_id")
            .agg(F.count("*").alias("weight"))
        )
        return weights.join(self._pivots.for_join(), "center_id").withColumnRenamed(
            "center_id", "point_id"
        )

    def _draw(self, points: DataFrame, count: int, seed: float = 0.0) -> DataFrame:
        sample_key = xxhash64("point_id", lit(self.size), lit(seed))
        return (
            points.orderBy(sample_key, "point_id")
            .limit(count)
            .selectExpr("point_id as center_id", "features")
        )

    def _adopt(self, pivots: DataFrame) -> None:
        self._pivots = CountedFrame.of(pivots)
        self._assigned = materialize(assign_nearest(self._points, self._pivots.frame))
        buckets = (
            build_distance_histogram(self._assigned, [])
            .selectExpr("largest", "beyond + weight")
            .collect()
        )
        self.size = self._pivots.rows
        self.reach = {
            z: max(
                (distance for distance, tail_weight in buckets if tail_weight > z),
                default=0.0,
            )
            for z in self._allowances
        }


def _coarsen_grid(rows: Columns, capacity: int) -> Columns:
    ids, points, weights = rows["point_id"], rows["features"], rows["weight"]

    def sample_fits_capacity(side: float) -> bool:
        """Rule out most levels cheaply: a grid too fine for a subset of the rows is too fine for all of them."""
        _, starts = _group_by_cell(ids[: 2 * capacity], points[: 2 * capacity], side)
        return len(starts) <= capacity

    level = CELL_SIDES.index(rows["side"].max())
    max_level = len(CELL_SIDES) - 1
    while True:
        level = bisect_left(
            CELL_SIDES, True, level, max_level, key=sample_fits_capacity
        )
        order, starts = _group_by_cell(ids, points, CELL_SIDES[level])
        ids, points, weights = (
            ids[order[starts]],
            points[order[starts]],
            np.add.reduceat(weights[order], starts),
        )
        if len(ids) <= capacity or level == max_level:
            return {
                "point_id": ids,
                "features": points,
                "weight": weights,
                "side": np.full(len(ids), CELL_SIDES[level]),
            }
        level += 1


def _group_by_cell(
    ids: np.ndarray, points: np.ndarray, side: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the points by cell and id, and each cell's start offset in that order."""
    corners = np.floor(points / side) * side if side else points
    corners = np.where(np.isfinite(corners), corners, points)
    order = np.lexsort((ids, *corners.T))
    return order, np.flatnonzero(
        np.r_[True, np.diff(corners[order], axis=0).any(axis=1)]
    )
