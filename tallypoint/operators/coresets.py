"""Weighted coresets, and the two-round clustering built on them (Ceccarello et al., 2019).

Each shard is reduced to k + z + 1 farthest-first points, each weighted by the points nearest to it.
The solver then runs on the union of these coresets instead of the full table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tallypoint.errors import validate_integer
from tallypoint.functions.shards import balanced_shard_count, modulo_shard
from tallypoint.operators.kcenter import radius_search
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.workspace import materialize

# Slack factor for the solver's radii, compensating for the distance from a point to its representative.
CORESET_ALPHA = 2.0


def coreset_size(k: int, z: int) -> int:
    """Return the coreset size: one point per center and per outlier, plus one."""
    return validate_integer("k", k, 1) + validate_integer("z", z, 0) + 1


def with_shards(points: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard``, computed as ``point_id`` modulo ``num_shards``."""
    return points.withColumn(
        "shard", modulo_shard("point_id", validate_integer("L", num_shards, 1))
    )


def with_balanced_shards(points: DataFrame, size: int) -> DataFrame:
    """Apply ``with_shards`` with a shard count derived from the row count and the coreset ``size``."""
    return with_shards(points, balanced_shard_count(points.count(), size))


def build_shard_coresets(
    points: DataFrame,
    size: int | Column,
    keys: Sequence[str] = (),
    start: Column | None = None,
) -> DataFrame:
    """Return ``shard, pick, point_id, features, weight`` for up to ``size`` representatives per shard."""
    representatives = farthest_first(points, [*keys, "shard"], size, start)
    return representatives.select(
        *keys, "shard", "pick", "point_id", "features", "weight"
    )


def solve_on_coresets(
    coresets: DataFrame, k: int | Column, z: int | Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Run ``radius_search`` on the union of coresets, ordered by shard and pick, and return its final guess.

    ``point_count`` is the number of input points that the coresets represent.
    """
    ordered = coresets.withColumn(
        "place", expr("shiftleft(cast(shard as bigint), 32) + pick")
    )
    solution = radius_search(
        materialize(ordered) if keys else ordered,
        keys,
        k,
        z,
        CORESET_ALPHA,
        order="place",
    )
    return solution.drop("point_count").withColumnRenamed("total_weight", "point_count")


def two_round_kcenter(points: DataFrame, k: int, z: int) -> DataFrame:
    """Cluster points that have a ``shard`` column. Return one materialized row of centers, or no rows for empty input."""
    return materialize(
        solve_on_coresets(build_shard_coresets(points, coreset_size(k, z)), k, z)
    )


def coreset_errors(points: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the max and mean distance from points to their representatives, per shard and ``coreset_size``.

    A smaller coreset is a prefix of a larger one, so a single traversal measures all the sizes.
    """
    shard_window = Window.partitionBy("shard")
    representatives = farthest_first(
        points, ["shard"], max(sizes), errors=True
    ).withColumns(
        {
            "last": F.max("pick").over(shard_window),
            "points": F.sum("point_count").over(shard_window),
        }
    )
    last_picks = representatives.withColumn(
        "coreset_size", explode(lit(list(sizes)))
    ).filter("pick = least(coreset_size, last)")
    return last_picks.selectExpr(
        "shard",
        "coreset_size",
        "pick as pick_count",
        "worst_error as max_distance",
        "total_error / points as mean_distance",
    )
