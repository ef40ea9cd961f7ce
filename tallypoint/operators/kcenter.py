"""Weighted k-center with outliers, solved directly for each group of a DataFrame.

The search tries radii r, 2r, 4r and so on. Each guess runs a greedy cover: up to k times, select
the point with the most uncovered weight within (1 + 2 alpha) r and cover everything within
(3 + 4 alpha) r of it. Covered points remain candidates, and ties go to the earliest point. The first
guess that leaves an uncovered weight of at most z is the solution.

Provably infeasible guesses are counted but skipped: if k + z + 1 points of weight 1 or more are so
far apart that no center covers two of them, more than z remain uncovered. The same holds for k + 1
neighborhoods that each weigh more than z.

A group within the solver limit is solved in a single task. A larger group is partitioned into tiles
and evaluates a batch of radii together, one center per pass. Both paths give the same result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    log2,
    min_by,
    posexplode,
    when,
)

from tallypoint.errors import non_negative, validate_integer
from tallypoint.functions.geometry import TRUSTED_SCALE
from tallypoint.functions.greedy import (
    WEIGHT_RESOLUTION,
    WeightedPointSet,
    estimate_initial_radius,
    heavy_neighborhood_separation,
)
from tallypoint.functions.grid import TOLERANCE_FACTOR
from tallypoint.functions.shards import hash_shard
from tallypoint.functions.vectors import distance, get_weight_column, weight_type
from tallypoint.operators.ranking import top_n_per_group
from tallypoint.operators.skew import SkewedGroups, full_parallelism_join
from tallypoint.operators.tiled_cover import CENTER_TYPE, cover_by_tiles
from tallypoint.operators.tiles import pack_ball_tiles
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.limits import limit
from tallypoint.runtime.tasks import (
    GLOBAL_GROUP_KEY,
    Columns,
    map_groups,
    map_small_groups,
)
from tallypoint.runtime.workspace import CountedFrame, materialize

GUESS_SCHEMA = (
    "point_count bigint, total_weight {weight}, initial_radius double, guess int, radius double, "
    f"centers array<{CENTER_TYPE}>, "
    "uncovered_weight {weight}, covered_radius double, is_final boolean"
)

# Maximum radii evaluated together in a tiled search, and the cap on radii times points per batch.
RADII_PER_PASS = 8
RADIUS_BATCH_POINTS = 2**20

# The next radius to try after a radius of 0 fails.
MIN_POSITIVE_FLOAT = math.ulp(0.0)


def ball_ratios(alpha: float) -> tuple[float, float]:
    """Return the weight-counting radius and the coverage radius as multiples of the guessed radius."""
    return 1 + 2 * non_negative("alpha", alpha), 3 + 4 * alpha


def initial_radii(points: DataFrame, keys: Sequence[str], k: int, z: int) -> DataFrame:
    """Return ``point_count``, ``initial_radius`` and ``used_fallback`` for each group.

    The initial radius is half the smallest positive distance among the first k + z + 1 points. If those
    all coincide, fall back to the first k + z + 1 distinct vectors. A single distinct vector gives 0.
    """
    prefix_length = validate_integer("k", k, 1) + validate_integer("z", z, 0) + 1
    ranked = points.select(
        *keys,
        col("point_id").alias("rank"),
        "features",
        lit(prefix_length).alias("prefix"),
    )
    counts = points.groupBy(*keys).agg(count("*").alias("point_count"))
    guesses = _compute_initial_radii(ranked, keys, prefix_length)
    return (
        counts.join(guesses, list(keys))
        if keys
        else guesses.select(counts.scalar().alias("point_count"), "*")
    )


def radius_search(
    points: DataFrame,
    keys: Sequence[str],
    k: int | Column,
    z: int | Column,
    alpha: float = 0.0,
    order: str = "point_id",
    first_radius: float | None = None,
    trace: bool = False,
) -> DataFrame:
    """Search for each group's radius and return its final guess, or every guess if ``trace`` is set.

    ``k`` and ``z`` may be columns that are constant within a group. ``order`` names the unique
    integer column that breaks ties. ``first_radius`` overrides the estimate from ``initial_radii``.
    The output follows ``GUESS_SCHEMA``; ``covered_radius`` is the largest distance from a covered
    point to its nearest center.
    """
    ratios = ball_ratios(alpha)
    prepared = points.select(
        *(keys or [lit(0).alias(GLOBAL_GROUP_KEY)]),
        col(order).cast("bigint").alias("rank"),
        "point_id",
        "features",
        get_weight_column(points),
        (k if isinstance(k, Column) else lit(validate_integer("k", k, 1)))
        .cast("bigint")
        .alias("_k"),
        (z if isinstance(z, Column) else lit(validate_integer("z", z, 0)))
        .cast("bigint")
        .alias("_z"),
    )
    if not keys:
        keys = [GLOBAL_GROUP_KEY]
        prepared = materialize(prepared)
    skewed_groups = SkewedGroups(
        prepared, keys, limit(points.sparkSession, "solver_rows")
    )
    search = partial(
        _search_in_task,
        ratios=ratios,
        first_radius=first_radius,
        trace=trace,
        leeway=_rounding_tolerance(points),
    )
    schema = GUESS_SCHEMA.format(weight=weight_type(points))
    guesses = map_small_groups(
        skewed_groups.outside(prepared), keys, "rank", search, schema
    )
    if skewed_groups:
        tiled_guesses = _search_by_tiles(
            skewed_groups.inside(prepared), list(keys), ratios, first_radius, trace
        )
        guesses = guesses.union(
            tiled_guesses.filter(col("is_final") | trace).select(*guesses.columns)
        )
    return guesses.drop(GLOBAL_GROUP_KEY)


def explode_centers(guesses: DataFrame) -> DataFrame:
    """Return one row per center of each guess, with a 1-based ``pick`` and the guess's other columns."""
    exploded = guesses.select("*", posexplode("centers").alias("_place", "_center"))
    return exploded.select(
        *guesses.drop("centers").columns, (col("_place") + 1).alias("pick"), "_center.*"
    )


def _rounding_tolerance(points: DataFrame) -> float:
    """Return the factor by which a sum of weights may exceed z due to rounding error alone."""
    return 1 if weight_type(points) == "bigint" else 1 + WEIGHT_RESOLUTION


def _search_in_task(
    group: Columns,
    ratios: tuple[float, float],
    first_radius: float | None,
    trace: bool,
    leeway: float,
) -> Columns:
    ids = group["point_id"]
    points = group["features"]
    k = group["_k"][0]
    z = group["_z"][0]
    point_set = WeightedPointSet(points, group["weight"])

    initial_radius = (
        estimate_initial_radius(points, k + z + 1)
        if first_radius is None
        else first_radius
    )
    separation = 0.0 if trace else point_set.spread(k + z + 1)
    min_coverage_radius = (
        separation / 2 / TOLERANCE_FACTOR
        if 1 / TRUSTED_SCALE < separation < TRUSTED_SCALE
        else 0.0
    )

    rows, radius = [], initial_radius
    for guess in itertools.count(1):
        ball_radius, coverage_radius = (ratio * radius for ratio in ratios)
        if coverage_radius >= min_coverage_radius:
            cover = point_set.cover(k, ball_radius, coverage_radius)
            centers = zip(
                ids[cover.centers],
                points[cover.centers],
                cover.ball_weights,
                cover.covered_weights,
            )
            row = {
                "point_count": len(ids),
                "total_weight": point_set.total_weight,
                "initial_radius": initial_radius,
                "guess": guess,
                "radius": radius,
                "centers": list(centers),
                "uncovered_weight": cover.uncovered_weight,
                "covered_radius": cover.covered_radius,
                "is_final": cover.uncovered_weight <= z * leeway,
            }
            rows = [*rows, row] if trace else [row]
            if row["is_final"]:
                return {name: [row[name] for row in rows] for name in row}
        radius = max(2 * radius, MIN_POSITIVE_FLOAT)


def _compute_initial_radii(
    points: DataFrame, keys: Sequence[str], max_prefix_length: int
) -> DataFrame:
    """Compute the ``initial_radii`` estimate for groups of any size, each with its own ``prefix`` length.

    Each prefix is split into blocks, and each pair of blocks forms one join key.
    """
    prefix_keys = [*keys, "is_distinct"]
    block_rows = limit(points.sparkSession, "block_rows")
    distinct = points.groupBy(*keys, "features", "prefix").agg(
        F.min("rank").alias("rank")
    )
    combined = points.withColumn("is_distinct", lit(False)).unionByName(
        distinct.withColumn("is_distinct", lit(True))
    )
    prefix_points = top_n_per_group(
        combined, prefix_keys, ["rank"], max_prefix_length
    ).filter("position <= prefix")
    block = f"(position - 1) div {block_rows}"
    last_block = f"(prefix - 1) div {block_rows}"
    left = prefix_points.selectExpr(
        "*",
        f"{block} as low_block",
        f"explode(sequence({block}, {last_block})) as high_block",
    )
    right = prefix_points.selectExpr(
        *prefix_keys,
        "position as other_position",
        "features as other",
        f"explode(sequence(0, {block})) as low_block",
        f"{block} as high_block",
    )
    pairs = full_parallelism_join(
        left,
        right,
        [*prefix_keys, "low_block", "high_block"],
        expr("position <= other_position"),
        "inner",
    )
    min_distances = (
        pairs.withColumn("gap", distance(col("features"), col("other")))
        .groupBy(*keys)
        .agg(
            expr("min(gap) filter (where gap > 0 and not is_distinct) as first_gap"),
            expr("min(gap) filter (where gap > 0 and is_distinct) as fallback_gap"),
        )
    )
    radius_expr = "coalesce(first_gap, fallback_gap, 0) / 2 as initial_radius"
    return min_distances.selectExpr(
        *keys, radius_expr, "first_gap is null as used_fallback"
    )


def _search_by_tiles(
    points: DataFrame,
    keys: list[str],
    ratios: tuple[float, float],
    first_radius: float | None,
    trace: bool,
) -> DataFrame:
    """Return the guesses up to and including the final one for groups too large for a single task."""
    points = materialize(points.withColumn("prefix", expr("_k + _z + 1")))
    size_aggs = [count("*").alias("point_count"), F.sum("weight").alias("total_weight")]
    problems = CountedFrame.of(
        points.groupBy(*keys, "_k", "_z", "prefix").agg(*size_aggs)
    ).frame
    max_prefix_length, point_count = problems.agg(
        F.max("prefix"), F.sum("point_count")
    ).first()
    if first_radius is None:
        start_radii = _compute_initial_radii(
            points.select(*keys, "rank", "features", "prefix"), keys, max_prefix_length
        )
        problems = problems.join(start_radii, keys)
    else:
        problems = problems.withColumn("initial_radius", lit(float(first_radius)))
    problems = problems.selectExpr("*", "1 as guess", "initial_radius as radius")
    if first_radius is None and not trace:
        problems = _skip_infeasible_radii(problems, points, keys, ratios[1])

    # Duplicate vectors have the same ball, so merge them into the earliest and use its rank as the id.
    distinct = points.groupBy(*keys, "features").agg(
        F.min("rank").alias("point_id"),
        min_by("point_id", "rank").alias("given_id"),
        F.sum("weight").alias("weight"),
    )
    # A caller-supplied radius is likely to succeed, so it is evaluated on its own.
    batch_size = (
        min(max(RADIUS_BATCH_POINTS // point_count, 1), RADII_PER_PASS)
        if first_radius is None
        else 1
    )
    return _search_doubling_radii(
        pack_ball_tiles(distinct, keys),
        CountedFrame.of(problems),
        keys,
        ratios,
        batch_size,
    )


def _search_doubling_radii(
    tiles: DataFrame,
    unsolved: CountedFrame,
    keys: list[str],
    ratios: tuple[float, float],
    batch_size: int,
) -> DataFrame:
    """Evaluate ``batch_size`` doubling radii at a time, starting at each problem's ``guess``, until one succeeds."""
    results = []
    is_feasible = col("uncovered_weight") <= col("_z") * _rounding_tolerance(tiles)
    while unsolved.rows:
        exploded = unsolved.frame.selectExpr(
            "*", f"explode(sequence(0, if(radius > 0, {batch_size - 1}, 0))) as rung"
        )
        guesses = exploded.withColumns(
            {
                "guess": expr("guess + rung"),
                "radius": expr("radius * shiftleft(1, rung)"),
            }
        )
        guesses = guesses.withColumns(
            {"ball": col("radius") * ratios[0], "reach": col("radius") * ratios[1]}
        )
        covers = cover_by_tiles(
            tiles, CountedFrame(guesses, guesses.agg(F.sum("_k")).first()[0]), keys
        )

        solved_at = F.min(when(is_feasible, col("guess"))).over(
            Window.partitionBy(*keys)
        )
        covers = covers.withColumn("solved_at", solved_at).filter(
            "guess <= coalesce(solved_at, guess)"
        )
        results.append(covers.withColumn("is_final", expr("guess <=> solved_at")))

        failed = covers.filter(
            f"solved_at is null and (rung = {batch_size - 1} or radius = 0)"
        )
        next_guess = {
            "guess": expr("guess + 1"),
            "radius": greatest(expr("2 * radius"), lit(MIN_POSITIVE_FLOAT)),
        }
        unsolved = CountedFrame.of(
            failed.withColumns(next_guess).select(*unsolved.frame.columns)
        )
    return reduce(DataFrame.union, results)


def _skip_infeasible_radii(
    problems: DataFrame, points: DataFrame, keys: list[str], coverage_ratio: float
) -> DataFrame:
    """Advance each problem's ``guess`` and ``radius`` until the coverage radius is at least half the separation.

    A radius that is infeasible for one slice of a problem is also infeasible for the whole problem.
    """
    points = points.filter("weight > 0")
    traversal_distances = farthest_first(points, keys, col("prefix")).selectExpr(
        *keys, "bigint(pick) as prefix", "gap"
    )
    first_slice = points.filter(hash_shard("rank", col("slices")) == 0)
    separations = traversal_distances.union(
        map_groups(first_slice, keys, _separation_in_task, "prefix bigint, gap double")
    )
    in_range = separations.filter(col("gap").between(1 / TRUSTED_SCALE, TRUSTED_SCALE))
    max_separations = in_range.groupBy(*keys, "prefix").agg(F.max("gap").alias("gap"))
    doublings = log2(col("gap") / 2 / TOLERANCE_FACTOR) - log2(
        col("radius") * coverage_ratio
    )
    skip_count = ceil(greatest(doublings, lit(0.0))).cast("int")
    return (
        problems.join(max_separations, [*keys, "prefix"], "left")
        .withColumns(
            {
                "guess": col("guess") + skip_count,
                "radius": col("radius") * F.pow(2.0, skip_count),
            }
        )
        .drop("gap")
    )


def _separation_in_task(part: Columns) -> Columns:
    order = part["rank"].argsort()
    separation = heavy_neighborhood_separation(
        part["features"][order], part["weight"][order], part["_k"][0] + 1, part["_z"][0]
    )
    return {"prefix": part["prefix"][:1], "gap": [separation]}
