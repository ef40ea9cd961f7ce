"""Greedy ball cover for point sets too large for one task, evaluated for many radius guesses in parallel.

Neighboring tiles are linked once per radius. The points are never materialized again: each guess stores
only the uncovered weight and heaviest ball of each tile. Each pass adds one center to every active guess
and recomputes this state for the tiles near that center, using the uncovered weight sent to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    least,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from tallypoint.functions import geometry
from tallypoint.functions.greedy import find_heaviest_ball
from tallypoint.functions.grid import TOLERANCE_FACTOR
from tallypoint.functions.vectors import min_box_distance, weight_type
from tallypoint.operators.tiles import (
    link_tiles,
    exchange_with_neighbors,
    offer_amounts,
)
from tallypoint.runtime.limits import limit
from tallypoint.runtime.tasks import Columns
from tallypoint.runtime.workspace import CountedFrame, StagedTable

CENTER_TYPE = "struct<point_id bigint, features array<double>, ball_weight {weight}, covered_weight {weight}>"

# A task caches this many coordinates per row of the group limit. Any further points are aggregated as they arrive.
MAX_CACHED_COORDINATES = 64

# The state of one tile for one guess.
STATE_SCHEMA = (
    "low array<double>, high array<double>, left_weight {weight}, covered_radius double, "
    f"leader struct<lightness bigint, point_id bigint, center {CENTER_TYPE}>"
)


def cover_by_tiles(
    tiles: DataFrame, guesses: CountedFrame, keys: list[str]
) -> DataFrame:
    """Add ``centers, uncovered_weight, covered_radius`` to each guess.

    ``tiles`` contains ``point_id`` (the tiebreaker), ``given_id`` (the id in the output), ``weight``
    and, if the caller has precomputed every ball weight, ``totals``. Each guess has the keys, ``guess``,
    ``_k``, ``total_weight`` and the radii ``ball`` and ``reach``. The row count of ``guesses`` is the
    number of centers that may be selected.
    """
    guess_keys = [*keys, "guess"]
    with_row_count = partial(CountedFrame, rows=guesses.rows)
    weight_dtype = weight_type(tiles)
    covers = guesses.frame.selectExpr(
        "*",
        f"cast(array() as array<{CENTER_TYPE.format(weight=weight_dtype)}>) as centers",
        "total_weight as uncovered_weight",
        "0D as covered_radius",
        "true as is_open",
    )
    radii = with_row_count(covers.selectExpr(*guess_keys, "ball as radius")).for_join()
    boxes = tiles.select(*keys, "tile", "low", "high")
    links = CountedFrame.of(
        link_tiles(boxes.join(radii, keys), boxes, keys).drop(
            "source_low", "source_high"
        )
    )

    state = None
    while not (active_covers := covers.filter("is_open")).isEmpty():
        center_exprs = ["centers.features as chosen", "size(centers) < _k as goes_on"]
        active_guesses = with_row_count(
            active_covers.selectExpr(
                *guess_keys, "ball", "reach", "total_weight", *center_exprs
            )
        ).for_join()
        updated = _update_affected_tiles(tiles, active_guesses, links, keys)
        if state:
            unchanged = (
                state.frame.join(active_guesses, guess_keys)
                .filter(~_is_affected())
                .select(*updated.columns)
            )
            state = state.replace_with(updated.union(unchanged))
        else:
            state = StagedTable(updated)
        covers = with_row_count(
            _advance_covers(active_covers, state.frame, guess_keys).union(
                covers.filter("not is_open")
            )
        ).computed()
    if state:
        state.remove()
    return covers.drop("is_open")


def _is_affected() -> Column:
    """Check whether a guess has no centers yet, or its latest center may cover points in a tile's balls."""
    latest_center = try_element_at("chosen", lit(-1))
    max_distance = (
        col("ball") + col("reach")
    ) * TOLERANCE_FACTOR + 1 / geometry.TRUSTED_SCALE
    distance = least(
        min_box_distance(col("low"), col("high"), latest_center, latest_center),
        lit(geometry.TRUSTED_SCALE),
    )
    return latest_center.isNull() | (distance <= max_distance)


def _update_affected_tiles(
    tiles: DataFrame, active_guesses: DataFrame, links: CountedFrame, keys: list[str]
) -> DataFrame:
    """Recompute the state of the tiles affected by each guess's latest center."""
    guess_keys = [*keys, "guess"]
    guess_tiles = tiles.join(active_guesses, keys)
    active_links = links.frame.join(active_guesses, guess_keys).filter(
        col("goes_on") & _is_affected()
    )
    if "totals" in tiles.columns:
        active_links = active_links.filter("size(chosen) > 0")
    return exchange_with_neighbors(
        guess_tiles.filter(_is_affected()).drop("copies", "goes_on"),
        guess_tiles.select(
            *guess_keys, "tile", "low", "high", "features", "weight", "chosen", "reach"
        ),
        CountedFrame(active_links, links.rows, links.is_too_wide),
        guess_keys,
        _emit_uncovered_weights,
        ["features", "weight"],
        partial(
            _update_tile_state,
            room=MAX_CACHED_COORDINATES * limit(tiles.sparkSession, "group_rows"),
        ),
        STATE_SCHEMA.format(weight=weight_type(tiles)),
    )


def _advance_covers(
    covers: DataFrame, state: DataFrame, guess_keys: list[str]
) -> DataFrame:
    """Record the weight covered by the latest center, then add the next center or mark the guess as finished."""
    guess_stats = state.groupBy(*guess_keys).agg(
        F.sum("left_weight").alias("rest"),
        F.max("covered_radius").alias("extent"),
        F.min("leader").alias("winner"),
    )

    def set_covered_weight(center: Column, index: Column) -> Column:
        covered_weight = col("uncovered_weight") - col("rest")
        return when(
            index == size("centers") - 1,
            center.withField("covered_weight", covered_weight),
        ).otherwise(center)

    should_continue = expr("rest > 0 and size(centers) < _k")
    updated_centers = transform("centers", set_covered_weight)
    updates = {
        "centers": when(
            should_continue, concat(updated_centers, array("winner.center"))
        ).otherwise(updated_centers),
        "uncovered_weight": col("rest"),
        "covered_radius": col("extent"),
        "is_open": should_continue,
    }
    return (
        covers.join(guess_stats, guess_keys)
        .withColumns(updates)
        .select(*covers.columns)
    )


def _nearest_center_distances(tile: Columns) -> np.ndarray:
    """Return each point's distance to the nearest center within ``reach`` of the tile, or NaN if there is none."""
    distances = np.full(len(tile["features"]), np.nan)
    centers = tile["chosen"]
    for center in centers[
        geometry.gaps_to(centers, (tile["low"], tile["high"])) <= tile["reach"]
    ]:
        distances = np.fmin(distances, geometry.distances_to(tile["features"], center))
    return distances


def _emit_uncovered_weights(tile: Columns) -> Iterator[Columns]:
    is_uncovered = (tile["weight"] != 0) & ~(
        _nearest_center_distances(tile) <= tile["reach"]
    )
    return offer_amounts(
        tile | {name: tile[name][is_uncovered] for name in ("features", "weight")},
        ["weight"],
    )


def _update_tile_state(batches: Iterator[Columns], room: int) -> Columns:
    """Compute a tile's next state. ``batches`` yields the tile first, then the uncovered weight sent to it."""
    tile = next(batches)
    points = tile["features"]
    distances = _nearest_center_distances(tile)
    cached_batches = []
    ball_weights = (
        tile["totals"]
        if "totals" in tile and not len(tile["chosen"])
        else np.zeros_like(tile["weight"])
    )
    for batch in batches:
        if 1 < len(batch["weight"]) and batch["features"].size <= room:
            cached_batches.append((batch["features"].copy(), batch["weight"].copy()))
            room -= batch["features"].size
        else:
            ball_weights = ball_weights + geometry.ball_sums(
                points, batch["features"], batch["weight"], tile["ball"]
            )
    weight_sort_key, tiebreaker, best_index, weight = find_heaviest_ball(
        points,
        tile["point_id"],
        ball_weights,
        cached_batches,
        tile["ball"],
        tile["total_weight"],
    )
    is_covered = distances <= tile["reach"]
    return {
        "low": [tile["low"]],
        "high": [tile["high"]],
        "left_weight": [(tile["weight"] * ~is_covered).sum()],
        "covered_radius": [distances[is_covered].max(initial=0.0)],
        "leader": [
            (
                weight_sort_key,
                tiebreaker,
                (tile["given_id"][best_index], points[best_index], weight, 0),
            )
        ],
    }
