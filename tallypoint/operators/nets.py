"""Build an r-net of 2D points: centers that cover every point within radius r and are more than r apart."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, pmod, struct, xxhash64

from tallypoint.errors import positive
from tallypoint.functions import geometry
from tallypoint.functions.grid import TOLERANCE_FACTOR, cell_index, min_cell_side
from tallypoint.operators.balls import (
    CELL_COLUMNS,
    with_grid_cell,
    members,
    filter_outside_balls,
)
from tallypoint.operators.ranking import top_n_per_group
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.tasks import Columns, map_groups
from tallypoint.runtime.workspace import StagedTable, materialize

# Minimum block width, in radii. Each of a block's 256 x 256 cells contributes at most one candidate.
BLOCK_RADII = 24
CELLS_PER_BLOCK = 256

CENTER_SCHEMA = "center_point_id bigint, x double, y double"


def select_net_centers(points: DataFrame, radius: float) -> DataFrame:
    """Return centers (``center_point_id, x, y``) that cover every point within ``radius`` and are more than ``radius`` apart.

    The plane is partitioned into blocks separated by margins one radius wide, so each block can run its
    greedy selection independently. Uncovered points carry over to the next pass, which shifts the blocks.
    Once few points remain, a single task runs the remaining passes with the same rule, so the result
    depends only on the points, not on row order, partitioning or any size limit.
    """
    spark = points.sparkSession
    max_task_rows = limit(spark, "solver_rows")
    width = min_cell_side(BLOCK_RADII * positive("radius", radius))
    select_centers = partial(_select_greedy_centers, radius=radius)
    uncovered = points.select("point_id", "x", "y")
    centers_by_pass = []
    staged_tables = []
    while (row_count := uncovered.count()) > max_task_rows or not centers_by_pass:
        candidates = _select_candidates(
            uncovered, radius, width, _get_block_offset(len(centers_by_pass), width)
        )
        # Blocks are independent, so many small ones can be batched into one task.
        batched = candidates.withColumn(
            "batch",
            pmod(
                "block", max(get_shuffle_partitions(spark), row_count // max_task_rows)
            ),
        )
        centers_by_pass.append(
            materialize(
                map_groups(batched, ["batch"], select_centers, CENTER_SCHEMA).drop(
                    "batch"
                )
            )
        )
        staged_tables.append(
            StagedTable(filter_outside_balls(uncovered, centers_by_pass[-1], radius))
        )
        uncovered = staged_tables[-1].frame
    run_final_passes = partial(
        _run_remaining_passes, radius=radius, width=width, passes=len(centers_by_pass)
    )
    centers = materialize(
        reduce(
            DataFrame.union,
            centers_by_pass,
            map_groups(uncovered, [], run_final_passes, CENTER_SCHEMA),
        )
    )
    for table in staged_tables:
        table.remove()
    return centers


def assign_to_net(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Return ``point_id, center_point_id, distance`` for each point's nearest center, breaking ties by lowest id."""
    candidates = members(
        points.select("point_id", "x", "y"), centers, radius, "center_point_id"
    )
    nearest = top_n_per_group(
        candidates, ["point_id"], ["distance", "center_point_id"], 1
    )
    return nearest.select("point_id", "center_point_id", "distance")


def _get_block_offset(passes: int, width: float) -> float:
    """Return the block offset after ``passes`` passes. Every point is outside the margins in at least one pass of three."""
    return passes % 3 * width / 4


def _select_candidates(
    points: DataFrame, radius: float, width: float, offset: float
) -> DataFrame:
    """Return each cell's lowest-id point outside the block margins, with a hash of its ``block``."""

    def block_index(margin: float) -> Column:
        return struct(
            *[
                cell_index(col(axis) - margin + offset, width).alias(axis)
                for axis in "xy"
            ]
        )

    interior_points = with_grid_cell(
        points.filter(block_index(0.0) == block_index(radius * TOLERANCE_FACTOR)),
        width / CELLS_PER_BLOCK,
    )
    coordinate_aggs = [min_by(axis, "point_id").alias(axis) for axis in "xy"]
    candidates = interior_points.groupBy(*CELL_COLUMNS).agg(
        F.min("point_id").alias("point_id"), *coordinate_aggs
    )
    return candidates.select(
        "point_id", "x", "y", xxhash64(block_index(0.0)).alias("block")
    )


def _run_remaining_passes(
    uncovered: Columns, radius: float, width: float, passes: int
) -> Columns:
    """Run the remaining passes of ``select_net_centers`` in a single task."""
    order = np.argsort(uncovered["point_id"])
    centers_by_pass = []
    ids, coordinates = (
        uncovered["point_id"][order],
        np.column_stack([uncovered["x"], uncovered["y"]])[order],
    )
    while len(ids):
        offset = _get_block_offset(passes + len(centers_by_pass), width)
        blocks = [
            np.rint((coordinates - margin + offset) / width)
            for margin in (0.0, radius * TOLERANCE_FACTOR)
        ]
        interior_rows = np.flatnonzero((blocks[0] == blocks[1]).all(axis=1))
        rows = interior_rows[
            np.unique(
                np.rint(coordinates[interior_rows] / (width / CELLS_PER_BLOCK)) + 0.0,
                axis=0,
                return_index=True,
            )[1]
        ]
        centers_by_pass.append(
            _select_greedy_centers(
                {
                    "point_id": ids[rows],
                    "x": coordinates[rows, 0],
                    "y": coordinates[rows, 1],
                },
                radius,
            )
        )
        if len(rows):
            _, (squared_distances,) = geometry.find_nearest_centers(
                coordinates,
                np.column_stack([centers_by_pass[-1]["x"], centers_by_pass[-1]["y"]]),
            )
            ids, coordinates = (
                ids[np.sqrt(squared_distances) > radius],
                coordinates[np.sqrt(squared_distances) > radius],
            )
    return {
        name: np.concatenate([centers[name] for centers in centers_by_pass])
        for name in centers_by_pass[0]
    }


def _select_greedy_centers(candidates: Columns, radius: float) -> Columns:
    """Select, in id order, each candidate not covered by an earlier center."""
    x_order = np.argsort(candidates["x"])
    ids, x, y = (candidates[name][x_order] for name in ("point_id", "x", "y"))
    starts = np.searchsorted(x, x - radius * TOLERANCE_FACTOR)
    stops = np.searchsorted(x, x + radius * TOLERANCE_FACTOR, side="right")
    covered = np.zeros(len(ids), dtype=bool)
    centers = []
    for row in np.argsort(ids):
        if not covered[row]:
            centers.append(row)
            window = slice(starts[row], stops[row])
            covered[window] |= (
                np.sqrt(np.square(x[window] - x[row]) + np.square(y[window] - y[row]))
                <= radius
            )
    return {"center_point_id": ids[centers], "x": x[centers], "y": y[centers]}
