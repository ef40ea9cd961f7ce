"""Approximate nearest-neighbor search for low-dimensional points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from tallypoint.errors import validate_integer
from tallypoint.functions import geometry
from tallypoint.operators.ranking import top_n_per_group, with_row_number
from tallypoint.operators.skew import join_salted_aggregates, collect_salts
from tallypoint.operators.tiles import curve_key
from tallypoint.runtime.tasks import Columns, map_groups
from tallypoint.runtime.workspace import CountedFrame


def find_approximate_neighbors(
    points: DataFrame, dimension: int, curves: int = 4, run_length: int = 512
) -> DataFrame:
    """Return each point's approximate nearest neighbor as ``point_id, neighbor_id, distance``.

    The distance to that neighbor is exact, and is null only if there is no other point.

    Distinct vectors are sorted along several space-filling curves, each with a different rotation, and
    searched exactly within runs of ``run_length``. Neighbors separated by one curve are rarely
    separated by all, and run length is independent of density. Duplicate vectors match each other.
    """
    shape = (validate_integer("curves", curves, 1), dimension, dimension)
    rotations = np.linalg.qr(np.random.default_rng(0).normal(size=shape)).Q
    id_bounds = [
        F.min("point_id").alias("first_id"),
        F.max("point_id").alias("last_id"),
    ]
    distinct = CountedFrame.stored(
        points.groupBy("features").agg(*id_bounds, collect_salts("point_id"))
    )
    curve_keys = array(*[curve_key("features", rotation) for rotation in rotations])
    keyed_points = distinct.frame.select(
        "first_id", "features", posexplode(curve_keys).alias("curve", "key")
    )

    # Merge the remainder into the last run of each curve to avoid an undersized run.
    last_run = max(
        distinct.rows // validate_integer("run_length", run_length, 2) - 1, 0
    )
    run = expr(
        f"least((position - 1 - curve * {distinct.rows}L) div {run_length}, {last_run}) as run"
    )
    runs = with_row_number(keyed_points, [], ["curve", "key", "first_id"]).select(
        "curve", run, "first_id", "features"
    )
    candidates = map_groups(
        runs,
        ["curve", "run"],
        _find_neighbors_in_run,
        "first_id bigint, other_id bigint, gap double",
    )
    nearest = top_n_per_group(
        candidates.drop("curve", "run"), ["first_id"], ["gap", "other_id"], 1
    )

    neighbors = distinct.frame.join(nearest, "first_id", "left")
    return join_salted_aggregates(
        points.select("point_id", "features"), neighbors, ["features"], "point_id"
    ).selectExpr(
        "point_id",
        "if(first_id = last_id, other_id, if(point_id = first_id, last_id, first_id)) as neighbor_id",
        "if(first_id = last_id, gap, 0D) as distance",
    )


def _find_neighbors_in_run(run: Columns) -> Columns:
    order = np.argsort(run["first_id"]) if len(run["first_id"]) > 1 else []
    ids = run["first_id"][order]
    points = run["features"][order]
    nearest_indices, squared_distances = geometry.find_nearest_centers(
        points, points, 2
    )
    point_indices = np.arange(len(ids))
    neighbor_indices = np.where(
        nearest_indices[0] == point_indices, nearest_indices[1], nearest_indices[0]
    )
    # A self-match remains only when all other points are infinitely far away, so any of them is valid.
    neighbor_indices = np.where(
        neighbor_indices == point_indices, point_indices - 1, neighbor_indices
    )
    return {
        "first_id": ids,
        "other_id": ids[neighbor_indices],
        "gap": np.sqrt(squared_distances[1]),
    }
