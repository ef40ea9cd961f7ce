"""Connected components of 2D points, where points within a given radius are connected.

All points in a small grid cell are connected, so cells serve as graph nodes, each with at most a few
dozen edges regardless of its point count. Edges are first merged within square blocks of cells, which
bounds the input per task. The few cross-block edges go through general connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tallypoint.errors import positive
from tallypoint.functions.grid import cell_index, planar_distance, max_cell_side
from tallypoint.operators.balls import (
    CELL_COLUMNS,
    with_grid_bucket,
    with_grid_cell,
    explode_overlapping_buckets,
)
from tallypoint.operators.graph import ROOT_SCHEMA, component_roots, union_find
from tallypoint.operators.skew import (
    skew_aware_join,
    join_salted_aggregates,
    collect_salts,
    full_parallelism_join,
)
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.tasks import map_groups
from tallypoint.runtime.workspace import materialize

# Block width, in cells.
BLOCK_CELLS = 128

NODE_COLUMNS = ["node", *CELL_COLUMNS]
OTHER_NODE_COLUMNS = [f"other_{name}" for name in NODE_COLUMNS]


def find_connected_components(points: DataFrame, radius: float) -> DataFrame:
    """Return ``point_id, component_id, component_size``, where a component's id is its lowest point id."""
    side = max_cell_side(positive("radius", radius))
    points = with_grid_cell(points.select("point_id", "x", "y"), side)
    cells = materialize(
        points.groupBy(*CELL_COLUMNS).agg(
            F.min("point_id").alias("node"),
            count("*").alias("points"),
            collect_salts("point_id"),
            min_by("x", "point_id").alias("x"),
            min_by("y", "point_id").alias("y"),
            expr(
                "(min(x) as west, max(x) as east, min(y) as south, max(y) as north) as box"
            ),
        )
    )
    roots = _find_component_roots(
        _find_cell_edges(cells.drop("points", "salts"), points, radius, side)
    )
    component_id = coalesce("root", "node").alias("component_id")
    labelled_cells = materialize(
        cells.join(roots, "node", "left").select(
            *NODE_COLUMNS, "points", "salts", component_id
        )
    )

    component_sizes = labelled_cells.groupBy("component_id").agg(
        F.sum("points").alias("component_size"), collect_salts("node")
    )
    cells_with_sizes = join_salted_aggregates(
        labelled_cells.withColumnRenamed("salts", "point_salts"),
        component_sizes,
        ["component_id"],
        "node",
    )
    labelled_points = join_salted_aggregates(
        points,
        cells_with_sizes.withColumnRenamed("point_salts", "salts"),
        CELL_COLUMNS,
        "point_id",
    )
    return labelled_points.select("point_id", "component_id", "component_size")


def _find_cell_edges(
    cells: DataFrame, points: DataFrame, radius: float, side: float
) -> DataFrame:
    """Return the cell pairs where a point in one cell is within ``radius`` of a point in the other."""
    search_radius = radius + 2 * side
    other_cells = explode_overlapping_buckets(cells, search_radius).withColumnsRenamed(
        {name: f"other_{name}" for name in cells.columns}
    )
    is_candidate = expr("node < other_node") & (
        _distance_to_other_box("box.west", "box.east", "box.south", "box.north")
        <= radius
    )
    candidates = full_parallelism_join(
        with_grid_bucket(cells, search_radius),
        other_cells,
        ["bucket"],
        is_candidate,
        "inner",
    )
    candidates = materialize(
        candidates.withColumn("proven", planar_distance() <= radius)
    )

    # The cells' lowest-id points confirm most edges. For the rest, check only points in range of the other bounding box.
    edge_keys = ["node", "other_node"]
    unconfirmed = candidates.filter("not proven")
    stack_args = (
        "true, cell_x, cell_y, other_box, false, other_cell_x, other_cell_y, box"
    )
    endpoints = unconfirmed.selectExpr(
        *edge_keys, f"stack(2, {stack_args}) as (is_first, cell_x, cell_y, other_box)"
    )
    positions = (
        points.select(*CELL_COLUMNS, "x", "y")
        .distinct()
        .withColumn("place", xxhash64("x", "y"))
    )
    max_rows = limit(cells.sparkSession, "bucket_rows")
    is_near_box = _distance_to_other_box("x", "x", "y", "y") <= radius
    boundary_points = skew_aware_join(
        positions,
        endpoints,
        CELL_COLUMNS,
        is_near_box,
        ids=("place", None),
        rows=max_rows,
    )
    boundary_points = materialize(
        boundary_points.select(*edge_keys, "is_first", "x", "y", "place")
    )
    matches = skew_aware_join(
        boundary_points.filter("is_first"),
        boundary_points.filter("not is_first").selectExpr(
            *edge_keys, "x as other_x", "y as other_y"
        ),
        edge_keys,
        planar_distance() <= radius,
        ids=("place", None),
        rows=max_rows,
        how="left_semi",
    )
    confirmed = unconfirmed.join(matches.select(*edge_keys).distinct(), edge_keys)
    return (
        candidates.filter("proven")
        .select(*NODE_COLUMNS, *OTHER_NODE_COLUMNS)
        .union(confirmed.select(*NODE_COLUMNS, *OTHER_NODE_COLUMNS))
    )


def _distance_to_other_box(west: str, east: str, south: str, north: str) -> Column:
    """Return the distance from the given bounding box to ``other_box``."""
    dx = f"greatest({west} - other_box.east, other_box.west - {east}, 0D)"
    dy = f"greatest({south} - other_box.north, other_box.south - {north}, 0D)"
    return planar_distance(dx, dy, "0D", "0D")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node in ``edges`` except the root (lowest id) of each component."""
    spark = edges.sparkSession
    edges = materialize(edges)
    block_x, block_y, other_block_x, other_block_y = (
        cell_index(col(name), BLOCK_CELLS)
        for name in CELL_COLUMNS + OTHER_NODE_COLUMNS[1:]
    )
    is_same_block = (block_x == other_block_x) & (block_y == other_block_y)
    # Blocks have disjoint nodes, so many small blocks can be batched into one task.
    num_batches = max(
        get_shuffle_partitions(spark), 2 * edges.count() // limit(spark, "group_rows")
    )
    batch = pmod(xxhash64(block_x, block_y), lit(num_batches)).alias("batch")
    batched_edges = edges.filter(is_same_block).select(
        batch, "node", col("other_node").alias("root")
    )
    local_roots = materialize(
        map_groups(batched_edges, ["batch"], union_find, ROOT_SCHEMA).drop("batch")
    )

    cross_edges = edges.filter(~is_same_block).select("node", "other_node")
    for endpoint in cross_edges.columns:
        cross_edges = cross_edges.join(
            local_roots.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        cross_edges = cross_edges.withColumn(endpoint, coalesce("root", endpoint)).drop(
            "root"
        )
    global_roots = component_roots(cross_edges).frame
    joined = local_roots.join(global_roots.toDF("root", "later_root"), "root", "left")
    return joined.select("node", coalesce("later_root", "root").alias("root")).union(
        global_roots
    )
