"""Spatial partitioning into tiles: size-bounded groups of nearby points, in any dimension and at any density.

Tiles distribute work that is too large for one task. Most tile pairs are resolved from their bounding boxes
alone. For the remaining pairs, a tile receives only the points that may lie in some but not all of its balls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tallypoint.functions import geometry
from tallypoint.functions.vectors import (
    min_box_distance,
    max_box_distance,
    reduce_per_axis,
    weight_type,
)
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.tasks import (
    TaskResult,
    Columns,
    map_chunks,
    map_packed_groups,
    map_packed_rows,
    rebatch_columns,
    to_numpy,
)
from tallypoint.runtime.workspace import CountedFrame, materialize

# Maximum number of children per node in the bounding box hierarchy.
FAN_OUT = 16

# A tile id is its range partition id, followed by this many bits for its offset within the partition.
PLACE_BITS = 33

# Ball search tiles grow with the table, up to this multiple of the tile limit and this many coordinates.
MAX_TILE_GROWTH = 16
TILE_COORDINATES = 2**20
TILES_PER_CORE = 4

# A sorted run is split at gaps wider than this fraction of its width. The number of splits is capped
# at MAX_SPLITS and at one per POINTS_PER_SPLIT points.
WIDE_GAP_RATIO = 1 / 16
MAX_SPLITS = 64
POINTS_PER_SPLIT = 128

# The column that holds a point's Z-order curve key.
CURVE_KEY_COLUMN = "_curve"


def curve_key(features: Column | str, rotation: np.ndarray | None = None) -> Column:
    """Return a binary Z-order sort key that tends to keep nearby vectors adjacent, after an optional rotation."""

    @arrow_udf("binary")
    def encode_z_order(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.empty(len(vectors), dtype=object)
        for length in np.unique(lengths):
            points = to_numpy(vectors.filter(lengths == length))
            # Scale down first so that rotating the largest doubles does not overflow.
            rotated = points if rotation is None else (points / length) @ rotation
            keys[lengths == length] = np.fromiter(
                map(bytes, geometry.z_order_keys(rotated)), dtype=object
            )
        return pa.array(keys, pa.binary())

    return encode_z_order(features)


def pack_tiles(
    points: DataFrame,
    keys: Sequence[str],
    id_column: str = "point_id",
    apart: bool = False,
) -> DataFrame:
    """Materialize each group's points as tiles within the tile limit.

    Each row has the keys, a unique ``tile`` id, the ``low`` and ``high`` corners of its bounding box, and
    an array for every other column. Range partitioning on the curve key co-locates nearby points at any
    density, and each task splits its points into compact boxes. If ``apart`` is True, it makes a few
    extra splits to minimize overlap with the boxes of other tasks.
    """
    rows = limit(points.sparkSession, "tile_rows")
    return _sort_and_pack(
        CountedFrame.stored(points),
        keys,
        id_column,
        rows,
        partial(_split_by_curve_cells if apart else _split_on_widest_axis, rows=rows),
    )


def partition_for_ball_tiles(points: DataFrame, tiebreaker: Column) -> DataFrame:
    """Add ``CURVE_KEY_COLUMN`` and range-partition the points for ``pack_ball_tiles``.

    Rows with the same curve key and ``tiebreaker`` stay in the same partition.
    """
    counted = CountedFrame(points, points.count())
    return _range_partition_by_curve(
        counted, [CURVE_KEY_COLUMN, tiebreaker], _get_ball_tile_size(counted)
    )


def pack_ball_tiles(
    points: DataFrame, keys: Sequence[str], is_sorted: bool = False
) -> DataFrame:
    """Like ``pack_tiles``, but split so that few points lie near another tile's bounding box.

    Above two dimensions nearly all points of a small tile are near its boundary, so tiles are made as
    large as possible while keeping all cores busy. Outliers and separate clusters get their own tiles,
    because a shared box would span everything between them. Set ``is_sorted`` to skip the shuffle if the
    table was partitioned by ``partition_for_ball_tiles``, sorted by curve key and materialized.
    """
    stored = (
        CountedFrame(points, points.count())
        if is_sorted
        else CountedFrame.stored(points)
    )
    rows = _get_ball_tile_size(stored)
    split_fn = partial(
        _split_at_widest_gaps, least=limit(points.sparkSession, "tile_rows"), most=rows
    )
    return (
        _pack_sorted(points, keys, split_fn)
        if is_sorted
        else _sort_and_pack(stored, keys, "point_id", rows, split_fn)
    )


def exchange_with_neighbors(
    probes: DataFrame,
    sources: DataFrame,
    links: CountedFrame,
    keys: Sequence[str],
    emit_fn: Callable[[Columns], Iterator[Columns]],
    payload_columns: Sequence[str],
    process_fn: Callable[[Iterator[Columns]], TaskResult],
    schema: str,
) -> DataFrame:
    """Stream each probe tile through ``process_fn``, followed by the rows emitted by its linked source tiles.

    ``emit_fn`` takes a source tile with its receivers (see ``iter_receivers``) and yields rows with the
    receiving ``tile`` id and the ``payload_columns``. These rows are streamed, so they need not fit in
    a task's memory.
    """
    receiver = struct("tile", "low", "high", "radius", "inside")
    receivers_by_source = links.frame.groupBy(
        *keys, col("source_tile").alias("tile")
    ).agg(collect_list(receiver).alias("to"))
    fields = [
        col("to")[name].alias(f"to_{name}")
        for name in ("tile", "low", "high", "radius", "inside")
    ]
    routing_table = CountedFrame(
        receivers_by_source.select(*keys, "tile", *fields),
        links.rows,
        links.is_too_wide,
    )
    message_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in sources.select("tile", *payload_columns).dtypes
    )
    senders = sources.join(routing_table.for_join(), [*keys, "tile"]).withColumnRenamed(
        "tile", "source_tile"
    )
    messages = map_packed_rows(senders, [*keys, "source_tile"], emit_fn, message_schema)
    rows = probes.unionByName(messages, allowMissingColumns=True)
    return map_packed_groups(rows, [*keys, "tile"], "source_tile", process_fn, schema)


def iter_receivers(source: Columns) -> Iterator[tuple[int, geometry.Box, float, bool]]:
    """Iterate over each linked tile's id, bounding box and radius, and whether the source is inside all its balls."""
    return zip(
        source["to_tile"],
        zip(source["to_low"], source["to_high"]),
        source["to_radius"],
        source["to_inside"],
    )


def build_neighbor_links(
    probes: DataFrame, sources: DataFrame, keys: Sequence[str]
) -> CountedFrame:
    """Link two tables of tiles using ``link_tiles``. The probes must have a ``radius`` column."""
    box_columns = [*keys, "tile", "low", "high"]
    links = link_tiles(
        probes.select(*box_columns, "radius"), sources.select(*box_columns), keys
    )
    return CountedFrame.of(links.drop("source_low", "source_high"))


def compute_ball_totals_by_tiles(
    probes: DataFrame, sources: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return ``tile, point_id, ball_weight, ball_points`` for each probe, aggregated over sources with the same keys.

    Both inputs are tiles: probes have a ``radius``, and sources have ``weight`` and ``copies``.
    If ``sources`` is None, the probes are self-joined, and no tile is sent its own points.
    """
    is_self_join = sources is None
    amounts = ["weight", "copies"]
    sources = probes if is_self_join else sources
    links = build_neighbor_links(probes, sources, keys)
    if is_self_join:
        links = CountedFrame(
            links.frame.filter("tile != source_tile"), links.rows, links.is_too_wide
        )
    return exchange_with_neighbors(
        probes.select(
            *keys,
            "tile",
            "radius",
            "point_id",
            "features",
            *(amounts if is_self_join else []),
        ),
        sources.select(*keys, "tile", "features", *amounts),
        links,
        keys,
        partial(offer_amounts, amounts=amounts),
        ["features", *amounts],
        partial(_sum_tile_balls, rows=limit(probes.sparkSession, "group_rows")),
        f"point_id bigint, ball_weight {weight_type(sources)}, ball_points bigint",
    )


def offer_amounts(source: Columns, amounts: Sequence[str]) -> Iterator[Columns]:
    """Emit each receiver's boundary points. Points inside all its balls become one point with summed ``amounts``."""
    points = np.asfortranarray(source["features"])
    for tile_id, box, radius, is_inside in iter_receivers(source):
        inner_indices, boundary_indices = (
            (np.arange(len(points)), [])
            if is_inside
            else geometry.find_inner_and_boundary_points(points, box, radius)
        )
        if len(inner_indices):
            totals = {
                name: [source[name][inner_indices].sum(keepdims=True)]
                for name in amounts
            }
            yield {"tile": [tile_id], "features": [points[inner_indices[:1]]]} | totals
        if len(boundary_indices):
            yield {"tile": [tile_id]} | {
                name: [source[name][boundary_indices]]
                for name in ("features", *amounts)
            }


def link_tiles(probes: DataFrame, sources: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each probe box to the source boxes within its ``radius``; ``inside`` flags those within all its balls.

    Both inputs need at least one key and ``tile, low, high``, which get a ``source_`` prefix on the source
    side. Neighboring sources are grouped into a bounding box hierarchy. A probe descends only into boxes
    within its radius, which prunes most non-matching pairs.
    """
    level = CountedFrame.of(
        sources.withColumnsRenamed(
            {name: f"source_{name}" for name in ("tile", "low", "high")}
        )
    )
    partition_id = shiftright("source_tile", PLACE_BITS)
    offset = col("source_tile") % 2**PLACE_BITS
    num_partitions, tiles_per_partition = (
        (max_index or 0) + 1
        for max_index in level.frame.agg(F.max(partition_id), F.max(offset)).first()
    )
    parent = expr(f"node div {FAN_OUT}")
    levels = [
        CountedFrame(
            level.frame.withColumn("node", partition_id * tiles_per_partition + offset),
            level.rows,
            level.is_too_wide,
        )
    ]
    while FAN_OUT ** len(levels) < num_partitions * tiles_per_partition:
        boxes = (
            levels[0]
            .frame.groupBy(*keys, parent.alias("node"))
            .agg(
                reduce_per_axis(collect_list("source_low"), F.least).alias(
                    "source_low"
                ),
                reduce_per_axis(collect_list("source_high"), greatest).alias(
                    "source_high"
                ),
            )
        )
        levels.insert(0, CountedFrame.of(boxes))

    corners = [col(name) for name in ("low", "high", "source_low", "source_high")]
    links = probes.withColumn("node", lit(0))
    for level in levels:
        parent_links = links.select(*probes.columns, col("node").alias("parent"))
        links = parent_links.join(
            level.for_join().withColumn("parent", parent), [*keys, "parent"]
        )
        links = links.filter(min_box_distance(*corners) <= col("radius"))
    return links.withColumn("inside", max_box_distance(*corners) <= col("radius")).drop(
        "node", "parent"
    )


def _get_ball_tile_size(points: CountedFrame) -> int:
    spark = points.frame.sparkSession
    min_rows = limit(spark, "tile_rows")
    return min(
        max(
            points.rows // (TILES_PER_CORE * spark.sparkContext.defaultParallelism),
            min_rows,
        ),
        MAX_TILE_GROWTH * min_rows,
    )


def _range_partition_by_curve(
    points: CountedFrame, sort_keys: Sequence[Column | str], rows: int
) -> DataFrame:
    num_partitions = min(
        get_shuffle_partitions(points.frame.sparkSession), points.rows // rows + 1
    )
    return points.frame.withColumn(
        CURVE_KEY_COLUMN, curve_key("features")
    ).repartitionByRange(num_partitions, *sort_keys)


def _sort_and_pack(
    points: CountedFrame,
    keys: Sequence[str],
    id_column: str,
    rows: int,
    pieces: Callable,
) -> DataFrame:
    sort_keys = [*keys, CURVE_KEY_COLUMN, id_column]
    return _pack_sorted(
        _range_partition_by_curve(points, sort_keys, rows)
        .sortWithinPartitions(*sort_keys)
        .drop(CURVE_KEY_COLUMN),
        keys,
        pieces,
    )


def _pack_sorted(points: DataFrame, keys: Sequence[str], pieces: Callable) -> DataFrame:
    array_fields = [
        f"{name} array<{dtype}>" for name, dtype in points.drop(*keys).dtypes
    ]
    schema = ", ".join(["low array<double>", "high array<double>", *array_fields])
    tiles = map_chunks(points, keys, partial(_split_into_tiles, pieces=pieces), schema)
    return materialize(tiles.withColumn("tile", monotonically_increasing_id()))


def _split_into_tiles(
    run: Columns, pieces: Callable[[np.ndarray], list[np.ndarray]]
) -> Columns:
    points = run["features"]
    tiles = pieces(points)
    boxes = {
        "low": [points[tile].min(axis=0) for tile in tiles],
        "high": [points[tile].max(axis=0) for tile in tiles],
    }
    return boxes | {
        name: [values[tile] for tile in tiles] for name, values in run.items()
    }


def _split_on_widest_axis(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Split the points at the median of their widest axis until every tile has at most ``rows`` points."""
    tiles, pending = [], [np.arange(len(points))]
    while pending:
        indices = pending.pop()
        if len(indices) <= rows:
            tiles.append(indices)
        else:
            widest_axis = np.ptp(points[indices], axis=0).argmax()
            pending += np.array_split(
                indices[np.argsort(points[indices, widest_axis], kind="stable")], 2
            )
    return tiles


def _split_by_curve_cells(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Split a sorted run at Z-order cell boundaries, widest segment first, then bisect the segments into tiles.

    The bounding box of a complete cell does not overlap any other run. Overlap can occur at either
    end of a run and where the curve bends.
    """

    def plan_split(start: int, stop: int) -> tuple[float, int, int, int]:
        run = points[start:stop]
        is_large_end_segment = (start == 0 or stop == len(points)) and len(
            run
        ) > POINTS_PER_SPLIT
        split_offset = (
            geometry.find_z_order_split(run)
            if is_large_end_segment or geometry.spans_multiple_magnitudes(run)
            else 0
        )
        return (
            np.ptp(run, axis=0).max() if split_offset else 0.0,
            start,
            start + split_offset,
            stop,
        )

    segments = [plan_split(0, len(points))]
    for _ in range(min(MAX_SPLITS, len(points) // POINTS_PER_SPLIT)):
        segments.sort()
        if not segments[-1][0]:
            break
        _, start, split_index, stop = segments.pop()
        segments += [plan_split(start, split_index), plan_split(split_index, stop)]
    return [
        start + tile
        for _, start, _, stop in segments
        for tile in _split_on_widest_axis(points[start:stop], rows)
    ]


def _split_at_widest_gaps(
    points: np.ndarray, least: int, most: int
) -> list[np.ndarray]:
    """Split the points at their widest gaps, then bisect the segments into tiles."""
    axes = np.ascontiguousarray(points.T)

    def plan_split(indices: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        coordinates = axes.take(indices, axis=1)
        values = coordinates[np.ptp(coordinates, axis=1).argmax()]
        sorted_values = np.sort(values)
        gaps = np.diff(sorted_values, append=sorted_values[-1])
        is_wide = (
            gaps.max()
            > WIDE_GAP_RATIO * sorted_values[-1] - WIDE_GAP_RATIO * sorted_values[0]
        )
        return (
            gaps.max() if is_wide else 0.0,
            indices,
            values <= sorted_values[gaps.argmax()],
        )

    segments = [plan_split(np.arange(len(points)))]
    for _ in range(min(MAX_SPLITS, len(points) // POINTS_PER_SPLIT)):
        segments.sort(key=lambda segment: segment[0])
        if not segments[-1][0]:
            break
        _, indices, is_below_gap = segments.pop()
        segments += [
            plan_split(indices[is_below_gap]),
            plan_split(indices[~is_below_gap]),
        ]
    rows = (
        least
        if len(axes) <= 2
        else max(least, min(most, TILE_COORDINATES // len(axes)))
    )
    return [
        indices[tile]
        for _, indices, _ in segments
        for tile in _split_on_widest_axis(points[indices], rows)
    ]


def _sum_tile_balls(batches: Iterator[Columns], rows: int) -> Columns:
    tile = next(batches)
    totals = np.zeros((len(tile["point_id"]), 2), np.int64)
    local_batches = [] if tile["copies"] is None else [tile]
    for batch in rebatch_columns(
        chain(local_batches, batches), ["features", "weight", "copies"], rows
    ):
        amounts = np.column_stack([batch["weight"], batch["copies"]])
        totals = totals + geometry.ball_sums(
            tile["features"], batch["features"], amounts, tile["radius"]
        )
    return {
        "point_id": tile["point_id"],
        "ball_weight": totals[:, 0],
        "ball_points": totals[:, 1],
    }
