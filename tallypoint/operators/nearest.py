"""Exact nearest-center assignment for any number of centers.

Centers have ``center_id bigint`` and ``features``; ties go to the lowest id. The size of the center
list is checked once and determines the strategy:

* a short list is compiled into a column expression;
* a list within the broadcast limit is sent to every task, which avoids shuffling the points;
* a larger list stays distributed as a tree of tiles, and the points are routed down the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
)
from pyspark.sql.types import StructType

from tallypoint.functions import geometry
from tallypoint.functions.vectors import reduce_per_axis
from tallypoint.operators.ranking import top_n_per_group, with_row_number
from tallypoint.operators.skew import SkewedGroups
from tallypoint.operators.tiles import pack_tiles
from tallypoint.runtime.limits import limit
from tallypoint.runtime.tasks import (
    Columns,
    chunk_batches,
    map_chunks,
    map_cogroups,
    to_columns,
    to_numpy,
)
from tallypoint.runtime.workspace import collect_if_small, materialize

MATCH_SCHEMA = "center_id bigint, distance double, runner_up double"
ROUTED_SCHEMA = "node bigint, point_id bigint, features array<double>"
LOCAL_MATCH_SCHEMA = (
    f"point_id bigint, features array<double>, {MATCH_SCHEMA}, is_settled boolean"
)

# Points matched per batch. The more nearby points a batch contains, the more centers can be pruned.
MATCH_ROWS = 100_000


class CenterIndex:
    """A nearest-center index that is built once and reused across point DataFrames."""

    def __init__(self, centers: DataFrame) -> None:
        self._source = centers.select(col("center_id").cast("bigint"), "features")
        self._known = collect_if_small(self._source)

    @property
    def is_empty(self) -> bool:
        return self._known is not None and not len(self._known)

    @cached_property
    def centers(self) -> DataFrame:
        """The centers as ``center_id, features``, with their lineage truncated."""
        if self._known is None:
            return materialize(self._source)
        return self._source.sparkSession.createDataFrame(
            self._known, self._source.schema
        )

    def assign(self, points: DataFrame, runner_up: bool = False) -> DataFrame:
        """Add ``center_id`` and ``distance``, or return no rows if there are no centers.

        ``runner_up`` adds the distance to the second-nearest center, which is infinite if there is only one.
        """
        count = 2 if runner_up else 1
        if self._known is None:
            matched = self._tree.match(points, count)
        elif self.is_empty:
            matched = points.filter("false").selectExpr(
                "*", "0L as center_id", "0D as distance", "0D as runner_up"
            )
        else:
            centers = to_columns(self._known.sort_by("center_id"))
            can_inline = centers["features"].size <= limit(
                points.sparkSession, "inline_coordinates"
            )
            matched = (
                _match_inline(points, centers)
                if can_inline
                else _match_with_udf(points, centers, count)
            )
        return matched if runner_up else matched.drop("runner_up")

    def with_coverage(self, points: DataFrame, radius: float) -> DataFrame:
        """Add ``is_covered``, which is true if any center is within ``radius`` (inclusive)."""
        if self.is_empty:
            return points.withColumn("is_covered", lit(False))
        return self.assign(points).select(
            *points.columns, (col("distance") <= radius).alias("is_covered")
        )

    @cached_property
    def _tree(self) -> _TileTree:
        return _TileTree(self.centers)


def assign_nearest(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each point's nearest ``center_id`` and ``distance``, or return no rows if there are no centers."""
    return CenterIndex(centers).assign(points)


def find_uncovered_points(
    points: DataFrame, centers: DataFrame, radius: float
) -> DataFrame:
    """Return the points farther than ``radius`` from every center, or all points if there are no centers."""
    return (
        CenterIndex(centers)
        .with_coverage(points, radius)
        .filter("not is_covered")
        .drop("is_covered")
    )


def assign_per_plan(
    points: DataFrame, centers: DataFrame, plan_column: str, farthest: int | None = None
) -> DataFrame:
    """Assign points to their nearest center in each plan, a center list identified by ``plan_column``.

    The result has the point columns except ``features``, then the plan column and ``center_id, distance``.
    Plans that fit the broadcast limit together share one pass over the points. Set ``farthest`` if only
    that many of each plan's farthest points are needed; tasks then drop rows that cannot be among them.
    """
    centers = centers.select(plan_column, col("center_id").cast("bigint"), "features")
    assignment_template = centers.select(
        plan_column, "center_id", lit(0.0).alias("distance")
    )
    schema = StructType(
        points.drop("features").schema.fields + assignment_template.schema.fields
    ).toNullable()
    local_centers = collect_if_small(centers)
    if local_centers is None:
        return reduce(
            DataFrame.unionByName,
            _assign_in_batches(points, materialize(centers), plan_column, farthest),
        ).to(schema)

    centers_by_plan = {
        name: to_columns(
            local_centers.filter(pc.equal(local_centers[plan_column], name))
        )
        for name in local_centers[plan_column].unique()
    }

    def match_all_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, chunk_batches(batches, MATCH_ROWS)):
            features = to_numpy(chunk["features"])
            passthrough = chunk.drop_columns("features")
            for name, plan_centers in centers_by_plan.items():
                matches = _match_nearest_centers(features, plan_centers, 1)
                assignment_columns = [
                    pa.repeat(name, len(chunk)),
                    matches["center_id"],
                    matches["distance"],
                ]
                assigned = pa.table(
                    [*passthrough.columns, *assignment_columns], names=schema.names
                )
                if farthest and farthest < len(chunk):
                    assigned = assigned.filter(
                        matches["distance"]
                        >= np.partition(matches["distance"], -farthest)[-farthest]
                    )
                yield from assigned.to_batches()

    return points.mapInArrow(match_all_plans, schema)


def _assign_in_batches(
    points: DataFrame, centers: DataFrame, plan_column: str, farthest: int | None
) -> Iterator[DataFrame]:
    """Bisect the plans by name until each batch fits in one pass or is a single plan that needs a tile tree."""
    plan_names = centers.select(plan_column).distinct()
    if (count := plan_names.count()) == 1:
        yield assign_nearest(points, centers).withColumn(
            plan_column, lit(plan_names.first()[0])
        )
        return
    median_name = (
        with_row_number(plan_names, [], [plan_column])
        .filter(col("position") == count // 2 + 1)
        .first()[0]
    )
    in_upper_half = coalesce(col(plan_column) >= median_name, lit(False))
    for half in (centers.filter(~in_upper_half), centers.filter(in_upper_half)):
        yield assign_per_plan(points, half, plan_column, farthest)


class _TileTree:
    """A tree of center tiles, whose bounding boxes are tiled recursively until the root fits the broadcast limit.

    At each level, a row is an ``entry`` (a center, or a tile from the level below) that belongs to a ``node``.
    """

    def __init__(self, centers: DataFrame) -> None:
        # Among centers with identical features, only the two lowest ids can be nearest or second nearest.
        candidates = top_n_per_group(
            centers, ["features"], ["center_id"], 2
        ).selectExpr("center_id as entry", "features")
        tiles = pack_tiles(candidates, [], "entry", apart=True)
        self._levels: list[DataFrame] = []
        while True:
            entries = arrays_zip(*tiles.drop("tile", "low", "high").columns)
            self._levels.insert(
                0, tiles.select(col("tile").alias("node"), inline(entries))
            )
            boxes = tiles.selectExpr(
                "tile as entry",
                "features[0] as features",
                "low as lows",
                "high as highs",
            )
            if (root := collect_if_small(boxes)) is not None:
                break
            tiles = pack_tiles(boxes, [], "entry", apart=True)
            tiles = tiles.withColumns(
                {
                    "low": reduce_per_axis("lows", least),
                    "high": reduce_per_axis("highs", greatest),
                }
            )
        self._root = to_columns(root)

    def match(self, points: DataFrame, count: int) -> DataFrame:
        """Match each point against its nearest tile and any other that may contain one of its ``count`` nearest centers.

        The first tile's match is final if every other bounding box is farther away than the centers found there.
        """
        *internal_levels, leaves = self._levels
        query_points = points.select("point_id", "features")
        match_nearest_tile = partial(
            _match_in_nearest_tile,
            count=count,
            tiles=None if internal_levels else self._root,
        )
        initial_matches = self._visit(
            self._route(query_points, _route_to_nearest_child, ROUTED_SCHEMA),
            leaves,
            match_nearest_tile,
            LOCAL_MATCH_SCHEMA,
        )
        initial_matches = materialize(initial_matches.withColumnRenamed("at", "home"))

        unresolved = initial_matches.filter("not is_settled")
        queries = unresolved.selectExpr(
            "point_id", "features", "home", "runner_up as reach"
        )
        queries = self._route(
            queries,
            partial(_route_to_candidate_children, count=count),
            f"{ROUTED_SCHEMA}, home bigint, reach double",
        )
        queries = queries.filter("node != home").drop("home", "reach")
        extra_matches = self._visit(
            queries,
            leaves,
            partial(_match_leaf, count=count),
            f"point_id bigint, {MATCH_SCHEMA}",
        )

        # Resolved points only need to be grouped and joined by id if the input has extra columns or duplicate ids.
        if points.dtypes != initial_matches.select(
            *query_points.columns
        ).dtypes or SkewedGroups(query_points, ["point_id"], 1):
            return _join_best_match(points, initial_matches, extra_matches)
        merged = _join_best_match(
            unresolved.select(*query_points.columns), unresolved, extra_matches
        )
        return (
            initial_matches.filter("is_settled").select(*merged.columns).union(merged)
        )

    def _route(
        self, points: DataFrame, route_func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Route points from the root to the leaf tiles by applying ``route_func`` at each level."""
        queries = map_chunks(points, [], partial(route_func, boxes=self._root), schema)
        for level in self._levels[:-1]:
            queries = self._visit(queries, level, route_func, schema).drop("at")
        return queries

    @staticmethod
    def _visit(
        queries: DataFrame, level: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        queries = materialize(queries)
        skewed_nodes = SkewedGroups(
            queries, ["node"], limit(queries.sparkSession, "group_rows")
        )
        cogroup_inputs = (
            df.withColumnRenamed("node", "at")
            for df in (skewed_nodes.deal(queries, "point_id"), skewed_nodes.copy(level))
        )
        return map_cogroups(*cogroup_inputs, ["at", "slice"], func, schema).drop(
            "slice"
        )


def _join_best_match(
    points: DataFrame, initial_matches: DataFrame, extra_matches: DataFrame
) -> DataFrame:
    matches = initial_matches.unionByName(extra_matches, allowMissingColumns=True)
    best_matches = matches.groupBy("point_id").agg(
        expr("min((distance, center_id)).center_id as center_id"),
        F.min("distance").alias("distance"),
        expr(
            "least(min(runner_up), get(sort_array(collect_list(distance)), 1)) as runner_up"
        ),
    )
    return points.join(best_matches, "point_id")


def _route_to_nearest_child(points: Columns, boxes: Columns) -> Columns:
    child_indices, _ = geometry.find_nearest_box(
        points["features"], (boxes["lows"], boxes["highs"])
    )
    return {"node": boxes["entry"][child_indices]} | points


def _route_to_candidate_children(
    points: Columns, boxes: Columns, count: int
) -> Columns:
    bounds = boxes["lows"], boxes["highs"]
    point_indices, child_indices = geometry.find_candidate_boxes(
        points["features"], bounds, boxes["features"], count, points["reach"]
    )
    return {"node": boxes["entry"][child_indices]} | {
        name: values[point_indices] for name, values in points.items()
    }


def _match_in_nearest_tile(
    points: Columns, leaf: Columns, count: int, tiles: Columns | None
) -> Columns:
    """Match points in their nearest tile. No match is marked final without the bounding boxes of all ``tiles``."""
    matches = _match_leaf(points, leaf, count)
    next_box_distance = (
        geometry.find_nearest_box(points["features"], (tiles["lows"], tiles["highs"]))[
            1
        ]
        if tiles
        else 0.0
    )
    return points | matches | {"is_settled": matches["runner_up"] < next_box_distance}


def _match_leaf(points: Columns, leaf: Columns, count: int) -> Columns:
    centers = {"center_id": leaf["entry"], "features": leaf["features"]}
    return {"point_id": points["point_id"]} | _match_nearest_centers(
        points["features"], centers, count
    )


def _match_nearest_centers(
    features: np.ndarray, centers: Columns, count: int
) -> Columns:
    order = np.argsort(centers["center_id"])
    with np.errstate(over="ignore"):
        nearest_indices, squared_distances = geometry.find_nearest_centers(
            features, centers["features"][order], count
        )
    distances = np.sqrt(squared_distances)
    return {
        "center_id": centers["center_id"][order[nearest_indices[0]]],
        "distance": distances[0],
        "runner_up": distances[-1],
    }


def _match_with_udf(points: DataFrame, centers: Columns, count: int) -> DataFrame:
    @arrow_udf(MATCH_SCHEMA)
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in map(pa.concat_arrays, chunk_batches(batches, MATCH_ROWS)):
            matches = _match_nearest_centers(to_numpy(chunk), centers, count)
            yield pa.StructArray.from_arrays(
                list(matches.values()), names=list(matches)
            )

    # Wrap the UDF in a generator so downstream filters reuse its result instead of re-evaluating it.
    return points.select("*", inline(array(match_batches("features"))))


def _match_inline(points: DataFrame, centers: Columns) -> DataFrame:
    axes = [f"_axis_{axis}" for axis in range(centers["features"].shape[1])]
    squared_distance_exprs = [
        " + ".join(
            f"({axis} - {value!r}D) * ({axis} - {value!r}D)"
            for axis, value in zip(axes, vector)
        )
        for vector in centers["features"].tolist()
    ]
    id_literals = ", ".join(
        f"{center_id}L" for center_id in centers["center_id"].tolist()
    )
    # Extract the coordinates once as non-nullable values to keep the generated code small.
    coordinates = ", ".join(
        f"coalesce(features[{index}], 0D) as {axis}" for index, axis in enumerate(axes)
    )
    return (
        points.selectExpr("*", f"inline(array(struct({coordinates})))")
        .selectExpr("*", f"array({', '.join(squared_distance_exprs)}) as _squares")
        .select(
            *points.columns,
            expr(
                f"array({id_literals})[array_position(_squares, array_min(_squares)) - 1] as center_id"
            ),
            expr("sqrt(array_min(_squares)) as distance"),
            expr(
                "coalesce(sqrt(get(sort_array(_squares), 1)), double('inf')) as runner_up"
            ),
        )
    )
