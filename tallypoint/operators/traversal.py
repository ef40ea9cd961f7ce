"""Farthest-first traversal (Gonzalez, 1985) of every group of a table, exact at any group size.

A group within the group limit is traversed in a single task. Larger groups and ungrouped tables are
distributed across slices and processed in passes. In each pass, every slice proposes its farthest points
as candidates and reports the farthest point it excluded. The traversal then runs on the candidates for as
long as they outrank every excluded point, which yields at least one pick and usually many.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallypoint.errors import validate_integer
from tallypoint.functions import geometry
from tallypoint.functions.shards import hash_shard
from tallypoint.functions.vectors import get_weight_column, weight_type
from tallypoint.operators.skew import SkewedGroups, merge_in_stages
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.tasks import (
    GLOBAL_GROUP_KEY,
    Columns,
    map_chunks,
    map_groups,
    map_packed_rows,
)
from tallypoint.runtime.workspace import CountedFrame, materialize

PICK_SCHEMA = "point_id bigint, features array<double>, gap double"
SLICE_SCHEMA = (
    "point_id array<bigint>, features array<array<double>>, weight array<{weight}>, "
    "first struct<start bigint, point_id bigint, features array<double>>"
)
CANDIDATE_SCHEMA = "point_id bigint, features array<double>, squared double, kept_back boolean, wanted int"

# A slice is packed into a single row, so it is limited to a fraction of a task's capacity.
SLICES_PER_TASK = 4

# A slice proposes this fraction of its points or this many rows, whichever is larger, up to its share of the group limit.
CANDIDATE_FRACTION = 0.25
CANDIDATE_ROWS = 2048

# Points are ranked by (squared distance, -id). This threshold rejects only points that coincide with a pick.
UNBOUNDED_DISTANCE_RANGE = (0.0, math.inf)


@dataclass(frozen=True)
class _PickMetrics:
    """The metrics to compute for each pick."""

    weight_type: str = "bigint"
    errors: bool = False
    prefixes: Sequence[int] = ()

    @property
    def columns(self) -> list[tuple[str, str, str]]:
        """Each metric's name and type, and the aggregate function that combines it across a group's slices."""
        weight_names = ["weight", *[f"weight_at_{size}" for size in self.prefixes]]
        error_metrics = (
            [("worst_error", "double", "max"), ("total_error", "double", "sum")]
            if self.errors
            else []
        )
        weight_metrics = [(name, self.weight_type, "sum") for name in weight_names]
        return [
            *weight_metrics,
            ("point_count", "bigint", "sum"),
            ("radius", "double", "max"),
            *error_metrics,
        ]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["pick int", *[f"{name} {dtype}" for name, dtype, _ in self.columns]]
        )


def farthest_first(
    points: DataFrame,
    keys: Sequence[str],
    size: int | Column,
    start: Column | None = None,
    errors: bool = False,
    prefixes: Sequence[int] = (),
) -> DataFrame:
    """Pick up to ``size`` well-separated points in each group, or in the whole table if ``keys`` is empty.

    The first pick is the point with the lowest integer ``start``, which defaults to its id. Each later
    pick is the point farthest from all earlier picks, with ties broken by lowest id, until that distance
    is 0. Each point is then assigned to its nearest pick, with ties broken by earliest pick.

    Returns one row per pick: ``pick`` (1-based), ``point_id``, ``features``, ``gap`` (distance to the
    nearest earlier pick), and the ``weight``, ``point_count`` and ``radius`` of its assigned points.
    Setting ``errors`` adds ``worst_error`` and ``total_error``: the maximum and total distance over all
    the group's points if the traversal had stopped at this pick. Each size in ``prefixes`` adds
    ``weight_at_<size>``: the pick's weight if the traversal had stopped after that many picks.
    """
    spark = points.sparkSession
    measures = _PickMetrics(weight_type(points), errors, sorted(set(prefixes)))
    group_keys = list(keys) or [GLOBAL_GROUP_KEY]
    prepared = points.select(
        *(keys or [lit(0).alias(GLOBAL_GROUP_KEY)]),
        "point_id",
        "features",
        get_weight_column(points),
        (col("point_id") if start is None else start).cast("bigint").alias("start"),
        (
            size if isinstance(size, Column) else lit(validate_integer("size", size, 1))
        ).alias("size"),
    )
    if keys:
        skewed_groups = SkewedGroups(prepared, keys, limit(spark, "group_rows"))
        traverse_fn = partial(_traverse_in_memory, measures=measures)
        picks = map_groups(
            skewed_groups.outside(prepared),
            keys,
            traverse_fn,
            f"{PICK_SCHEMA}, {measures.schema}",
        )
        if skewed_groups:
            salt = hash_shard("point_id", col("slices"), lit("part"))
            skewed_points = skewed_groups.inside(prepared).repartition(
                get_shuffle_partitions(spark), *keys, salt
            )
            picks = picks.unionByName(
                _traverse_in_passes(
                    skewed_points.sortWithinPartitions(*keys), group_keys, measures
                )
            )
    else:
        picks = _traverse_in_passes(prepared, group_keys, measures)
    return picks.select(
        *keys,
        "pick",
        "point_id",
        "features",
        "gap",
        *[name for name, _, _ in measures.columns],
    )


def _traverse_in_passes(
    points: DataFrame, keys: list[str], measures: _PickMetrics
) -> DataFrame:
    budget = limit(points.sparkSession, "group_rows")
    pack_fn = partial(_pack_slices, rows=math.ceil(budget / SLICES_PER_TASK))
    slices = materialize(
        map_chunks(
            points,
            [*keys, "size"],
            pack_fn,
            SLICE_SCHEMA.format(weight=measures.weight_type),
        )
    )

    start_points = materialize(
        slices.groupBy(*keys, "size").agg(
            F.min("first").alias("first"), F.count("*").alias("slices")
        )
    )
    first_pick_sql = (
        "array(struct(first.point_id, first.features, cast(null as double) as gap))"
    )
    state = start_points.selectExpr(
        *keys, "slices", f"{first_pick_sql} as picks", "size - 1 as wanted"
    )
    total_picks, max_slices = (
        value or 0 for value in start_points.agg(F.sum("size"), F.max("slices")).first()
    )
    # Each state row holds all picks of a group, so the table's effective size is the total number of picks.
    with_row_count = partial(CountedFrame, rows=total_picks)

    propose_fn = partial(_propose_candidates, budget=budget)
    while not (active_groups := state.filter("wanted > 0")).isEmpty():
        current_picks = with_row_count(
            active_groups.selectExpr(
                *keys, "slices", "picks.features as picked", "wanted"
            )
        )
        candidates = map_packed_rows(
            slices.drop("first", "weight").join(current_picks.for_join(), keys),
            keys,
            propose_fn,
            CANDIDATE_SCHEMA,
        )
        if max_slices > budget:
            candidates = merge_in_stages(
                candidates,
                keys,
                partial(_shortlist_candidates, length=budget),
                CANDIDATE_SCHEMA,
                budget + 1,
            )
        new_picks = map_groups(
            candidates,
            keys,
            _accept_candidates,
            f"more array<struct<{PICK_SCHEMA}>>, wanted int",
        )
        updated = new_picks.join(
            with_row_count(active_groups.drop("wanted")).for_join(), keys
        )
        updated = updated.selectExpr(
            *keys, "slices", "concat(picks, more) as picks", "wanted"
        )
        state = with_row_count(updated.union(state.filter("wanted = 0"))).computed()
    return _compute_pick_metrics(with_row_count(state), slices, keys, measures)


def _compute_pick_metrics(
    state: CountedFrame, slices: DataFrame, keys: list[str], measures: _PickMetrics
) -> DataFrame:
    """Return one row per pick, with metrics aggregated over its assigned points in all slices."""
    pick_features = CountedFrame(
        state.frame.selectExpr(*keys, "picks.features as picked"), state.rows
    )
    measure_fn = partial(_measure_slice, measures=measures)
    slice_metrics = map_packed_rows(
        slices.drop("first").join(pick_features.for_join(), keys),
        keys,
        measure_fn,
        measures.schema,
    )
    totals = slice_metrics.groupBy(*keys, "pick").agg(
        *[
            expr(f"{aggregate}({name}) as {name}")
            for name, _, aggregate in measures.columns
        ]
    )
    exploded_picks = state.frame.selectExpr(*keys, "posexplode(picks)").selectExpr(
        *keys, "pos + 1 as pick", "col.*"
    )
    # A left join to an aggregate lets the optimizer prune this pass when the caller selects no metric columns.
    return exploded_picks.join(totals, [*keys, "pick"], "left")


class _Coverage:
    """Tracks the squared distance from each point in a task to its nearest pick so far."""

    def __init__(
        self,
        points: np.ndarray,
        weights: np.ndarray | None = None,
        wanted: _PickMetrics = _PickMetrics(),
    ) -> None:
        self.points = np.asfortranarray(points)
        self.weights = weights
        self.wanted = wanted
        self.squared = np.full(len(points), np.inf)
        self.owner = np.zeros(len(points), dtype=np.int32)
        self.pick_count = 0
        self.history: Columns = {"worst_error": [], "total_error": []}

    def add(self, pick: np.ndarray) -> None:
        squared_distances = geometry.squared_distances(pick[None], self.points)[0]
        closer_indices = np.flatnonzero(squared_distances < self.squared)
        self.owner[closer_indices], self.squared[closer_indices] = (
            self.pick_count,
            squared_distances[closer_indices],
        )
        self.pick_count += 1
        if self.wanted.errors:
            distances = np.sqrt(self.squared)
            self.history["worst_error"].append(distances.max())
            self.history["total_error"].append(distances.sum())
        if self.pick_count in self.wanted.prefixes:
            self.history[f"weight_at_{self.pick_count}"] = self._pick_weights()

    def extend(
        self, ids: np.ndarray, wanted: int, threshold: tuple[float, float]
    ) -> list[dict]:
        """Add up to ``wanted`` picks while the farthest point ranks above ``threshold``. Points must be sorted by id."""
        picks = []
        while len(picks) < wanted:
            farthest_index = self.squared.argmax()
            if (self.squared[farthest_index], -int(ids[farthest_index])) <= threshold:
                break
            picks.append(
                {
                    "point_id": ids[farthest_index],
                    "features": self.points[farthest_index],
                    "gap": np.sqrt(self.squared[farthest_index]),
                }
            )
            self.add(self.points[farthest_index])
        return picks

    def measures(self) -> Columns:
        count = self.pick_count
        weight = self._pick_weights()
        squared_radius = np.zeros(count)
        np.maximum.at(squared_radius, self.owner, self.squared)
        prefix_weights = {
            name: self.history.get(name, weight)
            for name in map("weight_at_{}".format, self.wanted.prefixes)
        }
        return self.history | {
            "pick": np.arange(1, count + 1),
            "weight": weight,
            "point_count": np.bincount(self.owner, minlength=count),
            "radius": np.sqrt(squared_radius),
            **{
                name: np.pad(weights, (0, count - len(weights)))
                for name, weights in prefix_weights.items()
            },
        }

    def _pick_weights(self) -> np.ndarray:
        weight = np.zeros(self.pick_count, dtype=self.weights.dtype)
        np.add.at(weight, self.owner, self.weights)
        return weight


def _traverse_in_memory(group: Columns, measures: _PickMetrics) -> Columns:
    order = np.argsort(group["point_id"])
    ids = group["point_id"][order]
    coverage = _Coverage(group["features"][order], group["weight"][order], measures)
    start_index = group["start"][order].argmin()
    coverage.add(coverage.points[start_index])
    picks = [
        {
            "point_id": ids[start_index],
            "features": coverage.points[start_index],
            "gap": None,
        }
    ]
    picks += coverage.extend(ids, group["size"][0] - 1, UNBOUNDED_DISTANCE_RANGE)
    return {
        name: [pick[name] for pick in picks] for name in picks[0]
    } | coverage.measures()


def _pack_slices(chunk: Columns, rows: int) -> Columns:
    num_slices = math.ceil(len(chunk["point_id"]) / rows)
    start_index = np.lexsort((chunk["point_id"], chunk["start"]))[0]
    packed = {
        name: np.array_split(chunk[name], num_slices)
        for name in ("point_id", "features", "weight")
    }
    return packed | {
        "first": [
            {
                name: chunk[name][start_index]
                for name in ("start", "point_id", "features")
            }
        ]
        * num_slices
    }


def _propose_candidates(part: Columns, budget: int) -> Columns:
    """Return a slice's points farthest from the current picks, limited to its share of the ``budget``."""
    _, (squared_distances,) = geometry.find_nearest_centers(
        part["features"], part["picked"]
    )
    candidates = {
        "point_id": part["point_id"],
        "features": part["features"],
        "squared": squared_distances,
        "kept_back": np.zeros(len(squared_distances), dtype=bool),
        "wanted": np.full(len(squared_distances), part["wanted"]),
    }
    max_candidates = min(
        budget // part["slices"],
        max(CANDIDATE_ROWS, int(CANDIDATE_FRACTION * len(squared_distances))),
    )
    return _shortlist_candidates(candidates, max(max_candidates, 1))


def _shortlist_candidates(candidates: Columns, length: int) -> Columns:
    """Return the ``length`` farthest candidates, followed by the next farthest flagged as ``kept_back``."""
    top_indices = np.lexsort((candidates["point_id"], -candidates["squared"]))[
        : length + 1
    ]
    shortlist = {name: values[top_indices] for name, values in candidates.items()}
    shortlist["kept_back"][length:] = True
    return shortlist


def _accept_candidates(candidates: Columns) -> Columns:
    """Continue the traversal on a group's candidates while they outrank every point that a slice excluded."""
    is_excluded = candidates["kept_back"]
    threshold = max(
        [
            UNBOUNDED_DISTANCE_RANGE,
            *zip(
                candidates["squared"][is_excluded],
                (-int(point_id) for point_id in candidates["point_id"][is_excluded]),
            ),
        ]
    )
    order = np.argsort(candidates["point_id"])
    coverage = _Coverage(candidates["features"][order])
    coverage.squared = candidates["squared"][order]
    new_picks = coverage.extend(
        candidates["point_id"][order], candidates["wanted"][0], threshold
    )
    is_exhausted = threshold == UNBOUNDED_DISTANCE_RANGE
    return {
        "more": [new_picks],
        "wanted": [0 if is_exhausted else candidates["wanted"][0] - len(new_picks)],
    }


def _measure_slice(part: Columns, measures: _PickMetrics) -> Columns:
    coverage = _Coverage(part["features"], part["weight"], measures)
    for pick in part["picked"]:
        coverage.add(pick)
    return coverage.measures()
