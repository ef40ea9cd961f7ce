"""Data skew handling: keep tasks small when a single key holds a large share of all rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr, least, lit

from tallypoint.functions.shards import hash_shard
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.tasks import Columns, map_chunks, map_groups
from tallypoint.runtime.workspace import CountedFrame, materialize

log = logging.getLogger(__name__)

# One bit per salt in a bigint bitmask, excluding the sign bit.
NUM_SALTS = 63


class SkewedGroups:
    """Detect and salt groups with more than ``rows`` rows. Falsy if there are none.

    Keys must not be null; without keys, the table is treated as one group. Group sizes are counted with
    partial aggregation, so detecting a skewed group does not shuffle its rows into a single task.
    """

    def __init__(
        self,
        frame: DataFrame,
        keys: Sequence[str],
        rows: int,
        max_slices: int | None = None,
    ) -> None:
        self._keys = list(keys)
        num_slices = least(ceil(count("*") / rows), lit(max_slices)).cast("int")
        self._hot = CountedFrame.of(
            frame.groupBy(*keys).agg(num_slices.alias("slices")).filter("slices > 1")
        )
        if self:
            log.info(
                "%d group(s) by %s exceed %d rows and are split",
                self._hot.rows,
                self._keys,
                rows,
            )

    def __bool__(self) -> bool:
        return self._hot.rows > 0

    def inside(self, frame: DataFrame) -> DataFrame:
        """Return the rows of skewed groups, with the number of ``slices`` each group needs."""
        return self._with_slice_count(frame, "inner")

    def outside(self, frame: DataFrame) -> DataFrame:
        """Return the rows of non-skewed groups."""
        return (
            self._with_slice_count(frame, "left")
            .filter("slices is null")
            .drop("slices")
            if self
            else frame
        )

    def deal(
        self, frame: DataFrame, hash_col: str, slice_col: str = "slice"
    ) -> DataFrame:
        """Salt rows with a slice number hashed from ``hash_col`` to distribute each skewed group evenly."""
        return self._with_slice(
            frame, slice_col, hash_shard(hash_col, col("slices"), lit(slice_col))
        )

    def copy(self, frame: DataFrame, slice_col: str = "slice") -> DataFrame:
        """Replicate each row once per slice of its group, for the other side of a salted join."""
        return self._with_slice(
            frame, slice_col, expr("explode(sequence(0, slices - 1))")
        )

    def _with_slice(
        self, frame: DataFrame, slice_col: str, slice_expr: Column
    ) -> DataFrame:
        if not self:
            return frame.withColumn(slice_col, lit(0))
        return (
            self._with_slice_count(frame, "left")
            .fillna({"slices": 1})
            .withColumn(slice_col, slice_expr)
            .drop("slices")
        )

    def _with_slice_count(self, frame: DataFrame, how: str) -> DataFrame:
        if not self._keys:
            return frame.withColumn("slices", self._hot.frame.scalar()).filter(
                "slices is not null"
            )
        return frame.join(self._hot.for_join(), self._keys, how).select(
            *frame.columns, "slices"
        )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    *,
    ids: tuple[str, str | None],
    rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-many equi-join, salting join keys with more than ``rows`` rows to split them across tasks.

    ``ids`` names the column hashed to salt each side's skewed keys. The right one must be None for a
    semi or anti join, where a left row must be co-located with all its matches. The two sides must
    not share any column names other than the join keys.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    skewed_left = SkewedGroups(left, keys, rows, max_slices=4 * num_partitions)
    skewed_right = ids[1] and SkewedGroups(
        right, keys, rows, max_slices=4 * num_partitions
    )
    slice_cols = []
    if skewed_left:
        slice_cols.append("_left_slice")
        left = skewed_left.deal(left, ids[0], slice_cols[-1])
        right = skewed_left.copy(right, slice_cols[-1])
    if skewed_right:
        slice_cols.append("_right_slice")
        left = skewed_right.copy(left, slice_cols[-1])
        right = skewed_right.deal(right, ids[1], slice_cols[-1])
    return full_parallelism_join(
        left, right, [*keys, *slice_cols], condition, how
    ).drop(*slice_cols)


def full_parallelism_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    """Run a sort-merge join across all shuffle partitions, for joins that are expensive relative to their input size."""
    num_partitions = get_shuffle_partitions(left.sparkSession)
    right_aliases = {key: f"_right_{key}" for key in keys}
    right = (
        right.withColumnsRenamed(right_aliases)
        .repartition(num_partitions, *right_aliases.values())
        .hint("merge")
    )
    keys_match = expr(
        " and ".join(f"`{key}` = `{alias}`" for key, alias in right_aliases.items())
    )
    return (
        left.repartition(num_partitions, *keys)
        .join(right, keys_match & condition, how)
        .drop(*right_aliases.values())
    )


def collect_salts(id_col: str) -> Column:
    """Aggregate the salts present in a group into a ``salts`` bitmask; see ``join_salted_aggregates``."""
    return expr(
        f"bit_or(shiftleft(1L, cast(pmod(xxhash64({id_col}), {NUM_SALTS}) as int)))"
    ).alias("salts")


def join_salted_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Join each row to its group's ``aggregates``, which must include ``collect_salts(id_col)``.

    A group's aggregates are replicated only for the salts present in it: once for a single-row group, and
    at most ``NUM_SALTS`` times for a skewed one. No counting pass or skew threshold is needed.
    """
    present_salts_sql = (
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    salt = expr(
        f"explode(if(bit_count(salts) = 1, array(bit_count(salts - 1)), {present_salts_sql}))"
    )
    salted_rows = rows.withColumn("_salt", hash_shard(id_col, NUM_SALTS))
    salted_aggregates = aggregates.withColumn("_salt", salt).drop("salts")
    return salted_rows.join(salted_aggregates.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, adding the map-side deduplication that Spark's streaming ``distinct`` lacks."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).distinct()


def merge_in_stages(
    frame: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[Columns], Columns],
    schema: str,
    max_summary_rows: int,
) -> DataFrame:
    """Reduce each group to a summary of at most ``max_summary_rows`` rows, starting with a map-side merge.

    ``merge_fn`` must accept its own output, which includes a ``point_id``, as input. Partial summaries
    are merged in as many stages as needed to keep every task within the ``group_rows`` limit.
    """
    max_task_rows = max(limit(frame.sparkSession, "group_rows"), 4 * max_summary_rows)
    summaries = materialize(map_chunks(frame, keys, merge_fn, schema))
    while skewed := SkewedGroups(summaries, keys, max_task_rows):
        merged = map_groups(
            skewed.deal(summaries, "point_id"), [*keys, "slice"], merge_fn, schema
        )
        summaries = materialize(merged.drop("slice"))
    return map_groups(summaries, keys, merge_fn, schema)
