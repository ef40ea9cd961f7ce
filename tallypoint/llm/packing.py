"""Pack pieces into training sequences using hierarchical residual best-fit bin packing.

Each leaf of a tree packs a random subset of the pieces with best-fit decreasing. Sequences that
reach the fill threshold are final. The rest are passed to the parent node, which treats each as a
single item in the next best-fit pass, and so on up to the root.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallypoint.errors import InvalidArgument, validate_integer
from tallypoint.llm.exchange import deal
from tallypoint.runtime.workspace import StagedTable

# A root split across tasks is repacked unless the ratio of open sequences to input items exceeds this value.
_STALL_RATIO = 0.9


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.995,
    leaf_pieces: int = 50_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Only ``length`` is required, and must be between 0 and ``capacity``; null counts as 0. Every row,
    including duplicates, is assigned exactly once, and pieces within a sequence are contiguous.
    A sequence is final once its fill ratio reaches ``fill_threshold``. Each task packs about
    ``leaf_pieces`` items, and larger nodes are split across tasks. Ties are broken by row hash, so the
    layout does not depend on partitioning.
    """
    capacity = validate_integer("capacity", capacity, 1)
    fan_in = validate_integer("fan_in", fan_in, 2)
    leaf_pieces = validate_integer("leaf_pieces", leaf_pieces, 1)
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("fill")
    staged_pieces = StagedTable(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"), length)
    )
    num_pending, min_length, max_length = staged_pieces.frame.agg(
        count("*"), F.min("fill"), F.max("fill")
    ).first()
    if num_pending and not 0 <= min_length <= max_length <= capacity:
        raise InvalidArgument(
            f"lengths must lie between 0 and {capacity}, got {min_length} to {max_length}"
        )

    num_nodes = max(-(-num_pending // leaf_pieces), 1)
    is_open = col("fill") < fill_threshold * capacity
    items = staged_pieces.frame.selectExpr(
        "*", "xxhash64(row) as sequence_id"
    ).withColumn("node", pmod("sequence_id", lit(num_nodes)))
    levels, bucket_offset = [], 0
    while True:
        buckets_per_node = max(-(-num_pending // (num_nodes * leaf_pieces)), 1)
        bucket = (
            bucket_offset
            + col("node") * buckets_per_node
            + pmod(xxhash64("sequence_id"), lit(buckets_per_node))
        )
        partitioned = deal(
            items.withColumn("bucket", bucket.cast("int")), num_nodes * buckets_per_node
        )
        levels.append(StagedTable(_pack_level(partitioned, capacity)).frame)
        open_sequences = levels[-1].filter(is_open & col("is_first"))
        items = open_sequences.selectExpr(
            "sequence_id as row", "fill", "sequence_id", f"node div {fan_in} as node"
        )
        prev_pending = num_pending
        num_pending = items.count() if num_nodes * buckets_per_node > 1 else 0
        if not num_pending or (
            num_nodes == 1 and num_pending > _STALL_RATIO * prev_pending
        ):
            staged_pieces.remove()
            return _resolve_final_placements(levels, is_open).select(
                "row.*", "sequence_id", "offset"
            )
        bucket_offset = bucket_offset + num_nodes * buckets_per_node
        num_nodes = -(-num_nodes // fan_in)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one ``sequence_id, ids, doc_ids, offsets`` row per sequence."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = aggregate("members.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(members)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the fullest bin that fits them."""
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(free_capacities, size)
        if index == len(free_capacities):
            free_capacity = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        bins[item], offsets[item] = bin_id, capacity - free_capacity
        if not bins_by_free_capacity[free_capacity - size]:
            insort(free_capacities, free_capacity - size)
        bins_by_free_capacity[free_capacity - size].append(bin_id)
    return bins, offsets


def _pack_level(items: DataFrame, capacity: int) -> DataFrame:
    """Run one best-fit pass per ``bucket``, giving each item its offset and its new sequence's id and ``fill``."""

    def pack_bucket(bucket_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("sequence_id")
        sizes = rows["fill"].to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        is_first = np.zeros(len(rows), bool)
        is_first[np.unique(bins, return_index=True)[1]] = True
        return pa.table(
            {
                "row": rows["row"],
                "node": rows["node"],
                "fill": np.bincount(bins, sizes).astype(np.int64)[bins],
                "sequence_id": (bucket_key[0].as_py() << 32) + bins,
                "offset": offsets,
                "is_first": is_first,
            }
        )

    output_schema = items.selectExpr(
        "row", "node", "fill", "sequence_id", "0L as offset", "true as is_first"
    ).schema
    return items.groupBy("bucket").applyInArrow(pack_bucket, output_schema.toNullable())


def _resolve_final_placements(levels: list[DataFrame], is_open: Column) -> DataFrame:
    """Resolve the final sequence id and offset of each leaf item.

    Above the leaf level, ``row`` holds the id of an open sequence from the level below.
    """
    placements = levels[-1].select("row", "sequence_id", "offset")
    for level in reversed(levels[:-1]):
        sequence_mapping = placements.toDF("sequence_id", "target", "shift")
        remapped = (
            level.filter(is_open)
            .join(sequence_mapping, "sequence_id")
            .selectExpr("row", "target", "offset + shift")
        )
        placements = (
            level.filter(~is_open)
            .select("row", "sequence_id", "offset")
            .union(remapped)
        )
    return placements
