"""Shuffle small records packed thousands to a row, and find keys shared by multiple owners.

A corpus has about as many windows, shingles or line variants as words. As individual Spark rows their
overhead would far exceed their payload, so each task packs its records for a bucket into a single binary
value. Spark shuffles those rows as usual. The number of buckets grows with the input, which keeps
each bucket small enough to process in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tallypoint.llm.arrays import mix64, runs, to_binary_array
from tallypoint.llm.words import to_utf8_buffer
from tallypoint.llm.workers import map_batches
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.workspace import StagedTable

PACKED_SCHEMA = "bucket int, records binary"

# One occurrence of a key in an owner, such as a document. The slot is caller-defined, typically a position.
OCCURRENCE_DTYPE = np.dtype([("key", "<u8"), ("slot", "<i8"), ("owner", "<i8")])

Emitter = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def bucket_count(spark: SparkSession, records: int) -> int:
    """Return a bucket count targeting about twice ``group_rows`` records per bucket, with at least one bucket per core."""
    return max(
        -(-records // (2 * limit(spark, "group_rows"))),
        spark.sparkContext.defaultParallelism,
    )


def hash_to_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(values) % np.uint64(buckets)).astype(np.int32)


def to_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array per field. All fields but the first may be scalars."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    sort_keys = np.sort(
        (bucket_ids.astype(np.int64) << 32) | np.arange(len(bucket_ids))
    )
    bucket_ids = (sort_keys >> 32).astype(np.int32)
    records = records.take(sort_keys & 0xFFFFFFFF)
    run_starts, _ = runs(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[run_starts],
            "records": to_binary_array(records, np.append(run_starts, len(records))),
        }
    )


def unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into a single structured array."""
    return (
        to_utf8_buffer(rows["records"].combine_chunks())[0].view(dtype)
        if len(rows)
        else np.empty(0, dtype)
    )


def deal(df: DataFrame, buckets: int) -> DataFrame:
    """Assign consecutive ``bucket`` ids to partitions round-robin. Hash partitioning would distribute them unevenly."""
    return df.repartitionById(
        min(buckets, get_shuffle_partitions(df.sparkSession)), "bucket"
    )


def group_by_bucket(df: DataFrame, buckets: int) -> GroupedData:
    return deal(df, buckets).groupBy("bucket")


def apply_per_bucket(
    packed: DataFrame,
    buckets: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to all records of each bucket."""

    def process_bucket(rows: pa.Table) -> pa.Table:
        return func(unpack_records(rows, dtype))

    return group_by_bucket(packed, buckets).applyInArrow(process_bucket, schema)


def shared_occurrences(
    source: DataFrame,
    emit: Emitter,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
    *,
    records: int,
    sweeps: int = 1,
    later_only: bool = False,
) -> StagedTable:
    """Find occurrences whose key has multiple owners, bucket them by owner and apply ``func``.

    ``emit`` converts the batches of ``source`` to ``OCCURRENCE_DTYPE`` arrays, about ``records`` records in total.
    Each ``func`` call receives all shared occurrences for a subset of owners and returns rows of ``schema``.
    With ``later_only``, the smallest owner of each key is excluded. ``sweeps`` is the number of passes:
    each rescans the source for a subset of the keys, reducing scratch space proportionally.

    Hot keys cannot overload a bucket: only a key's two smallest owners in each emitted array are sent to it.
    The rest bypass matching, since they are known to be shared and not the smallest. If a bucket still
    grows too large because a key appears in every array, it is pruned the same way as it streams in.
    """
    flush_threshold = 4 * limit(source.sparkSession, "group_rows")
    key_buckets = bucket_count(source.sparkSession, records // sweeps)
    owner_buckets = bucket_count(source.sparkSession, records)

    def scan_occurrences(pass_index: int) -> DataFrame:
        def pack_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for occurrences in emit(batches):
                occurrences = _sort_and_deduplicate(
                    occurrences.compress(
                        occurrences["key"] % np.uint64(sweeps) == pass_index
                    )
                )
                bucket_ids = hash_to_bucket(occurrences["key"], key_buckets)
                is_known_shared = _beyond_second_owner(occurrences)
                bucket_ids[is_known_shared] = ~hash_to_bucket(
                    occurrences["owner"][is_known_shared], key_buckets
                )
                yield pack_records(occurrences, bucket_ids)

        return map_batches(source, pack_occurrences, PACKED_SCHEMA)

    def match_bucket(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            unpack_records(pa.table(batch), OCCURRENCE_DTYPE) for batch in batches
        )
        for occurrences in (
            chunks
            if group_key[0].as_py() < 0
            else _find_shared_occurrences(chunks, flush_threshold, later_only)
        ):
            yield pack_records(
                occurrences, hash_to_bucket(occurrences["owner"], owner_buckets)
            )

    pass_tables = [
        StagedTable(
            group_by_bucket(scan_occurrences(pass_index), key_buckets).applyInArrow(
                match_bucket, PACKED_SCHEMA
            )
        )
        for pass_index in range(sweeps)
    ]
    shared = reduce(DataFrame.union, [table.frame for table in pass_tables])
    result = StagedTable(
        apply_per_bucket(shared, owner_buckets, OCCURRENCE_DTYPE, func, schema)
    )
    for table in pass_tables:
        table.remove()
    return result


def _find_shared_occurrences(
    chunks: Iterator[np.ndarray], flush_threshold: int, later_only: bool
) -> Iterator[np.ndarray]:
    """Yield a bucket's shared occurrences, buffering two owners per key plus about ``flush_threshold`` new records."""
    buffer, num_new = [], 0
    for occurrences in chunks:
        if num_new > flush_threshold:
            pending = _sort_and_deduplicate(np.concatenate(buffer))
            is_known_shared = _beyond_second_owner(pending)
            buffer = [pending.compress(~is_known_shared)]
            num_new = 0
            yield pending.compress(is_known_shared)
        buffer.append(occurrences)
        num_new += len(occurrences)
    occurrences = _sort_and_deduplicate(np.concatenate(buffer))
    compared_owners = (
        occurrences["owner"]
        if later_only
        else _reduce_per_key(np.maximum, occurrences["key"], occurrences["owner"])
    )
    yield occurrences.compress(
        compared_owners
        > _reduce_per_key(np.minimum, occurrences["key"], occurrences["owner"])
    )


def _sort_and_deduplicate(occurrences: np.ndarray) -> np.ndarray:
    """Sort occurrences by key and drop the adjacent duplicates caused by duplicate input rows."""
    occurrences = occurrences.take(np.argsort(np.ascontiguousarray(occurrences["key"])))
    run_starts, _ = runs(occurrences["key"], occurrences["owner"], occurrences["slot"])
    return (
        occurrences
        if len(run_starts) == len(occurrences)
        else occurrences.take(run_starts)
    )


def _reduce_per_key(
    reducer: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    run_starts, run_lengths = runs(keys)
    return np.repeat(reducer.reduceat(values, run_starts), run_lengths)


def _beyond_second_owner(occurrences: np.ndarray) -> np.ndarray:
    keys = occurrences["key"]
    owners = occurrences["owner"]
    non_min_owners = np.where(
        owners > _reduce_per_key(np.minimum, keys, owners),
        owners,
        np.iinfo(np.int64).max,
    )
    return owners > _reduce_per_key(np.minimum, keys, non_min_owners)
