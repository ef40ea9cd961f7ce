"""Build document shingle sets for a similarity join, with prefixes under several global orderings.

A shingle that occurs in only one set cannot be in any intersection, so it counts towards the set size
but is not stored. Sets with too few remaining shingles to reach the threshold are pruned as well.

Shingles are compared by 64-bit hash; only a collision within a pair of documents can affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallypoint.errors import InvalidArgument, validate_integer
from tallypoint.llm.arrays import (
    lookup_sorted,
    from_list_array,
    mix64,
    runs,
    to_list_array,
)
from tallypoint.llm.exchange import (
    OCCURRENCE_DTYPE,
    PACKED_SCHEMA,
    bucket_count,
    hash_to_bucket,
    group_by_bucket,
    deal,
    pack_records,
    apply_per_bucket,
    shared_occurrences,
    to_records,
    unpack_records,
)
from tallypoint.llm.frames import estimate_word_count, tagged_texts
from tallypoint.llm.words import Words, apply_per_chunk, text_chunks, window_hashes
from tallypoint.llm.workers import map_batches
from tallypoint.operators.skew import join_salted_aggregates, collect_salts
from tallypoint.runtime.workspace import StagedTable

_SET_SCHEMA = "doc_id bigint, size bigint, shared array<bigint>, digest binary"
_FREQUENCY_DTYPE = np.dtype([("key", "<i8"), ("sets", "<i8"), ("asker", "<i4")])

# One row per set: its shingle count (``size``), its ``shared`` shingles and their prefix under each
# ordering. ``centrality`` increases with the frequency of the set's shingles.
_ORDERED_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "centrality": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching sets of ``width``-word shingles at a Jaccard threshold of ``percent`` percent.

    ``orders`` is the number of global orderings used for prefix filtering. The corpus is read in
    ``sweeps`` passes to save scratch space. Neither affects the result.
    """

    width: int = 5
    percent: int = 75
    orders: int = 3
    sweeps: int = 2

    def __post_init__(self) -> None:
        for name in ("width", "percent", "orders", "sweeps"):
            validate_integer(name, getattr(self, name), 1)
        if self.percent > 100:
            raise InvalidArgument(f"percent must be at most 100, got {self.percent}")

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap a set of ``size`` shingles needs to reach the threshold."""
        return -(-self.percent * size // 100)


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles. A text under ``width`` words is one shingle."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    rows, keys = words.ngrams(hashes, width)
    keys = keys.copy()
    for row_keys in np.split(keys, runs(rows)[0][1:]):
        row_keys.sort()
    distinct_idx, _ = runs(rows, keys)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    spans = zip(words.firsts[short_rows].tolist(), words.counts[short_rows].tolist())
    short_keys = [
        mix64(window_hashes(hashes[start : start + count], count) + np.uint64(count))
        for start, count in spans
    ]
    return np.append(rows[distinct_idx], short_rows), np.concatenate(
        [keys[distinct_idx], *short_keys]
    )


def shingle_count(width: int) -> Column:
    """Return a column with the number of distinct shingles in ``text``."""

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(distinct_shingles(texts, width)[0], minlength=len(texts))
        )

    def shingles(texts: pa.Array) -> pa.Array:
        return apply_per_chunk(count_shingles, texts)

    return arrow_udf(shingles, "bigint")("text")


def build_ordered_sets(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[StagedTable, StagedTable]:
    """Return the deduplicated candidate sets and a ``doc_id, original_id`` mapping of their duplicates."""
    texts = tagged_texts(docs)
    emit = partial(_emit_shingle_occurrences, width=similarity.width)
    build_sets = partial(_build_candidate_sets, similarity=similarity)
    candidates = shared_occurrences(
        texts,
        emit,
        build_sets,
        _SET_SCHEMA,
        records=estimate_word_count(texts),
        sweeps=similarity.sweeps,
    )

    digests = candidates.frame.where("digest is not null").select("doc_id", "digest")
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), collect_salts("doc_id")
    )
    duplicates = StagedTable(
        join_salted_aggregates(digests, originals, ["digest"], "doc_id").where(
            "doc_id > original_id"
        )
    )

    buckets = bucket_count(
        docs.sparkSession, candidates.frame.agg(F.sum("size")).first()[0] or 0
    )
    deduplicated = candidates.frame.join(
        duplicates.frame, ["doc_id", "digest"], "left_anti"
    ).drop("digest")
    bucketed = deduplicated.withColumn(
        "bucket", pmod(xxhash64("doc_id"), lit(buckets)).cast("int")
    )
    sets = candidates.replace_with(
        deal(bucketed, buckets).sortWithinPartitions("bucket")
    )

    def add_prefixes(bucket_sets: pa.Table, responses: pa.Table) -> pa.Table:
        return _with_prefixes(
            bucket_sets, unpack_records(responses, _FREQUENCY_DTYPE), similarity
        )

    requests = map_batches(sets.frame, partial(_ask, buckets=buckets), PACKED_SCHEMA)
    responses = apply_per_bucket(
        requests, buckets, _FREQUENCY_DTYPE, _pack_frequency_responses, PACKED_SCHEMA
    )
    cogrouped = group_by_bucket(sets.frame, buckets).cogroup(
        group_by_bucket(responses, buckets)
    )
    return (
        sets.replace_with(
            cogrouped.applyInArrow(add_prefixes, from_arrow_schema(_ORDERED_SET_SCHEMA))
        ),
        duplicates,
    )


def _emit_shingle_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Yield each text's shingle occurrences. ``slot`` packs the text's tag (high bits) and set size (low bits)."""
    for chunk in text_chunks(batches):
        rows, keys = distinct_shingles(chunk["text"], width)
        slots = (chunk["tag"].to_numpy() << 32) | np.bincount(
            rows, minlength=len(chunk)
        )
        yield to_records(
            OCCURRENCE_DTYPE,
            key=keys,
            slot=slots[rows],
            owner=chunk["doc_id"].to_numpy()[rows],
        )


def _build_candidate_sets(
    shared: np.ndarray, similarity: SimilaritySettings
) -> pa.Table:
    """Return the sets with enough shared shingles. Only fully shared sets can be duplicates, so only they get a digest."""
    shared = shared.take(np.lexsort((shared["slot"], shared["owner"])))
    starts, counts = runs(shared["owner"], shared["slot"])
    sizes = shared["slot"][starts] & 0xFFFFFFFF
    candidates = np.flatnonzero(counts >= similarity.least_overlap(sizes))
    keys = shared["key"].astype(np.int64)
    key_sets = [
        np.sort(keys[start : start + count])
        for start, count in zip(starts[candidates], counts[candidates])
    ]
    key_sets = [key_set[runs(key_set)[0]] for key_set in key_sets]
    digests = [
        xxhash.xxh3_128_digest(key_set) if len(key_set) == size else None
        for key_set, size in zip(key_sets, sizes[candidates])
    ]
    return pa.table(
        {
            "doc_id": shared["owner"][starts[candidates]],
            "size": sizes[candidates],
            "shared": to_list_array(
                np.concatenate([keys[:0], *key_sets]),
                [len(key_set) for key_set in key_sets],
            ),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _ask(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Yield shingle frequency requests for each bucket of sets, including the bucket's local counts."""
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        for start, size in zip(*runs(bucket_ids)):
            keys = np.sort(from_list_array(batch["shared"][start : start + size])[0])
            run_starts, counts = runs(keys)
            yield pack_records(
                to_records(
                    _FREQUENCY_DTYPE,
                    key=keys[run_starts],
                    sets=counts,
                    asker=bucket_ids[start],
                ),
                hash_to_bucket(keys[run_starts], buckets),
            )


def _pack_frequency_responses(frequencies: np.ndarray) -> pa.Table:
    frequencies = frequencies.take(np.argsort(frequencies["key"]))
    run_starts, run_lengths = runs(frequencies["key"])
    frequencies["sets"] = np.repeat(
        np.add.reduceat(frequencies["sets"], run_starts), run_lengths
    )
    frequencies = frequencies.compress(frequencies["sets"] > 1)
    return pa.table(pack_records(frequencies, frequencies["asker"]))


def _with_prefixes(
    sets: pa.Table, frequencies: np.ndarray, similarity: SimilaritySettings
) -> pa.Table:
    """Return the sets with their prefixes, as ``_ORDERED_SET_SCHEMA``. Each ordering sorts shingles by
    floor(log2(frequency)), rarest first, and breaks ties with its own hash function.
    """
    key_order = np.argsort(frequencies["key"])
    sorted_keys = frequencies["key"][key_order]
    log_freqs = np.log2(frequencies["sets"][key_order])
    ordered_sets = []
    for doc_id, size, shared in zip(
        sets["doc_id"].to_pylist(), sets["size"].to_pylist(), sets["shared"]
    ):
        matches, key_idx = lookup_sorted(sorted_keys, shared.values.to_numpy())
        if (prefix_length := len(matches) - similarity.least_overlap(size) + 1) > 0:
            keys, freq_bins = (
                sorted_keys[key_idx],
                log_freqs[key_idx].astype(np.uint64) << 58,
            )
            ranks = [
                freq_bins | (mix64(keys + seed) >> 6)
                for seed in range(similarity.orders)
            ]
            prefixes = [
                keys[np.argsort(rank, kind="stable")[:prefix_length]] for rank in ranks
            ]
            ordered_sets.append(
                dict(
                    zip(
                        _ORDERED_SET_SCHEMA.names,
                        (doc_id, size, log_freqs[key_idx].sum() / size, keys, prefixes),
                    )
                )
            )
    return pa.Table.from_pylist(ordered_sets, _ORDERED_SET_SCHEMA)
