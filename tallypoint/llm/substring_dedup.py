"""Deduplicate long substrings across documents by doubling the n-gram length at each level.

A window can only occur in two documents if all of its n-grams do. The search therefore starts with
short n-grams, keeps the spans where several documents share them, and searches those candidate spans
with n-grams twice as long, until it reaches the window length or no candidates remain.

Each level checks one n-gram per window, its anchor (minimizer): the n-gram with the smallest key.
Equal windows have equal anchors, so no duplicate is missed, and adjacent windows usually share an
anchor, so few keys are shuffled. At the last level the n-gram is the whole window.

Keys are 64-bit hashes. A collision never hides a duplicate, and can only remove words from a span
that passed all earlier levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, struct

from tallypoint.errors import validate_integer
from tallypoint.llm.arrays import (
    element_positions,
    element_row_indexes,
    runs,
    to_list_array,
)
from tallypoint.llm.exchange import OCCURRENCE_DTYPE, shared_occurrences, to_records
from tallypoint.llm.frames import (
    SHORT_TAG_BITS,
    estimate_word_count,
    disable_broadcast,
    tagged_texts,
    join_document_results,
)
from tallypoint.llm.words import (
    Words,
    apply_per_chunk,
    hash_spans,
    text_chunks,
    window_hashes,
)
from tallypoint.runtime.tasks import chunk_batches
from tallypoint.runtime.workspace import create_local_table

_SPANS = "doc_id bigint, tag bigint, spans array<struct<start: bigint, end: bigint>>"
_POSITION = 2**32 - 1

# Anchors to bucket per batch, so that packed shuffle rows stay large even with many buckets.
_ANCHORS_AT_ONCE = 2**19


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, seed: int = 13, sweeps: int = 3
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words, n_removed, removed_spans``.

    Words are split on ASCII whitespace and compared verbatim. A word and its trailing whitespace are
    removed if it lies within ``window`` consecutive words that also occur in an input document with
    a smaller id. Spans are zero-based, end-exclusive word offsets. The first level uses n-grams of
    ``seed`` words, and each level takes up to ``sweeps`` passes to save scratch space; neither
    affects the result.

    A null text stays null and has no words. Rows with the same id are not deduplicated against each
    other, so duplicate rows produce the same output. Rows with a null id are left unchanged.
    """
    repeated_spans = _find_repeated_spans(
        docs,
        validate_integer("window", window, 1),
        validate_integer("seed", seed, 1),
        sweeps,
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_per_chunk(_remove_spans, texts, spans)

    def build_result(matched: Column) -> Column:
        spans = coalesce(matched["spans"], array())
        deduplicated = arrow_udf(
            remove_spans, "text string, n_words bigint, n_removed bigint"
        )("text", spans)
        counts = [deduplicated[name].alias(name) for name in ("n_words", "n_removed")]
        return struct(
            coalesce(deduplicated["text"], "text").alias("text"),
            *counts,
            spans.alias("removed_spans"),
        )

    return join_document_results(docs, repeated_spans, build_result, SHORT_TAG_BITS)


def _find_repeated_spans(
    docs: DataFrame, window: int, seed: int, sweeps: int
) -> DataFrame:
    texts = tagged_texts(docs)
    source = texts
    word_count = estimate_word_count(texts)
    length = min(seed, window)
    previous_level = None
    records_per_pass = -(-word_count // validate_integer("sweeps", sweeps, 1))
    while word_count:
        parts = window - length + 1
        emit = partial(_iter_anchor_batches, length=length, parts=parts)
        merge = partial(_merge_windows, window=window + parts - 1)
        estimated_records = -(-2 * word_count // (parts + 1))
        passes = min(sweeps, -(-estimated_records // records_per_pass))
        candidates = shared_occurrences(
            source,
            emit,
            merge,
            _SPANS,
            records=estimated_records,
            sweeps=passes,
            later_only=parts == 1,
        )
        if previous_level:
            previous_level.remove()
        if parts == 1:
            return candidates.frame
        previous_level = candidates
        length = min(2 * length, window)
        source = texts.join(disable_broadcast(previous_level.frame), ["doc_id", "tag"])
        word_count = (
            previous_level.frame.select(inline("spans"))
            .agg(F.sum(col("end") - col("start")))
            .first()[0]
        )
    return create_local_table(docs.sparkSession, [], _SPANS)


def _iter_anchor_batches(
    batches: Iterator[pa.RecordBatch], length: int, parts: int
) -> Iterator[np.ndarray]:
    anchors = (_compute_anchors(chunk, length, parts) for chunk in text_chunks(batches))
    return map(np.concatenate, chunk_batches(anchors, _ANCHORS_AT_ONCE))


def _compute_anchors(chunk: pa.RecordBatch, length: int, parts: int) -> np.ndarray:
    """Return the anchors of all candidate windows, each containing ``parts`` n-grams of ``length`` words.

    One record covers up to ``parts`` consecutive windows. Its ``slot`` packs the text's tag (high
    bits) and the position of the first window (low bits).
    """
    words = Words(chunk["text"])
    rows, starts, sizes = _get_candidate_spans(chunk, words.counts)
    span_offsets = np.cumsum(sizes) - sizes
    word_idx = np.repeat(words.firsts[rows] + starts - span_offsets, sizes) + np.arange(
        sizes.sum()
    )
    keys = _window_minima(
        window_hashes(
            hash_spans(words.data, words.starts[word_idx], words.lengths[word_idx]),
            length,
        ),
        parts,
    )
    window_spans = element_row_indexes(sizes)[: len(keys)]
    run_starts, run_lengths = runs(keys, window_spans)
    record_counts = -(-run_lengths // parts)
    run_starts = np.repeat(run_starts, record_counts) + parts * element_positions(
        record_counts
    )
    run_starts = run_starts[
        run_starts + parts + length - 1
        <= (span_offsets + sizes)[window_spans[run_starts]]
    ]
    span_idx = window_spans[run_starts]
    slots = ((chunk["tag"].to_numpy() << 32)[rows] + starts - span_offsets)[
        span_idx
    ] + run_starts
    return to_records(
        OCCURRENCE_DTYPE,
        key=keys[run_starts],
        slot=slots,
        owner=chunk["doc_id"].to_numpy()[rows][span_idx],
    )


def _get_candidate_spans(
    chunk: pa.RecordBatch, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, start word and length of each candidate span. The first level uses whole texts."""
    if "spans" not in chunk.schema.names:
        return np.arange(len(word_counts)), np.zeros_like(word_counts), word_counts
    rows = element_row_indexes(chunk["spans"].value_lengths().to_numpy())
    spans = chunk["spans"].flatten()
    starts, ends = (
        np.minimum(spans.field(name).to_numpy(), word_counts[rows])
        for name in ("start", "end")
    )
    return rows, starts, ends - starts


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` keys."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys


def _sort_by_position(windows: np.ndarray) -> np.ndarray:
    windows = windows.take(np.lexsort((windows["slot"], windows["owner"])))
    return windows.take(runs(windows["owner"], windows["slot"])[0])


def _merge_windows(windows: np.ndarray, window: int) -> pa.Table:
    """Merge each text's overlapping or adjacent windows into maximal spans."""
    windows = _sort_by_position(windows)
    doc_ids = windows["owner"]
    tags = windows["slot"] >> 32
    starts = windows["slot"] & _POSITION
    run_starts, run_lengths = runs(
        doc_ids, tags, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    spans = pa.StructArray.from_arrays(
        [starts[run_starts], starts[run_starts + run_lengths - 1] + window],
        ["start", "end"],
    )
    text_starts, span_counts = runs(doc_ids[run_starts], tags[run_starts])
    return pa.table(
        {
            "doc_id": doc_ids[run_starts][text_starts],
            "tag": tags[run_starts][text_starts],
            "spans": to_list_array(spans, span_counts),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has none), plus total and removed word counts."""
    words = Words(texts)
    cleaned_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            first_word = words.firsts[row]
            text_end = words.offsets[row + 1] - 1
            starts = np.append(
                words.starts[first_word : first_word + words.counts[row]], text_end
            )
            boundaries = [
                words.offsets[row],
                *(
                    starts[span[name]]
                    for span in row_spans
                    for name in ("start", "end")
                ),
                text_end,
            ]
            cleaned_texts[row] = b"".join(
                words.data[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            removed_counts[row] = sum(span["end"] - span["start"] for span in row_spans)
    columns = [pa.array(cleaned_texts, pa.string()), words.counts, removed_counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
