"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Identical lines are deduplicated first. Each distinct line then emits all its variants within the
maximum edit distance as hashed join keys, and is verified against the earliest line of each variant
it shares. Lines that share a variant are all within that distance, so no other pairs need checking.

A line has twice as many variants as words, and most lines have no near duplicate. Variants are
therefore generated only for lines that share a segment with another line, as all near duplicates must.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    factorial,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallypoint.errors import validate_integer
from tallypoint.llm.arrays import from_list_array, to_list_array
from tallypoint.llm.exchange import OCCURRENCE_DTYPE, shared_occurrences, to_records
from tallypoint.llm.frames import (
    SHORT_TAG_BITS,
    disable_broadcast,
    tagged_texts,
    join_document_results,
)
from tallypoint.llm.neighbourhoods import TokenizedLines, is_within_edit_distance
from tallypoint.llm.words import text_chunks
from tallypoint.llm.workers import map_batches
from tallypoint.operators.skew import join_salted_aggregates, collect_salts
from tallypoint.runtime.workspace import StagedTable

# Sortable location of a line; the minimum is the earliest occurrence.
_LOCATION_EXPR = "struct(doc_id, tag, number)"
_FINGERPRINT_COLUMNS = ["high", "low"]
_LINE_SCHEMA = "doc_id bigint, tag bigint, number int, words int, high bigint, low bigint, segments array<bigint>"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``removed_lines`` (zero-based line numbers).

    Text is split on line feeds, and lines are compared as sequences of words separated by ASCII
    whitespace. A line is removed if an earlier input line, ordered by id and then line number, has the
    same words. It is also removed if both lines have at least ``min_words`` words and differ by at most
    ``max_edits`` word insertions, deletions or substitutions. The cost per line grows with its length
    to the power ``max_edits``. Lines without words are always kept.

    Null text stays null and has no lines; empty text has one line. Duplicate rows are treated as one
    document and get the same result. Different texts with the same id are ordered by hash. Rows with
    a null id are left unchanged.
    """
    max_edits = validate_integer("max_edits", max_edits, 0)
    removed_lines = _find_lines_to_remove(
        tagged_texts(docs),
        max_edits,
        validate_integer("min_words", min_words, max_edits + 1),
    )

    def build_result(match: Column) -> Column:
        lines = split("text", "\n")
        removed_indexes = match["numbers"]
        masked_lines = zip_with(
            lines,
            _indexes_to_mask(removed_indexes),
            lambda line, is_removed: when(is_removed, None).otherwise(line),
        )
        return struct(
            when(removed_indexes.isNull(), col("text"))
            .otherwise(array_join(masked_lines, "\n"))
            .alias("text"),
            coalesce(_count_line_feeds() + 1, lit(0)).cast("bigint").alias("n_lines"),
            coalesce(removed_indexes, array()).alias("removed_lines"),
        )

    return join_document_results(docs, removed_lines, build_result, SHORT_TAG_BITS)


def _count_line_feeds() -> Column:
    return octet_length("text") - octet_length(replace("text", lit("\n")))


def _indexes_to_mask(indexes: Column) -> Column:
    """Convert ascending indexes to a boolean mask that is true only at those indexes and ends at the last one."""

    def build_mask_slice(index: Column, position: Column) -> Column:
        gap = index - coalesce(get(indexes, position - 1), lit(-1)) - 1
        return concat(array_repeat(lit(False), gap), array(lit(True)))

    return flatten(transform(indexes, build_mask_slice))


def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return ``doc_id, tag, numbers`` for each document that has lines to remove."""
    lines = StagedTable(
        map_batches(
            texts,
            partial(_fingerprint_lines, max_edits=max_edits, min_words=min_words),
            _LINE_SCHEMA,
        )
    )
    estimated_segments = lines.frame.count() * (max_edits + 1) ** 2
    candidates = shared_occurrences(
        lines.frame.select("high", "segments"),
        _emit_segment_occurrences,
        _flag_candidate_lines,
        "high bigint, is_suspect boolean",
        records=estimated_segments,
    )
    line_locations = lines.frame.selectExpr(
        *_FINGERPRINT_COLUMNS, "words", f"{_LOCATION_EXPR} as place"
    )
    distinct_lines = line_locations.groupBy(*_FINGERPRINT_COLUMNS, "words").agg(
        F.min("place").alias("first"),
        count("*").alias("copies"),
        collect_salts("place"),
    )
    flagged_lines = distinct_lines.join(
        disable_broadcast(candidates.frame), "high", "left"
    )
    duplicates_and_candidates = candidates.replace_with(
        flagged_lines.filter("copies > 1 or is_suspect")
    )

    duplicate_groups = duplicates_and_candidates.frame.filter("copies > 1").select(
        *_FINGERPRINT_COLUMNS, "first", "salts"
    )
    exact_duplicates = (
        join_salted_aggregates(
            line_locations, duplicate_groups, _FINGERPRINT_COLUMNS, "place"
        )
        .filter("place > first")
        .select("place")
    )
    candidate_lines = StagedTable(
        _with_text(duplicates_and_candidates.frame.filter("is_suspect"), texts)
    )
    pairs = _find_variant_pairs(candidate_lines.frame, max_edits)
    duplicates_by_doc = exact_duplicates.union(
        _verify_edit_distance(pairs.frame, candidate_lines.frame, max_edits)
    ).groupBy("place.doc_id", "place.tag")
    removed_lines = StagedTable(
        duplicates_by_doc.agg(sort_array(collect_set("place.number")).alias("numbers"))
    )
    for table in (lines, duplicates_and_candidates, candidate_lines, pairs):
        table.remove()
    return removed_lines.frame


def _fingerprint_lines(
    batches: Iterator[pa.RecordBatch], max_edits: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        lines = TokenizedLines(chunk["text"])
        high, low = lines.fingerprints().T
        line_indexes, keys = lines.segments(max_edits, min_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(lines.rows),
                "tag": chunk["tag"].take(lines.rows),
                "number": lines.numbers.astype(np.int32),
                "words": lines.sizes.astype(np.int32),
                "high": high,
                "low": low,
                "segments": to_list_array(
                    keys[np.argsort(line_indexes)].view(np.int64),
                    np.bincount(line_indexes, minlength=len(high)),
                ),
            }
        )


def _emit_segment_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for batch in batches:
        _, unique_indexes = np.unique(batch["high"].to_numpy(), return_index=True)
        keys, sizes = from_list_array(batch["segments"].take(unique_indexes))
        yield to_records(
            OCCURRENCE_DTYPE,
            key=keys,
            slot=0,
            owner=np.repeat(batch["high"].to_numpy()[unique_indexes], sizes),
        )


def _flag_candidate_lines(shared: np.ndarray) -> pa.Table:
    line_hashes = np.unique(shared["owner"])
    return pa.table(
        {"high": line_hashes, "is_suspect": np.ones(len(line_hashes), bool)}
    )


def _with_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``place, high, words, text`` for the first occurrence of each candidate line."""
    candidate_list = collect_list(struct("first", "high", "words")).alias("wanted")
    joined = texts.join(
        disable_broadcast(
            candidates.groupBy("first.doc_id", "first.tag").agg(candidate_list)
        ),
        ["doc_id", "tag"],
    )
    exploded = joined.select(split("text", "\n").alias("lines"), "wanted").select(
        "lines", inline("wanted")
    )
    return exploded.selectExpr(
        "first as place", "high", "words", "lines[first.number] as text"
    )


def _find_variant_pairs(lines: DataFrame, max_edits: int) -> StagedTable:
    """Pair each line's location (``place``) with the ``earliest`` location of each variant it shares."""

    def emit_variant_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for chunk in text_chunks(batches):
            for line_indexes, keys in TokenizedLines(chunk["text"]).variants(max_edits):
                yield to_records(
                    OCCURRENCE_DTYPE,
                    key=keys,
                    slot=0,
                    owner=chunk["high"].to_numpy()[line_indexes],
                )

    def to_variant_table(shared: np.ndarray) -> pa.Table:
        return pa.table(
            {"variant": shared["key"].astype(np.int64), "high": shared["owner"].copy()}
        )

    estimated_variants = lines.agg(
        F.sum(F.pow(2 * col("words") + 1, max_edits) / factorial(lit(max_edits)))
    ).first()[0]
    line_texts = lines.select("high", "text")
    shared = shared_occurrences(
        line_texts,
        emit_variant_occurrences,
        to_variant_table,
        "variant bigint, high bigint",
        records=int(estimated_variants or 0),
    )
    variant_locations = shared.frame.join(
        disable_broadcast(lines.select("high", "place")), "high"
    )
    variant_groups = variant_locations.groupBy("variant").agg(
        F.min("place").alias("earliest"), collect_salts("place")
    )
    pairs = join_salted_aggregates(
        variant_locations, variant_groups, ["variant"], "place"
    ).filter("place > earliest")
    return shared.replace_with(pairs.select("place", "earliest").distinct())


def _verify_edit_distance(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the locations of lines within ``max_edits`` word edits of the earlier line in their candidate pair."""

    def is_near_duplicate(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        text_pairs = zip(texts.to_pylist(), other_texts.to_pylist())
        return pa.array(
            [
                is_within_edit_distance(text.split(), other.split(), max_edits)
                for text, other in text_pairs
            ],
            pa.bool_(),
        )

    texts = disable_broadcast(lines.select("place", col("text").cast("binary")))
    earliest_lines = (
        pairs.groupBy("earliest")
        .agg(collect_salts("place"))
        .join(texts.toDF("earliest", "other"), "earliest")
    )
    text_pairs = join_salted_aggregates(
        pairs.join(texts, "place"), earliest_lines, ["earliest"], "place"
    )
    return text_pairs.filter(
        arrow_udf(is_near_duplicate, "boolean")("text", "other")
    ).select("place")
