"""Sort-based exact deduplication.

The normalised bytes are range-partitioned on sampled boundaries, and Spark's external sort makes equal
texts adjacent. Adjacent texts are compared in full, so hash collisions cannot cause false duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    substring,
    xxhash64,
)

from tallypoint.llm.arrays import to_list_array
from tallypoint.llm.frames import document_id, text_or_empty, drop_documents_by_id
from tallypoint.llm.workers import map_batches
from tallypoint.operators.skew import join_salted_aggregates, collect_salts
from tallypoint.runtime.workspace import StagedTable

# Length of the text prefix in the range partition key. Keeps the boundary sample small for long texts.
RANGE_KEY_BYTES = 48

_RUN_SCHEMA = (
    "members array<bigint>, rank bigint, text_sha256 string, open_content binary"
)


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns from the text."""
    for char in " \t\n\v\f\r":
        text = replace(text, lit(char))
    return text


def longest_first() -> Column:
    """Return a ``rank`` that prefers the text with the most code points before normalisation."""
    return -length(text_or_empty())


def find_duplicate_groups(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    rank: Column | None = None,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Rows are duplicates if their texts are equal after ``normalise``; the digest is computed on the normalised
    text. Exactly one row per group is ``kept``: the one with the lowest integer ``rank``, if given,
    with ties broken by smallest id. A null rank counts as 0 and null ids sort last. Null and empty
    texts form one group. Fully identical rows are ordinary duplicates and count towards ``group_size``.

    A group may span any number of tasks: range partitioning splits texts with a common prefix by
    checksum, and equal texts by id. Runs that touch a batch boundary are merged afterwards.
    """
    content = normalise(text_or_empty()).cast("binary").alias("content")
    rank = lit(0) if rank is None else coalesce(rank, lit(0))
    keyed_docs = docs.select(
        document_id(), rank.cast("bigint").alias("rank"), content
    ).withColumns(
        {
            "head": substring("content", 1, RANGE_KEY_BYTES),
            "checksum": xxhash64("content"),
        }
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "head", "checksum", "doc_id"
    ).sortWithinPartitions(
        "head", "checksum", "content", "rank", asc_nulls_last("doc_id")
    )
    runs = map_batches(
        sorted_docs.drop("head"), _group_adjacent_duplicates, _RUN_SCHEMA
    )
    runs = StagedTable(runs.withColumn("run", monotonically_increasing_id())).frame

    leader = expr(
        "struct(rank, members[0] is null as unnamed, members[0] as doc_id, run)"
    )
    run_size = size("members").cast("bigint")
    complete_runs = runs.filter("open_content is null").withColumns(
        {"leader": leader, "group_size": run_size}
    )
    boundary_runs = runs.filter("open_content is not null")
    boundary_totals = boundary_runs.groupBy("open_content").agg(
        F.min(leader).alias("leader"),
        F.sum(run_size).alias("group_size"),
        collect_salts("run"),
    )
    groups = complete_runs.unionByName(
        join_salted_aggregates(boundary_runs, boundary_totals, ["open_content"], "run")
    )
    return groups.select(
        "*", posexplode("members").alias("place", "doc_id")
    ).selectExpr(
        "doc_id",
        "leader.doc_id as keep_id",
        "group_size",
        "run = leader.run and place = 0 as kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    rank: Column | None = None,
) -> DataFrame:
    """Return the documents that ``find_duplicate_groups`` keeps, with all their columns.

    An id is dropped only if none of its rows is kept. Rows with a null id are retained, one per text.
    """
    keep_flags = (
        find_duplicate_groups(docs, normalise, rank)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    return drop_documents_by_id(docs, keep_flags.filter("not kept"))


def _group_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield runs of equal content from sorted batches. Runs that may continue in another batch retain their content."""
    for batch in filter(len, batches):
        content, checksum = batch["content"], batch["checksum"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.append(True, content_changed))
        is_complete = ~np.isin(checksum[run_starts], checksum[[0, -1]])
        yield pa.record_batch(
            {
                "members": to_list_array(
                    batch["doc_id"], np.diff(run_starts, append=len(batch))
                ),
                "rank": batch["rank"].take(run_starts),
                "text_sha256": [
                    hashlib.sha256(content[row].as_py()).hexdigest()
                    for row in run_starts.tolist()
                ],
                "open_content": content.take(pa.array(run_starts, mask=is_complete)),
            }
        )
