"""Build a size-limited sample of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallypoint.errors import validate_integer
from tallypoint.llm.frames import text_or_empty
from tallypoint.runtime.workspace import StagedTable


@dataclass(frozen=True)
class Sample:
    """A staged table of ``draw, text, label``, where ``draw`` is a pseudorandom sort key."""

    table: StagedTable
    rows: int
    positives: int
    size: int


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_rows`` whole documents by hash, with at most ``max_bytes`` of text in total.

    ``labels`` must have ``doc_id`` and ``label`` columns. Null ids and labels other than 0 and 1 are
    ignored, conflicting labels for an id resolve to 1, and rows are deduplicated on text and label.
    Only the sampled documents are shuffled.
    """
    max_rows = validate_integer("max_rows", max_rows, 1)
    max_bytes = validate_integer("max_bytes", max_bytes, 1)
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id is not null and label in (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).filter(
        octet_length("text") <= max_bytes
    )
    grouped = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        _draw(), octet_length("text").alias("size"), "label"
    )

    # Select the sample using only ids and sizes, so just one text per duplicate group is shuffled.
    metadata = (
        grouped.agg(F.min("doc_id").alias("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    metadata = metadata.filter(
        np.cumsum(metadata["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    metadata_df = docs.sparkSession.createDataFrame(metadata)
    sampled_docs = (
        texts.join(broadcast(metadata_df), "doc_id")
        .filter(col("draw") == _draw())
        .select("draw", "text", "label")
    )
    repartitioned = sampled_docs.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "draw"
    )
    num_positives, total_bytes = (
        int(metadata[name].to_numpy().sum()) for name in ("label", "size")
    )
    return Sample(
        StagedTable(repartitioned.dropDuplicates(["draw"])),
        len(metadata),
        num_positives,
        total_bytes,
    )


def _draw() -> Column:
    return xxhash64("text", "label").alias("draw")
