"""Helpers for reading ids and texts from a document DataFrame and joining per-document results back to it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

# A tag of this many bits leaves room for a 32-bit position in the same bigint.
SHORT_TAG_BITS = 31

_BYTES_PER_WORD = 6


def document_id() -> Column:
    """Cast ``doc_id`` from any integer type to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_tag(bits: int = 64) -> Column:
    """Return a text hash that distinguishes rows with the same id, so that each joins only to its own results."""
    return shiftrightunsigned(xxhash64("text"), 64 - bits)


def tagged_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, tag, text`` for rows with a non-null id, using tags of ``SHORT_TAG_BITS`` bits."""
    return docs.filter("doc_id is not null").select(
        document_id(), text_tag(SHORT_TAG_BITS).alias("tag"), "text"
    )


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the byte length of the texts. Only used to choose the bucket count."""
    return docs.agg(F.sum(ceil(octet_length("text") / _BYTES_PER_WORD))).first()[0] or 0


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus. Spark's file-based size estimate is far too low."""
    return df.hint("merge")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_result: Callable[[Column], Column],
    bits: int = 64,
) -> DataFrame:
    """Left-join ``results`` and add the fields of ``build_result(match)``, where ``match`` is the joined row or null.

    ``results`` must have at most one row per ``doc_id`` and ``tag``, where ``tag`` is ``text_tag(bits)``.
    """
    tag_col = unused_column_name(docs)
    tagged = docs.withColumn(tag_col, text_tag(bits))
    result_col = unused_column_name(tagged)
    join_condition = col("doc_id").eqNullSafe(col(result_col)["doc_id"]) & (
        col(tag_col) == col(result_col)["tag"]
    )
    joined = tagged.join(
        disable_broadcast(results.select(struct("*").alias(result_col))),
        join_condition,
        "left",
    )
    return with_struct_fields(joined, build_result(col(result_col))).drop(
        tag_col, result_col
    )


def drop_documents_by_id(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids_to_drop`` and deduplicate the rest on id and text. Null ids are retained."""
    temp_col = unused_column_name(docs)
    remaining_docs = docs.join(
        ids_to_drop.select(col("doc_id").alias(temp_col)),
        col("doc_id") == col(temp_col),
        "left_anti",
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy(tiebreaker)
    )
    return (
        remaining_docs.withColumn(temp_col, row_number)
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )
