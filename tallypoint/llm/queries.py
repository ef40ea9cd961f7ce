"""Queries that run the corpus operators with production settings on the tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallypoint.errors import InvalidArgument
from tallypoint.llm.decontamination import detect_contamination
from tallypoint.llm.exact_dedup import find_duplicate_groups, longest_first
from tallypoint.llm.frames import text_or_empty
from tallypoint.llm.jaccard import similarity_components
from tallypoint.llm.language import identify_languages, train_languages
from tallypoint.llm.line_dedup import remove_repeated_lines
from tallypoint.llm.packing import pack_pieces
from tallypoint.llm.quality import train_quality
from tallypoint.llm.substring_dedup import remove_repeated_passages
from tallypoint.llm.tokenizing import tokenize_documents
from tallypoint.llm.toxicity import train_toxicity
from tallypoint.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is held out: its id is null, or the id string's CRC-32 modulo ``num_folds`` is ``fold``."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding the 20% holdout set."""
    return (
        read_corpus_table(spark, folder, "labels")
        .filter(~held_out(5, 0))
        .select("doc_id", col(label_col).alias("label"))
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` into 2,048-token sequences, returning each piece's placement and token id CRC-32."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidArgument(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    pieces = tokenize_documents(
        docs,
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic; ``predicted`` is 1 for scores of at least 0.5."""
    docs = read_corpus_table(spark, folder, "documents")
    return _build_predictions(
        docs,
        train_toxicity(docs, read_training_labels(spark, folder, "toxic")).score(),
        0.5,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality; ``predicted`` is 1 for scores of at least 0.3."""
    docs = read_corpus_table(spark, folder, "documents")
    return _build_predictions(
        docs,
        train_quality(docs, read_training_labels(spark, folder, "quality")).score(),
        0.3,
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", held_out(4, 2)
    )
    model = train_languages(docs.filter("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest document in each group as kept."""
    return find_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), rank=longest_first()
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within one word edit."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, folder, "documents"))
    num_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", num_removed, "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_components(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, folder, "documents"))
    # Match every whitespace run except a single space, which does not need replacing.
    normalised_text = trim(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matched items."""
    contamination = detect_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    num_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", num_items, digest, "contaminated"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(read_corpus_table(spark, folder, "documents"))


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", held_out(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
