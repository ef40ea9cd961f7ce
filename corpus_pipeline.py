"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels and
the benchmark, and processes the full output of the previous stage. Every stage except the last
preserves its input columns, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from tallypoint.llm.decontamination import drop_contaminated
from tallypoint.llm.jaccard import drop_near_duplicates
from tallypoint.llm.line_dedup import remove_repeated_lines
from tallypoint.llm.queries import (
    read_corpus_table,
    sequence_layout,
    read_training_labels,
)
from tallypoint.llm.toxicity import drop_toxic, train_toxicity
from tallypoint.runtime.workspace import StagedTable


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of ``docs`` and drop documents scoring 0.5 or higher.

    Scores depend only on the text, including for duplicate rows and rows without an id. Null or empty
    text gets the lowest possible score.
    """
    return drop_toxic(
        docs, train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified documents. Rows with null or empty text or without an id are
    unchanged, and duplicate rows produce identical output.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("removed_lines") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.75 on five-word shingles).

    Duplicate rows are kept once. Rows with null or empty text or without an id never match other rows.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that also occur in the benchmark.

    Only the text is checked, including for duplicate rows and rows without an id. Null or empty text is kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text contributes only the end token."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staged = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        staged = staged.replace_with(result) if staged else StagedTable(result)
        docs = staged.frame
    return docs
