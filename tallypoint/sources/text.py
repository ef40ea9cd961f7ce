"""Read raw lines from headerless text files or Parquet tables, and write ordered text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from tallypoint.errors import BadInput, MissingInput
from tallypoint.operators.ranking import with_exclusive_prefix_sum
from tallypoint.runtime import files
from tallypoint.runtime.workspace import CountedFrame, materialize

LINE_SCHEMA = "line_id bigint, file_name string, line string"

# Parquet file signature: the magic number followed by the first byte of a page header or the footer.
PARQUET_START = b"PAR1\x15"


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read ``line_id, file_name, line`` from a file, directory or glob pattern.

    Parquet files, at any depth, are read as a table of lines with existing IDs. Any other input is
    read as text, with lines numbered from 0 by file name and then by position in the file. Numbering
    checkpoints a copy of the text; ``numbered=False`` skips this and leaves ``line_id`` null.
    """
    if not files.exists(spark, path):
        raise MissingInput(f"no input at {path}")
    source_path = col("_metadata.file_path")
    if (
        path.rstrip("/").endswith(".parquet")
        or files.read_first_bytes(spark, path, len(PARQUET_START)) == PARQUET_START
    ):
        parquet_df = spark.read.schema(LINE_SCHEMA).parquet(path)
        return parquet_df.select(
            "line_id", coalesce("file_name", source_path).alias("file_name"), "line"
        )

    text_df = spark.read.text(path).select(
        source_path.alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    if not numbered:
        return text_df.select(
            lit(None).cast("bigint").alias("line_id"), "file_name", "line"
        )
    return _assign_line_ids(text_df)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream text files from a directory, with the same schema as ``read_lines``."""
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    return text_df.selectExpr(
        "cast(null as bigint) as line_id",
        "_metadata.file_path as file_name",
        "value as line",
    )


def raise_on_bad_lines(bad_lines: DataFrame, message: str) -> None:
    """Raise ``BadInput`` reporting the first invalid line, if there is one."""
    if first_row := bad_lines.orderBy("file_name", "line_id", "line").first():
        location = (
            first_row.file_name
            if first_row.line_id is None
            else f"{first_row.file_name}, line id {first_row.line_id}"
        )
        raise BadInput(f"{location}: {first_row.line!r} {message}")


def write_text(lines: DataFrame, path: str, separator: str = "\n") -> None:
    """Write a sorted single-column DataFrame to a new directory. Part files preserve row order when read by name."""
    lines.write.option("lineSep", separator).text(path)


def _assign_line_ids(text_df: DataFrame) -> DataFrame:
    """Number lines by adding each file split's cumulative offset to its row indices, without shuffling the lines."""
    text_df = materialize(text_df.withColumn("row", monotonically_increasing_id()))
    split_stats = text_df.groupBy("file_name", "split").agg(
        F.min("row").alias("first_row"), count("*").alias("lines")
    )
    offsets = CountedFrame.of(
        with_exclusive_prefix_sum(
            split_stats, [], ["file_name", "split"], "lines", "earlier"
        )
    )
    joined_df = text_df.join(offsets.for_join(), ["file_name", "split"])
    return joined_df.selectExpr(
        "earlier + row - first_row as line_id", "file_name", "line"
    )
