"""Data quality checks to run on input files before a job consumes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
)

from tallypoint.sources.points import parse_points
from tallypoint.sources.transactions import parse_transactions

LOG_FIELD_COUNT = 8


def audit_purchase_log(lines: DataFrame) -> DataFrame:
    """Count each file's total lines, invalid lines, lines with shifted fields and duplicates of earlier lines.

    A file's duplicate count is its line count minus the distinct lines that first occur in it. This needs
    an aggregation by line text but no join back, so even a heavily skewed line costs one row per partition.
    """
    line_metrics = parse_transactions(lines).selectExpr(
        "file_name",
        "1 as lines",
        "0 as first_texts",
        "if(is_valid, null, line_id) as bad_line_id",
        f"is_valid and size(split(line, ',')) != {LOG_FIELD_COUNT} as shifted",
    )
    first_occurrences = lines.groupBy("line").agg(
        min_by("file_name", "line_id").alias("file_name")
    )
    return (
        line_metrics.unionByName(
            first_occurrences.selectExpr("file_name", "0 as lines", "1 as first_texts"),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            count("bad_line_id").alias("bad_lines"),
            count_if("shifted").alias("shifted_lines"),
            (F.sum("lines") - F.sum("first_texts")).alias("repeated_lines"),
            F.min("bad_line_id").alias("first_bad_line_id"),
        )
    )


def audit_point_files(lines: DataFrame) -> DataFrame:
    """Return each file's total and invalid line counts, dimension range, distinct point count and usability flag."""
    return describe_point_files(
        parse_points(lines), count_distinct("features").alias("distinct_points")
    )


def describe_point_files(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the per-file audit metrics that do not require shuffling the points, plus any ``extra_aggs``."""
    dimension = array_size("features")
    file_stats = parsed.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(col("features").isNull()).alias("bad_lines"),
        F.min(dimension).alias("min_dimension"),
        F.max(dimension).alias("max_dimension"),
        *extra_aggs,
    )
    return file_stats.withColumn(
        "is_usable", expr("bad_lines = 0 and min_dimension = max_dimension")
    )
