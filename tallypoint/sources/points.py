"""Parse and validate points from text lines and vector tables.

Operators expect ``point_id bigint`` (unique; also the tie-breaker), ``features array<double>``
(finite, fixed length) and, for weighted operations, ``weight`` (non-negative, integer or fractional).
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, size, when

from tallypoint.functions.parsing import evaluate_once, parse_decimals
from tallypoint.functions.vectors import is_finite_vector, get_weight_column

POINT_SCHEMA = "line_id bigint, position bigint, features array<double>"
INVALID_POINT_MESSAGE = "is not a vector of finite numbers of the expected length"


def parse_points(lines: DataFrame, dimension: int | None = None) -> DataFrame:
    """Parse one vector per line, adding ``status`` and ``features`` columns.

    The status is ``not_numeric``, ``wrong_length`` or ``ok``; features are null unless it is ``ok``.
    If ``dimension`` is None, any length is accepted.
    """
    numbers = col("numbers")
    status = when(~is_finite_vector(numbers), "not_numeric")
    if dimension is not None:
        status = status.when(size(numbers) != dimension, "wrong_length")
    parsed_df = lines.withColumn("numbers", evaluate_once(parse_decimals(col("line"))))
    parsed_df = parsed_df.withColumn("status", status.otherwise("ok"))
    return parsed_df.select(
        *lines.columns, "status", when(col("status") == "ok", numbers).alias("features")
    )


def parse_single_point_set(lines: DataFrame, dimension: int | None = None) -> DataFrame:
    """Parse points that must share one dimension, which defaults to the most common vector length.

    Only invalid lines keep their ``file_name`` and ``line``, so the result is cheap to store and sort.
    """
    parsed_df = parse_points(lines, dimension or infer_dimension(lines))
    return parsed_df.withColumns(
        {
            name: expr(f"if(status = 'ok', null, {name})")
            for name in ("file_name", "line")
        }
    )


def select_parsed_points(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the valid rows from ``parse_points`` output, using ``line_id`` as ``point_id``."""
    return parsed_df.filter("status = 'ok'").select(
        *extra_cols, col("line_id").alias("point_id"), "features"
    )


def select_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Select the invalid lines to quarantine, with their raw text and error status."""
    return parsed_df.filter("status != 'ok'").select(
        "line_id", "file_name", "line", "status"
    )


def infer_dimension(lines: DataFrame) -> int:
    """Return the most common vector length (the shortest on ties), or 1 if no line is numeric."""
    length_counts = (
        select_parsed_points(parse_points(lines))
        .groupBy(size("features").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    return most_common.length if most_common else 1


def validate_points(
    df: DataFrame, dimension: int, weight_col: str | None = None
) -> DataFrame:
    """Add ``status`` (``bad_vector``, ``bad_weight`` or ``ok``) and ``weight`` to a vector table.

    The weight defaults to 1 if it is null or ``weight_col`` is not set. Integer weights are cast to
    bigint and all others to double, without rounding. Negative, infinite and NaN weights are invalid.
    """
    df = df.withColumn(
        "weight", coalesce(col(weight_col), lit(1)) if weight_col else lit(1)
    )
    weight = get_weight_column(df)
    features = col("features").cast("array<double>")
    status = (
        when(~is_finite_vector(features, dimension), "bad_vector")
        .when((weight >= 0) & (weight < inf), "ok")
        .otherwise("bad_weight")
    )
    return df.withColumns({"features": features, "status": status, "weight": weight})


def filter_valid_points(
    df: DataFrame, dimension: int, weight_col: str | None = None
) -> DataFrame:
    """Return the rows of a batch or streaming DataFrame that pass ``validate_points``, with their weight."""
    return (
        validate_points(df, dimension, weight_col)
        .filter("status = 'ok'")
        .drop("status")
    )


def to_xy_columns(points: DataFrame) -> DataFrame:
    """Replace 2D ``features`` with ``x`` and ``y`` columns. A longer vector fails the job."""
    x_expr = "if(size(features) > 2, raise_error('a point on the plane has only two coordinates'), features[0]) as x"
    return points.selectExpr("*", x_expr, "features[1] as y").drop("features")
