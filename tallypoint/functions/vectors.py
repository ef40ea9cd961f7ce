"""Column expressions over vectors stored as ``array<double>``.

Squares are always added from left to right, here and in ``geometry``, so that a point on the very
edge of a ball is treated alike whichever route computes its distance.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    size,
    sqrt,
    zip_with,
)


def is_finite_vector(features: Column, dimension: int | None = None) -> Column:
    """Check that all values are non-null and finite and the size is ``dimension`` (nonzero if omitted); never null."""
    has_valid_size = (
        size(features) > 0 if dimension is None else size(features) == dimension
    )
    # array_contains is null for an array with a null element and no match, and NaN sorts above infinity.
    is_finite = (
        ~array_contains(features, inf)
        & (array_max(features) < inf)
        & (array_min(features) > -inf)
    )
    return coalesce(has_valid_size & is_finite, lit(False))


def weight_type(points: DataFrame) -> str:
    """Return the SQL type for summing weights: ``bigint`` if they are integers or absent, else ``double``."""
    dtype = (
        points.schema["weight"].dataType.simpleString()
        if "weight" in points.columns
        else "int"
    )
    return "bigint" if dtype.rstrip(">").endswith("int") else "double"


def get_weight_column(points: DataFrame) -> Column:
    """Return the ``weight`` column, defaulting to 1 if the column is missing."""
    return (
        (col("weight") if "weight" in points.columns else lit(1))
        .cast(weight_type(points))
        .alias("weight")
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors of equal length."""
    return _sum_of_squares(zip_with(left, right, lambda a, b: a - b))


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors of equal length."""
    return sqrt(squared_distance(left, right))


def unrolled_distance(left: str, right: str, dimension: int) -> Column:
    """Return ``distance`` for two named columns of small, known dimension, unrolled for Spark codegen."""
    diffs = [f"({left}[{axis}] - {right}[{axis}])" for axis in range(dimension)]
    return sqrt(expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def min_box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum distance between points of two axis-aligned boxes."""
    gap_above = zip_with(other_low, high, lambda a, b: a - b)
    gap_below = zip_with(low, other_high, lambda a, b: a - b)
    return sqrt(
        _sum_of_squares(
            zip_with(gap_above, gap_below, lambda a, b: greatest(a, b, lit(0.0)))
        )
    )


def max_box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the maximum distance between points of two axis-aligned boxes."""
    return min_box_distance(high, low, other_high, other_low)


def reduce_per_axis(
    vectors: Column | str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce an array of vectors element-wise to one vector; ``combine`` must skip nulls."""
    empty_vector = array().cast("array<double>")
    return aggregate(
        vectors,
        empty_vector,
        lambda acc, vector: zip_with(acc, vector, lambda a, b: combine(a, b)),
    )


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value * value)
