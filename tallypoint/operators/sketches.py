"""Popularity and frequency estimates in bounded memory, using Spark's built-in sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tallypoint.errors import InvalidArgument
from tallypoint.operators.popularity import filter_product_purchases

# A theta sketch keeps the 2**13 smallest buyer hashes. It is exact up to that many buyers and has about
# 1.1% relative error above that. It depends only on the set of buyers, not on row order or duplicates.
SKETCH_BITS = 13


def buyer_sketches(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one mergeable ``sketch`` of buyers per product within each ``by`` group."""
    # Hash the ids first: sketches ignore null and empty strings, which count as buyers here.
    sketch = theta_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return (
        filter_product_purchases(transactions)
        .groupBy("product_id", *by)
        .agg(sketch.alias("sketch"))
    )


def merge_sketches() -> Column:
    """Return an aggregate that unions the ``sketch`` column; a buyer in several sketches counts once."""
    return theta_union_agg("sketch", SKETCH_BITS).alias("sketch")


def popularity_estimate() -> Column:
    """Estimate the number of distinct buyers from the ``sketch`` column."""
    return theta_sketch_estimate("sketch").alias("popularity_estimate")


def find_frequent_products(
    transactions: DataFrame, share: float, error: float
) -> DataFrame:
    """Return all products that appear in at least ``share`` of the purchase rows, and none below ``share - error``.

    A single pass builds a frequent-items sketch whose size depends only on ``error``. Using ``8 / error``
    counters keeps the error of every estimated share below ``error / 2``.
    """
    if not 0 < error < share <= 1:
        raise InvalidArgument(
            f"expected 0 < error < share <= 1, got error {error} and share {share}"
        )
    top_k = math.ceil(1 / (share - error))
    num_counters = math.ceil(8 / error)
    summary = filter_product_purchases(transactions).agg(
        expr(f"approx_top_k(product_id, {top_k}, {max(top_k, num_counters)}) as items"),
        count("*").alias("total_rows"),
    )
    estimates = summary.selectExpr(
        "inline(items) as (product_id, rows_estimate)", "total_rows"
    )
    return estimates.filter(
        col("rows_estimate") >= (share - error / 2) * col("total_rows")
    )
