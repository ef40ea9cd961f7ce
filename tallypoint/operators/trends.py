"""Product popularity over time, based on ``sold_at``. Rows with a null ``sold_at`` are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, unix_date

from tallypoint.errors import validate_integer
from tallypoint.functions.dates import month_start, week_start
from tallypoint.operators.popularity import (
    count_buyers,
    get_top_products,
    popularity,
    filter_product_purchases,
)
from tallypoint.runtime.workspace import CountedFrame, materialize


def rank_monthly_top_products(transactions: DataFrame, length: int) -> DataFrame:
    """Return each month's top products, with their rank among all products in the previous month.

    The previous rank is computed as one plus the number of higher-ranked products in that month,
    which avoids sorting a month's full catalog.
    """
    dated = transactions.filter("sold_at is not null").withColumn(
        "month_start", month_start("sold_at")
    )
    counts = materialize(popularity(dated, by=["month_start"]))
    top_products = CountedFrame.of(get_top_products(counts, length, by=["month_start"]))

    prev_counts = counts.selectExpr(
        "add_months(month_start, 1) as month_start",
        "product_id",
        "popularity as earlier",
    )
    matched_counts = CountedFrame(
        prev_counts.join(
            top_products.for_join(), ["month_start", "product_id"], "left_semi"
        ),
        top_products.rows,
    )
    prev_ranks = (
        prev_counts.toDF("month_start", "rival_id", "rival")
        .join(matched_counts.for_join(), "month_start")
        .filter("rival > earlier or (rival = earlier and rival_id <= product_id)")
        .groupBy("month_start", "product_id")
        .agg(count("*").alias("previous_position"))
    )
    return top_products.frame.join(
        prev_ranks, ["month_start", "product_id"], "left"
    ).select(*top_products.frame.columns, "previous_position")


def compute_rolling_popularity(transactions: DataFrame, weeks: int) -> DataFrame:
    """Count distinct buyers per product in each rolling window of ``weeks`` weeks, keyed by its last Sunday.

    Purchases are shuffled once, by (product, customer). Each pair's windows are then exploded and counted.
    """
    last_offset = 7 * validate_integer("weeks", weeks, 1) - 1
    per_buyer = (
        filter_product_purchases(transactions.filter("sold_at is not null"))
        .groupBy("product_id", "customer_id")
        .agg(collect_set(unix_date(week_start("sold_at"))).alias("mondays"))
    )
    window_ends = f"array_distinct(flatten(transform(mondays, day -> sequence(day + 6, day + {last_offset}, 7))))"
    counts = count_buyers(
        per_buyer.selectExpr("product_id", f"explode({window_ends}) as sunday"),
        by=["sunday"],
    )
    return counts.selectExpr(
        "product_id", "date_from_unix_date(sunday) as window_end", "popularity"
    )
