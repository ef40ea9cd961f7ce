"""Streaming jobs that maintain popularity tables from log lines or purchases.

Each buyer is counted once regardless of how far apart their rows arrive, so these jobs set no
watermark. State holds one entry per distinct pair and is distributed by Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallypoint.errors import validate_integer
from tallypoint.functions.dates import week_start
from tallypoint.operators.popularity import (
    count_buyers,
    get_top_products,
    filter_product_purchases,
)
from tallypoint.operators.skew import deduplicate_stream
from tallypoint.runtime.workspace import materialize
from tallypoint.sources.transactions import get_bad_transactions, parse_transactions
from tallypoint.streaming.runner import StreamJob, Tables


def track_popularity(
    lines: DataFrame, root: str, interval: str | None = None
) -> StreamJob:
    """Upsert changed products into ``popularity`` as log lines arrive; malformed lines go to ``quarantine``."""
    parsed = parse_transactions(lines)
    job = StreamJob(
        lines.sparkSession, root, interval, keys={"popularity": ["product_id"]}
    )
    job.update(
        _compute_running_popularity(filter_product_purchases(parsed)),
        lambda updates: {"popularity": updates},
    )
    return job.side_output("quarantine", get_bad_transactions(parsed))


def track_first_purchases(
    transactions: DataFrame, root: str, interval: str | None = None
) -> StreamJob:
    """Upsert ``first_sold_at`` per product and customer into ``first_purchases``, correcting it for late data."""
    key_columns = ["product_id", "customer_id"]
    first_purchases = (
        filter_product_purchases(transactions)
        .groupBy(*key_columns)
        .agg(F.min("sold_at").alias("first_sold_at"))
    )
    job = StreamJob(
        transactions.sparkSession, root, interval, keys={"first_purchases": key_columns}
    )
    return job.update(first_purchases, lambda updates: {"first_purchases": updates})


def track_weekly_top_products(
    transactions: DataFrame,
    root: str,
    length: int,
    max_delay_hours: int,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each week's top products in ``weekly_leaders``, updating them when late rows arrive.

    A purchase goes to ``set_aside`` if it has no sale timestamp or was loaded more than
    ``max_delay_hours`` after the sale. This check depends only on the row itself, so unlike a
    watermark it produces the same rankings regardless of arrival order.
    """
    purchases = filter_product_purchases(transactions)
    hours = validate_integer("max_delay_hours", max_delay_hours, 0)
    is_on_time = expr(f"coalesce(loaded_at <= sold_at + interval {hours} hours, false)")
    counts = _compute_running_popularity(
        purchases.filter(is_on_time).withColumn("week_start", week_start("sold_at")),
        "week_start",
    )
    job = StreamJob(
        transactions.sparkSession,
        root,
        interval,
        keys={"weekly_leaders": ["week_start", "position"]},
    )

    def update_rankings(updates: DataFrame) -> Tables:
        # Counts never decrease, so a week's new top N comes from its previous top N and the top N updated products.
        top_updates = materialize(
            get_top_products(updates, length, by=["week_start"]).drop("position")
        )
        candidates = job.with_earlier("weekly_leaders", top_updates).join(
            top_updates, "week_start", "left_semi"
        )
        latest_counts = candidates.groupBy("week_start", "product_id").agg(
            F.max("popularity").alias("popularity")
        )
        return {
            "weekly_leaders": get_top_products(latest_counts, length, by=["week_start"])
        }

    return job.update(counts, update_rankings).side_output(
        "set_aside", purchases.filter(~is_on_time)
    )


def _compute_running_popularity(purchases: DataFrame, *group_columns: str) -> DataFrame:
    return count_buyers(
        deduplicate_stream(
            purchases.select(*group_columns, "product_id", "customer_id")
        ),
        group_columns,
    )
