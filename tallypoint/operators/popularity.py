"""Product popularity: the number of distinct buyers of each product.

Strings are compared exactly. All rows with a null customer id count as one buyer, and all rows with
an empty one as another. A return never cancels a purchase.

Every count first deduplicates product-customer pairs, which shuffles by the pair, and then sums
partial counts. This avoids task skew even if one product or customer appears in a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    format_string,
    lit,
    sequence,
    struct,
    when,
)

from tallypoint.errors import validate_integer
from tallypoint.functions.shards import hash_shard
from tallypoint.operators.ranking import top_n_per_group, with_row_number
from tallypoint.runtime.workspace import CountedFrame, materialize

ALL_COUNTRIES = "all"

# Report format strings for a product and its popularity.
INLINE_STYLE = "Product %s Popularity %d; "
LINE_STYLE = "Product: %s, popularity: %d"


def is_purchase(country: str | None = None) -> Column:
    """Return a predicate for a positive quantity in ``country``; None and ``'all'`` match any country."""
    is_positive = col("quantity") > 0
    return (
        is_positive
        if country in (None, ALL_COUNTRIES)
        else is_positive & (col("country") == country)
    )


def filter_product_purchases(
    transactions: DataFrame, country: str | None = None
) -> DataFrame:
    """Filter to purchases with a non-null ``product_id``. Also supports streaming DataFrames."""
    return transactions.filter(is_purchase(country) & col("product_id").isNotNull())


def get_distinct_buyer_pairs(
    transactions: DataFrame, country: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``product_id, customer_id`` purchase pairs within each ``by`` group."""
    return (
        filter_product_purchases(transactions, country)
        .select(*by, "product_id", "customer_id")
        .distinct()
    )


def count_buyers(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate already deduplicated pairs into ``product_id, popularity``."""
    return pairs.groupBy(*by, "product_id").agg(count("*").alias("popularity"))


def popularity(
    transactions: DataFrame, country: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``product_id, popularity`` within each ``by`` group."""
    return count_buyers(get_distinct_buyer_pairs(transactions, country, by), by)


def get_top_products(
    counts: DataFrame, length: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``length`` most popular products with their ``position``, breaking ties by lowest id."""
    ranked = top_n_per_group(
        counts, by, [desc("popularity"), "product_id"], validate_integer("H", length, 1)
    )
    return ranked.select(*by, col("position").cast("int"), "product_id", "popularity")


def list_products_by_id(counts: DataFrame) -> DataFrame:
    """Return every product with its ``position`` in lexicographic id order, where '10' precedes '9'."""
    return with_row_number(counts, [], ["product_id"]).select(
        "product_id", "position", "popularity"
    )


def format_popularity(style: str) -> Column:
    """Format a product and its popularity using ``INLINE_STYLE`` or ``LINE_STYLE``."""
    return format_string(style, "product_id", "popularity")


def count_purchases(transactions: DataFrame) -> DataFrame:
    """Count each product's ``purchase_rows`` and ``repeat_rows`` (purchase rows minus distinct buyers)."""
    per_buyer = (
        filter_product_purchases(transactions)
        .groupBy("product_id", "customer_id")
        .agg(count("*").alias("rows"))
    )
    return per_buyer.groupBy("product_id").agg(
        F.sum("rows").alias("purchase_rows"),
        (F.sum("rows") - count("*")).alias("repeat_rows"),
    )


def compute_net_popularity(transactions: DataFrame) -> DataFrame:
    """Compute each product's ``popularity`` and ``net_popularity`` (buyers with a positive net quantity)."""
    per_buyer = (
        transactions.filter("product_id is not null and quantity is not null")
        .groupBy("product_id", "customer_id")
        .agg(
            expr("max(quantity) > 0 as bought"),
            expr("sum(cast(quantity as decimal(28, 0))) > 0 as kept"),
        )
    )
    return (
        per_buyer.filter("bought")
        .groupBy("product_id")
        .agg(count("*").alias("popularity"), count_if("kept").alias("net_popularity"))
    )


def compute_purchase_funnel(transactions: DataFrame) -> DataFrame:
    """Count rows, purchases and distinct pairs per country, plus a grand total row flagged ``is_total``."""
    is_product_purchase = is_purchase() & col("product_id").isNotNull()
    pair = when(is_product_purchase, struct("product_id", "customer_id")).alias("pair")
    per_pair = transactions.groupBy("country", pair).agg(
        count("*").alias("rows"), count_if(is_purchase()).alias("purchases")
    )
    count_exprs = [
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        coalesce(F.sum("purchases"), lit(0)).alias("positive_rows"),
    ]
    per_country = per_pair.groupBy("country").agg(
        *count_exprs, count("pair").alias("pair_count")
    )
    total = per_pair.agg(*count_exprs, count_distinct("pair").alias("pair_count"))
    return per_country.selectExpr("false as is_total", "*").union(
        total.selectExpr("true", "cast(null as string)", "*")
    )


def shard_buyer_pairs(transactions: DataFrame, num_shards: int) -> DataFrame:
    """Return the distinct pairs with a ``shard`` hashed from the buyer, so each pair is in exactly one shard."""
    return get_distinct_buyer_pairs(transactions).withColumn(
        "shard", hash_shard("customer_id", validate_integer("K", num_shards, 1))
    )


def compute_sharded_popularity(transactions: DataFrame, num_shards: int) -> DataFrame:
    """Count each product's ``shard_buyers`` in every shard, including zeros; they sum to ``popularity``."""
    per_product = (
        count_buyers(shard_buyer_pairs(transactions, num_shards), by=["shard"])
        .groupBy("product_id")
        .agg(
            expr("map_from_entries(collect_list((shard, popularity))) as parts"),
            expr("sum(popularity) as total"),
        )
    )
    return per_product.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    ).selectExpr(
        "product_id",
        "shard",
        "coalesce(parts[shard], 0L) as shard_buyers",
        "total as popularity",
    )


def compute_country_shares(transactions: DataFrame) -> DataFrame:
    """Compute ``popularity`` per country and product, with its share of that country's buyers and of all buyers."""
    purchases = filter_product_purchases(transactions.filter("country is not null"))
    buyers = materialize(purchases.select("country", "customer_id").distinct())
    per_country = CountedFrame.of(
        buyers.groupBy("country").agg(count("*").alias("country_buyers"))
    )
    total_buyers = buyers.select("customer_id").distinct().agg(count("*")).scalar()
    overall_popularity = popularity(purchases).withColumnRenamed(
        "popularity", "overall"
    )
    return (
        popularity(purchases, by=["country"])
        .join(per_country.for_join(), "country")
        .join(overall_popularity, "product_id")
        .select(
            "country",
            "product_id",
            "popularity",
            (col("popularity") / col("country_buyers")).alias("buyer_share"),
            (col("overall") / total_buyers).alias("overall_share"),
        )
    )
