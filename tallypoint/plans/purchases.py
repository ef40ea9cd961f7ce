"""Queries on the purchase history and the raw purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallypoint.jobs.incremental import MonthlySketches, PopularityTables
from tallypoint.jobs.ingest import load_transactions
from tallypoint.jobs.popularity import (
    CountryListings,
    run_popularity,
    write_listing_formats,
)
from tallypoint.jobs.requests import process_popularity_requests
from tallypoint.operators import audits, baskets, popularity, sketches, trends
from tallypoint.plans.inputs import NUM_BUYER_SHARDS, TOP_N
from tallypoint.runtime.workspace import new_scratch_path
from tallypoint.sources.tables import read_table, table_path, write_table

PURCHASE_FIELDS = ["product_id", "quantity", "customer_id", "country"]


def popularity_top_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a report of the United Kingdom's top five products by distinct buyers from the raw log."""
    log_path = table_path(folder, "purchase_log")
    return run_popularity(
        spark,
        NUM_BUYER_SHARDS,
        TOP_N,
        "United_Kingdom",
        log_path,
        new_scratch_path(spark, "top-report"),
    )


def popularity_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a report of all products bought in Italy from the raw log, ordered by product ID."""
    log_path = table_path(folder, "purchase_log")
    return run_popularity(
        spark,
        NUM_BUYER_SHARDS,
        0,
        "Italy",
        log_path,
        new_scratch_path(spark, "listing-report"),
    )


def popularity_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all popularity requests and process them in a single pass over the purchase history."""
    requests_df = read_table(spark, folder, "run_requests")
    purchases_df = _read_purchases(spark, folder)
    return process_popularity_requests(
        requests_df, purchases_df, new_scratch_path(spark, "popularity-requests")
    )


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log into a typed table and a quarantine table, and return every line with a validity flag."""
    store = load_transactions(
        read_table(spark, folder, "purchase_log"),
        new_scratch_path(spark, "transactions"),
    )
    valid_df = store.read("transactions").selectExpr(
        "line_id", "true as is_valid", *PURCHASE_FIELDS
    )
    quarantined_df = store.read("quarantine").selectExpr("line_id", "false as is_valid")
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def purchase_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the malformed, column-shifted and duplicate lines in each log file."""
    return audits.audit_purchase_log(read_table(spark, folder, "purchase_log"))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the unfiltered purchase history."""
    return _read_purchases(spark, folder).agg(count("*").alias("row_count"))


def positive_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows with a positive quantity across all countries."""
    return country_purchases(spark, folder, popularity.ALL_COUNTRIES)


def country_purchases(
    spark: SparkSession, folder: str, country: str | None = "Italy"
) -> DataFrame:
    """Return one country's rows with a positive quantity; ``'all'`` or None selects every country."""
    return (
        _read_purchases(spark, folder)
        .filter(popularity.is_purchase(country))
        .select("invoice_id", *PURCHASE_FIELDS)
    )


def purchase_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count input rows, purchases and distinct product-customer pairs, per country and overall."""
    return popularity.compute_purchase_funnel(_read_purchases(spark, folder))


def product_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct product-customer pairs to a table and return them."""
    return write_table(
        popularity.get_distinct_buyer_pairs(_read_purchases(spark, folder)),
        new_scratch_path(spark, "pairs"),
    )


def pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct product-customer pairs."""
    return popularity.get_distinct_buyer_pairs(_read_purchases(spark, folder)).agg(
        count("*").alias("pair_count")
    )


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct buyers of each product."""
    return popularity.popularity(_read_purchases(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five products with the most distinct buyers."""
    return popularity.get_top_products(product_popularity(spark, folder), TOP_N)


def popularity_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's popularity, with rows numbered in product ID order."""
    return popularity.list_products_by_id(product_popularity(spark, folder))


def popularity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the popularity listing in both text formats, each to a separate directory."""
    return write_listing_formats(
        product_popularity(spark, folder), new_scratch_path(spark, "listing-styles")
    )


def product_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and repeat purchases of each product."""
    return popularity.count_purchases(_read_purchases(spark, folder))


def shard_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the distinct pairs into four shards by buyer, so each shard can be processed independently."""
    return popularity.shard_buyer_pairs(
        _read_purchases(spark, folder), NUM_BUYER_SHARDS
    )


def shard_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's distinct buyers in each of four shards, along with the total across shards."""
    return popularity.compute_sharded_popularity(
        _read_purchases(spark, folder), NUM_BUYER_SHARDS
    )


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top five products by distinct buyers."""
    popularity_df = popularity.popularity(
        _read_purchases(spark, folder).filter("country is not null"), by=["country"]
    )
    return popularity.get_top_products(popularity_df, TOP_N, by=["country"])


def popularity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a listing per country, with each product's share of buyers in that country and overall."""
    listings = CountryListings(spark, new_scratch_path(spark, "country-listings"))
    listings.publish(popularity.compute_country_shares(_read_purchases(spark, folder)))
    return listings.read()


def popularity_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build popularity tables from the history, merge in the log, and compare each product before and after."""
    tables = PopularityTables(spark, new_scratch_path(spark, "popularity-tables"))
    tables.build(_read_purchases(spark, folder))
    before_df = tables.store.read("popularity").withColumnRenamed(
        "popularity", "popularity_before"
    )
    tables.merge(read_table(spark, folder, "purchase_log"))
    comparison_df = before_df.join(
        tables.store.read("popularity"), "product_id", "right"
    ).fillna(0, ["popularity_before"])
    return comparison_df.withColumn(
        "new_buyers", expr("popularity - popularity_before")
    )


def popularity_file_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Build popularity tables from the log, retract the 2024-01-07 files, and compare each product before and after."""
    tables = PopularityTables(spark, new_scratch_path(spark, "popularity-tables"))
    tables.merge(read_table(spark, folder, "purchase_log"))
    before_df = tables.store.read("popularity").withColumnRenamed(
        "popularity", "popularity_before"
    )
    tables.withdraw(col("file_name").contains("2024-01-07"))
    comparison_df = before_df.join(tables.store.read("popularity"), "product_id")
    return comparison_df.withColumn(
        "lost_buyers", expr("popularity_before - popularity")
    )


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top five products by distinct buyers, with their rank in the previous month."""
    return trends.rank_monthly_top_products(_read_purchases(spark, folder), TOP_N)


def rolling_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's distinct buyers over a rolling four-week window ending each Sunday."""
    return trends.compute_rolling_popularity(_read_purchases(spark, folder), weeks=4)


def popularity_net_of_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's buyers, both including and excluding those who returned every unit."""
    return popularity.compute_net_popularity(_read_purchases(spark, folder))


def shared_buyer_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top five co-purchased products, ranked by shared buyers."""
    return baskets.top_co_purchased_products(_read_purchases(spark, folder), TOP_N)


def greedy_buyer_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select ten products to cover as many distinct customers as possible."""
    return baskets.greedy_max_coverage(_read_purchases(spark, folder), picks=10)


def approx_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's distinct buyer count using one shuffle and bounded memory per product."""
    return sketches.buyer_sketches(_read_purchases(spark, folder)).select(
        "product_id", sketches.popularity_estimate()
    )


def popularity_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store a buyer sketch per product and month, then roll the sketches up into quarterly estimates."""
    monthly_sketches = MonthlySketches(spark, new_scratch_path(spark, "buyer-sketches"))
    monthly_sketches.add(_read_purchases(spark, folder))
    return monthly_sketches.by_quarter()


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which products appear in at least 0.5% of all purchase rows."""
    return sketches.find_frequent_products(
        _read_purchases(spark, folder), share=0.005, error=0.001
    )


def _read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")
