"""Build popularity reports from raw purchase logs and publish product listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rtrim, sha1, struct, when

from tallypoint.errors import validate_integer
from tallypoint.operators.popularity import (
    INLINE_STYLE,
    LINE_STYLE,
    is_purchase,
    list_products_by_id,
    get_top_products,
    format_popularity,
)
from tallypoint.runtime.files import require_empty_output
from tallypoint.runtime.workspace import CountedFrame, create_local_table, materialize
from tallypoint.sources.store import TableStore
from tallypoint.sources.text import read_lines, raise_on_bad_lines, write_text
from tallypoint.sources.transactions import BAD_TRANSACTION_MESSAGE, parse_transactions

# Report header templates.
ROW_COUNT_LINE = "Number of rows = {}"
PAIR_COUNT_LINE = "Product-Customer Pairs = {}"
TOP_TITLE_LINE = "Top {} Products and their Popularities"


def run_popularity(
    spark: SparkSession,
    min_partitions: int | str,
    top_n: int | str,
    country: str,
    input_path: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Report the ``top_n`` most popular products for a country or ``'all'``; 0 lists every product.

    The log is parsed in at least ``min_partitions`` partitions, which does not affect the result. Bad
    lines from any country fail the run in strict mode; otherwise they go to ``output/quarantine``. Writes
    the report to ``output/report`` and returns its rows with ``input_rows`` and ``pair_count``.
    """
    min_partitions = validate_integer("K", min_partitions, 0)
    top_n = validate_integer("H", top_n, 0)
    require_empty_output(spark, output)
    lines = read_lines(spark, input_path, numbered=False)
    if lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    aggregated = materialize(_aggregate_parsed_log(parse_transactions(lines), country))

    bad_lines = aggregated.filter("bad_line is not null").select(
        "bad_line.*", col("rows").alias("copies")
    )
    if strict:
        raise_on_bad_lines(bad_lines, BAD_TRANSACTION_MESSAGE)
    bad_lines.write.parquet(f"{output}/quarantine")

    totals = aggregated.selectExpr(
        "sum(rows)", "sum(popularity) filter (where product_id is not null)"
    ).first()
    input_rows, pair_count = (total or 0 for total in totals)
    header_lines = [
        ROW_COUNT_LINE.format(input_rows),
        PAIR_COUNT_LINE.format(pair_count),
    ]
    if top_n:
        header_lines.append(TOP_TITLE_LINE.format(top_n))
    counts = aggregated.filter("product_id is not null").select(
        "product_id", "popularity"
    )
    products = get_top_products(counts, top_n) if top_n else list_products_by_id(counts)

    header = create_local_table(spark, [("\n".join(header_lines),)], "text string")
    write_text(
        header.union(products.select(format_popularity(INLINE_STYLE))),
        f"{output}/report",
    )
    return products.selectExpr(
        "*", f"{input_rows}L as input_rows", f"{pair_count}L as pair_count"
    )


def write_listing_formats(counts: DataFrame, output: str) -> DataFrame:
    """Write every product's popularity, in id order, to ``output/inline`` and ``output/lines``."""
    report = list_products_by_id(counts).select(
        "position",
        "product_id",
        format_popularity(INLINE_STYLE).alias("inline_text"),
        format_popularity(LINE_STYLE).alias("line_text"),
    )
    # Inline entries share a single line; the separator restores each entry's trimmed trailing space.
    write_text(report.select(rtrim("inline_text")), f"{output}/inline", separator=" ")
    write_text(report.select("line_text"), f"{output}/lines")
    return report


class CountryListings:
    """Published listings, partitioned by country so that each can be read or replaced independently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = TableStore(
            spark,
            root,
            keys={"editions": ["folder"]},
            partitioned_by={"listings": "folder"},
        )

    def publish(self, listings: DataFrame) -> None:
        """Replace the listing of each ``country`` in ``listings``, leaving other countries unchanged."""
        version = self._store.version() + 1
        # Hash the country so that empty values and those differing only in case or spaces get separate partitions.
        rows = materialize(
            listings.selectExpr("*", "sha1(country) as folder", f"{version} as edition")
        )
        partition_versions = rows.select("folder", "edition").distinct()
        self._store.update(
            version,
            listings=rows.hint("rebalance", "folder"),
            editions=partition_versions,
        )

    def read(self, country: str | None = None) -> DataFrame:
        """Read the current listings for all countries, or for one country using partition pruning."""
        rows = self._store.read("listings")
        if country is not None:
            rows = rows.filter(col("folder") == sha1(lit(country)))
        current_versions = CountedFrame.of(self._store.read("editions")).for_join()
        return rows.join(current_versions, ["folder", "edition"], "left_semi").drop(
            "folder", "edition"
        )


def _aggregate_parsed_log(parsed: DataFrame, country: str) -> DataFrame:
    """Aggregate the log in a single pass into one row per product, one per bad line and one for all other lines."""
    purchase_filter = is_purchase(country)
    per_pair = parsed.groupBy(
        when(purchase_filter, col("product_id")).alias("product_id"),
        when(purchase_filter, col("customer_id")).alias("customer_id"),
        when(~col("is_valid"), struct("line_id", "file_name", "line")).alias(
            "bad_line"
        ),
    ).agg(count("*").alias("rows"))
    return per_pair.groupBy("product_id", "bad_line").agg(
        count("*").alias("popularity"), F.sum("rows").alias("rows")
    )
