"""Parse purchase log lines into typed transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, split, try_element_at, when

from tallypoint.functions.parsing import evaluate_once, parse_integer

# 1-based field indices in a log line. Customer and country are indexed from the end of the line,
# so an extra comma in a price does not shift them.
PRODUCT_FIELD_INDEX = 2
QUANTITY_FIELD_INDEX = 4
CUSTOMER_FIELD_INDEX = -2
COUNTRY_FIELD_INDEX = -1

TRANSACTION_SCHEMA = "line_id bigint, file_name string, product_id string, quantity bigint, customer_id string, country string"
BAD_TRANSACTION_MESSAGE = "has no integer quantity in its fourth field"


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Add ``is_valid, product_id, quantity, customer_id, country`` to a batch or streaming DataFrame of lines.

    Lines are split on every comma, with no quote handling or trimming. A line is valid if its quantity
    is an integer; otherwise all four parsed values are null.
    """

    def get_field(index: int) -> Column:
        return try_element_at("fields", lit(index))

    fields_df = lines.withColumn("fields", evaluate_once(split("line", ",")))
    fields_df = fields_df.withColumn(
        "quantity", evaluate_once(parse_integer(get_field(QUANTITY_FIELD_INDEX)))
    )
    is_valid = col("quantity").isNotNull()
    return fields_df.select(
        *lines.columns,
        is_valid.alias("is_valid"),
        when(is_valid, get_field(PRODUCT_FIELD_INDEX)).alias("product_id"),
        "quantity",
        when(is_valid, get_field(CUSTOMER_FIELD_INDEX)).alias("customer_id"),
        when(is_valid, get_field(COUNTRY_FIELD_INDEX)).alias("country"),
    )


def get_bad_transactions(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their raw text."""
    return parsed_df.filter(~col("is_valid")).select("line_id", "file_name", "line")
