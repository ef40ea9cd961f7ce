"""Parse and validate job parameters from a table of raw, user-supplied argument lists.

Each parser filters to the requests for its job and adds a ``reason`` column with the validation
error, or null if the request is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, size, when

from tallypoint.functions.parsing import parse_count

POPULARITY_DIGITS = 9
CLUSTERING_DIGITS = 4


def popularity_requests(requests: DataFrame) -> DataFrame:
    """Parse the arguments ``[K, H, S]`` and return ``request_id, list_length, country, reason``."""
    num_partitions, list_length = (
        parse_count(get("arguments", index), POPULARITY_DIGITS) for index in range(2)
    )
    country = get("arguments", 2)
    reason = (
        _argument_count_reason("K, H and S")
        .when(num_partitions.isNull(), f"K must be 1 to {POPULARITY_DIGITS} digits")
        .when(list_length.isNull(), f"H must be 1 to {POPULARITY_DIGITS} digits")
        .when(country.isNull(), "S must be a country or 'all'")
    )
    return requests.filter("job_name = 'popularity'").select(
        "request_id",
        list_length.alias("list_length"),
        country.alias("country"),
        reason.alias("reason"),
    )


def two_round_requests(requests: DataFrame) -> DataFrame:
    """Parse the arguments ``[k, z, L]`` and return ``request_id, k, z, shards, reason``."""
    k, z, shards = (
        parse_count(get("arguments", index), CLUSTERING_DIGITS) for index in range(3)
    )
    reason = (
        _argument_count_reason("k, z and L")
        .when(
            k.isNull() | (k < 1),
            f"k must be 1 to {CLUSTERING_DIGITS} digits and at least 1",
        )
        .when(z.isNull(), f"z must be 1 to {CLUSTERING_DIGITS} digits")
        .when(
            shards.isNull() | (shards < 1),
            f"L must be 1 to {CLUSTERING_DIGITS} digits and at least 1",
        )
    )
    return requests.filter("job_name = 'two_round'").select(
        "request_id",
        k.alias("k"),
        z.alias("z"),
        shards.alias("shards"),
        reason.alias("reason"),
    )


def _argument_count_reason(arg_names: str) -> Column:
    return when(
        ~size("arguments").eqNullSafe(3), f"expected the three arguments {arg_names}"
    )
