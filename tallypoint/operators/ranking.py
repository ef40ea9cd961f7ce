"""Row numbers, top-N and prefix sums that avoid sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallypoint.runtime.limits import limit
from tallypoint.runtime.workspace import materialize

Order = Sequence[Column | str]

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


def top_n_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    count: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Without keys, the table is treated as one group and returned sorted. For a small ``count``, Spark
    applies the limit within each input partition before the shuffle. It only does so up to a threshold,
    so larger counts use a range-partitioned sort. Without keys, that sort receives only the top rows
    of each partition.
    """
    if count > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        if not keys and count <= limit(frame.sparkSession, "group_rows"):
            frame = _top_n_per_partition(frame, order_by, count)
        return with_row_number(frame, keys, order_by, name).filter(col(name) <= count)
    if not keys:
        frame = frame.orderBy(*order_by).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn(name, row_number).filter(col(name) <= count)


def with_row_number(
    frame: DataFrame, keys: Sequence[str], order_by: Order, name: str = "position"
) -> DataFrame:
    """Number each group's rows consecutively from 1. Without keys, the table is one group and is returned sorted."""
    partitioned = _range_partition_and_sort(frame, keys, order_by)
    if keys:
        with_offsets = _with_offsets(partitioned, keys, lit(1))
        row_number = col("_before") + col("_row") - col("_first_row") + 1
        return with_offsets.select(*frame.columns, row_number.alias(name))

    # Only one row per partition is collected to the driver, regardless of table size.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition: start - first_row
        for (partition, first_row, _), start in zip(partition_stats, start_positions)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        *frame.columns, expr(f"_row + array({offsets_sql})[_range]").alias(name)
    )


def with_exclusive_prefix_sum(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    name: str,
    max_group_rows: float = math.inf,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of the group. ``order_by`` must have no ties.

    Uses a plain window if ``max_group_rows``, an upper bound on group size, is within the ``group_rows`` limit.
    """
    if max_group_rows <= limit(frame.sparkSession, "group_rows"):
        return frame.withColumn(
            name,
            F.sum(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
            - col(value_col),
        )
    with_offsets = _with_offsets(
        _range_partition_and_sort(frame, keys, order_by), keys, col(value_col)
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy("_range", *keys).orderBy("_row")
    ) - col(value_col)
    return with_offsets.select(
        *frame.columns, (col("_before") + local_prefix_sum).alias(name)
    )


def _top_n_per_partition(frame: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return each partition's first ``count`` rows, materialized so range boundary sampling does not recompute them."""
    numbered = frame.sortWithinPartitions(*order_by).withColumn(
        "_row", monotonically_increasing_id() % 2**_ROW_BITS
    )
    return materialize(numbered.filter(col("_row") < count).drop("_row"))


def _range_partition_and_sort(
    frame: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Sort globally and materialize the result, because range partition boundaries are nondeterministic."""
    ordered = frame.orderBy(*keys, *order_by)
    return materialize(
        ordered.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _with_offsets(
    partitioned: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Add each group's first row id in the partition and its sum of ``value`` over all preceding partitions."""
    partition_stats = partitioned.groupBy("_range", *keys).agg(
        F.min("_row").alias("_first_row"), F.sum(value).alias("_total")
    )
    offset = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_range")) - col(
        "_total"
    )
    return partitioned.join(
        partition_stats.withColumn("_before", offset), ["_range", *keys]
    )
