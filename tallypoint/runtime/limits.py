"""Size limits at which operators switch strategy.

A limit never changes an exact result: inputs that exceed it fall back to a distributed strategy. Each
limit can be set on the session as ``spark.tallypoint.<name>``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CONFIG_PREFIX = "spark.tallypoint."

DEFAULT_LIMITS = {
    # Maximum number of rows to broadcast or collect.
    "broadcast_rows": 100_000,
    # Maximum total size in bytes of the broadcast or collected rows.
    "broadcast_bytes": 64 * 2**20,
    # Maximum number of center coordinates to inline in a column expression.
    "inline_coordinates": 96,
    # Maximum rows of one group that a single task processes for linear-time work.
    "group_rows": 250_000,
    # Maximum points of one problem that a single task processes for superlinear work.
    "solver_rows": 32_768,
    # Points per tile, the unit in which larger problems are distributed across tasks.
    "tile_rows": 8_192,
    # Maximum rows of one grid bucket per join key in a radius join.
    "bucket_rows": 8_192,
    # Maximum rows of one basket or point set per join key in a self-join.
    "block_rows": 512,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for the named limit, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(CONFIG_PREFIX + name, str(DEFAULT_LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which must not be coalesced based on input size.

    Uses ``spark.sql.shuffle.partitions`` if it is set explicitly, and otherwise one partition per core.
    """
    if configured_partitions := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured_partitions)
    sc = spark.sparkContext
    # A cluster that is still starting up reports only the cores registered so far, so enforce a minimum.
    min_partitions = (
        1
        if sc.master.startswith("local")
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(sc.defaultParallelism, min_partitions)
