"""Repeatable ways to deal rows to shards.

A shard is a column, never a physical partition, so results do not depend on the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def hash_shard(key: Column | str, shards: Column | int, *seed: Column) -> Column:
    """An even spread whatever pattern the keys follow; a null key is a key like any other."""
    return pmod(xxhash64(*seed, key), lit(shards)).cast("int")


def modulo_shard(key: Column | str, shards: Column | int) -> Column:
    """The non-negative remainder of an integer key, which any other tool can reproduce."""
    return pmod(key, lit(shards)).cast("int")


def balanced_shard_count(points: int, coreset_size: int) -> int:
    """The shard count at which one shard and the union of all coresets are equally large."""
    return max(1, math.ceil(math.sqrt(points / coreset_size)))
