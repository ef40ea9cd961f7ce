"""Release Python worker memory between tasks.

Spark reuses a worker for the lifetime of its executor, and allocators retain freed memory. Without an
explicit release, a worker stays at its peak memory usage and competes with the JVM for memory.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Release freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and release memory at the end of each task."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run, schema)
