"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallypoint.errors import InvalidArgument
from tallypoint.runtime import files
from tallypoint.runtime.limits import limit

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()

# Rows may hold long arrays, so keep row groups small to limit reader memory use.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**24),
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InvalidArgument(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallypoint-")
    if not current_dir or not current_dir.startswith(
        files.qualify_path(spark, checkpoint_dir)
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


class StagedTable:
    """A DataFrame materialized as a removable Parquet table, for the state of iterative or long-running jobs.

    A checkpoint inherits its plan's size estimate, and estimates explode under iterative self-joins.
    A Parquet table has accurate size statistics. Upstream shuffle files are deleted right after the
    write, so a multi-step job only needs enough scratch space for its largest step.
    """

    def __init__(self, frame: DataFrame) -> None:
        spark = frame.sparkSession
        self._folder = files.OwnedFolder(spark, get_checkpoint_dir(spark), "state")
        with _shuffle_cleanup_enabled(spark):
            frame.write.options(**_PARQUET_OPTIONS).parquet(self._folder.path)
        self.frame = spark.read.schema(frame.schema).parquet(self._folder.path)

    def remove(self) -> None:
        self._folder.remove()

    def replace_with(self, frame: DataFrame) -> StagedTable:
        """Stage a DataFrame derived from this table, then remove this table."""
        replacement = StagedTable(frame)
        self.remove()
        return replacement


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it launches no Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def collect_if_small(frame: DataFrame) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it exceeds the broadcast row or byte limit.

    For rows over the per-row byte budget, the first pass fetches only their size.
    """
    max_rows, max_bytes = (
        limit(frame.sparkSession, name)
        for name in ("broadcast_rows", "broadcast_bytes")
    )
    masked_cols = [
        f"if(_bytes <= {max_bytes // max(max_rows, 1)}, `{name}`, null) as `{name}`"
        for name in frame.columns
    ]
    rows = frame.selectExpr("*", f"{_build_row_size_expr(frame)} as _bytes").selectExpr(
        *masked_cols, "_bytes"
    )
    rows = rows.limit(max_rows + 1).toArrow()
    if len(rows) > max_rows or pc.sum(rows["_bytes"], min_count=0).as_py() > max_bytes:
        return None
    is_complete = (pc.max(rows["_bytes"]).as_py() or 0) <= max_bytes // max(max_rows, 1)
    return rows.drop_columns("_bytes") if is_complete else frame.toArrow()


@dataclass(frozen=True)
class CountedFrame:
    """A DataFrame with its row count, or a guaranteed upper bound on it."""

    frame: DataFrame
    rows: int
    is_too_wide: bool = False

    @classmethod
    def of(cls, frame: DataFrame) -> CountedFrame:
        """Collect and count a DataFrame that is expected to be small, falling back to a checkpoint if it is large."""
        rows = collect_if_small(frame)
        if rows is None:
            return cls.stored(frame)
        return cls(frame.sparkSession.createDataFrame(rows, frame.schema), len(rows))

    @classmethod
    def stored(cls, frame: DataFrame) -> CountedFrame:
        """Checkpoint and count a DataFrame that is expected to be large."""
        checkpointed_df = materialize(frame)
        row_count, size_bytes = checkpointed_df.selectExpr(
            "count(*)", f"coalesce(sum({_build_row_size_expr(frame)}), 0)"
        ).first()
        return cls(
            checkpointed_df,
            row_count,
            size_bytes > limit(frame.sparkSession, "broadcast_bytes"),
        )

    @property
    def is_small(self) -> bool:
        return not self.is_too_wide and self.rows <= limit(
            self.frame.sparkSession, "broadcast_rows"
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def computed(self) -> DataFrame:
        """Return the DataFrame with its lineage truncated, for use as iteration state."""
        if not self.is_small:
            return StagedTable(self.frame).frame
        return self.frame.sparkSession.createDataFrame(
            self.frame.toArrow(), self.frame.schema
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion. Only the caller that enabled the setting resets it."""
    with _SETTING_LOCK:
        if was_disabled := spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def _build_row_size_expr(frame: DataFrame) -> str:
    return " + ".join(
        _bytes(f"`{field.name}`", field.dataType) for field in frame.schema
    )


def _bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    if "_item" not in (element_size := _bytes("_item", data_type.elementType)):
        return f"8L + coalesce(array_size({expr}), 0) * ({element_size})"
    return f"coalesce(aggregate({expr}, 8L, (_total, _item) -> _total + {element_size}), 8L)"
