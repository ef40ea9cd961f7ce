"""Write streams to a ``TableStore`` with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallypoint.errors import InvalidArgument
from tallypoint.sources.store import TableStore

Tables = dict[str, DataFrame]

# Compact appended and upserted tables after this many batches, so that reads merge only a few directories.
COMPACT_EVERY = 64


class StreamJob:
    """Manage a job's streaming queries and the tables they maintain under ``root``.

    With an ``interval`` such as ``'1 minute'``, the job runs until it is stopped. Without one, it
    processes the available data and exits. Restarting with the same root resumes from the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        keys: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.store = TableStore(spark, f"{root}/tables", keys)
        self._root = root
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []
        self._side_outputs: dict[str, StructType] = {}

    def update(
        self, stream: DataFrame, build_updates: Callable[[DataFrame], Tables]
    ) -> StreamJob:
        """For each batch of new or changed rows, append or upsert the tables returned by ``build_updates``."""

        def commit(batch: DataFrame, batch_id: int) -> None:
            self.store.update(batch_id, **build_updates(batch))
            if (batch_id + 1) % COMPACT_EVERY == 0:
                self.store.compact()

        return self._each_batch(stream, commit)

    def replace(
        self, stream: DataFrame, build_tables: Callable[[DataFrame], Tables]
    ) -> StreamJob:
        """For each batch, overwrite the stored tables with those returned by ``build_tables``."""
        return self._each_batch(
            stream,
            lambda batch, batch_id: self.store.replace(batch_id, **build_tables(batch)),
        )

    def side_output(self, name: str, stream: DataFrame) -> StreamJob:
        """Append a stream's rows to a separate table, such as a quarantine table."""
        self._side_outputs[name] = stream.schema
        return self._start(
            name,
            stream.writeStream.format("parquet").option("path", f"{self._root}/{name}"),
        )

    def with_earlier(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the matching columns of the stored table, if it exists."""
        return (
            rows.union(self.store.read(name).select(*rows.columns))
            if self.store.has(name)
            else rows
        )

    def wait(self) -> StreamJob:
        """Block until all queries terminate; if one fails, stop the others and raise its error."""
        active_queries = self._queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        for query in self._queries:
            query.stop()
        self.store.release()

    def read(self, name: str) -> DataFrame:
        """Return the current rows of one of the job's tables or side outputs."""
        if name in self._side_outputs:
            return self.store.spark.read.schema(self._side_outputs[name]).parquet(
                f"{self._root}/{name}"
            )
        return self.store.read(name)

    def _each_batch(
        self, stream: DataFrame, commit: Callable[[DataFrame, int], None]
    ) -> StreamJob:
        def commit_idempotently(batch: DataFrame, batch_id: int) -> None:
            last_committed_id = self.store.version()
            if batch_id == last_committed_id + 1:
                commit(batch, batch_id)
            elif batch_id == last_committed_id:
                # This replayed batch is already committed, but it must still be consumed to update Spark's state store.
                batch.write.format("noop").mode("append").save()
            else:
                raise InvalidArgument(
                    f"{self._root}: the tables are at batch {last_committed_id}, the stream at {batch_id}"
                )

        self.store.hold()
        return self._start(
            "tables",
            stream.writeStream.outputMode("update").foreachBatch(commit_idempotently),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamJob:
        writer = writer.option("checkpointLocation", f"{self._root}/progress/{name}")
        self._queries.append(writer.trigger(**self._trigger).start())
        return self
