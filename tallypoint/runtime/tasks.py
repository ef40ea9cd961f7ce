"""Run a NumPy function on each bounded piece of a DataFrame, with Arrow in between.

A piece arrives as a dict of arrays, where a vector column is a matrix with one row per vector. The
function answers in the same form, and the piece's keys are repeated on every row of its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallypoint.runtime.limits import limit, get_shuffle_partitions

Columns = dict[str, Any]
# Work on packed rows may yield a long answer bit by bit.
TaskResult = Columns | Iterator[Columns]
Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

# The stand-in key of a table that is treated as a single group.
GLOBAL_GROUP_KEY = "_group"

_GROUP_START_COLUMN = "_opens_group"


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column as an array; equally long lists become the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy(zero_copy_only=False)
        return values.reshape(len(column), len(values) // max(len(column), 1))
    return column.to_numpy(zero_copy_only=False)


def to_columns(rows: pa.Table | pa.RecordBatch) -> Columns:
    """Every column of an Arrow table through ``to_numpy``."""
    return {name: to_numpy(rows[name]) for name in rows.column_names}


def to_arrow(values: Any, kind: pa.DataType) -> pa.Array:
    """The inverse of ``to_numpy``. Plain lists are accepted too, also of arrays that differ in length."""
    if not pa.types.is_list(kind) or pa.types.is_struct(kind.value_type):
        return pa.array(values, kind)
    if isinstance(values, np.ndarray):
        offsets = np.arange(len(values) + 1) * values.shape[1]
        inner = values.reshape(-1, *values.shape[2:])
    else:
        offsets = np.cumsum([0, *map(len, values)])
        inner = np.concatenate(values)
    return pa.ListArray.from_arrays(
        offsets, to_arrow(inner, kind.value_type), type=kind
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group, or without keys to the table. The caller must have bounded its size."""
    if not keys:
        return map_groups(
            frame.withColumn(GLOBAL_GROUP_KEY, lit(0)), [GLOBAL_GROUP_KEY], work, schema
        ).drop(GLOBAL_GROUP_KEY)
    result, layout = _build_result_schema(frame, keys, schema)

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        return _apply_as_table(layout, key, work, to_columns(rows.drop_columns(keys)))

    return _repartition_by_keys(frame, keys).groupBy(*keys).applyInArrow(run, result)


def map_small_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: str,
    work: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """``per_group`` for very many groups, which share their Arrow batches on the way to Python and back.

    A group's rows arrive sorted by ``order``, and ``work`` answers in plain lists.
    """
    result, layout = _build_result_schema(frame, keys, schema)
    fields = list(layout)[len(keys) :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, borders in _iter_complete_groups(batches):
            cells = rows.drop_columns([*keys, _GROUP_START_COLUMN])
            with np.errstate(over="ignore"):
                answers = [
                    work(to_columns(cells[start:end]))
                    for start, end in pairwise(borders)
                ]
            owners = np.repeat(
                borders[:-1], [len(answer[fields[0].name]) for answer in answers]
            )
            values = [
                pa.array(
                    [cell for answer in answers for cell in answer[field.name]],
                    field.type,
                )
                for field in fields
            ]
            yield pa.record_batch(
                [rows[key].take(owners) for key in keys] + values, schema=layout
            )

    opens = row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1
    return (
        _repartition_by_keys(frame, keys)
        .withColumn(_GROUP_START_COLUMN, opens)
        .sortWithinPartitions(*keys, order)
        .mapInArrow(run, result)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: Callable[[Columns, Columns], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the two groups of each key that both sides have. Groups must be bounded."""
    result, layout = _build_result_schema(left, keys, schema)

    def run(key: tuple, left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(left_rows) or not len(right_rows):
            return layout.empty_table()
        sides = [
            to_columns(rows.drop_columns(keys)) for rows in (left_rows, right_rows)
        ]
        return _apply_as_table(layout, key, work, *sides)

    # Fresh column identities keep the sides apart when both derive from the same table.
    right = right.toDF(*right.columns)
    groups = (
        _repartition_by_keys(left, keys)
        .groupBy(*keys)
        .cogroup(_repartition_by_keys(right, keys).groupBy(*keys))
    )
    return groups.applyInArrow(run, result)


def map_packed_rows(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[Columns], TaskResult],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each row of a table whose rows hold arrays of points. Nothing is shuffled."""
    result, layout = _build_result_schema(frame, keys, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, cells in _iter_packed_rows(batches, keys):
            yield from _apply_as_batches(layout, key, work, cells)

    return frame.mapInArrow(run, result)


def map_packed_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: str,
    work: Callable[[Iterator[Columns]], TaskResult],
    schema: str,
) -> DataFrame:
    """Stream each group of packed rows through ``work``, by ``order`` with null first. A group may be of any size."""
    result, layout = _build_result_schema(frame, keys, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(_iter_packed_rows(batches, keys), lambda row: row[0]):
            yield from _apply_as_batches(
                layout, key, work, (cells for _, cells in rows)
            )

    return (
        _repartition_by_keys(frame, keys)
        .sortWithinPartitions(*keys, order)
        .mapInArrow(run, result)
    )


def map_chunks(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each key's rows within bounded chunks of a partition. Nothing is shuffled."""
    result, layout = _build_result_schema(frame, keys, schema)
    chunk_rows = limit(frame.sparkSession, "group_rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, chunk_batches(batches, chunk_rows)):
            for key, rows in _split_by_key(chunk, keys):
                yield from _apply_as_table(
                    layout, key, work, to_columns(rows.drop_columns(keys))
                ).to_batches()

    return frame.mapInArrow(run, result)


def chunk_batches(batches: Iterator[Batch], rows: int) -> Iterator[list[Batch]]:
    """Consecutive Arrow batches in lists of about ``rows`` rows."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield waiting
            waiting = []
    if any(map(len, waiting)):
        yield waiting


def rebatch_columns(
    pieces: Iterator[Columns], names: Sequence[str], rows: int
) -> Iterator[Columns]:
    """The named arrays of consecutive pieces, joined into pieces of about ``rows`` rows."""
    pieces = iter(pieces)
    for first in pieces:
        waiting, size = [first], len(first[names[0]])
        while size < rows and (piece := next(pieces, None)):
            waiting.append(piece)
            size += len(piece[names[0]])
        yield {
            name: np.concatenate([piece[name] for piece in waiting]) for name in names
        }


def _split_by_key(
    chunk: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[list[pa.Scalar], pa.Table]]:
    if not keys:
        yield [], chunk
        return
    numbered = chunk.select(keys).append_column("row", pa.array(np.arange(len(chunk))))
    groups = numbered.group_by(list(keys), use_threads=False).aggregate(
        [("row", "list")]
    )
    chunk = chunk.combine_chunks()
    for group in range(len(groups)):
        yield [groups[key][group] for key in keys], chunk.take(
            groups["row_list"][group].values
        )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Sorted rows with the borders of their complete groups. A batch's last group waits for the next batch."""
    waiting = []
    for batch in filter(len, batches):
        (rows,) = pa.Table.from_batches([*waiting, batch]).combine_chunks().to_batches()
        borders = np.flatnonzero(to_numpy(rows[_GROUP_START_COLUMN])).tolist()
        if len(borders) > 1:
            yield rows, borders
        waiting = [rows[borders[-1] :]]
    for rows in waiting:
        yield rows, [0, len(rows)]


def _repartition_by_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def _build_result_schema(
    frame: DataFrame, keys: Sequence[str], schema: str
) -> tuple[StructType, pa.Schema]:
    key_fields = [StructField(key, frame.schema[key].dataType) for key in keys]
    result = StructType(key_fields + StructType.fromDDL(schema).fields)
    return result, to_arrow_schema(result)


def _iter_packed_rows(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[pa.Scalar], Columns]]:
    for batch in batches:
        names = [name for name in batch.schema.names if name not in keys]
        for row in range(len(batch)):
            yield [batch[key][row] for key in keys], {
                name: _unpack_scalar(batch[name][row]) for name in names
            }


def _unpack_scalar(cell: pa.Scalar) -> Any:
    return (
        to_numpy(cell.values)
        if isinstance(cell, pa.ListScalar) and cell.is_valid
        else cell.as_py()
    )


def _apply_as_table(
    layout: pa.Schema,
    key: Sequence[pa.Scalar],
    work: Callable[..., Columns],
    *pieces: Columns,
) -> pa.Table:
    with np.errstate(over="ignore"):
        return _build_result_table(layout, key, work(*pieces))


def _apply_as_batches(
    layout: pa.Schema, key: Sequence[pa.Scalar], work: Callable, piece: Any
) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        answer = work(piece)
        for bit in [answer] if isinstance(answer, dict) else answer:
            yield from _build_result_table(layout, key, bit).to_batches()


def _build_result_table(
    layout: pa.Schema, key: Sequence[pa.Scalar], answer: Columns
) -> pa.Table:
    values = [
        to_arrow(answer[field.name], field.type) for field in list(layout)[len(key) :]
    ]
    repeated = [pa.repeat(part, len(values[0])) for part in key]
    return pa.Table.from_arrays(repeated + values, schema=layout)
