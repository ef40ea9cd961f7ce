"""Test helpers for building inputs and comparing results."""

import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from tallypoint.runtime import files
from tallypoint.runtime.workspace import create_local_table
from tallypoint.sources.tables import SCHEMAS, table_path


def run_sql(statement, data_dir):
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views, and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = table_path(data_dir, table_name)
            parquet_glob = f"{path}/*.parquet" if Path(path).is_dir() else path
            if Path(path).exists():
                connection.sql(
                    f"create view {table_name} as select * from read_parquet('{parquet_glob}')"
                )
        return connection.sql(statement).to_arrow_table()


def make_points_df(spark, vectors, weights=None):
    """Create a DataFrame of optionally weighted points, with IDs assigned from 0 in input order."""
    rows = [
        (point_id, [float(value) for value in vector])
        for point_id, vector in enumerate(vectors)
    ]
    if weights is None:
        return create_local_table(
            spark, rows, "point_id bigint, features array<double>"
        )
    cast_weight, weight_type = (
        (int, "bigint")
        if all(weight == int(weight) for weight in weights)
        else (float, "double")
    )
    weighted_rows = [(*row, cast_weight(weight)) for row, weight in zip(rows, weights)]
    return create_local_table(
        spark,
        weighted_rows,
        f"point_id bigint, features array<double>, weight {weight_type}",
    )


def collect_sorted_rows(table, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, optionally selecting only ``columns``."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*column_values),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match. Means use a tolerance because summation order is nondeterministic."""
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    exact_columns = [
        name for name in actual.column_names if not name.startswith("mean_")
    ]
    assert collect_sorted_rows(actual, *exact_columns) == collect_sorted_rows(
        expected, *exact_columns
    )
    for name in set(actual.column_names) - set(exact_columns):
        for (*_, actual_mean), (*_, expected_mean) in zip(
            collect_sorted_rows(actual, *exact_columns, name),
            collect_sorted_rows(expected, *exact_columns, name),
        ):
            assert actual_mean == expected_mean or math.isclose(
                actual_mean, expected_mean, rel_tol=1e-9
            )


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the shuffle bytes written by its jobs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before


def read_text_folder(path):
    """Concatenate the part files of a Spark text output directory in filename order."""
    return "".join(
        part_file.read_text(encoding="utf-8")
        for part_file in sorted(Path(path).glob("part-*"))
    )


@contextmanager
def stop_at_commit(after=0, completed=False, expected=InterruptedError):
    """Allow ``after`` table store commits, then inject a failure just before the next one (or just after it, if ``completed``)."""
    original_write_note = files.write_note
    commit_counter = itertools.count()

    def write_with_failure(*args):
        should_fail = next(commit_counter) >= after
        if completed or not should_fail:
            original_write_note(*args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(files, "write_note", write_with_failure), pytest.raises(
        expected, match="stopped by the test"
    ):
        yield


def _type_name(dtype):
    return f"list of {dtype.value_type}" if hasattr(dtype, "value_type") else str(dtype)
