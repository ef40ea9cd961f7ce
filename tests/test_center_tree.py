"""Test nearest-center search with too many centers to broadcast, covering ties, edge cases and shuffle volume."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallypoint.operators.nearest import CenterIndex
from tallypoint.runtime.workspace import create_local_table
from tests.brute_force import distances
from tests.support import make_points_df, collect_sorted_rows, measure_shuffle_bytes

POINT_SCHEMA = "point_id bigint, features array<double>"


def build_center_index(spark, centers):
    return CenterIndex(make_points_df(spark, centers).toDF("center_id", "features"))


def test_most_points_are_shuffled_once(spark, limits):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40_000, 2))
    centers = rng.normal(size=(4_000, 2))
    limits(broadcast_rows=500, tile_rows=1_024)
    points_df = make_points_df(spark, vectors)
    index = build_center_index(spark, centers)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(index.assign(points_df), "point_id", "center_id"),
    )
    nearest_center_ids = np.concatenate(
        [distances(chunk, centers).argmin(axis=1) for chunk in np.split(vectors, 400)]
    )
    assert actual == list(enumerate(nearest_center_ids))
    assert shuffle_bytes < 7 * vectors.nbytes


@pytest.mark.parametrize("broadcast_rows", [10, 200])
def test_matches_brute_force_on_cross_tile_ties_outliers_and_skew(
    spark, limits, broadcast_rows
):
    rng = np.random.default_rng(5)
    centers = 2 * rng.integers(-15, 15, size=(1_500, 2))
    vectors = np.vstack(
        [rng.integers(-40, 40, size=(1_600, 2)), np.ones((400, 2)), [[1e9, -1e9]]]
    )
    limits(broadcast_rows=broadcast_rows, tile_rows=64, group_rows=300)
    assigned_df = build_center_index(spark, centers).assign(
        make_points_df(spark, vectors), runner_up=True
    )
    distance_matrix = distances(vectors, centers)
    expected = [
        (point_id, list(vectors[point_id]), row.argmin(), *np.sort(row)[:2])
        for point_id, row in enumerate(distance_matrix)
    ]
    assert collect_sorted_rows(assigned_df) == expected


def test_handles_duplicate_ids_extra_columns_and_empty_input_and_rejects_null_ids(
    spark, limits
):
    limits(broadcast_rows=9, tile_rows=4)
    index = build_center_index(spark, [[10 * i, 0] for i in range(12)])
    rows = [(1, [11.0, 1.0])]
    expected_match = (1, 1, math.sqrt(2))

    def collect_matches(points_df, *extra_columns):
        return collect_sorted_rows(
            index.assign(points_df), "point_id", "center_id", "distance", *extra_columns
        )

    assert collect_matches(create_local_table(spark, [], POINT_SCHEMA)) == []
    assert collect_matches(create_local_table(spark, rows, POINT_SCHEMA)) == [
        expected_match
    ]
    assert collect_matches(
        create_local_table(spark, rows, POINT_SCHEMA).withColumn("fleet", lit("a")),
        "fleet",
    ) == [(*expected_match, "a")]
    # Rows with the same ID all get the closest match found for any of them.
    rows += [(1, [11.0, 1.0]), (2, [2.0, 0.0]), (2, [109.0, 0.0])]
    assert collect_matches(create_local_table(spark, rows, POINT_SCHEMA)) == [
        expected_match,
        expected_match,
        (2, 11, 1.0),
        (2, 11, 1.0),
    ]
    # A point with a null ID fails the job instead of being silently dropped.
    with pytest.raises(PythonException, match="converting to int64"):
        collect_matches(
            create_local_table(spark, [*rows, (None, [0.0, 0.0])], POINT_SCHEMA)
        )
