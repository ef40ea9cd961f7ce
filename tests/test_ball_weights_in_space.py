"""Test ball weights in any dimension for exact results on duplicate positions and edge cases, and for low shuffle volume."""

import numpy as np
import pytest

from tallypoint.operators.space import compute_vector_ball_weights
from tallypoint.runtime.limits import get_shuffle_partitions
from tallypoint.runtime.workspace import create_local_table
from tests.brute_force import distances
from tests.support import make_points_df, collect_sorted_rows, measure_shuffle_bytes


def test_vectors_are_shuffled_only_for_tiling_and_neighbor_search(spark):
    vectors = np.random.default_rng(5).normal(size=(3_000, 7))
    points_df = make_points_df(spark, vectors)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            compute_vector_ball_weights(points_df, 1.0), "point_id", "ball_weight"
        ),
    )
    assert actual == list(enumerate((distances(vectors, vectors) <= 1).sum(axis=1)))
    assert shuffle_bytes < 6 * vectors.nbytes


def test_totals_are_joined_back_using_all_shuffle_partitions(spark):
    weights_df = compute_vector_ball_weights(
        make_points_df(spark, np.arange(200).reshape(100, 2)), 1.0
    )
    assert weights_df.rdd.getNumPartitions() >= get_shuffle_partitions(spark)


@pytest.mark.usefixtures("many_partitions")
def test_matches_brute_force_on_skewed_duplicate_and_unique_positions(spark, limits):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 3, size=(400, 3))
    weights = rng.integers(0, 4, size=400)
    vectors[::5] = vectors[1]
    limits(bucket_rows=10, tile_rows=16)
    totals = (distances(vectors, vectors) <= 2) @ weights
    expected = [
        (point_id, total, total - weights[point_id], point_id == totals.argmax())
        for point_id, total in enumerate(totals)
    ]
    assert (
        collect_sorted_rows(
            compute_vector_ball_weights(make_points_df(spark, vectors, weights), 2.0)
        )
        == expected
    )


@pytest.mark.parametrize("bucket_rows", [1, 100])
def test_handles_signed_zeros_and_null_and_duplicate_ids(spark, limits, bucket_rows):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [-0.0, 1.0]), (None, [0.0, 1.0])]
    rows += [(3, [5.0, 5.0]), (3, [9.0, 9.0]), (4, [9.0, 9.5])]
    limits(bucket_rows=bucket_rows)
    points_df = create_local_table(
        spark, rows, "point_id bigint, features array<double>"
    )
    # An ID with two positions fans out: each of its rows gets the weights of both.
    ambiguous_rows = [(3, 1, 0, False)] * 2 + [(3, 2, 1, False)] * 2
    expected = [
        (None, 4, 3, None),
        (1, 4, 3, True),
        (1, 4, 3, True),
        (2, 4, 3, False),
        *ambiguous_rows,
        (4, 2, 1, False),
    ]
    assert collect_sorted_rows(compute_vector_ball_weights(points_df, 1.0)) == expected
