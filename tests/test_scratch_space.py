"""Check that operators are exact on dense inputs, with shuffle size and memory usage proportional to input size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallypoint.functions import geometry
from tallypoint.operators import baskets, kcenter, space
from tests import brute_force
from tests.brute_force import distances
from tests.support import make_points_df, collect_sorted_rows, measure_shuffle_bytes


@pytest.fixture
def cloud():
    """Return a dense seven-dimensional point cloud with a few outliers."""
    rng = np.random.default_rng(5)
    return np.vstack([rng.normal(3, 0.4, (3_000, 7)), rng.uniform(-900, 900, (4, 7))])


def test_ball_members_do_not_shuffle_whole_tiles(spark, limits, cloud):
    limits(tile_rows=256)
    points_df = make_points_df(spark, cloud)
    dist_matrix = distances(cloud, cloud)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            space.find_vector_ball_members(points_df, None, 0.3)
        ),
    )
    assert actual == [
        (center, point, dist_matrix[center, point])
        for center, point in np.argwhere(dist_matrix <= 0.3)
    ]
    assert cloud.nbytes < shuffle_bytes < 20 * cloud.nbytes


def test_ball_pair_batch_size_is_bounded_for_duplicate_points():
    points = np.ones((1_500, 3))
    batch_sizes = [
        len(probes) for probes, _, _ in geometry.ball_pair_batches(points, points, 0.5)
    ]
    assert sum(batch_sizes) == 1_500**2 and max(batch_sizes) <= 2**17


def test_ball_weights_do_not_shuffle_whole_tiles(spark, limits, cloud):
    limits(tile_rows=64)
    weights = np.arange(len(cloud)) % 5 / 4
    points_df = make_points_df(spark, cloud, weights)
    expected = (distances(cloud, cloud) <= 0.25) @ weights
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            space.compute_vector_ball_weights(points_df, 0.25),
            "point_id",
            "ball_weight",
        ),
    )
    assert actual == list(enumerate(expected))
    assert cloud.nbytes < shuffle_bytes < 25 * cloud.nbytes


def test_tiled_radius_search_does_not_shuffle_all_points_per_center(spark, limits):
    limits(solver_rows=800, tile_rows=128)
    rng = np.random.default_rng(5)
    cluster_means = np.repeat(rng.uniform(-900, 900, (3, 7)), 3, axis=0) + rng.normal(
        0, 6, (9, 7)
    )
    features = cluster_means[rng.integers(0, 9, 1_500)] + rng.normal(0, 0.4, (1_500, 7))
    points_df = make_points_df(spark, features)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: kcenter.radius_search(points_df, [], 3, 12).first()
    )
    center_ids, num_guesses = brute_force.radius_search(
        features, np.ones(len(features)), 3, 12
    )
    assert ([center.point_id for center in actual.centers], actual.guess) == (
        list(center_ids),
        num_guesses,
    )
    assert features.nbytes < shuffle_bytes < 60 * features.nbytes


@pytest.mark.parametrize("products", [1, 500])
def test_basket_pair_counting_peak_memory_is_under_twice_input_size(products):
    num_customers = 20_000
    basket_size = 100
    catalog_size = 2_000
    target_products = np.arange(num_customers) % products
    other_products = (
        products
        + (
            np.random.default_rng(5).integers(0, catalog_size, (num_customers, 1))
            + np.arange(basket_size)
        )
        % catalog_size
    )
    basket_codes = (
        np.column_stack([target_products, other_products])
        << baskets.MAX_OVERSIZED_BASKETS
    )
    customer_ids = pa.array(np.arange(num_customers)).cast(pa.string())
    purchases_table = pa.table(
        {"customer_id": customer_ids, "code": basket_codes[:, 0]}
    )
    baskets_table = pa.table(
        {"customer_id": customer_ids, "basket": list(basket_codes)}
    )

    tracemalloc.start()
    counts = baskets._count_basket_pairs(
        purchases_table, baskets_table, basket_codes.size, 1
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    cooccurrences = [
        np.bincount(other_products[target_products == product].ravel())
        for product in range(products)
    ]
    code_stride = 1 << baskets.MAX_OVERSIZED_BASKETS
    assert collect_sorted_rows(counts) == [
        (code_stride * product, code_stride * row.argmax(), row.max())
        for product, row in enumerate(cooccurrences)
    ]
    assert peak_bytes < 2 * basket_codes.nbytes
