"""Tests that task-local searches prune only candidates that brute force would also reject."""

from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallypoint.functions import geometry, greedy
from tests import brute_force

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")

COORDINATES = st.one_of(
    st.integers(-4, 4).map(lambda n: n / 10), st.sampled_from([-0.0, 1e-9, 3e8, -1e100])
)
RADII = st.sampled_from([0.0, 0.1, 0.2, 0.30000000000000004, 0.5, 1e9])


@st.composite
def two_point_sets(draw):
    dimension = draw(st.integers(1, 4))
    shapes = st.tuples(st.integers(1, 30), st.just(dimension))
    return [
        draw(arrays(float, shapes, elements=COORDINATES, fill=st.nothing()))
        for _ in range(2)
    ]


@pytest.fixture(autouse=True, scope="module")
def tiny_blocks():
    with mock.patch.multiple(geometry, BLOCK_ROWS=1, BLOCK_PAIRS=4), mock.patch.object(
        greedy, "MATRIX_POINTS", 10
    ):
        yield


@given(two_point_sets())
def test_nearest_and_second_nearest_centers(point_sets):
    points, centers = point_sets
    squared_matrix = geometry.squared_distances(points, centers)
    assert (np.sqrt(squared_matrix) == brute_force.distances(points, centers)).all()
    expected = np.sort(np.column_stack([squared_matrix, np.full(len(points), np.inf)]))
    for count in (1, 2):
        indices, squared_distances = geometry.find_nearest_centers(
            points, centers, count
        )
        assert (indices[0] == squared_matrix.argmin(axis=1)).all() and (
            squared_distances == expected[:, :count].T
        ).all()


@given(two_point_sets(), RADII)
def test_ball_sums(point_sets, radius):
    probes, points = point_sets
    weights = np.arange(len(points))
    expected = (brute_force.distances(probes, points) <= radius) @ weights
    assert (geometry.ball_sums(probes, points, weights, radius) == expected).all()


@given(two_point_sets(), RADII, st.sampled_from([1, 0.25]))
def test_heaviest_ball(point_sets, radius, weight_scale):
    probes, points = point_sets
    weights = np.arange(len(points)) % 3 * weight_scale
    ids = np.arange(len(probes))
    expected = (brute_force.distances(probes, points) <= radius) @ weights
    assert (
        geometry.ball_sum_upper_bounds(probes, points, weights, radius) >= expected
    ).all()
    _, _, best_id, best_weight = greedy.find_heaviest_ball(
        probes, ids, 0 * expected, [(points, weights)], radius, weights.sum()
    )
    assert (best_id, best_weight) == (expected.argmax(), expected.max())


@given(two_point_sets(), st.integers(1, 2), st.integers(0, 3))
def test_half_heavy_neighborhood_separation_lower_bounds_optimal_radius(
    point_sets, k, z
):
    points = point_sets[0]
    separation = greedy.heavy_neighborhood_separation(
        points, np.ones(len(points), np.int64), k + 1, z
    )
    assert separation / 2 <= brute_force.optimal_radius(points, k, z)


@given(two_point_sets(), RADII)
def test_ball_pairs(point_sets, radius):
    distance_matrix = brute_force.distances(*point_sets)
    expected = [
        (probe, point, distance_matrix[probe, point])
        for probe, point in np.argwhere(distance_matrix <= radius)
    ]
    assert sorted(zip(*geometry.ball_pairs(*point_sets, radius))) == expected


@given(two_point_sets())
def test_candidate_boxes_include_nearest_center(point_sets):
    points, centers = point_sets
    tiles = [centers[start : start + 3] for start in range(0, len(centers), 3)]
    bounding_boxes = tuple(
        np.array([agg_fn(tile, axis=0) for tile in tiles])
        for agg_fn in (np.min, np.max)
    )
    candidates = set(
        zip(*geometry.find_candidate_boxes(points, bounding_boxes, centers[::3], 1))
    )
    assert (
        set(enumerate(geometry.squared_distances(points, centers).argmin(axis=1) // 3))
        <= candidates
    )


@given(two_point_sets(), RADII, st.integers(1, 4))
def test_greedy_cover(point_sets, radius, k):
    points = point_sets[0]
    weights = np.arange(len(points)) % 3
    cover = greedy.WeightedPointSet(points, weights).cover(k, radius, 3 * radius)
    expected = brute_force.greedy_cover(
        brute_force.distances(points, points), weights, k, radius, 3 * radius
    )
    assert (cover.centers, cover.uncovered_weight) == expected
    assert sum(cover.covered_weights) + cover.uncovered_weight == weights.sum()


@pytest.mark.parametrize("scale", [1e-200, 1.0, 1e200])
def test_z_order_preserves_locality_at_any_scale(scale):
    points = np.random.default_rng(0).uniform(-1, 3, size=(4096, 2))
    order = np.lexsort(geometry.z_order_keys(points * scale).T[::-1])
    assert np.median(np.linalg.norm(np.diff(points[order], axis=0), axis=1)) < 0.1
