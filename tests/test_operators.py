"""Stress tests for operators with hot keys, long chains, dense regions and low size limits."""

import logging
import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tallypoint.errors import InvalidArgument
from tallypoint.functions.shards import hash_shard
from tallypoint.operators import (
    balls,
    baskets,
    kcenter,
    nets,
    ranking,
    scoring,
    sketches,
    skew,
    space,
)
from tallypoint.operators.components import find_connected_components
from tallypoint.operators.cover import cover_greedily
from tallypoint.operators.graph import component_roots
from tallypoint.operators.nearest import CenterIndex, assign_per_plan
from tallypoint.operators.neighbors import find_approximate_neighbors
from tallypoint.operators.parameters import choose_parameters
from tallypoint.operators.robust import (
    fit_bicriteria_centers,
    compute_radius_lower_bound,
    fit_robust_centers,
)
from tallypoint.operators.summaries import PivotSummary, build_grid_summary
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.limits import DEFAULT_LIMITS
from tallypoint.runtime.tasks import map_small_groups
from tallypoint.runtime.workspace import create_local_table
from tallypoint.sources.points import to_xy_columns
from tests import brute_force
from tests.brute_force import distances, radius_excluding_outliers
from tests.support import make_points_df, collect_sorted_rows


@pytest.fixture
def chance():
    return np.random.default_rng(11)


def collect_features(df):
    return np.array([features for (features,) in collect_sorted_rows(df, "features")])


def test_row_numbers_and_prefix_sums_continue_across_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr("id", "if(id % 3 = 0, 0, id % 7) as key")
    numbered_df = ranking.with_row_number(df, [], [desc("id")])
    assert collect_sorted_rows(numbered_df, "id", "position") == [
        (n, 500 - n) for n in range(500)
    ]

    prefix_sums_df = ranking.with_exclusive_prefix_sum(
        ranking.with_row_number(df, ["key"], ["id"]), ["key"], ["id"], "id", "before"
    )
    rows = collect_sorted_rows(prefix_sums_df, "key", "id", "position", "before")
    for key in range(7):
        ids, positions, totals = zip(*[row[1:] for row in rows if row[0] == key])
        assert positions == tuple(range(1, len(ids) + 1)) and totals == tuple(
            accumulate(ids[:-1], initial=0)
        )


def test_top_n_is_unchanged_above_window_group_limit_threshold(spark, configure):
    df = spark.range(60).selectExpr("id", "id % 2 as key")
    expected = collect_sorted_rows(
        ranking.top_n_per_group(df, ["key"], [desc("id")], 5)
    )
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    assert (
        collect_sorted_rows(ranking.top_n_per_group(df, ["key"], [desc("id")], 5))
        == expected
        and len(expected) == 10
    )


@pytest.mark.parametrize("value", ["id", "id * 7919 % 9001"])
def test_large_global_top_n_is_exact_regardless_of_row_distribution(spark, value):
    df = spark.range(0, 9001, 1, 4).selectExpr(f"{value} as value")
    expected = [(position, 9001 - position) for position in range(1, 1501)]
    assert (
        collect_sorted_rows(
            ranking.top_n_per_group(df, [], [desc("value")], 1500), "position", "value"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 30, 1000])
def test_greedy_max_coverage_is_independent_of_broadcast_limit(
    spark, chance, limits, broadcast_rows
):
    rows = [
        (f"p{product}", f"c{customer}", 1)
        for product, customer in chance.integers(0, (8, 90), size=(200, 2))
    ]
    expected, covered_buyers = [], set()
    for pick in range(1, 6):
        new_buyers = {
            product: {buyer for other, buyer, _ in rows if other == product}
            - covered_buyers
            for product, _, _ in rows
        }
        best_product = min(
            new_buyers, key=lambda product: (-len(new_buyers[product]), product)
        )
        covered_buyers |= new_buyers[best_product]
        expected.append(
            (pick, best_product, len(new_buyers[best_product]), len(covered_buyers))
        )
    limits(broadcast_rows=broadcast_rows)
    purchases_df = spark.createDataFrame(
        rows, "product_id string, customer_id string, quantity bigint"
    )
    assert collect_sorted_rows(baskets.greedy_max_coverage(purchases_df, 5)) == expected


def test_skew_joins_spread_hot_key_across_partitions(spark, many_partitions):
    def measure_partition_skew(joined_df):
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        return sum(sizes), max(sizes) / sum(sizes)

    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    row_count, max_fraction = measure_partition_skew(
        skew.join_salted_aggregates(
            df, df.groupBy("key").agg(skew.collect_salts("id")), ["key"], "id"
        )
    )
    assert row_count == 900 and max_fraction < 0.25

    right_df = df.withColumnRenamed("id", "other")
    pairs_df = skew.skew_aware_join(
        df, right_df, ["key"], expr("id < other"), ids=("id", "other"), rows=30
    )
    row_count, max_fraction = measure_partition_skew(pairs_df)
    assert row_count == math.comb(300, 2) and max_fraction < 0.25


@pytest.mark.parametrize("rows", [0, 1, 900])
def test_map_small_groups_passes_complete_sorted_groups_across_batches(
    spark, many_partitions, rows
):
    def summarize_group(group):
        return {
            "ids": [group["id"].tolist()],
            "dimension": [group["features"].shape[1]],
        }

    # A third of the rows have a null key, so that group spans several batches.
    df = spark.range(rows).selectExpr(
        "-id as id", "if(id % 3 = 0, null, id % 200) as key"
    )
    df = df.withColumn(
        "features", expr("array_repeat(0d, int(coalesce(key, 0) % 4 + 1))")
    )
    ids_by_key = {}
    for row_id, key in collect_sorted_rows(df, "id", "key"):
        ids_by_key.setdefault(key, []).append(row_id)
    actual = collect_sorted_rows(
        map_small_groups(
            df, ["key"], "id", summarize_group, "ids array<bigint>, dimension int"
        )
    )
    assert len(actual) == len(ids_by_key)
    assert all(
        ids == ids_by_key[key] and dimension == (key or 0) % 4 + 1
        for key, ids, dimension in actual
    )


def test_hash_shard_distributes_strided_ids_evenly(spark):
    sizes = [
        size
        for _, size in spark.range(0, 16 * 16_000, 16)
        .groupBy(hash_shard("id", 16))
        .count()
        .collect()
    ]
    assert (
        len(sizes) == 16
        and max(abs(size - 1000) for size in sizes) <= 6 * math.sqrt(1000) + 6
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "giants, block_rows, group_rows",
    [(1, 4, 1000), (1, 12, 1000), (1, 100, 1000), (50, 12, 40)],
)
def test_co_purchases_are_exact_with_skewed_basket_sizes(
    spark, chance, limits, giants, block_rows, group_rows
):
    sizes = [*[60] * giants, 45, 30, *[10] * 12, *[2] * 40]
    customer_baskets = [
        {f"p{product}" for product in chance.choice(90, size)} for size in sizes
    ]
    rows = [
        (product, f"c{customer}", 1)
        for customer, basket in enumerate(customer_baskets)
        for product in basket
    ]
    expected = []
    for product in sorted(set().union(*customer_baskets)):
        co_purchase_counts = Counter(
            other
            for basket in customer_baskets
            if product in basket
            for other in basket - {product}
        )
        top_products = sorted(
            co_purchase_counts.items(), key=lambda item: (-item[1], item[0])
        )[:3]
        expected += [
            (product, rank, *item) for rank, item in enumerate(top_products, start=1)
        ]

    limits(block_rows=block_rows, group_rows=group_rows)
    transactions_df = create_local_table(
        spark, rows, "product_id string, customer_id string, quantity int"
    )
    assert (
        collect_sorted_rows(baskets.top_co_purchased_products(transactions_df, 3))
        == expected
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(spark):
    product_expr = "case when id % 3 = 0 then 'hot' when id % 600 in (1, 4, 7) then '' when id % 600 in (2, 5) then 'rare'"
    df = spark.range(0, 300_000, 1, 5).selectExpr(
        f"{product_expr} else string(id) end as product_id", "1 as quantity"
    )
    assert collect_sorted_rows(
        sketches.find_frequent_products(df, share=0.005, error=0.001)
    ) == [
        ("", pytest.approx(1_500, abs=300), 300_000),
        ("hot", pytest.approx(100_000, abs=300), 300_000),
    ]


@pytest.mark.parametrize(
    "route",
    [
        {},
        {"inline_coordinates": 0},
        {"broadcast_rows": 2, "tile_rows": 4, "group_rows": 40},
    ],
    ids=str,
)
def test_nearest_center_strategies_match_brute_force(spark, chance, limits, route):
    points = chance.integers(-5, 5, size=(200, 3))
    centers = chance.integers(-2, 2, size=(30, 3))
    points = np.vstack([points, [[1e150, 0, 0]]])
    limits(**route)
    index = CenterIndex(
        make_points_df(spark, centers)
        .toDF("center_id", "features")
        .orderBy(desc("center_id"))
    )
    assigned_df = index.assign(make_points_df(spark, points), runner_up=True)
    actual = collect_sorted_rows(
        assigned_df, "point_id", "center_id", "distance", "runner_up"
    )
    distance_matrix = distances(points, centers)
    assert actual == [
        (point_id, row.argmin(), *np.sort(row)[:2])
        for point_id, row in enumerate(distance_matrix)
    ]


@pytest.mark.parametrize(
    "dimension, radius, include_self", [(1, 0.0, True), (4, 3.0, False)]
)
def test_ball_members_in_any_dimension(
    spark, chance, limits, dimension, radius, include_self
):
    limits(tile_rows=64)
    vectors = chance.integers(-4, 4, size=(200, dimension))
    points_df = make_points_df(spark, vectors)
    members_df = space.find_vector_ball_members(
        points_df,
        points_df.withColumnRenamed("point_id", "center_id"),
        radius,
        include_self,
    )
    distance_matrix = distances(vectors, vectors)
    assert collect_sorted_rows(members_df) == [
        (a, b, distance_matrix[a, b])
        for a, b in np.argwhere(distance_matrix <= radius)
        if include_self or a != b
    ]


def test_fractional_ball_weights_in_seven_dimensions(spark, chance, limits):
    vectors = chance.integers(0, 3, size=(300, 7))
    weight_tenths = chance.choice([0, 3, 9], size=300)
    vectors[::3] = vectors[0]
    limits(tile_rows=8)
    actual = collect_sorted_rows(
        space.compute_vector_ball_weights(
            make_points_df(spark, vectors, weight_tenths / 10), 2.0
        )
    )
    totals = (distances(vectors, vectors) <= 2) @ weight_tenths
    assert actual == [
        (
            point_id,
            pytest.approx(total / 10),
            pytest.approx((total - weight_tenths[point_id]) / 10),
            point_id == totals.argmax(),
        )
        for point_id, total in enumerate(totals)
    ]


def test_to_xy_columns_rejects_3d_points(spark):
    with pytest.raises(Exception, match="only two coordinates"):
        to_xy_columns(make_points_df(spark, [[1, 2, 3]])).collect()


def test_assign_per_plan_handles_plans_exceeding_broadcast_limit(spark, chance, limits):
    vectors = chance.integers(-9, 9, size=(40, 2))
    centers = chance.integers(-9, 9, size=(14, 2))
    plans_df = make_points_df(spark, centers).selectExpr(
        "least(point_id div 2, 4) as plan", "point_id as center_id", "features"
    )
    limits(broadcast_rows=4)
    actual = collect_sorted_rows(
        assign_per_plan(make_points_df(spark, vectors), plans_df, "plan"),
        "plan",
        "point_id",
        "distance",
    )
    min_distances = [
        distances(vectors, plan_centers).min(axis=1)
        for plan_centers in np.split(centers, [2, 4, 6, 8])
    ]
    assert actual == [
        (plan, point_id, distance)
        for plan in range(5)
        for point_id, distance in enumerate(min_distances[plan])
    ]


def test_ball_weights_are_exact_when_skewed_join_keys_are_split(
    spark, chance, limits, caplog
):
    vectors = (
        np.vstack(
            [
                chance.integers(-12, 12, size=(700, 2)),
                chance.integers(-90, 90, size=(300, 2)),
            ]
        )
        / 2
    )
    weights = chance.integers(0, 4, size=1000)
    fleets = np.arange(1000) % 2
    within_radius = distances(vectors, vectors) <= 5
    points_df = to_xy_columns(make_points_df(spark, vectors, weights)).withColumn(
        "fleet", col("point_id") % 2
    )
    limits(bucket_rows=50, tile_rows=8)
    caplog.set_level(logging.INFO, skew.log.name)

    assert collect_sorted_rows(balls.ball_weights(points_df, 5.0)) == list(
        enumerate(within_radius @ weights)
    )
    within_radius &= fleets[:, None] == fleets
    best_ids = [
        np.where(fleets == fleet, within_radius @ weights, -1).argmax()
        for fleet in range(2)
    ]
    expected = [
        (
            fleet,
            point_id,
            within_radius[point_id] @ weights,
            within_radius[point_id].sum(),
        )
        for fleet, point_id in enumerate(best_ids)
    ]
    assert (
        collect_sorted_rows(balls.find_heaviest_balls(points_df, 5.0, ["fleet"]))
        == expected
    )
    assert caplog.text.count("are split") == 2


def test_long_chain_splits_into_components_where_gap_exceeds_radius(
    spark, chance, limits
):
    offsets = np.where(np.arange(4000) == 2500, 1.001, 1.0).cumsum().round(3)
    order = chance.permutation(len(offsets))
    limits(group_rows=10)
    chain_df = make_points_df(spark, np.outer(offsets[order] * 1000, [3, -4]).round())
    components = [np.flatnonzero(order < 2500), np.flatnonzero(order >= 2500)]
    expected = sorted(
        (point_id, component.min(), len(component))
        for component in components
        for point_id in component
    )
    assert (
        collect_sorted_rows(find_connected_components(to_xy_columns(chain_df), 5000.0))
        == expected
    )


def test_connected_components_with_dense_grid_cell(spark, chance, limits):
    vectors = np.vstack(
        [
            chance.uniform(-0.9, 0.9, size=(300, 2)),
            chance.uniform(-45, 45, size=(600, 2)),
        ]
    )
    adjacency, labels = distances(vectors, vectors) <= 3, np.arange(900)
    while (
        labels != (min_labels := np.where(adjacency, labels, 900).min(axis=1))
    ).any():
        labels = min_labels
    limits(bucket_rows=20, group_rows=20)
    expected = [
        (point_id, label, (labels == label).sum())
        for point_id, label in enumerate(labels)
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(
                to_xy_columns(make_points_df(spark, vectors + 128)), 3.0
            )
        )
        == expected
    )


def test_multi_block_net_is_valid_and_independent_of_partitioning_and_limits(
    spark, chance, limits
):
    vectors = chance.integers(-60, 60, size=(3000, 2)) / 2
    limits(solver_rows=5)
    points_df = to_xy_columns(make_points_df(spark, vectors))
    centers = collect_sorted_rows(nets.select_net_centers(points_df, 1.0))
    center_ids = [center_id for center_id, _, _ in centers]
    assert (distances(vectors[center_ids], vectors[center_ids]) <= 1).sum() == len(
        center_ids
    )
    assert distances(vectors, vectors[center_ids]).min(axis=1).max() <= 1
    assert (
        collect_sorted_rows(nets.select_net_centers(points_df.repartition(5, "y"), 1.0))
        == centers
    )
    limits(solver_rows=DEFAULT_LIMITS["solver_rows"])
    assert collect_sorted_rows(nets.select_net_centers(points_df, 1.0)) == centers


def test_approximate_neighbor_accuracy_on_unclustered_data(spark, chance):
    vectors = chance.normal(size=(12_000, 7))
    approx_distances = np.array(
        collect_sorted_rows(
            find_approximate_neighbors(make_points_df(spark, vectors), 7),
            "point_id",
            "distance",
        )
    )[:1000, 1]
    exact_distances = np.partition(distances(vectors[:1000], vectors), 1, axis=1)[:, 1]
    assert (approx_distances >= exact_distances).all() and (
        approx_distances <= 1.25 * exact_distances
    ).mean() >= 0.97


def test_single_point_has_no_neighbor(spark):
    assert collect_sorted_rows(
        find_approximate_neighbors(make_points_df(spark, [[1, 2]]), 2)
    ) == [(0, None, None)]


def test_farthest_first_uses_custom_start_and_stops_at_zero_distance(spark):
    points_df = make_points_df(
        spark, [[0], [10], [10], [4], [0]], weights=[1, 2, 3, 4, 5]
    )
    for keys in [], ["group"]:
        centers_df = farthest_first(
            points_df.withColumn("group", lit("a")),
            keys,
            5,
            start=F.abs(col("point_id") - 3),
        )
        assert collect_sorted_rows(centers_df, "pick", "point_id", "gap", "weight") == [
            (1, 3, None, 4),
            (2, 1, 6.0, 5),
            (3, 0, 4.0, 6),
        ]


@pytest.mark.parametrize("route", [{}, {"solver_rows": 10, "tile_rows": 8}], ids=str)
def test_multi_pass_radius_search_with_alpha_matches_brute_force(
    spark, chance, limits, route
):
    # Most radius guesses can be pruned early in the first set; in the second, three heavy clusters prevent that.
    scattered = np.vstack([[[0, 0], [0, 1e-5]], chance.integers(0, 50, size=(40, 2))])
    clustered = chance.integers(0, 3, size=(42, 1)) * 1e5 + chance.integers(
        0, 5, size=(42, 2)
    )
    weights = chance.integers(0, 4, size=42)
    scattered_df, clustered_df = (
        make_points_df(spark, vectors, weights) for vectors in (scattered, clustered)
    )
    points_df = scattered_df.withColumn("set_id", lit(0)).union(
        clustered_df.withColumn("set_id", lit(1))
    )

    limits(**route)
    solutions = sorted(
        kcenter.radius_search(points_df, ["set_id"], 2, 5, alpha=0.5).collect()
    )
    for vectors, solution in zip((scattered, clustered), solutions, strict=True):
        center_ids = [center.point_id for center in solution.centers]
        assert (center_ids, solution.guess) == brute_force.radius_search(
            vectors, weights, 2, 5, 0.5
        )
        assert solution.guess > kcenter.RADII_PER_PASS
        assert solution.radius == solution.initial_radius * 2 ** (solution.guess - 1)
        assert (
            sum(center.covered_weight for center in solution.centers)
            + solution.uncovered_weight
            == weights.sum()
        )


@pytest.mark.parametrize("route", [{}, {"solver_rows": 10, "tile_rows": 8}], ids=str)
def test_radius_search_with_fractional_weights_matches_exact_arithmetic(
    spark, chance, limits, route
):
    vectors = chance.integers(0, 12, size=(60, 3))
    limits(**route)
    (solution,) = kcenter.radius_search(
        make_points_df(spark, vectors, [0.9] * 60), [], 3, 9
    ).collect()
    center_ids = [center.point_id for center in solution.centers]
    assert (center_ids, solution.guess) == brute_force.radius_search(
        vectors, [Fraction(9, 10)] * 60, 3, 9
    )
    assert solution.total_weight == pytest.approx(54)


@pytest.mark.parametrize("dimension", [2, 5])
def test_greedy_cover_matches_brute_force_across_buckets(spark, chance, dimension):
    cluster_centers = chance.integers(0, 300, size=(60, dimension))
    vectors = cluster_centers[chance.integers(0, 60, size=900)] + chance.integers(
        -3, 4, size=(900, dimension)
    )
    weights = chance.integers(0, 4, size=900)
    points_df = make_points_df(spark, vectors, weights)
    actual = collect_sorted_rows(
        cover_greedily(
            to_xy_columns(points_df) if dimension == 2 else points_df, 3, 2.0
        ),
        "pick",
        "point_id",
        "uncovered_weight",
    )
    assert ([row[1] for row in actual], actual[-1][2]) == brute_force.greedy_cover(
        distances(vectors, vectors), weights, 3, 2, 6
    )


@pytest.mark.parametrize(
    "k, z, alpha", [(0, 0, 0), (1, -1, 0), (1, 0, -0.5), (1, 0, math.nan)]
)
def test_radius_search_rejects_invalid_parameters(spark, k, z, alpha):
    with pytest.raises(InvalidArgument):
        kcenter.radius_search(make_points_df(spark, [[0]]), [], k, z, alpha)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("group_rows", [10, 1000])
@pytest.mark.parametrize("allowance", [0, 150, 10_000])
def test_covering_radius_is_exact_with_skewed_distance_buckets(
    spark, chance, limits, allowance, group_rows
):
    limits(group_rows=group_rows)
    point_distances = np.r_[0, 0, 1000 + chance.integers(0, 90, size=300) / 100]
    weights = chance.integers(0, 4, size=302)
    assigned_df = create_local_table(
        spark, list(zip(point_distances, weights)), "distance double, weight bigint"
    )
    radius = radius_excluding_outliers(point_distances, allowance, weights)
    expected = (
        weights.sum(),
        allowance,
        radius,
        weights[point_distances > radius].sum(),
    )
    assert collect_sorted_rows(
        scoring.compute_covering_radius(assigned_df, lit(allowance))
    ) == [expected]


def test_grid_summary_uses_finest_grid_within_size_limit_after_merging(
    spark, chance, limits, many_partitions
):
    vectors = np.vstack(
        [
            chance.normal(size=(2000, 2)) * [1, 30],
            np.zeros((1000, 2)),
            [[1e300, -1e-300]],
        ]
    )
    limits(group_rows=60)
    ids, _, weights, cell_sizes = zip(
        *collect_sorted_rows(build_grid_summary(make_points_df(spark, vectors), 50))
    )
    (cell_size,) = set(cell_sizes)
    _, first_indices, counts = np.unique(
        np.floor(vectors / cell_size), axis=0, return_index=True, return_counts=True
    )
    assert sorted(zip(first_indices, counts)) == list(zip(ids, weights))
    assert len(ids) <= 50 < len(np.unique(np.floor(vectors / cell_size * 2), axis=0))


def test_robust_centers_meet_approximation_bound(spark, chance):
    for weights in [chance.integers(0, 4, size=14), np.zeros(14, dtype=int)]:
        vectors = chance.integers(0, 5, size=(14, 2)) * chance.choice(
            [1, 1, 100], size=(14, 1)
        )
        centers = collect_features(
            fit_robust_centers(make_points_df(spark, vectors, weights), 3, 2)
        )
        radius = radius_excluding_outliers(
            distances(vectors, centers).min(axis=1), 2, weights
        )
        assert 1 <= len(centers) <= 3 and radius <= 6 * brute_force.optimal_radius(
            vectors, 3, 2, weights
        )


def test_robust_centers_cover_small_distant_cluster_and_ignore_zero_weight_outliers(
    spark, chance
):
    true_centers = np.array([[0, 0]] * 5000 + [[1e6, 0]] * 6)
    outliers = chance.uniform(-1e9, 1e9, size=(2005, 2))
    vectors = np.vstack(
        [true_centers + chance.uniform(-1, 1, size=true_centers.shape), outliers]
    )
    weights = np.r_[np.ones(5011), np.zeros(2000)]
    centers = collect_features(
        fit_robust_centers(make_points_df(spark, vectors, weights), 2, 5)
    )
    assert radius_excluding_outliers(
        distances(vectors, centers).min(axis=1), 5, weights
    ) < 2 * math.sqrt(2)


def test_bicriteria_fit_finds_centers_when_outliers_exceed_coreset_size(spark, chance):
    true_centers = chance.uniform(-1e3, 1e3, size=(4, 7))[
        chance.choice(4, size=19_800, p=[0.8, 0.1, 0.07, 0.03])
    ]
    vectors = np.vstack(
        [
            true_centers + chance.uniform(-1, 1, size=true_centers.shape),
            chance.uniform(-1e5, 1e5, size=(200, 7)),
        ]
    )
    centers = collect_features(
        fit_bicriteria_centers(make_points_df(spark, vectors), 4, 200)
    )
    assert radius_excluding_outliers(
        distances(vectors, centers).min(axis=1), 400
    ) < 2 * math.sqrt(7)


def test_bicriteria_fit_finds_cluster_missed_by_initial_pivots(spark, chance):
    vectors = chance.normal(size=(20_000, 7))
    pivot_ids = [
        point_id
        for (point_id,) in collect_sorted_rows(
            PivotSummary(make_points_df(spark, vectors), [0]).weighted(), "point_id"
        )
    ]
    non_pivot_ids = np.setdiff1d(np.arange(20_000), pivot_ids)[:600]
    vectors[non_pivot_ids] += 10_000
    centers = collect_features(
        fit_bicriteria_centers(make_points_df(spark, vectors), 2, 200)
    )
    # The optimal center of a spherical cluster is its mean.
    optimal_radius = radius_excluding_outliers(
        distances(vectors, [[0] * 7, [10_000] * 7]).min(axis=1), 200
    )
    assert (
        radius_excluding_outliers(distances(vectors, centers).min(axis=1), 400)
        <= 2 * optimal_radius
    )


def test_lower_bound_and_tiled_fit_bracket_optimal_radius(spark, chance, limits):
    vectors = chance.integers(0, 5, size=(24, 2)) * chance.choice(
        [1, 1, 100], size=(24, 1)
    )
    optimal_radius = brute_force.optimal_radius(vectors, 1, 3)
    assert (
        0
        < compute_radius_lower_bound(make_points_df(spark, vectors), 1, 3)
        <= optimal_radius
    )
    limits(solver_rows=5, tile_rows=8)
    centers = collect_features(fit_robust_centers(make_points_df(spark, vectors), 1, 3))
    assert (
        radius_excluding_outliers(distances(vectors, centers).min(axis=1), 3)
        <= 4.08 * optimal_radius
    )


@pytest.mark.parametrize(
    "sizes", [[500] * 20, [250] * 40, [20] * 400, [4950, 4950, 100]], ids=len
)
def test_choose_parameters_recovers_true_cluster_count(spark, chance, sizes):
    true_centers = np.repeat(
        chance.uniform(-1e4, 1e4, size=(len(sizes), 7)), sizes, axis=0
    )
    params_df = choose_parameters(
        make_points_df(spark, true_centers + chance.normal(size=true_centers.shape))
    )
    ((k, z, objective, has_elbow),) = set(
        collect_sorted_rows(params_df, "k", "z", "objective", "has_elbow")
    )
    assert (
        (k, has_elbow) == (len(sizes), True)
        and objective < 10
        and z < len(true_centers) / 100
    )


def test_choose_parameters_reports_no_elbow_for_uniform_data(spark, chance):
    params_df = choose_parameters(make_points_df(spark, chance.uniform(size=(1500, 3))))
    assert set(collect_sorted_rows(params_df, "has_elbow")) == {(False,)}


@pytest.mark.parametrize("group_rows", [1, 10_000])
def test_component_roots_for_permuted_chain_and_star_graphs(
    spark, chance, limits, group_rows
):
    limits(group_rows=group_rows)
    chain = chance.permutation(range(-10, 20)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(100, 200)],
        (5000, 5000),
        (900, 100),
    ]
    roots = component_roots(
        create_local_table(spark, edges, "one bigint, other bigint")
    )
    expected = [(node, -10) for node in range(-9, 20)] + [
        (node, 100) for node in [*range(101, 200), 900]
    ]
    assert collect_sorted_rows(roots.frame) == expected
