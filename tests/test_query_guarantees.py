"""Check queries that have no reference SQL against brute-force results or their documented guarantees."""

import datetime
import math

import numpy as np
import pytest

from tallypoint.plans import clustering, points, purchases, scoring, streams
from tallypoint.plans.inputs_sql import (
    ASSIGNMENTS_CTE,
    PURCHASES_CTE,
    LINE_POINTS_CTE,
    POINTS_CTE,
)
from tallypoint.plans.purchases_sql import (
    DISTINCT_BUYER_COUNT,
    PRODUCT_CUSTOMER_PAIRS,
    PRODUCT_POPULARITY,
    PRODUCT_PURCHASE_COUNTS,
)
from tests import brute_force
from tests.brute_force import (
    Points,
    distances,
    radius_excluding_outliers,
    radius_lower_bound,
)
from tests.support import collect_sorted_rows, run_sql


def with_query_result(query):
    """Parametrize a test with the result of ``query`` on the ``sample`` and ``odd`` datasets."""
    return pytest.mark.parametrize(
        "query, folder", [(query, "sample"), (query, "odd")], indirect=["folder"]
    )


def pickups(folder, condition="true"):
    return Points(
        f"with {POINTS_CTE} select point_id, features, weight, seen_at from points where {condition}",
        folder,
    )


def line_points(folder):
    return Points(
        f"with {LINE_POINTS_CTE} select line_id, features from line_points", folder
    )


def to_sorted_pandas(table):
    return table.sort_by(table.column_names[0]).to_pandas()


def only(column):
    (value,) = set(column)
    return value


def assert_centroids_converged(features, labels, centers):
    """Assert that moving each center to its cluster mean would reduce the cost by at most 0.1%."""
    means = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(len(centers))]
    )
    assert (
        np.square(features - means[labels]).sum()
        >= 0.999 * np.square(features - centers[labels]).sum()
    )


@with_query_result(purchases.shard_distinct_pairs)
def test_pairs_are_sharded_by_customer_and_counts_sum_to_totals(spark, folder, result):
    pairs = result
    assert collect_sorted_rows(
        pairs, "product_id", "customer_id"
    ) == collect_sorted_rows(run_sql(PRODUCT_CUSTOMER_PAIRS, folder))
    customer_shards = set(collect_sorted_rows(pairs, "customer_id", "shard"))
    assert len(customer_shards) == len(dict(customer_shards))
    assert all(
        0.1 < count / len(customer_shards) < 0.4
        for count in np.bincount([shard for _, shard in customer_shards], minlength=4)
    )

    product_shards = collect_sorted_rows(pairs, "product_id", "shard")
    totals = collect_sorted_rows(run_sql(PRODUCT_POPULARITY, folder))
    expected = [
        (product, shard, product_shards.count((product, shard)), n)
        for product, n in totals
        for shard in range(4)
    ]
    assert collect_sorted_rows(purchases.shard_popularity(spark, folder)) == expected


@with_query_result(purchases.approx_product_popularity)
def test_popularity_sketches_are_exact_at_low_cardinality(folder, result):
    assert collect_sorted_rows(result) == collect_sorted_rows(
        run_sql(PRODUCT_POPULARITY, folder)
    )


@with_query_result(purchases.popularity_sketch_rollup)
def test_quarterly_sketch_rollup_is_exact_at_low_cardinality(folder, result):
    quarterly_sql = f"""
        with {PURCHASES_CTE} select product_id, date_trunc('quarter', sold_at)::date, count(distinct month(sold_at)), {DISTINCT_BUYER_COUNT}
        from bought where sold_at is not null group by all"""
    assert collect_sorted_rows(result) == collect_sorted_rows(
        run_sql(quarterly_sql, folder)
    )


@with_query_result(purchases.approx_frequent_products)
def test_frequent_products_meet_support_and_error_bounds(folder, result):
    counts = dict(
        collect_sorted_rows(
            run_sql(PRODUCT_PURCHASE_COUNTS, folder), "product_id", "purchase_rows"
        )
    )
    total = sum(counts.values())
    actual = collect_sorted_rows(result)
    assert {product for product in counts if counts[product] >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for product, estimate, total_rows in actual:
        assert (
            counts[product] >= 0.004 * total
            and abs(estimate - counts[product]) <= total / 1000
        )
        assert total_rows == total


@with_query_result(points.assign_shards)
def test_shard_assignment_is_complete_and_balanced(folder, result):
    shards = to_sorted_pandas(result)
    assert [(point,) for point in shards.point_id] == collect_sorted_rows(
        run_sql("select point_id from pickups", folder)
    )
    mean_shard_size = len(shards) / 16
    assert (
        np.abs(np.bincount(shards.shard, minlength=16) - mean_shard_size).max()
        <= 6 * math.sqrt(mean_shard_size) + 6
    )


@with_query_result(points.approx_ball_weights)
def test_approx_ball_weights_are_bounded_by_inner_and_outer_balls(folder, result):
    dataset = pickups(folder, "weight >= 0")
    actual = to_sorted_pandas(result)
    dist_matrix = distances(dataset.features, dataset.features)
    assert list(actual.point_id) == dataset.ids
    assert ((dist_matrix <= 18_000) @ dataset["weight"] <= actual.weight_estimate).all()
    assert ((dist_matrix <= 22_000) @ dataset["weight"] >= actual.weight_estimate).all()
    assert list(actual.weight_estimate) == list(
        actual.weight_estimate[dist_matrix.argmin(axis=1)]
    )


@with_query_result(points.radius_net)
def test_radius_net_centers_are_separated_and_cover_all_points(folder, result):
    dataset = pickups(folder)
    actual = to_sorted_pandas(result)
    center_ids = np.unique(actual.center_point_id)
    assert (
        distances(dataset.at(center_ids), dataset.at(center_ids)) <= 150
    ).sum() == len(center_ids)
    dist_matrix = distances(dataset.features, dataset.at(center_ids))
    assert list(actual.point_id) == dataset.ids
    assert list(actual.center_point_id) == list(center_ids[dist_matrix.argmin(axis=1)])
    assert (
        list(actual.distance) == list(dist_matrix.min(axis=1))
        and actual.distance.max() <= 150
    )


@with_query_result(points.approx_nearest_neighbor)
def test_approx_nearest_neighbors_are_within_distance_tolerance(folder, result):
    dataset = line_points(folder)
    actual = to_sorted_pandas(result)
    dist_matrix = distances(dataset.features, dataset.features) + np.diag(
        np.full(len(dataset), np.inf)
    )
    assert list(actual.line_id) == dataset.ids
    assert list(actual.distance) == list(
        dist_matrix[
            np.arange(len(dataset)), np.searchsorted(dataset.ids, actual.neighbor_id)
        ]
    )
    assert (actual.distance <= 1.25 * dist_matrix.min(axis=1)).mean() >= 0.95
    assert not actual.distance[dist_matrix.min(axis=1) == 0].any()


@with_query_result(scoring.approx_distance_quantiles)
def test_approx_distance_quantiles_are_within_rank_error_bound(folder, result):
    dataset = Points(
        f"with {ASSIGNMENTS_CTE} select point_id, features, center_id, distance from assigned",
        folder,
    )
    actual = collect_sorted_rows(result)
    assert [row[:2] for row in actual] == [
        (c, p) for c in np.unique(dataset["center_id"]) for p in scoring.PERMILLES
    ]
    for center, permille, count, distance in actual:
        cluster_distances = np.sort(dataset["distance"][dataset["center_id"] == center])
        ranks = np.flatnonzero(cluster_distances == distance) + 1
        assert (
            count == len(cluster_distances)
            and np.abs(ranks - count * permille / 1000).min() <= count / 1000 + 1
        )


@with_query_result(scoring.plan_optimality_gap)
def test_plan_objective_is_at_least_lower_bound(folder, result):
    dataset = pickups(folder)
    actual = collect_sorted_rows(result)
    centers = Points(
        f"with {ASSIGNMENTS_CTE} select center_id, features, plan_name from centers",
        folder,
    )
    assert [row[0] for row in actual] == sorted(set(centers["plan_name"]))
    for plan, k, objective, lower_bound, ratio in actual:
        plan_centers = centers.features[centers["plan_name"] == plan]
        *previous_points, last_point = dataset.features[
            brute_force.farthest_first_traversal(dataset.features, k + 101)
        ]
        assert (k, objective) == (
            len(plan_centers),
            radius_excluding_outliers(dataset.gaps_to(plan_centers), 100),
        )
        assert (
            lower_bound == distances(previous_points, [last_point]).min() / 2
            and ratio == objective / lower_bound >= 1
        )


@with_query_result(scoring.recenter_clusters)
def test_recentering_approximates_minimum_enclosing_circle(folder, result):
    inliers_sql = f"with {ASSIGNMENTS_CTE} select point_id, features, center_id, distance from assigned where place > 100"
    dataset = Points(inliers_sql, folder)
    actual = collect_sorted_rows(result)
    assert [row[0] for row in actual] == list(np.unique(dataset["center_id"]))
    for center, count, old_radius, x, y, new_radius in actual:
        cluster_mask = dataset["center_id"] == center
        assert (count, old_radius) == (
            cluster_mask.sum(),
            dataset["distance"][cluster_mask].max(),
        )
        assert new_radius == distances(dataset.features[cluster_mask], [[x, y]]).max()
        assert new_radius <= min(
            old_radius,
            1.01 * brute_force.enclosing_radius(dataset.features[cluster_mask]),
        )


@with_query_result(clustering.approx_weighted_kcenter)
def test_weighted_kcenter_is_within_6x_of_optimal(folder, result):
    dataset = pickups(folder, "weight >= 0")
    actual = to_sorted_pandas(result)
    weights = dataset["weight"]
    min_distances = dataset.gaps_to(actual[["x", "y"]])
    assert 1 <= len(actual) <= 10 and (
        dataset.at(actual.point_id) == actual[["x", "y"]]
    ).all(axis=None)
    assert only(actual.total_weight) == weights.sum()
    assert only(actual.radius) == radius_excluding_outliers(min_distances, 100, weights)
    assert (
        only(actual.uncovered_weight)
        == weights[min_distances > only(actual.radius)].sum()
    )
    assert only(actual.radius) <= 6 * radius_lower_bound(
        dataset.features, 10, 100, weights
    )


@with_query_result(clustering.kcenter_outlier_share)
def test_kcenter_with_outlier_fraction_is_within_6x_of_optimal(folder, result):
    dataset = line_points(folder)
    actual = to_sorted_pandas(result)
    z = len(dataset) // 100
    assert 1 <= len(actual) <= 10 and (only(actual.point_count), only(actual.z)) == (
        len(dataset),
        z,
    )
    assert only(actual.objective) == radius_excluding_outliers(
        dataset.gaps_to(dataset.at(actual.line_id)), 2 * z
    )
    assert only(actual.objective) <= 6 * radius_lower_bound(dataset.features, 10, z)


@pytest.mark.parametrize("query", [clustering.kcenter_request_batch])
@pytest.mark.parametrize(
    "folder, valid", [("sample", 7), ("odd", 5)], indirect=["folder"]
)
def test_kcenter_request_batch_matches_brute_force(folder, result, valid):
    dataset = pickups(folder)
    actual = collect_sorted_rows(result)
    args_by_request = dict(
        collect_sorted_rows(
            run_sql("select request_id, arguments from run_requests", folder)
        )
    )
    assert len(actual) == valid
    for request_id, *summary in actual:
        k, z, num_shards = map(int, args_by_request[request_id])
        centers, num_guesses = brute_force.two_round_clustering(
            dataset.ids, dataset.features, k, z, num_shards
        )
        objective = (
            radius_excluding_outliers(dataset.gaps_to(centers), z)
            if len(dataset) > z
            else None
        )
        assert summary == [len(centers), num_guesses, objective]


@with_query_result(clustering.kcenter_multi_start)
def test_multi_start_scores_every_run_and_marks_the_best(folder, result):
    dataset = pickups(folder)
    actual = to_sorted_pandas(result)
    best = actual[actual.is_best]
    assert best.run.nunique() == 1 and only(best.objective) == actual.objective.min()
    assert actual.groupby("run").point_id.apply(frozenset).nunique() > 1
    for _, run in actual.groupby("run"):
        assert only(run.objective) == radius_excluding_outliers(
            dataset.gaps_to(dataset.at(run.point_id)), 100
        )
        assert only(run.objective_ratio) == only(run.objective) / only(best.objective)
        assert list(run.distance_to_best) == list(
            distances(run[["x", "y"]], best[["x", "y"]]).min(axis=1)
        )


@pytest.mark.parametrize("query", [clustering.kcenter_parameter_choice])
@pytest.mark.parametrize(
    "folder, groups", [("sample", 10), ("odd", 7)], indirect=["folder"]
)
def test_parameter_selection_finds_true_cluster_count(folder, result, groups):
    dataset = line_points(folder)
    actual = to_sorted_pandas(result)
    assert (
        len(actual) == only(actual.k) == groups
        and only(actual.z) <= len(dataset) / 50
        and only(actual.has_elbow)
    )
    assert only(actual.objective) == radius_excluding_outliers(
        dataset.gaps_to(dataset.at(actual.line_id)), only(actual.z)
    )


@with_query_result(clustering.kcenter_model_holdout)
def test_holdout_model_is_fit_on_training_points_only(folder, result):
    dataset = pickups(folder, "seen_at is not null")
    training = pickups(folder, "seen_at < '2023-10-01'")
    actual = to_sorted_pandas(result)
    center_ids = np.unique(actual.center_point_id)
    threshold = only(actual.threshold)
    dist_matrix = distances(dataset.features, training.at(center_ids))
    assert (
        list(actual.point_id) == dataset.ids
        and list(actual.point_id[actual.is_training]) == training.ids
    )
    assert len(center_ids) <= 10 and list(actual.center_point_id) == list(
        center_ids[dist_matrix.argmin(axis=1)]
    )
    assert (
        list(actual.distance) == list(dist_matrix.min(axis=1))
        and (actual.is_outlier == (actual.distance > threshold)).all()
    )
    assert threshold == radius_excluding_outliers(
        training.gaps_to(training.at(center_ids)), 100
    )
    assert threshold <= 6 * radius_lower_bound(training.features, 10, 100)


@with_query_result(clustering.kmeans_baseline)
def test_kmeans_converges_without_exceeding_farthest_first_cost(folder, result):
    dataset = line_points(folder)
    actual = to_sorted_pandas(result)
    centroids = np.stack(actual.centroid)
    labels = distances(dataset.features, centroids).argmin(axis=1)
    min_distances = dataset.gaps_to(centroids)
    assert (
        list(actual.cluster_id) == list(range(1, len(actual) + 1)) and len(actual) <= 10
    )
    assert list(actual.point_count) == list(np.bincount(labels))
    assert list(actual.radius) == [
        min_distances[labels == cluster].max() for cluster in range(len(actual))
    ]
    assert list(actual.squared_cost) == pytest.approx(
        list(np.bincount(labels, min_distances**2))
    )
    initial_centers = dataset.features[
        brute_force.farthest_first_traversal(dataset.features, 10)
    ]
    assert (
        actual.squared_cost.sum() <= np.square(dataset.gaps_to(initial_centers)).sum()
    )
    assert_centroids_converged(dataset.features, labels, centroids)


@with_query_result(clustering.trimmed_kmeans)
def test_trimmed_kmeans_converges_without_exceeding_proposed_plan_cost(folder, result):
    dataset = pickups(folder)
    actual = to_sorted_pandas(result)
    centers = actual[["x", "y"]].to_numpy()
    inliers = dataset.features[
        np.argsort(-dataset.gaps_to(centers), kind="stable")[100:]
    ]
    dist_matrix = distances(inliers, centers)
    labels = dist_matrix.argmin(axis=1)
    assert list(actual.member_count) == list(np.bincount(labels))
    assert list(actual.squared_cost) == pytest.approx(
        list(np.bincount(labels, dist_matrix.min(axis=1) ** 2))
    )
    plan = Points(
        f"with {ASSIGNMENTS_CTE} select center_id, features from centers where plan_name = 'proposed'",
        folder,
    )
    assert len(actual) <= len(plan)
    assert (
        actual.squared_cost.sum()
        <= np.square(np.sort(dataset.gaps_to(plan.features))[:-100]).sum()
    )
    assert_centroids_converged(inliers, labels, centers)


@with_query_result(clustering.customer_segments)
def test_customer_segments_do_not_exceed_farthest_first_radius(folder, result):
    features_sql = f"""
        with {PURCHASES_CTE} select customer_id, [count(distinct product_id), count(*), sum(quantity)]::double[] as features
        from bought where customer_id <> '' group by 1"""
    dataset = Points(features_sql, folder)
    actual = to_sorted_pandas(result)
    assert list(actual.customer_id) == dataset.ids
    assert (actual[["product_count", "purchase_rows"]] == dataset.features[:, :2]).all(
        axis=None
    )

    log_features = np.log(dataset.features)
    dataset.features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centers = dataset.at(set(actual.center_customer_id))
    assert len(centers) <= 10 and list(actual.distance) == pytest.approx(
        list(dataset.gaps_to(centers))
    )
    offsets = dataset.features - dataset.at(actual.center_customer_id)
    assert list(actual.distance) == pytest.approx(np.linalg.norm(offsets, axis=1))
    assert set(np.flatnonzero(actual.is_outlier)) == set(
        np.argsort(-actual.distance, kind="stable")[:100]
    )
    baseline_centers = dataset.features[
        brute_force.farthest_first_traversal(dataset.features, 10)
    ]
    assert (
        actual.distance[~actual.is_outlier].max()
        <= radius_excluding_outliers(dataset.gaps_to(baseline_centers), 100) + 1e-9
    )


@with_query_result(streams.stream_coreset)
def test_stream_coreset_covers_all_points_within_radius(folder, result):
    dataset = pickups(folder)
    actual = to_sorted_pandas(result)
    assert len(actual) <= 1110 and (
        dataset.at(actual.point_id) == actual[["x", "y"]]
    ).all(axis=None)
    # All distinct positions fit in the coreset, so each has its own representative.
    assert only(actual.radius) == 0
    assert list(actual.weight) == list(
        (distances(dataset.at(actual.point_id), dataset.features) == 0).sum(axis=1)
    )
    assert actual.weight.sum() == len(dataset)


@with_query_result(streams.stream_kcenter_outliers)
def test_stream_kcenter_is_within_6x_of_optimal(folder, result):
    dataset = pickups(folder)
    actual = to_sorted_pandas(result)
    assert 1 <= len(actual) <= 10 and only(actual.point_count) == len(dataset)
    assert only(actual.objective) == radius_excluding_outliers(
        dataset.gaps_to(dataset.at(actual.point_id)), 100
    )
    assert only(actual.objective) <= 6 * radius_lower_bound(dataset.features, 10, 100)


@with_query_result(streams.stream_sliding_kcenter)
def test_sliding_window_kcenter_uses_last_30_days(folder, result):
    last_day = pickups(folder, "seen_at is not null")["seen_at"].max().item().date()
    window = pickups(folder, f"seen_at >= '{last_day - datetime.timedelta(days=29)}'")
    actual = to_sorted_pandas(result)
    assert 1 <= len(actual) <= 10 and (
        only(actual.window_end),
        only(actual.point_count),
    ) == (last_day, len(window))
    min_distances = window.gaps_to(window.at(actual.point_id))
    assert only(actual.objective.fillna(-1)) == (
        radius_excluding_outliers(min_distances, 100) if len(window) > 100 else -1
    )
    assert only(actual.objective.fillna(0)) <= 8 * radius_lower_bound(
        window.features, 10, 100
    )


@pytest.mark.parametrize(
    "query",
    [
        purchases.shard_popularity,
        purchases.popularity_sketch_rollup,
        purchases.approx_frequent_products,
        points.approx_ball_weights,
        points.radius_net,
        points.approx_nearest_neighbor,
        scoring.approx_distance_quantiles,
        scoring.recenter_clusters,
        clustering.approx_weighted_kcenter,
        clustering.kcenter_outlier_share,
        clustering.kcenter_multi_start,
        clustering.kcenter_parameter_choice,
        clustering.kcenter_model_holdout,
        clustering.kmeans_baseline,
        clustering.trimmed_kmeans,
        clustering.customer_segments,
        streams.stream_coreset,
        streams.stream_kcenter_outliers,
        streams.stream_sliding_kcenter,
    ],
)
@pytest.mark.parametrize("folder", ["barren"], indirect=True)
def test_empty_input_returns_no_rows(result):
    assert result.num_rows == 0


@pytest.mark.parametrize(
    "query, folder", [(scoring.plan_optimality_gap, "barren")], indirect=["folder"]
)
def test_plans_without_points_have_null_objective(result):
    assert (
        collect_sorted_rows(result, "objective", "lower_bound", "worst_ratio")
        == [(None, 0.0, None)] * 3
    )
