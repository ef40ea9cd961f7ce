"""Check that each query with a reference SQL implementation returns the same rows as that SQL."""

from importlib import import_module

import pytest

from tallypoint.plans import clustering, points, purchases, scoring, streams
from tallypoint.plans.catalog import QUERIES
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    query: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

CENTER_DEPENDENT_QUERIES = [
    query
    for query, statement in SQL_BY_QUERY.items()
    if "center_plans" in statement or "sites" in statement
]

# Together, these queries cover every code path gated by a size limit.
QUERIES_WITH_LARGE_INPUT_PLANS = [
    purchases.popularity_request_batch,
    purchases.popularity_by_country,
    purchases.popularity_incremental_merge,
    purchases.popularity_file_withdrawal,
    purchases.monthly_top_products,
    purchases.shared_buyer_products,
    purchases.greedy_buyer_cover,
    points.euclidean_distances,
    points.pairwise_distances,
    points.nearest_site,
    points.ball_members,
    points.isolated_points,
    points.ball_weights,
    points.densest_ball,
    points.vector_ball_weights,
    points.radius_components,
    scoring.center_removal_impact,
    scoring.weighted_plan_radius,
    clustering.kcenter_files_job,
    clustering.radius_guess_trace,
    clustering.coreset_kcenter_outliers,
    clustering.recency_weighted_kcenter,
    clustering.greedy_cover,
    clustering.farthest_first_centers,
    clustering.fleet_kcenter,
    clustering.coreset_error_by_size,
    streams.stream_uncovered_alerts,
    streams.stream_cluster_weights,
]


@pytest.mark.tiny_limits
@pytest.mark.parametrize("folder", ["odd"], indirect=True)
@pytest.mark.parametrize("query", QUERIES_WITH_LARGE_INPUT_PLANS)
def test_query_matches_sql_above_size_limits(query, folder, result):
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], folder))


@pytest.mark.parametrize("folder", ["sample", "odd", "barren"], indirect=True)
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(query, folder, result):
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], folder))


@pytest.mark.parametrize("folder", ["unplanned"], indirect=True)
@pytest.mark.parametrize("query", CENTER_DEPENDENT_QUERIES)
def test_query_matches_sql_without_centers(query, folder, result):
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], folder))
