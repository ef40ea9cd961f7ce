"""Test named queries against hand-computed results on small synthetic tables."""

import datetime
from itertools import combinations

import pytest

from tallypoint.plans import clustering, points, purchases, scoring
from tests import made_up_tables
from tests.support import collect_sorted_rows

FIXED_TIMESTAMP = datetime.datetime(2023, 1, 2)


def make_purchase_row(product, customer, quantity, month, day, country="Italy"):
    return (
        "n",
        product,
        "d",
        quantity,
        datetime.datetime(2023, month, day),
        1.0,
        customer,
        country,
        FIXED_TIMESTAMP,
    )


def make_pickup_row(point_id, x, weight=1):
    return (point_id, 1, [float(x), 0.0], weight, FIXED_TIMESTAMP, FIXED_TIMESTAMP)


def embedding(*leading_values):
    return [*map(float, leading_values), *[0.0] * (64 - len(leading_values))]


TABLES = {
    "purchases": [
        *[make_purchase_row("A", customer, 2, 1, 2) for customer in "xy"],
        make_purchase_row("A", "x", -2, 1, 3),
        make_purchase_row("B", "x", 1, 1, 9),
        *[make_purchase_row("B", customer, 1, 2, 6, "Spain") for customer in "zwz"],
    ],
    "purchase_log": [
        (1, "a.csv", "n,p,d,1,t,1,c,Italy"),
        (2, "a.csv", "header"),
        (3, "a.csv", "n,p,d,1,t,1,5,c,Italy"),
        (4, "b.csv", "n,p,d,1,t,1,c,Italy"),
    ],
    # Four clustered points, one high-weight point near the second center, and 100 distant points that exhaust the outlier budget.
    "pickups": [
        *[
            make_pickup_row(point_id, x)
            for point_id, x in enumerate([0, 10, 50, 60], start=1)
        ],
        make_pickup_row(5, 900, weight=7),
        *[make_pickup_row(point_id, 10**7, weight=2) for point_id in range(100, 200)],
    ],
    "center_plans": [
        (1, "current", [0.0, 0.0]),
        (2, "current", [1000.0, 0.0]),
        (3, "proposed", [40.0, 0.0]),
    ],
    # The first set starts with seven duplicate points, so its initial radius estimate falls back to distinct vectors.
    "point_sets": [
        *[(point_id, 1, [0.0, 0.0, 0.0], 1) for point_id in range(7)],
        (7, 1, [0.0, 3.0, 4.0], 1),
        *[
            (point_id, 2, [x, 0.0, 0.0], 1)
            for point_id, x in ((8, 0.0), (9, 1.0), (10, 4.0))
        ],
        (11, 3, [9.0, 9.0, 9.0], 1),
    ],
    "point_files": [
        (1, "a", "1,2"),
        (2, "a", "1.0, 2"),
        (3, "b", "1,2"),
        (4, "b", "1,2,3"),
        (5, "b", "x"),
    ],
    "embeddings": [
        (1, embedding(1), 0),
        (2, embedding(4, 4), 0),
        (3, embedding(1, 2), 1),
        (4, [1.0], 1),
    ],
}

JANUARY = datetime.date(2023, 1, 1)
FEBRUARY = datetime.date(2023, 2, 1)
SUNDAYS = [
    datetime.date(2023, 1, 8) + datetime.timedelta(weeks=week) for week in range(9)
]

EXPECTED = {
    purchases.purchase_funnel_counts: [
        (False, "Italy", 4, 3, 3),
        (False, "Spain", 3, 3, 2),
        (True, None, 7, 6, 5),
    ],
    purchases.monthly_top_products: [
        (JANUARY, 1, "A", 2, None),
        (JANUARY, 2, "B", 1, None),
        (FEBRUARY, 1, "B", 2, 2),
    ],
    purchases.rolling_popularity: [
        *[("A", sunday, 2) for sunday in SUNDAYS[:4]],
        *[("B", sunday, 1) for sunday in SUNDAYS[1:5]],
        *[("B", sunday, 2) for sunday in SUNDAYS[5:]],
    ],
    purchases.popularity_net_of_returns: [("A", 2, 1), ("B", 3, 3)],
    purchases.greedy_buyer_cover: [(1, "B", 3, 3), (2, "A", 1, 4)],
    purchases.purchase_log_audit: [
        ("a.csv", 3, 1, 1, 0, 2),
        ("b.csv", 1, 0, 0, 1, None),
    ],
    points.point_file_audit: [("a", 2, 0, 2, 2, 1, True), ("b", 3, 1, 2, 3, 2, False)],
    points.squared_distances: [(1, 0), (2, 25), (3, 4), (4, None)],
    points.euclidean_distances: [(1, 1, 0), (2, 1, 5), (3, 3, 0), (4, None, None)],
    points.pairwise_distances: [
        *[
            (1, left_id, right_id, 5 if right_id == 7 else 0)
            for left_id, right_id in combinations(range(8), 2)
        ],
        *[(2, 8, 9, 1), (2, 8, 10, 4), (2, 9, 10, 3)],
    ],
    points.isolated_points: [(1, 2), (4, 2), (5, 0)],
    scoring.cluster_weights: [(1, 4), (2, 101)],
    scoring.cluster_profiles: [(1, 4, 0, 60, 30), (2, 1, 100, 100, 100)],
    scoring.center_removal_impact: [(1, 4, 1000, 100), (2, 101, 900, 100)],
    scoring.plan_reassignment: [
        (1, 3, 4, 2, 30, 25),
        (2, 3, 101, 0, 999_900_100 / 101, 999_996_860 / 101),
    ],
    scoring.uncovered_weight: [
        (plan, 1000 * 2**step, *((100, 200, False) if step < 14 else (0, 0, True)))
        for plan in ("current", "proposed")
        for step in range(16)
    ],
    clustering.initial_radius: [(1, 8, 2.5, True), (2, 3, 0.5, False), (3, 1, 0, True)],
}


@pytest.fixture(scope="module")
def worked_data(tmp_path_factory):
    return made_up_tables.write(TABLES, tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize("folder", ["worked"], indirect=True)
@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(query, folder, result):
    assert collect_sorted_rows(result) == EXPECTED[query]
