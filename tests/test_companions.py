"""Tests for co-purchase rankings: correctness with dirty data and hot keys, and bounded shuffle size."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallypoint.operators import baskets
from tallypoint.runtime.workspace import create_local_table
from tests.support import collect_sorted_rows, measure_shuffle_bytes

SCHEMA = "product_id string, customer_id string, quantity int"


def brute_force_co_purchases(rows, length):
    products_by_customer = defaultdict(set)
    co_purchase_counts = defaultdict(Counter)
    for product, customer, quantity in rows:
        if product is not None and customer and (quantity or 0) > 0:
            products_by_customer[customer].add(product)
    for basket in products_by_customer.values():
        for product in basket:
            co_purchase_counts[product].update(basket - {product})
    return [
        (product, rank, *item)
        for product in sorted(co_purchase_counts)
        for rank, item in enumerate(
            sorted(
                co_purchase_counts[product].items(),
                key=lambda item: (-item[1], item[0]),
            )[:length],
            1,
        )
    ]


def generate_purchases(num_products, num_customers, count):
    pairs = np.random.default_rng(5).integers(
        0, (num_products, num_customers), (count, 2)
    )
    return [(f"p{product}", f"c{customer}", 1) for product, customer in pairs]


def test_small_baskets_stay_within_shuffle_budget(spark):
    rows = generate_purchases(200, 3_000, 30_000)
    purchases_df = create_local_table(spark, rows, SCHEMA).coalesce(2)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(baskets.top_co_purchased_products(purchases_df, 3)),
    )
    assert actual == brute_force_co_purchases(rows, 3)
    assert shuffle_bytes < 110 * len(rows)


@pytest.mark.parametrize(
    "route",
    [
        {},
        {"group_rows": 20, "block_rows": 6},
        {"group_rows": 20, "block_rows": 6, "broadcast_rows": 0},
    ],
    ids=str,
)
def test_handles_hot_product_with_nulls_empty_ids_and_duplicates(spark, limits, route):
    rows = generate_purchases(40, 90, 450) + [
        ("hot", f"c{customer}", 1) for customer in range(90)
    ]
    rows += [
        (None, "c1", 1),
        ("", "c1", 1),
        ("p1", None, 1),
        ("p2", None, 1),
        ("p1", "", 1),
        ("p3", "", 1),
    ]
    rows += [
        ("returned", "c2", -1),
        ("unknown", "c2", None),
        ("alone", "loner", 1),
        *rows[::3],
    ]
    limits(**route)
    assert collect_sorted_rows(
        baskets.top_co_purchased_products(create_local_table(spark, rows, SCHEMA), 3)
    ) == brute_force_co_purchases(rows, 3)


def test_counts_product_codes_beyond_int32_range(spark):
    code_a, code_b, code_c = (
        position << baskets.MAX_OVERSIZED_BASKETS for position in (1, 2**22, 2**22 + 1)
    )
    rows = [("a", [code_a, code_b, code_c], 3), ("b", [code_b, code_c], 2)]
    blocks_df = create_local_table(
        spark, rows, "customer_id string, basket array<bigint>, size bigint"
    )
    assert collect_sorted_rows(baskets._count_co_purchases(blocks_df, 1)) == [
        (code_a, code_b, 1),
        (code_b, code_c, 2),
        (code_c, code_b, 2),
    ]
