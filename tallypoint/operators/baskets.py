"""Market basket analysis. Transactions with a null or empty customer id are excluded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    shiftleft,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallypoint.errors import validate_integer
from tallypoint.functions.shards import hash_shard
from tallypoint.operators.popularity import get_distinct_buyer_pairs, count_buyers
from tallypoint.operators.ranking import top_n_per_group, with_row_number
from tallypoint.operators.skew import (
    SkewedGroups,
    skew_aware_join,
    join_salted_aggregates,
    collect_salts,
)
from tallypoint.runtime.limits import limit, get_shuffle_partitions
from tallypoint.runtime.workspace import CountedFrame, create_local_table, materialize

# A product code is its rank by id, followed by one membership bit for each of this many oversized baskets.
MAX_OVERSIZED_BASKETS = 10
OVERSIZED_BASKET_MASK = 2**MAX_OVERSIZED_BASKETS - 1

# Converts a task's row limit into its budget of product codes.
CODES_PER_ROW = 8

# Counting needs a dozen arrays as long as its input, so each task processes its codes in about this many batches.
COUNTING_BATCHES = 32

BUCKET_KEYS = ["lot", "slice"]
TASK_KEYS = [*BUCKET_KEYS, "lane"]


def known_buyer_pairs(transactions: DataFrame) -> DataFrame:
    """Return the distinct ``product_id, customer_id`` pairs of identified customers."""
    return get_distinct_buyer_pairs(transactions.filter("customer_id != ''"))


def top_co_purchased_products(transactions: DataFrame, length: int) -> DataFrame:
    """Return each product's top ``length`` co-purchased products by exact ``shared_buyers`` count.

    The full set of product pairs is never shuffled. Products are hashed into buckets, each basket is
    replicated once per bucket it overlaps, and each bucket's task emits only the top pairs. The largest
    baskets are not expanded into pairs at all: they are encoded as a bitmask in the product codes, and
    the number of bits two products share is added to their count.
    """
    validate_integer("H", length, 1)
    pairs = materialize(known_buyer_pairs(transactions))
    skewed_customers = SkewedGroups(
        pairs, ["customer_id"], limit(pairs.sparkSession, "block_rows")
    )
    basket_sizes = skewed_customers.inside(pairs).groupBy("customer_id").count()
    oversized_customer_ids = [
        row.customer_id
        for row in basket_sizes.orderBy(desc("count"), "customer_id").take(
            MAX_OVERSIZED_BASKETS
        )
    ]
    pairs = pairs.withColumn(
        "giant",
        array_position(
            lit(oversized_customer_ids).cast("array<string>"), col("customer_id")
        ),
    )

    mask = expr("bit_or(shiftright(shiftleft(1, int(giant)), 1)) as mask")
    catalog = with_row_number(
        pairs.groupBy("product_id").agg(mask, collect_salts("customer_id")),
        [],
        ["product_id"],
    )
    catalog = catalog.withColumn(
        "code", shiftleft("position", MAX_OVERSIZED_BASKETS) + col("mask")
    ).drop("position")
    regular_purchases = join_salted_aggregates(
        pairs.filter("giant = 0"), catalog, ["product_id"], "customer_id"
    )

    # Codes make up most of the basket data, so use int instead of bigint when they all fit.
    code = col("code").cast(
        "int" if (catalog.count() + 1) << MAX_OVERSIZED_BASKETS < 2**31 else "bigint"
    )
    counts = _count_co_purchases(
        _build_basket_blocks(
            regular_purchases.select("customer_id", code), skewed_customers
        ),
        length,
    )
    if oversized_customer_ids:
        counts = counts.union(_oversized_basket_candidates(catalog, length))
    shared_buyers = expr(
        f"sum(buyers) + bit_count(code & other_code & {OVERSIZED_BASKET_MASK}) as shared_buyers"
    )
    pair_totals = counts.groupBy("code", "other_code").agg(shared_buyers)
    return (
        top_n_per_group(
            pair_totals, ["code"], [desc("shared_buyers"), "other_code"], length
        )
        .join(catalog.select("code", "product_id"), "code")
        .join(
            catalog.selectExpr("code as other_code", "product_id as other_product_id"),
            "other_code",
        )
        .select(
            "product_id",
            col("position").cast("int"),
            "other_product_id",
            "shared_buyers",
        )
    )


def greedy_max_coverage(transactions: DataFrame, picks: int) -> DataFrame:
    """Greedily select up to ``picks`` products, each time choosing the one with the most uncovered buyers.

    Each iteration drops the baskets of newly covered customers, so later iterations read less data.
    """
    validate_integer("picks", picks, 1)
    uncovered = known_buyer_pairs(transactions)
    selected, covered_count = [], 0
    for pick in range(1, picks + 1):
        uncovered = materialize(uncovered)
        top_product = (
            count_buyers(uncovered).orderBy(desc("popularity"), "product_id").first()
        )
        if top_product is None:
            break
        covered_count += top_product.popularity
        selected.append(
            (pick, top_product.product_id, top_product.popularity, covered_count)
        )
        buyers = CountedFrame(
            uncovered.filter(col("product_id") == top_product.product_id).select(
                "customer_id"
            ),
            top_product.popularity,
        )
        uncovered = uncovered.join(buyers.for_join(), "customer_id", "left_anti")
    schema = "pick int, product_id string, new_buyers bigint, reached_buyers bigint"
    return create_local_table(transactions.sparkSession, selected, schema)


def _build_basket_blocks(
    purchases: DataFrame, skewed_customers: SkewedGroups
) -> DataFrame:
    """Collect each customer's codes into a ``basket`` with its total ``size``, splitting skewed baskets across rows."""
    # Without skew, block is a constant, and partitioning on it would not satisfy the groupBy's required distribution.
    partition_keys = ["customer_id", "block"] if skewed_customers else ["customer_id"]
    partitioned = skewed_customers.deal(purchases, "code", "block").repartition(
        get_shuffle_partitions(purchases.sparkSession), *partition_keys
    )
    basket = sort_array(collect_list("code")).alias("basket")
    blocks = materialize(
        partitioned.groupBy("customer_id", "block").agg(
            basket, count("*").alias("size")
        )
    )
    skewed_blocks = skewed_customers.inside(blocks).drop("slices")
    basket_sizes = skewed_blocks.groupBy("customer_id").agg(
        F.sum("size").alias("size"), collect_salts("block")
    )
    skewed_blocks = join_salted_aggregates(
        skewed_blocks.drop("size"), basket_sizes, ["customer_id"], "block"
    )
    all_blocks = (
        skewed_customers.outside(blocks).unionByName(skewed_blocks).drop("block")
    )
    return materialize(all_blocks) if skewed_customers else all_blocks


def _count_co_purchases(blocks: DataFrame, length: int) -> DataFrame:
    """Return partial counts ``code, other_code, buyers`` that sum to complete counts for each product's top pairs."""
    spark = blocks.sparkSession
    budget = CODES_PER_ROW * limit(spark, "group_rows")
    block_rows = limit(spark, "block_rows")
    load = F.sum(least("size", lit(block_rows)))
    products = blocks.select("size", explode("basket").alias("code")).groupBy("code")
    products = materialize(
        products.agg(load.alias("load"), ceil(load / budget).alias("slices"))
    )
    num_buckets = max(
        (products.agg(F.sum("load")).first()[0] or 0) // budget + 1,
        get_shuffle_partitions(spark),
    )
    hot_products = CountedFrame.of(products.filter("slices > 1").drop("load"))

    # A single-block basket can be routed from its own contents. Other blocks are routed to their buckets by a join.
    is_direct = (col("size") <= block_rows) & lit(hot_products.is_small)
    direct_baskets = _replicate_baskets_to_buckets(
        blocks.filter(is_direct), hot_products, num_buckets
    )
    join_blocks = blocks.filter(~is_direct)
    bucket_routes = materialize(
        _explode_blocks_by_product(join_blocks, hot_products, num_buckets)
        .drop("code", "basket")
        .distinct()
    )
    # A bucket that receives many large baskets is sub-partitioned into lanes by the other product's hash.
    grouped_routes = bucket_routes.unionByName(direct_baskets.drop("basket")).groupBy(
        *BUCKET_KEYS
    )
    skewed_buckets = CountedFrame.of(
        grouped_routes.agg(ceil(F.sum("size") / (2 * budget)).alias("lanes")).filter(
            "lanes > 1"
        )
    )

    def explode_lanes(df: DataFrame, how: str = "left") -> DataFrame:
        with_lane_counts = df.join(skewed_buckets.for_join(), BUCKET_KEYS, how).fillna(
            {"lanes": 1}
        )
        return with_lane_counts.withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        )

    task_routes = explode_lanes(bucket_routes).withColumn(
        "task", xxhash64(*BUCKET_KEYS, "lane")
    )
    join_blocks = join_blocks.drop("size")
    joined = skew_aware_join(
        task_routes,
        join_blocks,
        ["customer_id"],
        lit(True),
        ids=("task", None),
        rows=block_rows,
    )
    task_baskets = explode_lanes(direct_baskets).unionByName(joined.drop("task"))
    task_baskets = task_baskets.toDF(*task_baskets.columns).selectExpr(
        *TASK_KEYS,
        f"if(lanes = 1 and size <= {block_rows}, null, customer_id) as customer_id",
        "if(lanes = 1, basket, filter(basket, code -> pmod(xxhash64(code), lanes) = lane)) as basket",
    )

    # Tasks derive their products' buyers from the baskets. Lanes see only partial baskets, so they need explicit buyer rows.
    bucketed_products = products.select(
        _product_bucket(num_buckets),
        expr("explode(sequence(0, int(slices) - 1)) as slice"),
        "code",
    )
    explicit_buyers = explode_lanes(
        _explode_blocks_by_product(blocks, hot_products, num_buckets), "inner"
    )
    task_products = explicit_buyers.unionByName(
        explode_lanes(bucketed_products).filter("lanes = 1"), allowMissingColumns=True
    )
    task_products = task_products.selectExpr(
        *TASK_KEYS, "customer_id", "bigint(code) as code"
    )

    def count_task_pairs(
        task_key: tuple, product_buyers: pa.Table, baskets: pa.Table
    ) -> pa.Table:
        if not len(baskets):
            return pa.table(
                dict.fromkeys(
                    ["code", "other_code", "buyers"], pa.array([], pa.int64())
                )
            )
        if product_buyers["customer_id"].null_count:
            baskets = _assign_customer_ids(baskets)
            product_buyers = _find_product_buyers(product_buyers["code"], baskets)
        return _count_basket_pairs(
            product_buyers, baskets, budget, None if task_key[0].as_py() < 0 else length
        )

    grouped_products, grouped_baskets = (
        df.repartition(get_shuffle_partitions(spark), *TASK_KEYS).groupBy(*TASK_KEYS)
        for df in (task_products, task_baskets)
    )
    return grouped_products.cogroup(grouped_baskets).applyInArrow(
        count_task_pairs, "code bigint, other_code bigint, buyers bigint"
    )


def _product_bucket(num_buckets: int) -> Column:
    """Return a product's bucket id as ``lot``. A hot product with multiple ``slices`` gets a dedicated negative id."""
    return (
        when(col("slices") > 1, -col("code"))
        .otherwise(hash_shard("code", num_buckets))
        .cast("bigint")
        .alias("lot")
    )


def _explode_blocks_by_product(
    blocks: DataFrame, hot_products: CountedFrame, num_buckets: int
) -> DataFrame:
    """Explode each block into one row per ``code`` with its ``lot``. Hot products are salted by customer into ``slice``."""
    purchases = blocks.withColumn("code", explode("basket")).join(
        hot_products.for_join(), "code", "left"
    )
    salt = hash_shard("customer_id", coalesce("slices", lit(1))).alias("slice")
    return purchases.select(_product_bucket(num_buckets), salt, "code", *blocks.columns)


def _replicate_baskets_to_buckets(
    baskets: DataFrame, hot_products: CountedFrame, num_buckets: int
) -> DataFrame:
    """Replicate each basket once per ``lot`` and ``slice`` of its products. Assumes ``hot_products`` is small."""
    hot_codes = (
        [row.code for row in hot_products.frame.collect()]
        if hot_products.is_small
        else []
    )
    regular_codes = F.filter("basket", lambda code: ~code.isin(hot_codes))
    bucket_ids = array_distinct(
        transform(regular_codes, lambda code: hash_shard(code, num_buckets))
    )
    replicated = baskets.withColumn("lot", explode(bucket_ids)).withColumn(
        "slice", lit(0)
    )
    return replicated.unionByName(
        _explode_blocks_by_product(baskets, hot_products, num_buckets)
        .filter("lot < 0")
        .drop("code")
    )


def _assign_customer_ids(baskets: pa.Table) -> pa.Table:
    """Encode ``customer_id`` as an integer, giving each basket with a null id a unique surrogate id."""
    encoded_ids = baskets["customer_id"].combine_chunks().dictionary_encode().indices
    return pa.table(
        {
            "customer_id": pc.coalesce(encoded_ids, np.arange(-len(baskets), 0)),
            "basket": baskets["basket"],
        }
    )


def _find_product_buyers(codes: pa.ChunkedArray, baskets: pa.Table) -> pa.Table:
    """Return ``code, customer_id`` for every occurrence of one of ``codes`` in a basket."""
    purchases = []
    for batch in baskets.to_batches():
        items = batch["basket"].flatten()
        match_indices = pc.indices_nonzero(
            pc.is_in(items, codes.cast(items.type))
        ).to_numpy()
        basket_indices = np.searchsorted(
            np.cumsum(batch["basket"].value_lengths()), match_indices, "right"
        )
        matched_codes = items.take(match_indices).cast(codes.type)
        purchases.append(
            pa.table(
                {
                    "code": matched_codes,
                    "customer_id": batch["customer_id"].take(basket_indices),
                }
            )
        )
    return pa.concat_tables(purchases)


def _count_basket_pairs(
    product_buyers: pa.Table, baskets: pa.Table, budget: int, length: int | None
) -> pa.Table:
    """Count co-purchases in batches of baskets, keeping each product's top ``length`` pairs, or all if ``None``."""
    product_buyers = product_buyers.select(["code", "customer_id"]).sort_by("code")
    customers = baskets["customer_id"].combine_chunks().dictionary_encode()
    blocks = baskets["basket"]
    items = np.concatenate([chunk.flatten().to_numpy() for chunk in blocks.chunks])
    block_customers, sizes = (
        customers.indices.to_numpy(),
        pc.list_value_length(blocks).to_numpy(),
    )
    buyer_indices = pc.index_in(
        product_buyers["customer_id"], customers.dictionary
    ).to_numpy()
    block_counts = np.bincount(block_customers)
    block_indices = np.argsort(block_customers)[
        _expand_ranges(
            np.cumsum(block_counts)[buyer_indices], block_counts[buyer_indices]
        )
    ]
    ends, sizes, row_codes = (
        np.cumsum(sizes)[block_indices],
        sizes[block_indices],
        np.repeat(product_buyers["code"].to_numpy(), block_counts[buyer_indices]),
    )
    codes, first_rows, product_indices = np.unique(
        row_codes, return_index=True, return_inverse=True
    )
    stride = items.max(initial=0) + 1
    batch_ids = (np.cumsum(sizes) - sizes) // max(budget // COUNTING_BATCHES, 1)

    counts = []
    for rows in np.split(
        np.arange(len(block_indices)),
        first_rows[1:][np.diff(batch_ids[first_rows]) > 0],
    ):
        pair_keys, buyer_counts = _count_values(
            np.repeat(product_indices[batch] * stride, sizes[batch])
            + items[_expand_ranges(ends[batch], sizes[batch])]
            for batch in np.split(rows, np.flatnonzero(np.diff(batch_ids[rows])) + 1)
        )
        code = codes[pair_keys // stride]
        other_code = pair_keys % stride
        selected = np.flatnonzero(code != other_code)
        if length:
            selected = selected[
                np.lexsort(
                    (
                        -(
                            buyer_counts
                            + np.bitwise_count(
                                code & other_code & OVERSIZED_BASKET_MASK
                            )
                        )[selected],
                        code[selected],
                    )
                )
            ]
            selected = selected[
                np.arange(len(selected))
                - np.searchsorted(code[selected], code[selected])
                < length
            ]
        counts.append(
            pa.table(
                {
                    "code": code[selected],
                    "other_code": other_code[selected],
                    "buyers": buyer_counts[selected],
                }
            )
        )
    return pa.concat_tables(counts)


def _expand_ranges(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[end - size, end)``."""
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)


def _count_values(batches: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts, keeping only one batch in memory at a time."""
    values, counts = np.unique(next(batches), return_counts=True)
    for batch in batches:
        values, counts = map(
            np.concatenate, zip((values, counts), np.unique(batch, return_counts=True))
        )
        order = np.argsort(values, kind="stable")
        run_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
        values = values[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
    return values, counts


def _oversized_basket_candidates(catalog: DataFrame, length: int) -> DataFrame:
    """Return pairs that could rank in the top ``length`` through oversized baskets alone, each with a count of 0.

    Products with the same oversized-basket mask differ only by id, so only the first ``length + 1``
    products of each mask are candidates. The top candidates are computed once per mask.
    """
    set_bits = f"explode(filter(sequence(0, {MAX_OVERSIZED_BASKETS - 1}), bit -> getbit(mask, bit) = 1)) as bit"
    candidates = top_n_per_group(catalog, ["mask"], ["code"], length + 1).selectExpr(
        "code as other_code", set_bits
    )
    overlaps = (
        catalog.select("mask")
        .distinct()
        .selectExpr("mask", set_bits)
        .join(candidates, "bit")
    )
    overlaps = overlaps.groupBy("mask", "other_code").count()
    top_candidates = CountedFrame.of(
        top_n_per_group(overlaps, ["mask"], [desc("count"), "other_code"], length + 1)
    )
    return (
        catalog.join(top_candidates.for_join(), "mask")
        .filter("code != other_code")
        .selectExpr("code", "other_code", "0L")
    )
