"""Process a table of job requests as one batch, sharing computation across requests."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, expr, lit

from tallypoint.functions.shards import modulo_shard
from tallypoint.operators.coresets import coreset_size, solve_on_coresets
from tallypoint.operators.kcenter import explode_centers
from tallypoint.operators.popularity import ALL_COUNTRIES, popularity
from tallypoint.operators.ranking import with_row_number
from tallypoint.operators.scoring import compute_objectives
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.workspace import CountedFrame, create_local_table, materialize
from tallypoint.sources.requests import popularity_requests, two_round_requests
from tallypoint.sources.store import TableStore
from tallypoint.sources.tables import write_table

SETTING_COLUMNS = ["k", "z", "shards"]


def process_popularity_requests(
    requests: DataFrame, transactions: DataFrame, output: str
) -> DataFrame:
    """Write results to ``output/answers``, partitioned by request, and rejection reasons to ``output/refused``.

    Buyers are counted once for all requests, and each country is ranked once per sort order.
    Returns ``request_id, position, status, product_id, popularity``. A request with no products
    gets one row at position 0 with status ``invalid`` or ``empty``.
    """
    parsed = popularity_requests(requests)
    parsed.filter("reason is not null").select("request_id", "reason").write.parquet(
        f"{output}/refused"
    )
    request_params = parsed.selectExpr(
        "request_id", "list_length", "country as scope", "list_length > 0 as is_top"
    )
    valid_requests = CountedFrame.of(request_params.filter("reason is null"))
    scopes = CountedFrame(valid_requests.frame.select("scope"), valid_requests.rows)
    sort_modes = CountedFrame(
        valid_requests.frame.select("scope", "is_top").distinct(), valid_requests.rows
    )

    with_scope = transactions.withColumn(
        "scope", explode(array("country", lit(ALL_COUNTRIES)))
    )
    counts = popularity(
        with_scope.join(scopes.for_join(), "scope", "left_semi"), by=["scope"]
    )
    sort_keys = [expr("if(is_top, -popularity, 0)"), "product_id"]
    ranked = with_row_number(
        counts.join(sort_modes.for_join(), "scope"), ["scope", "is_top"], sort_keys
    )
    products = ranked.join(valid_requests.for_join(), ["scope", "is_top"]).filter(
        "position <= list_length or not is_top"
    )

    results = products.selectExpr(
        "request_id", "position", "'ok' as status", "product_id", "popularity"
    )
    unmatched_requests = parsed.join(
        results.filter("position = 1"), "request_id", "left_anti"
    )
    status_expr = "if(reason is null, 'empty', 'invalid') as status"
    all_results = results.unionByName(
        unmatched_requests.selectExpr("request_id", "0L as position", status_expr), True
    )
    return write_table(all_results, f"{output}/answers", partition_by="request_id")


def process_two_round_requests(
    requests: DataFrame, points: DataFrame, root: str, settings_per_commit: int = 8
) -> TableStore:
    """Cluster ``points`` for each request and write the ``summaries``, ``centers`` and ``refused`` tables.

    Requests with identical settings are solved once, and those with the same shard count (L) share a traversal.
    Each commit persists a batch of completed requests, so a restarted run processes only the pending ones.
    """
    store = TableStore(points.sparkSession, root, keys={"refused": ["request_id"]})
    parsed = two_round_requests(requests)
    pending = parsed.filter("reason is null").drop("reason")
    if store.has("summaries"):
        pending = pending.join(store.read("summaries"), "request_id", "left_anti")
    store.update(
        refused=parsed.filter("reason is not null").select("request_id", "reason")
    )

    settings_iter = (
        pending.select(*SETTING_COLUMNS)
        .distinct()
        .orderBy("shards", "k", "z")
        .toLocalIterator()
    )
    while (
        settings := list(islice(settings_iter, settings_per_commit))
    ) or not store.has("summaries"):
        store.update(
            **_solve_settings(points.select("point_id", "features"), pending, settings)
        )
    return store


def _lookup_by_setting(values: list[int | Column]) -> Column:
    return array(*map(lit, values)).cast("array<bigint>")[col("setting")]


def _build_shared_coresets(points: DataFrame, rows: list[Row]) -> DataFrame:
    """Build each setting's coresets with one traversal per shard count, as smaller coresets are prefixes of larger ones."""
    sizes = [coreset_size(row.k, row.z) for row in rows]
    max_size_by_shard_count = dict(
        sorted((row.shards, size) for row, size in zip(rows, sizes))
    )
    structs_sql = ", ".join(map(str, max_size_by_shard_count.items()))
    sharded = points.selectExpr(
        "*",
        f"inline(cast(array({structs_sql}) as array<struct<shards int, longest int>>))",
    )
    sharded = sharded.withColumn("shard", modulo_shard("point_id", col("shards")))
    coresets = farthest_first(
        sharded, ["shards", "shard"], col("longest"), prefixes=sizes
    )

    exploded = coresets.withColumn(
        "setting", explode(lit(list(range(len(rows)))).cast("array<int>"))
    )
    matched = exploded.filter(
        col("shards") == _lookup_by_setting([row.shards for row in rows])
    )
    weight = _lookup_by_setting([col(f"weight_at_{size}") for size in sizes]).alias(
        "weight"
    )
    return matched.filter(col("pick") <= _lookup_by_setting(sizes)).select(
        "setting", "shard", "pick", "point_id", "features", weight
    )


def _solve_settings(
    points: DataFrame, requests: DataFrame, rows: list[Row]
) -> dict[str, DataFrame]:
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    settings = create_local_table(
        points.sparkSession, indexed_rows, "setting int, k int, z int, shards int"
    )
    k, z = (_lookup_by_setting([row[name] for row in rows]) for name in "kz")
    solutions = materialize(
        solve_on_coresets(_build_shared_coresets(points, rows), k, z, ["setting"])
    )
    centers = explode_centers(solutions).select(
        "setting", "pick", "point_id", "features"
    )

    scores = compute_objectives(
        points,
        centers.withColumnRenamed("pick", "center_id"),
        "setting",
        [row.z for row in rows],
    )
    batch_requests = requests.join(settings, SETTING_COLUMNS)
    scored = batch_requests.join(scores, ["setting", "z"], "left")
    # With no input points, the first guess has radius 0 and succeeds with no centers.
    summaries = scored.join(solutions, "setting", "left").selectExpr(
        "request_id",
        *SETTING_COLUMNS,
        "coalesce(point_count, 0) as point_count",
        "coalesce(array_size(centers), 0) as center_count",
        "coalesce(initial_radius, 0) as initial_radius",
        "coalesce(radius, 0) as final_radius",
        "coalesce(guess, 1) as guesses",
        "objective",
    )
    request_centers = batch_requests.join(centers, "setting").select(
        "request_id", "pick", "point_id", "features"
    )
    return {"summaries": summaries, "centers": request_centers}
