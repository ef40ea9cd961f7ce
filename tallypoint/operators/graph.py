"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from tallypoint.operators.skew import join_salted_aggregates, collect_salts
from tallypoint.runtime.limits import limit
from tallypoint.runtime.tasks import Columns, map_groups
from tallypoint.runtime.workspace import StagedTable

ROOT_SCHEMA = "node bigint, root bigint"


def component_roots(raw_edges: DataFrame) -> StagedTable:
    """Return ``node, root`` for every id in a two-column edge list except the lowest of each component.

    Each iteration links every node and its neighbors to their lowest id and applies path halving, until
    only stars remain. Once the edges fit in one task, a local union-find finishes with the same result.
    """
    endpoints = [
        greatest(*raw_edges.columns).alias("node"),
        least(*raw_edges.columns).alias("root"),
    ]
    edges = StagedTable(raw_edges.select(endpoints).filter("node > root").distinct())
    while edges.frame.count() > limit(raw_edges.sparkSession, "group_rows"):
        edges = edges.replace_with(_contract_edges(edges.frame.select("node", "root")))
        if edges.frame.filter("moved").isEmpty():
            return edges.replace_with(edges.frame.drop("moved"))
    return edges.replace_with(map_groups(edges.frame, [], union_find, ROOT_SCHEMA))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one round of hooking and pointer jumping. Both joins are salted, since one node may have a third of all edges."""
    min_roots = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), collect_salts("root")
    )
    hooked_edges = join_salted_aggregates(
        edges, min_roots, ["node"], "root"
    ).selectExpr(
        "if(root = lowest, node, root) as node",
        "lowest as root",
        "root > lowest as moved",
    )
    grandparents = min_roots.selectExpr("node as root", "lowest as above")
    parents = (
        hooked_edges.groupBy("root")
        .agg(collect_salts("node"))
        .join(grandparents, "root", "left")
    )
    compressed_edges = join_salted_aggregates(
        hooked_edges, parents, ["root"], "node"
    ).selectExpr(
        "node", "coalesce(above, root) as root", "moved or above is not null as moved"
    )
    return compressed_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))


def union_find(edges: Columns) -> Columns:
    """Compute ``component_roots`` within a single task, for edges between ``node`` and ``root``."""
    nodes, endpoints = np.unique(
        np.r_[edges["node"], edges["root"]], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
