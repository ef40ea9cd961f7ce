"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two similar sets share a shingle in their short prefixes under any global ordering. The prefixes of the
first ordering are indexed to generate candidate pairs. A candidate must also share a prefix shingle under
every other ordering before its overlap is computed.

Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than the shingle
width is a single shingle. A null text or one without words has no shingles and never matches.

Rong et al., *Efficient and scalable processing of string similarity join*, 2013.
"""

from __future__ import annotations

from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bit_or,
    bool_or,
    coalesce,
    col,
    expr,
    forall,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallypoint.llm.frames import unused_column_name, drop_documents_by_id
from tallypoint.llm.shingles import (
    SimilaritySettings,
    build_ordered_sets,
    shingle_count,
)
from tallypoint.operators.graph import component_roots
from tallypoint.operators.skew import (
    skew_aware_join,
    join_salted_aggregates,
    collect_salts,
)
from tallypoint.runtime.limits import limit
from tallypoint.runtime.workspace import StagedTable

# At or below this many remaining pairs per index entry, verifying them all is cheaper than another pivot round.
_PAIRS_PER_ENTRY = 256


def similarity_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in each document's connected component.

    Rows with the same id form one node, so duplicate rows get the same result. A row with a null id
    has no edges, and its ``component_id`` is null.
    """
    docs_with_counts = docs.withColumn("n_shingles", shingle_count(similarity.width))
    root_col = unused_column_name(docs_with_counts)
    roots = _find_component_roots(docs, similarity).select(struct("*").alias(root_col))
    joined = docs_with_counts.join(
        roots, col("doc_id") == col(root_col)["node"], "left"
    )
    return joined.withColumn(
        "component_id", coalesce(col(root_col)["root"], "doc_id")
    ).drop(root_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component. Duplicate rows and rows with a null id are kept once."""
    return drop_documents_by_id(
        docs,
        _find_component_roots(docs, similarity).select(col("node").alias("doc_id")),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets as ``doc_id, other_id, jaccard``, and duplicates as ``doc_id, original_id``.

    Each shingle set is identified by its smallest document id, and the duplicates map the other documents to it.
    Unlike the components, this result is quadratic in the size of a near-duplicate cluster.
    """
    sets, duplicates = build_ordered_sets(docs, similarity)
    index = _build_prefix_index(sets.frame.withColumn("component", col("doc_id")))
    candidates = _generate_candidate_pairs(
        index, index, expr("doc_id < other_id"), similarity
    )
    return sets.replace_with(
        _verify_candidate_pairs(candidates, sets.frame, similarity)
    ).frame, duplicates.frame.drop("digest")


def _find_component_roots(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return connected components as ``node, root``, without enumerating all pairs in a near-duplicate cluster.

    Each set is first compared with a few pivots, which connects most of a cluster. After that only
    cross-component candidates can change the result, and all of those are verified.
    """
    sets, duplicates = build_ordered_sets(docs, similarity)

    def merge_components(known_edges: DataFrame, candidates: DataFrame) -> StagedTable:
        return component_roots(
            known_edges.union(
                _verify_candidate_pairs(candidates, sets.frame, similarity).drop(
                    "jaccard"
                )
            )
        )

    index = _build_prefix_index(sets.frame.withColumn("component", col("doc_id")))
    roots = merge_components(
        duplicates.frame.drop("digest"), _pivot_pairs(index, col("centrality"))
    )
    pending_pairs = inf
    temp_tables = [sets, duplicates]
    for iteration in count():
        cross_component = _find_cross_component_entries(sets.frame, roots.frame)
        temp_tables.append(cross_component)
        index = cross_component.frame
        prev_pending_pairs = pending_pairs
        num_entries, pending_pairs = index.agg(
            F.count("*"), expr("sum(if(component = largest, 0, entries))")
        ).first()
        if not num_entries:
            break
        temp_tables.append(roots)
        if (
            pending_pairs <= _PAIRS_PER_ENTRY * num_entries
            or 2 * pending_pairs > prev_pending_pairs
        ):
            is_canonical_pair = expr(
                "other_component = largest or component < other_component"
            )
            roots = merge_components(
                roots.frame,
                _generate_candidate_pairs(
                    index.filter("component != largest"),
                    index,
                    is_canonical_pair,
                    similarity,
                ),
            )
            break
        roots = merge_components(
            roots.frame,
            _pivot_pairs(index, xxhash64("doc_id", "shingle", lit(iteration))),
        )
    for table in temp_tables:
        table.remove()
    return roots.frame


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Build one entry per ``shingle`` in each set's first prefix. ``left`` counts the shingles from that position on."""
    prefix = col("prefixes")[0]
    projected = sets.select(
        "doc_id",
        "size",
        "centrality",
        "component",
        size("shared").alias("shared"),
        prefix.alias("prefix"),
    )
    entries = projected.withColumn("last", size("prefix") - 1).select(
        "*", posexplode("prefix").alias("place", "shingle")
    )
    derived_columns = {
        "left": expr("shared - place"),
        "is_probe": expr("place in (0, last div 2, last)"),
    }
    return entries.withColumns(derived_columns).drop(
        "shared", "prefix", "last", "place"
    )


def _pivot_pairs(index: DataFrame, pivot_score: Column) -> DataFrame:
    """Pair each set with the entry of highest ``pivot_score`` for its first, middle and last prefix shingles."""
    pivots = index.groupBy("shingle").agg(
        max_by("doc_id", pivot_score).alias("other_id"),
        collect_salts("doc_id"),
        bool_or("is_probe").alias("probed"),
    )
    probes = index.filter("is_probe").select("shingle", "doc_id")
    pairs = join_salted_aggregates(
        probes, pivots.filter("probed"), ["shingle"], "doc_id"
    )
    return pairs.filter("doc_id != other_id").select("doc_id", "other_id").distinct()


def _find_cross_component_entries(sets: DataFrame, roots: DataFrame) -> StagedTable:
    """Return index entries for shingles in multiple components, with the ``largest`` component and total ``entries``."""
    labelled = sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    index = _build_prefix_index(
        labelled.withColumn("component", coalesce("root", "doc_id"))
    ).drop("centrality")
    component_counts = index.groupBy("shingle", "component").agg(
        F.count("*").alias("entries"), collect_salts("doc_id")
    )
    shingle_stats = component_counts.groupBy("shingle").agg(
        max_by("component", "entries").alias("largest"),
        F.sum("entries").alias("entries"),
        bit_or("salts").alias("salts"),
        F.count("*").alias("components"),
    )
    # Materialise so that a tie for the largest component is broken the same way for all entries of a shingle.
    cross_component = StagedTable(
        shingle_stats.filter("components > 1").drop("components")
    )
    return cross_component.replace_with(
        join_salted_aggregates(index, cross_component.frame, ["shingle"], "doc_id")
    )


def _generate_candidate_pairs(
    entries: DataFrame,
    other_entries: DataFrame,
    wanted: Column,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return pairs that satisfy ``wanted`` and share a shingle with enough shingles remaining to reach the threshold."""
    other_entries = other_entries.selectExpr(
        "shingle",
        "doc_id as other_id",
        *[f"{name} as other_{name}" for name in ("size", "left", "component")],
    )
    join_condition = wanted & _is_similar(least("left", "other_left"), similarity)
    block_rows = limit(entries.sparkSession, "block_rows")
    pairs = skew_aware_join(
        entries,
        other_entries,
        ["shingle"],
        join_condition,
        ids=("doc_id", "other_id"),
        rows=block_rows,
    )
    return pairs.select("doc_id", "other_id").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the candidates that pass the prefix filter for every ordering and meet the Jaccard threshold."""
    pairs = joined = StagedTable(candidates).frame
    for join_key, salt_col, prefix in (
        ("doc_id", "other_id", ""),
        ("other_id", "doc_id", "other_"),
    ):
        aliased_sets = sets.select(
            col("doc_id").alias(join_key),
            *[
                col(name).alias(prefix + name)
                for name in ("size", "shared", "prefixes")
            ],
        )
        joined = join_salted_aggregates(
            joined,
            pairs.groupBy(join_key)
            .agg(collect_salts(salt_col))
            .join(aliased_sets, join_key),
            [join_key],
            salt_col,
        )
    passes_prefix_filter = forall(
        zip_with("prefixes", "other_prefixes", arrays_overlap),
        lambda overlaps: overlaps,
    )
    with_overlap = joined.withColumn(
        "overlap",
        when(passes_prefix_filter, size(array_intersect("shared", "other_shared"))),
    )
    similar_pairs = with_overlap.filter(_is_similar(col("overlap"), similarity))
    return similar_pairs.selectExpr(
        "doc_id", "other_id", "overlap / (size + other_size - overlap) as jaccard"
    )


def _is_similar(overlap: Column, similarity: SimilaritySettings) -> Column:
    return (100 + similarity.percent) * overlap.cast(
        "bigint"
    ) >= similarity.percent * expr("size + other_size")
