"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

from pyspark.sql.functions import lower

from tallypoint.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    longest_first,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    assign_shuffled_ids,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def test_finds_duplicate_groups_across_partitions_and_batches(spark, many_partitions):
    header = "a header longer than any splitter " * 4
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, "x" * 3_000_000 + "\n", "x" * 3_000_001]
    texts += [f"{header}{index % 90}" for index in range(200)] + [
        header + " " * (index % 4) for index in range(150)
    ]
    rows = assign_shuffled_ids(texts)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]
    assert collect_sorted_rows(
        find_duplicate_groups(documents(spark, rows), rank=longest_first())
    ) == sorted(expected)


def test_keeps_smallest_id_by_default_and_supports_custom_normalisation(spark):
    docs = documents(spark, [(2, "A  b"), (1, "Ab"), (3, "ab")])
    assert collect_sorted_rows(find_duplicate_groups(docs), "doc_id", "keep_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert collect_sorted_rows(
        find_duplicate_groups(docs, lower), "doc_id", "keep_id"
    ) == [(1, 1), (2, 2), (3, 1)]


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "a"), (4, "a"), (4, "a"), (5, "a"), (None, "b")])
    )
    actual = collect_sorted_rows(
        find_duplicate_groups(docs), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual == [
        (None, None, 1, True),
        (None, 4, 4, False),
        (4, 4, 4, False),
        (4, 4, 4, True),
        (5, 4, 4, False),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (None, "b"),
        (4, "a"),
    ]
    assert_clashing_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert collect_sorted_rows(find_duplicate_groups(documents(spark, []))) == []
