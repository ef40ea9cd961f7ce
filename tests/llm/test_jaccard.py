"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tallypoint.llm import jaccard
from tallypoint.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tallypoint.llm.shingles import SimilaritySettings
from tests.llm import corpus
from tests.llm.corpus import documents, split_words
from tests.support import collect_sorted_rows


def build_shingle_sets(rows, width):
    tokenized = {
        doc_id: split_words((text or "").encode().lower().decode())
        for doc_id, text in sorted(rows)
    }
    starts = {
        doc_id: range(max(len(words) - width + 1, bool(words)))
        for doc_id, words in tokenized.items()
    }
    return {
        doc_id: frozenset(
            tuple(words[start : start + width]) for start in starts[doc_id]
        )
        for doc_id, words in tokenized.items()
    }


def links(shingle_sets, threshold_percent):
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_duplicate_groups(rows, similarity):
    shingle_sets = build_shingle_sets(rows, similarity.width)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for pair in links(shingle_sets, similarity.percent):
        min_id, max_id = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = {
            doc_id: min_id if component_id == max_id else component_id
            for doc_id, component_id in component_ids.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def make_near_duplicates():
    """Generate exact duplicates, near duplicates above and below the threshold, chained edits and shared footers."""
    rng = random.Random(3)
    footer, chain_words = corpus.generate_words(rng, 40), corpus.generate_words(rng, 60)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "ONE",
        "a a a",
        "a a a a",
        "a a a a a",
        "A a a a a a",
        "É",
        "é",
    ]
    for length, count in ((8, 10), (30, 20), (70, 90), (200, 10)):
        base_words = corpus.generate_words(rng, length)
        texts += [
            " ".join(corpus.apply_random_edits(rng, base_words, rng.randrange(6)))
            for _ in range(count)
        ]
    texts += [
        " ".join(corpus.generate_words(rng, body_length) + footer)
        for body_length in range(1, 25)
    ]
    texts += [
        " ".join(chain_words := corpus.apply_random_edits(rng, chain_words, 1))
        for _ in range(30)
    ]
    return corpus.assign_shuffled_ids(texts)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(2, 50, 1, 1),
        SimilaritySettings(3, 100, 2, 1),
    ],
)
def test_components_match_brute_force(spark, similarity):
    result = similarity_components(documents(spark, make_near_duplicates()), similarity)
    assert collect_sorted_rows(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_duplicate_groups(make_near_duplicates(), similarity)


def test_components_with_extra_pivots_and_split_posting_lists(
    spark, limits, monkeypatch
):
    limits(group_rows=300, block_rows=5)
    monkeypatch.setattr(jaccard, "_PAIRS_PER_ENTRY", 0)
    result = similarity_components(documents(spark, make_near_duplicates()))
    assert collect_sorted_rows(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_duplicate_groups(make_near_duplicates(), SimilaritySettings())


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    shingle_sets = build_shingle_sets(make_near_duplicates(), 5)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs, duplicates = find_similar_pairs(documents(spark, make_near_duplicates()))
    expected = links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 75
    )
    assert collect_sorted_rows(pairs) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected
    ]
    assert collect_sorted_rows(duplicates) == [
        (doc_id, canonical_ids[shingles])
        for doc_id, shingles in shingle_sets.items()
        if shingles and canonical_ids[shingles] != doc_id
    ]


def test_threshold_is_inclusive_for_long_texts(spark):
    words = [f"w{index}" for index in range(400_004)]
    texts = [" ".join(words), " ".join(words[:300_004]), " ".join(words[100_001:])]
    result = similarity_components(
        documents(spark, texts), SimilaritySettings(sweeps=1)
    )
    assert collect_sorted_rows(result, "doc_id", "n_shingles", "component_id") == [
        (0, 400_000, 0),
        (1, 300_000, 0),
        (2, 299_999, 2),
    ]


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A B"), (3, None), (4, None)]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    result = similarity_components(docs, SimilaritySettings(sweeps=1))
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (None, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    deduplicated_df = drop_near_duplicates(docs, SimilaritySettings(sweeps=1))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,)]
    for df in (result, deduplicated_df):
        corpus.assert_clashing_columns_preserved(df)


def test_empty_table(spark):
    assert collect_sorted_rows(similarity_components(documents(spark, []))) == []
