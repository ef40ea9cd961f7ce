"""Test substring deduplication against a brute-force lookup of all word n-grams."""

import random

import pytest

from tallypoint.llm import exchange, substring_dedup
from tallypoint.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import documents, split_words
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(rows, window):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return result


def collect_dedup_results(result_df):
    return [
        (*fields, split_words(text))
        for *fields, text in collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_removed", "text"
        )
    ]


@pytest.mark.parametrize(("window", "seed"), [(50, 13), (7, 1), (3, 9)])
def test_matches_brute_force_on_passages_near_window_length(
    spark, limits, window, seed
):
    limits(group_rows=500)
    rng = random.Random(window)
    source_words = corpus.generate_words(rng, 4 * window)
    texts = [*corpus.EDGE_CASE_TEXTS, "same " * 60, *[" ".join(source_words)] * 25]
    for _ in range(50):
        start = rng.randrange(2 * window)
        length = window + rng.choice([-1, 0, 1, window])
        padding = [
            corpus.generate_words(rng, rng.randrange(20), vocabulary=3)
            for _ in range(2)
        ]
        passage = corpus.apply_random_edits(
            rng, source_words[start : start + length], rng.randrange(2)
        )
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(padding[0] + passage + padding[1])
        )
    rows = corpus.assign_shuffled_ids(texts)
    assert collect_dedup_results(
        remove_repeated_passages(documents(spark, rows), window, seed, sweeps=2)
    ) == brute_force_substring_dedup(rows, window)


def test_removes_duplicate_passage_at_end_of_very_long_text(spark):
    passage = [f"p{i}" for i in range(50)]
    long_text = " ".join([*(f"w{i}" for i in range(400_000)), *passage])
    result_df = remove_repeated_passages(
        documents(spark, [" ".join(passage), long_text]), sweeps=1
    )
    assert collect_sorted_rows(result_df, "doc_id", "removed_spans") == [
        (0, []),
        (1, [{"start": 400_000, "end": 400_050}]),
    ]


def test_shuffles_few_keys_when_duplicates_are_rare(spark, monkeypatch):
    emitted_count = spark.sparkContext.accumulator(0)

    def spy_shared_occurrences(source, emit, *args, **kwargs):
        def emit_and_count(batches):
            for records in emit(batches):
                emitted_count.add(len(records))
                yield records

        return exchange.shared_occurrences(source, emit_and_count, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "shared_occurrences", spy_shared_occurrences)
    words_by_doc = [[f"w{doc_id}-{i}" for i in range(2_000)] for doc_id in range(20)]
    words_by_doc[7][900:950] = words_by_doc[3][100:150]
    texts = [" ".join(words) for words in words_by_doc]
    assert collect_dedup_results(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_substring_dedup(list(enumerate(texts)), 50)
    assert 0 < emitted_count.value < 20 * 2_000 / 10


def test_handles_null_ids_duplicate_rows_shared_ids_and_clashing_columns(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n a b\tc  y"),
        (2, "x\n a b\tc  y"),
        (2, "q r s t"),
        (3, None),
    ]
    result_df = remove_repeated_passages(
        corpus.with_clashing_columns(documents(spark, rows)), 3, 2, 1
    )
    expected = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "q r s t"),
        (2, "x\n y"),
        (2, "x\n y"),
        (3, None),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected
    corpus.assert_clashing_columns_preserved(result_df)


@pytest.mark.parametrize("texts", [[], [None, ""], ["nothing " * 99, "repeats " * 99]])
def test_search_terminates_when_no_candidates_remain(spark, texts):
    assert collect_dedup_results(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_substring_dedup(list(enumerate(texts)), 50)
