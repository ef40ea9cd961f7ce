"""Test line deduplication against brute-force pairwise edit distances."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallypoint.errors import InvalidArgument
from tallypoint.llm.line_dedup import remove_repeated_lines
from tallypoint.llm.neighbourhoods import TokenizedLines, is_within_edit_distance
from tests.llm import corpus
from tests.llm.corpus import documents, split_words
from tests.support import collect_sorted_rows

LINE = st.lists(st.sampled_from("ab"), min_size=4, max_size=8)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_word != right_word),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_line_dedup(rows, max_edits, min_words):
    def is_duplicate(words, seen_words):
        return (
            words == seen_words
            or min(len(words), len(seen_words)) >= min_words
            and edit_distance(words, seen_words) <= max_edits
        )

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for line_index, words in enumerate(tuple(split_words(line)) for line in lines):
            if words and any(is_duplicate(words, seen_words) for seen_words in seen):
                removed_indices.append(line_index)
            seen.add(words)
        deduped_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_indices
        )
        result.append(
            (
                doc_id,
                len(lines),
                removed_indices,
                None if text is None else deduped_text,
            )
        )
    return result


@given(LINE, LINE, st.integers(0, 3))
def test_lines_share_a_variant_iff_within_edit_distance(left, right, max_edits):
    def get_variant_keys(lines):
        return {key for _, keys in lines.variants(max_edits) for key in keys}

    left_lines, right_lines = (
        TokenizedLines(pa.array([" ".join(words)]))
        for words in (left, ["x y z\n", *right])
    )
    is_close = edit_distance(left, right) <= max_edits
    assert (
        bool(get_variant_keys(left_lines) & get_variant_keys(right_lines))
        == is_within_edit_distance(left, right, max_edits)
        == is_close
    )
    assert (
        set(left_lines.segments(max_edits, 4)[1])
        & set(right_lines.segments(max_edits, 4)[1])
        or not is_close
    )


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 8), (2, 5), (0, 1)])
def test_matches_brute_force_on_near_duplicate_and_boilerplate_lines(
    spark, limits, max_edits, min_words
):
    limits(group_rows=500)
    rng = random.Random(max_edits)
    templates = [
        corpus.generate_words(rng, length, vocabulary=30) for length in range(2, 14)
    ]

    def generate_line():
        words = corpus.apply_random_edits(rng, rng.choice(templates), rng.randrange(4))
        return rng.choice(
            ["", "a footer", " ".join(words), "\t".join(words) + "\r", " ".join(words)]
        )

    rows = corpus.assign_shuffled_ids(
        [
            *corpus.EDGE_CASE_TEXTS[:-1],
            *["\n".join(generate_line() for _ in range(7)) for _ in range(50)],
        ]
    )
    result_df = remove_repeated_lines(documents(spark, rows), max_edits, min_words)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_lines", "removed_lines", "text"
    ) == brute_force_line_dedup(rows, max_edits, min_words)


def test_handles_very_long_lines_and_large_line_counts(spark):
    words = [f"w{i}" for i in range(300_000)]
    texts = [
        " ".join(words),
        " ".join([*words[:-9], "other", *words[-8:]]),
        "again\n" * 50_000,
    ]
    result_df = remove_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, ""),
        (2, "again\n"),
    ]


def test_handles_null_ids_duplicate_rows_shared_ids_and_clashing_columns(spark):
    rows = [(None, "a\na"), (1, "a\nb\na"), (1, "a\nb\na"), (2, "b\nc"), (2, "d\ne")]
    result_df = remove_repeated_lines(
        corpus.with_clashing_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (None, "a\na"),
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "c"),
        (2, "d\ne"),
    ]
    corpus.assert_clashing_columns_preserved(result_df)


def test_handles_empty_table_and_rejects_invalid_arguments(spark):
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, []))) == []
    with pytest.raises(InvalidArgument, match="min_words"):
        remove_repeated_lines(documents(spark, []), max_edits=2, min_words=2)
