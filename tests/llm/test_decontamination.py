"""Test benchmark decontamination against a brute-force search for every n-gram at every position."""

import random
import re

import pytest

from tallypoint.llm.decontamination import (
    detect_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from tallypoint.runtime.workspace import create_local_table
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    windows = [
        (item_id, tokenize(text)[start : start + 13])
        for item_id, text in items
        for start in range(max(len(tokenize(text)) - 12, 1))
    ]
    for doc_id, text in sorted(rows):
        words = tokenize(text)
        matches = [
            (item_id, start, len(ngram))
            for item_id, ngram in windows
            for start in range(len(words))
            if ngram and words[start : start + len(ngram)] == ngram
        ]
        matched_positions = {
            start + offset for _, start, length in matches for offset in range(length)
        }
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in matches if item_id is not None}
        )
        yield doc_id, len(words), len(matched_positions), item_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("broadcast_windows", [1_000_000, 25])
def test_detection_matches_brute_force_for_long_and_short_items(
    spark, broadcast_windows
):
    rng = random.Random(4)
    passages = [
        corpus.generate_words(rng, length)
        for length in (1, 2, 3, 7, 12, 13, 14, 30, 40)
    ]
    items = [(index + 5, " ".join(words)) for index, words in enumerate(passages)]
    items += [
        items[-1],
        (100, items[-1][1]),
        (None, "one"),
        (101, None),
        (102, "?!"),
        (103, "école İ x"),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *["one" + " pad" * padding for padding in (19, 20)],
    ]
    for _ in range(80):
        excerpts = [
            corpus.apply_random_edits(rng, rng.choice(passages), rng.randrange(2))
            for _ in range(2)
        ]
        words = (
            excerpts[0]
            + corpus.generate_words(rng, rng.choice([0, 1, 300]))
            + excerpts[1]
        )
        texts.append(
            rng.choice([" ", ", ", "_", "\n"])
            .join(words)
            .replace("x", rng.choice("xX"))
        )
    rows = corpus.assign_shuffled_ids(texts)
    result = detect_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        broadcast_windows=broadcast_windows,
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == list(brute_force_contamination(rows, items))


def test_removes_contaminated_spans_including_at_end_of_long_text(spark):
    texts = [
        "(Keep) Red, green; BLUE! this.",
        "pad " * 300_000 + "red green blue",
        "clean",
        None,
    ]
    result = remove_contaminated_spans(
        detect_contamination(
            documents(spark, texts), benchmark(spark, [(1, "red green blue")])
        )
    )
    assert [text for _, text in collect_sorted_rows(result, "doc_id", "text")] == [
        "(Keep) this.",
        "pad " * 300_000,
        "clean",
        None,
    ]


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (None, "a b"),
        (None, "c"),
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (2, "c"),
        (2, "c"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    items = corpus.with_clashing_columns(benchmark(spark, [(1, "a b")]))
    result = detect_contamination(docs, items)
    decontaminated_df = drop_contaminated(docs, items)
    assert collect_sorted_rows(result, "doc_id", "text", "n_hit") == [
        (*row, 2 * (row[1] == "a b")) for row in rows
    ]
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == [
        row for row in rows if row[1] == "c"
    ]
    for df in (result, decontaminated_df):
        corpus.assert_clashing_columns_preserved(df)


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            detect_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )
    assert collect_sorted_rows(
        detect_contamination(documents(spark, ["a"]), benchmark(spark, [])),
        "n_hit",
        "contaminated",
    ) == [(0, False)]
