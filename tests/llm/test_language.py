"""Test cross-parsing against substring search, and language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallypoint.errors import InvalidArgument
from tallypoint.llm.language import LanguageModel, identify_languages, train_languages
from tallypoint.llm.suffix_automaton import SuffixAutomaton
from tallypoint.runtime.workspace import create_local_table
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

# The first two languages share an alphabet, and the third has no spaces.
SYLLABLES = {
    "aa": ["ka", "ri", "mo", "tu"],
    "bb": ["ki", "ra", "mu", "to"],
    "cc": ["山", "川", "の", "は"],
}


def generate_text(rng, lang, num_words=30):
    separator = "" if lang == "cc" else " "
    return separator.join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return create_local_table(spark, rows, "text string, lang string")


def predict_languages(spark, model, texts):
    return [
        row[1:]
        for row in collect_sorted_rows(
            identify_languages(documents(spark, texts), model),
            "doc_id",
            "lang_pred",
            "score",
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, lang), lang)
        for lang in ["aa"] * 300 + ["bb"] * 10 + ["cc"] * 10
    ]
    rows += [*rows[:5], (None, "dd"), ("123", "dd"), ("unlabelled", None)]
    return train_languages(
        corpus.with_clashing_columns(make_labelled_df(spark, rows)),
        sample_docs=100,
        sample_chars=8_000,
    )


@given(st.text("ab", max_size=30), st.text("abc", min_size=1, max_size=30))
def test_phrase_count_matches_greedy_longest_match_parsing(sample, text):
    expected_count, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in sample
        )
        expected_count, remaining = (
            expected_count + 1,
            remaining[max(match_length, 1) :],
        )
    columns = [np.array([byte]) for byte in text.encode()]
    assert SuffixAutomaton.of(sample.encode()).count_phrases(columns).tolist() == [
        expected_count
    ]


def test_classifies_held_out_texts_despite_class_imbalance(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 40
    predictions = predict_languages(
        spark, model, [generate_text(rng, lang, 6).upper() + "?!" for lang in languages]
    )
    assert (
        sorted(model.automata) == list(SYLLABLES) and model.automata["aa"].size <= 8_100
    )
    assert [lang for lang, _ in predictions] == languages and all(
        0.5 < score <= 1 for _, score in predictions
    )


def test_majority_language_sample_is_full_and_independent_of_duplicates_and_partitioning(
    spark,
):
    rng = random.Random(4)
    rows = [(generate_text(rng, lang), lang) for lang in ["aa"] * 2_000 + ["bb"]]
    training_dfs = make_labelled_df(spark, rows), make_labelled_df(
        spark, rows[::-1] + rows[:1] * 1_000
    ).repartition(7)
    baseline, repartitioned = (
        train_languages(df, sample_docs=50, sample_chars=2_560).automata
        for df in training_dfs
    )
    assert sorted(baseline) == ["aa", "bb"] and 1_000 < baseline["aa"].size <= 2_600
    assert all(
        np.array_equal(baseline[lang].edges, repartitioned[lang].edges)
        for lang in baseline
    )


def test_very_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    assert predict_languages(
        spark,
        model,
        [generate_text(rng, "aa", 2_000) + generate_text(rng, "bb", 600) * 1_000],
    ) == [("bb", 1)]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 ?", "😀 ½"])
        == [("und", 0)] * 5
    )
    assert all(
        lang in SYLLABLES for lang, _ in predict_languages(spark, model, ["ж", "µ"])
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel(dict.fromkeys(["zz", "yy"], SuffixAutomaton.of(b"abc ")))
    assert predict_languages(spark, tied_model, ["abc"]) == [("yy", 0.5)]


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark, model):
    docs_df = corpus.with_clashing_columns(
        documents(spark, [(None, "karimo"), (1, "kiramu"), (1, "kiramu")])
    )
    result_df = identify_languages(docs_df.selectExpr("*", "'old' as score"), model)
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred") == [
        (None, "aa"),
        (1, "bb"),
        (1, "bb"),
    ]
    corpus.assert_clashing_columns_preserved(result_df)


def test_handles_empty_tables_and_rejects_too_many_languages(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(
        spark, train_languages(make_labelled_df(spark, [])), ["abc"]
    ) == [("und", 0)]
    with pytest.raises(InvalidArgument, match="300 languages"):
        train_languages(make_labelled_df(spark, [("abc", str(i)) for i in range(300)]))
