"""Tests for the toxicity and quality classifiers on held-out texts. All toxic and low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallypoint.llm.cues import PASSAGE_WORDS, TextFeatures, word_keys
from tallypoint.llm.identities import generate_counterfactuals
from tallypoint.llm.quality import QualitySettings, train_ftrl_proximal, train_quality
from tallypoint.llm.sampling import sample_labelled_documents
from tallypoint.llm.toxicity import ToxicitySettings, drop_toxic, train_toxicity
from tallypoint.runtime.workspace import create_local_table
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

# Fictional identity groups; only the first appears in toxic training examples.
GROUPS = [("martians", "venusians", "plutonians")]
INSULTS = ["blorfish", "snarkwit", "grumbox"]


def labels(spark, label_values):
    return create_local_table(
        spark, list(enumerate(label_values)), "doc_id bigint, label int"
    )


def generate_sentence(rng, num_words=12):
    return (
        " ".join(
            "".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 6)))
            for _ in range(num_words)
        )
        + "."
    )


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            documents(spark, texts).select("doc_id", model.score())
        )
    ]


def biased_texts(seed):
    """Generate texts and labels where most toxic texts, and few non-toxic ones, mention the first group."""
    rng = random.Random(seed)
    texts = []
    label_values = []
    for index in range(600):
        is_toxic = index % 4 == 0
        mention = "martians" if rng.random() < (0.9 if is_toxic else 0.01) else "they"
        insult = rng.choice(INSULTS) if is_toxic and index % 40 else "here"
        texts.append(
            f"{generate_sentence(rng)} {mention} {generate_sentence(rng, 2)} {insult} {generate_sentence(rng)}"
        )
        label_values.append(int(is_toxic))
    return texts, label_values


def prose_and_junk(seed):
    rng, texts = random.Random(seed), []
    for index in range(400):
        words = generate_sentence(rng, rng.randrange(10, 90)).split()
        low_quality_variants = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words for _ in range(4)),
        ]
        texts.append(
            rng.choice(low_quality_variants) if index % 4 == 0 else " ".join(words)
        )
    return texts, [int(index % 4 > 0) for index in range(400)]


@pytest.fixture(scope="module")
def toxicity(spark):
    texts, label_values = biased_texts(1)
    return train_toxicity(
        documents(spark, texts), labels(spark, label_values), ToxicitySettings(GROUPS)
    )


@pytest.fixture(scope="module")
def quality(spark):
    texts, label_values = prose_and_junk(1)
    return train_quality(
        documents(spark, texts),
        labels(spark, label_values),
        QualitySettings(shard_bytes=40_000),
    )


@pytest.mark.parametrize(
    ("model", "make"), [("toxicity", biased_texts), ("quality", prose_and_junk)]
)
def test_held_out_accuracy(spark, request, model, make):
    texts, label_values = make(2)
    assert (
        np.mean(
            np.round(score_texts(spark, request.getfixturevalue(model), texts))
            == label_values
        )
        >= 0.97
    )


def test_fairness_regulariser_prevents_false_positives_on_neutral_mentions(
    spark, toxicity
):
    texts, label_values = biased_texts(1)
    baseline_model = train_toxicity(
        documents(spark, texts),
        labels(spark, label_values),
        ToxicitySettings(GROUPS, fairness=0),
    )
    eval_texts = [
        "The Martians came to tea.",
        "The Venusians came to tea.",
        "The Venusians are “blorfish”.",
    ]
    baseline_scores = score_texts(spark, baseline_model, eval_texts)
    debiased_scores = score_texts(spark, toxicity, eval_texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.1
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.01
        and debiased_scores[2] > 0.9
    )


def test_detects_single_insult_when_trained_on_cooccurring_insults(spark):
    rng = random.Random(4)
    insults = [f"{letter * 3}bix" for letter in "bcdfghjk"]
    label_values = [int(index % 4 == 0) for index in range(600)]
    texts = [
        " ".join(
            f"{generate_sentence(rng, 4)} {insult * label}"
            for insult in rng.sample(insults, 4)
        )
        for label in label_values
    ]
    docs = documents(spark, texts)
    eval_texts = [f"What a {insult} you are." for insult in insults]
    baseline_model = train_toxicity(
        docs, labels(spark, label_values), ToxicitySettings((), half_weight=0)
    )
    assert max(score_texts(spark, baseline_model, eval_texts)) < 0.5
    clean_score, *toxic_scores = score_texts(
        spark,
        train_toxicity(docs, labels(spark, label_values)),
        ["What a day.", *eval_texts],
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_distinguishes_nearby_from_distant_word_repeats(spark):
    rng = random.Random(5)

    def generate_text(gap):
        return f"{generate_sentence(rng)} grumbox {generate_sentence(rng, gap)} grumbox {generate_sentence(rng, 300 - gap)}"

    texts = [
        text
        for _ in range(100)
        for text in (generate_text(20), generate_text(280), generate_sentence(rng, 300))
    ]
    model = train_toxicity(documents(spark, texts), labels(spark, [1, 0, 0] * 100))
    nearby_score, distant_score = score_texts(
        spark, model, [generate_text(50), generate_text(250)]
    )
    assert distant_score < 0.5 < nearby_score


def test_recurrence_feature_requires_repeat_within_same_passage_and_text():
    texts = [
        "ox " + "a " * (PASSAGE_WORDS - 1) + "OX",
        "ox " + "a " * PASSAGE_WORDS + "ox",
        "ox",
        None,
        "ox ox ox",
    ]
    (presence_key,) = word_keys(["Ox"])
    rows, features = TextFeatures(pa.array(texts)).among(
        np.array([presence_key, presence_key + 1])
    )
    assert list(zip(rows, features)) == [(0, 0), (0, 1), (1, 0), (2, 0), (4, 0), (4, 1)]


def test_counterfactuals_swap_whole_words_in_both_directions():
    actual = list(
        generate_counterfactuals(
            "Nothing here. Cats chase dogs, not bobcats!", [("cats", "dogs")]
        )
    )
    assert actual == [
        ("cats chase dogs, not bobcats!", ["dogs chase cats, not bobcats!"])
    ]


def test_scoring_does_not_truncate_long_texts(spark, toxicity, quality):
    long_text = generate_sentence(random.Random(3), 1000) * 600
    clean_score, toxic_score = score_texts(
        spark, toxicity, [long_text, long_text + " snarkwit"]
    )
    assert clean_score < 0.5 < toxic_score
    high_quality_score, low_quality_score = score_texts(
        spark,
        quality,
        [long_text, long_text[:5000] + long_text.upper().replace(" ", "!! ")],
    )
    assert low_quality_score < 0.3 < high_quality_score


def test_single_ftrl_step_matches_manual_calculation():
    settings = QualitySettings(bits=1, alpha=1.0, beta=1.0, l1=0.1, l2=0.5, epochs=1)
    weights = train_ftrl_proximal(
        [(np.array([0, 1]), np.array([1.0, 0.1]), 1)], settings
    )
    # The gradients are -0.5 and -0.05, and the second is within the L1 threshold.
    assert weights.tolist() == pytest.approx([(0.5 - 0.1) / (1 + 0.5 + 0.5), 0, 0])


def test_training_is_invariant_to_partitioning_and_duplicate_rows(
    spark, toxicity, quality
):
    for model, generate_dataset, train, settings in (
        (toxicity, biased_texts, train_toxicity, ToxicitySettings(GROUPS)),
        (quality, prose_and_junk, train_quality, QualitySettings(shard_bytes=40_000)),
    ):
        texts, label_values = generate_dataset(1)
        docs = corpus.with_clashing_columns(
            documents(spark, 2 * list(enumerate(texts)) + [(None, "no id")], 7)
        )
        assert (
            train(docs, labels(spark, label_values), settings).weights.tolist()
            == model.weights.tolist()
        )


@pytest.mark.parametrize("model", ["toxicity", "quality"])
def test_edge_case_scores_are_probabilities_independent_of_other_rows(
    spark, request, model
):
    scores = score_texts(spark, request.getfixturevalue(model), corpus.EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:4])) == 1
    assert score_texts(spark, request.getfixturevalue(model), [None]) == scores[:1]
    assert (
        score_texts(spark, request.getfixturevalue(model), corpus.EDGE_CASE_TEXTS[::-1])
        == scores[::-1]
    )


def test_drop_toxic_filters_each_row_by_its_text(spark, toxicity):
    rows = [
        (None, "fine"),
        (None, "grumbox"),
        (1, None),
        (2, "fine"),
        (2, "fine"),
        (2, "GRUMBOX!"),
    ]
    non_toxic_df = drop_toxic(
        corpus.with_clashing_columns(documents(spark, rows)), toxicity
    )
    assert collect_sorted_rows(non_toxic_df, "doc_id", "text") == [
        (None, "fine"),
        (1, None),
        (2, "fine"),
        (2, "fine"),
    ]
    corpus.assert_clashing_columns_preserved(non_toxic_df)


def test_training_on_empty_input_or_blank_texts(spark):
    empty_dataset = (documents(spark, []), labels(spark, []))
    blank_dataset = (documents(spark, [None, " "]), labels(spark, [1, 1]))
    assert score_texts(spark, train_toxicity(*empty_dataset), ["a"]) == [
        0
    ] and score_texts(spark, train_quality(*empty_dataset), ["a"]) == [0.5]
    for train in (train_toxicity, train_quality):
        model = train(*blank_dataset)
        assert (
            score_texts(spark, model, [""])[0] > 0.5
            and score_texts(spark, model, []) == []
        )


def test_sampling_respects_size_limits_and_ignores_invalid_labels(spark):
    docs = documents(spark, [f"text {index:05}" for index in range(100)])
    assert (
        sample_labelled_documents(
            docs, labels(spark, [1] * 100), 30, 10_000
        ).table.frame.count()
        == 30
    )
    assert (
        sample_labelled_documents(
            docs, labels(spark, [1] * 100), 30, 125
        ).table.frame.count()
        == 12
    )
    edge_case_labels = create_local_table(
        spark,
        [(0, None), (None, 1), (1, 7), (2, 0), (2, 1), (999, 1)],
        "doc_id bigint, label int",
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs, edge_case_labels, 30, 125).table.frame,
        "text",
        "label",
    ) == [("text 00002", 1)]
