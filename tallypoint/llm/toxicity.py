"""A toxicity classifier with counterfactual regularisation.

Some identity groups are mentioned disproportionately in toxic texts, so a naive classifier learns to
flag any mention of them. Counterfactual logit pairing counters this: every labelled sentence with an
identity term is paired with variants naming another group, and the squared logit difference is penalised.

The model is a logistic regression on the presence and repetition of words, word stems and word pairs.
Weights are non-negative, so no amount of benign text can outweigh an insult.
Insults that always co-occur would otherwise split the weight that each should get on its own, so the
training data is augmented with two random halves of each text's words.

Garg et al., *Counterfactual fairness in text classification through robustness*, 2019.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, struct, to_json, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallypoint.errors import non_negative, positive, validate_integer
from tallypoint.llm.arrays import from_list_array, element_row_indexes, runs, sigmoid
from tallypoint.llm.cues import TextFeatures, word_keys
from tallypoint.llm.exchange import (
    PACKED_SCHEMA,
    bucket_count,
    hash_to_bucket,
    pack_records,
    apply_per_bucket,
    to_records,
)
from tallypoint.llm.identities import IDENTITY_TERMS, generate_counterfactuals
from tallypoint.llm.sampling import Sample, sample_labelled_documents
from tallypoint.llm.words import apply_per_chunk, text_chunks
from tallypoint.llm.workers import map_batches

_COUNT_DTYPE = np.dtype([("key", "<u8"), ("toxic", "<i4"), ("texts", "<i4")])

# A loss term is either a labelled text with its features (``plus``), or an unlabelled counterfactual
# with the features that the identity term substitution removes (``plus``) and adds (``minus``).
_LOSS_TERM_SCHEMA = pa.schema(
    {
        "label": pa.int32(),
        "plus": pa.list_(pa.int32()),
        "minus": pa.list_(pa.int32()),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    ``fairness`` weights a sentence's mean squared logit difference relative to one text's log loss; 0
    disables the regulariser. ``half_weight`` is the relative weight of each half-text example. Features
    need a G statistic of at least ``min_evidence`` (by default, a false positive rate of 1 in 30,000), and
    the top ``max_features`` are kept. The sample is capped at ``max_rows`` documents and ``max_bytes`` of text.
    """

    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    fairness: float = 1.0
    half_weight: float = 0.25
    min_evidence: float = 16.0
    max_features: int = 20_000
    l1: float = 0.3
    l2: float = 0.001
    steps: int = 1_500
    max_rows: int = 100_000
    max_bytes: int = 2**26

    def __post_init__(self) -> None:
        for name in ("max_features", "steps"):
            validate_integer(name, getattr(self, name), 1)
        for name in ("fairness", "half_weight", "l1"):
            non_negative(name, getattr(self, name))
        positive("l2", self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted 64-bit feature ``keys``, their ``weights`` and the ``intercept``."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. A text with no words gets the minimum score."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, features = TextFeatures(texts).among(self.keys)
            return pa.array(
                sigmoid(
                    self.intercept
                    + np.bincount(rows, self.weights[features], len(texts))
                )
            )

        def toxicity(texts: pa.Array) -> pa.Array:
            return apply_per_chunk(predict_proba, texts)

        return arrow_udf(toxicity, "double")(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on a sample from ``sample_labelled_documents``, where label 1 means toxic.

    Spark selects the features and builds the distinct loss terms; only those are collected to the driver.
    If the sample has no toxic examples, the model scores every text 0.
    """
    sample = sample_labelled_documents(
        docs, labels, settings.max_rows, settings.max_bytes
    )
    keys = _select_significant_features(sample, settings)
    terms = _build_loss_terms(sample.table.frame, keys, settings).toArrow()
    sample.table.remove()
    if not sample.positives:
        return ToxicityModel(keys, np.zeros(0), -np.inf)
    weights, intercept = _minimise_loss(terms.sort_by("order"), len(keys), settings)
    return ToxicityModel(keys[weights > 0], weights[weights > 0], intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. A row's score depends only on its text."""
    return docs.where(model.score() < threshold)


def _select_significant_features(
    sample: Sample, settings: ToxicitySettings
) -> np.ndarray:
    """Return the sorted keys of features that are significantly more frequent in toxic texts."""
    rows, positives = sample.rows, sample.positives
    buckets = bucket_count(sample.table.frame.sparkSession, sample.size // 3)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            row_idx, keys = TextFeatures(chunk["text"]).features()
            counts = _sum_counts_by_key(
                to_records(
                    _COUNT_DTYPE,
                    key=keys,
                    toxic=chunk["label"].to_numpy()[row_idx],
                    texts=1,
                )
            )
            yield pack_records(counts, hash_to_bucket(counts["key"], buckets))

    def apply_g_test(counts: np.ndarray) -> pa.Table:
        counts = _sum_counts_by_key(counts.take(np.argsort(counts["key"])))
        counts = counts[counts["toxic"] / counts["texts"] > positives / rows]
        g_scores = _g_statistic(counts["toxic"], counts["texts"], positives, rows)
        is_significant = g_scores >= settings.min_evidence
        return pa.table(
            {
                "key": counts["key"][is_significant].view(np.int64),
                "evidence": g_scores[is_significant],
            }
        )

    partial_counts = map_batches(sample.table.frame, count_features, PACKED_SCHEMA)
    significant_features = apply_per_bucket(
        partial_counts,
        buckets,
        _COUNT_DTYPE,
        apply_g_test,
        "key bigint, evidence double",
    )
    top_features = (
        significant_features.orderBy(desc("evidence"), "key")
        .limit(settings.max_features)
        .toArrow()
    )
    return np.sort(top_features["key"].to_numpy().view(np.uint64))


def _sum_counts_by_key(counts: np.ndarray) -> np.ndarray:
    run_starts, _ = runs(counts["key"])
    toxic_counts, text_counts = (
        np.add.reduceat(counts[name], run_starts) for name in ("toxic", "texts")
    )
    return to_records(
        _COUNT_DTYPE,
        key=counts["key"][run_starts],
        toxic=toxic_counts,
        texts=text_counts,
    )


def _g_statistic(
    toxic_counts: np.ndarray, text_counts: np.ndarray, positives: int, rows: int
) -> np.ndarray:
    """Compute the log-likelihood ratio statistic for independence between each feature and the label."""

    def sum_xlogx(*counts: np.ndarray | int) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    cell_sum = sum_xlogx(
        toxic_counts,
        text_counts - toxic_counts,
        positives - toxic_counts,
        rows - positives - text_counts + toxic_counts,
    )
    return 2 * (
        cell_sum
        - sum_xlogx(text_counts, rows - text_counts, positives, rows - positives)
        + sum_xlogx(rows)
    )


def _build_loss_terms(
    sample: DataFrame, feature_keys: np.ndarray, settings: ToxicitySettings
) -> DataFrame:
    """Return the sample's distinct loss terms, each with its ``count`` and a hash sort key, ``order``."""
    groups = settings.identity_terms
    half_weight = settings.half_weight
    identity_keys = word_keys([term for group in groups for term in group])

    def to_feature_sets(
        rows: np.ndarray, features: np.ndarray, text_count: int
    ) -> list[set[int]]:
        return [
            set(part.tolist())
            for part in np.split(
                features, np.searchsorted(rows, np.arange(1, text_count))
            )
        ]

    def build_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            text_features = TextFeatures(chunk["text"])
            labels = chunk["label"].to_pylist()
            examples = zip(
                labels, to_feature_sets(*text_features.among(feature_keys), len(chunk))
            )
            terms = [(label, sorted(features), [], 1.0) for label, features in examples]
            for half in text_features.halves_among(
                feature_keys, chunk["draw"].to_numpy()
            ):
                # Skip halves with no features, since they cannot explain the text's label.
                examples = zip(labels, to_feature_sets(*half, len(chunk)))
                terms += [
                    (label, sorted(features), [], half_weight)
                    for label, features in examples
                    if features
                ]
            for text in (
                chunk["text"]
                .take(np.unique(text_features.among(identity_keys)[0]))
                .to_pylist()
            ):
                for sentence, variants in generate_counterfactuals(text, groups):
                    base_set, *variant_sets = to_feature_sets(
                        *TextFeatures(pa.array([sentence, *variants])).among(
                            feature_keys
                        ),
                        1 + len(variants),
                    )
                    changed_sets = [
                        variant_set
                        for variant_set in variant_sets
                        if variant_set != base_set
                    ]
                    terms += [
                        (
                            None,
                            sorted(base_set - variant_set),
                            sorted(variant_set - base_set),
                            1 / len(variants),
                        )
                        for variant_set in changed_sets
                    ]
            yield pa.record_batch(
                [list(column) for column in zip(*terms)], schema=_LOSS_TERM_SCHEMA
            )

    distinct_terms = (
        map_batches(sample, build_terms, from_arrow_schema(_LOSS_TERM_SCHEMA))
        .groupBy(*_LOSS_TERM_SCHEMA.names)
        .count()
    )
    return distinct_terms.withColumn(
        "order", xxhash64(to_json(struct(*_LOSS_TERM_SCHEMA.names)))
    )


def _minimise_loss(
    terms: pa.Table, feature_count: int, settings: ToxicitySettings
) -> tuple[np.ndarray, float]:
    """Fit the non-negative weights and the intercept by accelerated projected gradient descent."""
    is_labelled = terms["label"].is_valid().to_numpy(zero_copy_only=False)
    labels = terms["label"].fill_null(0).to_numpy()
    term_weights = (
        terms["count"].to_numpy()
        * terms["weight"].to_numpy()
        * np.where(is_labelled, 1, settings.fairness)
    )
    (plus, plus_sizes), (minus, minus_sizes) = (
        from_list_array(terms[name].combine_chunks()) for name in ("plus", "minus")
    )
    rows = np.concatenate(
        [
            element_row_indexes(plus_sizes),
            element_row_indexes(minus_sizes),
            np.flatnonzero(is_labelled),
        ]
    )
    columns = np.concatenate([plus, minus, np.full(is_labelled.sum(), feature_count)])
    signs = np.repeat([1.0, -1.0, 1.0], [len(plus), len(minus), is_labelled.sum()])

    # Row sums bound the loss curvature along each weight, giving a safe per-weight step size.
    curvature = term_weights * np.where(is_labelled, 0.25, 2) * np.bincount(rows)
    step_sizes = 1 / (np.bincount(columns, curvature[rows]) + settings.l2)
    weights = lookahead = np.zeros(feature_count + 1)
    for iteration in range(settings.steps):
        logits = np.bincount(rows, signs * lookahead[columns])
        logit_grads = term_weights * np.where(
            is_labelled, sigmoid(logits) - labels, 2 * logits
        )
        new_weights = lookahead - step_sizes * (
            np.bincount(columns, signs * logit_grads[rows]) + settings.l2 * lookahead
        )
        new_weights[:-1] = np.maximum(
            new_weights[:-1] - step_sizes[:-1] * settings.l1, 0
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return weights[:-1], float(weights[-1])
