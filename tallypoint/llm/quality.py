"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are n-grams of words and word shapes. A shape encodes the character classes of the
first, second and last byte, a length bucket, and whether the word repeats the previous one. Shapes
let patterns such as all-caps text, tables and repeated words generalise to words unseen in training.

McMahan et al., *Ad click prediction: a view from the trenches*, 2013.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from tallypoint.errors import InvalidArgument, non_negative, positive, validate_integer
from tallypoint.llm.arrays import mix64, runs, sigmoid
from tallypoint.llm.exchange import group_by_bucket
from tallypoint.llm.sampling import sample_labelled_documents
from tallypoint.llm.words import Words, apply_per_chunk, text_chunks

# Character class of each byte. Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[ord("a") : ord("z") + 1], _BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord(
    "a"
), ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1], _BYTE_CLASSES[0x80:] = ord("0"), 0x80


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    N-grams of up to ``order`` words are hashed into ``2 ** bits`` features. ``alpha`` and ``beta`` set
    the per-coordinate learning rate, and ``l1`` and ``l2`` the regularisation. The sample is limited to
    ``max_rows`` documents and ``max_bytes`` of text; each task trains on about ``shard_bytes`` of it.
    """

    order: int = 2
    bits: int = 20
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 5
    max_rows: int = 100_000
    max_bytes: int = 2**26
    shard_bytes: int = 2**23

    def __post_init__(self) -> None:
        for name in ("order", "bits", "epochs", "shard_bytes"):
            validate_integer(name, getattr(self, name), 1)
        for name, validator in (
            ("alpha", positive),
            ("beta", positive),
            ("l1", non_negative),
            ("l2", non_negative),
        ):
            validator(name, getattr(self, name))
        if self.bits > 24:
            raise InvalidArgument(
                f"bits must be at most 24, since the weights are broadcast, got {self.bits}"
            )


@dataclass(frozen=True)
class QualityModel:
    """Non-zero ``weights`` and their feature indexes (``slots``). Index ``2 ** bits`` is the intercept."""

    order: int
    bits: int
    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Text without words is scored by the intercept alone."""
        order, bits = self.order, self.bits
        broadcast_weights = SparkSession.active().sparkContext.broadcast(
            (self.slots, self.weights)
        )

        def predict_quality(texts: pa.Array) -> pa.Array:
            weights = np.bincount(*broadcast_weights.value, minlength=2**bits + 1)

            def score_chunk(chunk: pa.Array) -> pa.Array:
                rows, feature_indexes, values = features(chunk, order, bits)
                return pa.array(
                    sigmoid(np.bincount(rows, weights[feature_indexes] * values))
                )

            return apply_per_chunk(score_chunk, texts)

        return arrow_udf(predict_quality, "double")(text)


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model by running FTRL on each shard of a labelled sample and averaging the weights.

    The sample comes from ``sample_labelled_documents``. Shard assignment and row order are hash-based,
    so the model does not depend on partitioning. With no valid labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, settings.max_rows, settings.max_bytes
    )
    num_shards = max(-(-sample.size // settings.shard_bytes), 1)

    def fit_shard(shard: pa.Table) -> pa.Table:
        examples = []
        for chunk in text_chunks(shard.sort_by("draw").to_batches()):
            rows, feature_indexes, values = features(
                chunk["text"], settings.order, settings.bits
            )
            row_boundaries = runs(rows)[0][1:]
            vectors = np.split(
                feature_indexes.astype(np.int32), row_boundaries
            ), np.split(values.astype(np.float32), row_boundaries)
            examples += zip(*vectors, chunk["label"].to_pylist())
        weights = train_ftrl_proximal(examples, settings)
        return pa.table(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded = sample.table.frame.withColumn(
        "bucket", pmod("draw", lit(num_shards)).cast("int")
    )
    shard_weights = group_by_bucket(sharded, num_shards).applyInArrow(
        fit_shard, "slot bigint, weight double"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    mean_weight = (
        F.sum(col("weight").cast("decimal(18, 10)")).cast("double") / num_shards
    ).alias("weight")
    averaged_weights = (
        shard_weights.groupBy("slot").agg(mean_weight).toArrow().sort_by("slot")
    )
    sample.table.remove()
    return QualityModel(
        settings.order,
        settings.bits,
        averaged_weights["slot"].to_numpy(),
        averaged_weights["weight"].to_numpy(),
    )


def features(
    texts: pa.Array, order: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as ``rows, feature_indexes, values``, sorted by row and feature index.

    Each value is the square root of the feature's relative frequency among the text's n-grams, so the
    n-gram features have unit L2 norm regardless of text length. The intercept's value is 1.
    """
    words = Words(texts)
    hashes = words.hashes()
    packed_keys = [(np.arange(len(texts)) << 32) | 2**bits]
    for token_hashes in (hashes, _hash_word_shapes(words, hashes)):
        for ngram_size in range(1, order + 1):
            rows, ngram_hashes = words.ngrams(token_hashes, ngram_size)
            packed_keys.append(
                (rows << 32) | (ngram_hashes >> np.uint64(64 - bits)).view(np.int64)
            )
    packed_keys = np.concatenate(packed_keys)
    packed_keys.sort()
    run_starts, counts = runs(packed_keys)
    rows = packed_keys[run_starts] >> 32
    feature_indexes = packed_keys[run_starts] & 0xFFFFFFFF
    totals = np.maximum(np.bincount(rows, counts) - 1, 1)
    return (
        rows,
        feature_indexes,
        np.where(feature_indexes == 2**bits, 1.0, np.sqrt(counts / totals[rows])),
    )


def train_ftrl_proximal(
    examples: list[tuple[np.ndarray, np.ndarray, int]], settings: QualitySettings
) -> np.ndarray:
    """Fit weights to ``feature_indexes, values, label`` examples with ``settings.epochs`` passes of FTRL-Proximal."""
    z, squared_grad_sums = np.zeros((2, 2**settings.bits + 1))

    def compute_weights(z_values: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z_values, -settings.l1, settings.l1) - z_values
        return soft_thresholded / (
            (settings.beta + grad_norms) / settings.alpha + settings.l2
        )

    for feature_indexes, values, label in examples * settings.epochs:
        prev_z = z[feature_indexes]
        prev_sums = squared_grad_sums[feature_indexes]
        weights = compute_weights(prev_z, np.sqrt(prev_sums))
        gradient = (sigmoid(np.sum(weights * values)) - label) * values
        squared_grad_sums[feature_indexes] = new_sums = prev_sums + gradient**2
        z[feature_indexes] = (
            prev_z
            + gradient
            - (np.sqrt(new_sums) - np.sqrt(prev_sums)) / settings.alpha * weights
        )
    return compute_weights(z, np.sqrt(squared_grad_sums))


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.firsts[words.counts > 0]] = False
    shape = 2 * np.minimum(words.lengths // 4, 6) + is_repeat
    for byte_offset in (0, np.minimum(words.lengths - 1, 1), words.lengths - 1):
        shape = (shape << 8) | _BYTE_CLASSES[words.data[words.starts + byte_offset]]
    return mix64(shape)
