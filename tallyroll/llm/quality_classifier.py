"""Score text quality with NBSVM, a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its log-count
ratio between the two classes, using counts that Spark aggregates over all labelled texts. Dual coordinate descent
(Hsieh et al., 2008) then fits a linear hinge-loss model on a bounded sample, and cross-validated margins calibrate it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.joins import broadcast_if_small
from tallyroll.llm.logistic import fit_platt_scaling, sigmoid
from tallyroll.llm.vector_sums import sum_vectors
from tallyroll.llm.words import (
    RaggedArray,
    distinct,
    hash_words,
    factorize,
    hash_ngrams,
    slice_batches,
    split_words,
)
from tallyroll.storage.scratch import materialize

# Shape n-grams get separate hash buckets to avoid collisions with the far more numerous word n-grams.
WORD_BUCKETS, SHAPE_BUCKETS = 1 << 18, 1 << 16
N_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)
CALIBRATION_FOLDS = 3
TOLERANCE = 1e-4


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training settings. `cost` weighs the hinge loss against the L2 penalty, and `epochs` caps the passes.

    The SVM is fitted on a sample of at most `max_examples` distinct labelled texts and `max_bytes` of text.
    """

    cost: float = 0.5
    epochs: int = 10
    max_examples: int = 10_000
    max_bytes: int = 24 << 20
    seed: int = 0


class QualityModel(NamedTuple):
    """A linear model that maps a text's features to the log-odds of good quality."""

    weights: np.ndarray
    intercept: float


class Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a quality model on the documents that have a `label` of 0 or 1 in `labels`, joined on `doc_id`.

    Other labels and null ids are ignored. Multiple labels for an id are resolved by majority vote, and ties are
    dropped. Every document with a labelled id is an example, with null text treated as empty. If there are no
    examples, every score is 0.5.
    """
    votes = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
    )
    majority_labels = materialize(
        votes.where("share != 0.5").selectExpr("doc_id", "int(share > 0.5) AS label")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(majority_labels), "doc_id"
    )
    sample_key = F.xxhash64(F.lit(config.seed), "label", "text")
    size = F.zeroifnull(F.octet_length("text"))
    labelled = materialize(
        labelled.select("text", "label", sample_key.alias("draw"), size.alias("size"))
    )

    counts = sum_vectors(
        labelled.select("text", "label"), _count_features_by_class, 2 * N_FEATURES
    ).reshape(2, N_FEATURES)
    examples = list(_iter_examples(_sample_examples(labelled, config).to_batches()))
    margins = np.zeros(len(examples))
    for fold in range(CALIBRATION_FOLDS):
        held_out = examples[fold::CALIBRATION_FOLDS]
        train_examples = [
            example
            for index, example in enumerate(examples)
            if index % CALIBRATION_FOLDS != fold
        ]
        weights, bias = _fit_nbsvm(train_examples, counts - _counts(held_out), config)
        margins[fold::CALIBRATION_FOLDS] = [
            weights[features] @ values + bias for features, values, _ in held_out
        ]

    is_positive = np.array([example.label for example in examples], bool)
    slope, intercept = fit_platt_scaling(margins, is_positive, np.ones(len(examples)))
    weights, bias = _fit_nbsvm(examples, counts, config)
    return QualityModel(slope * weights, slope * bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1, based only on each row's full `text`.

    Null text is treated as empty. Rows are scored independently, so null ids, duplicate rows and empty input need no
    special handling. An existing `score` column is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [np.zeros(0)]
        for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
            features, values = extract_features(batch["text"])
            margins.append(features.sums(model.weights[features.values] * values))
        return pa.array(sigmoid(np.concatenate(margins) + model.intercept))

    return docs.withColumn("score", score("text"))


def extract_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct feature indices and their values, L2-normalised separately for words and shapes."""
    vocabulary, words = split_words(texts)
    word_hashes = hash_words(vocabulary, words)
    # A word's shape also encodes how often the trigram it starts occurs in the same text, capped at 4.
    trigram_ids = factorize(
        hash_ngrams(word_hashes, 3) + word_hashes.row_numbers().astype(np.uint64)
    )
    trigram_counts = np.minimum(np.bincount(trigram_ids)[trigram_ids], 4)
    shapes = RaggedArray(
        (_encode_word_shapes(vocabulary)[words.values] << 3 | trigram_counts).astype(
            np.uint64
        ),
        words.offsets,
    )

    ngrams = [hash_ngrams(word_hashes, order) % WORD_BUCKETS for order in WORD_ORDERS]
    ngrams += [
        hash_ngrams(shapes, order) % SHAPE_BUCKETS + WORD_BUCKETS
        for order in SHAPE_ORDERS
    ]
    features = distinct(
        RaggedArray(
            np.stack(ngrams, axis=1, dtype=np.int32).ravel(),
            words.offsets * len(ngrams),
        )
    )
    norm_groups = 2 * features.row_numbers() + (features.values >= WORD_BUCKETS)
    return (
        features,
        (np.maximum(np.bincount(norm_groups), 1) ** -0.5).astype(np.float32)[
            norm_groups
        ],
    )


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Pack each word's final punctuation mark, trailing punctuation length and casing into an integer."""

    def to_int64(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False).astype(np.int64)

    stripped = pc.ascii_rtrim(vocabulary, string.punctuation)
    punct_index = pc.index_in(
        pc.utf8_slice_codeunits(vocabulary, -1), pa.array(list(string.punctuation))
    )
    punct_length = to_int64(pc.binary_length(vocabulary)) - to_int64(
        pc.binary_length(stripped)
    )
    shapes = to_int64(punct_index.fill_null(0)) << 2 | np.minimum(punct_length, 3)
    for has_case in (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_digit,
    ):
        shapes = shapes << 1 | to_int64(has_case(stripped))
    return shapes


def _iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
    for batch in slice_batches(batches, "text"):
        features, values = extract_features(batch["text"])
        yield from map(
            Example,
            features.rows(),
            RaggedArray(values, features.offsets).rows(),
            batch["label"].to_pylist(),
        )


def _counts(examples: Iterator[Example]) -> np.ndarray:
    """Count the examples containing each feature, per class."""
    counts = np.zeros((2, N_FEATURES))
    for example in examples:
        counts[example.label][example.features] += 1
    return counts


def _count_features_by_class(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    return [_counts(_iter_examples(batches)).ravel()]


def _sample_examples(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample the distinct examples with the lowest `draw` hashes, skipping any over the remaining byte budget."""
    eligible = labelled.where(F.col("size") <= config.max_bytes)
    sample_keys = []
    remaining_bytes = config.max_bytes
    for sample_key, size in (
        eligible.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(config.max_examples)
        .collect()
    ):
        if size <= remaining_bytes:
            sample_keys.append(sample_key)
            remaining_bytes -= size
    sample_keys_df = labelled.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    sampled = labelled.join(F.broadcast(sample_keys_df), "draw", "left_semi")
    return sampled.dropDuplicates(["draw"]).toArrow().sort_by("draw")


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's log ratio of positive to negative class frequency, with add-one smoothing."""
    negative, positive = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(positive / negative)


def _fit_nbsvm(
    examples: list[Example], counts: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    ratios = log_count_ratios(counts).astype(np.float32)
    scaled = [
        Example(features, values * ratios[features], label)
        for features, values, label in examples
    ]
    weights, bias = dual_coordinate_descent(scaled, config)
    return weights * ratios, bias


def dual_coordinate_descent(
    examples: list[Example], config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise half their squared norm plus `cost` times the total hinge loss."""
    weights, bias = np.zeros(N_FEATURES), 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(example.values @ example.values) + 1 for example in examples]
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        max_delta = 0.0
        for index in rng.permutation(len(examples)).tolist():
            features, values, label = examples[index]
            sign = 2 * label - 1
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            delta = (
                min(max(duals[index] - gradient / hessian_diag[index], 0), config.cost)
                - duals[index]
            )
            if delta:
                duals[index] += delta
                weights[features] += delta * sign * values
                bias += delta * sign
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE * config.cost:
            break
    return weights, bias
