"""Test the quality classifier on held-out documents. Low-quality texts are deliberately corrupted for the tests."""

import operator
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyroll.llm.quality_classifier import (
    SHAPE_BUCKETS,
    WORD_BUCKETS,
    Example,
    QualityModel,
    TrainingConfig,
    dual_coordinate_descent,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from tallyroll.llm.queries import quality_scores, read_table
from tallyroll.llm.words import random_multipliers
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_id,
    write_corpus_from_texts,
    make_texts_df,
    prose,
    tokenize_words,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def make_text_with_quality(seed, quality):
    return prose(seed) if quality else prose(seed).upper().replace(" ", "!! ")


def test_held_out_recall_per_class(spark, data_dir):
    labelled_df = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
    )
    recall = dict(
        labelled_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] > 0.95 and recall[0] > 0.7


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    texts = [
        make_text_with_quality(doc_id, doc_id % 2) for doc_id in range(60)
    ] + EDGE_CASE_TEXTS
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]

    def compute_scores(dir_name, flip_held_out):
        labels = [
            (doc_id, (doc_id + (flip_held_out and held_out[doc_id])) % 2, None)
            for doc_id in range(60)
        ]
        return collect_by_id(
            quality_scores(
                spark,
                write_corpus_from_texts(tmp_path / dir_name, texts, labels=labels),
            )
        )

    scored = compute_scores("true", False)
    assert scored == compute_scores("flipped", True)
    assert [scored[doc_id].held_out for doc_id in range(len(texts))] == held_out
    assert all(scored[doc_id].predicted == doc_id % 2 for doc_id in range(60))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored.values()
    )
    assert scored[texts.index(None)].score == scored[texts.index("")].score


def test_training_handles_invalid_labels_and_sample_limit(spark):
    docs = [
        (doc_id, make_text_with_quality(doc_id, doc_id % 2)) for doc_id in range(80)
    ] * 2 + [(None, prose(99))]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] * 2 + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
    ]
    docs_df = make_df(spark, TEXT_SCHEMA, docs).withColumns(
        dict.fromkeys(["label", "score", "draw"], F.lit("mine"))
    )
    model = train_quality_model(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), TrainingConfig(max_examples=30)
    )
    scored = score_quality(docs_df, model).collect()
    assert len(scored) == len(docs)
    assert all(
        (row.score > 0.5) == ("!!" not in row.text) and row.label == "mine"
        for row in scored
    )


def test_ignores_tied_labels(spark):
    docs_df = make_texts_df(
        spark, [make_text_with_quality(doc_id, doc_id % 2) for doc_id in range(4)]
    )
    model = train_quality_model(
        docs_df, make_df(spark, LABEL_SCHEMA, [(i // 2, i % 2) for i in range(8)])
    )
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}


def test_trains_on_texts_that_are_large_relative_to_byte_budget(spark):
    texts = [
        " ".join([make_text_with_quality(doc_id, doc_id % 2)] * 40)
        for doc_id in range(6)
    ]
    docs_df = make_texts_df(spark, texts)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(6)]
    )
    model = train_quality_model(
        docs_df, labels_df, TrainingConfig(max_bytes=sum(map(len, texts)))
    )
    assert all(
        abs(row.score - row.doc_id % 2) < 0.4
        for row in score_quality(docs_df, model).collect()
    )


def reference_features(text):
    """Return a mapping of hashed feature index to value, computed word by word in Python."""
    words = tokenize_words(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words))]

    def encode_word_shape(word, trigram):
        stem = word.rstrip(string.punctuation)
        shape_bits = max(string.punctuation.find(word[-1]), 0) << 2 | min(
            len(word) - len(stem), 3
        )
        for has_case in (stem.islower, stem.istitle, stem.isupper, stem.isdigit):
            shape_bits = shape_bits << 1 | has_case()
        return shape_bits << 3 | min(trigrams.count(trigram), 4)

    def hash_ngrams(tokens, orders, n_buckets):
        ngrams = (
            (tokens[start : start + n], random_multipliers(n, n).tolist())
            for n in orders
            for start in range(len(tokens))
        )
        hashes = (
            sum(map(operator.mul, ngram, multipliers)) % 2**64
            for ngram, multipliers in ngrams
        )
        return {(hash_value ^ hash_value >> 32) % n_buckets for hash_value in hashes}

    word_features = hash_ngrams(
        [xxh3_64_intdigest(word.encode()) for word in words], (1, 2), WORD_BUCKETS
    )
    shape_features = {
        WORD_BUCKETS + bucket
        for bucket in hash_ngrams(
            list(map(encode_word_shape, words, trigrams)), (1, 2, 3), SHAPE_BUCKETS
        )
    }
    return {
        feature: len(features) ** -0.5
        for features in (word_features, shape_features)
        for feature in features
    }


def test_scores_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "to be or not, " * 6 + "12 ... OK?!",
        *(make_text_with_quality(seed, seed % 2) for seed in range(6)),
    ]
    model = QualityModel(
        np.random.default_rng(0).normal(size=WORD_BUCKETS + SHAPE_BUCKETS), 0.3
    )
    scored = collect_by_id(score_quality(make_texts_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        margin = (
            sum(
                model.weights[feature] * value
                for feature, value in reference_features(text).items()
            )
            + 0.3
        )
        assert scored[doc_id].score == pytest.approx(
            1 / (1 + np.exp(-margin)), abs=1e-5
        )


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(
        make_texts_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert score_quality(make_texts_df(spark, []), model).isEmpty()
    assert score_quality(make_texts_df(spark, ["a b"]), model).first().score == 0.5


def test_log_count_ratios_use_normalized_smoothed_counts():
    assert log_count_ratios(np.array([[0, 2], [5, 1]])) == pytest.approx(
        np.log([3, 1 / 3])
    )


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = (points @ [1, -2, 0] + rng.normal(size=60) > 0.5).astype(int)
    examples = [
        Example(np.arange(3), point, label) for point, label in zip(points, labels)
    ]
    weights, bias = dual_coordinate_descent(
        examples, TrainingConfig(cost=1, epochs=2000)
    )

    def objective(params):
        margins = (2 * labels - 1) * (points @ params[:3] + params[3])
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(weights[:3], bias)
    assert (
        objective(fitted_params)
        < min(objective(fitted_params + step) for step in rng.normal(0, 0.05, (500, 4)))
        + 1e-3
    )
