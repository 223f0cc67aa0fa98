"""Test the hidden Markov model against brute-force path enumeration, and token counts against a Python reference."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import hidden_markov
from tallyroll.llm.hidden_markov import HiddenMarkovModel
from tallyroll.llm.language_model import (
    END,
    RARE,
    score_documents,
    train_language_model,
)
from tallyroll.llm.queries import language_scores
from tallyroll.llm.words import RaggedArray, lengths_to_offsets
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_id,
    write_corpus_from_texts,
    generate_words,
    make_texts_df,
    tokenize_words,
)

SEQUENCES = [[0], [1, 3, 2, 0], [2, 2], [3, 1, 1, 0, 2]]


def make_ragged(sequences):
    return RaggedArray(
        np.concatenate(sequences),
        lengths_to_offsets([len(sequence) for sequence in sequences]),
    )


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3),
    )


@pytest.fixture(params=[1, 2, 3, 100])
def any_piece_size(request, monkeypatch):
    monkeypatch.setattr(hidden_markov, "PIECE_SYMBOLS", request.param)
    monkeypatch.setattr(hidden_markov, "PASS_SYMBOLS", 2 * request.param)


def path_probabilities(model, sequence):
    return {
        path: model.initial[path[0]]
        * math.prod(model.transition[transition] for transition in pairwise(path))
        * math.prod(model.emission[pair] for pair in zip(path, sequence))
        for path in product(range(len(model.initial)), repeat=len(sequence))
    }


def test_likelihood_equals_sum_over_all_paths(model, any_piece_size):
    expected = [
        math.log10(sum(path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(make_ragged(SEQUENCES)) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration(model, any_piece_size):
    expected = np.zeros((3, 1 + 3 + 4))
    for sequence in SEQUENCES:
        paths = path_probabilities(model, sequence)
        for path, probability in paths.items():
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(path)
            ]
            for cell in [
                (path[0], 0),
                *transitions,
                *[(state, 4 + symbol) for state, symbol in zip(path, sequence)],
            ]:
                expected[cell] += probability / sum(paths.values())
    assert model.expected_counts(make_ragged(SEQUENCES)) == pytest.approx(expected)


def test_counts_are_exact_and_hmm_outperforms_unigram_on_held_out_texts(
    spark, tmp_path
):
    rng = random.Random(0)
    vocabularies = [generate_words(seed, 60) for seed in range(3)]
    texts = [
        " ".join(
            rng.choices(vocabularies[doc_id % 3], k=50) + generate_words(doc_id // 2, 1)
        )
        for doc_id in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        " ".join(rng.choices(vocabularies[0], k=20_000)),
    ]
    scores = collect_by_id(
        language_scores(spark, write_corpus_from_texts(tmp_path, texts))
    )

    tokenized_docs = [[*tokenize_words(text, lower=True), ""] for text in texts]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in enumerate(tokenized_docs):
        n_known = sum(token in counts for token in tokens)
        assert scores[doc_id][1:5] == (
            held_out[doc_id],
            len(tokens),
            n_known,
            counts.total(),
        )
        assert scores[doc_id].base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert -math.inf < scores[doc_id].score < 0
    held_out_rows = [
        row for row in scores.values() if row.held_out and row.doc_id < 150
    ]
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain_per_token > 0.8 * math.log10(3)


def test_rare_symbol_probability_is_split_by_word_count(spark):
    trained = train_language_model(
        make_texts_df(spark, ["a a a b", "a b c"]), states=2, iterations=1, max_words=1
    )
    docs_df = make_df(spark, TEXT_SCHEMA, [(None, "A b new")] * 2).withColumns(
        dict.fromkeys(["rare", "count"], F.lit(1))
    )
    symbol_likelihood = sum(
        path_probabilities(
            trained.hidden, [trained.symbols[b"a"], RARE, RARE, END]
        ).values()
    )
    expected = math.log10(symbol_likelihood * (2.1 / 3.3) * (0.1 / 3.3))
    scored = score_documents(docs_df, trained).collect()
    assert [(row.doc_id, row.n_known, row.score) for row in scored] == [
        (None, 3, pytest.approx(expected))
    ] * 2


def test_supports_long_words_and_large_vocabularies(spark):
    long_words = ["x" * 80, "x" * 79 + "y"]
    docs_df = make_texts_df(
        spark, [" ".join([*long_words, "X" * 80, *map(str, range(70_000))])]
    )
    trained = train_language_model(
        docs_df, states=2, iterations=1, max_words=100_000, min_count=1
    )
    assert (len(trained.symbols), trained.counts[RARE], trained.counts.max()) == (
        70_002,
        0,
        2,
    )
    assert score_documents(docs_df, trained).first().n_known == 70_004


def test_rare_word_keeps_training_count_when_frequent_in_scored_texts(spark):
    trained = train_language_model(
        make_texts_df(spark, ["a a a b"]), states=2, iterations=1
    )
    scored = (
        score_documents(make_texts_df(spark, ["b new"] * 2_000), trained)
        .drop("doc_id")
        .collect()
    )
    assert {(row.n_known, round(row.base_score, 9)) for row in scored} == {
        (2, round(math.log10(0.121 / 5.4**3), 9))
    }


def test_handles_empty_corpus(spark):
    untrained = train_language_model(make_texts_df(spark, []), iterations=1)
    assert score_documents(make_texts_df(spark, []), untrained).isEmpty()
    assert score_documents(make_texts_df(spark, ["a"]), untrained).first()[:5] == (
        0,
        2,
        0,
        0,
        0.0,
    )
