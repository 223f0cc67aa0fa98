"""Test PII detection against a Python regex reference. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tallyroll.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_detector,
    mask_personal_data,
)
from tallyroll.llm.queries import SCHEMAS, personal_data_spans
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    write_corpus_from_texts,
    make_texts_df,
    prose,
    uses_python_udf,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *" .-+@_()\n😀a019",
    "a@b.c",
    "255.",
    "256",
    "1.02.3",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "00000000",
]
LEARNED_PII_CASES = {
    "Please call 555-010-4477 today.": ("local_phone", "555-010-4477"),
    "Write to jo [at] mail [dot] example [dot] org soon": (
        "spelled_email",
        "jo [at] mail [dot] example [dot] org",
    ),
    "SSN: 078-05-1120.": ("national_id", "078-05-1120"),
    "She lives at 12 Invented Street, upstairs.": ("address", "12 Invented Street"),
    "We met Dr. Zorvan Quellin there.": ("name", "Zorvan Quellin"),
    "😀 thanks to María Inventada for this": ("name", "María Inventada"),
    "My card is 4111 1111 1111 1112, I think.": ("card", "4111 1111 1111 1112"),
    "Ring +1 (555) 010-4477.": ("phone", "+1 (555) 010-4477"),
}
NON_PII_TEXTS = [
    prose(1),
    "Licensed under the Apache License, Version 2.0, like the General Public License.",
    "Der Der Der Der. See build 10.0.19045.3803 of 2024-01-02, order number 9780306406157, or call 911.",
]


def reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def fuzzed():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(600)
    ]


@pytest.fixture(scope="module")
def found(spark, fuzzed, tmp_path_factory):
    long_texts = [
        "1 " * 100_000,
        "1" * 100_000,
        "a" * 100_000 + "@",
        "a@b" + ".c" * 50_000,
        "1.2.3.4 " * 5_000,
    ]
    texts = [*fuzzed, *LEARNED_PII_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS, *long_texts]
    result_df = personal_data_spans(
        spark, write_corpus_from_texts(tmp_path_factory.mktemp("personal"), texts)
    )
    assert not uses_python_udf(result_df)
    return {texts[doc_id]: row for doc_id, row in collect_by_id(result_df).items()}


def test_rule_based_spans_match_regex_reference(found, fuzzed):
    for text in [*fuzzed, "1.2.3.4 " * 5_000, "a@b" + ".c" * 50_000]:
        spans = reference_spans(text)
        assert found[text][1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_DETECTORS
        ), text
        assert (
            found[text].base_sha256
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(found[text].spans.split(","))
    assert all(
        sum(found[text][column] for text in fuzzed) > 10 for column in range(1, 5)
    )


@pytest.mark.parametrize("text", LEARNED_PII_CASES)
def test_classifiers_detect_additional_spans(found, text):
    kind, value = LEARNED_PII_CASES[text]
    assert (
        found[text].spans
        == f"{kind}:{text.index(value)}:{text.index(value) + len(value)}"
    )


def test_all_spans_match_regex_and_weighted_vote_reference(spark, fuzzed):
    rng = random.Random(1)
    texts = [
        " ".join(
            rng.choices([*LEARNED_PII_CASES, *NON_PII_TEXTS[1:], *fuzzed[:10]], k=5)
        )
        for _ in range(150)
    ]
    docs_df = make_texts_df(spark, texts)
    detector = fit_detector(docs_df)
    n_learned = 0
    n_rejected = 0
    for row in find_personal_data(
        docs_df.withColumn("candidates", detector.candidates), detector
    ).collect():
        features_by_span = {
            (span.start, span.kind_no, span.end): span.features
            for span in row.candidates
        }
        matches = sorted(
            (match.start(), kind_index, match.end())
            for kind_index, classifier in enumerate(detector.classifiers)
            for match in regex.finditer(classifier.kind.pattern, row.text)
        )
        assert matches == sorted(features_by_span), row.text
        rule_based_spans, expected = set(reference_spans(row.text)), []
        for start, kind_index, end in matches:
            classifier = detector.classifiers[kind_index]
            log_odds = math.fsum(
                map(
                    math.prod,
                    zip(
                        classifier.weights,
                        features_by_span[start, kind_index, end],
                        strict=True,
                    ),
                )
            )
            is_covered = any(end <= earlier_end for _, _, earlier_end in expected)
            if (
                f"{classifier.kind.name}:{start}:{end}" in rule_based_spans
                or log_odds > 0
                and not is_covered
            ):
                expected.append((classifier.kind.name, start, end))
        assert [span[:3] for span in row.spans] == expected, row.text
        n_learned += len(expected) - len(rule_based_spans)
        n_rejected += len(matches) - len(expected)
    assert min(n_learned, n_rejected) > 50


def test_non_pii_texts_have_no_spans(found):
    assert [found[text].spans for text in NON_PII_TEXTS + EDGE_CASE_TEXTS] == [
        ""
    ] * len(NON_PII_TEXTS + EDGE_CASE_TEXTS)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < [0.95, 0.85, 0.7, 0.6], true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.8)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities, class_prior = estimate_reliabilities(
        vote_patterns, np.zeros(len(counts), bool), counts
    )
    assert [*reliabilities, class_prior] == pytest.approx(
        [0.95, 0.85, 0.7, 0.6, 0.3], abs=0.02
    )


def test_masks_pii_with_detector_fitted_on_empty_corpus(spark):
    masked_by_text = {
        None: None,
        "": "",
        "a@b.org": "[EMAIL]",
        "é 1.2.3.4@b.org, 😀 8.8.8.8!": "é [EMAIL], 😀 [IP]!",
        "😀 to a@b.org\n" * 2_000: "😀 to [EMAIL]\n" * 2_000,
        "+1 (555) 010-4477 4111111111111111": "+1 [LOCAL_PHONE] [BARE_CARD]",
        "Dear Zorvan Quellin, call 555-010-4477": "Dear [NAME], call [LOCAL_PHONE]",
    }
    extra_columns = dict.fromkeys(["spans", "row"], F.lit("mine"))
    docs_df = make_df(
        spark,
        SCHEMAS["documents"],
        [make_document(None, text) for text in masked_by_text] * 2,
    ).withColumns(extra_columns)
    result_df = mask_personal_data(docs_df, fit_detector(make_texts_df(spark, [])))
    assert result_df.dtypes == docs_df.dtypes
    assert rows(result_df) == row_multiset(
        *[
            (*make_document(None, text), "mine", "mine")
            for text in masked_by_text.values()
        ]
        * 2
    )
