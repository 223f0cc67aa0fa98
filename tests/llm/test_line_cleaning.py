"""Test line rules on hand-labelled cases, and metrics against a Python reference. Low-quality text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyroll.llm.line_cleaning import QualityRules, assess_documents, clean_documents
from tallyroll.llm.queries import SCHEMAS, line_quality
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    write_corpus_from_texts,
    make_texts_df,
    prose,
    tokenize_words,
)

REASON_BY_LINE = {
    "Home | News | Sport | Weather.": "navigation",
    "Shop › Shoes › Boots": "navigation",
    "Read more...": "navigation",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a list of tags without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "see example.com now": "punctuation",
    'She said: "It ended well."\r': None,
    "One sentence ends. The next runs on": None,
    "The steps are these:": None,
    "これは文です。": None,
    "The privacy policy" + " was debated at length, and" * 8 + " so on.": None,
    "A sentence may hold one a | b without being any kind of menu.": None,
    " \t": None,
}


def reference_metrics(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "A", "é#", " ", " ", "\n", "\r"], k=rng.randrange(300))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(1, 49),
        prose(1, 50),
        prose(2, 30_000),
        "\n".join([prose(3, 20)] * 2 + [prose(4, 40)]),
    ]
    metrics = collect_by_id(
        line_quality(spark, write_corpus_from_texts(tmp_path, texts))
    )
    assert [metrics[doc_id][1:7] for doc_id in range(len(texts))] == [
        reference_metrics(text) for text in texts
    ]
    assert [doc_id for doc_id, row in sorted(metrics.items()) if row.kept] == list(
        range(len(texts) - 3, len(texts))
    )


def test_removed_lines_are_attributed_to_first_failing_rule(spark):
    assessed = assess_documents(make_texts_df(spark, REASON_BY_LINE)).collect()
    reasons = {
        row.text: [rule for rule, lines in row.removed_lines.asDict().items() if lines]
        for row in assessed
    }
    assert reasons == {
        line: [reason] if reason else [] for line, reason in REASON_BY_LINE.items()
    }
    assert all(
        row.clean_text == ("" if REASON_BY_LINE[row.text] else row.text)
        for row in assessed
    )


def test_clean_text_and_kept_flag_match_reference(spark):
    rng, texts, expected = random.Random(1), [], []
    for doc_id in range(300):
        lines = prose(doc_id, rng.randrange(10, 120)).split("\n") + rng.choices(
            list(REASON_BY_LINE), k=rng.randrange(25)
        )
        rng.shuffle(lines)
        text = "\n".join(lines)
        clean_text = "\n".join(line for line in lines if not REASON_BY_LINE.get(line))
        texts.append(text)
        expected.append(
            (
                doc_id,
                clean_text,
                not reference_metrics(text)[-1]
                and 100 * len(clean_text) >= 70 * len(text),
            )
        )
    assert rows(
        assess_documents(make_texts_df(spark, texts)), "doc_id", "clean_text", "kept"
    ) == row_multiset(*expected)
    assert any(
        not is_kept and not reference_metrics(texts[doc_id])[-1]
        for doc_id, _, is_kept in expected
    )


def test_removed_text_threshold_is_inclusive(spark):
    texts = ["Hi you.\n" + "x" * length for length in (2, 3)]
    assessed_df = assess_documents(
        make_texts_df(spark, texts), QualityRules(min_words=1)
    )
    assert rows(assessed_df, "doc_id", "kept") == row_multiset((0, True), (1, False))


def test_cleaning_preserves_input_columns(spark):
    with_menu, mostly_menu = (
        ("Home | News | Sport\n" * n_menus) + prose(n_menus) for n_menus in (1, 15)
    )
    docs = [
        make_document(1, prose(0)),
        *[make_document(None, with_menu, None)] * 2,
        make_document(3, mostly_menu),
        make_document(4, None),
    ]
    docs_df = make_df(spark, SCHEMAS["documents"], docs).withColumns(
        dict.fromkeys(["kept", "row", "a.b"], F.lit(0))
    )
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [make_document(1, prose(0)), *[make_document(None, prose(1), None)] * 2]
    assert rows(cleaned_df) == row_multiset(*[(*row, 0, 0, 0) for row in expected])
