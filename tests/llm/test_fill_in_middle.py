"""Test fill-in-the-middle (FIM) against a string-slicing reference implementation and as a round trip."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyroll.llm.fill_in_middle import (
    CODE_POINT_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tallyroll.llm.queries import infilling_examples
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    write_corpus_tables,
    make_document,
    make_texts_df,
    prose,
    uses_python_udf,
)

LINE_TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\rc d\n",
    "<\nP>\n<S\n>",
    "has <M> inside\nit",
    "é😀\n" * 9,
    prose(0, 100_000),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_example(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    seeded_hash = digest(f"7:{'' if doc_id is None else doc_id}")
    draws = [int(seeded_hash[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, digest(text), digest(text)
    low, high = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (lines[:low], lines[low:high], lines[high:]))
    form, prompt = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 50
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(lines),
        form,
        len(prefix),
        len(middle),
        digest(f"{prompt}<M>{middle}"),
        digest(text),
    )


def test_examples_match_string_slicing_reference(spark, tmp_path):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *LINE_TEXTS] * 6, -20),
        *[(None, "a\nb\nc"), (2**63 - 1, "a\nb")] * 2,
    ]
    actual = rows(
        infilling_examples(
            spark,
            write_corpus_tables(
                tmp_path, documents=[make_document(*row) for row in docs]
            ),
        )
    )
    assert actual == row_multiset(*(expected_example(*row) for row in docs))
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_text_round_trips_with_custom_config(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("«pre»mid\n😀", k=rng.randint(0, 40))) for _ in range(400)
    ] + ["a«suf»b"]
    config = InfillingConfig(
        rate_pct=60,
        spm_pct=25,
        units=CODE_POINT_PATTERN,
        sentinels=("«pre»", "«middle»", "«suf»"),
    )
    examples_df = fill_in_middle(make_texts_df(spark, texts), config)
    restored_df = examples_df.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), config)
    )
    actual = restored_df.collect()
    assert not uses_python_udf(restored_df)
    assert all(
        (row.restored, row.n_units) == (row.text, len(row.text)) for row in actual
    )
    assert all((row.output == row.text) == (row.form == "plain") for row in actual)
    form_fractions = [
        sum(row.form == form for row in actual) / len(actual)
        for form in ("plain", "psm", "spm")
    ]
    assert form_fractions == pytest.approx([0.4, 0.45, 0.15], abs=0.08)


def test_preserves_extra_columns_and_handles_empty_input(spark, tmp_path):
    extra_cols = dict.fromkeys(["row", "draws", "parts", "form"], F.lit("mine"))
    (example,) = fill_in_middle(
        make_df(spark, TEXT_SCHEMA, [(1, None)]).withColumns(extra_cols)
    ).collect()
    assert (example.text, example.row, example.draws, example.parts) == (
        None,
        "mine",
        "mine",
        "mine",
    )
    assert (example.form, example.output) == ("plain", "")
    assert infilling_examples(spark, write_corpus_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("##", "a", "b"), ("ab", "bc", "x")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=sentinels)
