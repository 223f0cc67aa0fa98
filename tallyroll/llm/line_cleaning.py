"""Remove low-quality lines from documents, then filter out documents that lost too much text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import case_when, evaluate_once
from tallyroll.llm.columns import (
    WORD_PATTERN,
    null_to_empty,
    unpack_row,
    with_updated_text,
)
from tallyroll.llm.words import RaggedArray, factorize, slice_batches, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["')\]»”’]*+(?:\s|\z)|[。！？]|:\s*+\z"""
PUNCTUATION_RUN_PATTERN = r"[#*$%&<>=~^!?]{2,}+"
MENU_SEPARATOR_PATTERN = r"[|»›>·•](?<=\s.)(?!\S)"
# Density threshold: one mark per this many characters is roughly one mark every four words.
CHARS_PER_MARK = 30
# Maximum length of a notice. Longer lines that contain a boilerplate phrase are treated as regular prose.
NOTICE_CHARS = 160

# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices and banners.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)


def _exceeds_mark_density(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern)) > F.length(line) / CHARS_PER_MARK


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu label or a list of short items delimited by menu separators."""
    return line.rlike(
        rf"(?i)\A\W*+(?:{'|'.join(MENU_LABELS)})\W*+\z"
    ) | _exceeds_mark_density(line, MENU_SEPARATOR_PATTERN)


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains a phrase from a legal notice or banner."""
    return (F.length(line) <= NOTICE_CHARS) & line.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(BOILERPLATE_PHRASES)})"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether the line has no sentence terminator or too many punctuation runs such as `!!` and `###`."""
    return ~line.rlike(SENTENCE_END_PATTERN) | _exceeds_mark_density(
        line, PUNCTUATION_RUN_PATTERN
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityRules:
    """Named predicates that flag lines for removal, and document-level quality thresholds."""

    line_rules: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=LINE_RULES.copy
    )
    max_lost_pct: int = 30
    min_words: int = 50
    max_repeat_pct: int = 50
    repeat_window: int = 3


def assess_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each document.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an earlier line) and
      `n_repeat_words` (words covered by repeated n-grams) are computed on the original text.
    - `base_failed`: the document is too short or too repetitive according to those metrics.
    - `clean_text` omits the failing lines, `removed_lines` counts them by the first rule each one fails, and
      `lost_pct` is the percentage of characters removed. Lines without words are left in place.
    - `kept`: `base_failed` is false and `lost_pct` is within the threshold.

    A value exactly at a threshold passes. Null text is treated as empty and therefore too short. Each row is evaluated
    independently on its full text, so null ids, duplicate rows and empty input need no special handling. Output columns
    overwrite input columns of the same name.
    """
    assessed = _assess(docs, rules)
    return unpack_row(assessed, *assessed.columns[1:])


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass `assess_documents`, with their original columns and cleaned text."""
    return with_updated_text(_assess(docs, rules).where("kept"), F.col("clean_text"))


def _assess(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def apply_line_rules(line: Column) -> Column:
        failed_rule = case_when(
            (predicate(line), name) for name, predicate in rules.line_rules.items()
        ).cast("string")
        return F.struct(
            line.alias("text"),
            F.when(line.rlike(WORD_PATTERN), failed_rule).alias("fault"),
        )

    def count_failing_lines(rule_name: Column) -> Column:
        return F.size(
            F.filter("lines.fault", lambda failed_rule: failed_rule == rule_name)
        )

    text = null_to_empty("row.text")
    annotated = (
        docs.select(F.struct("*").alias("row"))
        .select(
            "row",
            _compute_word_metrics(F.col("row.text"), rules.repeat_window).alias(
                "words"
            ),
        )
        .select(
            "row",
            "words.*",
            evaluate_once(F.transform(F.split(text, "\n"), apply_line_rules)).alias(
                "lines"
            ),
        )
        .withColumn(
            "clean_text",
            F.array_join(
                F.filter("lines", lambda line: line["fault"].isNull())["text"], "\n"
            ),
        )
        .withColumn(
            "worded_lines",
            F.filter("lines.text", lambda line: line.rlike(WORD_PATTERN)),
        )
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_pct * n_words
    )
    lost_pct = (
        100.0
        * (F.length(text) - F.length("clean_text"))
        / F.greatest(F.length(text), F.lit(1))
    )
    return annotated.select(
        "row",
        "n_words",
        "word_chars",
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (F.size("worded_lines") - F.size(F.array_distinct("worded_lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (lost_pct <= rules.max_lost_pct)).alias("kept"),
        lost_pct.alias("lost_pct"),
        F.struct(
            *[count_failing_lines(F.lit(name)).alias(name) for name in rules.line_rules]
        ).alias("removed_lines"),
        "clean_text",
    )


def _compute_word_metrics(text: Column, ngram_size: int) -> Column:
    @F.arrow_udf("n_words long, word_chars long, n_repeat_words long")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batch_metrics = [np.zeros((3, 0))]
        for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
            vocabulary, words = split_words(batch["text"])
            word_lengths = pc.utf8_length(vocabulary).to_numpy()[words.values]
            batch_metrics.append(
                [
                    words.lengths,
                    words.sums(word_lengths),
                    words.sums(_flag_repeated_ngram_words(words, ngram_size)),
                ]
            )
        metrics = np.hstack(batch_metrics).astype(np.int64)
        return pa.StructArray.from_arrays(
            list(metrics), ["n_words", "word_chars", "n_repeat_words"]
        )

    return compute_metrics(text)


def _flag_repeated_ngram_words(words: RaggedArray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs at least twice in the same text.

    N-grams are extended one word at a time, and those that no longer repeat are pruned. They are factorized into exact
    ids rather than hashed.
    """
    starts = np.flatnonzero(words.remaining() >= ngram_size)
    ngram_ids = words.row_numbers()[starts]
    for offset in range(ngram_size):
        ngram_ids = factorize(ngram_ids << 32 | words.values[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return is_covered
