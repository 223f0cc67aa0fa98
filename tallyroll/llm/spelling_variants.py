"""Group the misspellings in a corpus by their canonical spelling.

Words are counted map-side, so all later steps operate on the vocabulary. A word is treated as a variant of the most
frequent word at edit distance 1, provided that word is much more frequent.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.part_enum import find_one_edit_pairs
from tallyroll.operators.graphs import follow_links
from tallyroll.storage.scratch import materialize

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingConfig:
    """Tokenization settings and frequency thresholds for grouping spelling variants.

    Words are matches of `pattern` with at least `min_length` code points and `min_count` occurrences. A word's
    correction (`form`) must be at least `dominance` times as frequent as the word itself.
    """

    pattern: str = LATIN_WORD
    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "a form must be more frequent than its variants, or two words could be each other's form"
            )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each ASCII-lowercased `word` and its count `n` across the full `text` of all documents."""
    tokens = docs.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(config.pattern), 0)).alias(
            "written"
        )
    )
    token_counts = (
        tokens.where(F.length("written") >= config.min_length)
        .groupBy("written")
        .count()
    )
    word_counts = token_counts.groupBy(lower_ascii(F.col("written")).alias("word")).agg(
        F.sum("count").alias("n")
    )
    return word_counts.where(F.col("n") >= config.min_count)


def group_spelling_variants(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one row per `word` with its `form`, `root`, count `n`, neighbour count `n_near` and form count `form_n`.

    Neighbours differ by one inserted, deleted or substituted code point. `form` is the most frequent neighbour, with
    ties broken by code point order, or null if that neighbour is not frequent enough. `root` is found by following
    `form` transitively; a word with no form is its own root.

    Null and empty texts contribute no words, and duplicate rows are each counted. Texts and words have no maximum
    length. Only `text` is read; IDs and other columns are ignored. Empty input produces empty output.
    """
    word_counts = materialize(count_words(docs, config))
    pairs = find_one_edit_pairs(word_counts).selectExpr(
        "stack(2, shorter, longer, longer, shorter) AS (word, near)"
    )
    neighbours = pairs.join(
        word_counts.toDF("near", "near_n").hint("merge"), "near"
    ).groupBy("word")
    top_neighbours = neighbours.agg(
        F.count("*").alias("n_near"),
        F.expr("min(struct(-near_n AS rank, near)) AS best"),
    )
    is_dominant = -F.col("best.rank") >= config.dominance * F.col("n")
    with_forms = word_counts.join(top_neighbours, "word", "left").select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(is_dominant, F.col("best.near")).alias("form"),
        F.when(is_dominant, -F.col("best.rank")).alias("form_n"),
    )
    with_forms = materialize(with_forms)
    roots = follow_links(
        with_forms.where("form IS NOT NULL").selectExpr(
            "word AS node", "form AS target"
        )
    )
    with_roots = with_forms.join(
        roots.selectExpr("node AS word", "target"), "word", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("target", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
