"""Unicode-aware text handling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.expressions import typed_literal

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_null_or_empty(text: Column) -> Column:
    """Check whether `text` is null or an empty string."""
    return text.isNull() | (text == "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the literal `substrings`."""
    found = F.lit(False)
    for substring in substrings:
        found = found | text.contains(substring)
    return found


def is_full_match(text: Column, pattern: str | Column) -> Column:
    """Check whether all of `text` matches `pattern`; unlike with `$`, a trailing newline is not ignored."""
    return F.rlike(text, F.concat(F.lit("^(?:"), F.lit(pattern), F.lit(r")\z")))


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters, including after digits, hyphens and apostrophes: 25H, Pos-Colheita."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda token: F.when(token.rlike(r"^\p{L}"), F.initcap(token)).otherwise(
                token
            ),
        ),
        "",
    )


def replace_terms(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Apply literal, case-insensitive replacements in order, each to the result of the previous one.

    A single expression folds over an array of replacements, so the query plan does not grow with their number. The
    accumulator holds a lowercase copy of the text, so most replacements are skipped by a simple substring check.
    """
    steps = [
        {
            "needle": term.lower(),
            "pattern": "(?iu)" + re.escape(term),
            "replacement": re.sub(r"([\\$])", r"\\\1", replacement),
        }
        for term, replacement in replacements
    ]

    def with_lowercase(value: Column) -> Column:
        # Wrap `value` in a single-element array so that it is evaluated once for both fields.
        return F.transform(
            F.array(value),
            lambda x: F.struct(x.alias("text"), F.lower(x).alias("lowered")),
        )[0]

    def apply_replacement(acc: Column, step: Column) -> Column:
        replaced = F.regexp_replace(acc["text"], step["pattern"], step["replacement"])
        return F.when(
            F.contains(acc["lowered"], step["needle"]), with_lowercase(replaced)
        ).otherwise(acc)

    schema = "array<struct<needle:string, pattern:string, replacement:string>>"
    return F.aggregate(
        typed_literal(steps, schema), with_lowercase(text), apply_replacement
    )["text"]
