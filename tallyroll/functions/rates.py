"""Compute, parse and bucket percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.text import is_full_match, trim

DECIMAL_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def safe_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded half to even to one decimal and not capped at 100.

    The result is 0.0 if the denominator is 0, and null if the denominator is null.
    """
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(denominator == 0, 0.0).otherwise(
        F.rint(F.try_divide(numerator, denominator) * 100 * 10) / 10
    )


def rate_band(rate: Column, middle: float = 30, high: float = 50) -> Column:
    """Bucket a rate as 'high', 'middle' or 'low'; a null rate is 'low'."""
    return F.when(rate >= high, "high").when(rate >= middle, "middle").otherwise("low")


def parse_number(text: Column) -> Column:
    """Leniently parse a number such as "34,2%". A lone percent sign gives 0; dashes and other invalid text give null."""
    without_percent = F.regexp_replace(text, "^([^%]*)%", "$1")
    normalized = trim(F.regexp_replace(without_percent, "^([^,]*),", "$1."))
    return (
        F.when(text == "", None)
        .when(normalized == "", 0.0)
        .when(
            is_full_match(normalized, DECIMAL_NUMBER_PATTERN),
            normalized.try_cast("double"),
        )
    )
