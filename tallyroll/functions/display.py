"""Number formatting for the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.expressions import case_when

NULL_PLACEHOLDER = "—"

# Inclusive upper bound of each ranking tier; positions beyond the last bound form a final tier.
TIER_UPPER_BOUNDS = (1, 3, 7, 11)


def grouped_digits(count: Column) -> Column:
    """Format a count with dots as thousands separators, e.g. 1360 as "1.360"."""
    return F.translate(F.format_number(count, 0), ",", ".")


def count_or_dash(count: Column) -> Column:
    """Format a count as plain digits, or as a dash if it is 0 or null."""
    return F.when(count != 0, count.cast("string")).otherwise(NULL_PLACEHOLDER)


def percent_text(rate: Column) -> Column:
    """Format a rate as a percentage, e.g. 34.2 as "34.2%", or as a dash if it is null."""
    return F.when(rate.isNull(), NULL_PLACEHOLDER).otherwise(
        F.format_string("%.1f%%", rate)
    )


def rank_tier(position: Column, ends: Sequence[int] = TIER_UPPER_BOUNDS) -> Column:
    """Return the tier of a ranking position, where 1 is the top tier."""
    return case_when(
        ((position <= end, tier) for tier, end in enumerate(ends, 1)), len(ends) + 1
    )
