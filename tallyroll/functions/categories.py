"""Parse the three free-text fields of an application into units, jobs and levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.expressions import typed_literal, case_when
from tallyroll.functions.text import (
    contains_any,
    is_null_or_empty,
    replace_terms,
    title_case,
    trim,
)
from tallyroll.rules import DEFAULT_RULES, NOT_INFORMED, OTHER, Rules


def parse_unit(workplace: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the unit code from a workplace formatted as "SECTOR/UNIT" or as a bare code."""
    aliases = {
        alias: unit for unit, names in reversed(rules.unit_aliases) for alias in names
    }
    bare_code = F.upper(trim(workplace))
    second_segment = F.substring_index(F.substring_index(workplace, "/", 2), "/", -1)
    return (
        F.when(is_null_or_empty(workplace), NOT_INFORMED)
        .when(workplace.contains("/"), F.upper(trim(second_segment)))
        .otherwise(
            F.coalesce(
                typed_literal(aliases, "map<string, string>")[bare_code], bare_code
            )
        )
    )


def infer_unit_type(unit: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the type of a unit code, assuming it is not a placeholder."""
    cases = ((unit.isin(*codes), name) for name, codes in rules.unit_types)
    return case_when(cases, rules.default_unit_type)


def classify_unit(unit: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the type of a unit from `parse_unit`, mapping placeholders to `OTHER`."""
    return F.when(unit.isin(*rules.placeholder_units), OTHER).otherwise(
        infer_unit_type(unit, rules)
    )


def parse_job_class(description: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the job class for the career code in a raw job description, or null if no code matches."""
    return case_when(
        (contains_any(description, codes), name)
        for name, codes in rules.job_class_codes
    )


def classify_job(description: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a raw job description by its career code, falling back to the default class."""
    return F.when(is_null_or_empty(description), NOT_INFORMED).otherwise(
        F.coalesce(parse_job_class(description, rules), F.lit(rules.default_job_class))
    )


def strip_job_code(description: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Strip career codes and surrounding whitespace from a raw job description."""
    text = trim(description)
    for pattern in rules.job_code_patterns:
        text = F.regexp_replace(text, "(?U)" + pattern, "")
    return trim(text)


def extract_job_title(description: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the title from a raw job description and title-case it, leaving the spelling unchanged."""
    return F.when(is_null_or_empty(description), NOT_INFORMED).otherwise(
        title_case(strip_job_code(description, rules))
    )


def expand_job_title(title: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Expand abbreviations and restore accents in a job title."""
    return trim(replace_terms(title, rules.job_terms))


def normalize_job_name(description: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalise a raw job description to its published name."""
    return expand_job_title(extract_job_title(description, rules), rules)


def normalize_level(
    text: Column, rules: Rules = DEFAULT_RULES, strict: bool = False
) -> Column:
    """Normalise a free-text level to its standard label; text without a numeral is only trimmed and uppercased.

    By default, use the highest numeral found as a substring. Published series depend on this behaviour, although
    it parses "RSC-IV" and "NIVEL II" as level V. If `strict` or `rules.strict_levels` is set, use the first
    numeral that matches as a whole word.
    """
    upper = F.upper(text)
    if strict or rules.strict_levels:
        numeral_pattern = rf"(?<![\p{{L}}\p{{Nd}}])({'|'.join(rules.level_numerals)})(?![\p{{L}}\p{{Nd}}])"
        level = F.concat(
            F.lit(rules.level_prefix), F.regexp_substr(upper, F.lit(numeral_pattern))
        )
    else:
        level = case_when(
            (upper.contains(numeral), rules.level_prefix + numeral)
            for numeral in reversed(rules.level_numerals)
        )
    return F.when(is_null_or_empty(text), rules.default_level).otherwise(
        F.coalesce(level, trim(upper))
    )
