"""Transform raw applications and roster rows into anonymised facts and cleaned staff rows.

A *record* is an application projected to its allowlisted fields. A *fact* is a record whose free text has been
mapped to categories. *Staff* are roster rows cleaned by the same rules, so that both sides have matching keys.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.categories import (
    classify_job,
    classify_unit,
    normalize_job_name,
    normalize_level,
    parse_unit,
)
from tallyroll.functions.pseudonyms import pseudonymize_id, make_salt_column
from tallyroll.keys import CATEGORY_COLUMNS, JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.spellings import with_cleaned_column
from tallyroll.rules import (
    APPROVED,
    DEFAULT_RULES,
    ROSTER_MISSING,
    ROSTER_NULL_VALUES,
    Rules,
)


def project_allowlist(applications: DataFrame, *extra_exprs: str) -> DataFrame:
    """Remove personal data by selecting only the source and the four allowlisted fields, without cleaning them.

    Internal audits can request additional columns by passing SQL expressions in `extra_exprs`.
    """
    return applications.selectExpr(
        "source_id",
        "CAST(id AS STRING) AS record_id",
        "identificacao.lotacao AS unit_raw",
        "identificacao.cargo AS job_raw",
        "requerimento.nivel_rsc_pretendido AS level_raw",
        *extra_exprs,
    )


def select_roster_fields(roster: DataFrame) -> DataFrame:
    """Rename the roster's unit and job columns to match the record schema, and standardise missing values."""

    def normalize_missing(column: str) -> Column:
        value = F.col(column)
        return F.when(
            value.isNull() | value.isin(*ROSTER_NULL_VALUES), ROSTER_MISSING
        ).otherwise(value)

    renamed = roster.withColumns(
        {"unit_raw": normalize_missing("campus"), "job_raw": normalize_missing("cargo")}
    )
    return renamed.drop("id_anonimo", "campus", "cargo")


def categorize(
    df: DataFrame,
    categories: Collection[str] = CATEGORY_COLUMNS,
    rules: Rules = DEFAULT_RULES,
    weight: str = "1",
) -> DataFrame:
    """Add the requested category columns to records or roster fields without dropping or shuffling rows.

    For pre-aggregated input, `weight` is a SQL expression for each row's count.
    """
    if "unit" in categories or "unit_type" in categories:
        df = df.withColumn("unit", parse_unit(F.col("unit_raw"), rules))
    if "unit_type" in categories:
        df = df.withColumn("unit_type", classify_unit(F.col("unit"), rules))
    if "job_class" in categories:
        df = df.withColumn("job_class", classify_job(F.col("job_raw"), rules))
    if "level" in categories:
        df = df.withColumn("level", normalize_level(F.col("level_raw"), rules))
    if "strict_level" in categories:
        df = df.withColumn(
            "strict_level", normalize_level(F.col("level_raw"), rules, strict=True)
        )
    if "job" in categories:
        df = with_cleaned_column(
            df, "job", "job_raw", normalize_job_name(F.col("job_raw"), rules), weight
        )
    return df


def clean_roster(roster: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one staff row per roster row, with unit and job normalised to match the fact table."""
    return categorize(
        select_roster_fields(roster), UNIT_COLUMNS + JOB_COLUMNS, rules
    ).select(*SOURCE_KEY, *UNIT_COLUMNS, *JOB_COLUMNS)


def build_fact(
    records: DataFrame,
    salt: str | None = None,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Build the anonymised fact table, with one row per record and the `keep` columns first.

    If `salt` is omitted, a random secret salt is generated so pseudonyms cannot be linked across runs. Sources
    list only recognised applications, so every fact is marked as approved at its requested level.
    """
    anon_id = pseudonymize_id(
        F.col("record_id"), make_salt_column(records.sparkSession, salt)
    )
    return categorize(records, CATEGORY_COLUMNS, rules).select(
        *keep,
        anon_id.alias("anon_id"),
        *CATEGORY_COLUMNS,
        F.col("level").alias("level_granted"),
        F.lit(APPROVED).alias("status"),
    )
