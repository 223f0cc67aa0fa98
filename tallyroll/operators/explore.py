"""Queries for the dashboard's filters, KPI cards, charts and tables. They read aggregates, not the fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.display import (
    count_or_dash,
    grouped_digits,
    percent_text,
    rank_tier,
)
from tallyroll.functions.expressions import sum_where
from tallyroll.functions.rates import rate_band
from tallyroll.functions.text import trim
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.ranking import ranking_order, sort_table, top_k, with_position
from tallyroll.rules import DEFAULT_RULES, Rules

NO_FILTER = ""

# Default display values for null categories.
DEFAULT_CATEGORIES = {"unit_type": "Geral", "job_class": "Classe D"}

# Levels shown in the top units chart, keyed by output column.
CHARTED_LEVELS = {"level_vi": "RSC-VI", "level_v": "RSC-V", "level_iii": "RSC-III"}


def filter_dimensions(table: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters whose value is empty or None."""
    for column, value in filters.items():
        if value:
            table = table.where(F.col(column) == value)
    return table


def search_rows(
    table: DataFrame, columns: Sequence[str], term: str | Column
) -> DataFrame:
    """Return rows where any of `columns` contains the trimmed term, ignoring case but not accents."""
    normalized_term = F.lower(trim(F.lit(term)))
    matches = F.lit(False)
    for column in columns:
        matches = matches | F.lower(F.coalesce(column, F.lit(""))).contains(
            normalized_term
        )
    return table.where(matches)


def search_terms(
    table: DataFrame, columns: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Search for multiple terms in one pass, returning one row per match with a 1-based `term_no`."""
    exploded = table.select(
        F.posexplode(F.lit(list(terms))).alias("index", "term"), "*"
    )
    return search_rows(exploded, columns, F.col("term")).selectExpr(
        "index + 1 AS term_no", *table.columns
    )


def filter_or_all(
    table: DataFrame, predicate: Column, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Filter by `predicate`, falling back to all rows of a `scope` group with no matches to avoid blank charts."""
    matches = F.coalesce(predicate, F.lit(False))
    should_keep = matches | ~F.bool_or(matches).over(Window.partitionBy(*scope))
    return table.withColumn("keep", should_keep).where("keep").drop("keep")


def _explode_type_filters(table: DataFrame, rules: Rules) -> DataFrame:
    return table.withColumn(
        "type_filter", F.explode(F.lit([NO_FILTER, *rules.unit_type_names]))
    )


def _charted_units(units: DataFrame, scope: Sequence[str], rules: Rules) -> DataFrame:
    """Return the candidate units for each `type_filter`. The empty filter matches none, so it falls back to all."""
    matches_type = F.expr("unit_type = type_filter")
    return filter_or_all(
        _explode_type_filters(units, rules), matches_type, (*scope, "type_filter")
    )


def top_units(
    units: DataFrame,
    k: int = 15,
    scope: Sequence[str] = SOURCE_KEY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top `k` rows of `unit_adoption` for each unit-type filter, with their rank `tier`."""
    chart_keys = (*scope, "type_filter")
    active_units = filter_or_all(
        _charted_units(units, scope, rules), F.col("records") > 0, chart_keys
    )
    tier = rank_tier(F.col("position")).alias("tier")
    ranked = top_k(active_units, k, ranking_order("unit"), chart_keys)
    return ranked.select(
        *chart_keys, "position", "unit", "records", "population", "adoption_pct", tier
    )


def top_units_by_level(
    tally: DataFrame,
    k: int = 10,
    levels: Mapping[str, str] = CHARTED_LEVELS,
    scope: Sequence[str] = SOURCE_KEY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return counts by level for the top `k` units of a tally under each unit-type filter.

    A unit with an empty name is ranked and then dropped because it has no label, leaving a gap in the positions.
    """
    chart_keys = (*scope, "type_filter")
    units = tally.groupBy(*scope, *UNIT_COLUMNS).agg(
        F.sum("records").alias("records"),
        *(
            sum_where(F.col("level") == level).alias(name)
            for name, level in levels.items()
        ),
    )
    ranked = top_k(
        _charted_units(units, scope, rules), k, ranking_order("unit"), chart_keys
    )
    return ranked.where("unit != ''").select(*chart_keys, "position", "unit", *levels)


def top_jobs(
    jobs: DataFrame, k: int = 10, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Return the top `k` rows of `job_adoption` by position."""
    top_rows = jobs.where(F.col("position") <= k)
    return top_rows.select(
        *scope, "position", *JOB_COLUMNS, "records", "population", "adoption_pct"
    )


def facet_options(
    table: DataFrame, key: str = "unit", scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Return the ranked options for a filter, each with a `label` such as "RE (113)"."""
    label = F.format_string("%s (%d)", key, "records").alias("label")
    options = table.where(F.col(key) != "").select(*scope, key, "records", label)
    return with_position(options, ranking_order(key), scope)


def filtered_kpis(
    units: DataFrame,
    totals: DataFrame,
    scope: Sequence[str] = SOURCE_KEY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute KPIs for every combination of unit-type and unit filters, from a unit table and `coverage_totals`.

    The filters affect only the record and unit counts.
    """
    unit_filters = F.explode(F.array_distinct(F.array(F.lit(NO_FILTER), "unit")))
    is_included = F.expr("type_filter IN ('', unit_type) AND records > 0")
    kpis = (
        _explode_type_filters(units, rules)
        .withColumn("unit_filter", unit_filters)
        .groupBy(*scope, "type_filter", "unit_filter")
        .agg(
            sum_where(is_included).alias("records"),
            F.count_if(is_included).alias("units"),
        )
    )
    return kpis.join(totals.drop("records", "units"), list(scope)).select(
        *kpis.columns,
        "population",
        "coverage_pct",
        grouped_digits(F.col("records")).alias("records_text"),
        grouped_digits(F.col("population")).alias("population_text"),
        F.format_string("%d / %d", "jobs", "jobs_existing").alias("jobs_text"),
    )


def format_report(table: DataFrame) -> DataFrame:
    """Add the adoption `band` and display columns to an adoption table, and fill null categories with defaults."""
    for column in DEFAULT_CATEGORIES.keys() & set(table.columns):
        table = table.fillna(DEFAULT_CATEGORIES[column], [column])
    return table.withColumns(
        {
            "band": rate_band(F.col("adoption_pct")),
            "population_text": count_or_dash(F.col("population")),
            "adoption_text": percent_text(F.col("adoption_pct")),
            "share_text": percent_text(F.col("share_pct")),
        }
    )


def build_table_view(
    table: DataFrame,
    label_columns: Sequence[str],
    filters: Mapping[str, str] | None = None,
    search: str = "",
    sort_by: str = "records",
    ascending: bool | None = None,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Filter, search, sort and format an adoption table for the dashboard. `search` applies to `label_columns`."""
    filtered = search_rows(
        filter_dimensions(table, **(filters or {})), label_columns, search
    )
    return format_report(
        sort_table(filtered, sort_by, ranking_order(*label_columns), ascending, scope)
    )
