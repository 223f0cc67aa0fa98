"""Queries for the dashboard's KPI cards, charts and tables, computed per source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators import distributions, explore
from tallyroll.operators.adoption import (
    aggregate_by_dimension,
    coverage_totals,
    select_dimension,
)
from tallyroll.operators.ranking import ranking_order, sort_table
from tallyroll.queries.adoption import job_adoption, unit_adoption
from tallyroll.queries.inputs import build_record_and_roster_counts, build_record_counts
from tallyroll.storage.scratch import materialize

DISPLAY_COLUMNS = (
    "position",
    "records",
    "band",
    "population_text",
    "adoption_text",
    "share_text",
)


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for each combination of the two filters, so filtering only needs a lookup."""
    dimensions = materialize(
        aggregate_by_dimension(build_record_and_roster_counts(spark, data_dir))
    )
    return explore.filtered_kpis(
        select_dimension(dimensions, UNIT_COLUMNS), coverage_totals(dimensions)
    )


def dominant_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested level per source, with the caption for its KPI card."""
    return distributions.dominant_level(build_record_counts(spark, data_dir, "level"))


def top_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 units per unit-type filter, with colour tiers for the ranking chart."""
    return explore.top_units(unit_adoption(spark, data_dir))


def top_units_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 units per unit-type filter, broken down by level for the stacked chart."""
    return explore.top_units_by_level(
        build_record_and_roster_counts(spark, data_dir, *UNIT_COLUMNS, "level")
    )


def top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 jobs per source for the job chart."""
    return explore.top_jobs(job_adoption(spark, data_dir))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the unit drop-down, largest unit first."""
    return explore.facet_options(unit_adoption(spark, data_dir))


def unit_table_view(
    spark: SparkSession,
    data_dir: str,
    unit_type: str = "Interior",
    search: str = " A ",
    sort_by: str = "adoption_pct",
) -> DataFrame:
    """Return the unit table for display, filtered by unit type and search term and sorted by `sort_by`."""
    view = explore.build_table_view(
        unit_adoption(spark, data_dir),
        UNIT_COLUMNS,
        {"unit_type": unit_type},
        search,
        sort_by,
    )
    return view.select(*SOURCE_KEY, "unit", *DISPLAY_COLUMNS)


def job_table_view(
    spark: SparkSession, data_dir: str, search: str = "", sort_by: str = "population"
) -> DataFrame:
    """Return the job table for display, filtered by search term and sorted by `sort_by`."""
    view = explore.build_table_view(
        job_adoption(spark, data_dir), JOB_COLUMNS, search=search, sort_by=sort_by
    )
    return view.select(*SOURCE_KEY, *JOB_COLUMNS, *DISPLAY_COLUMNS)


def search_job_table(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = (" TÉCNICO ", "tecnico", "classe c", "%", ""),
) -> DataFrame:
    """Search jobs and job classes for each term. Matching is case-insensitive but accent-sensitive."""
    jobs = job_adoption(spark, data_dir).select(
        *SOURCE_KEY, *JOB_COLUMNS, "records", "population", "adoption_pct"
    )
    return explore.search_terms(jobs, JOB_COLUMNS, terms)


def sort_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the job table in Portuguese alphabetical order, collating accented names correctly."""
    jobs = job_adoption(spark, data_dir).select(*SOURCE_KEY, *JOB_COLUMNS, "records")
    return sort_table(jobs, "job", ranking_order(*JOB_COLUMNS))
