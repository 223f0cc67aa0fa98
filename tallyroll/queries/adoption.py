"""Application counts by unit, job and level, and adoption rates among eligible staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.keys import JOB_COLUMNS, UNIT_COLUMNS
from tallyroll.operators import adoption, applicants, distributions, network, profiling
from tallyroll.queries.inputs import (
    build_record_and_roster_counts,
    build_label_counts,
    build_record_counts,
)
from tallyroll.sources.tables import read_table


def unit_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application counts, headcounts and adoption rates by unit, ranked within each source."""
    return adoption.unit_adoption(build_label_counts(spark, data_dir, UNIT_COLUMNS))


def job_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application counts, headcounts and adoption rates by job, ranked within each source."""
    return adoption.job_adoption(build_label_counts(spark, data_dir, JOB_COLUMNS))


def class_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adoption rates by career class, including all three classes for every source."""
    return adoption.class_adoption(
        build_record_and_roster_counts(spark, data_dir, "job_class")
    )


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's overall coverage and the number of staff who have yet to apply."""
    return adoption.coverage_totals(
        adoption.aggregate_by_dimension(build_record_and_roster_counts(spark, data_dir))
    )


def counts_without_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top units and jobs by application count, without requiring a roster."""
    return adoption.rank_without_roster(
        adoption.aggregate_by_dimension(build_record_counts(spark, data_dir))
    )


def roster_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible staff by unit and by job."""
    headcounts = adoption.build_tally(None, read_table(spark, data_dir, "roster"))
    return adoption.aggregate_by_dimension(headcounts).drop("records")


def job_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by job and requested level, ranked within each source."""
    return distributions.count_by_job_level(
        build_record_counts(spark, data_dir, *JOB_COLUMNS, "level")
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each source's applications by level, unit type and class."""
    return distributions.value_distributions(
        build_record_counts(spark, data_dir, *distributions.DISTRIBUTION_COLUMNS)
    )


def unit_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense crosstab of units by requested level, in long format."""
    return distributions.unit_level_crosstab(
        build_record_counts(spark, data_dir, "unit", "level")
    )


def unit_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each unit's counts by requested level, with one column per standard level and one for all others."""
    return distributions.unit_level_pivot(
        build_record_counts(spark, data_dir, "unit", "level")
    )


def unmatched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units and jobs with invalid or zero adoption, to help diagnose errors in rules and rosters."""
    return adoption.unmatched_categories(
        adoption.aggregate_by_dimension(build_record_and_roster_counts(spark, data_dir))
    )


def network_coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a network-wide adoption cube over source, unit type and class."""
    return network.coverage_cube(
        build_record_and_roster_counts(spark, data_dir, "unit_type", "job_class")
    )


def benchmark_job_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's adoption rate for a job with the same job in other sources."""
    return network.benchmark_jobs(build_label_counts(spark, data_dir, JOB_COLUMNS))


def applicant_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each unit's staff who have applied at least once."""
    applications, roster = (
        read_table(spark, data_dir, name) for name in ("applications", "roster")
    )
    return applicants.applicant_adoption(applications, roster)


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applicants, units and jobs using mergeable sketches."""
    return profiling.estimate_reach(read_table(spark, data_dir, "applications"))
