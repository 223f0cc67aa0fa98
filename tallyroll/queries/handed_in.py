"""Queries that read, validate and pool releases submitted by external publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.operators import published, release_checks
from tallyroll.plans import validate
from tallyroll.plans.pool import ReleasePool, count_across_releases
from tallyroll.sources.release_files import read_cells
from tallyroll.sources.tables import read_table
from tallyroll.storage.scratch import create_scratch_folder


def _read_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_files")


def _build_release_pool(spark: SparkSession, data_dir: str) -> ReleasePool:
    pool = ReleasePool(spark, create_scratch_folder(spark))
    pool.load(_read_release_files(spark, data_dir))
    return pool


def read_release_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the submitted tables to one row per cell, so files with different headers can be queried together."""
    return read_cells(_read_release_files(spark, data_dir))


def read_summary_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the level, unit-type and job-class distributions reported in each release's summary."""
    return published.summary_distributions(_read_release_files(spark, data_dir))


def read_published_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each release's unit and job rankings to a common schema, regardless of location or format."""
    return published.published_rankings(_read_release_files(spark, data_dir))


def lookup_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the unit type that the dashboard filter uses for each ranked unit, along with its provenance."""
    return published.lookup_unit_type(_read_release_files(spark, data_dir))


def sort_published_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each release's units by descending adoption rate, handling formatted rates such as "34,2%"."""
    return published.sort_published_rates(_read_release_files(spark, data_dir))


def release_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and warning banner that indicate each release's data freshness."""
    return published.sync_status(_read_release_files(spark, data_dir))


def load_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial KPI cards for each release with a readable summary."""
    return validate.load_dashboard(
        _read_release_files(spark, data_dir), create_scratch_folder(spark)
    )


def check_required_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the five required files are missing or empty in each release."""
    return release_checks.check_required_files(_read_release_files(spark, data_dir))


def check_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published columns whose headers suggest PII, and measure their exposure."""
    return release_checks.check_personal_columns(_read_release_files(spark, data_dir))


def check_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each unit and job table with counts small enough to risk re-identification."""
    return release_checks.check_small_cells(_read_release_files(spark, data_dir))


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that application totals match across all files in a release."""
    return release_checks.check_totals(_read_release_files(spark, data_dir))


def check_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tables for out-of-range approval rates."""
    return release_checks.check_rate_range(_read_release_files(spark, data_dir))


def check_release_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table has the expected columns and that their values can be parsed."""
    return release_checks.check_release_schema(_read_release_files(spark, data_dir))


def reconcile_unit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units with mismatched counts, including errors that cancel out in the release total."""
    return release_checks.reconcile_unit_cells(_read_release_files(spark, data_dir))


def validate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted release, reporting which checks it passes and whether it may be displayed."""
    return validate.validate_releases(
        _read_release_files(spark, data_dir), create_scratch_folder(spark)
    )


def pool_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by job and level across all publishers' valid releases."""
    return count_across_releases(_build_release_pool(spark, data_dir).facts())


def quarantine_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures that publishers must fix before pooling, by release, check and file."""
    grouped_failures = (
        _build_release_pool(spark, data_dir)
        .quarantine()
        .groupBy("release_id", "check", "file_name")
    )
    return grouped_failures.count().withColumnRenamed("count", "failures")
