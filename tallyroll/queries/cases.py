"""Outcomes, processing times and monthly series from the status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.keys import JOB_COLUMNS, UNIT_COLUMNS
from tallyroll.operators import applicants, cases
from tallyroll.operators.facts import categorize
from tallyroll.queries.inputs import records
from tallyroll.sources.tables import read_table


def _build_dated_facts(
    spark: SparkSession, data_dir: str, *categories: str
) -> DataFrame:
    return cases.with_outcomes(
        categorize(records(spark, data_dir), categories),
        processing_days(spark, data_dir),
    )


def processing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each application's current status and time to decision from the status log."""
    return cases.aggregate_cases(read_table(spark, data_dir, "case_events"))


def unit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes and processing times by unit and submission month."""
    return cases.unit_monthly(_build_dated_facts(spark, data_dir, *UNIT_COLUMNS))


def job_level_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approvals by job and level, including cases granted a different level than requested."""
    return cases.job_level_approval(
        _build_dated_facts(spark, data_dir, *JOB_COLUMNS, "level")
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate application outcomes by source and submission month."""
    return cases.monthly_series(_build_dated_facts(spark, data_dir))


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's backlog of open cases at the end of every month."""
    return cases.open_case_backlog(processing_days(spark, data_dir))


def approx_processing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of processing time in days, covering typical and tail wait times."""
    return cases.processing_quantiles(processing_days(spark, data_dir))


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each application back to the applicant's first one. The output contains raw ids: do not publish it."""
    return applicants.resolve_resubmission_chains(
        read_table(spark, data_dir, "applications")
    )
