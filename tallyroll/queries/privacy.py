"""Queries for PII audits, re-identification risk and statistical disclosure control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.keys import CATEGORY_COLUMNS, JOB_COLUMNS, UNIT_COLUMNS
from tallyroll.operators import linked_tables, privacy, suppression
from tallyroll.operators.hidden_ranges import compute_suppressed_cell_bounds
from tallyroll.operators.runs import build_snapshots_from_pages
from tallyroll.plans.publish import publish_rounded, publish_series, publish_suppressed
from tallyroll.queries.inputs import (
    EXAMPLE_SALT,
    build_record_and_roster_counts,
    build_label_counts,
    build_record_counts,
    records,
    create_scratch_public_folder,
)
from tallyroll.sources.tables import read_table, table_path


def personal_field_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure PII exposure per field in the raw records, without returning any values."""
    # Infer the schema so that the audit also covers unexpected fields.
    return privacy.audit_field_exposure(
        spark.read.parquet(table_path(data_dir, "applications"))
    )


def check_personal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often PII in free-text fields would leak into a release."""
    return privacy.count_pii_leaks(read_table(spark, data_dir, "applications"))


def check_pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for collisions between application pseudonyms truncated to 4, 8 and 16 digits."""
    return privacy.count_pseudonym_collisions(records(spark, data_dir), EXAMPLE_SALT)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published fact rows rare enough for a colleague to re-identify the applicant."""
    return privacy.reidentification_risk(
        build_record_and_roster_counts(spark, data_dir, "unit", *JOB_COLUMNS, "level")
    )


def generalize_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce disclosure risk by generalizing rare fact rows until at least five share the same values."""
    return suppression.generalize_facts(
        build_record_counts(spark, data_dir, *CATEGORY_COLUMNS)
    )


def suppress_small_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge small units into a single row, then validate and publish the unit table."""
    suppressed_df = suppression.suppress_small_units(
        build_label_counts(spark, data_dir, UNIT_COLUMNS)
    )
    return publish_suppressed(
        suppressed_df, records(spark, data_dir), create_scratch_public_folder(spark)
    ).drop("grouped")


def suppress_small_job_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge low-count rows into a single row, then validate and publish the job-by-level table."""
    suppressed_df = suppression.suppress_small_job_levels(
        build_record_counts(spark, data_dir, *JOB_COLUMNS, "level")
    )
    return publish_suppressed(
        suppressed_df, records(spark, data_dir), create_scratch_public_folder(spark)
    )


def audit_suppressed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounds that published totals imply for each suppressed job-by-level count. For internal use."""
    return compute_suppressed_cell_bounds(
        build_record_counts(spark, data_dir, *JOB_COLUMNS, "level")
    )


def round_job_levels(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Publish job-by-level counts rounded to multiples of five, with additive totals that do not narrow any cell's bounds."""
    return publish_rounded(
        records(spark, data_dir), create_scratch_public_folder(spark), salt
    )


def perturb_unit_level_series(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Publish each accepted run's unit-by-level table with noise that changes only when a cell's records change."""
    return publish_series(
        build_snapshots_from_pages(read_table(spark, data_dir, "api_pages")),
        create_scratch_public_folder(spark),
        salt,
    )


def protect_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress cells in each release's crosstab so that small counts cannot be recovered by differencing."""
    snapshots = build_snapshots_from_pages(read_table(spark, data_dir, "api_pages"))
    return linked_tables.suppress_crosstab_cells(
        linked_tables.build_release_crosstabs(records(spark, data_dir), snapshots)
    )
