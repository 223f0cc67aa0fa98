"""Shared inputs for the named queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyroll.errors import OutputValidationError
from tallyroll.operators.adoption import tally_by_labels, build_tally
from tallyroll.operators.facts import project_allowlist
from tallyroll.plans.collect import RunArchive
from tallyroll.plans.retention import purge_archive
from tallyroll.sources.tables import read_table
from tallyroll.storage.public import PublicFolder
from tallyroll.storage.scratch import create_scratch_folder
from tallyroll.storage.sealing import generate_master_key

# Named queries that return pseudonyms use this fixed salt for reproducibility. It provides no
# security; real releases generate a secret salt.
EXAMPLE_SALT = "s"


def create_scratch_public_folder(spark: SparkSession) -> PublicFolder:
    """Create a scratch folder to publish to."""
    root = create_scratch_folder(spark)
    return PublicFolder(spark, f"{root}/public", f"{root}/workspace")


def build_purged_archive(pages: DataFrame, root: str, keep_whole: int) -> RunArchive:
    """Build and purge an encrypted page archive. The original key, which could decrypt purged runs, is discarded."""
    archive = RunArchive(pages.sparkSession, root, generate_master_key())
    archive.collect(pages)
    if unpurged_locations := purge_archive(archive, keep_whole, generate_master_key()):
        raise OutputValidationError(
            f"raw copies are left in {', '.join(unpurged_locations)}"
        )
    return archive


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all applications, selecting only the allowlisted fields."""
    return project_allowlist(read_table(spark, data_dir, "applications"))


def build_record_counts(
    spark: SparkSession, data_dir: str, *category_columns: str
) -> DataFrame:
    """Count applications by the given categories, without the roster."""
    return build_tally(records(spark, data_dir), None, category_columns)


def build_record_and_roster_counts(
    spark: SparkSession, data_dir: str, *category_columns: str
) -> DataFrame:
    """Aggregate application and roster counts by the given categories."""
    return build_tally(
        records(spark, data_dir),
        read_table(spark, data_dir, "roster"),
        category_columns,
    )


def build_label_counts(
    spark: SparkSession, data_dir: str, label_columns: Sequence[str]
) -> DataFrame:
    """Aggregate application and roster counts by a single dimension, either unit or job."""
    return tally_by_labels(
        build_record_and_roster_counts(spark, data_dir), label_columns
    )
