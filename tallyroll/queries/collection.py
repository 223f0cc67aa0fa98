"""Queries that ingest snapshots from landed pages and delivered files, and track their changes over time."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyroll.keys import ALLOWED_FIELDS, RUN_KEY
from tallyroll.operators import history, page_chains, runs
from tallyroll.plans import process
from tallyroll.plans.collect import FileArchive, RunArchive
from tallyroll.plans.records import RecordHistory, CurrentRecords
from tallyroll.plans.retention import audit_archive, audit_files, purge_files
from tallyroll.queries.inputs import build_purged_archive, records
from tallyroll.sources import snapshot_files
from tallyroll.sources.pages import describe_pages, parse_fetches, select_responses
from tallyroll.sources.records import field_paths
from tallyroll.sources.tables import read_table
from tallyroll.storage.scratch import create_scratch_folder
from tallyroll.storage.sealing import generate_master_key

EXAMPLE_RUN_TIME = datetime(2025, 10, 10, tzinfo=UTC)


def _read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def select_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetches to one per page and describe each response, so that retries are not double-counted."""
    return describe_pages(_read_api_pages(spark, data_dir))


def consolidate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every run, numbered in source order and stripped of personal fields."""
    return runs.number_records(
        runs.materialize_responses(_read_api_pages(spark, data_dir))
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run received all the records its source declared. Only accepted runs can be released."""
    validated_runs = runs.validate_runs(
        select_responses(parse_fetches(_read_api_pages(spark, data_dir)))
    )
    return validated_runs.select(*RUN_KEY, "pages", "received", "declared", "verdict")


def check_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each run's pagination links end, to identify a missing page even if the source declares no count."""
    return page_chains.check_page_chains(_read_api_pages(spark, data_dir))


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive accepted runs for reprocessing, and return the manifest with each source's latest run flagged."""
    archive = RunArchive(spark, create_scratch_folder(spark))
    archive.collect(_read_api_pages(spark, data_dir))
    return archive.manifest().drop("received")


def purge_raw_archive(
    spark: SparkSession, data_dir: str, keep_whole: int = 1
) -> DataFrame:
    """Purge personal fields from all but each source's latest runs, and return a per-record audit of the archive."""
    return audit_archive(
        build_purged_archive(
            _read_api_pages(spark, data_dir), create_scratch_folder(spark), keep_whole
        )
    )


def import_offline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import delivered JSON files into the archive, for sources that cannot be fetched page by page."""
    archive = FileArchive(spark, create_scratch_folder(spark))
    archive.import_files(read_table(spark, data_dir, "raw_files"))
    return archive.manifest().select(
        "file_id", "source_id", "archived", "records", "endpoint", "pages"
    )


def purge_imported_files(
    spark: SparkSession, data_dir: str, keep_whole: int = 1
) -> DataFrame:
    """Crypto-shred superseded files in a sealed archive, and report how much of each file is still readable."""
    archive = FileArchive(spark, create_scratch_folder(spark), generate_master_key())
    archive.import_files(read_table(spark, data_dir, "raw_files"))
    purge_files(archive, keep_whole, generate_master_key())
    return audit_files(archive)


def read_snapshot_files(
    spark: SparkSession, data_dir: str, run_time: datetime = EXAMPLE_RUN_TIME
) -> DataFrame:
    """Read the allowed fields of all records in the delivered files, with their collection timestamps."""
    return process.read_snapshot_files(
        read_table(spark, data_dir, "raw_files"), create_scratch_folder(spark), run_time
    )


def pick_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the delivered file that each source's next release would be built from."""
    return snapshot_files.pick_latest_file(read_table(spark, data_dir, "raw_files"))


def latest_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the allowed fields of the records in each source's latest complete snapshot."""
    snapshots = runs.build_snapshots_from_pages(_read_api_pages(spark, data_dir))
    return snapshots.records_of(runs.latest_runs(snapshots.runs, as_of)).select(
        *RUN_KEY, *ALLOWED_FIELDS
    )


def merge_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each source's latest complete snapshot into the record table, for jobs that only need current state."""
    current_records = CurrentRecords(spark, create_scratch_folder(spark))
    current_records.start_from(records(spark, data_dir))
    current_records.merge(
        runs.build_snapshots_from_pages(_read_api_pages(spark, data_dir))
    )
    return current_records.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's record churn between consecutive accepted runs."""
    return history.snapshot_changes(
        runs.build_snapshots_from_pages(_read_api_pages(spark, data_dir))
    )


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily snapshots into one row per record version, with its validity interval (SCD Type 2)."""
    history_table = RecordHistory(spark, create_scratch_folder(spark))
    history_table.update(
        runs.build_snapshots_from_pages(_read_api_pages(spark, data_dir))
    )
    return history_table.read()


def unit_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's adoption metrics for every accepted run, to show trends over time."""
    snapshots = runs.build_snapshots_from_pages(_read_api_pages(spark, data_dir))
    return history.unit_adoption_trend(snapshots, read_table(spark, data_dir, "roster"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's collection health, to detect releases that have silently gone stale."""
    return runs.source_freshness(_read_api_pages(spark, data_dir))


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect record fields added or removed between runs, since cleaning yields a placeholder for a renamed field."""
    return history.schema_drift(
        runs.build_snapshots_from_pages(_read_api_pages(spark, data_dir), field_paths)
    )
