"""Queries that replay stored tables through the streaming jobs as micro-batches, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.keys import RUN_KEY, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.plans.retention import audit_stream_archive, purge_landed
from tallyroll.queries.inputs import EXAMPLE_SALT
from tallyroll.sources.tables import read_table
from tallyroll.storage.scratch import create_scratch_folder
from tallyroll.storage.sealing import generate_master_key
from tallyroll.streaming.events import CaseUpsert, DailyActivity, OverdueCases
from tallyroll.streaming.job import StreamJob
from tallyroll.streaming.pages import (
    ContinuousCollection,
    ContinuousRefresh,
    RunCompleteness,
)
from tallyroll.streaming.records import FileAnonymizer, LiveUnitAdoption

# Arrival order for each table. Applications have no timestamp, so a hash gives them a pseudorandom order.
ARRIVAL_ORDER_EXPRS = {
    "api_pages": "unix_micros(landed_at)",
    "raw_files": "unix_micros(modified_at)",
    "case_events": "unix_micros(recorded_at)",
    "applications": "hash(source_id, id)",
}


def _replay_input(job: StreamJob, data_dir: str) -> DataFrame:
    return job.replay(
        read_table(job.spark, data_dir, job.input_table),
        F.expr(ARRIVAL_ORDER_EXPRS[job.input_table]),
    )


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh releases as pages arrive instead of nightly, and return the final published unit table."""
    roster = read_table(spark, data_dir, "roster")
    units = _replay_input(
        ContinuousRefresh(
            spark, create_scratch_folder(spark), roster, create_scratch_folder(spark)
        ),
        data_dir,
    )
    return units.select(
        *SOURCE_KEY,
        *UNIT_COLUMNS,
        "run_at",
        "population",
        "records",
        "adoption_pct",
        "share_pct",
    )


def purge_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge superseded runs from a stream's encrypted archive, and report how much of each run can still be decrypted."""
    job = ContinuousCollection(
        spark, create_scratch_folder(spark), master_key=generate_master_key()
    )
    _replay_input(job, data_dir)
    if job.archive.log.exists():
        purge_landed(job.archive, generate_master_key())
    return audit_stream_archive(job.archive)


def stream_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's completeness status, re-evaluated whenever one of its pages arrives."""
    runs = _replay_input(RunCompleteness(spark, create_scratch_folder(spark)), data_dir)
    return runs.select(
        *RUN_KEY, "pages", "received", "declared", "verdict", "last_landed_at"
    )


def stream_anonymize_files(
    spark: SparkSession, data_dir: str, salt: str | None = EXAMPLE_SALT
) -> DataFrame:
    """Accumulate anonymized facts as snapshot files arrive, without double-counting any file."""
    return _replay_input(
        FileAnonymizer(spark, create_scratch_folder(spark), salt), data_dir
    )


def stream_unit_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the unit table incrementally, so a dashboard can show live results during a bulk load."""
    roster = read_table(spark, data_dir, "roster")
    return _replay_input(
        LiveUnitAdoption(spark, create_scratch_folder(spark), roster), data_dir
    )


def stream_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each application's current status from its events, which may arrive out of order."""
    return _replay_input(CaseUpsert(spark, create_scratch_folder(spark)), data_dir)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity per source. Events recorded more than a week late are counted separately."""
    return _replay_input(DailyActivity(spark, create_scratch_folder(spark)), data_dir)


def stream_overdue_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications that are overdue after 90 days without a decision."""
    return _replay_input(OverdueCases(spark, create_scratch_folder(spark)), data_dir)
