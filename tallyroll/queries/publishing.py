"""Release queries. Jobs that write, validate and publish a release return metrics read back from their output."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import summary
from tallyroll.operators.exchange import label_totals
from tallyroll.operators.facts import build_fact
from tallyroll.operators.runs import build_snapshots_from_pages
from tallyroll.plans import dated_release, deploy, downloads, process, publish, refresh
from tallyroll.plans.collect import RunArchive
from tallyroll.plans.releases import ReleaseStore, build_release_tally
from tallyroll.queries.inputs import (
    EXAMPLE_SALT,
    build_purged_archive,
    records,
    create_scratch_public_folder,
)
from tallyroll.sources.folders import read_release_files
from tallyroll.sources.tables import read_table
from tallyroll.storage.scratch import materialize, create_scratch_folder

# Trigger times for the deployment job. A final batch processes the pages that landed afterwards.
EXAMPLE_CALL_TIMES = (
    datetime(2025, 10, 6, 2, 30, tzinfo=UTC),
    datetime(2025, 10, 8, tzinfo=UTC),
)
EXAMPLE_COLLECTED_AT = "2025-09-30T02:00:00+00:00"
EXAMPLE_GENERATED_AT = "2025-10-10T00:00:00+00:00"


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster")


def _create_release_store(spark: SparkSession) -> ReleaseStore:
    return ReleaseStore(spark, create_scratch_folder(spark))


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a validated release for all sources from the current records, and summarize its files."""
    store = _create_release_store(spark)
    publish.publish_release(
        records(spark, data_dir), _read_roster(spark, data_dir), store
    )
    return publish.describe_release(store)


def export_release_files(
    spark: SparkSession, data_dir: str, salt: str | None = EXAMPLE_SALT
) -> DataFrame:
    """Build a reproducible preview of the five files per source that would be deployed to existing dashboards."""
    applications = records(spark, data_dir)
    dimensions = build_release_tally(applications, _read_roster(spark, data_dir))
    summaries = materialize(
        summary.build_summary_document(
            dimensions, EXAMPLE_COLLECTED_AT, EXAMPLE_GENERATED_AT
        )
    )
    facts = materialize(build_fact(applications, salt))
    return read_release_files(
        spark,
        deploy.stage_release_files(facts, summaries, create_scratch_folder(spark)),
    )


def publish_fact_downloads(
    spark: SparkSession, data_dir: str, salt: str | None = EXAMPLE_SALT
) -> DataFrame:
    """Publish one downloadable fact file per source, and return file sizes and checksums for verification."""
    return downloads.publish_fact_downloads(
        records(spark, data_dir), create_scratch_public_folder(spark), salt
    )


def summary_document(
    spark: SparkSession,
    data_dir: str,
    collected_at: str = EXAMPLE_COLLECTED_AT,
    generated_at: str = EXAMPLE_GENERATED_AT,
) -> DataFrame:
    """Publish each source's dashboard data as a single JSON document that loads in one request."""
    inputs = records(spark, data_dir), _read_roster(spark, data_dir)
    return publish.publish_summaries(
        *inputs, create_scratch_public_folder(spark), collected_at, generated_at
    )


def publish_dated_facts(
    spark: SparkSession, data_dir: str, salt: str | None = EXAMPLE_SALT
) -> DataFrame:
    """Publish facts with each application's outcome and processing time, omitting exact dates."""
    events = read_table(spark, data_dir, "case_events")
    return publish.publish_dated_facts(
        records(spark, data_dir), events, create_scratch_public_folder(spark), salt
    )


def publish_dated_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outcomes by unit, job and month with small counts merged, and summarize the output files."""
    events = read_table(spark, data_dir, "case_events")
    tables = dated_release.publish_dated_release(
        records(spark, data_dir), events, create_scratch_public_folder(spark)
    )
    return dated_release.describe_dated_release(tables)


def process_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build releases for file-based sources, and report each source's processing status."""
    files = read_table(spark, data_dir, "raw_files")
    return process.process_latest_files(
        files,
        _read_roster(spark, data_dir),
        _create_release_store(spark),
        create_scratch_folder(spark),
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline from landed pages to validated releases, and report each source's current release."""
    pages = read_table(spark, data_dir, "api_pages")
    archive = RunArchive(spark, create_scratch_folder(spark))
    return refresh.daily_refresh(
        pages, _read_roster(spark, data_dir), archive, _create_release_store(spark)
    )


def deploy_public_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and deploy incrementally for each batch of new pages, then return the totals in the public files."""
    pages = read_table(spark, data_dir, "api_pages")
    archive = RunArchive(spark, create_scratch_folder(spark))
    store = _create_release_store(spark)
    public_dir = create_scratch_folder(spark)
    batch_index_col = sum(
        (F.col("landed_at") >= F.lit(trigger_time)).cast("int")
        for trigger_time in EXAMPLE_CALL_TIMES
    )
    for batch_index in range(len(EXAMPLE_CALL_TIMES) + 1):
        refresh.daily_refresh(
            pages.where(batch_index_col == batch_index),
            _read_roster(spark, data_dir),
            archive,
            store,
        )
        deploy.deploy_releases(store, public_dir)
    return label_totals(read_release_files(spark, public_dir))


def audit_public_folder(
    spark: SparkSession, data_dir: str, deployed_at: datetime = EXAMPLE_CALL_TIMES[0]
) -> DataFrame:
    """Report which sources' public files are out of sync if deployments stop at `deployed_at` but refreshes continue."""
    pages = read_table(spark, data_dir, "api_pages")
    archive = RunArchive(spark, create_scratch_folder(spark))
    store = _create_release_store(spark)
    public_dir = create_scratch_folder(spark)
    landed_before_deploy = F.col("landed_at") < F.lit(deployed_at)
    refresh.daily_refresh(
        pages.where(landed_before_deploy), _read_roster(spark, data_dir), archive, store
    )
    deploy.deploy_releases(store, public_dir)
    refresh.daily_refresh(
        pages.where(~landed_before_deploy),
        _read_roster(spark, data_dir),
        archive,
        store,
    )
    return deploy.audit_public_folder(store, public_dir)


def restate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published counts change after adding the roster, and then after enabling strict level parsing."""
    roster = _read_roster(spark, data_dir)
    archive = RunArchive(spark, create_scratch_folder(spark))
    store = _create_release_store(spark)
    refresh.daily_refresh(
        read_table(spark, data_dir, "api_pages"), roster.where("false"), archive, store
    )
    stores_by_cause = {
        "roster": store,
        "rules": ReleaseStore(
            spark, store.root, replace(store.rules, strict_levels=True)
        ),
    }
    roster_changes, rule_changes = (
        refresh.restate_releases(archive, roster, target_store).select(
            F.lit(cause).alias("cause"), "*"
        )
        for cause, target_store in stores_by_cause.items()
    )
    return roster_changes.union(rule_changes)


def backfill_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a point-in-time release for each accepted run, so that historical figures can be cited."""
    history = refresh.ReleaseHistory(spark, create_scratch_folder(spark))
    history.backfill(
        build_snapshots_from_pages(read_table(spark, data_dir, "api_pages")),
        _read_roster(spark, data_dir),
    )
    return history.versions()


def rebuild_purged_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge every run, then rebuild all releases from the archive without a key to show that no statistics are lost."""
    root = create_scratch_folder(spark)
    history = refresh.ReleaseHistory(spark, create_scratch_folder(spark))
    build_purged_archive(read_table(spark, data_dir, "api_pages"), root, keep_whole=0)
    history.backfill(RunArchive(spark, root).snapshots(), _read_roster(spark, data_dir))
    return history.versions()
