"""Build and publish a release from each source's latest raw file."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.keys import ALLOWED_FIELDS, SOURCE_KEY
from tallyroll.plans.releases import ReleaseStore
from tallyroll.sources.snapshot_files import (
    SnapshotNaming,
    explode_file_records,
    is_snapshot,
    pick_latest_file,
    materialize_snapshot_files,
    get_unreadable_files,
)
from tallyroll.storage.scratch import materialize, scratch_scope, write_table
from tallyroll.storage.versions import replacing


def read_snapshot_files(
    files: DataFrame, reports: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the allowed fields of every record in the JSON files. Unreadable files are listed under `reports`."""
    parsed = materialize_snapshot_files(files, run_time)
    with replacing(files.sparkSession, reports) as folder:
        get_unreadable_files(parsed.files).write.parquet(f"{folder}/unreadable_files")
    return explode_file_records(parsed.pieces).select(
        "file_id", "position", *SOURCE_KEY, "collected_at", *ALLOWED_FIELDS
    )


@scratch_scope()
def process_latest_files(
    files: DataFrame,
    roster: DataFrame,
    store: ReleaseStore,
    reports: str,
    pinned: str | None = None,
    naming: SnapshotNaming = SnapshotNaming(),
) -> DataFrame:
    """Publish a release from each source's latest file, or its file named `pinned`, and return a per-source report.

    The `status` is 'no_input' if there is no JSON file, 'invalid' if the selected file is not a snapshot, 'empty'
    if it has no records, and 'processed' otherwise. Only processed sources are published and have their metrics read
    back into the report; the others keep their previous release. There is no fallback from an invalid file to an
    older one, since that would present stale data as current.
    """
    selected_files = materialize(pick_latest_file(files, pinned, naming))
    parsed = materialize_snapshot_files(
        files.join(selected_files, "file_id", "left_semi"), pinned=pinned
    )
    editions = parsed.files.where("records > 0").select(
        *SOURCE_KEY, "collected_at", "records"
    )
    store.publish(
        editions,
        explode_file_records(parsed.pieces),
        roster.join(editions, list(SOURCE_KEY), "left_semi"),
    )

    status = (
        F.when(F.col("file_name").isNull(), "no_input")
        .when(~is_snapshot(), "invalid")
        .when(F.col("records") == 0, "empty")
        .otherwise("processed")
    )
    report = (
        selected_files.join(
            parsed.files.select(*SOURCE_KEY, "kind", "records"),
            list(SOURCE_KEY),
            "left",
        )
        .select(*SOURCE_KEY, "file_name", status.alias("status"))
        .join(
            _published_metrics(store).withColumn("status", F.lit("processed")),
            [*SOURCE_KEY, "status"],
            "left",
        )
    )
    with replacing(store.spark, reports) as folder:
        reordered = report.select(
            *SOURCE_KEY, "file_name", *report.drop(*SOURCE_KEY, "file_name").columns
        )
        return write_table(reordered, f"{folder}/sources")


def _published_metrics(store: ReleaseStore) -> DataFrame:
    dataset_by_metric = {
        "fact_rows": "fact",
        "unit_rows": "units",
        "job_level_rows": "job_levels",
    }
    metric_dfs = [
        store.read(dataset).selectExpr(*SOURCE_KEY, f"1L AS {name}")
        for name, dataset in dataset_by_metric.items()
    ]
    metric_dfs.append(
        store.read("summary").select(
            *SOURCE_KEY, "meta.population", "meta.coverage_pct"
        )
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy(*SOURCE_KEY).agg(
        *(F.sum(name).alias(name) for name in dataset_by_metric),
        *(F.max(name).alias(name) for name in ("population", "coverage_pct")),
    )
