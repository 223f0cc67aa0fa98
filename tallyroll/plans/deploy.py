"""Deploy a store's releases as the five files per source that dashboards and validators read.

A source's files are at `<public>/<source_id>/`. Regardless of size, its fact table is a folder of CSV part files, each
with a header and numbered from `part-00000.csv`; the other four are single files. Executors write, read and move all of
them, so the driver's workload does not grow with the number of sources.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.concurrency import run_in_parallel
from tallyroll.functions.csv_text import join_cells
from tallyroll.keys import SOURCE_KEY
from tallyroll.operators.checks import require_empty
from tallyroll.operators.exchange import (
    FACT_FIELDS,
    build_aggregate_file_lines,
    exchanged_facts,
    rebuild_release_tally,
)
from tallyroll.operators.release_checks import PASSED
from tallyroll.plans.releases import ReleaseStore
from tallyroll.plans.validate import validate_releases
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources.folders import read_release_files
from tallyroll.sources.release_files import FACT_FILE, SUMMARY_FILE
from tallyroll.storage import files
from tallyroll.storage.public import STAGED, PublicFolder, source_folders
from tallyroll.storage.release_format import ROWS_PER_FILE
from tallyroll.storage.scratch import materialize, scratch_scope
from tallyroll.storage.segments import rename_segments, write_segments
from tallyroll.storage.versions import replacing

# Maps the fingerprint of a source's deployed files to the edition they contain.
RECEIPT_SCHEMA = "source_id bigint, edition int, fingerprint string"
# Sources in these states are rewritten by a deployment.
NEEDS_DEPLOY_STATES = ("missing", "stale")


@scratch_scope()
def deploy_releases(store: ReleaseStore, public_path: str) -> None:
    """Sync the public folder with the store's current releases, rewriting only the sources that differ.

    The job reconciles against the folder's actual contents, so a single call recovers from failed or interrupted
    deployments and restores files that have since gone missing. Nothing is published unless the staged files of
    all rewritten sources pass validation.
    """
    public = _public_folder(store, public_path)
    public.recover()
    sources = materialize(_reconcile(store, public))
    states = set(sources.select(F.collect_set("state")).first()[0])
    if states <= {"current"}:
        return
    # Commit the receipts before the first rename, so the next call can identify files from an interrupted promotion.
    with replacing(store.spark, public.workspace) as version:
        receipts = sources.where("state = 'current'").select(
            *SOURCE_KEY, "edition", "fingerprint"
        )
        if states.intersection(NEEDS_DEPLOY_STATES):
            pending_sources = sources.where(
                F.col("state").isin(*NEEDS_DEPLOY_STATES)
            ).select(*SOURCE_KEY, "edition")
            staged = source_folders(
                store.spark,
                _stage_and_validate(store, pending_sources, version),
                SUMMARY_FILE,
            )
            receipts = receipts.union(
                pending_sources.join(staged, list(SOURCE_KEY)).select(receipts.columns)
            )
        receipts.write.parquet(f"{version}/receipts")
    public.promote(version, sources.where("state = 'withdrawn'"))


def audit_public_folder(store: ReleaseStore, public_path: str) -> DataFrame:
    """Return the `state` of each source that is or should be in the public folder, without modifying any release.

    The state is 'current', 'missing' from the folder, 'withdrawn' from the store but still public, or 'stale' if the
    files belong to another release or have been removed, added or resized since deployment.
    """
    return _reconcile(store, _public_folder(store, public_path)).select(
        *SOURCE_KEY, "state"
    )


def stage_release_files(
    facts: DataFrame, summaries: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Stage files for the sources in `summaries` in a private `folder`; return the parent of the per-source folders."""

    def write_facts() -> DataFrame:
        table = exchanged_facts(facts)
        file_path = F.concat_ws("/", *SOURCE_KEY, F.lit(FACT_FILE)).alias("file")
        lines = table.select(
            file_path, join_cells(map(F.col, FACT_FIELDS)).alias("line")
        )
        # Rebalance so that a small source gets one part file and a large source is split across tasks.
        sorted_lines = lines.hint("rebalance", "file").sortWithinPartitions(
            "file", "line"
        )
        return write_segments(
            sorted_lines, f"{folder}/segments", ",".join(FACT_FIELDS), ROWS_PER_FILE
        )

    def write_aggregates() -> DataFrame:
        lines = build_aggregate_file_lines(
            materialize(rebuild_release_tally(facts, summaries)), summaries, rules
        )
        by_file = lines.withColumn(
            "file", F.concat_ws("/", *SOURCE_KEY, "file_name")
        ).repartition("file")
        return write_segments(
            by_file.sortWithinPartitions("file", "line_no"), f"{folder}/segments"
        )

    part_name = F.when(
        F.col("file").endswith(FACT_FILE), F.format_string("part-%05d.csv", "number")
    )
    segments = DataFrame.union(
        *run_in_parallel(facts.sparkSession, write_facts, write_aggregates)
    )
    rename_segments(segments, f"{folder}/{STAGED}", F.concat_ws("/", "file", part_name))
    return f"{folder}/{STAGED}"


def _public_folder(store: ReleaseStore, path: str) -> PublicFolder:
    path_hash = hashlib.sha256(
        files.qualify_path(store.spark, path).encode()
    ).hexdigest()[:16]
    return PublicFolder(store.spark, path, f"{store.root}/deployments/{path_hash}")


def _reconcile(store: ReleaseStore, public: PublicFolder) -> DataFrame:
    """Return each source's current `edition`, the `name` and `fingerprint` of its public folder, and its `state`."""
    paths = [
        f"{public.versions.path(version)}/receipts"
        for version in public.versions.committed()[-1:]
    ]
    receipts = (
        store.spark.read.schema(RECEIPT_SCHEMA)
        .parquet(*paths)
        .withColumnRenamed("edition", "shown")
    )
    deployed = source_folders(store.spark, public.path, SUMMARY_FILE).join(
        receipts, [*SOURCE_KEY, "fingerprint"], "left"
    )
    current = (
        store.table.newest()
        .where("records IS NOT NULL")
        .selectExpr(*SOURCE_KEY, "version AS edition")
    )
    state = F.expr("""
        CASE WHEN edition IS NULL THEN 'withdrawn'
             WHEN name IS NULL THEN 'missing'
             WHEN shown = edition THEN 'current'
             ELSE 'stale' END
    """)
    return current.join(deployed, list(SOURCE_KEY), "full").withColumn("state", state)


def _stage_and_validate(store: ReleaseStore, sources: DataFrame, version: str) -> str:
    datasets = (
        store.read(name, sources.select(*SOURCE_KEY)) for name in ("fact", "summary")
    )
    staged = stage_release_files(*datasets, version, store.rules)
    validation_results = validate_releases(
        read_release_files(store.spark, staged), f"{version}/reports"
    )
    passed = validation_results.where(F.col("verdict") == PASSED).selectExpr(
        "release_id AS source_id"
    )
    require_empty(
        sources.join(passed, list(SOURCE_KEY), "left_anti"),
        f"files staged in {version} are invalid",
    )
    return staged
