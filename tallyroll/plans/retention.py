"""Raw archive retention: superseded runs and files retain only the fields needed to build their releases.

As with all other jobs, no files are deleted. A sealed (encrypted) archive never stores plaintext bodies, so it is purged
by crypto-shredding: rotating the master key and discarding the keys of the purged runs. In an unencrypted archive, the
purge leaves raw copies in unreferenced folders and returns their paths. Personal data remains until those are deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.errors import EncryptionKeyError
from tallyroll.keys import ALLOWED_FIELDS, RUN_KEY, SOURCE_KEY
from tallyroll.operators.checks import require_empty
from tallyroll.operators.runs import (
    IS_ACCEPTED_SQL,
    validate_runs,
    number_records,
    materialize_responses,
)
from tallyroll.plans.collect import FileArchive, RunArchive
from tallyroll.plans.landed import LandedArchive
from tallyroll.sources.pages import parse_fetches, select_responses
from tallyroll.sources.records import (
    ALLOWED_PATHS,
    allowed_fields,
    as_served,
    field_paths,
)
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.scratch import materialize, scratch_scope
from tallyroll.tasks import small_batches

# Run-level columns that a purge must not change.
RUN_METRIC_COLUMNS = (*RUN_KEY, "pages", "received", "declared", "revision", "verdict")


@scratch_scope()
def purge_archive(
    archive: RunArchive, keep_whole: int = 1, new_key: str | None = None
) -> list[str]:
    """Purge each run whose source has at least `keep_whole` newer accepted runs; return the folders with raw copies.

    Rejected runs are included, since their pages also hold personal data. Run verdicts and record positions are
    preserved, so releases can still be rebuilt and late-arriving pages ingested. A run changed by a late page is
    purged again on the next call. An interrupted call is safe to retry, and repeating a completed call writes nothing.

    A sealed archive requires `new_key` afterwards and has no folders with raw copies. Destroy its old key.
    """
    _validate_purge_request(archive, keep_whole, new_key)
    if not archive.table.exists():
        return []
    to_purge = materialize(
        _get_superseded_snapshots(archive.table.entries(), keep_whole).where(
            "purged IS NOT TRUE"
        )
    )
    if not to_purge.isEmpty():
        _rewrite_archive(
            archive,
            to_purge.withColumn("purged", F.lit(True)),
            _strip_personal_fields(archive.fetches(to_purge)),
        )
    if archive.is_sealed:
        archive.keys.rotate(
            new_key, archive.table.entries().where("purged IS NOT TRUE")
        )
        return []
    colocated_runs = _get_entries_sharing_purged_versions(
        archive.table, archive.stored_runs(), archive.table.entries().where("purged")
    )
    if not colocated_runs.isEmpty():
        # Use a separate commit so that the folder holding the purged runs never needs to be rewritten.
        _rewrite_archive(archive, colocated_runs, archive.fetches(colocated_runs))
    return archive.table.obsolete_paths()


@scratch_scope()
def purge_landed(archive: LandedArchive, new_key: str, keep_whole: int = 1) -> None:
    """Apply the retention policy of `purge_archive` to a stream's sealed archive. The stream must be stopped.

    No pages are rewritten, because the allowed fields are stored separately. Resume the stream with `new_key`.
    Late-arriving pages of a purged run are still counted, and are purged on the next call. Destroy the old key.
    """
    if keep_whole < 0:
        raise ValueError("the number of runs to keep whole cannot be negative")
    if not archive.keys.exists():
        raise EncryptionKeyError(f"{archive.log.root} holds no sealed pages")
    runs = materialize(archive.runs())
    archive.keys.rotate(
        new_key,
        runs.join(
            _get_superseded_snapshots(runs, keep_whole), list(RUN_KEY), "left_anti"
        ),
    )


@scratch_scope()
def purge_files(
    archive: FileArchive, keep_whole: int = 1, new_key: str | None = None
) -> list[str]:
    """Purge the raw content of each imported file whose source has at least `keep_whole` newer files.

    Files are ordered by modification time, then name. Only files with records supersede others, so an empty or malformed
    delivery never purges the last valid one. The allowed fields of all records are retained, and reimporting a purged
    file does not restore its content. See `purge_archive` for key handling, retries and the returned folders.
    """
    _validate_purge_request(archive, keep_whole, new_key)
    if not (archive.table.exists() or archive.keys.exists()):
        return []
    files = materialize(archive.table.entries().where("archived"))
    superseded = materialize(
        _get_superseded_snapshots(
            files, keep_whole, "received > 0", ["modified_at", "file_name", "file_id"]
        )
    )
    if archive.is_sealed:
        archive.keys.rotate(new_key, files.join(superseded, "file_id", "left_anti"))
        return []
    stored_copies = materialize(archive.stored_files())
    unpurged = archive.table.newest().join(
        stored_copies, ["file_id", "version"], "left_semi"
    )
    to_purge = materialize(superseded.join(unpurged, "file_id", "left_semi"))
    if not to_purge.isEmpty():
        archive.rewrite(to_purge, with_contents=False)
    purged = archive.table.newest().join(
        stored_copies, ["file_id", "version"], "left_anti"
    )
    colocated_files = _get_entries_sharing_purged_versions(
        archive.table, stored_copies, purged.where("archived")
    )
    if not colocated_files.isEmpty():
        archive.rewrite(colocated_files, with_contents=True)
    return archive.table.obsolete_paths()


def audit_files(archive: FileArchive) -> DataFrame:
    """Return each archived file with its count of retained `records` and the `readable_bytes` of its raw content."""
    sizes = (
        archive.contents()
        .groupBy("file_id")
        .agg(F.sum(F.octet_length("content")).alias("readable_bytes"))
    )
    files = (
        archive.manifest()
        .where("archived")
        .select("file_id", *SOURCE_KEY, "file_name", "records")
    )
    with small_batches(archive.spark):
        file_metrics = materialize(sizes)
    return files.join(file_metrics, "file_id", "left").fillna(0, "readable_bytes")


def audit_stream_archive(archive: LandedArchive) -> DataFrame:
    """Return each run in a stream's archive with its verdict, number of `fetches` and their remaining `readable_bytes`."""
    sizes = (
        archive.pages()
        .groupBy(*RUN_KEY, "fetch_id")
        .agg(F.max(F.octet_length("body")).alias("bytes"))
    )
    agg_exprs = F.count("*").alias("fetches"), F.zeroifnull(F.sum("bytes")).alias(
        "readable_bytes"
    )
    with small_batches(sizes.sparkSession):
        run_metrics = materialize(sizes.groupBy(*RUN_KEY).agg(*agg_exprs))
    return (
        archive.runs()
        .select(*RUN_KEY, "verdict", "received")
        .join(run_metrics, list(RUN_KEY))
    )


def audit_archive(archive: RunArchive) -> DataFrame:
    """Read each accepted run's records from the stored pages, with their allowed fields and a count of `other_paths`."""

    def parse_items(document: Column) -> Column:
        def add_other_path_count(fields: Column, path_info: Column) -> Column:
            other_paths = F.array_except(path_info["paths"], F.lit(list(ALLOWED_PATHS)))
            return fields.withField(
                "other_paths", F.zeroifnull(F.array_size(other_paths))
            )

        return F.zip_with(
            allowed_fields(document), field_paths(document), add_other_path_count
        )

    runs = materialize(
        archive.table.entries()
        .where(IS_ACCEPTED_SQL)
        .selectExpr(*RUN_KEY, "purged IS TRUE AS purged")
    )
    with small_batches(archive.spark):
        records = number_records(
            materialize_responses(archive.fetches(runs), parse_items)
        )
    return records.join(runs, list(RUN_KEY)).select(
        *RUN_KEY, "position", *ALLOWED_FIELDS, "purged", "other_paths"
    )


def _validate_purge_request(
    archive: RunArchive | FileArchive, keep_whole: int, new_key: str | None
) -> None:
    if keep_whole < 0:
        raise ValueError("the number of snapshots to keep whole cannot be negative")
    if archive.is_sealed != (new_key is not None):
        raise EncryptionKeyError(
            "a purge takes a new key if the archive is sealed, and none otherwise"
        )


def _get_superseded_snapshots(
    snapshots: DataFrame,
    keep_whole: int,
    is_valid_sql: str = IS_ACCEPTED_SQL,
    order_by: Sequence[str] = ("run_at",),
) -> DataFrame:
    successor_window = (
        Window.partitionBy(*SOURCE_KEY)
        .orderBy(*map(F.desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_successors = snapshots.withColumn(
        "successors", F.count_if(F.expr(is_valid_sql)).over(successor_window)
    )
    return with_successors.where(F.col("successors") >= keep_whole).drop("successors")


def _rewrite_archive(archive: RunArchive, runs: DataFrame, fetches: DataFrame) -> None:
    with archive.rewriting(runs, fetches) as staged:
        revalidated = validate_runs(select_responses(parse_fetches(staged)))
        require_empty(
            runs.select(*RUN_METRIC_COLUMNS).subtract(
                revalidated.select(*RUN_METRIC_COLUMNS)
            ),
            "rewritten runs have changed",
        )


def _strip_personal_fields(fetches: DataFrame) -> DataFrame:
    """Reduce each fetch body to its declared count and allowed fields. Invalid bodies become null."""
    parsed = parse_fetches(fetches, allowed_fields, keep=["http_status"])
    envelope = F.struct(
        F.col("declared").alias("count"),
        F.transform("items", as_served).alias("results"),
    )
    body = F.when(
        F.col("shape").isin("object", "list"),
        F.to_json(envelope, {"ignoreNullFields": "true"}),
    )
    return parsed.withColumn("body", body).select(fetches.columns)


def _get_entries_sharing_purged_versions(
    table: KeyedTable, stored_copies: DataFrame, purged: DataFrame
) -> DataFrame:
    """Materialize the unpurged entries whose current `version` also holds a `purged` entry in `stored_copies`."""
    purged = materialize(purged.select(table.key))
    versions = (
        stored_copies.join(purged, table.key, "left_semi").select("version").distinct()
    )
    return materialize(
        table.newest()
        .join(purged, table.key, "left_anti")
        .join(versions, "version")
        .drop("version")
    )
