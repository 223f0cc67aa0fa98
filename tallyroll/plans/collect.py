"""The raw archive and its two ingestion jobs: collecting landed pages and importing local files.

The archive stores each snapshot twice: as the raw JSON returned by the source, with every field of every
record, and as one row of allowed fields per record, so that downstream jobs never have to read personal data.
Because it contains the raw JSON, the archive cannot be located in a public folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.concurrency import run_in_parallel
from tallyroll.errors import EncryptionKeyError
from tallyroll.functions.times import format_timestamp
from tallyroll.keys import PAGE_KEY, RUN_KEY, SOURCE_KEY
from tallyroll.operators.checks import require_empty
from tallyroll.operators.runs import (
    IS_ACCEPTED_SQL,
    RUN_SCHEMA,
    Snapshots,
    validate_runs,
    build_snapshots_from_pages,
    leading_runs,
)
from tallyroll.sources.pages import parse_fetches, select_responses
from tallyroll.sources.records import (
    ALLOWED_SCHEMA,
    explode_items,
    extract_full_records,
    with_records,
)
from tallyroll.sources.snapshot_files import (
    explode_file_records,
    split_json_files,
    materialize_snapshot_files,
)
from tallyroll.sources.tables import SCHEMAS
from tallyroll.storage.days import get_partition_range, write_by_day
from tallyroll.storage.files import require_private
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.scratch import materialize, scratch_scope, write_table
from tallyroll.storage.sealing import ENCRYPTED_SCHEMA, KeyRing
from tallyroll.tasks import small_batches

SNAPSHOT_NAME_FORMAT = "yyyyMMdd_HHmmss"
OFFLINE_ENDPOINT = "local_file:"

# Named like partitions, so that partition discovery finds both the parent `version` and the nested `day`.
FETCHES_PARTITION = "dataset=fetches"
RECORDS_PARTITION = "dataset=records"

RUN_KEY_SCHEMA = "source_id bigint, run_at timestamp"
RECORD_SCHEMA = f"{RUN_KEY_SCHEMA}, page_no int, item_no bigint, {ALLOWED_SCHEMA}"
MANIFEST_SCHEMA = f"""
    {RUN_KEY_SCHEMA}, collected_at timestamp, snapshot_name string, endpoint string,
    pages bigint, received bigint, records bigint
"""
IMPORT_SCHEMA = """
    file_id bigint, source_id bigint, file_name string, kind string, archived boolean,
    collected_at timestamp, endpoint string, pages bigint, modified_at timestamp, received bigint
"""
CONTENT_SCHEMA = "file_id bigint, records_before bigint, content string"
FILE_RECORD_SCHEMA = (
    f"file_id bigint, source_id bigint, item_no bigint, {ALLOWED_SCHEMA}"
)


def _parse_full_records(
    df: DataFrame, json_column: str, *keep_columns: str
) -> DataFrame:
    parsed = with_records(df, F.col(json_column)).withColumn(
        "items", extract_full_records(F.col("document"))
    )
    return explode_items(parsed, *keep_columns)


def _read_stored_keys(table: KeyedTable, dataset: str, key_schema: str) -> DataFrame:
    versions = table.versions
    paths = [f"{versions.path(version)}/{dataset}" for version in versions.committed()]
    reader = table.spark.read.schema(f"{key_schema}, version int").option(
        "basePath", versions.root
    )
    return reader.parquet(*paths).select(*table.key, "version").distinct()


class RunArchive:
    """Stores the records of every accepted collection run and the validation result of every run.

    Raw fetches are retained for all runs, since a late-arriving page can complete a rejected run. Fetches
    and records are partitioned by run date, and each call reads and writes only the affected runs.

    An archive created with a `key` is encrypted (`is_sealed`): each run's bodies use a per-run key, which
    `plans.retention` can delete. All other data, including everything a release needs, is readable without a key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | None = None):
        require_private(spark, root)
        self.spark = spark
        self.table = KeyedTable(
            spark,
            f"{root}/runs",
            RUN_KEY,
            f"{RUN_SCHEMA}, purged boolean",
            time_column="run_at",
        )
        self.keys = KeyRing(spark, f"{root}/keys", RUN_KEY_SCHEMA, key)
        self.is_sealed = key is not None or self.keys.exists()
        if self.is_sealed and self.table.exists() and not self.keys.exists():
            raise EncryptionKeyError(
                f"{root} was started without a key; collect its fetches into a new archive to seal them"
            )

    @scratch_scope()
    def collect(self, pages: DataFrame) -> None:
        """Validate the runs in `pages`, archive the accepted ones, and write a report of the `rejected` ones.

        Each run is validated against all its pages from this and earlier calls, so pages can be split across
        calls or submitted repeatedly. Only runs whose responses have changed are rewritten.
        """
        pages = pages.to(StructType.fromDDL(SCHEMAS["api_pages"]))
        if self.table.exists():
            changed_runs = materialize(self._unsettled(pages))
            if changed_runs.isEmpty():
                return
            incoming_pages = pages.join(changed_runs, list(RUN_KEY), "left_semi")
            existing_pages = self.fetches(changed_runs).join(
                incoming_pages.select("fetch_id"), "fetch_id", "left_anti"
            )
            pages = incoming_pages.unionByName(existing_pages)
        snapshots = build_snapshots_from_pages(pages)
        pages_to_write = (
            self.keys.seal(pages, "body", snapshots.runs) if self.is_sealed else pages
        )
        with small_batches(pages.sparkSession), self.table.replacing(
            snapshots.runs
        ) as folder:
            run_in_parallel(
                self.spark,
                lambda: write_by_day(pages_to_write, f"{folder}/{FETCHES_PARTITION}"),
                lambda: self._write_records(snapshots, folder),
                lambda: self._leading_with(snapshots.runs).write.parquet(
                    f"{folder}/leading"
                ),
                lambda: _rejected_runs(snapshots.runs).write.parquet(
                    f"{folder}/rejected"
                ),
            )

    def manifest(self) -> DataFrame:
        """Return one row per archived run, with each source's latest run flagged `is_latest`."""
        latest = (
            self.leading_runs()
            .where(IS_ACCEPTED_SQL)
            .select(*RUN_KEY, F.lit(True).alias("is_latest"))
        )
        return (
            self.table.rows("manifest", MANIFEST_SCHEMA)
            .join(latest, list(RUN_KEY), "left")
            .fillna(False, "is_latest")
        )

    def runs(self, matching: DataFrame | None = None) -> DataFrame:
        """Return runs with their validation results, optionally filtered to the sources or runs in `matching`."""
        return self.table.entries(matching).drop("purged")

    def leading_runs(self) -> DataFrame:
        """Return each source's latest run and latest accepted run, stored separately to avoid scanning history."""
        versions = self.table.versions
        paths = [
            f"{versions.path(version)}/leading" for version in versions.committed()[-1:]
        ]
        return self.spark.read.schema(RUN_SCHEMA).parquet(*paths)

    def records(self, runs: DataFrame | None = None) -> DataFrame:
        """Return the allowed fields of archived records, optionally filtered to `runs`."""
        return self._rows(RECORDS_PARTITION, RECORD_SCHEMA, runs)

    def raw_records(self) -> DataFrame:
        """Return every archived `record` with all its retained fields; `page_no` and `item_no` give the order."""
        fetches = self.fetches(self.runs().where(IS_ACCEPTED_SQL))
        responses = fetches.join(
            _select_page_responses(fetches).select("fetch_id"), "fetch_id", "left_semi"
        )
        return _parse_full_records(
            responses.dropDuplicates(["fetch_id"]), "body", *PAGE_KEY
        )

    def snapshots(self) -> Snapshots:
        """Return the archive as input for the history operators."""
        return Snapshots(self.runs(), self.records())

    def fetches(self, runs: DataFrame) -> DataFrame:
        """Return the stored pages of `runs`, including retries and failures. Requires the key if encrypted."""
        if self.is_sealed:
            return self.keys.unseal(
                self._rows(
                    FETCHES_PARTITION,
                    f"{SCHEMAS['api_pages']}, {ENCRYPTED_SCHEMA}",
                    runs,
                ),
                "body",
            )
        return self._rows(FETCHES_PARTITION, SCHEMAS["api_pages"], runs)

    def stored_runs(self) -> DataFrame:
        """Return each run with every committed `version` that contains its fetches, current or superseded."""
        return _read_stored_keys(self.table, FETCHES_PARTITION, RUN_KEY_SCHEMA)

    @contextmanager
    def rewriting(self, runs: DataFrame, fetches: DataFrame) -> Iterator[DataFrame]:
        """Write unencrypted replacement `fetches` for `runs`, yield them as read back, then recommit the runs."""
        with small_batches(self.spark), self.table.replacing(
            runs, compact=True
        ) as folder:
            write_by_day(fetches, f"{folder}/{FETCHES_PARTITION}")
            yield self.spark.read.schema(SCHEMAS["api_pages"]).parquet(
                f"{folder}/{FETCHES_PARTITION}"
            )
            run_in_parallel(
                self.spark,
                lambda: self._write_records(
                    Snapshots(runs, self.records(runs)), folder
                ),
                lambda: self.leading_runs().write.parquet(f"{folder}/leading"),
            )

    def _rows(self, dataset: str, schema: str, runs: DataFrame | None) -> DataFrame:
        stored = self.table.rows(
            dataset, f"{schema}, version int, day date", runs and runs.select(*RUN_KEY)
        )
        pruned = (
            stored
            if runs is None
            else stored.where(get_partition_range(runs).condition)
        )
        return pruned.select(StructType.fromDDL(schema).names)

    def _unsettled(self, pages: DataFrame) -> DataFrame:
        """Return the keys of runs that are new, or for which `pages` adds or changes a response."""
        runs = validate_runs(
            _select_page_responses(
                pages.unionByName(
                    self._rows(FETCHES_PARTITION, SCHEMAS["api_pages"], pages)
                )
            )
        )
        return runs.join(
            self.runs(pages.select(*RUN_KEY)), [*RUN_KEY, "revision"], "left_anti"
        ).select(*RUN_KEY)

    def _leading_with(self, changed_runs: DataFrame) -> DataFrame:
        """Merge `changed_runs` into `leading_runs`, reading history only where the latest accepted run is now rejected."""
        if not self.table.exists():
            return leading_runs(changed_runs)
        candidates = self.leading_runs()
        invalidated_sources = (
            candidates.where(IS_ACCEPTED_SQL)
            .join(
                changed_runs.where(f"NOT {IS_ACCEPTED_SQL}"), list(RUN_KEY), "left_semi"
            )
            .select(*SOURCE_KEY)
        )
        if not invalidated_sources.isEmpty():
            candidates = candidates.join(
                invalidated_sources, list(SOURCE_KEY), "left_anti"
            ).unionByName(self.runs(invalidated_sources))
        return leading_runs(
            candidates.join(changed_runs, list(RUN_KEY), "left_anti").unionByName(
                changed_runs
            )
        )

    def _write_records(self, snapshots: Snapshots, folder: str) -> None:
        """Write the records and manifest entries of accepted runs, with row counts read back from the output."""
        accepted = snapshots.runs.where(IS_ACCEPTED_SQL)
        path = f"{folder}/{RECORDS_PARTITION}"
        write_by_day(snapshots.records_of(accepted), path)
        counts = (
            self.spark.read.schema(RUN_KEY_SCHEMA)
            .parquet(path)
            .groupBy(*RUN_KEY)
            .agg(F.count("*").alias("records"))
        )
        named_runs = accepted.withColumn(
            "snapshot_name",
            format_timestamp(F.col("collected_at"), SNAPSHOT_NAME_FORMAT),
        )
        entries = named_runs.join(counts, list(RUN_KEY), "left").select(
            StructType.fromDDL(MANIFEST_SCHEMA).names
        )
        manifest = write_table(entries, f"{folder}/manifest")
        require_empty(
            manifest.where("records IS DISTINCT FROM received"),
            "archived runs are not whole",
        )


def _select_page_responses(pages: DataFrame) -> DataFrame:
    """Select the fetch to use as each page's response. Bodies do not affect the selection, so they are not read."""
    return select_responses(parse_fetches(pages.withColumn("body", F.lit(""))))


def _rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the rejected runs with the rejection `reason` and supporting counts."""
    rejected = runs.where(f"NOT {IS_ACCEPTED_SQL}")
    return rejected.selectExpr(
        *RUN_KEY, "verdict AS reason", "pages", "received", "declared"
    )


class FileArchive:
    """Stores snapshots imported from local JSON files, one snapshot per file.

    If created with a `key`, it is encrypted like a `RunArchive`, with per-file keys. The allowed fields need no key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | None = None):
        require_private(spark, root)
        self.spark = spark
        self.table = KeyedTable(spark, f"{root}/files", ["file_id"], IMPORT_SCHEMA)
        self.keys = KeyRing(spark, f"{root}/file_keys", "file_id bigint", key)
        self.is_sealed = key is not None or self.keys.exists()
        if self.is_sealed and self.table.exists() and not self.keys.exists():
            raise EncryptionKeyError(
                f"the files in {root} were imported without a key; seal them in a new archive"
            )

    @scratch_scope()
    def import_files(self, files: DataFrame) -> None:
        """Archive each new, valid JSON file with fresh metadata. Its declared record count is not validated."""
        if self.table.exists():
            files = files.join(self.table.log(), "file_id", "left_anti")
        parsed = materialize_snapshot_files(files)
        if self.table.exists() and parsed.files.isEmpty():
            return
        is_archived = ~F.col("kind").isin("blank", "malformed")
        entries = parsed.files.join(
            files.select("file_id", "modified_at"), "file_id"
        ).withColumns(
            {
                "archived": is_archived,
                "received": F.col("records"),
                "collected_at": F.when(is_archived, F.lit(datetime.now(UTC))),
                "endpoint": F.when(
                    is_archived, F.concat(F.lit(OFFLINE_ENDPOINT), "file_name")
                ),
                "pages": F.when(is_archived, 1).cast("bigint"),
            }
        )
        archived_chunks = parsed.pieces.where(is_archived).select(
            "file_id", "piece", "records_before"
        )
        contents = (
            split_json_files(files)
            .join(archived_chunks, ["file_id", "piece"])
            .select("file_id", "records_before", "content")
        )
        if self.is_sealed:
            contents = self.keys.seal(
                contents, "content", parsed.files.where(is_archived)
            )
        records = (
            explode_file_records(parsed.pieces)
            .withColumnRenamed("position", "item_no")
            .drop("collected_at")
        )
        with small_batches(files.sparkSession), self.table.replacing(entries) as folder:
            run_in_parallel(
                self.spark,
                lambda: contents.write.parquet(f"{folder}/contents"),
                lambda: records.write.parquet(f"{folder}/records"),
            )

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return the allowed fields of archived records, optionally filtered to `files`."""
        return self.table.rows(
            "records", FILE_RECORD_SCHEMA, files and files.select("file_id")
        )

    def contents(self, files: DataFrame | None = None) -> DataFrame:
        """Return the unpurged JSON chunks, optionally filtered to `files`. Requires the key if encrypted."""
        file_ids = files and files.select("file_id")
        if not self.is_sealed:
            return self.table.rows("contents", CONTENT_SCHEMA, file_ids)
        encrypted = self.table.rows(
            "contents", f"{CONTENT_SCHEMA}, {ENCRYPTED_SCHEMA}", file_ids
        )
        return self.keys.unseal(encrypted, "content")

    def raw_records(self) -> DataFrame:
        """Return every `record` of the unpurged files with all its fields; `item_no` gives the order."""
        records = _parse_full_records(
            self.contents(), "content", "file_id", "records_before"
        )
        return records.selectExpr(
            "file_id", "zeroifnull(records_before) + item_no AS item_no", "record"
        )

    def stored_files(self) -> DataFrame:
        """Return each file with every committed `version` that stores its contents, current or superseded."""
        return _read_stored_keys(self.table, "contents", "file_id bigint")

    def rewrite(self, files: DataFrame, with_contents: bool) -> None:
        """Recommit `files` in an unencrypted archive with their allowed fields and, optionally, their raw contents."""
        with self.table.replacing(files, compact=True) as folder:
            run_in_parallel(
                self.spark,
                lambda: self.contents(files)
                .where(F.lit(with_contents))
                .write.parquet(f"{folder}/contents"),
                lambda: self.records(files).write.parquet(f"{folder}/records"),
            )

    def manifest(self) -> DataFrame:
        """Return every file seen with its archived `records` count. For unarchived files, `kind` gives the reason."""
        counts = self.records().groupBy("file_id").count()
        record_count = F.expr("IF(archived, coalesce(count, 0), NULL)")
        return (
            self.table.entries()
            .join(counts, "file_id", "left")
            .withColumn("records", record_count)
            .drop("count")
        )
