"""Atomic upserts on plain files, for jobs that update only a subset of keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.operators.spreading import skew_aware_semi_join
from tallyroll.storage.versions import VersionedFolder

ALL_ENTRIES = "entries"
CHANGED_ENTRIES = "changes"


class KeyedTable:
    """A merge-on-read table with one entry per key and optional datasets with any number of rows per key.

    A commit writes only the changed keys, so its cost scales with the change rather than the table. Readers see
    the latest entry for each key and the dataset rows written in the same commit. Every `compact_every` commits,
    the entries are compacted into a full snapshot, which bounds the number of versions a reader has to merge.

    Entries are conformed to `schema`: extra columns are dropped and missing ones are null. If the key includes a
    `time_column`, lookups of recent keys use Parquet statistics to skip older entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        schema: str,
        time_column: str | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)
        self.key = list(key)
        self.schema = schema
        self.time_column = time_column
        self.compact_every = compact_every

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.committed())

    def entries(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current entries, optionally filtered to those matching the key columns in `keys_df`."""
        return self.newest(keys_df).drop("version")

    def newest(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the same rows as `entries`, plus the `version` that wrote each one."""
        paths = self._log_paths()
        log_df = self._read_log(paths)
        if keys_df is not None and paths:
            log_df = self._only(log_df, keys_df)
        return self._keep_newest(log_df) if len(paths) > 1 else log_df

    def log(self) -> DataFrame:
        """Return current and recently superseded entries with their `version`, without a shuffle."""
        return self._read_log(self._log_paths())

    def outdated(self, expected_df: DataFrame, compare_column: str) -> DataFrame:
        """Return the rows of `expected_df` whose key has no entry with the same value in `compare_column`."""
        if not self.exists():
            return expected_df
        stored_df = self.entries().select(
            *self.key, F.col(compare_column).alias("stored")
        )
        is_changed = ~F.equal_null("stored", compare_column)
        return (
            expected_df.join(stored_df, self.key, "left")
            .where(is_changed)
            .drop("stored")
        )

    def rows(
        self, dataset: str, schema: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a Parquet dataset's rows for the current `entries`. `schema` must include the key columns."""
        return self.load(
            dataset, self.spark.read.format("parquet").schema(schema), keys_df
        )

    def load(
        self, dataset: str, reader: DataFrameReader, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Like `rows`, but for any file format. Reads only the versions that contain requested rows."""
        versions = self.versions.committed()
        if len(versions) == 1 and keys_df is None:
            return reader.load(f"{self.versions.path(versions[0])}/{dataset}")
        entries_df = self.newest(keys_df)
        if len(versions) > 1:
            versions = _collect_versions(entries_df)
        if not versions:
            return reader.load([])
        paths = [f"{self.versions.path(version)}/{dataset}" for version in versions]
        dataset_df = reader.load(paths, basePath=self.versions.root)
        return (
            dataset_df.join(entries_df, [*self.key, "version"], "left_semi")
            .select(dataset_df.columns)
            .drop("version")
        )

    @contextmanager
    def replacing(self, entries_df: DataFrame, compact: bool = False) -> Iterator[str]:
        """Yield an output folder for these keys' datasets, then commit the datasets and entries atomically.

        With `compact`, write a full snapshot of the entries, so earlier versions are needed only for their datasets.
        """
        with self.versions.new_version() as version:
            yield self.versions.path(version)
            self._write_entries(entries_df, version, compact)

    def upsert(self, entries_df: DataFrame) -> None:
        """Insert or replace entries in a table without datasets. Keys in `entries_df` must be unique."""
        with self.versions.new_version() as version:
            self._write_entries(entries_df, version)

    def obsolete_paths(self) -> list[str]:
        """List superseded and abandoned version paths that no reader needs, for the operator's retention policy."""
        log_folders = {path.rpartition("/")[0] for path in self._log_paths()}
        unused_versions = {
            *self.versions.committed(),
            *self.versions.abandoned(),
        } - set(_collect_versions(self.newest()))
        return [
            path
            for path in map(self.versions.path, sorted(unused_versions))
            if path not in log_folders
        ]

    def _write_entries(
        self, entries_df: DataFrame, version: int, compact: bool = False
    ) -> None:
        changes_df = entries_df.to(StructType.fromDDL(self.schema)).withColumn(
            "version", F.lit(version)
        )
        log_length = len(self._log_paths())
        if 0 < log_length < self.compact_every and not compact:
            changes_df.write.parquet(f"{self.versions.path(version)}/{CHANGED_ENTRIES}")
        else:
            snapshot_df = (
                self._keep_newest(self.log().unionByName(changes_df))
                if log_length
                else changes_df
            )
            if self.time_column:
                snapshot_df = snapshot_df.sortWithinPartitions(self.time_column)
            snapshot_df.write.parquet(f"{self.versions.path(version)}/{ALL_ENTRIES}")

    def _log_paths(self) -> list[str]:
        committed = self.versions.committed()
        if not committed:
            return []
        snapshot_version = max(
            set(self.versions.holding(ALL_ENTRIES)).intersection(committed)
        )
        return [
            f"{self.versions.path(version)}/{ALL_ENTRIES if version == snapshot_version else CHANGED_ENTRIES}"
            for version in committed
            if version >= snapshot_version
        ]

    def _read_log(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, version int").parquet(*paths)

    def _only(self, log_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if self.time_column in keys_df.columns:
            min_micros = keys_df.agg(F.min(F.unix_micros(self.time_column))).first()[0]
            log_df = log_df.where(
                F.col(self.time_column)
                >= F.timestamp_micros(F.lit(min_micros).cast("bigint"))
            )
        return skew_aware_semi_join(log_df, keys_df)

    def _keep_newest(self, log_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("version"))
        )
        return log_df.withColumn("age", version_rank).where("age = 1").drop("age")


def _collect_versions(entries_df: DataFrame) -> list[int]:
    return sorted(entries_df.agg(F.collect_set("version")).first()[0])
