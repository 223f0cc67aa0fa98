"""Internal record tables. They contain raw ids, so store them with the raw archive and never in a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.keys import ALLOWED_FIELDS, SOURCE_KEY
from tallyroll.operators.history import build_record_versions
from tallyroll.operators.runs import IS_ACCEPTED_SQL, Snapshots, latest_runs
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources.records import ALLOWED_SCHEMA
from tallyroll.storage.files import require_private
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.scratch import materialize, scratch_scope

STANDING_SCHEMA = f"source_id bigint, {ALLOWED_SCHEMA}, run_at timestamp"
HISTORY_SCHEMA = """
    source_id bigint, record_id string, valid_from timestamp, valid_to timestamp,
    unit string, job string, job_class string, level string
"""


class _SourceTable:
    """A table that overwrites all of a source's rows when that source's `revision` changes."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        require_private(spark, root)
        self.schema = schema
        self.table = KeyedTable(
            spark, root, SOURCE_KEY, "source_id bigint, revision bigint"
        )

    def read(self) -> DataFrame:
        return self.table.rows("rows", self.schema)

    def _replace(self, sources: DataFrame, df: DataFrame) -> None:
        with self.table.replacing(sources) as staging_path:
            df.write.parquet(f"{staging_path}/rows")


class CurrentRecords(_SourceTable):
    """The allowed fields of each source's latest records, with the `run_at` of the run that collected them."""

    def __init__(self, spark: SparkSession, archive_root: str):
        super().__init__(spark, f"{archive_root}/standing_records", STANDING_SCHEMA)

    def start_from(self, records: DataFrame) -> None:
        """Seed the table with records that predate the first run. Do nothing if the table already exists."""
        if not self.table.exists():
            sources = records.selectExpr(
                *SOURCE_KEY, "CAST(NULL AS BIGINT) AS revision"
            ).distinct()
            seed_records = records.selectExpr(
                *SOURCE_KEY, *ALLOWED_FIELDS, "CAST(NULL AS TIMESTAMP) AS run_at"
            )
            self._replace(sources, seed_records)

    @scratch_scope()
    def merge(self, snapshots: Snapshots) -> None:
        """Overwrite each source's rows with its latest accepted run. Other sources are not rewritten.

        A run is a full snapshot, so one overwrite applies all inserts, updates and deletes without requiring
        valid ids. `snapshots` must include every run of each source it contains.
        """
        pending_runs = materialize(
            self.table.outdated(latest_runs(snapshots.runs), "revision")
        )
        if not pending_runs.isEmpty():
            self._replace(
                pending_runs,
                snapshots.records_of(pending_runs).select(
                    *SOURCE_KEY, *ALLOWED_FIELDS, "run_at"
                ),
            )


class RecordHistory(_SourceTable):
    """Daily full snapshots compacted to one row per record version (SCD Type 2)."""

    def __init__(self, spark: SparkSession, archive_root: str):
        super().__init__(spark, f"{archive_root}/record_history", HISTORY_SCHEMA)

    @scratch_scope()
    def update(self, snapshots: Snapshots, rules: Rules = DEFAULT_RULES) -> None:
        """Rebuild the history of each source whose accepted runs or rules have changed, using all of its runs."""
        run_hash = F.when(
            F.expr(IS_ACCEPTED_SQL), F.xxhash64("revision", F.lit(rules.fingerprint))
        )
        revision = F.bit_xor(run_hash).alias("revision")
        stale_sources = materialize(
            self.table.outdated(
                snapshots.runs.groupBy(*SOURCE_KEY).agg(revision), "revision"
            )
        )
        if not stale_sources.isEmpty():
            runs = snapshots.runs.join(stale_sources, list(SOURCE_KEY), "left_semi")
            self._replace(
                stale_sources,
                build_record_versions(Snapshots(runs, snapshots.records), rules),
            )
