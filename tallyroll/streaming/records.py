"""Streaming jobs for snapshot files and application records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyroll.keys import CATEGORY_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.adoption import build_tally, unit_adoption
from tallyroll.operators.facts import build_fact, categorize, project_allowlist
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources.snapshot_files import (
    explode_file_records,
    parse_snapshot_files,
    get_unreadable_files,
)
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.streaming.job import StreamJob

FILE_SCHEMA = (
    "file_id bigint, source_id bigint, file_name string, kind string, records bigint"
)
FILE_FACT_SCHEMA = """
    file_id bigint, position bigint, source_id bigint, anon_id string,
    unit string, unit_type string, job string, job_class string, level string
"""
UNIT_SCHEMA = """
    source_id bigint, unit string, unit_type string,
    population bigint, records bigint, adoption_pct double, share_pct double
"""


class FileAnonymizer(StreamJob):
    """Appends the fact rows of each incoming snapshot file exactly once.

    If `salt` is not provided, a secret salt is generated for each micro-batch.
    """

    input_table = "raw_files"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        salt: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, root, rules)
        self._salt = salt
        self.files = KeyedTable(spark, f"{root}/file_facts", ["file_id"], FILE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_snapshot_files(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = self.stored(
            batch_df.dropDuplicates(["file_id"]).join(
                self.files.log(), "file_id", "left_anti"
            )
        )
        lineage_cols = ("file_id", "position", *SOURCE_KEY)
        facts_df = build_fact(
            explode_file_records(new_files_df),
            self._salt,
            self.rules,
            keep=lineage_cols,
        )
        with self.files.replacing(new_files_df) as folder:
            facts_df.select(*lineage_cols, "anon_id", *CATEGORY_COLUMNS).write.parquet(
                f"{folder}/facts"
            )

    def result(self) -> DataFrame:
        return self.files.rows("facts", FILE_FACT_SCHEMA)

    def unreadable(self) -> DataFrame:
        """Return the files that produced no fact rows because they are not valid snapshots."""
        return get_unreadable_files(self.files.entries())


class LiveUnitAdoption(StreamJob):
    """Incrementally updates the unit table as the records of one large snapshot stream in.

    The table is initialized from the roster. The state store holds one count per unit. Each micro-batch
    rewrites all units of the affected sources, since a new total changes every unit's share.
    """

    input_table = "applications"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        roster: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, root, rules)
        self.roster = roster
        self.units = KeyedTable(
            spark, f"{root}/units", (*SOURCE_KEY, "unit"), UNIT_SCHEMA
        )

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Initialize the table from the roster if it does not exist, then start the stream."""
        if not self.units.exists():
            self.units.upsert(
                unit_adoption(build_tally(None, self.roster, UNIT_COLUMNS, self.rules))
            )
        return super().start(landing_dir, interval, max_files)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        facts_df = categorize(project_allowlist(stream_df), UNIT_COLUMNS, self.rules)
        return facts_df.groupBy(*SOURCE_KEY, *UNIT_COLUMNS).agg(
            F.count("*").alias("records")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = self.stored(batch_df)
        combined_df = self.units.entries(counts_df.select(*SOURCE_KEY)).unionByName(
            counts_df, allowMissingColumns=True
        )
        # Counts increase monotonically, so the max of the stored and new counts is the current value.
        unit_counts_df = combined_df.groupBy(*SOURCE_KEY, *UNIT_COLUMNS).agg(
            F.expr("coalesce(max(population), 0) AS population"),
            F.expr("max(records) AS records"),
        )
        self.units.upsert(unit_adoption(unit_counts_df))

    def result(self) -> DataFrame:
        return self.units.entries()
