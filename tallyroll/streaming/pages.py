"""Streaming jobs for landed pages. A run's pages may span micro-batches, be duplicated and arrive out of order.

Output is append-only and partitioned by day, and the jobs read back only the partitions of the affected runs, so
the cost of a micro-batch does not grow with the accumulated history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.keys import RUN_KEY, SOURCE_KEY
from tallyroll.operators.runs import (
    IS_ACCEPTED_SQL,
    BLOCKS_SCHEMA,
    RUN_SCHEMA,
    combine_blocks,
    validate_runs,
)
from tallyroll.plans.deploy import deploy_releases
from tallyroll.plans.landed import LandedArchive
from tallyroll.plans.refresh import refresh_releases
from tallyroll.plans.releases import ReleaseStore
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources.pages import parse_fetches, select_responses
from tallyroll.storage.days import DailyLog
from tallyroll.storage.scratch import materialize
from tallyroll.streaming.answers import track_responses, read_tracked_responses
from tallyroll.streaming.job import StreamJob


class RunCompleteness(StreamJob):
    """Maintains the validation status of each collection run as its pages land.

    The state store holds the responses. A run's stored status includes metrics per block of pages, so a micro-batch
    revalidates only the affected blocks. No watermark is set because late pages must never be dropped.
    """

    input_table = "api_pages"
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, root, rules)
        self.statuses = DailyLog(
            spark, f"{root}/run_status", f"{RUN_SCHEMA}, {BLOCKS_SCHEMA}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return track_responses(parse_fetches(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        responses_df = self.stored(batch_df)
        block_key = [*RUN_KEY, "block"]
        existing_df = self._current(responses_df.select(*RUN_KEY)).select(
            *RUN_KEY, F.inline("blocks")
        )
        blocks_df = existing_df.join(responses_df, block_key, "left_anti").unionByName(
            validate_runs(responses_df, scope=block_key)
        )
        self.statuses.append(combine_blocks(blocks_df), batch_id)

    def result(self) -> DataFrame:
        return self._current().drop("blocks")

    def answers(self) -> DataFrame:
        """Read each page's response from the state store. Failed responses tell a crawler which pages to retry."""
        return read_tracked_responses(self.spark, self.checkpoint)

    def _current(self, runs_df: DataFrame | None = None) -> DataFrame:
        history_df = self.statuses.rows(runs_df)
        status = F.struct(*history_df.drop("batch_id").columns)
        return (
            history_df.groupBy(*RUN_KEY)
            .agg(F.max_by(status, "batch_id").alias("status"))
            .select("status.*")
        )


class ContinuousCollection(StreamJob):
    """Archives pages as they land, encrypting them if a master key is provided.

    Runs are validated from the archive under `root`, so the job needs no additional state.
    """

    input_table = "api_pages"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules = DEFAULT_RULES,
        master_key: str | None = None,
    ):
        super().__init__(spark, root, rules)
        self.archive = LandedArchive(spark, root, master_key)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Encryption reads each batch twice, so defer parsing the bodies until they are written to the archive.
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.archive.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.archive.runs()

    def archived_pages(self) -> DataFrame:
        """Return every raw landed page, once per micro-batch that delivered it."""
        return self.archive.pages()


class ContinuousRefresh(ContinuousCollection):
    """Replaces a source's release in `store` with each complete snapshot; other runs leave it unchanged.

    All raw pages are archived under `root`. If a public `output` folder is set, every micro-batch deploys to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        roster: DataFrame,
        store: str,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
        master_key: str | None = None,
    ):
        super().__init__(spark, root, rules, master_key)
        self.releases = ReleaseStore(spark, store, rules)
        self.roster = roster
        self.output = output

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        affected_df = self.archive.log.batch(batch_id).select(*RUN_KEY)
        published_df = (
            self.releases.editions()
            .join(affected_df, list(SOURCE_KEY), "left_semi")
            .select(*RUN_KEY)
        )
        runs_df = materialize(self.archive.runs(affected_df.union(published_df)))
        # Load earlier runs as a fallback only for sources whose published run was invalidated by a late page.
        invalidated_df = (
            runs_df.where(f"NOT {IS_ACCEPTED_SQL}")
            .join(published_df, list(RUN_KEY), "left_semi")
            .select(*SOURCE_KEY)
        )
        if not invalidated_df.isEmpty():
            runs_df = runs_df.union(self.archive.runs(invalidated_df))
        refresh_releases(self.releases, runs_df, self.archive.records_of, self.roster)
        if self.output:
            deploy_releases(self.releases, self.output)

    def result(self) -> DataFrame:
        return self.releases.read("units").join(
            self.releases.editions().select(*RUN_KEY), list(SOURCE_KEY)
        )
