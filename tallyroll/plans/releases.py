"""The release store. Every job that creates a release calls `ReleaseStore.publish`.

The store is private because it also retains superseded releases and those that failed validation. `plans.deploy`
serves the current releases to the public.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.concurrency import run_in_parallel
from tallyroll.errors import OutputValidationError
from tallyroll.functions.times import format_timestamp
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.adoption import (
    aggregate_by_dimension,
    coverage_totals,
    select_dimension,
    build_tally,
    unit_adoption,
)
from tallyroll.operators.checks import require_equal_totals, require_no_personal_columns
from tallyroll.operators.distributions import count_by_job_level
from tallyroll.operators.facts import build_fact
from tallyroll.operators.summary import build_summary_document
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.storage import files
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.release_format import (
    DATASET_SCHEMAS,
    dataset_reader,
    read_dataset,
    restore_empty_strings,
    write_dataset,
)
from tallyroll.storage.scratch import materialize, scratch_scope

EDITION_SCHEMA = "source_id bigint, run_at timestamp, revision bigint, collected_at timestamp, records bigint"


class ReleaseStore:
    """A store with one release per key (per source by default). Publishing a key leaves other keys unchanged.

    An *edition* is a release's metadata: its key, `collected_at` timestamp and expected `records` count. For a
    release built from a collection run, it also holds that run's `run_at` and a `revision` hash of all its inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules = DEFAULT_RULES,
        key: Sequence[str] = SOURCE_KEY,
    ):
        files.require_private(spark, root)
        self.spark = spark
        self.root = root
        self.rules = rules
        self.key = list(key)
        self.table = KeyedTable(spark, root, key, EDITION_SCHEMA)

    def editions(self) -> DataFrame:
        """Return the published editions."""
        return self.table.entries().where("records IS NOT NULL")

    def read(self, dataset: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the published rows of one of the five datasets, optionally filtered to the given keys."""
        return restore_empty_strings(
            self.table.load(
                dataset, dataset_reader(self.spark, dataset, self.key), keys
            )
        )

    @scratch_scope()
    def publish(
        self, editions: DataFrame, records: DataFrame, roster: DataFrame
    ) -> None:
        """Write the editions with a new secret salt, and commit them only after the written files pass validation.

        `records` and `roster` must hold the rows of exactly these editions, including the key columns. An edition
        with a null `records` count withdraws the release for its key.
        """
        active_editions = editions.where("records IS NOT NULL")
        with self.table.replacing(editions) as staging_path:
            run_in_parallel(
                self.spark,
                lambda: write_dataset(
                    build_fact(records, rules=self.rules, keep=self.key),
                    staging_path,
                    "fact",
                    self.key,
                ),
                lambda: self._write_aggregates(
                    build_release_tally(records, roster, self.key, self.rules),
                    active_editions,
                    staging_path,
                ),
            )
            check_release(staging_path, active_editions, self.key)

    def _write_aggregates(
        self, dimension_counts: DataFrame, editions: DataFrame, path: str
    ) -> None:
        now = datetime.now(UTC).isoformat()
        summaries = (
            build_summary_document(dimension_counts, now, now, self.key, self.rules)
            .join(editions.select(*self.key, "collected_at"), self.key)
            .withColumn(
                "meta",
                F.col("meta").withField(
                    "collected_at", format_timestamp(F.col("collected_at"))
                ),
            )
        )
        aggregates = {
            "summary": summaries,
            "units": unit_adoption(
                select_dimension(dimension_counts, UNIT_COLUMNS), self.key
            ),
            "job_levels": count_by_job_level(
                select_dimension(dimension_counts, JOB_COLUMNS), self.key
            ),
            "overall": coverage_totals(dimension_counts, self.key, self.rules),
        }
        write_tasks = (
            partial(write_dataset, df, path, dataset, self.key)
            for dataset, df in aggregates.items()
        )
        run_in_parallel(self.spark, *write_tasks)


def build_release_tally(
    records: DataFrame,
    roster: DataFrame,
    scope: Sequence[str] = SOURCE_KEY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Materialize the counts per label and level from which all of a release's aggregates are rolled up."""
    return materialize(
        aggregate_by_dimension(
            build_tally(records, roster, ["level"], rules), (*scope, "level"), rules
        )
    )


def check_release(
    path: str, editions: DataFrame, scope: Sequence[str] = SOURCE_KEY
) -> None:
    """Raise unless all five datasets exist under `path`, have no personal columns and match the editions' totals."""
    spark = editions.sparkSession
    missing = [
        dataset
        for dataset in DATASET_SCHEMAS
        if not files.exists(spark, f"{path}/{dataset}")
    ]
    if missing:
        raise OutputValidationError(
            f"datasets missing from {path}: {', '.join(missing)}"
        )
    datasets = {
        dataset: read_dataset(spark, path, dataset, scope)
        for dataset in DATASET_SCHEMAS
    }
    require_no_personal_columns(datasets)
    totals = {
        **datasets,
        "summary": datasets["summary"].select(*scope, "meta.records"),
        "expected": editions,
    }
    require_equal_totals(
        totals, scope, always_present=("overall", "summary", "expected")
    )
