"""Pool the facts from releases submitted by external publishers for cross-publisher aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.rates import safe_pct
from tallyroll.keys import JOB_COLUMNS
from tallyroll.operators.checks import require_equal_totals
from tallyroll.operators.exchange import FACT_FIELDS
from tallyroll.operators.release_checks import content_report, fact_schema_report
from tallyroll.plans.validate import measure_releases
from tallyroll.sources.release_files import (
    FACT_FILE,
    get_cell_by_name,
    explode_table_rows,
)
from tallyroll.storage.files import require_private
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.release_format import DATASET_SCHEMAS
from tallyroll.storage.scratch import materialize, scratch_scope, write_table

RELEASE_KEY = ["release_id"]
QUARANTINE_SCHEMA = "release_id bigint, check string, file_name string, detail string"


class ReleasePool:
    """Stores the facts of valid releases and the failed checks of quarantined releases."""

    def __init__(self, spark: SparkSession, root: str):
        require_private(spark, root)
        self.table = KeyedTable(
            spark,
            root,
            RELEASE_KEY,
            "release_id bigint, revision decimal(38, 0), loaded boolean",
        )

    @scratch_scope()
    def load(self, files: DataFrame) -> None:
        """Load releases that pass validation and have all eight fact columns; quarantine the others in full.

        A resubmitted release replaces all of its previous data, even if it is now quarantined. Releases with
        unchanged files are skipped. All releases in a call are committed atomically.
        """
        digest = F.sum(F.xxhash64(*sorted(files.columns)).cast("decimal(28, 0)")).alias(
            "revision"
        )
        changed_releases = materialize(
            self.table.outdated(files.groupBy(RELEASE_KEY).agg(digest), "revision")
        )
        if self.table.exists():
            if changed_releases.isEmpty():
                return
            files = files.join(changed_releases, RELEASE_KEY, "left_semi")
        presence_checks, file_metrics = measure_releases(files, "bad_values")
        report = presence_checks.union(content_report(file_metrics)).union(
            fact_schema_report(file_metrics)
        )
        failed_checks = materialize(report.where("NOT passed").drop("passed"))
        quarantined = failed_checks.select(
            *RELEASE_KEY, F.lit(False).alias("loaded")
        ).distinct()

        rows = explode_table_rows(
            files.join(quarantined, RELEASE_KEY, "left_anti"), FACT_FILE
        )
        fact_columns = (
            F.coalesce(get_cell_by_name(field), F.lit("")).alias(column)
            for field, column in FACT_FIELDS.items()
        )
        expected_counts = file_metrics.where(
            F.col("file_name") == FACT_FILE
        ).selectExpr(*RELEASE_KEY, "rows AS records")
        with self.table.replacing(
            changed_releases.join(quarantined, RELEASE_KEY, "left").fillna(
                True, "loaded"
            )
        ) as folder:
            pooled_facts = write_table(
                rows.select(*RELEASE_KEY, *fact_columns), f"{folder}/facts"
            )
            require_equal_totals(
                {
                    "pooled": pooled_facts,
                    "valid": expected_counts.join(
                        quarantined, RELEASE_KEY, "left_anti"
                    ),
                },
                RELEASE_KEY,
            )
            failed_checks.write.parquet(f"{folder}/quarantine")

    def releases(self) -> DataFrame:
        """Return every release seen so far with its `loaded` flag."""
        return self.table.entries().drop("revision")

    def facts(self, releases: DataFrame | None = None) -> DataFrame:
        """Return the pooled facts, optionally filtered to `releases`, with the publishers' labels unchanged."""
        return self.table.rows(
            "facts",
            f"release_id bigint, {DATASET_SCHEMAS['fact']}",
            releases and releases.select(RELEASE_KEY),
        )

    def quarantine(self) -> DataFrame:
        """Return each failed `check` of each quarantined release, with its file name and the `detail` as JSON."""
        return self.table.rows("quarantine", QUARANTINE_SCHEMA)


def count_across_releases(facts: DataFrame) -> DataFrame:
    """Count `records` and distinct `releases` per job, class and level, with each group's share of all records."""
    dimensions = [*JOB_COLUMNS, "level"]
    per_release = facts.groupBy(*dimensions, *RELEASE_KEY).count().groupBy(dimensions)
    counts = materialize(
        per_release.agg(F.sum("count").alias("records"), F.count("*").alias("releases"))
    )
    return counts.withColumn(
        "share_pct", safe_pct("records", counts.select(F.sum("records")).scalar())
    )
