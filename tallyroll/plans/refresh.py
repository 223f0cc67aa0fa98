"""Jobs that build each source's current release and the full release history from collection runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions.times import to_utc_date
from tallyroll.keys import RUN_KEY, SOURCE_KEY
from tallyroll.operators.runs import IS_ACCEPTED_SQL, Snapshots
from tallyroll.plans.collect import RunArchive
from tallyroll.plans.publish import describe_release
from tallyroll.plans.releases import ReleaseStore
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.storage.scratch import materialize, scratch_scope

# Takes a DataFrame of runs and returns the allowed fields of their records.
RecordLoader = Callable[[DataFrame], DataFrame]


def _roster_fingerprints(roster: DataFrame) -> DataFrame:
    """Compute an order-independent fingerprint of each source's rows as the `roster` column."""
    # xxhash64 skips nulls, so include null flags to detect a value moving to another column.
    columns = sorted(roster.columns)
    hashed = roster.select(
        *SOURCE_KEY, F.xxhash64(*columns, *map(F.isnull, columns)).alias("row_hash")
    )
    # Use sums because duplicate rows cancel out under XOR. Summing each 32-bit half avoids the need for decimals.
    hash_halves = F.shiftright("row_hash", 32), F.shiftright(
        F.shiftleft("row_hash", 32), 32
    )
    return hashed.groupBy(*SOURCE_KEY).agg(
        F.array(*map(F.sum, hash_halves)).alias("roster")
    )


def _due(
    store: ReleaseStore, target_editions: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the target editions that are missing from the store or whose pages, roster rows or rules have changed."""
    fingerprints = _roster_fingerprints(roster)
    revision = F.when(
        F.col("records").isNotNull(),
        F.xxhash64("revision", "roster", F.lit(store.rules.fingerprint)),
    )
    editions = (
        target_editions.join(fingerprints, list(SOURCE_KEY), "left")
        .withColumn("revision", revision)
        .drop("roster")
    )
    return materialize(store.table.outdated(editions, "revision"))


def _publish_runs(
    store: ReleaseStore,
    editions: DataFrame,
    records_of: RecordLoader,
    roster: DataFrame,
) -> None:
    runs = editions.where("records IS NOT NULL").select(*RUN_KEY)
    store.publish(editions, records_of(runs), roster.join(runs, list(SOURCE_KEY)))


@scratch_scope()
def refresh_releases(
    store: ReleaseStore, runs: DataFrame, records_of: RecordLoader, roster: DataFrame
) -> None:
    """Publish the latest accepted run of each source in `runs`. That run, if it exists, must be included in `runs`.

    Only sources whose run, roster or rules have changed are rewritten. If late-arriving pages invalidate a
    published run, its source falls back to an earlier run, or its release is withdrawn if there is none.
    """
    latest_run = F.expr(
        f"max(struct(run_at, revision, collected_at, received AS records)) FILTER (WHERE {IS_ACCEPTED_SQL})"
    )
    target_editions = (
        runs.groupBy(*SOURCE_KEY)
        .agg(latest_run.alias("run"))
        .select(*SOURCE_KEY, "run.*")
    )
    pending = _due(store, target_editions, roster)
    if not pending.isEmpty():
        _publish_runs(store, pending, records_of, roster)


def daily_refresh(
    pages: DataFrame, roster: DataFrame, archive: RunArchive, store: ReleaseStore
) -> DataFrame:
    """Collect, anonymise, aggregate, validate and publish, then return each source's release status.

    `state` is 'current' if the source's latest run is published, 'kept' if an older run is published because
    the newer ones were rejected, and 'none' if the source has no accepted run.
    """
    archive.collect(pages)
    refresh_releases(store, archive.leading_runs(), archive.records, roster)

    sources = (
        archive.leading_runs().groupBy(*SOURCE_KEY).agg(F.max("run_at").alias("newest"))
    )
    published = store.read("overall").join(
        store.editions().select(*RUN_KEY), list(SOURCE_KEY)
    )
    state_expr = "CASE WHEN run_at IS NULL THEN 'none' WHEN run_at = newest THEN 'current' ELSE 'kept' END AS state"
    return sources.join(published, list(SOURCE_KEY), "left").selectExpr(
        *SOURCE_KEY,
        state_expr,
        "run_at",
        "records",
        "population",
        "coverage_pct",
        "remaining",
        "units",
        "jobs",
    )


def restate_releases(
    archive: RunArchive, roster: DataFrame, store: ReleaseStore
) -> DataFrame:
    """Refresh the current releases with the given roster and the store's rules, and return a diff of the counts.

    Each differing row of the unit, job-level or overall table is marked 'added', 'removed' or 'changed', with its
    old and new record count and population.
    """
    join_keys = [*SOURCE_KEY, "dataset", "label", "category", "level"]
    measures = ("records", "population")

    def read_counts(alias: str) -> DataFrame:
        aggregates = describe_release(store).where(
            "dataset IN ('units', 'job_levels', 'overall')"
        )
        return aggregates.select(*join_keys, F.struct(*measures).alias(alias))

    # This DataFrame is pinned to the pre-refresh versions, which the refresh does not modify.
    old_counts = read_counts("old")
    refresh_releases(store, archive.leading_runs(), archive.records, roster)
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
    count_exprs = (
        f"{side}.{measure} AS {side}_{measure}"
        for side in ("old", "new")
        for measure in measures
    )
    return (
        old_counts.join(read_counts("new"), join_keys, "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(*join_keys, change_expr, *count_exprs)
    )


class ReleaseHistory(ReleaseStore):
    """A store with one release per accepted run."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, root, rules, RUN_KEY)

    @scratch_scope()
    def backfill(
        self, snapshots: Snapshots, roster: DataFrame, days_per_commit: int = 30
    ) -> None:
        """Write missing and stale releases, oldest first. An interruption loses at most one commit's work."""
        target_editions = snapshots.runs.withColumns(
            {
                "records": F.expr(f"IF({IS_ACCEPTED_SQL}, received, NULL)"),
                "day": F.unix_date(to_utc_date(F.col("run_at"))),
            }
        )
        pending = _due(self, target_editions, roster)
        days = sorted(pending.agg(F.collect_set("day")).first()[0])
        while days:
            last_day = days[0] + days_per_commit - 1
            _publish_runs(
                self,
                pending.where(F.col("day").between(days[0], last_day)),
                snapshots.records_of,
                roster,
            )
            days = [day for day in days if day > last_day]

    def versions(self) -> DataFrame:
        """Return the overall metrics of each stored release, with its `version` and the change in record count."""
        source_window = Window.partitionBy(*SOURCE_KEY).orderBy("run_at")
        return self.read("overall").select(
            *RUN_KEY,
            F.row_number().over(source_window).alias("version"),
            "records",
            "population",
            "coverage_pct",
            "units",
            "jobs",
            (F.col("records") - F.lag("records").over(source_window)).alias(
                "records_change"
            ),
        )
