"""Change tracking between consecutive accepted snapshots of a source. Rejected runs are skipped throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.rates import safe_pct
from tallyroll.keys import RUN_KEY, SOURCE_KEY
from tallyroll.operators.adoption import roll_up, build_tally, with_rates
from tallyroll.operators.facts import categorize
from tallyroll.operators.runs import Snapshots, accepted_runs
from tallyroll.operators.spreading import build_dense_grid
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.storage.scratch import materialize

RECORD_KEY = (*SOURCE_KEY, "record_id")
# Columns used for change detection. Changes to other columns never affect a release.
TRACKED_COLUMNS = ("unit", "job", "job_class", "level")


def _compare_with_previous_run(snapshots: Snapshots, rules: Rules) -> DataFrame:
    """Return one row per id and accepted run, flagged if in the previous run (`was_there`) and unchanged (`is_same`).

    Ids are deduplicated within each run, keeping the first record.
    """
    records = categorize(snapshots.records, TRACKED_COLUMNS, rules).where(
        "record_id IS NOT NULL"
    )
    runs = accepted_runs(snapshots.runs).select(*RUN_KEY, "version", "next_run_at")
    deduplicated = (
        records.join(runs, list(RUN_KEY))
        .groupBy(*RECORD_KEY, "run_at", "version", "next_run_at")
        .agg(
            F.min_by(F.struct(*TRACKED_COLUMNS), F.struct("page_no", "item_no")).alias(
                "state"
            )
        )
    )
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("version")
    in_previous_run = (
        F.lag("version").over(record_window).eqNullSafe(F.col("version") - 1)
    )
    is_unchanged = in_previous_run & (
        F.lag("state").over(record_window) == F.col("state")
    )
    return deduplicated.withColumns(
        {"was_there": in_previous_run, "is_same": is_unchanged}
    )


def snapshot_changes(snapshots: Snapshots, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the ids added, removed, changed and unchanged in each snapshot relative to the previous one."""
    run_counts = (
        _compare_with_previous_run(snapshots, rules)
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count(*) AS ids"),
            F.expr("count_if(was_there) AS kept"),
            F.expr("count_if(is_same) AS same"),
        )
    )
    runs = (
        accepted_runs(snapshots.runs)
        .join(run_counts, list(RUN_KEY), "left")
        .fillna(0, ["ids", "kept", "same"])
    )
    previous_ids = F.lag("ids").over(Window.partitionBy(*SOURCE_KEY).orderBy("run_at"))
    compared = runs.withColumn("previous_ids", previous_ids).where(
        "previous_run_at IS NOT NULL"
    )
    return compared.selectExpr(
        *RUN_KEY,
        "previous_run_at",
        "ids - kept AS added",
        "previous_ids - kept AS removed",
        "kept - same AS changed",
        "same AS unchanged",
    )


def build_record_versions(
    snapshots: Snapshots, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history: one row per range of consecutive snapshots where a record is present and unchanged.

    `valid_from` is the first run in the range. `valid_to` is the first run after it, or null for a current version.
    """
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("version")
    valid_from = F.expr("max(IF(is_same, NULL, run_at))").over(record_window)
    versions = (
        _compare_with_previous_run(snapshots, rules)
        .select(
            *RECORD_KEY,
            valid_from.alias("valid_from"),
            "state.*",
            "version",
            "next_run_at",
        )
        .groupBy(*RECORD_KEY, "valid_from", *TRACKED_COLUMNS)
        .agg(F.max_by("next_run_at", "version").alias("valid_to"))
    )
    return versions.select(*RECORD_KEY, "valid_from", "valid_to", *TRACKED_COLUMNS)


def unit_adoption_trend(
    snapshots: Snapshots, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each unit's record count, adoption rate and change in count for every snapshot of its source."""
    runs = accepted_runs(snapshots.runs).select(*RUN_KEY)
    # Roster rows are not tied to a run, so their run_at is null.
    counts = materialize(
        roll_up(
            build_tally(snapshots.records_of(runs), roster, ["unit"], rules),
            *RUN_KEY,
            "unit",
        )
    )
    units = with_rates(roll_up(counts, *SOURCE_KEY, "unit")).select(
        *SOURCE_KEY, "unit", "population"
    )
    trend = (
        build_dense_grid(units, runs)
        .join(counts.drop("population"), [*RUN_KEY, "unit"], "left")
        .fillna(0, ["records"])
    )
    previous_count = F.lag("records").over(
        Window.partitionBy(*SOURCE_KEY, "unit").orderBy("run_at")
    )
    return trend.select(
        *RUN_KEY,
        "unit",
        "records",
        "population",
        safe_pct("records", "population").alias("adoption_pct"),
        (F.col("records") - previous_count).alias("records_change"),
    )


def schema_drift(snapshots: Snapshots) -> DataFrame:
    """Return the field paths added or removed in each snapshot. Requires snapshots read with `field_paths`.

    `records` counts the records that have the path, in whichever of the two snapshots contains it.
    """
    adjacent_run_columns = ("previous_run_at", "next_run_at")
    path_counts = (
        snapshots.records.select(*RUN_KEY, F.explode("paths").alias("path"))
        .groupBy(*RUN_KEY, "path")
        .agg(F.count("*").alias("records"))
        .join(
            accepted_runs(snapshots.runs).select(*RUN_KEY, *adjacent_run_columns),
            list(RUN_KEY),
        )
    )
    window = Window.partitionBy(*SOURCE_KEY, "path").orderBy("run_at")
    history = path_counts.withColumns(
        {"before": F.lag("run_at").over(window), "after": F.lead("run_at").over(window)}
    )
    changes = history.selectExpr(
        *SOURCE_KEY,
        "path",
        "records",
        """stack(2,
            'added', IF(before <=> previous_run_at, NULL, run_at),
            'removed', IF(after <=> next_run_at, NULL, next_run_at)
        ) AS (change, changed_at)""",
    )
    return changes.where("changed_at IS NOT NULL").selectExpr(
        *SOURCE_KEY, "changed_at AS run_at", "path", "change", "records"
    )
