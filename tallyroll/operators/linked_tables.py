"""Cell suppression for the unit-by-level crosstab, its margins and its successive releases.

Suppressing small counts is not enough: a single suppressed cell can be derived from its margin, and two releases
allow a differencing attack. This module uses the rectangle (hypercube) method of statistical disclosure control.
Each sensitive cell is suppressed with three complementary cells that form a rectangle, around which a record can
be moved without changing any published value. Only non-empty cells are stored, and only the safe ones are
published, so suppressed and empty cells are indistinguishable. The output guarantees that:

- no count below the threshold is published, and no suppressed count can be derived;
- a cell's published values in any two releases are equal or differ by at least the threshold;
- the suppressed cells under a published margin sum to zero or to at least the threshold.

Complementary cells are chosen greedily in a single pass, so the suppression pattern is safe but not minimal.
Publish these tables instead of the standard releases, which expose the same counts unsuppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyroll.keys import SOURCE_KEY
from tallyroll.operators.adoption import roll_up, build_tally
from tallyroll.operators.runs import Snapshots, accepted_runs
from tallyroll.rules import DEFAULT_RULES, MIN_CELL_SIZE, Rules
from tallyroll.storage.scratch import materialize

RELEASE_KEY = (*SOURCE_KEY, "release_no")
AXES = ("unit", "level")


def build_release_crosstabs(
    baseline: DataFrame, snapshots: Snapshots, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the non-empty cells and margins of each release's crosstab. Margins have a null unit or level.

    Release 0 of a source holds its `baseline` records. Later releases correspond to its accepted runs.
    """
    snapshot_records = snapshots.records_of(accepted_runs(snapshots.runs), "version")
    records = baseline.withColumn("version", F.lit(0)).unionByName(
        snapshot_records, allowMissingColumns=True
    )
    group_key = (*RELEASE_KEY, "run_at", *AXES)
    cells = roll_up(
        build_tally(
            records.withColumnRenamed("version", "release_no"), None, AXES, rules
        ),
        *group_key,
    )
    for axis in AXES:
        cells = cells.withColumn(axis, F.explode(F.array(axis, F.lit(None))))
    return roll_up(cells, *group_key).drop("population")


def suppress_crosstab_cells(crosstabs: DataFrame, k: int = MIN_CELL_SIZE) -> DataFrame:
    """Return the cells from `build_release_crosstabs` that are safe to publish."""
    cells = materialize(_with_opposite_corner(_with_sensitivity(crosstabs, k), k))
    complementary_cells = cells.where("sensitive").selectExpr(
        *RELEASE_KEY,
        "stack(3, unit, far_level, far_unit, level, far_unit, far_level) AS (unit, level)",
        "sensitive",
    )
    flagged_cells = (
        cells.unionByName(complementary_cells, allowMissingColumns=True)
        .groupBy(*RELEASE_KEY, *AXES)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("run_at", "records", "sensitive")
            )
        )
    )
    return flagged_cells.where("NOT sensitive").select(
        *RELEASE_KEY, "run_at", *AXES, "records"
    )


def _with_sensitivity(crosstabs: DataFrame, k: int) -> DataFrame:
    """Add each cell's minimum count across releases (`lowest`) and a per-release `sensitive` flag.

    A count is sensitive if it is below `k`, or differs by a nonzero amount less than `k` from a count that may have
    been published for the cell earlier. A slowly growing cell is therefore republished each time it grows by `k`.
    """

    def append_if_safe(safe_counts: Column, count: Column) -> Column:
        is_safe = (count >= k) & F.forall(
            safe_counts, lambda previous: F.abs(count - previous) >= k
        )
        return F.when(is_safe, F.array_append(safe_counts, count)).otherwise(
            safe_counts
        )

    history = F.sort_array(
        F.collect_list(F.struct("release_no", "run_at", "records"))
    ).alias("history")
    histories = crosstabs.groupBy(*SOURCE_KEY, *AXES).agg(
        history, F.min("records").alias("lowest")
    )
    checked = histories.withColumn(
        "safe",
        F.aggregate("history.records", F.array().cast("array<bigint>"), append_if_safe),
    )
    cells = checked.select("*", F.inline("history")).withColumn(
        "sensitive", F.expr("NOT array_contains(safe, records)")
    )
    return cells.drop("history", "safe")


def _axis_window(axis: str) -> WindowSpec:
    """Return a window over the cells of one release that differ only in `axis`."""
    return Window.partitionBy(
        *RELEASE_KEY, *(other_axis for other_axis in AXES if other_axis != axis)
    )


def _cheapest_donor_label(axis: str) -> Column:
    """Return the label of the lowest-cost donor cell along `axis`, excluding the margin."""
    candidate = F.expr(
        f"IF({axis} IS NULL, NULL, struct(NOT sensitive, lowest, {axis} AS label))"
    )
    return F.min(candidate).over(_axis_window(axis))["label"]


def _has_sensitive_margin(axis: str) -> Column:
    return F.bool_or(F.col(axis).isNull() & F.col("sensitive")).over(_axis_window(axis))


def _with_complementary_cell(cells: DataFrame, axis: str, k: int) -> DataFrame:
    """Add `<axis>_partner`: the lowest-cost other cell along `axis` that can offset a change to this one.

    Sensitive cells are already suppressed and so are preferred, especially if their margin on the other axis is too.
    However, small cells rank last if their combined count is still below `k` and the margin may be published. Other
    cells are ranked by their minimum count, so that releases tend to suppress the same ones.
    """
    (other_axis,) = set(AXES) - {axis}
    window = _axis_window(axis)
    is_margin = F.col(axis).isNull()
    sensitive = F.col("sensitive")
    records = F.col("records")
    suppressed_total = F.sum(F.when(sensitive & ~is_margin, records)).over(window)
    too_small = (records < k) & (suppressed_total < k) & ~F.col(f"{axis}_margin_hidden")
    cost_order = (
        "too_small",
        ~sensitive,
        ~F.col(f"{other_axis}_margin_hidden"),
        "lowest",
        is_margin,
        axis,
    )
    cost_window = window.orderBy(*cost_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate = F.struct(F.col(axis).alias("label"), "unit_anchor", "level_anchor")
    best, second_best = (
        F.nth_value(candidate, rank).over(cost_window) for rank in (1, 2)
    )
    partner = F.when(best["label"].eqNullSafe(F.col(axis)), second_best).otherwise(best)
    return cells.withColumn("too_small", too_small).withColumn(
        f"{axis}_partner", partner
    )


def _with_opposite_corner(cells: DataFrame, k: int) -> DataFrame:
    """Add `far_unit` and `far_level`, the opposite corner of each cell's suppression rectangle.

    An inner cell uses its two complementary cells (partners). A margin uses its complementary margin and the
    donor cell (anchor) in that margin's row or column, from which a record would be moved.
    """
    for axis in AXES:
        axis_columns = {
            f"{axis}_anchor": _cheapest_donor_label(axis),
            f"{axis}_margin_hidden": _has_sensitive_margin(axis),
        }
        cells = cells.withColumns(axis_columns)
    for axis in reversed(AXES):
        cells = _with_complementary_cell(cells, axis, k)
    return cells.selectExpr(
        *RELEASE_KEY,
        "run_at",
        *AXES,
        "records",
        "sensitive",
        "IF(unit IS NULL AND level IS NOT NULL, level_partner.unit_anchor, unit_partner.label) AS far_unit",
        "IF(level IS NULL, unit_partner.level_anchor, level_partner.label) AS far_level",
    )
