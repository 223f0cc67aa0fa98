"""Compute the bounds that published totals imply for counts hidden by small-cell suppression.

Rows with the same suppressed columns and suppressed total are interchangeable, so they form an equivalence class
(a *row class*) and share the same bounds. Spark aggregates each class into one row whose cell capacity is scaled by
the class size, which preserves the feasible column sums. The reduced table does not grow with the number of rows or
records, and augmenting paths give its exact bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import sum_where
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY
from tallyroll.operators.distributions import count_by
from tallyroll.operators.spreading import build_dense_grid, repartition_fully
from tallyroll.rules import MIN_CELL_SIZE
from tallyroll.storage.scratch import materialize

RANGES_TYPE = "array<struct<label: string, lowest: bigint, highest: bigint>>"
ARROW_RANGES_TYPE = pa.list_(
    pa.struct({"label": pa.string(), "lowest": pa.int64(), "highest": pa.int64()})
)


def compute_suppressed_cell_bounds(
    tally: DataFrame,
    row_keys: Sequence[str] = JOB_COLUMNS,
    column_key: str = "level",
    k: int = MIN_CELL_SIZE,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Return bounds for each cell of the `row_keys` by `column_key` crosstab with a count below `k`, including zeros.

    `lowest` and `highest` are the cell's minimum and maximum over all tables with the same published cells, the same
    row and column totals, and suppressed counts below `k`. If they are equal, the true `records` value is `disclosed`.
    """

    def with_ranges(arrow_table: pa.Table) -> pa.Table:
        return arrow_table.append_column(
            "ranges",
            pa.array(
                _compute_bounds(arrow_table.to_pylist(), k - 1), ARROW_RANGES_TYPE
            ),
        )

    counts = materialize(count_by(tally, *scope, *row_keys, column_key))
    is_published = F.col("records") >= k
    class_keys = [*scope, "shown", "hidden"]
    crosstab_rows = counts.groupBy(*scope, *row_keys).agg(
        F.sort_array(F.collect_list(F.when(is_published, F.col(column_key)))).alias(
            "shown"
        ),
        sum_where(~is_published).alias("hidden"),
        F.collect_list(F.struct(F.col(column_key).alias("label"), "records")).alias(
            "cells"
        ),
    )
    crosstab_rows = materialize(crosstab_rows)
    row_classes = (
        crosstab_rows.select(*class_keys, F.posexplode("cells").alias("index", "cell"))
        .groupBy(*class_keys, F.col("cell.label").alias("label"))
        .agg(
            F.sum("cell.records").alias("records"),
            F.count_if(F.col("index") == 0).alias("lines"),
        )
        .groupBy(*class_keys)
        .agg(
            F.sum("lines").alias("lines"),
            F.expr("map_from_entries(collect_list((label, records))) AS sums"),
        )
    )
    class_bounds = (
        repartition_fully(row_classes, *scope)
        .groupBy(*scope)
        .applyInArrow(
            with_ranges, f"{row_classes.schema.toDDL()}, ranges {RANGES_TYPE}"
        )
    )
    ranges = class_bounds.select(*class_keys, F.inline("ranges")).withColumnRenamed(
        "label", column_key
    )
    suppressed = build_dense_grid(crosstab_rows.drop("cells"), ranges, class_keys).join(
        counts, [*scope, *row_keys, column_key], "left"
    )
    output_exprs = (
        "zeroifnull(records) AS records",
        "lowest",
        "highest",
        "lowest = highest AS disclosed",
    )
    return suppressed.selectExpr(*scope, *row_keys, column_key, *output_exprs)


class _SuppressedTable:
    """Suppressed counts that can be redistributed while preserving all row and column totals.

    `can_change[1]` and `can_change[-1]` hold per-row bitmasks of the columns that can be incremented and
    decremented, respectively.
    """

    def __init__(self, n_rows: int):
        self.counts: list[dict[int, int]] = [{} for _ in range(n_rows)]
        self.limits = [0] * n_rows
        self.can_change = {delta: [0] * n_rows for delta in (1, -1)}

    def fill(self, row: int, counts: dict[int, int], limit: int) -> None:
        self.counts[row], self.limits[row] = dict(counts), limit
        self.can_change[1][row] = self.can_change[-1][row] = 0
        for column in counts:
            self._add(row, column, 0)

    def extreme(self, row: int, column: int, delta: int) -> int:
        """Maximise (`delta` = 1) or minimise (`delta` = -1) a cell's count in place and return it."""
        while self._shift(row, column, delta):
            pass
        return self.counts[row][column]

    def _shift(self, row: int, column: int, delta: int) -> bool:
        """Try to change a count by one and return whether it succeeded.

        Requires an augmenting path through other rows to another column of the same row.
        """
        forward_masks = self.can_change[delta]
        reverse_masks = self.can_change[-delta]
        visited = 1 << column
        targets, steps = reverse_masks[row] & ~visited, []
        if not (forward_masks[row] & visited and targets):
            return False
        while not visited & targets:
            n_steps = len(steps)
            for other_row, (entry_mask, exit_mask) in enumerate(
                zip(reverse_masks, forward_masks)
            ):
                if other_row != row and entry_mask & visited and exit_mask & ~visited:
                    steps.append(
                        (other_row, entry_mask & visited, exit_mask & ~visited)
                    )
                    visited |= exit_mask
                    if visited & targets:
                        break
            if len(steps) == n_steps:
                return False

        current_column = (visited & targets).bit_length() - 1
        self._add(row, column, delta)
        self._add(row, current_column, -delta)
        for other_row, entry_mask, exit_mask in reversed(steps):
            if exit_mask >> current_column & 1:
                self._add(other_row, current_column, delta)
                current_column = entry_mask.bit_length() - 1
                self._add(other_row, current_column, -delta)
        return True

    def _add(self, row: int, column: int, amount: int) -> None:
        self.counts[row][column] += amount
        for delta, masks in self.can_change.items():
            in_bounds = 0 <= self.counts[row][column] + delta <= self.limits[row]
            masks[row] = masks[row] & ~(1 << column) | in_bounds << column


def _compute_bounds(
    row_classes: list[dict], limit: int
) -> Iterator[list[tuple[str, int, int]]]:
    """Yield the suppressed labels and their bounds for each row class of one table.

    Bounds are computed on a representative row that is temporarily split out of its class.
    """
    labels = sorted(
        {label for row_class in row_classes for label, _ in row_class["sums"]}
    )
    table = _SuppressedTable(len(row_classes) + 1)
    scratch_row = len(row_classes)
    for row, row_class in enumerate(row_classes):
        sums, published = dict(row_class["sums"]), set(row_class["shown"])
        suppressed = {
            column: sums.get(label, 0)
            for column, label in enumerate(labels)
            if label not in published
        }
        table.fill(row, suppressed, row_class["lines"] * limit)

    for row, row_class in enumerate(row_classes):
        row_counts = _split_evenly(table.counts[row], row_class["lines"])
        remaining = {
            column: table.counts[row][column] - row_counts[column]
            for column in row_counts
        }
        table.fill(row, remaining, (row_class["lines"] - 1) * limit)
        table.fill(scratch_row, row_counts, limit)
        yield [
            (
                labels[column],
                table.extreme(scratch_row, column, -1),
                table.extreme(scratch_row, column, 1),
            )
            for column in row_counts
        ]
        merged = {
            column: table.counts[row][column] + table.counts[scratch_row][column]
            for column in row_counts
        }
        table.fill(row, merged, row_class["lines"] * limit)


def _split_evenly(sums: dict[int, int], n_rows: int) -> dict[int, int]:
    """Return one row from a split of `sums` into `n_rows` rows with equal totals.

    Each count is within one of its column's mean.
    """
    uneven_columns = [column for column, total in sums.items() if total % n_rows]
    rounded_up = set(
        uneven_columns[: sum(total % n_rows for total in sums.values()) // n_rows]
    )
    return {
        column: total // n_rows + (column in rounded_up)
        for column, total in sums.items()
    }
