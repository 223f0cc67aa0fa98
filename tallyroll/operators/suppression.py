"""Suppress small cells by merging them. No records are dropped, so totals are preserved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.keys import CATEGORY_COLUMNS, JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.adoption import roll_up, with_rates
from tallyroll.operators.distributions import count_by
from tallyroll.rules import GROUPED, MIN_CELL_SIZE, OTHER

MASK = "*"
# Quasi-identifier columns, in the order they are masked for groups smaller than k.
MASKING_ORDER = ("job", "unit", "level", "job_class", "unit_type")


def suppress_small_cells(
    df: DataFrame,
    merged_labels: Mapping[str, str],
    measures: Sequence[str] = ("records",),
    k: int = MIN_CELL_SIZE,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Merge each scope's rows with fewer than `k` records into one `grouped` row with the given labels.

    `cells` is the number of input rows in each output row. The merged row may itself be below `k`.
    """
    is_below_threshold = F.col("records") < k
    labels = [
        F.when(is_below_threshold, label).otherwise(F.col(name)).alias(name)
        for name, label in merged_labels.items()
    ]
    sums = [F.sum(measure).alias(measure) for measure in measures]
    return df.groupBy(*scope, *labels, is_below_threshold.alias("grouped")).agg(
        F.count("*").alias("cells"), *sums
    )


def suppress_small_units(
    cells_df: DataFrame, k: int = MIN_CELL_SIZE, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Aggregate cell counts by unit, merge units with fewer than `k` records and recompute rates."""
    units_df = roll_up(cells_df, *scope, *UNIT_COLUMNS)
    labels = {"unit": GROUPED, "unit_type": OTHER}
    merged_df = suppress_small_cells(
        units_df, labels, ("population", "records"), k, scope
    )
    return with_rates(merged_df, scope)


def suppress_small_job_levels(
    cells_df: DataFrame, k: int = MIN_CELL_SIZE, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Aggregate cell counts by job and level, merging combinations with fewer than `k` records."""
    labels = dict.fromkeys((*JOB_COLUMNS, "level"), GROUPED)
    return suppress_small_cells(
        count_by(cells_df, *scope, *labels), labels, k=k, scope=scope
    )


def generalize_facts(
    cells_df: DataFrame, k: int = MIN_CELL_SIZE, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Make aggregated facts k-anonymous by progressively masking the columns of small groups.

    Groups of at least `k` records are published at their current `stage`. Smaller groups have one more column
    masked and are regrouped with each other. Groups left after the last stage are published regardless of size.
    """
    is_below_threshold = F.col("records") < k
    groups_df = count_by(
        cells_df.withColumn("stage", F.lit(0)), *scope, "stage", *CATEGORY_COLUMNS
    )
    for stage, column in enumerate(MASKING_ORDER, 1):
        masked_df = groups_df.withColumns(
            {
                column: F.when(is_below_threshold, MASK).otherwise(F.col(column)),
                "stage": F.when(is_below_threshold, stage).otherwise(F.col("stage")),
            }
        )
        groups_df = count_by(masked_df, *scope, "stage", *CATEGORY_COLUMNS)
    return groups_df
