"""Compute record distributions by level, job and unit from a tally. Staff rows in the tally are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.display import percent_text
from tallyroll.functions.expressions import sum_where
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY
from tallyroll.operators.ranking import (
    ranking_order,
    with_share_of_total,
    top_k,
    with_position,
)
from tallyroll.operators.spreading import build_dense_grid
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.storage.scratch import materialize

DISTRIBUTION_COLUMNS = ("level", "unit_type", "job_class")


def count_by(tally: DataFrame, *keys: str) -> DataFrame:
    """Sum record counts by `keys`, omitting groups with no records."""
    return (
        tally.where("records > 0").groupBy(*keys).agg(F.expr("sum(records) AS records"))
    )


def count_by_job_level(
    tally: DataFrame, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Rank record counts by job, class and level. As in the fact table, granted level equals requested level."""
    counts = count_by(tally, *scope, *JOB_COLUMNS, "level")
    job_levels = counts.selectExpr(
        *scope, *JOB_COLUMNS, "level", "level AS level_granted", "records"
    )
    return with_position(job_levels, ranking_order(*JOB_COLUMNS, "level"), scope)


def label_counts(
    tally: DataFrame,
    columns: Sequence[str] = DISTRIBUTION_COLUMNS,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Count records by column name (`dimension`) and value (`label`) for all `columns` in one pass."""
    unpivoted = tally.unpivot([*scope, "records"], list(columns), "dimension", "label")
    return count_by(unpivoted, *scope, "dimension", "label")


def value_distributions(
    tally: DataFrame,
    columns: Sequence[str] = DISTRIBUTION_COLUMNS,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Return `label_counts` with each label's share and its rank by descending frequency."""
    partition_keys = (*scope, "dimension")
    shares = with_share_of_total(label_counts(tally, columns, scope), partition_keys)
    return with_position(shares, ranking_order("label"), partition_keys)


def dominant_level(tally: DataFrame, scope: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Return the most requested level, its share, and a `caption` such as "RSC-V (50.0%)"."""
    shares = with_share_of_total(count_by(tally, *scope, "level"), scope)
    caption = F.format_string("%s (%s)", "level", percent_text(F.col("share_pct")))
    return (
        top_k(shares, 1, ranking_order("level"), scope)
        .drop("position")
        .withColumn("caption", caption)
    )


def unit_level_crosstab(
    tally: DataFrame, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Build a zero-filled crosstab of units by observed levels in long format.

    `column_no` is the level's position within its `scope` group.
    """
    counts = materialize(count_by(tally, *scope, "unit", "level"))
    units = counts.select(*scope, "unit").distinct()
    levels = with_position(
        counts.select(*scope, "level").distinct(), [F.col("level")], scope
    )
    grid = build_dense_grid(units, levels, scope).join(
        counts, [*scope, "unit", "level"], "left"
    )
    return grid.selectExpr(
        *scope,
        "unit",
        "level",
        "int(position) AS column_no",
        "zeroifnull(records) AS records",
    )


def unit_level_pivot(
    tally: DataFrame, scope: Sequence[str] = SOURCE_KEY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each unit's counts into zero-filled columns `level_i`, `level_ii` and so on, plus `level_other`."""
    level = F.col("level")
    level_sums = (
        sum_where(level == label).alias(f"level_{numeral.lower()}")
        for numeral, label in zip(rules.level_numerals, rules.levels, strict=True)
    )
    other_sum = sum_where(~level.isin(rules.levels)).alias("level_other")
    return (
        tally.where("records > 0").groupBy(*scope, "unit").agg(*level_sums, other_sum)
    )
