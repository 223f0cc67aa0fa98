"""Share-of-total, ranking and sorting helpers for aggregate tables.

These use windows partitioned by `scope`. They are intended for tables with one row per label, whose size
depends on a source's label cardinality rather than its record count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyroll.functions.rates import safe_pct
from tallyroll.functions.text import trim
from tallyroll.keys import SOURCE_KEY

SORT_COLLATION = "pt"


def ranking_order(*label_columns: str) -> list[Column | str]:
    """Return the sort order used by all rankings: record count descending, with ties broken by label."""
    return [F.desc("records"), *label_columns]


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Add `position`, the 1-based row number within each scope."""
    position = F.row_number().over(Window.partitionBy(*scope).orderBy(*order_by))
    return df.withColumn("position", position.cast("bigint"))


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Return the first `k` rows of each scope with their `position`. Tied rows beyond `k` are excluded."""
    return with_position(df, order_by, scope).where(F.col("position") <= k)


def scope_total(measure: str, scope: Sequence[str] = SOURCE_KEY) -> Column:
    """Sum `measure` over the row's scope, casting to double so that untrusted counts cannot overflow."""
    return F.expr(
        f"sum(CAST({measure} AS DOUBLE)) OVER (PARTITION BY {', '.join(scope)})"
    )


def with_share_of_total(df: DataFrame, scope: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Add `share_pct`, each row's percentage of its scope's records. Shares may not sum to 100."""
    return df.withColumn(
        "share_pct", safe_pct("records", scope_total("records", scope))
    )


def sort_table(
    df: DataFrame,
    column: str,
    tiebreakers: Sequence[Column | str],
    ascending: bool | None = None,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Set `position` by sorting on `column`, matching the dashboard's column-header sort.

    Strings use Portuguese collation and default to ascending. Numbers sort by value and default to
    descending. Nulls sort as the smallest value.
    """
    sort_key = F.col(column)
    is_text = isinstance(df.schema[column].dataType, StringType)
    if is_text:
        sort_key = F.collate(trim(F.coalesce(sort_key, F.lit(""))), SORT_COLLATION)
    if ascending is None:
        ascending = is_text
    return with_position(
        df,
        [
            sort_key.asc_nulls_first() if ascending else sort_key.desc_nulls_last(),
            *tiebreakers,
        ],
        scope,
    )
