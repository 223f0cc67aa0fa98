"""Data quality checks that jobs run on their output before committing it."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.errors import OutputValidationError
from tallyroll.keys import SOURCE_KEY
from tallyroll.operators.privacy import find_personal_columns

EXAMPLES_SHOWN = 3


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `OutputValidationError` with a few sample rows if `violations` is not empty."""
    examples = violations.take(EXAMPLES_SHOWN)
    if examples:
        raise OutputValidationError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_no_personal_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise `OutputValidationError` if any column or nested field name indicates personal data (PII)."""
    pii_columns = [
        f"{name}.{path}"
        for name, df in tables.items()
        for path in find_personal_columns(df.schema)
    ]
    if pii_columns:
        raise OutputValidationError(f"personal columns: {', '.join(pii_columns)}")


def require_equal_totals(
    tables: Mapping[str, DataFrame],
    scope: Sequence[str] = SOURCE_KEY,
    always_present: Collection[str] = (),
) -> None:
    """Raise `OutputValidationError` unless record totals match across all tables for every `scope` group.

    A table's total is the sum of its `records` column, or its row count if it has no such column. A missing
    group counts as 0 records, except in the `always_present` tables, where it fails the check.
    """
    labelled_dfs = [
        df.selectExpr(
            *scope, f"'{name}' AS name", "records" if "records" in df.columns else "1L"
        )
        for name, df in tables.items()
    ]
    combined = reduce(DataFrame.union, labelled_dfs).toDF(*scope, "name", "records")
    sums = (
        F.expr(f"sum(records) FILTER (WHERE name = '{name}') AS {name}")
        for name in tables
    )
    totals = (
        combined.groupBy(*scope)
        .agg(*sums)
        .fillna(0, [name for name in tables if name not in always_present])
    )
    first, *others = tables
    match_condition = " AND ".join(f"{first} = {other}" for other in others)
    require_empty(totals.where(f"({match_condition}) IS NOT TRUE"), "totals disagree")
