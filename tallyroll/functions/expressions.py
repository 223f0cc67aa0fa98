"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, schema: str) -> Column:
    """Convert a nested Python value to a single literal with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, falling back to `default`."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression as a top-level column that is evaluated exactly once per row.

    Spark inlines a regular column's expression into every filter that references the column, but does not
    inline the output of a generator.
    """
    return F.explode(F.array(expr))


def sum_where(condition: Column, measure: str = "records") -> Column:
    """Sum `measure` over the rows that match `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))
