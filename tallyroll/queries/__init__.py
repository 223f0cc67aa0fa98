"""Named queries and jobs over a data folder that holds each input table as `<name>.parquet`.

Each takes `(spark, data_dir)` and returns a DataFrame. Those that write output use a scratch folder in
`spark.checkpoint.dir`; to persist the output, run the job from `tallyroll.plans` or the command line.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyroll.queries import (
    adoption,
    cases,
    collection,
    dashboard,
    handed_in,
    models,
    privacy,
    publishing,
    streams,
)

QUERY_MODULES = (
    collection,
    adoption,
    cases,
    privacy,
    publishing,
    dashboard,
    handed_in,
    streams,
    models,
)


def get_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
