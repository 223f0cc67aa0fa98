"""Validate pagination by following each run's `next` links, which detects missing pages without a declared count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import sum_where
from tallyroll.functions.json_text import extract_json_path, json_string
from tallyroll.functions.text import empty_to_null
from tallyroll.keys import PAGE_KEY, RUN_KEY
from tallyroll.operators.graphs import traverse_paths
from tallyroll.sources.pages import parse_fetches, select_responses
from tallyroll.storage.scratch import materialize

VERDICT_SQL = """
    CASE WHEN reached = 0 THEN 'no_start'
         WHEN last.shape IN ('failed', 'unreadable') THEN 'failed'
         WHEN last.target IS NOT NULL THEN 'loop'
         WHEN last.link IS NOT NULL THEN 'lost_page'
         WHEN reached < pages THEN 'unlinked'
         ELSE 'complete' END
"""


def check_page_chains(pages: DataFrame) -> DataFrame:
    """Traverse each run from page 1 and report the pages `reached`, the records `received` and a `verdict`.

    The `verdict` is 'no_start' if page 1 is missing, 'failed' if the last visited page has no usable response,
    'lost_page' if its link (`missing_url`) matches no page, 'loop' if it forms a cycle, 'unlinked' if some pages are
    unreachable, and otherwise 'complete'. Declared counts are ignored, and `runs.validate_runs` verdicts are unaffected.
    """
    step = F.col("step")
    runs = (
        with_traversal_step(link_pages(pages))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("pages"),
            F.count(step).alias("reached"),
            sum_where(step.isNotNull()).alias("received"),
            F.max_by(F.struct("page_no", "shape", "link", "target"), step).alias(
                "last"
            ),
        )
    )
    return runs.selectExpr(
        *RUN_KEY,
        "pages",
        "reached",
        "received",
        "last.page_no AS last_page_no",
        f"{VERDICT_SQL} AS verdict",
        "IF(last.target IS NULL, last.link, NULL) AS missing_url",
    )


def link_pages(pages: DataFrame) -> DataFrame:
    """Materialize each page's `shape`, `records`, `link` and `target` (the run's lowest page number with that URL)."""
    responses = select_responses(
        parse_fetches(pages, _next_page_url),
        F.min_by("url", "fetch_id").alias("tried_url"),
    )
    nodes = materialize(
        responses.selectExpr(
            *PAGE_KEY, "shape", "records", "items AS link", "nvl(url, tried_url) AS url"
        )
    )
    # Materialize so that Spark can split a skewed join when many pages share the same link.
    targets = materialize(
        nodes.groupBy(*RUN_KEY, F.col("url").alias("link")).agg(
            F.min("page_no").alias("target")
        )
    )
    linked_pages = nodes.where("link IS NOT NULL").join(
        targets, [*RUN_KEY, "link"], "left"
    )
    return materialize(
        linked_pages.unionByName(
            nodes.where("link IS NULL"), allowMissingColumns=True
        ).drop("url")
    )


def with_traversal_step(linked_pages: DataFrame) -> DataFrame:
    """Add `step`, each page's 1-based position in its run's traversal, or null if the page is unreachable.

    Pages nearly always link to the next page number, so a single aggregation finds the sequential prefix. Only runs
    that jump to a page outside that prefix need additional passes.
    """
    jump = F.when(
        F.expr("target IS DISTINCT FROM page_no + 1L"), F.struct("page_no", "target")
    )
    runs = (
        linked_pages.where("page_no >= 1")
        .groupBy(*RUN_KEY)
        .agg(F.min("page_no").alias("first"), F.min(jump).alias("turn"))
    )
    prefixes = materialize(
        runs.where("first = 1").selectExpr(
            *RUN_KEY, "turn.page_no AS in_order", "turn.target"
        )
    )
    exits_prefix = ~F.col("target").between(1, F.col("in_order"))
    jump_runs = prefixes.where(exits_prefix).drop("target")
    edges = (
        linked_pages.join(jump_runs, list(RUN_KEY))
        .where(exits_prefix)
        .selectExpr(*RUN_KEY, "page_no AS node", "target")
    )
    visited = traverse_paths(
        jump_runs.selectExpr(*RUN_KEY, "in_order AS node"), edges, RUN_KEY
    ).withColumnRenamed("node", "page_no")
    joined = linked_pages.join(prefixes.drop("target"), list(RUN_KEY), "left").join(
        visited, list(PAGE_KEY), "left"
    )
    step = F.expr(
        "IF(page_no BETWEEN 1 AND in_order, page_no, in_order + hops) AS step"
    )
    return joined.select(*linked_pages.columns, step)


def _next_page_url(document: Column) -> Column:
    return empty_to_null(json_string(extract_json_path(document, ".next", "variant")))
