"""Parse landed API fetches and select one response per page."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.json_text import json_integer, json_kind, extract_json_path
from tallyroll.keys import PAGE_KEY
from tallyroll.sources.records import count_records, with_records

HTTP_OK = 200
RESPONSE_SCHEMA = """
    source_id bigint, run_at timestamp, page_no int, fetch_id bigint, fetched_at timestamp, url string,
    shape string, records bigint, declared bigint, landed_at timestamp
"""


def parse_fetches(
    pages_df: DataFrame,
    extract_items: Callable[[Column], Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace each fetch's body with its `shape`, record count (`records`) and `declared` count.

    The shape is 'object' or 'list' for a usable body, 'unreadable' for any other body, and 'failed' when
    the request did not succeed. `extract_items` is a function from `sources.records` that selects what to
    extract from each record, and `keep` lists additional columns to pass through.
    """
    succeeded = F.col("http_status").eqNullSafe(HTTP_OK)
    document = F.col("document")
    usable_kind = F.nullif(json_kind(document), F.lit("scalar"))
    return with_records(pages_df, F.when(succeeded, F.col("body"))).select(
        *PAGE_KEY,
        "fetch_id",
        "fetched_at",
        "url",
        F.coalesce(
            usable_kind, F.when(succeeded, "unreadable").otherwise("failed")
        ).alias("shape"),
        count_records(document).alias("records"),
        json_integer(extract_json_path(document, ".count", "variant")).alias(
            "declared"
        ),
        "landed_at",
        *([extract_items(document).alias("items")] if extract_items else []),
        *keep,
    )


def select_responses(fetches_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate to the earliest successful fetch per page, breaking ties by lowest `fetch_id`.

    A page with no successful fetch has shape 'failed' and a null `fetch_id`. `landed_at` is the latest across
    all of the page's fetches. The output can be merged with newer fetches by passing it back in; the merge is
    idempotent and order-independent.
    """
    failed = F.col("shape") == "failed"
    sort_key = F.struct(failed, "fetched_at", "fetch_id")
    success_only_cols = {
        name: F.when(~failed, F.col(name)) for name in ("fetch_id", "fetched_at", "url")
    }
    response_aggs = [
        F.min_by(success_only_cols.get(name, name), sort_key).alias(name)
        for name in fetches_df.columns
        if name not in (*PAGE_KEY, "landed_at")
    ]
    return fetches_df.groupBy(*PAGE_KEY).agg(
        *response_aggs, F.max("landed_at").alias("landed_at"), *aggregates
    )


def describe_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row per page with its attempt count and the selected fetch's ID, shape and record counts."""
    responses_df = select_responses(
        parse_fetches(pages_df), F.count_distinct("fetch_id").alias("attempts")
    )
    return responses_df.select(
        *PAGE_KEY, "attempts", "fetch_id", "shape", "records", "declared"
    )
