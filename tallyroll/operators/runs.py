"""Collection runs: completeness validation, record ordering and freshness monitoring.

A run is one attempt to extract a source's entire paginated listing. It is a full extract, not a delta, and
only an *accepted* run counts as a snapshot. Run sizes can be heavily skewed, so nothing here shuffles all
of a run's pages or records into a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.times import to_utc_date
from tallyroll.keys import RUN_KEY, SOURCE_KEY
from tallyroll.sources.pages import parse_fetches, select_responses
from tallyroll.sources.records import allowed_fields, explode_items
from tallyroll.storage.scratch import materialize

PAGES_PER_BLOCK = 1024
IS_ACCEPTED_SQL = "verdict = 'accepted'"
RUN_METRICS_SCHEMA = """
    pages bigint, received bigint, declared bigint, collected_at timestamp, endpoint string,
    last_landed_at timestamp, revision bigint, verdict string
"""
RUN_SCHEMA = f"source_id bigint, run_at timestamp, {RUN_METRICS_SCHEMA}"
BLOCKS_SCHEMA = f"blocks array<struct<block bigint, {RUN_METRICS_SCHEMA}>>"


def page_block() -> Column:
    """Return a page's block index within its run."""
    return F.floor(F.col("page_no") / PAGES_PER_BLOCK)


def validate_runs(
    responses_df: DataFrame, *aggregates: Column, scope: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one row per run with its `verdict` and the metadata needed for a manifest.

    A run is 'failed' if any page has no usable response, 'incomplete' if its record count differs from the
    first declared count, 'empty' if it has no records, and 'accepted' otherwise. `revision` is a fingerprint
    of the run's responses: it changes when a late-arriving page changes the run.
    """
    runs_df = responses_df.groupBy(*scope).agg(
        F.expr("count(*) AS pages"),
        F.expr("sum(records) AS received"),
        F.expr(
            "min_by(declared, page_no) FILTER (WHERE declared IS NOT NULL) AS declared"
        ),
        F.expr("max(fetched_at) AS collected_at"),
        F.expr("min_by(url, page_no) AS endpoint"),
        F.expr("max(landed_at) AS last_landed_at"),
        F.expr("bit_xor(xxhash64(run_at, page_no, fetch_id)) AS revision"),
        F.expr("bool_or(shape IN ('failed', 'unreadable')) AS has_bad_page"),
        *aggregates,
    )
    return _with_verdict(runs_df)


def combine_blocks(blocks_df: DataFrame) -> DataFrame:
    """Merge per-`block` results of `validate_runs` into one row per run, retaining them in a `blocks` array."""
    runs_df = blocks_df.groupBy(*RUN_KEY).agg(
        F.expr("sum(pages) AS pages"),
        F.expr("sum(received) AS received"),
        F.expr(
            "min_by(declared, block) FILTER (WHERE declared IS NOT NULL) AS declared"
        ),
        F.expr("max(collected_at) AS collected_at"),
        F.expr("min_by(endpoint, block) AS endpoint"),
        F.expr("max(last_landed_at) AS last_landed_at"),
        F.expr("bit_xor(revision) AS revision"),
        F.expr("bool_or(verdict = 'failed') AS has_bad_page"),
        F.collect_list(F.struct(*blocks_df.drop(*RUN_KEY).columns)).alias("blocks"),
    )
    return _with_verdict(runs_df)


def _with_verdict(runs_df: DataFrame) -> DataFrame:
    verdict = F.expr("""
        CASE WHEN has_bad_page THEN 'failed'
             WHEN declared != received THEN 'incomplete'
             WHEN received = 0 THEN 'empty'
             ELSE 'accepted' END
    """)
    return runs_df.withColumn("verdict", verdict).drop("has_bad_page")


def number_records(responses_df: DataFrame) -> DataFrame:
    """Explode responses into records with their `position` in the run, ordered by page and then by item.

    The running record count is computed in two stages: across blocks of pages, then within each block.
    """
    nonempty_df = responses_df.withColumn("block", page_block()).where("records > 0")
    blocks_df = nonempty_df.groupBy(*RUN_KEY, "block").agg(
        F.sum("records").alias("records")
    )
    block_offsets_df = blocks_df.select(
        *RUN_KEY, "block", _records_before(RUN_KEY, "block").alias("block_start")
    )
    page_offset = F.col("block_start") + _records_before((*RUN_KEY, "block"), "page_no")
    pages_df = nonempty_df.join(block_offsets_df, [*RUN_KEY, "block"]).withColumn(
        "position", page_offset
    )
    records_df = explode_items(pages_df, *RUN_KEY, "position", "page_no")
    return records_df.withColumn("position", F.expr("position + item_no")).drop(
        "item_no"
    )


def _records_before(partition_by: tuple[str, ...], order_by: str) -> Column:
    return F.sum("records").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - F.col("records")


def accepted_runs(runs_df: DataFrame) -> DataFrame:
    """Return accepted runs with a 1-based `version` and the previous and next accepted run times per source."""
    source_window = Window.partitionBy(*SOURCE_KEY).orderBy("run_at")
    return runs_df.where(IS_ACCEPTED_SQL).withColumns(
        {
            "version": F.row_number().over(source_window),
            "previous_run_at": F.lag("run_at").over(source_window),
            "next_run_at": F.lead("run_at").over(source_window),
        }
    )


def latest_runs(runs_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each source's latest accepted run by `run_at`, up to `as_of` if given, regardless of arrival time."""
    eligible_df = (
        runs_df if as_of is None else runs_df.where(F.col("run_at") <= F.lit(as_of))
    )
    return (
        accepted_runs(eligible_df).where("next_run_at IS NULL").select(runs_df.columns)
    )


def leading_runs(runs_df: DataFrame) -> DataFrame:
    """Return each source's latest run and, if different, its latest accepted run. Releases depend only on these."""
    source_window = Window.partitionBy(*SOURCE_KEY)
    latest_times = (
        F.expr(f"max({expr})").over(source_window)
        for expr in ("run_at", f"IF({IS_ACCEPTED_SQL}, run_at, NULL)")
    )
    return (
        runs_df.withColumn("leads", F.col("run_at").isin(*latest_times))
        .where("leads")
        .drop("leads")
    )


@dataclass(frozen=True)
class Snapshots:
    """Validated `runs`, plus `records` with `page_no` and `item_no` for at least the accepted runs."""

    runs: DataFrame
    records: DataFrame

    def records_of(self, selected_runs_df: DataFrame, *run_columns: str) -> DataFrame:
        """Return the records of the selected runs, joined with each run's `run_columns`."""
        return self.records.join(
            selected_runs_df.select(*RUN_KEY, *run_columns), list(RUN_KEY)
        )


def materialize_responses(
    pages_df: DataFrame, item_parser: Callable[[Column], Column] = allowed_fields
) -> DataFrame:
    """Materialize each page's response with its `items` to avoid parsing response bodies twice."""
    return materialize(select_responses(parse_fetches(pages_df, item_parser)))


def build_snapshots_from_pages(
    pages_df: DataFrame, item_parser: Callable[[Column], Column] = allowed_fields
) -> Snapshots:
    """Build snapshots from landed pages. Also materializing the verdicts lets Spark split a join on a skewed run."""
    responses_df = materialize_responses(pages_df, item_parser)
    return Snapshots(
        materialize(validate_runs(responses_df)),
        explode_items(responses_df, *RUN_KEY, "page_no"),
    )


def source_freshness(pages_df: DataFrame) -> DataFrame:
    """Report failed fetches, streaks of rejected runs and the age of the last accepted run for each source.

    Age is relative to the latest run across all sources. Collection is daily, so any age above zero is `stale`.
    """
    failure_count = F.expr(
        "count(DISTINCT IF(shape = 'failed', fetch_id, NULL)) AS failures"
    )
    runs_df = validate_runs(
        select_responses(parse_fetches(pages_df), failure_count),
        F.expr("sum(failures) AS failures"),
    )
    # Gaps and islands: group each accepted run with the streak of rejected runs that follows it.
    running_window = Window.partitionBy(*SOURCE_KEY).orderBy("run_at")
    streaks_df = (
        runs_df.withColumn(
            "accepted_at",
            F.expr(f"max(IF({IS_ACCEPTED_SQL}, run_at, NULL))").over(running_window),
        )
        .groupBy(*SOURCE_KEY, "accepted_at")
        .agg(
            F.expr(f"count_if(NOT {IS_ACCEPTED_SQL}) AS rejected"),
            F.expr("sum(failures) AS failures"),
        )
    )
    sources_df = streaks_df.groupBy(*SOURCE_KEY).agg(
        F.expr("count(accepted_at) + sum(rejected) AS runs"),
        F.expr("count(accepted_at) AS accepted"),
        F.expr("sum(failures) AS failed_fetches"),
        F.expr("max(accepted_at) AS last_accepted_at"),
        F.expr("max(struct(accepted_at, rejected)).rejected AS rejected_since"),
        F.expr("max(rejected) AS longest_rejected"),
    )
    latest_run_date = pages_df.select(to_utc_date(F.max("run_at"))).scalar()
    freshness_df = sources_df.withColumn(
        "age_days", F.date_diff(latest_run_date, to_utc_date(F.col("last_accepted_at")))
    )
    return freshness_df.withColumn("stale", F.expr("age_days IS NULL OR age_days > 0"))
