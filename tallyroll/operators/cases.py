"""Derive case outcomes, processing times and time-based metrics from the status log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.categories import normalize_level
from tallyroll.functions.rates import safe_pct
from tallyroll.functions.times import to_utc_date
from tallyroll.keys import (
    CASE_KEY,
    CATEGORY_COLUMNS,
    JOB_COLUMNS,
    SOURCE_KEY,
    UNIT_COLUMNS,
)
from tallyroll.operators.facts import build_fact
from tallyroll.rules import (
    APPROVED,
    DECISIONS,
    DEFAULT_RULES,
    PENDING,
    SUBMITTED,
    Rules,
)

CASE_SCHEMA = """
    source_id bigint, application_id bigint, submitted_on date, decided_on date, status string,
    level_granted string, days int
"""


def is_submission() -> Column:
    return F.col("status") == SUBMITTED


def is_decision() -> Column:
    return F.col("status").isin(*DECISIONS)


def is_approval() -> Column:
    return F.col("status") == APPROVED


def processing_days(submitted_on: Column, decided_on: Column) -> Column:
    """Return calendar days from submission to decision, or null if undecided or the dates are reversed."""
    return F.when(decided_on >= submitted_on, F.date_diff(decided_on, submitted_on))


def aggregate_cases(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate events to one row per case, using its earliest submission and latest decision.

    `events` may be a streaming DataFrame. Duplicate and out-of-order events do not affect the result.
    Events with a null timestamp are ignored.
    """
    happened_at = F.col("happened_at")
    decision = F.struct(
        happened_at, "event_id", "status", F.col("nivel_reconhecido").alias("granted")
    )
    cases = events.groupBy(*CASE_KEY).agg(
        F.min(F.when(is_submission(), happened_at)).alias("submitted_at"),
        F.max(F.when(is_decision(), happened_at)).alias("decided_at"),
        F.max(F.when(is_decision() & happened_at.isNotNull(), decision)).alias(
            "decision"
        ),
    )
    granted = F.col("granted")
    dated_cases = cases.select(
        *CASE_KEY, "submitted_at", "decided_at", "decision.*"
    ).select(
        *CASE_KEY,
        to_utc_date(F.col("submitted_at")).alias("submitted_on"),
        to_utc_date(F.col("decided_at")).alias("decided_on"),
        F.coalesce("status", F.lit(PENDING)).alias("status"),
        F.when(is_approval() & (granted != ""), normalize_level(granted, rules)).alias(
            "level_granted"
        ),
    )
    return dated_cases.withColumn(
        "days", processing_days(F.col("submitted_on"), F.col("decided_on"))
    )


def with_outcomes(records: DataFrame, cases: DataFrame) -> DataFrame:
    """Add each record's `status`, `level_granted`, `year` and `month` of submission, and `days`.

    Records with no matching case default to pending. Cases are reshuffled on the string record id, which lets
    Spark split skewed partitions when many records share an id.
    """
    outcomes = cases.selectExpr(
        *SOURCE_KEY,
        "CAST(application_id AS STRING) AS record_id",
        "level_granted",
        "status",
        "year(submitted_on) AS year",
        "month(submitted_on) AS month",
        "days",
    )
    return records.join(outcomes, [*SOURCE_KEY, "record_id"], "left").fillna(
        {"status": PENDING}
    )


def build_dated_fact(
    records: DataFrame,
    cases: DataFrame,
    salt: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the anonymised fact table with actual outcomes and the submission month, but no exact dates."""
    facts = build_fact(records, salt, rules, keep=(*SOURCE_KEY, "record_id"))
    categorized = facts.select(*SOURCE_KEY, "record_id", "anon_id", *CATEGORY_COLUMNS)
    return with_outcomes(categorized, cases).drop("record_id")


def _approval_metrics() -> list[Column]:
    record_count = F.count("*")
    approved_count = F.count_if(is_approval())
    return [
        record_count.alias("records"),
        approved_count.alias("approved"),
        safe_pct(approved_count, record_count).alias("approval_pct"),
    ]


def unit_monthly(dated_facts: DataFrame) -> DataFrame:
    """Aggregate applications, approvals and mean processing time by unit and submission month."""
    by_month = dated_facts.where("month IS NOT NULL").groupBy(
        *SOURCE_KEY, *UNIT_COLUMNS, "year", "month"
    )
    return by_month.agg(*_approval_metrics(), F.avg("days").alias("mean_days"))


def job_level_approval(dated_facts: DataFrame) -> DataFrame:
    """Aggregate approvals by job, class and requested level, and count those granted at a different level."""
    granted_other = F.count_if(is_approval() & F.expr("level_granted != level")).alias(
        "granted_other"
    )
    return dated_facts.groupBy(*SOURCE_KEY, *JOB_COLUMNS, "level").agg(
        *_approval_metrics(), granted_other
    )


def monthly_series(dated_facts: DataFrame) -> DataFrame:
    """Count applications and outcomes by submission month, with the approval rate among concluded applications."""
    by_month = dated_facts.where("month IS NOT NULL").groupBy(
        *SOURCE_KEY, "year", "month"
    )
    series = by_month.agg(
        F.count("*").alias("submitted"),
        F.count_if(is_decision()).alias("concluded"),
        F.count_if(is_approval()).alias("approved"),
    )
    return series.withColumn("approval_pct", safe_pct("approved", "concluded"))


def open_case_backlog(cases: DataFrame) -> DataFrame:
    """Count opened, closed and outstanding cases per source and month, including months with no activity."""
    valid_cases = cases.where("submitted_on <= coalesce(decided_on, submitted_on)")
    events = valid_cases.selectExpr(
        *SOURCE_KEY, "stack(2, submitted_on, true, decided_on, false) AS (day, opens)"
    )
    monthly_counts = (
        events.where("day IS NOT NULL")
        .groupBy(*SOURCE_KEY, F.trunc("day", "month").alias("month"))
        .agg(
            F.expr("count_if(opens) AS opened"), F.expr("count_if(NOT opens) AS closed")
        )
    )
    # Forward-fill the backlog across months with no activity, up to the next active month.
    month_window = Window.partitionBy(*SOURCE_KEY).orderBy("month")
    month_ranges = monthly_counts.withColumns(
        {
            "backlog": F.expr("sum(opened - closed)").over(month_window),
            "until": F.coalesce(
                F.add_months(F.lead("month").over(month_window), -1), "month"
            ),
        }
    )
    offsets = F.expr("explode(sequence(0, CAST(months_between(until, month) AS INT)))")
    return month_ranges.withColumn("quiet_months", offsets).selectExpr(
        *SOURCE_KEY,
        "add_months(month, quiet_months) AS month_start",
        "IF(quiet_months = 0, opened, 0) AS opened",
        "IF(quiet_months = 0, closed, 0) AS closed",
        "backlog",
    )


def processing_quantiles(
    cases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of processing days per source, plus an overall row with a null source.

    Days have low cardinality, so a histogram gives exact percentiles at a lower cost than a quantile sketch.
    """
    with_duration = cases.where("days IS NOT NULL")
    histogram = with_duration.groupingSets(
        [("source_id", "days"), ("days",)], "source_id", "days"
    ).count()
    source_window = Window.partitionBy(*SOURCE_KEY)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(source_window.orderBy("days")),
            "cases": F.sum("count").over(source_window),
        }
    )
    percentile_exprs = [
        f"min(days) FILTER (WHERE reached * 100 >= cases * {p}) AS p{p}"
        for p in percentiles
    ]
    return cumulative_counts.groupBy(*SOURCE_KEY, "cases").agg(
        *map(F.expr, percentile_exprs)
    )
