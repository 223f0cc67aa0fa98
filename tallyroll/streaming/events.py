"""Streaming jobs for status events. Events may be redelivered and may be recorded weeks late."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.times import hours_to_micros, to_utc_date
from tallyroll.keys import CASE_KEY, SOURCE_KEY
from tallyroll.operators.cases import (
    CASE_SCHEMA,
    is_decision,
    is_submission,
    aggregate_cases,
)
from tallyroll.rules import APPROVED, DEFAULT_RULES, DENIED, SUBMITTED, Rules
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.versions import VersionedFolder
from tallyroll.streaming.job import StreamJob

LATE_AFTER_HOURS = 7 * 24
DUE_AFTER_HOURS = 90 * 24

ACTIVITY_SCHEMA = "source_id bigint, day date, submitted bigint, approved bigint, denied bigint, late bigint"
# Timestamps are microseconds since the epoch.
DEADLINE_SCHEMA = """
    source_id bigint, application_id bigint, submitted bigint, decisions array<bigint>, last_event bigint,
    due bigint, decided bigint, state string
"""


class CaseUpsert(StreamJob):
    """Maintains each case's current outcome and processing time.

    No watermark is set because late events must never be dropped. The state store holds one
    submission and one decision per case, and each micro-batch upserts only the affected cases.
    """

    input_table = "case_events"
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, root, rules)
        self.cases = KeyedTable(spark, f"{root}/cases", CASE_KEY, CASE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_cases(stream_df, self.rules)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cases.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.cases.entries()


class DailyActivity(StreamJob):
    """Counts submissions and decisions per source and day; events recorded over a week late count as `late`.

    No watermark is set: only the event ID distinguishes a redelivery from a delayed event, so all IDs stay
    in the deduplication state and each event is counted exactly once, whenever it arrives.
    """

    input_table = "case_events"
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, root, rules)
        self.days = KeyedTable(
            spark, f"{root}/daily_activity", (*SOURCE_KEY, "day"), ACTIVITY_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.unix_micros("recorded_at") - F.unix_micros(
            "happened_at"
        ) > hours_to_micros(LATE_AFTER_HOURS)
        statuses = {"submitted": SUBMITTED, "approved": APPROVED, "denied": DENIED}
        events_df = stream_df.select(
            "event_id", *SOURCE_KEY, "status", "happened_at", "recorded_at"
        ).dropna(subset="happened_at")
        return (
            _deduplicate_within_arrow_batches(events_df)
            .dropDuplicates(["event_id"])
            .groupBy(*SOURCE_KEY, to_utc_date(F.col("happened_at")).alias("day"))
            .agg(
                *(
                    F.count_if(~is_late & (F.col("status") == value)).alias(name)
                    for name, value in statuses.items()
                ),
                F.count_if(is_late).alias("late"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.days.entries()


def _deduplicate_within_arrow_batches(events_df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by event ID. Streaming deduplication alone shuffles all copies to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["event_id"].unique(), batch["event_id"]))

    return events_df.mapInArrow(deduplicate, events_df.schema)


class OverdueCases(StreamJob):
    """Maintains alerts for cases with no decision within 90 days of submission.

    The clock is the maximum event time across all cases. A case is 'waiting' until it is 'answered' or the clock
    passes its deadline and it becomes 'overdue'. Late events can still change the state in either direction.

    A late-arriving submission with an earlier timestamp makes the deadline earlier, so storing one decision per case
    is not enough. The first and last decision of each 90-day tumbling window suffice: any 90-day interval that
    contains a decision contains one of those. This bounds the state per case regardless of its event count.
    """

    input_table = "case_events"

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, root, rules)
        self.cases = KeyedTable(spark, f"{root}/deadlines", CASE_KEY, DEADLINE_SCHEMA)
        self.clock = VersionedFolder(spark, f"{root}/clock")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.unix_micros("happened_at")
        return stream_df.where("happened_at IS NOT NULL").select(
            *CASE_KEY,
            F.when(is_submission(), event_time).alias("submitted"),
            F.when(is_decision(), event_time).alias("decision"),
            event_time.alias("last_event"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.stored(batch_df)
        (max_event_time,) = batch_df.agg(F.max("last_event")).first()
        if max_event_time is None:
            return
        previous_clock = (
            self._read_clock() if self.clock.committed() else max_event_time
        )
        clock = max(previous_clock, max_event_time)
        expiring_df = self.cases.log().where(
            f"state = 'waiting' AND due >= {previous_clock} AND due < {clock}"
        )
        existing_df = self.cases.entries(
            batch_df.select(*CASE_KEY).union(expiring_df.select(*CASE_KEY))
        )
        events_df = (
            existing_df.withColumn("decision", F.explode_outer("decisions"))
            .select(batch_df.columns)
            .union(batch_df)
        )
        self.cases.upsert(_evaluate_deadlines(events_df, clock))
        # Commit the clock last so that a retried batch still sees the deadlines it passed.
        with self.clock.new_version() as version:
            self.spark.sql(f"SELECT {clock}L AS clock").write.parquet(
                f"{self.clock.path(version)}/clock"
            )

    def _read_clock(self) -> int:
        return (
            self.spark.read.schema("clock bigint")
            .parquet(f"{self.clock.current()}/clock")
            .first()
            .clock
        )

    def result(self) -> DataFrame:
        timestamp_exprs = (
            f"timestamp_micros({name}) AS {name}_at"
            for name in ("submitted", "due", "decided")
        )
        return (
            self.cases.entries()
            .where("state = 'overdue'")
            .selectExpr(*CASE_KEY, *timestamp_exprs)
        )


def _evaluate_deadlines(events_df: DataFrame, clock: int) -> DataFrame:
    min_max_aggs = [
        F.expr("min(submitted) AS submitted"),
        F.expr("max(last_event) AS last_event"),
    ]
    window_start = F.col("decision") - F.pmod(
        "decision", hours_to_micros(DUE_AFTER_HOURS)
    )
    cases_df = (
        events_df.groupBy(*CASE_KEY, window_start)
        .agg(*min_max_aggs, F.expr("array(min(decision), max(decision)) AS decisions"))
        .groupBy(*CASE_KEY)
        .agg(
            *min_max_aggs,
            F.expr(
                "array_distinct(array_compact(flatten(collect_list(decisions)))) AS decisions"
            ),
        )
        .withColumn("due", F.col("submitted") + hours_to_micros(DUE_AFTER_HOURS))
        .withColumn(
            "decided", F.expr("array_min(filter(decisions, time -> time >= submitted))")
        )
    )
    state = F.when(F.expr("decided <= due"), "answered").when(
        F.col("due") < clock, "overdue"
    )
    return cases_df.withColumn("state", state.otherwise("waiting"))
