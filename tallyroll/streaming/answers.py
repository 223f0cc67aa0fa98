"""Track the best response so far for each page in Spark's state store.

State is keyed by run and page block, with one small entry per page. This spreads a long run over many keys, keeps
retries and redeliveries from growing the state, and limits each micro-batch to the keys of its own pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyroll.operators.runs import page_block

# Store timestamps as epoch microseconds and payload fields as JSON to keep nulls and time zones out of the state.
STATE_KEY_FIELDS = {"source_id": "bigint", "run": "bigint", "block": "bigint"}
# Field order matters: entries for the same page sort by precedence.
STATE_ENTRY_FIELDS = {
    "page_no": "int",
    "failed": "boolean",
    "fetched": "bigint",
    "fetch_id": "bigint",
    "holds": "string",
    "landed": "bigint",
}
PAYLOAD_FIELDS = {
    "url": "string",
    "shape": "string",
    "records": "bigint",
    "declared": "bigint",
}


def track_responses(fetches_df: DataFrame) -> DataFrame:
    """Streaming `select_responses` for parsed fetches. A micro-batch emits all responses in each affected `block`."""
    entries_df = fetches_df.select(
        "source_id",
        F.unix_micros("run_at").alias("run"),
        page_block().alias("block"),
        "page_no",
        (F.col("shape") == "failed").alias("failed"),
        F.unix_micros("fetched_at").alias("fetched"),
        "fetch_id",
        F.to_json(F.struct(*PAYLOAD_FIELDS)).alias("holds"),
        F.unix_micros("landed_at").alias("landed"),
    )
    best_entries_df = entries_df.groupBy(*STATE_KEY_FIELDS).applyInPandasWithState(
        _update_response_state,
        _to_ddl(STATE_KEY_FIELDS | STATE_ENTRY_FIELDS),
        f"entries array<struct<{_to_ddl(STATE_ENTRY_FIELDS)}>>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return _entries_to_responses(best_entries_df)


def read_tracked_responses(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Read all responses from the checkpoint's state store, as of the last completed micro-batch."""
    state_df = spark.read.format("statestore").load(checkpoint_path)
    return _entries_to_responses(
        state_df.select("key.*", F.inline("value.groupState.entries"))
    ).drop("block")


def _update_response_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    best_by_page = (
        {entry[0]: tuple(entry) for entry in state.get[0]} if state.exists else {}
    )
    for frame in frames:
        for entry in zip(*(frame[name].tolist() for name in STATE_ENTRY_FIELDS)):
            page_no, *_, landed_micros = entry
            current_best = best_by_page.get(page_no, entry)
            best_by_page[page_no] = (
                *min(current_best, entry)[:-1],
                max(current_best[-1], landed_micros),
            )
    state.update((list(best_by_page.values()),))
    yield pd.DataFrame(
        [(*key, *entry) for entry in best_by_page.values()],
        columns=[*STATE_KEY_FIELDS, *STATE_ENTRY_FIELDS],
    )


def _entries_to_responses(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(
        "holds", F.from_json("holds", _to_ddl(PAYLOAD_FIELDS))
    ).selectExpr(
        "source_id",
        "timestamp_micros(run) AS run_at",
        "block",
        "page_no",
        "IF(failed, NULL, fetch_id) AS fetch_id",
        "IF(failed, NULL, timestamp_micros(fetched)) AS fetched_at",
        "IF(failed, NULL, holds.url) AS url",
        "holds.shape",
        "holds.records",
        "holds.declared",
        "timestamp_micros(landed) AS landed_at",
    )


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
