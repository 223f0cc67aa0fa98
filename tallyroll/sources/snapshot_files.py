"""Parse snapshots that sources deliver as whole JSON files.

Each file's `content` is normally stored inline in its row. Large files loaded from a directory have `path` and `size`
instead, and are read on demand in parallel splits.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.expressions import case_when
from tallyroll.functions.json_text import json_kind, extract_json_path, json_string
from tallyroll.functions.text import is_null_or_empty
from tallyroll.functions.times import parse_instant
from tallyroll.sources.json_pieces import read_splits
from tallyroll.sources.records import (
    allowed_fields,
    count_records,
    explode_items,
    with_records,
)
from tallyroll.storage.scratch import materialize

SUFFIX = ".json"
FILE_COLUMNS = ("file_id", "source_id", "file_name")


@dataclass(frozen=True)
class SnapshotNaming:
    """Naming convention for a raw directory: the name of the `latest` snapshot copy and the dated snapshot prefix."""

    latest: str = "raw_latest.json"
    dated_prefix: str = "raw_"


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed JSON: `files` has one row per file, and `pieces` one per split with `items` and `records_before`."""

    files: DataFrame
    pieces: DataFrame


def _is_json_candidate(pinned: str | None) -> Column:
    """Check whether a file should be treated as JSON: it has the JSON suffix or is the pinned file."""
    return F.col("file_name").endswith(SUFFIX) | F.col("file_name").eqNullSafe(pinned)


def parse_snapshot_files(
    files_df: DataFrame, run_time: datetime | None = None, pinned: str | None = None
) -> DataFrame:
    """Parse each JSON file into a row with its `kind`, `collected_at`, `records` count and allowed fields (`items`).

    The kind is 'object', 'list', 'scalar', 'malformed' or 'blank'. A missing collection time is filled with
    `run_time`, which defaults to the current time.
    """
    return _fill_collected_at(
        _parse_documents(files_df.where(_is_json_candidate(pinned))), run_time
    )


def materialize_snapshot_files(
    files_df: DataFrame, run_time: datetime | None = None, pinned: str | None = None
) -> ParsedFiles:
    """Parse files of any size as in `parse_snapshot_files` and materialize the result.

    A parse error anywhere in a file invalidates all of its records.
    """
    if "path" not in files_df.columns:
        parsed_df = materialize(parse_snapshot_files(files_df, run_time, pinned))
        return ParsedFiles(
            parsed_df.drop("items"),
            parsed_df.selectExpr("*", "0L AS piece", "0L AS records_before"),
        )
    splits_df = materialize(
        _parse_documents(split_json_files(files_df, pinned), "piece")
    )
    aggregated_df = splits_df.groupBy(*FILE_COLUMNS).agg(
        F.expr("IF(bool_or(kind = 'malformed'), 'malformed', min(kind)) AS kind"),
        F.expr(
            "max_by(collected_at, piece) FILTER (WHERE collected_at IS NOT NULL) AS collected_at"
        ),
        F.expr("sum(records) AS records"),
    )
    malformed_defaults = {"collected_at": "NULL", "records": "0"}
    malformed_overrides = {
        name: F.expr(f"IF(kind = 'malformed', {value}, {name})")
        for name, value in malformed_defaults.items()
    }
    file_metadata_df = materialize(
        _fill_collected_at(aggregated_df.withColumns(malformed_overrides), run_time)
    )
    running_total = F.sum("records").over(
        Window.partitionBy("file_id").orderBy("piece")
    )
    offsets_df = splits_df.select(
        "file_id", "piece", (running_total - F.col("records")).alias("records_before")
    )
    valid_splits_df = offsets_df.join(
        file_metadata_df.where("kind != 'malformed'").drop("records"), "file_id"
    )
    return ParsedFiles(
        file_metadata_df,
        splits_df.select("file_id", "piece", "items").join(
            valid_splits_df, ["file_id", "piece"]
        ),
    )


def split_json_files(files_df: DataFrame, pinned: str | None = None) -> DataFrame:
    """Split JSON files into rows whose `content` is a standalone document. `piece` gives the order within a file."""
    candidates_df = files_df.where(_is_json_candidate(pinned))
    whole_file_exprs = [*FILE_COLUMNS, "0L AS piece", "content"]
    if "path" not in files_df.columns:
        return candidates_df.selectExpr(*whole_file_exprs)
    splits_df = read_splits(
        candidates_df.where("path IS NOT NULL").select(*FILE_COLUMNS, "path", "size")
    )
    return (
        candidates_df.where("path IS NULL")
        .selectExpr(*whole_file_exprs)
        .union(splits_df)
    )


def _parse_documents(documents_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    document = F.col("document")
    failure_kind = F.when(is_null_or_empty(F.col("content")), "blank").otherwise(
        "malformed"
    )
    return with_records(
        documents_df.withColumn("failure", failure_kind), F.col("content")
    ).select(
        *FILE_COLUMNS,
        *passthrough_cols,
        F.coalesce(json_kind(document), "failure").alias("kind"),
        parse_instant(
            json_string(
                extract_json_path(document, ".metadata.collected_at", "variant")
            )
        ).alias("collected_at"),
        count_records(document).alias("records"),
        allowed_fields(document).alias("items"),
    )


def _fill_collected_at(parsed_df: DataFrame, run_time: datetime | None) -> DataFrame:
    return parsed_df.withColumn(
        "collected_at", F.coalesce("collected_at", F.lit(run_time or datetime.now(UTC)))
    )


def is_snapshot() -> Column:
    """Check whether a parsed file is an envelope or an array."""
    return F.col("kind").isin("object", "list")


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that are not snapshots, with their kind as the `reason`."""
    return parsed_df.where(~is_snapshot()).selectExpr(
        "file_id", "source_id", "file_name", "kind AS reason"
    )


def explode_file_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files or splits into one row per record, with its `position` in the file."""
    record_offset = (
        F.col("records_before") if "records_before" in parsed_df.columns else F.lit(0)
    )
    records_df = explode_items(
        parsed_df.withColumn("position", record_offset),
        "file_id",
        "source_id",
        "collected_at",
        "position",
    )
    return records_df.withColumn("position", F.expr("position + item_no")).drop(
        "item_no"
    )


def pick_latest_file(
    files_df: DataFrame,
    pinned: str | None = None,
    naming: SnapshotNaming = SnapshotNaming(),
) -> DataFrame:
    """Select the file to process for each source, without reading any content.

    The tiers, in priority order, are the `pinned` file, the alias of the latest snapshot, dated snapshots
    and any other JSON file. Within a tier, the most recently modified file is selected. A source with no
    candidates gets the tier 'none'.
    """
    file_name = F.col("file_name")
    tier_conditions = {
        "pinned": file_name.eqNullSafe(pinned),
        "latest": file_name == naming.latest,
        "dated": file_name.startswith(naming.dated_prefix),
    }
    candidate = F.when(
        _is_json_candidate(pinned),
        F.struct(
            *(
                condition.alias(f"is_{tier}")
                for tier, condition in tier_conditions.items()
            ),
            "modified_at",
            "file_name",
            "file_id",
        ),
    )
    selected_df = files_df.groupBy("source_id").agg(
        F.max(candidate).alias("best"), F.count(candidate).alias("candidates")
    )
    fallback_tier = F.when(F.col("candidates") > 0, "other").otherwise("none")
    return selected_df.select(
        "source_id",
        case_when(
            ((F.col(f"best.is_{tier}"), tier) for tier in tier_conditions),
            fallback_tier,
        ).alias("tier"),
        "best.file_id",
        "best.file_name",
        "best.modified_at",
        "candidates",
    )
