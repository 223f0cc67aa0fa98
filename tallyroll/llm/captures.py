"""Assemble web archive (WARC) records into one nested row per capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.columns import unpack_row
from tallyroll.llm.joins import lookup_join, salted_join
from tallyroll.storage.scratch import materialize

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
RELATED_RECORD_TYPES = ("request", "metadata")
# A record referenced more often than this is a hot key, so its links are salted across several tasks.
LINK_COUNT_THRESHOLD = 100


def assemble_captures(
    records: DataFrame, records_per_part: int | None = None
) -> DataFrame:
    """Join the rows of `read_records` on their concurrent-to identifiers, across files.

    A capture has a `capture_id`, a `response` struct (a response, revisit or resource record), `requests` and
    `metadata` arrays sorted by record id, and `copies`, the number of times its response was archived. Either record of
    a pair may reference the other, and metadata may reference the request instead of the response. A record concurrent
    to several responses is listed with each, and one concurrent to none becomes a capture with a null response.

    By default, a capture is one row with `part` 0. If a capture could be too large for a row, set `records_per_part` to
    split its requests and metadata into additional parts, each with about that many records and no response.

    Records are deduplicated by id. Records of other types or without an id are dropped. Extra columns become fields of
    the record structs, regardless of their names. Empty input produces no rows.
    """
    relevant = records.where(
        F.col("record_type").isin(*RESPONSE_RECORD_TYPES, *RELATED_RECORD_TYPES)
    ).where("record_id IS NOT NULL")
    fields = [
        "record_id",
        *[
            name
            for name in records.columns
            if name not in ("record_id", "concurrent_to")
        ],
    ]
    is_response = F.col("record_type").isin(*RESPONSE_RECORD_TYPES).alias("is_answer")
    packed = materialize(
        relevant.select(
            "record_id", "concurrent_to", is_response, F.struct(*fields).alias("record")
        )
    )
    deduplicated = packed.groupBy("record_id").agg(
        F.min("record").alias("record"), F.count("*").alias("copies")
    )
    memberships = _map_records_to_captures(packed).withColumn(
        "part", F.lit(0).cast("long")
    )
    if records_per_part:
        memberships = _assign_capture_parts(materialize(memberships), records_per_part)
    joined = deduplicated.join(memberships, "record_id", "left")

    def when_record_type(*types: str, value: str = "record") -> Column:
        return F.when(F.col("record.record_type").isin(*types), F.col(value))

    capture_id = F.coalesce("capture_id", "record_id")
    return joined.groupBy(
        capture_id.alias("capture_id"), F.zeroifnull("part").alias("part")
    ).agg(
        F.min(when_record_type(*RESPONSE_RECORD_TYPES)).alias("response"),
        F.sort_array(F.collect_list(when_record_type("request"))).alias("requests"),
        F.sort_array(F.collect_list(when_record_type("metadata"))).alias("metadata"),
        F.zeroifnull(
            F.max(when_record_type(*RESPONSE_RECORD_TYPES, value="copies"))
        ).alias("copies"),
    )


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map request and metadata records to the `capture_id` of each response linked directly or via one other record."""
    links = materialize(
        records.select(
            "record_id", "is_answer", F.explode("concurrent_to").alias("named")
        ).distinct()
    )
    hot_keys = materialize(
        links.groupBy("named").count().where(F.col("count") > LINK_COUNT_THRESHOLD)
    )
    responses = (
        records.where("is_answer")
        .selectExpr("record_id AS named", "true AS names_answer")
        .distinct()
    )
    links = materialize(salted_join(links, responses, "named", "count", hot_keys))
    response_links = links.where("NOT is_answer AND names_answer").selectExpr(
        "record_id", "named AS capture_id"
    )
    direct = response_links.union(
        links.where("is_answer AND names_answer IS NULL").select("named", "record_id")
    )
    unresolved = links.where("NOT is_answer AND names_answer IS NULL").select(
        "record_id", "named"
    )
    indirect = salted_join(
        unresolved,
        direct.withColumnRenamed("record_id", "named"),
        "named",
        "count",
        hot_keys,
    )
    return direct.union(
        indirect.where("capture_id IS NOT NULL").select("record_id", "capture_id")
    ).distinct()


def _assign_capture_parts(memberships: DataFrame, records_per_part: int) -> DataFrame:
    """Assign each record in the materialized `memberships` a capture `part`, or null if the capture is not split."""
    oversized = materialize(
        memberships.groupBy("capture_id")
        .count()
        .where(F.col("count") > records_per_part)
    )
    part = F.pmod(F.xxhash64("record_id"), F.ceil(F.col("count") / records_per_part))
    return lookup_join(memberships, oversized, "capture_id", "count").select(
        "record_id", "capture_id", part.alias("part")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original` to materialized captures: the `response` and `metadata` of the capture a revisit refers to.

    It is null for other captures and for revisits whose original is not in the input. Multi-part originals are merged.
    Other columns pass through, but an existing `original` column is replaced. Empty input produces no rows.
    """
    packed = captures.select(F.struct("*").alias("row"), F.col("response.refers_to"))
    revisits = packed.where("refers_to IS NOT NULL")
    parts = captures.selectExpr("capture_id AS refers_to", "response", "metadata")
    metadata = F.sort_array(F.flatten(F.collect_list("metadata"))).alias("metadata")
    original = F.struct(F.min("response").alias("response"), metadata).alias("original")
    originals = (
        parts.join(revisits.groupBy("refers_to").count(), "refers_to")
        .groupBy("refers_to", "count")
        .agg(original)
    )
    resolved = salted_join(revisits, materialize(originals), "refers_to", "count")
    return unpack_row(
        resolved.unionByName(
            packed.where("refers_to IS NULL"), allowMissingColumns=True
        ),
        "original",
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of the field `name` in a capture's metadata records, or null."""
    lines = F.array_join(
        F.transform(metadata, lambda record: record["payload"].cast("string")), "\n"
    )
    return F.get(
        F.regexp_extract_all(lines, F.lit(rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)"), 1), 0
    )
