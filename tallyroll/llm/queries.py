"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.captures import (
    assemble_captures,
    get_metadata_field,
    resolve_revisits,
)
from tallyroll.llm.columns import in_fold, null_to_empty
from tallyroll.llm.decontamination import flag_contaminated
from tallyroll.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    get_original_pieces,
)
from tallyroll.llm.language_model import score_documents, train_language_model
from tallyroll.llm.line_cleaning import assess_documents
from tallyroll.llm.main_text import extract_main_text, learn_templates
from tallyroll.llm.mixing import MixConfig, allocate_copies, cyclic_weights
from tallyroll.llm.near_duplicates import find_near_duplicates
from tallyroll.llm.personal_data import find_personal_data, fit_detector
from tallyroll.llm.personal_kinds import VERIFIABLE_KINDS
from tallyroll.llm.piece_table import with_sha256
from tallyroll.llm.quality_classifier import score_quality, train_quality_model
from tallyroll.llm.secret_ledger import GENERIC_RULES, SecretLedger
from tallyroll.llm.spans import format_spans
from tallyroll.llm.url_filter import UrlRule, classify_urls
from tallyroll.llm.warc import read_records, write_archives
from tallyroll.sources.tables import table_path
from tallyroll.storage.scratch import materialize, create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
}

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_MIX = MixConfig(cyclic_weights(5, 2, 1), volume=1.5, max_copies=2)
GOOD_QUALITY = 0.7

# DuckDB reference query for the expected output of `archived_pages`.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    ), stored AS (
        SELECT *,
            if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS id
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest, if(id IS NULL, 'response', 'revisit') AS record_type, id AS refers_to
    FROM stored
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored as `<name>.parquet` in `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to models trained on them."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the likelihood of each text under a language model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 0, 10)
    scores = score_documents(docs, train_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and select one to keep from each cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each text with a classifier trained on the labels of 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 2, 4)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = score_quality(docs, train_quality_model(docs, labels))
    predicted = (F.col("score") >= GOOD_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return the record metadata for each page."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    captures = resolve_revisits(
        materialize(assemble_captures(read_records(spark, archive_dir, payloads=False)))
    )
    resolved_response = F.coalesce("original.response", "response")
    return captures.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        get_metadata_field(F.col("metadata"), "page-id").cast("long").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        get_metadata_field(F.col("original.metadata"), "page-id")
        .cast("long")
        .alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. The counts and digest cover only validated (`proven`) spans."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_spans = find_personal_data(docs, fit_detector(docs))
    proven_spans = F.filter("spans", lambda span: span["proven"])
    return _build_span_report(
        docs_with_spans, proven_spans, [kind.name for kind in VERIFIABLE_KINDS]
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document the line rules remove, and whether the document is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    assessed = assess_documents(docs).drop("text", "clean_text")
    rules = assessed.schema["removed_lines"].dataType.names
    rule_counts = {f"n_{rule}_lines": F.col("removed_lines")[rule] for rule in rules}
    return assessed.withColumns(rule_counts).drop("removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the source mix."""
    return allocate_copies(read_table(spark, data_dir, "documents"), SOURCE_MIX)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document. The counts and digest cover only the generic rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_spans = SecretLedger(
        spark, f"{create_scratch_folder(spark)}/ledger"
    ).scan(docs)
    kinds = [rule.kind for rule in GENERIC_RULES]
    return _build_span_report(
        docs_with_spans, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_templates(pages)).drop("html")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fill-in-the-middle examples, hashing the output and the restored text for a round-trip check."""
    config = InfillingConfig()
    output = F.col("output")
    examples = fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), config
    )
    with_output_hash = with_sha256(
        examples,
        "output_sha256",
        F.col("pieces"),
        null_to_empty("text"),
        config.sentinel_buffer,
    )
    with_hashes = with_sha256(
        with_output_hash,
        "restored_sha256",
        get_original_pieces(output, F.col("form"), config),
        output,
    )
    return with_hashes.drop("text", "pieces", "output").withColumnRenamed(
        "n_units", "n"
    )


def _build_span_report(
    docs_with_spans: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return each document's per-kind counts and digest of `base_spans`, plus all its spans formatted as text."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return docs_with_spans.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
