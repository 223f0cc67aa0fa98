"""Build a training mix from raw documents: clean, deduplicate, decontaminate, mask PII, and mix sources.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages operate on full
texts, accept nulls in any column, pass through extra columns of any name, and return empty output for empty input.
Duplicate rows are treated identically, except that near-duplicate removal keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.llm.decontamination import drop_contaminated
from tallyroll.llm.line_cleaning import clean_documents
from tallyroll.llm.mixing import mix_documents
from tallyroll.llm.near_duplicates import drop_near_duplicates
from tallyroll.llm.personal_data import fit_detector, mask_personal_data
from tallyroll.llm.queries import SOURCE_MIX, read_table
from tallyroll.llm.secret_ledger import mask_secrets
from tallyroll.storage.scratch import create_scratch_folder, scratch_scope, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, too short, too repetitive or lose too much text."""
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id from each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item of five or more words. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with a detector fitted on these documents, then mask secrets. No rows are dropped."""
    return mask_secrets(mask_personal_data(docs, fit_detector(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, adding a `copy` number and dropping texts with no words."""
    return mix_documents(docs, SOURCE_MIX)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in `sf_dir`, materialising each stage as Parquet for the next."""
    scratch_dir = create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
