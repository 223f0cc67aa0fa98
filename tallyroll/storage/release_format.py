"""Release file format: four UTF-8 CSV tables and JSON Lines summaries, each stored as a folder of part files.

A release folder contains data for many sources. Every row starts with its scope columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tallyroll.functions.times import ISO_FORMAT
from tallyroll.keys import SOURCE_KEY

SCOPE_TYPES = {"source_id": "bigint", "run_at": "timestamp"}

_ADOPTION_METRICS_SCHEMA = "population bigint, records bigint, adoption_pct double"
_OVERALL_METRICS_SCHEMA = "records bigint, population bigint, coverage_pct double, remaining bigint, units bigint, jobs bigint"
DATASET_SCHEMAS = {
    "fact": """
        anon_id string, unit string, unit_type string, job string, job_class string, level string,
        level_granted string, status string
    """,
    "units": f"unit string, unit_type string, {_ADOPTION_METRICS_SCHEMA}, share_pct double, position bigint",
    "job_levels": """
        job string, job_class string, level string, level_granted string, records bigint, position bigint
    """,
    "overall": f"{_OVERALL_METRICS_SCHEMA}, jobs_existing bigint",
    "summary": f"""
        meta struct<collected_at string, generated_at string, {_OVERALL_METRICS_SCHEMA}, jobs_existing bigint>,
        class_adoption map<string, struct<{_ADOPTION_METRICS_SCHEMA}>>,
        levels map<string, bigint>,
        unit_types map<string, bigint>,
        job_classes map<string, bigint>,
        unit_ranking array<struct<unit string, unit_type string, {_ADOPTION_METRICS_SCHEMA}, share_pct double>>,
        unit_levels array<struct<unit string, counts map<string, bigint>>>,
        job_ranking array<struct<job string, job_class string, {_ADOPTION_METRICS_SCHEMA}, share_pct double>>,
        overall array<struct<{_OVERALL_METRICS_SCHEMA}>>
    """,
}

_COMMON_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": ISO_FORMAT,
    "timeZone": "UTC",
}
CSV_OPTIONS = {
    **_COMMON_OPTIONS,
    "header": True,
    "escape": '"',
    # The default is NUL, which would drop NUL characters from labels that contain quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Labels can contain line breaks.
    "multiLine": True,
    # Fail the read if a file's header does not match the declared schema.
    "enforceSchema": False,
}
JSON_OPTIONS = {**_COMMON_OPTIONS, "ignoreNullFields": False}

# Multiline CSV files are not splittable, so limit the size of each file.
ROWS_PER_FILE = 1_000_000


def _schema(dataset: str, scope: Sequence[str]) -> str:
    return ", ".join(
        [
            *(f"{column} {SCOPE_TYPES[column]}" for column in scope),
            DATASET_SCHEMAS[dataset],
        ]
    )


def _get_format_and_options(dataset: str) -> tuple[str, dict]:
    return ("json", JSON_OPTIONS) if dataset == "summary" else ("csv", CSV_OPTIONS)


def write_dataset(
    table: DataFrame, folder: str, dataset: str, scope: Sequence[str] = SOURCE_KEY
) -> None:
    """Write a dataset to a new release folder, keeping only the columns in its declared schema."""
    file_format, options = _get_format_and_options(dataset)
    output_df = table.selectExpr(
        *StructType.fromDDL(_schema(dataset, scope)).fieldNames()
    )
    output_df.write.save(
        f"{folder}/{dataset}", file_format, maxRecordsPerFile=ROWS_PER_FILE, **options
    )


def dataset_reader(
    spark: SparkSession, dataset: str, scope: Sequence[str] = SOURCE_KEY
) -> DataFrameReader:
    """Return a reader for the dataset's format and declared schema that fails on any malformed row."""
    file_format, options = _get_format_and_options(dataset)
    return (
        spark.read.format(file_format)
        .schema(_schema(dataset, scope))
        .options(mode="FAILFAST", **options)
    )


def restore_empty_strings(table: DataFrame) -> DataFrame:
    """Replace null strings with empty ones. Spark reads empty CSV cells as null, but release labels are never null."""
    return table.fillna("")


def read_dataset(
    spark: SparkSession, folder: str, dataset: str, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Read a dataset from a release folder, exactly as it was written."""
    return restore_empty_strings(
        dataset_reader(spark, dataset, scope).load(f"{folder}/{dataset}")
    )
