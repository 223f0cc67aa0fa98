"""Schemas and readers for the six input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The current snapshot of every source, one nested record per row. Contains PII.
    "applications": """
        id bigint, source_id bigint,
        identificacao struct<nome:string, siape:string, lotacao:string, cargo:string>,
        requerimento struct<nivel_rsc_pretendido:string>,
        processo_anterior_id bigint,
        memorial struct<introducao:string, requisitos:string>,
        conclusao struct<texto:string, resumo:string>,
        documentos array<struct<descricao:string>>
    """,
    # Eligible staff, one person per row.
    "roster": "id_anonimo bigint, source_id bigint, cargo string, campus string",
    # Event log of application statuses.
    "case_events": """
        event_id bigint, source_id bigint, application_id bigint, status string, nivel_reconhecido string,
        happened_at timestamp, recorded_at timestamp
    """,
    # One row per attempt to fetch a page of a source's listing.
    "api_pages": """
        fetch_id bigint, source_id bigint, run_at timestamp, page_no int, url string, http_status int,
        fetched_at timestamp, landed_at timestamp, body string
    """,
    # Full snapshots that sources deliver as files.
    "raw_files": "file_id bigint, source_id bigint, file_name string, modified_at timestamp, content string",
    # Finished releases submitted by external publishers.
    "release_files": "release_id bigint, file_name string, content string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at `path` using the schema of `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `<data_dir>/<table_name>.parquet`."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def stream_table(
    spark: SparkSession, landing_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `landing_dir` using the schema of `table_name`, up to `max_files` per micro-batch."""
    options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(landing_dir)
    )
