"""Publish each source's full fact table as a single downloadable CSV file, with a catalogue for verification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.keys import SOURCE_KEY
from tallyroll.operators.checks import require_empty, require_no_personal_columns
from tallyroll.operators.exchange import FACT_FIELDS
from tallyroll.operators.facts import build_fact
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources.folders import read_release_files
from tallyroll.sources.release_files import FACT_FILE, explode_table_rows
from tallyroll.storage.public import STAGED, PublicFolder, list_sources
from tallyroll.storage.scratch import materialize, scratch_scope
from tallyroll.storage.task_files import list_files
from tallyroll.storage.versions import replacing
from tallyroll.storage.whole_files import compute_checksums, write_sorted_csv

CATALOGUE_FILE = "catalogue.csv"
CATALOGUE_SCHEMA = """
    source_id bigint, path string, records bigint, multiline_records bigint, size_bytes bigint, crc32 bigint
"""


@scratch_scope()
def publish_fact_downloads(
    records: DataFrame,
    public: PublicFolder,
    salt: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish `<source_id>/fato_anonimo.csv` for each source in `records`, and return the accompanying catalogue.

    Labels are written verbatim, so a quoted field may span lines; the catalogue counts these `multiline_records`. If
    `salt` is omitted, a secret one is generated. Files are staged privately and replace existing ones only after all
    are read back and verified against the facts. This job owns the numbered folders and deletes those of other sources.
    """
    spark = records.sparkSession
    public.recover()
    output_columns = (
        F.col(column).alias(field) for field, column in FACT_FIELDS.items()
    )
    facts = materialize(
        build_fact(records, salt, rules).select(
            _fact_file_path("source_id").alias("file"), *output_columns
        )
    )
    require_no_personal_columns({FACT_FILE: facts})
    expected = materialize(
        facts.groupBy("file").agg(
            *_checksum_aggregates(F.lit(list(FACT_FIELDS)), F.array(*FACT_FIELDS))
        )
    )

    with replacing(spark, public.workspace) as version:
        staged = f"{version}/{STAGED}"
        write_sorted_csv(facts, expected, staged)
        actual = materialize(_measure_staged_files(spark, staged))
        require_empty(
            expected.join(actual, expected.columns, "left_anti"),
            f"files in {staged} differ from the facts",
        )
        catalogue = actual.withColumnRenamed("file", "path").select(
            StructType.fromDDL(CATALOGUE_SCHEMA).names
        )
        file_name = F.lit(CATALOGUE_FILE).alias("file")
        write_sorted_csv(
            catalogue.select(file_name, "*"),
            spark.range(0, 1, 1, 1).select(file_name),
            staged,
        )
    public.promote(
        version,
        list_sources(spark, public.path).join(actual, list(SOURCE_KEY), "left_anti"),
    )
    return spark.read.csv(
        f"{public.path}/{CATALOGUE_FILE}",
        CATALOGUE_SCHEMA,
        header=True,
        mode="FAILFAST",
    )


def _fact_file_path(source_column: str) -> Column:
    return F.concat_ws("/", source_column, F.lit(FACT_FILE))


def _checksum_aggregates(header: Column, cells: Column) -> list[Column]:
    """Return a count and checksum for comparing multisets of rows. Uses a sum, since duplicates cancel out under XOR."""
    return [
        F.count("*").alias("records"),
        F.sum(F.xxhash64(header, cells).cast("decimal(28, 0)")).alias("digest"),
    ]


def _measure_staged_files(spark: SparkSession, staged: str) -> DataFrame:
    """Read back the staged files and compute their row counts, sizes and checksums."""
    rows = explode_table_rows(
        read_release_files(spark, staged, multiline=True), FACT_FILE
    )
    is_multiline = F.array_join("cells", "").rlike(r"[\r\n]")
    row_stats = rows.groupBy(
        F.col("release_id").alias("source_id"),
        _fact_file_path("release_id").alias("file"),
    ).agg(
        *_checksum_aggregates(F.col("header"), F.col("cells")),
        F.count_if(is_multiline).alias("multiline_records"),
    )
    checksums = compute_checksums(list_files(spark, staged))
    file_stats = checksums.selectExpr(
        "substring_index(path, '/', -2) AS file", "size AS size_bytes", "crc32"
    )
    return row_stats.join(file_stats, "file")
