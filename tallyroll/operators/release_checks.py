"""Data quality checks for submitted releases. Each returns one row per checked item, with a `passed` flag.

Each check reduces every file to a few measures map-side, so only those measures are shuffled.
Checks accept either raw files or the output of `measure_files`, so several checks can share a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from tallyroll.functions.csv_text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    get_cell,
    parse_integer_cell,
    parse_number_cell,
    split_cells,
)
from tallyroll.functions.expressions import typed_literal
from tallyroll.functions.text import is_full_match
from tallyroll.rules import MIN_CELL_SIZE, PERSONAL_TERMS
from tallyroll.sources.release_files import (
    AGGREGATE_FILES,
    CSV_FILES,
    FACT_FILE,
    JOB_FILE,
    OVERALL_FILE,
    REQUIRED_FILES,
    SUMMARY_FILE,
    UNIT_FILE,
    get_cell_by_name,
    explode_table_rows,
    with_lines,
)
from tallyroll.sources.summaries import get_declared_total, with_summary

COUNT_COLUMN = "total_processos"
RATE_COLUMN = "taxa_deferimento"
PSEUDONYM_PATTERN = "[0-9a-f]{16}"

# Required columns per table, mapped to the regex their values must match; None allows any text.
EXPECTED_COLUMNS = {
    FACT_FILE: {
        "id_anonimo": PSEUDONYM_PATTERN,
        "campus": None,
        "tipo_campus": None,
        "cargo": None,
        "classe_cargo": None,
        "nivel_pretendido": None,
        "nivel_reconhecido": None,
        "status": None,
    },
    UNIT_FILE: {
        "campus": None,
        "tipo_campus": None,
        "total_ativos": INTEGER_PATTERN,
        "total_processos": INTEGER_PATTERN,
        "taxa_adesao_pct": NUMBER_PATTERN,
        "participacao_pct": NUMBER_PATTERN,
    },
    JOB_FILE: {
        "cargo": None,
        "classe_cargo": None,
        "nivel_pretendido": None,
        "nivel_reconhecido": None,
        "total_processos": INTEGER_PATTERN,
    },
    OVERALL_FILE: {"total_processos": INTEGER_PATTERN},
}

# Release validation verdicts.
PASSED = "APROVADO"
FAILED = "REPROVADO"

# The checks run by `content_report` and the measures they require.
CONTENT_CHECKS = ("privacy", "totals", "rates", "summary")
CONTENT_MEASURES = ("columns", "rows", "total", "rates")


def _count_rows(predicate: Callable[[Column], Column], is_applicable: Column) -> Column:
    """Count the rows whose cells satisfy `predicate`. Skip parsing and return 0 unless `is_applicable`."""
    matching_rows = F.filter(F.transform("lines", split_cells), predicate)
    return (
        F.when(is_applicable, F.array_size(matching_rows)).otherwise(0).cast("bigint")
    )


def _has_column(name: str | Column, file_names: Sequence[str]) -> Column:
    return F.col("file_name").isin(*file_names) & F.array_contains("header", name)


def _size_bytes() -> Column:
    return F.expr("CAST(coalesce(octet_length(content), 0) AS BIGINT)")


def _rows() -> Column:
    return F.expr("CAST(array_size(lines) AS BIGINT)")


def _declared_total() -> Column:
    """Return the record count declared by a file, or null if any of its counts is not an integer."""
    counts = F.array_compact(
        F.transform(
            "lines", lambda line: get_cell_by_name(COUNT_COLUMN, split_cells(line))
        )
    )
    total = F.aggregate(
        counts,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, parse_integer_cell(x)),
    )
    return F.when(_has_column(COUNT_COLUMN, AGGREGATE_FILES), total).otherwise(
        get_declared_total()
    )


def _rate_stats() -> Column:
    def parse_rate(cells: Column) -> Column:
        return parse_number_cell(get_cell_by_name(RATE_COLUMN, cells))

    has_rate_column = _has_column(RATE_COLUMN, AGGREGATE_FILES)
    return F.struct(
        _count_rows(lambda cells: parse_rate(cells).isNotNull(), has_rate_column).alias(
            "checked"
        ),
        _count_rows(
            lambda cells: ~parse_rate(cells).between(0, 100), has_rate_column
        ).alias("violations"),
    )


def _small_cell_stats() -> Column:
    def is_below_threshold(cells: Column) -> Column:
        return parse_number_cell(get_cell_by_name(COUNT_COLUMN, cells)) < MIN_CELL_SIZE

    def is_violation(cells: Column) -> Column:
        label_column = F.when(F.col("file_name") == UNIT_FILE, "campus").otherwise(
            "cargo"
        )
        label = F.coalesce(get_cell_by_name(label_column, cells), F.lit(""))
        is_grouped = label.contains("Outros") | F.lower(label).contains("agrupados")
        return is_below_threshold(cells) & ~is_grouped

    has_count_column = _has_column(COUNT_COLUMN, (UNIT_FILE, JOB_FILE))
    return F.struct(
        _count_rows(is_below_threshold, has_count_column).alias("small_cells"),
        _count_rows(is_violation, has_count_column).alias("violations"),
    )


def _column_stats() -> Column:
    pii_terms = typed_literal(PERSONAL_TERMS, "array<string>")

    def profile_column(name: Column, index: Column) -> Column:
        matched_terms = F.array_join(
            F.filter(pii_terms, lambda term: F.contains(F.lower(name), term)), ","
        )
        return F.struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            matched_terms.alias("terms"),
            (matched_terms == "").alias("passed"),
            _count_rows(
                lambda cells: get_cell(cells, index).isNotNull(), matched_terms != ""
            ).alias("exposed"),
        )

    return F.transform("header", profile_column)


def _expected_columns() -> Column:
    return typed_literal(EXPECTED_COLUMNS, "map<string, map<string, string>>")[
        F.col("file_name")
    ]


def _count_invalid_values() -> Column:
    """Count the values that do not match each expected column's pattern; null if the column is missing."""

    def count_invalid(name: Column, pattern: Column) -> Column:
        count = _count_rows(
            lambda cells: ~is_full_match(get_cell_by_name(name, cells), pattern),
            pattern.isNotNull(),
        )
        return F.when(F.array_contains("header", name), count)

    return F.transform_values(_expected_columns(), count_invalid)


MEASURES = {
    "size_bytes": _size_bytes,
    "rows": _rows,
    "total": _declared_total,
    "rates": _rate_stats,
    "small_cells": _small_cell_stats,
    "columns": _column_stats,
    "bad_values": _count_invalid_values,
}


def measure_files(files_df: DataFrame, *measures: str) -> DataFrame:
    """Return one row per file, or per chunk of a large file, with the requested `MEASURES` instead of its content."""
    if "content" in files_df.columns:
        files_df = with_lines(
            with_summary(files_df) if "total" in measures else files_df
        )
        files_df = files_df.withColumns({name: MEASURES[name]() for name in measures})
    return files_df.select("release_id", "file_name", *measures)


def _per_expected_file(measures_df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Return one row per release and expected file. `files` maps these files and the fact file to their measures."""

    def sum_chunks(value: Column, data_type: DataType, file_name: str) -> Column:
        """Sum counts across a file's chunks. A count that is null in any chunk is null in the result."""
        if isinstance(data_type, StructType):
            return F.struct(
                *(
                    sum_chunks(value[field.name], field.dataType, file_name).alias(
                        field.name
                    )
                    for field in data_type
                )
            )
        if isinstance(data_type, MapType):
            column_names = list(EXPECTED_COLUMNS[file_name])
            counts = (
                sum_chunks(value[name], data_type.valueType, file_name)
                for name in column_names
            )
            return F.map_from_arrays(F.lit(column_names), F.array(*counts))
        is_target_file = F.col("file_name") == file_name
        return F.when(
            ~F.bool_or(is_target_file & value.isNull()),
            F.sum(F.when(is_target_file, value)),
        )

    nested_df = measures_df.select(
        "release_id", "file_name", F.struct(*measures_df.columns[2:]).alias("measures")
    )
    file_keys = list(dict.fromkeys([FACT_FILE, *file_names]))
    sums = (
        sum_chunks(F.col("measures"), nested_df.schema["measures"].dataType, name)
        for name in file_keys
    )
    releases_df = nested_df.groupBy("release_id").agg(
        F.map_from_arrays(F.lit(file_keys), F.array(*sums)).alias("files")
    )
    return releases_df.withColumn("file_name", F.explode(F.lit(list(file_names))))


def check_required_files(files_df: DataFrame) -> DataFrame:
    """Report each of the five required files as 'present', 'empty' or 'missing'."""
    sizes_df = _per_expected_file(
        measure_files(files_df, "size_bytes"), REQUIRED_FILES
    ).selectExpr("release_id", "file_name", "files[file_name].size_bytes AS size_bytes")
    state_sql = "CASE WHEN size_bytes > 0 THEN 'present' WHEN size_bytes = 0 THEN 'empty' ELSE 'missing' END"
    return sizes_df.selectExpr(
        "*", f"{state_sql} AS state", "coalesce(size_bytes > 0, false) AS passed"
    )


def check_personal_columns(files_df: DataFrame) -> DataFrame:
    """Check each published column name for PII `terms` and count the values `exposed` by matching columns."""
    columns_df = measure_files(files_df, "columns").select(
        "release_id", "file_name", F.inline_outer("columns")
    )
    grouped_columns = columns_df.where("column_no IS NOT NULL").groupBy(
        *columns_df.drop("exposed").columns
    )
    return grouped_columns.agg(F.sum("exposed").alias("exposed"))


def check_totals(files_df: DataFrame) -> DataFrame:
    """Reconcile the aggregate and summary totals with the fact table's row count. A null total fails."""
    expected_files = (*AGGREGATE_FILES, SUMMARY_FILE)
    totals_df = _per_expected_file(
        measure_files(files_df, "rows", "total"), expected_files
    ).selectExpr(
        "release_id",
        "file_name",
        "files[file_name].total AS observed",
        f"files['{FACT_FILE}'].rows AS expected",
    )
    return totals_df.withColumn(
        "passed", F.expr("coalesce(observed = expected, false)")
    )


def _check_violations(
    files_df: DataFrame, measure: str, checked_field: str, file_names: Sequence[str]
) -> DataFrame:
    counts_df = _per_expected_file(
        measure_files(files_df, measure), file_names
    ).selectExpr(
        "release_id",
        "file_name",
        *(
            f"coalesce(files[file_name].{measure}.{field}, 0) AS {field}"
            for field in (checked_field, "violations")
        ),
    )
    return counts_df.withColumn("passed", F.expr("violations = 0"))


def check_rate_range(files_df: DataFrame) -> DataFrame:
    """Check that approval rates are between 0 and 100. Adoption rates may exceed 100 and are not checked."""
    return _check_violations(files_df, "rates", "checked", AGGREGATE_FILES)


def check_small_cells(files_df: DataFrame) -> DataFrame:
    """Flag counts below five, including zero, in the unit and job tables. Grouped rows are exempt."""
    return _check_violations(
        files_df, "small_cells", "small_cells", (UNIT_FILE, JOB_FILE)
    )


def check_release_schema(files_df: DataFrame) -> DataFrame:
    """Check that each expected column exists and its values are valid. Nulls and extra columns are allowed."""
    tables_df = _per_expected_file(measure_files(files_df, "bad_values"), CSV_FILES)
    columns_df = tables_df.withColumn(
        "column_name", F.explode(F.map_keys(_expected_columns()))
    )
    return columns_df.withColumn(
        "bad", F.expr("files[file_name].bad_values[column_name]")
    ).selectExpr(
        "release_id",
        "file_name",
        "column_name",
        "bad IS NOT NULL AS present",
        "coalesce(bad, 0) AS bad_values",
        "bad <=> 0 AS passed",
    )


def reconcile_unit_cells(files_df: DataFrame) -> DataFrame:
    """Return the units whose published count differs from their row count in the fact table.

    Matching grand totals can hide these errors. Only releases that have both tables are checked.
    """
    is_fact = F.col("file_name") == FACT_FILE
    published_count = F.when(
        ~is_fact, parse_integer_cell(get_cell_by_name(COUNT_COLUMN))
    )
    units_df = (
        explode_table_rows(files_df, FACT_FILE, UNIT_FILE)
        .groupBy(
            "release_id",
            F.coalesce(get_cell_by_name("campus"), F.lit("")).alias("unit"),
        )
        .agg(
            F.coalesce(F.sum(published_count), F.lit(0)).alias("published"),
            F.count_if(is_fact).alias("recounted"),
        )
    )
    tables_df = files_df.where(
        F.col("file_name").isin(FACT_FILE, UNIT_FILE) & (F.col("content") != "")
    )
    presence_df = tables_df.groupBy("release_id").agg(
        (F.min(is_fact) != F.max(is_fact)).alias("has_both")
    )
    mismatches_df = units_df.withColumn(
        "difference", F.expr("published - recounted")
    ).where("difference != 0")
    return mismatches_df.join(presence_df.where("has_both"), "release_id", "left_semi")


def _to_report_rows(
    results_df: DataFrame, check_name_sql: str, *detail_columns: str
) -> DataFrame:
    """Convert check results to the common report schema; `check_name_sql` is a SQL expression for the check name."""
    detail_sql = f"to_json(struct({', '.join(detail_columns)})) AS detail"
    return results_df.selectExpr(
        "release_id", f"{check_name_sql} AS check", "file_name", detail_sql, "passed"
    )


def presence_report(files_df: DataFrame) -> DataFrame:
    """Run the first validation stage (file presence), returning `check`, `file_name`, `detail` and `passed`."""
    return _to_report_rows(check_required_files(files_df), "'files'", "state")


def content_report(files_df: DataFrame) -> DataFrame:
    """Run the second validation stage (file content), intended for releases that have all required files."""
    check_name_sql = f"IF(file_name = '{SUMMARY_FILE}', 'summary', 'totals')"
    reports = (
        _to_report_rows(
            check_personal_columns(files_df),
            "'privacy'",
            "column_name",
            "terms",
            "exposed",
        ),
        _to_report_rows(check_totals(files_df), check_name_sql, "observed", "expected"),
        _to_report_rows(check_rate_range(files_df), "'rates'", "checked", "violations"),
    )
    return reduce(DataFrame.union, reports)


def fact_schema_report(files_df: DataFrame) -> DataFrame:
    """Report whether the fact table can be loaded into a shared table, using the common report schema."""
    columns_df = check_release_schema(files_df).where(F.col("file_name") == FACT_FILE)
    return _to_report_rows(
        columns_df, "'schema'", "column_name", "present", "bad_values"
    )


def release_verdicts(report_df: DataFrame) -> DataFrame:
    """Return one row per release with a flag per check and an overall verdict. Skipped checks are null."""

    def has_passed(check: str) -> Column:
        return F.expr(f"count_if(check = '{check}' AND NOT passed) = 0")

    return report_df.groupBy("release_id").agg(
        has_passed("files").alias("files_ok"),
        *(
            F.when(has_passed("files"), has_passed(check)).alias(f"{check}_ok")
            for check in CONTENT_CHECKS
        ),
        F.when(F.bool_and("passed"), PASSED).otherwise(FAILED).alias("verdict"),
    )
