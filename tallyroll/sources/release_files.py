"""Parse the CSV tables of releases submitted by external publishers, using each table's own header.

A large table may be split across several rows, each with the header and its row offset in `rows_before`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.csv_text import (
    get_cell,
    parse_number_cell,
    find_column_index,
    split_cells,
    split_lines,
    split_records,
)

# The five files of a release.
FACT_FILE = "fato_anonimo.csv"
UNIT_FILE = "agg_campus_mes.csv"
JOB_FILE = "agg_cargo_nivel.csv"
OVERALL_FILE = "agg_institucional_mes.csv"
SUMMARY_FILE = "agg_summary.json"

AGGREGATE_FILES = (UNIT_FILE, JOB_FILE, OVERALL_FILE)
CSV_FILES = (FACT_FILE, *AGGREGATE_FILES)
REQUIRED_FILES = (*CSV_FILES, SUMMARY_FILE)


def allow_line_breaks(files_df: DataFrame) -> DataFrame:
    """Flag files as multiline so that all readers and checks allow line breaks in quoted cells."""
    return files_df.withColumn("multiline", F.lit(True))


def with_lines(files_df: DataFrame) -> DataFrame:
    """Split `content` into `header` cells and data `lines`. Both are null for files that are not CSV tables."""
    csv_content = F.when(F.col("file_name").isin(*CSV_FILES), F.col("content"))
    split_fn = split_records if "multiline" in files_df.columns else split_lines
    return files_df.withColumn("lines", split_fn(csv_content)).withColumns(
        {
            "header": split_cells(F.get("lines", 0)),
            "lines": F.expr(
                "IF(array_size(lines) > 0, slice(lines, 2, array_size(lines)), NULL)"
            ),
        }
    )


def explode_table_rows(files_df: DataFrame, *file_names: str) -> DataFrame:
    """Explode the named tables into one row per data line, with a 1-based `row_no`, `cells` and `header`."""
    tables_df = with_lines(files_df.where(F.col("file_name").isin(*file_names)))
    passthrough_cols = ("release_id", "file_name", "header")
    row_offset = F.col("rows_before") if "rows_before" in files_df.columns else F.lit(0)
    lines_df = tables_df.select(
        *passthrough_cols,
        row_offset.alias("rows_before"),
        F.posexplode_outer("lines").alias("index", "line"),
    )
    return lines_df.where("index IS NOT NULL").select(
        *passthrough_cols,
        F.expr("rows_before + index + 1L AS row_no"),
        split_cells(F.col("line")).alias("cells"),
    )


def get_cell_by_name(column_name: str | Column, cells: Column | None = None) -> Column:
    """Return the cell in the first column with this name, or null if the cell is empty or the column is missing."""
    return get_cell(
        F.col("cells") if cells is None else cells,
        find_column_index(F.col("header"), column_name),
    )


def read_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot all four tables to long format, with one row per data row and header column."""
    exploded_df = explode_table_rows(files_df, *CSV_FILES).select(
        "*", F.posexplode_outer("header").alias("index", "name")
    )
    cells_df = exploded_df.where("index IS NOT NULL").select(
        "release_id",
        "file_name",
        "row_no",
        F.expr("index + 1 AS column_no"),
        F.col("name").alias("column_name"),
        get_cell(F.col("cells"), F.col("index")).alias("cell"),
    )
    return cells_df.withColumn("number", parse_number_cell(F.col("cell")))
