"""Parse and format CSV text stored in a column.

Spark's CSV reader needs one schema for all files. Files from external publishers each have their own header,
so they are split into arrays of lines and cells here. Multiline cells are opt-in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.text import empty_to_null, is_full_match

INTEGER_PATTERN = r"-?[0-9]{1,12}"
NUMBER_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"
CELL_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# A cell is quoted only if it starts with a quote. Line breaks before the closing quote are part of the cell.
MULTILINE_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\n]*+'
MULTILINE_RECORD_PATTERN = f"{MULTILINE_CELL_PATTERN}(?:,{MULTILINE_CELL_PATTERN})*+"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, dropping empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_records(text: Column) -> Column:
    """Split text like `split_lines`, but preserve line breaks inside quoted cells."""
    records = F.regexp_extract_all(text, F.lit(MULTILINE_RECORD_PATTERN + r"\n?"), 0)
    return F.array_remove(
        F.transform(records, lambda record: F.regexp_replace(record, r"\r?\n\z", "")),
        "",
    )


def split_cells(line: Column) -> Column:
    """Split a line into cells, removing enclosing quotes and unescaping doubled quotes."""

    def unquote(cell: Column) -> Column:
        inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
        return F.when(
            cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CELL_AND_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def join_cells(values: Iterable[Column], multiline: bool = False) -> Column:
    """Format values as a CSV record. Nulls become empty cells; line breaks become spaces unless `multiline` is set."""

    def format_cell(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        escaped = F.replace(
            text if multiline else F.translate(text, "\r\n", "  "),
            F.lit('"'),
            F.lit('""'),
        )
        return F.when(
            text.rlike('[",\r\n]'), F.format_string('"%s"', escaped)
        ).otherwise(text)

    return F.concat_ws(",", *map(format_cell, values))


def get_cell(cells: Column, index: Column) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or the index is out of range."""
    return empty_to_null(F.get(cells, index))


def find_column_index(header: Column, name: str | Column) -> Column:
    """Return the zero-based index of the first column that exactly matches `name`, or -1 if there is none."""
    return F.array_position(header, name).cast("int") - 1


def parse_integer_cell(cell: Column) -> Column:
    """Parse a cell as a bigint, returning null unless it is a plain integer."""
    return F.when(is_full_match(cell, INTEGER_PATTERN), cell.try_cast("bigint"))


def parse_number_cell(cell: Column) -> Column:
    """Parse a cell as a double, returning null unless it is a plain integer or decimal."""
    return F.when(is_full_match(cell, NUMBER_PATTERN), cell.try_cast("double"))
