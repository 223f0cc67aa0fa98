"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from collections import Counter
from datetime import UTC, datetime

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from tallyroll.queries.duckdb_sql import load_duckdb_sql
from tallyroll.sources.tables import SCHEMAS, table_path


def run_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table()


def expected_rows(data_dir, query_name):
    """Run one of the library's DuckDB queries and return its rows as dicts."""
    return run_duckdb(data_dir, load_duckdb_sql(query_name)).to_pylist()


def comparable(value):
    if isinstance(value, float):
        return round(value + 1e-11, 8)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple((key, comparable(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def column_types(table):
    return from_arrow_schema(table.schema).simpleString()


def assert_matches_sql(df, data_dir, query_name):
    actual = df.toArrow()
    expected = run_duckdb(data_dir, load_duckdb_sql(query_name))
    assert column_types(actual) == column_types(
        expected
    ), f"{column_types(actual)} != {column_types(expected)}"
    actual_counts, expected_counts = (
        Counter(map(comparable, table.to_pylist())) for table in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not (
        extra or missing
    ), f"{query_name}: surplus {list(extra)[:3]}, missing {list(missing)[:3]}"


def rows(df, *columns):
    """Collect a DataFrame, or the given columns, as a multiset of tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(
        zip(
            *(map(comparable, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def row_multiset(*expected):
    return Counter(map(comparable, expected))
