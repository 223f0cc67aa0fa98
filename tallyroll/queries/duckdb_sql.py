"""DuckDB reference SQL for the named queries, written independently of the Spark code.

`sql/<name>.sql` implements the query of that name, and `sql/parts` holds shared subqueries. In any of these files,
`{{name}}` expands to another file's SQL as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_FOLDER = files("tallyroll.queries") / "sql"


def has_duckdb_sql(name: str) -> bool:
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_duckdb_sql(name: str) -> str:
    """Load a SQL statement and recursively expand its includes. It expects views named after the input tables."""
    folder = SQL_FOLDER if has_duckdb_sql(name) else SQL_FOLDER / "parts"
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", template
    )
