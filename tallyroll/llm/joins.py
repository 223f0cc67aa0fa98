"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.columns import row_hash

BROADCAST_ROWS = 200_000
# Only the most frequent keys are salted. Any key past this limit holds at most 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table with bounded row size can be broadcast. The count reads only file footers."""
    return table.count() <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table with bounded row size is small, otherwise a sort-merge join."""
    return F.broadcast(table) if is_broadcastable(table) else table.hint("merge")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    uses: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a materialized `table` with one row per `key`, whose `uses` column is that key's frequency in `rows`.

    The n rows of a hot key are spread across sqrt(n) salts, and its row in `table` is replicated for each salt.
    If `counts` supplies the keys and their `uses` instead, `table` may have any number of rows per key.
    """
    hot_keys = (
        (counts or table)
        .where(F.col(uses) > 1)
        .orderBy(F.desc(uses), key)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select(key, F.floor(F.sqrt(uses)).alias("salts"))
    )
    n_salts = F.coalesce("salts", F.lit(1))
    salted_rows = rows.join(salt_counts, key, "left").withColumn(
        "salt", F.pmod(row_hash(rows), n_salts)
    )
    replicated_table = table.join(salt_counts, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_rows.drop("salts")
        .join(replicated_table.drop("salts").hint("merge"), [key, "salt"], "left")
        .drop("salt")
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    uses: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Like `salted_join`, but broadcast a small `table` to avoid the shuffle. Its row size must be bounded."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, "left")
    return salted_join(rows, table, key, uses, counts)
