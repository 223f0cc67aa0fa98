"""Clean each frequent text value once instead of once per row, using a broadcast lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Together these cap the broadcast lookup's keys at 10 MB, regardless of input size.
MAX_LOOKUP_ENTRIES = 50_000
MAX_LOOKUP_KEY_BYTES = 200


def with_cleaned_column(
    df: DataFrame,
    output_column: str,
    raw_column: str,
    clean_expr: Column,
    weight_sql: str = "1",
    lookup_size: int = MAX_LOOKUP_ENTRIES,
) -> DataFrame:
    """Compute `df.withColumn(output_column, clean_expr)` for an expensive expression that reads only `raw_column`.

    Free text is highly repetitive, so the most frequent values are cleaned once and broadcast. Lookup misses
    fall back to per-row evaluation. The result is exact, and the input rows are never shuffled.
    `weight_sql` is a SQL expression for the number of occurrences each row represents.
    """
    if df.isStreaming:
        return df.withColumn(output_column, clean_expr)
    lookup_df = (
        df.groupBy(raw_column)
        .agg(
            F.expr(
                f"sum(IF(octet_length({raw_column}) <= {MAX_LOOKUP_KEY_BYTES}, {weight_sql}, 0)) AS uses"
            )
        )
        .where("uses > 1")
        .orderBy(F.desc("uses"))
        .limit(lookup_size)
        .select(raw_column, clean_expr.alias(output_column))
    )
    return df.join(F.broadcast(lookup_df), raw_column, "left").withColumn(
        output_column, F.coalesce(output_column, clean_expr)
    )
