"""Repartition small tables across the cluster before operations with high fan-out.

Adaptive query execution sizes tasks by their input, so it would run a large expansion of a few rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.keys import SOURCE_KEY


def repartition_fully(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition into `spark.sql.shuffle.partitions` partitions, regardless of row count."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def skew_aware_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join `df` on all columns of `keys_df`, in a way that lets Spark split skewed keys."""
    # Deduplicating as a single struct keeps the keys from being treated as partitioned by the join key.
    # Spark then adds its own shuffle on both sides, which skew join optimization requires.
    distinct_keys_df = keys_df.selectExpr("struct(*) AS key").distinct().select("key.*")
    return df.join(distinct_keys_df, keys_df.columns, "left_semi").select(df.columns)


def build_dense_grid(
    df: DataFrame, axis_df: DataFrame, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Cross join `df` with `axis_df` within each scope, producing every cell of a table that includes zeros.

    The join key is salted, so the cells of a scope with n rows are generated by up to sqrt(n) tasks.
    """
    shard_counts_df = df.groupBy(*scope).agg(
        F.ceil(F.sqrt(F.count("*"))).alias("shards")
    )
    salted_df = df.join(shard_counts_df, list(scope)).withColumn(
        "shard", F.pmod(F.hash(*df.columns), "shards")
    )
    replicated_df = axis_df.join(shard_counts_df, list(scope)).withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    join_key = [*scope, "shard"]
    # Spark's size estimate ignores the replication, so without the hint it might broadcast a large axis.
    return (
        repartition_fully(salted_df, *join_key)
        .join(repartition_fully(replicated_df, *join_key).hint("merge"), join_key)
        .drop("shard", "shards")
    )
