"""Cluster job titles that differ by typos, as candidates for new replacement rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators.graphs import connected_components
from tallyroll.operators.spreading import repartition_fully
from tallyroll.storage.scratch import materialize

# In shorter names, a one-character difference is more likely a different word than a typo.
MIN_NAME_LENGTH = 8


def build_one_edit_edges(names_df: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) that connect all `node`s whose `text` values are within edit distance 1.

    Each text is expanded into patterns by substituting or inserting one wildcard. Two texts share a pattern
    if and only if they are within one edit, so no pairwise comparison is needed. Texts sharing a pattern (at
    most one per character of the alphabet) are linked to their smallest node ID rather than to each other.
    Patterns are shuffled as 128-bit hashes, which keeps shuffle size linear in the length of the texts.
    """
    splits_df = names_df.selectExpr(
        "node", "text", "explode(sequence(0, 2 * length(text))) AS slot"
    ).selectExpr(
        "node",
        "substr(text, 1, CAST(slot DIV 2 AS INT)) AS head",
        "substr(text, CAST((slot + 1) DIV 2 AS INT) + 1) AS tail",
    )
    patterns_df = splits_df.selectExpr(
        "node", "xxhash64(1, head, tail) AS high", "xxhash64(2, tail, head) AS low"
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    return patterns_df.select(F.col("node").alias("a"), min_node.alias("b")).where(
        "a != b"
    )


def cluster_job_titles(
    cells_df: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return each job title's frequency (`uses`) and cluster: its connected component in the single-edit graph.

    The most frequent spelling in each cluster is proposed as the `canonical_job`.
    """
    frequencies_df = cells_df.groupBy("job").agg(
        F.expr("sum(records + population) AS uses")
    )
    jobs_df = materialize(
        frequencies_df.withColumn("node", F.monotonically_increasing_id())
    )
    names_df = jobs_df.selectExpr("node", "lower(job) AS text").where(
        F.length("text") >= min_length
    )
    members_df = jobs_df.join(
        connected_components(build_one_edit_edges(repartition_fully(names_df, "node"))),
        "node",
        "left",
    )
    members_df = materialize(
        members_df.selectExpr("job", "uses", "coalesce(leader, node) AS cluster")
    )
    clusters_df = members_df.groupBy("cluster").agg(
        F.expr("min(struct(-uses, job)).job AS canonical_job"),
        F.expr("count(*) AS cluster_size"),
    )
    return members_df.join(materialize(clusters_df), "cluster").drop("cluster")
