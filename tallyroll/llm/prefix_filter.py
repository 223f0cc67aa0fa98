"""Prefix filtering (Xiao et al., 2008): group texts by their rarest shingles without missing any similar pair.

Shingles are sorted by ascending document frequency. The first shingle that two similar texts share must be followed by
the rest of their intersection, so it falls in the prefix of both. Boilerplate shared by the texts sorts last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.joins import lookup_join
from tallyroll.llm.words import build_shingle_sets, slice_batches
from tallyroll.storage.scratch import materialize


def build_prefix_groups(
    candidates: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Assign texts to candidate groups, returning rows of `group`, `member` and `may_be_smaller`.

    `candidates` must be materialized, with columns `member`, `n_shingles`, `text` and `is_open`. Every similar pair
    with an `is_open` member shares a group in which its smaller text is flagged `may_be_smaller`. Groups are keyed by
    their smallest text, which merges the groups that different shingles produce for the same near-duplicates.
    """
    shared = materialize(
        _find_shared_shingles(candidates, shingle_size).join(
            candidates.drop("text").hint("merge"), "member"
        )
    )
    size = F.col("n_shingles")
    remaining = F.col("left")

    def can_meet_threshold(other_size: Column) -> Column:
        return (100 + threshold_pct) * remaining >= threshold_pct * (size + other_size)

    prefix_length = F.greatest(
        F.size("shingles") - F.ceil(threshold_pct * size / 100) + 1, F.lit(0)
    ).cast("int")
    exploded = shared.select(
        "*",
        F.posexplode(F.slice("shingles", 1, prefix_length)).alias(
            "position", "shingle"
        ),
    )
    prefixes = exploded.selectExpr(
        "member",
        "n_shingles",
        "is_open",
        "shingle",
        "size(shingles) - position AS left",
    )
    buckets = prefixes.groupBy("shingle").agg(
        F.min(F.when(can_meet_threshold(size), F.struct(size, "member"))).alias(
            "smallest"
        ),
        F.bool_or("is_open").alias("is_sought"),
        F.count("*").alias("size"),
    )
    eligible_buckets = materialize(
        buckets.where("size > 1 AND is_sought AND smallest IS NOT NULL")
    )
    # Frequent shingles still need salting even if their bucket was filtered out.
    matched = lookup_join(prefixes, eligible_buckets, "shingle", "size", buckets).where(
        can_meet_threshold(F.col("smallest.n_shingles"))
    )
    group_id = F.col("smallest.member")
    groups_by_member = matched.groupBy("member").agg(
        F.collect_set(group_id).alias("groups"),
        F.collect_set(F.when(can_meet_threshold(size), group_id)).alias("as_smaller"),
    )
    groups = groups_by_member.withColumn("group", F.explode("groups"))
    return groups.selectExpr(
        "group", "member", "array_contains(as_smaller, group) AS may_be_smaller"
    )


def _find_shared_shingles(candidates: DataFrame, shingle_size: int) -> DataFrame:
    """Return each `member` with the `shingles` it shares with any other member, rarest first."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], shingle_size)
            pairs = pa.table(
                {
                    "shingle": sets.values.view(np.int64),
                    "member": batch["member"].take(sets.row_numbers()),
                }
            )
            posting_lists = pairs.group_by("shingle", use_threads=False).aggregate(
                [("member", "list")]
            )
            yield from posting_lists.select(["shingle", "member_list"]).to_batches()

    postings = materialize(
        candidates.select("member", "text").mapInArrow(
            build_postings, "shingle long, member_list array<long>"
        )
    )
    counts = postings.groupBy("shingle").agg(
        F.sum(F.size("member_list")).alias("n"), F.count("*").alias("lists")
    )
    shared_postings = lookup_join(
        postings, materialize(counts.where("n > 1")), "shingle", "lists"
    ).where("n > 1")
    exploded = shared_postings.select(
        F.explode("member_list").alias("member"),
        F.struct("n", "shingle").alias("ranked"),
    )
    return exploded.groupBy("member").agg(
        F.sort_array(F.collect_list("ranked"))["shingle"].alias("shingles")
    )
