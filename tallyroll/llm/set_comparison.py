"""Find the exact connected components of each group's texts by shingle similarity, using tiles of bounded size.

Each tile emits a spanning forest instead of every similar pair. A large group is split into blocks, and each block is
first compared with one anchor block. Texts connected to the anchor's largest component need no further comparison
with each other, so a large cluster of near-duplicates takes linear time. The remaining texts are unresolved ("open").
If they fit in one block, that block is compared with the whole group. Otherwise, as with pages generated from one
template, an exact prefix filter splits the group into candidate groups and the same steps are applied to those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.joins import broadcast_if_small, lookup_join
from tallyroll.llm.prefix_filter import build_prefix_groups
from tallyroll.llm.words import distinct, factorize_shingles, split_words
from tallyroll.storage.scratch import materialize

BLOCK_TEXTS = 128
SHINGLES_PER_BLOCK = 400_000
MATRIX_COLUMNS = 16_384
PASSTHROUGH_COLUMNS = ("group", "member", "n_shingles", "may_be_smaller")
COMPARISON_SCHEMA = "group long, member long, n_shingles long, may_be_smaller boolean, leader long, text string"


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with its lowest reachable row index. `adjacency` must be symmetric with a true diagonal."""
    labels = adjacency.argmax(axis=1)
    while labels.any():
        new_labels = labels[np.where(adjacency, labels, len(labels)).min(axis=1)]
        if (new_labels == labels).all():
            break
        labels = new_labels
    return labels


def build_adjacency_matrix(
    texts: pa.Array, width: int, threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose full shingle sets have Jaccard similarity >= `threshold_pct`."""
    _, words = split_words(pc.ascii_lower(texts))
    shingle_sets = distinct(factorize_shingles(words, width))
    is_shared = np.bincount(shingle_sets.values) > 1
    shared = shingle_sets.where(is_shared[shingle_sets.values])
    rows = shared.row_numbers()
    columns = (np.cumsum(is_shared) - 1)[shared.values]
    n_columns = is_shared.sum()
    overlap = np.zeros((len(texts), len(texts)))
    for start in range(0, n_columns, MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(texts), min(MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, shingle_sets.lengths)
    return 100 * overlap >= threshold_pct * (
        shingle_sets.lengths[:, None] + shingle_sets.lengths - overlap
    )


def find_spanning_edges(
    members: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return edges (`a`, `b`) that span the components formed by each group's similar pairs, with no false positives.

    `members` must be materialized, with columns `group`, `member`, `n_shingles` and a `text` of at least one word.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("member")
        adjacency = build_adjacency_matrix(
            tile["text"].combine_chunks(), width, threshold_pct
        )
        labels = label_connected_components(adjacency)
        in_anchor_component = np.zeros(len(tile), bool)
        if len(anchors := np.flatnonzero(tile["is_anchor"].to_numpy())):
            largest_component = np.bincount(
                label_connected_components(adjacency[np.ix_(anchors, anchors)])
            ).argmax()
            in_anchor_component = labels == labels[anchors[largest_component]]
        is_unresolved = tile["is_judged"].to_numpy() & ~in_anchor_component
        # Keep the text only for unresolved members, which need further comparisons.
        results = {
            "leader": tile["member"].take(labels),
            "text": pc.if_else(is_unresolved, tile["text"], None),
        }
        return pa.table({name: tile[name] for name in PASSTHROUGH_COLUMNS} | results)

    def compare_all_tiles(
        tiles: DataFrame, is_anchor: Column, is_evaluated: Column
    ) -> DataFrame:
        by_tile = tiles.withColumns(
            {"is_anchor": is_anchor, "is_judged": is_evaluated}
        ).groupBy("group", "tile")
        return by_tile.applyInArrow(compare_tile, COMPARISON_SCHEMA)

    def compare_with_anchors(group_members: DataFrame) -> DataFrame:
        block, n_blocks = F.col("block"), F.col("blocks")
        assigned = _assign_blocks(
            group_members, materialize(_count_blocks_per_group(group_members))
        )
        tiles = assigned.withColumn(
            "tile",
            F.explode(
                F.when(block == 0, _index_range(n_blocks)).otherwise(F.array(block))
            ),
        )
        return materialize(
            compare_all_tiles(
                tiles, block == 0, (n_blocks > 1) & (F.col("tile") == block)
            )
        )

    members = members.withColumn("may_be_smaller", F.lit(True))
    edges = compare_with_anchors(members)
    unresolved = edges.where("text IS NOT NULL")
    if not unresolved.isEmpty():
        large_groups = broadcast_if_small(
            materialize(
                _count_blocks_per_group(unresolved).where("blocks > 1").select("group")
            )
        )
        searches = [(unresolved.join(large_groups, "group", "left_anti"), members)]
        if not large_groups.isEmpty():
            candidates = materialize(
                _get_distinct_members(members, unresolved, large_groups)
            )
            regrouped = materialize(
                build_prefix_groups(candidates, width, threshold_pct).join(
                    candidates.hint("merge"), "member"
                )
            )
            prefix_edges = compare_with_anchors(regrouped)
            may_be_smaller = F.col("may_be_smaller")
            edges = edges.union(prefix_edges)
            remaining = prefix_edges.where("text IS NOT NULL")
            searches += [
                (remaining.where(may_be_smaller), regrouped),
                (remaining.where(~may_be_smaller), regrouped.where(may_be_smaller)),
            ]
        edges = edges.union(
            compare_all_tiles(
                _build_comparison_tiles(searches), F.lit(False), F.lit(False)
            )
        )
    return edges.selectExpr("member AS a", "leader AS b")


def _get_distinct_members(
    members: DataFrame, unresolved: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per member of `groups`, with `is_open` set if the member is unresolved in any of them."""
    flags = unresolved.select("group", "member", F.lit(True).alias("is_open"))
    rows = members.unionByName(flags, allowMissingColumns=True).join(groups, "group")
    aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("n_shingles", "text", "is_open")
    )
    return rows.groupBy("member").agg(*aggs).fillna(False)


def _count_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the members matching `condition`."""
    n_texts = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.least(
        F.ceil(F.greatest(n_texts / BLOCK_TEXTS, n_shingles / SHINGLES_PER_BLOCK)),
        n_texts,
    )


def _count_blocks_per_group(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(
        F.count("*").alias("size"), _count_blocks(F.lit(True)).alias("blocks")
    )


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    with_counts = lookup_join(members, block_counts, "group", "size").drop("size")
    # The member whose ID equals the group ID is always assigned to the anchor block.
    return with_counts.withColumn(
        "block", F.expr("IF(member = group, 0, pmod(xxhash64(member), blocks))")
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _build_comparison_tiles(
    searches: Sequence[tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """For each (queries, candidates) search, build one `tile` per pair of query and candidate blocks in a group.

    All searches run in a single pass, using disjoint group IDs. A group that is missing either side gets no tiles.
    """
    sides = [
        side.selectExpr(
            f"group * {len(searches)} + {i} AS group",
            *PASSTHROUGH_COLUMNS[1:],
            "text",
            f"{is_query} AS seeks",
        )
        for i, search in enumerate(searches)
        for is_query, side in zip((True, False), search)
    ]
    rows = reduce(DataFrame.union, sides)
    is_query = F.col("seeks")
    aggs = (
        F.count("*").alias("size"),
        _count_blocks(is_query).alias("height"),
        _count_blocks(~is_query).alias("width"),
    )
    with_counts = lookup_join(
        rows, materialize(rows.groupBy("group").agg(*aggs)), "group", "size"
    ).where("height * width > 0")
    row_tiles = F.expr(
        "transform(sequence(0, width - 1), at -> pmod(xxhash64(member), height) * width + at)"
    )
    column_tiles = F.expr(
        "transform(sequence(0, height - 1), at -> at * width + pmod(xxhash64(member), width))"
    )
    return with_counts.withColumn(
        "tile", F.explode(F.when(is_query, row_tiles).otherwise(column_tiles))
    )
