"""Graph traversals whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.storage.scratch import materialize

# Each iteration multiplies the distance covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3

# Adds a join hint to a materialised lookup table. Left to the caller, since only it knows how wide node values can be.
JoinHint = Callable[[DataFrame], DataFrame]


def _no_hint(table: DataFrame) -> DataFrame:
    return table


def follow_links(
    links: DataFrame, scope: Sequence[str] = (), hint: JoinHint = _no_hint
) -> DataFrame:
    """Follow `node` -> `target` links, at most one per node and scope, to the end of each path.

    For each node, return the terminal `target` (which has no outgoing link), its predecessor `last_node` and
    the number of `hops`. `ended` is false for nodes that are in a cycle or lead into one.

    Uses pointer jumping: each path is extended by the path of its current target. Path lengths are contiguous,
    so if an iteration completes no paths, only cycles remain.
    """
    active_paths = links.selectExpr(
        *scope, "node", "target", "node AS last_node", "1L AS hops", "false AS ended"
    )
    completed_paths: list[DataFrame] = []
    while True:
        path_lookup = hint(
            reduce(DataFrame.union, completed_paths, active_paths)
        ).selectExpr(
            *scope, "node AS target", "struct(target, last_node, hops, ended) AS onward"
        )
        paths = active_paths
        for _ in range(JUMPS_PER_PASS):
            paths = paths.join(path_lookup, [*scope, "target"], "left").selectExpr(
                *scope,
                "node",
                "coalesce(onward.target, target) AS target",
                "coalesce(onward.last_node, last_node) AS last_node",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        paths = materialize(paths)
        completed_paths.append(paths.where("ended"))
        active_paths = paths.where("NOT ended")
        progress = paths.selectExpr(
            "count_if(ended) AS ended", "count_if(NOT ended) AS open"
        ).first()
        if progress.ended == 0 or progress.open == 0:
            return reduce(DataFrame.union, completed_paths, active_paths)


def traverse_paths(
    start_nodes: DataFrame, links: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each `node` reachable from its scope's single start node, with the minimum number of `hops`.

    `links` has the same format as in `follow_links`. Traversal stops when a cycle revisits a node. Each iteration
    doubles both the explored length of every path and the jump length.
    """
    active_paths = start_nodes.withColumn("hops", F.lit(0).cast("bigint"))
    jumps = links
    jump_length = 1
    completed_paths: list[DataFrame] = []
    while not active_paths.isEmpty():
        jumps = materialize(jumps)
        next_nodes = active_paths.join(jumps, [*scope, "node"]).selectExpr(
            *scope, "target", f"hops + {jump_length}"
        )
        paths = materialize(
            active_paths.union(next_nodes)
            .groupBy(*scope, "node")
            .agg(F.min("hops").alias("hops"))
        )
        jump_length *= 2
        active_scopes = paths.where(F.col("hops") == jump_length - 1).select(*scope)
        completed_paths.append(paths.join(active_scopes, list(scope), "left_anti"))
        active_paths = paths.join(active_scopes, list(scope), "left_semi")
        next_jumps = jumps.selectExpr(*scope, "node AS target", "target AS beyond")
        doubled_jumps = jumps.join(active_scopes, list(scope), "left_semi").join(
            next_jumps, [*scope, "target"]
        )
        jumps = doubled_jumps.selectExpr(*scope, "node", "beyond AS target")
    return reduce(DataFrame.union, completed_paths, active_paths)


def connected_components(edges: DataFrame, hint: JoinHint = _no_hint) -> DataFrame:
    """Map each `node` to the smallest node of its component, the `leader`. Leaders have no row of their own.

    `edges` holds the endpoints in columns `a` and `b`. Each iteration links every node to its smallest neighbour,
    if that is smaller than the node itself, and contracts the resulting trees to their roots. Any two iterations
    at least halve the number of nodes that still have an edge.
    """
    leader_mappings: list[DataFrame] = []
    while True:
        edges = materialize(
            edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        )
        if edges.isEmpty():
            break
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        leader_mappings.append(
            hint(
                follow_links(materialize(parents), hint=hint).selectExpr(
                    "node", "target AS leader"
                )
            )
        )
        edges = _relabel(
            _relabel(edges, "a", leader_mappings[-1]), "b", leader_mappings[-1]
        )

    components = edges.selectExpr("a AS node", "b AS leader")
    for leader_mapping in leader_mappings:
        components = _relabel(components, "leader", leader_mapping).unionByName(
            leader_mapping
        )
    return components


def _relabel(table: DataFrame, column: str, leader_mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
    lookup = leader_mapping.selectExpr(f"node AS {column}", "leader AS renamed")
    relabelled = table.join(lookup, column, "left").withColumn(
        column, F.coalesce("renamed", column)
    )
    return relabelled.select(table.columns)
