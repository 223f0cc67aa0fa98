"""Generate candidate groups for set similarity joins with chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples one or two MinHash functions and, for each, routes its sets to the child keyed by the set's
MinHash token. Two sets take the same branch with probability equal to their Jaccard similarity. A node stops splitting
when it is small, or when its sets are so similar on average that splitting would not separate them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.joins import broadcast_if_small, lookup_join
from tallyroll.llm.set_comparison import label_connected_components
from tallyroll.llm.words import RaggedArray, from_binary, random_multipliers
from tallyroll.storage.scratch import materialize

NUM_MINHASHES = 128
# Expected number of a node's children shared by a pair at the threshold. Above 1, the pair can survive to any depth.
EXPECTED_SHARED_CHILDREN = 1.125
# A node stops splitting when the mean similarity of its sets reaches this fraction of the threshold.
DENSE_NODE_RATIO = 0.55
DENSITY_TOKENS = 32
# Below the few large nodes, one shuffle computes statistics for this many levels, though some may not be needed.
LEVELS_PER_PASS = 3


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest with enough independent trees to group a pair at the `threshold` with probability `recall`."""

    threshold: float
    recall: float = 0.999
    leaf_size: int = 512
    seed: int = 0

    @property
    def branches(self) -> float:
        """The mean number of hash functions sampled per node."""
        return EXPECTED_SHARED_CHILDREN / self.threshold

    @property
    def trees(self) -> int:
        """The number of trees needed to stay within half of the false-negative budget.

        Derived from the extinction probability of the branching process.
        """
        min_branches, extra_branch_prob = divmod(self.branches, 1)
        extinction_prob = 0.0
        for _ in range(1000):
            loss_prob = 1 - self.threshold * (1 - extinction_prob)
            extinction_prob = loss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * loss_prob
            )
        return (
            math.ceil(math.log((1 - self.recall) / 2, extinction_prob))
            if extinction_prob
            else 1
        )

    @property
    def min_agreement(self) -> float:
        """The minimum matching sketch bytes for a candidate pair. Uses the other half of the false-negative budget."""
        stddev = math.sqrt(NUM_MINHASHES * self.threshold * (1 - self.threshold))
        return (
            NUM_MINHASHES * self.threshold
            + stddev * NormalDist().inv_cdf((1 - self.recall) / 2)
            - 2
        )


def compute_minhash_tokens(sets: RaggedArray, seed: int) -> np.ndarray:
    """Return a 32-bit token identifying each set's minimum under each MinHash function. Empty sets get zeros."""
    is_nonempty = sets.lengths > 0
    starts = sets.offsets[:-1][is_nonempty]
    permuted = np.empty_like(sets.values)
    tokens = np.zeros((len(is_nonempty), NUM_MINHASHES), np.int32)
    for i, multiplier in enumerate(random_multipliers(NUM_MINHASHES, seed)):
        minima = np.minimum.reduceat(
            np.multiply(sets.values, multiplier, out=permuted), starts
        )
        # A minimum's high bits are mostly zero, and its lowest bits are correlated across hash functions.
        tokens[is_nonempty, i] = (minima >> 12).astype(np.int32)
    return tokens


def find_candidate_groups(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return the candidate `groups` of each `member` that has any.

    `sets` must be materialized, with `tokens` and a `sketch` holding one byte per token. A group's id is its smallest
    member. This merges groups of the same near-duplicates found by different trees, and never separates a pair.
    """
    roots = sets.select(
        "member",
        "tokens",
        F.explode(F.sequence(F.lit(1), F.lit(forest.trees))).alias("node"),
    )
    is_leaf = F.col("size") <= forest.leaf_size
    should_split = ~is_leaf & (F.col("density") < DENSE_NODE_RATIO * forest.threshold)

    # Nearly all sets are alone in their first node, so this level skips density estimation and shuffles no tokens.
    children = _expand_nodes(roots, forest).drop("tokens")
    assignments = [
        materialize(
            _join_to_nodes(
                children, _aggregate_shared_nodes(children, density=F.lit(0.0))
            )
        )
    ]
    level = materialize(
        sets.select("member", "tokens").join(
            broadcast_if_small(assignments[0].where(should_split)), "member"
        )
    )
    while not level.where(should_split).isEmpty():
        pass_levels = [level.where(should_split)]
        for _ in range(LEVELS_PER_PASS):
            pass_levels.append(_expand_nodes(pass_levels[-1], forest))
        nodes = _aggregate_shared_nodes(
            reduce(DataFrame.union, pass_levels[1:]),
            density=_estimate_mean_similarity(),
        )
        for _ in range(LEVELS_PER_PASS):
            level = _join_to_nodes(
                _expand_nodes(level.where(should_split), forest), nodes
            )
            assignments.append(level.drop("tokens"))
        level = materialize(level.where(should_split))

    terminal_assignments = reduce(DataFrame.unionByName, assignments).where(
        ~should_split
    )
    # Several trees often produce the same leaf, so deduplicate leaves to compare each only once.
    nodes_by_member = terminal_assignments.groupBy("member").agg(
        F.collect_set(F.when(is_leaf, F.col("members_hash"))).alias("leaves"),
        F.collect_set(F.when(~is_leaf, F.col("first"))).alias("dense"),
    )
    nodes_by_member = materialize(
        nodes_by_member.join(sets.select("member", "sketch"), "member")
    )
    leaves = nodes_by_member.select(
        F.explode("leaves").alias("leaf"), "member", "sketch"
    )
    members = _find_leaf_candidates(leaves, forest).union(
        nodes_by_member.select(F.explode("dense"), "member")
    )
    return members.groupBy("member").agg(F.collect_set("group").alias("groups"))


def _expand_nodes(parents: DataFrame, forest: ChosenPathForest) -> DataFrame:
    min_branches, extra_branch_prob = divmod(forest.branches, 1)
    has_extra_branch = (
        F.pmod(F.xxhash64("node", F.lit(forest.seed)), F.lit(1000))
        < 1000 * extra_branch_prob
    )
    branches = parents.withColumn(
        "pick",
        F.explode(
            F.sequence(F.lit(1), int(min_branches) + has_extra_branch.cast("int"))
        ),
    )
    hash_index = F.pmod(
        F.xxhash64("pick", "node", F.lit(forest.seed)), F.lit(NUM_MINHASHES)
    ).cast("int")
    return branches.select(
        "member",
        "tokens",
        F.xxhash64("node", "pick", F.get("tokens", hash_index)).alias("node"),
    )


def _estimate_mean_similarity() -> Column:
    """Return an aggregate expression that estimates mean pairwise similarity from token bit frequencies.

    Two sets agree on a token bit with probability (1 + similarity) / 2.
    """
    squares = (f"pow(2 * avg(tokens[{i}] & 1) - 1, 2)" for i in range(DENSITY_TOKENS))
    return F.expr(" + ".join(squares)) / DENSITY_TOKENS


def _aggregate_shared_nodes(children: DataFrame, density: Column) -> DataFrame:
    """Compute the `size`, `first` member, `members_hash` and `density` of each node with at least two members."""
    nodes = children.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("member").alias("first"),
        F.bit_xor(F.xxhash64("member")).alias("members_hash"),
        density.alias("density"),
    )
    return materialize(nodes.where("size > 1"))


def _join_to_nodes(children: DataFrame, nodes: DataFrame) -> DataFrame:
    return lookup_join(children, nodes, "node", "size").where("size IS NOT NULL")


def _find_leaf_candidates(leaves: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Compare sketches pairwise within each leaf and group matches into connected components, dropping singletons."""
    min_agreement = forest.min_agreement

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, sketches = batch["members"].flatten().flatten()
            sketches = from_binary(sketches, np.uint8).values.reshape(-1, NUM_MINHASHES)
            offsets = batch["members"].offsets.to_numpy()
            labels = np.zeros(len(members), np.int64)
            for start, end in zip(offsets[:-1], offsets[1:]):
                byte_matches = sketches[start:end, None] == sketches[None, start:end]
                agreement = np.bitwise_count(byte_matches.view(np.uint64)).sum(
                    axis=2, dtype=np.uint8
                )
                labels[start:end] = start + label_connected_components(
                    agreement >= min_agreement
                )
            yield pa.record_batch(
                {"group": members.take(labels), "member": members}
            ).filter(np.bincount(labels)[labels] > 1)

    members = F.sort_array(F.collect_list(F.struct("member", "sketch"))).alias(
        "members"
    )
    return (
        leaves.groupBy("leaf")
        .agg(members)
        .mapInArrow(compare_sketches, "group long, member long")
    )
