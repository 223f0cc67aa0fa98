"""Cluster near-duplicate documents by their word shingle sets and keep one document per cluster.

Identical sets are deduplicated first. Chosen-path trees then generate candidate groups from the distinct sets, every
edge is verified against the full sets, and the connected components form the clusters. Only the texts of candidate
documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.chosen_path import (
    NUM_MINHASHES,
    ChosenPathForest,
    find_candidate_groups,
    compute_minhash_tokens,
)
from tallyroll.llm.columns import row_key, unpack_row
from tallyroll.llm.joins import broadcast_if_small, lookup_join
from tallyroll.llm.set_comparison import find_spanning_edges
from tallyroll.llm.words import RaggedArray, build_shingle_sets, slice_batches
from tallyroll.operators.graphs import connected_components
from tallyroll.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their `width`-word shingle sets have a Jaccard similarity of at least `threshold_pct` percent. A
    pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    There are no false positives. Tree nodes with up to `leaf_size` sets are compared exhaustively.
    """

    width: int = 5
    threshold_pct: int = 75
    recall: float = 0.999
    leaf_size: int = 512
    seed: int = 0

    @property
    def forest(self) -> ChosenPathForest:
        return ChosenPathForest(
            self.threshold_pct / 100, self.recall, self.leaf_size, self.seed
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` (its component's smallest id) and `kept`.

    Matching ignores ASCII case. A text shorter than the shingle width forms one shingle; a null or blank text has no
    shingles and never matches. A row is `kept` if its id equals its component id, so duplicate rows get the same
    result. Rows that share an id are each evaluated on their own text. A component id is null only if all of its ids
    are null. Other columns are ignored, and empty input yields an empty result.
    """
    return _cluster_documents(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with their original columns, deduplicated by id and text."""
    decisions = _cluster_documents(docs, config).groupBy("row_key", "kept").count()
    duplicate_keys = materialize(decisions.where("NOT kept OR count > 1"))
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key(docs).alias("row_key"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "row_key", "left_anti"
    )
    if not (exact_duplicate_keys := duplicate_keys.where("kept")).isEmpty():
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(exact_duplicate_keys), "row_key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy("row_key").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return unpack_row(deduplicated)


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    output_path = f"{create_scratch_folder(docs.sparkSession)}/classes"
    with scratch_scope():
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), row_key(docs).alias("row_key"), "text"
        )
        sketches = materialize(_sketch_documents(keyed_docs, config))
        distinct_sets = materialize(_deduplicate_sets(sketches))
        candidate_groups = find_candidate_groups(distinct_sets, config.forest)
        candidates = materialize(
            candidate_groups.join(
                distinct_sets.select("member", "row_key", "n_shingles"), "member"
            )
        )
        candidate_texts = materialize(_with_texts(candidates, keyed_docs))
        edges = find_spanning_edges(candidate_texts, config.width, config.threshold_pct)
        component_labels = materialize(
            connected_components(edges, hint=broadcast_if_small)
        )
        return write_table(
            _assign_component_ids(sketches, distinct_sets, component_labels),
            output_path,
        )


def _sketch_documents(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    width, seed = config.width, config.seed

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"], width)
            tokens = RaggedArray(
                compute_minhash_tokens(shingle_sets, seed).ravel(),
                np.arange(len(batch) + 1) * NUM_MINHASHES,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": shingle_sets.lengths,
                "set_key": [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
                "tokens": pa.ListArray.from_arrays(tokens.offsets, tokens.values),
                "sketch": RaggedArray(
                    tokens.values.astype(np.uint8), tokens.offsets
                ).to_binary(),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, row_key binary, n_shingles long, set_key binary, tokens array<int>, sketch binary"
    return keyed_docs.mapInArrow(sketch_batches, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one representative row per non-empty set, with a `member` id, row count (`copies`) and smallest doc id."""
    representative = F.min_by(
        F.struct("row_key", "n_shingles", "tokens", "sketch"), "row_key"
    ).alias("example")
    grouped = sketches.where("n_shingles > 0").groupBy("set_key")
    distinct_sets = grouped.agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), representative
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("member"),
        "set_key",
        "copies",
        "first_id",
        "example.*",
    )


def _with_texts(candidates: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    texts = keyed_docs.select("row_key", "text").join(
        broadcast_if_small(candidates.select("row_key")), "row_key", "left_semi"
    )
    joined = candidates.join(texts.dropDuplicates(["row_key"]).hint("merge"), "row_key")
    return joined.select(
        F.explode("groups").alias("group"), "member", "n_shingles", "text"
    )


def _assign_component_ids(
    sketches: DataFrame, distinct_sets: DataFrame, component_labels: DataFrame
) -> DataFrame:
    """Label each document with the smallest id in its component. Singletons are excluded from the lookup tables."""
    joined = distinct_sets.join(
        broadcast_if_small(component_labels).withColumnRenamed("node", "member"),
        "member",
        "left",
    )
    labelled_sets = joined.selectExpr(
        "set_key", "copies", "first_id", "coalesce(leader, member) AS leader"
    )
    components = labelled_sets.groupBy("leader").agg(
        F.sum("copies").alias("size"), F.min("first_id").alias("smallest")
    )
    clustered_sets = lookup_join(
        labelled_sets, materialize(components.where("size > 1")), "leader", "size"
    ).where("size > 1")
    docs = sketches.select("doc_id", "row_key", "n_shingles", "set_key")
    labelled_docs = lookup_join(
        docs,
        materialize(clustered_sets.select("set_key", "copies", "smallest")),
        "set_key",
        "copies",
    )
    component_id = F.coalesce("smallest", "doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(component_id)
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "row_key",
    )
