"""Find all word pairs at edit distance 1 using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word's character multiset is encoded as a binary vector with one dimension per (character, occurrence number). One
edit changes at most two dimensions. The dimensions are hash-partitioned, and one signature is generated for each way of
omitting two parts. Words one edit apart therefore share a signature, so an equi-join on signatures finds every pair.

Anagrams share every signature. To split their buckets, the join key also includes a length and one half of the word,
since a single edit leaves either the first or the second half unchanged.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import evaluate_once
from tallyroll.llm.columns import bind_once
from tallyroll.llm.joins import lookup_join
from tallyroll.operators.spreading import repartition_fully
from tallyroll.storage.scratch import materialize

HAMMING_DISTANCE = 2
# Buckets with more words than this are salted across multiple join keys.
BUCKET_WORDS = 256


def find_one_edit_pairs(words: DataFrame, n_parts: int = 4) -> DataFrame:
    """Return the distinct pairs of `word` values that differ by one inserted, deleted or substituted code point.

    `shorter` has fewer code points than `longer`, or the same number and sorts first. Increasing `n_parts` produces more
    signatures and fewer candidates, but never changes the result.
    """
    if n_parts <= HAMMING_DISTANCE:
        raise ValueError(f"signatures need more than {HAMMING_DISTANCE} parts")
    word, shorter, longer = map(F.col, ("word", "shorter", "longer"))
    projected = materialize(
        repartition_fully(words, "word").select(
            word, evaluate_once(_hash_projections(word, n_parts)).alias("projections")
        )
    )
    index_side = _explode_join_keys(
        projected, n_parts, F.array(F.length(word))
    ).withColumnRenamed("word", "shorter")
    probe_side = _explode_join_keys(
        projected, n_parts, F.array(F.length(word), F.length(word) - 1)
    ).withColumnRenamed("word", "longer")

    hot_keys = materialize(
        index_side.groupBy("key").count().where(F.col("count") > BUCKET_WORDS)
    )
    n_salts = F.coalesce(F.ceil(F.col("count") / BUCKET_WORDS), F.lit(1))
    salted = lookup_join(index_side, hot_keys, "key", "count").withColumn(
        "salt", F.pmod(F.xxhash64(shorter), n_salts)
    )
    replicated = lookup_join(probe_side, hot_keys, "key", "count").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    bucket = F.xxhash64("key", "salt").alias("bucket")
    candidates = salted.select(bucket, shorter).join(
        replicated.select(bucket, longer).hint("merge"), "bucket"
    )

    is_ordered = (F.length(shorter) < F.length(longer)) | (shorter < longer)
    return (
        candidates.where(is_ordered & (F.levenshtein(shorter, longer, 1) == 1))
        .select(shorter, longer)
        .distinct()
    )


def _hash_projections(word: Column, n_parts: int) -> Column:
    """Partition the word's vector into `n_parts` parts and hash the nonzero dimensions of each."""

    def build_sparse_vector(chars: Column) -> Column:
        def hash_occurrences(char: Column) -> Column:
            n_occurrences = F.size(chars) - F.size(F.array_remove(chars, char))
            return F.transform(
                F.sequence(F.lit(1), n_occurrences),
                lambda occurrence: F.xxhash64(char, occurrence),
            )

        return F.sort_array(
            F.flatten(F.transform(F.array_distinct(chars), hash_occurrences))
        )

    def project_vector(vector: Column) -> Column:
        def hash_part(part: Column) -> Column:
            return F.xxhash64(
                F.filter(
                    vector, lambda dimension: F.pmod(dimension, F.lit(n_parts)) == part
                )
            )

        return F.transform(F.lit(list(range(n_parts))), hash_part)

    return bind_once(
        bind_once(F.regexp_extract_all(word, F.lit("(?s)."), 0), build_sparse_vector),
        project_vector,
    )


def _explode_join_keys(
    projected: DataFrame, n_parts: int, lengths: Column
) -> DataFrame:
    """Explode each `word` into one row per join `key`, for pairs whose shorter word has a length in `lengths`."""
    part_subsets = combinations(range(n_parts), n_parts - HAMMING_DISTANCE)
    signatures = [
        F.xxhash64(F.lit(subset_id), *[F.col("projections")[part] for part in subset])
        for subset_id, subset in enumerate(part_subsets)
    ]
    halves = F.expr(
        "array(left(word, length DIV 2), right(word, length - length DIV 2))"
    )
    with_halves = projected.withColumn("length", F.explode(lengths)).select(
        "*", F.posexplode(halves).alias("side", "half")
    )
    with_signatures = with_halves.withColumn(
        "signature", F.explode(F.array(*signatures))
    )
    return with_signatures.select(
        "word", F.xxhash64("signature", "length", "side", "half").alias("key")
    )
