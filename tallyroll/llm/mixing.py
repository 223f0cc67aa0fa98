"""Mix sources to target weights, measured in words, using Pareto order sampling (Rosén, 1997).

Each source first contributes as many full copies of its documents as fit in its target. The remainder is a fixed-size
sample without replacement. Each document has an inclusion probability proportional to its priority, and is ranked by
the odds of a uniform draw divided by the odds of that probability. The sample is a prefix of this ranking. Like the
targets, sample size is measured in words: the cutoff is the document that brings the total closest to the target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.expressions import case_when, evaluate_once
from tallyroll.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    null_to_empty,
    row_hash,
    unpack_row,
)
from tallyroll.llm.joins import lookup_join
from tallyroll.storage.scratch import materialize

RANDOM_BITS = 52
# Documents that are certain to be sampled get this probability, which ranks them first and keeps their odds finite.
MAX_PROBABILITY = 1 - 1e-12
BINNING_PASSES = 2

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for mixing a corpus.

    `weights` adds a `weight` column to a table with one row per `source`. The total budget, `volume` times the corpus
    word count, is split across sources by weight. Each source is capped at `max_copies` times its own word count, and
    any excess is redistributed to the others by weight. `priority` maps a document's size to a positive sampling
    weight. By default, short documents are sampled less often than long ones.
    """

    weights: WeightFunction
    volume: float = 1.5
    max_copies: int = 2
    priority: Callable[[Column], Column] = F.log1p
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            (F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", case_when(cases, float(default)))

    return assign_weights


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("position") % len(weights)).cast("int"),
        )
        ranked_sources = _with_position(sources, [], [F.asc_nulls_last("source")])
        return ranked_sources.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's `doc_id`, `size`, `source_size`, source-level `target`, `taken`, `copies` and `source`.

    All sizes are in words. A source misses its target by at most half a document. The random draw is a hash of id, text
    and seed, so results are deterministic regardless of partitioning. Duplicate rows tie in rank, and if the cutoff
    falls among them, only as many as needed are sampled.

    A null source is treated like any other, and ids may be null. A null or blank text has size 0 and no copies. If the
    caps sum to less than the requested volume, every weighted source contributes its cap. Other columns are ignored,
    and empty input yields an empty result.
    """
    doc_sizes = materialize(_measure_documents(docs, config, F.col("doc_id")))
    allocated = _with_copies(doc_sizes, _build_sampling_plan(doc_sizes, config), config)
    allocated_words = F.col("copies") * F.col("size")
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "copies",
        "source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each document as determined by `allocate_copies`, numbering its copies from 1 in a new `copy` column.

    All input columns are preserved. If `copy` already exists, underscores are appended to the new name until it is
    unique. Documents with null or blank text are dropped, a null source is treated like any other, and empty input
    yields an empty result.
    """
    copy_column = "copy"
    while copy_column in map(str.lower, docs.columns):
        copy_column += "_"
    plan = _build_sampling_plan(materialize(_measure_documents(docs, config)), config)
    selected = _with_copies(
        _measure_documents(docs, config, F.struct("*").alias("row")), plan, config
    ).where("copies > 0")
    return unpack_row(
        selected.select(
            "row", F.explode(F.sequence(F.lit(1), "copies")).alias(copy_column)
        ),
        copy_column,
    )


def _measure_documents(
    docs: DataFrame, config: MixConfig, *passthrough_columns: Column
) -> DataFrame:
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - RANDOM_BITS
    )
    return docs.select(
        *passthrough_columns,
        "source",
        fingerprint(F.col("source")).alias("source_key"),
        ((random_bits + 0.5) / 2**RANDOM_BITS).alias("draw"),
        evaluate_once(
            F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
        ).alias("size"),
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's quota, `cutoff` rank, number of `ties` at that rank, and how many to sample (`ties_taken`).

    To avoid sorting an entire source, word counts are aggregated into rank bins, the bin containing the cutoff is
    subdivided, and only the final bin is sorted. Each step orders roughly the cube root of the source's document count.
    """
    quotas = materialize(_compute_quotas(doc_sizes, config))
    # Use a power of two so that finer bins nest exactly within coarser ones.
    fan_out = F.pow(2.0, F.floor(F.log2("documents") / (BINNING_PASSES + 1)))

    def get_candidates(sources: DataFrame) -> DataFrame:
        return lookup_join(
            doc_sizes.where("size > 0"), sources, "source_key", "documents"
        ).where("wanted > 0")

    candidates = get_candidates(quotas.withColumn("wanted", F.col("remainder")))
    for depth in range(1, BINNING_PASSES + 1):
        rank_bin = F.floor(_compute_sampling_rank(config) * fan_out**depth)
        cutoff_bins = _find_cutoff(candidates, rank_bin).selectExpr(
            "source_key", "step AS bin", "wanted"
        )
        candidates = get_candidates(
            materialize(quotas.join(cutoff_bins, "source_key"))
        ).where(rank_bin == F.col("bin"))
    cutoffs = _find_cutoff(candidates, _compute_sampling_rank(config)).selectExpr(
        "source_key",
        "step AS cutoff",
        "ties",
        "floor(ties * wanted / words + 0.5) AS ties_taken",
    )
    return materialize(quotas.join(cutoffs, "source_key", "left"))


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, `whole_copies`, `remainder` to sample, and inclusion `rate` per unit priority."""
    size = F.col("size")
    totals = doc_sizes.groupBy("source_key", "source").agg(
        F.count("*").alias("documents"),
        F.sum(size).alias("source_size"),
        # Sum as decimal so the result does not depend on row order.
        F.sum(F.when(size > 0, config.priority(size) * size).cast("decimal(28, 6)"))
        .cast("double")
        .alias("priority_mass"),
    )
    sources = materialize(
        config.weights(totals).withColumn(
            "cap", F.col("source_size") * float(config.max_copies)
        )
    )
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources, config.volume)
    )
    whole_copies = F.floor(target / F.greatest("source_size", F.lit(1))).cast("int")
    remainder = target - whole_copies * F.col("source_size")
    return sources.select(
        "source_key",
        "documents",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        remainder.alias("remainder"),
        F.try_divide(remainder, "priority_mass").alias("rate"),
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Return the words per unit weight for uncapped sources, redistributing excess until no new source is capped."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        remaining_words = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        (next_estimate,) = sources.select(
            remaining_words
            / F.sum(F.when(~is_capped & (F.col("weight") > 0), F.col("weight")))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_sampling_rank(config: MixConfig) -> Column:
    """Return the log odds ratio of a document's draw to its inclusion probability; null if its source needs no sample."""

    def log_odds(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    inclusion_probability = F.col("rate") * config.priority(F.col("size"))
    return log_odds(F.col("draw")) - log_odds(
        F.least(inclusion_probability, F.lit(MAX_PROBABILITY))
    )


def _find_cutoff(candidates: DataFrame, sort_key: Column) -> DataFrame:
    """Find the `sort_key` value at which each source's cumulative word count reaches `wanted`.

    Return that value (`step`), its row count (`ties`), its `words`, and the words still needed from it (`wanted`).
    """
    histogram = candidates.groupBy("source_key", "wanted", sort_key.alias("step")).agg(
        F.count("*").alias("ties"), F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("step")
    ) - F.col("words")
    return histogram.withColumn("wanted", F.col("wanted") - preceding_words).where(
        "wanted > 0 AND wanted <= words"
    )


def _with_copies(doc_sizes: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    rank = _compute_sampling_rank(config)
    cutoff = F.col("cutoff")
    joined = lookup_join(doc_sizes, plan, "source_key", "documents")
    with_positions = joined.withColumn("position", F.lit(0))
    # Tie-breaking is only needed when some, but not all, of the tied rows are sampled.
    needs_tiebreak = F.expr("ties_taken BETWEEN 1 AND ties - 1")
    if not plan.where(needs_tiebreak).isEmpty():
        is_tied = (needs_tiebreak & (rank == cutoff)).eqNullSafe(True)
        tied_rows = materialize(
            joined.where(is_tied).withColumn("row_no", F.monotonically_increasing_id())
        )
        ranked_ties = _with_position(
            tied_rows, ["source_key"], [row_hash(doc_sizes), F.col("row_no")]
        )
        with_positions = with_positions.where(~is_tied).unionByName(
            ranked_ties.drop("row_no")
        )

    sampled_copies = F.when(
        (rank < cutoff) | ((rank == cutoff) & F.expr("position < ties_taken")), 1
    ).otherwise(0)
    return with_positions.withColumn(
        "copies",
        F.when(F.col("size") > 0, F.col("whole_copies") + sampled_copies).otherwise(0),
    )


def _with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's zero-based `position` within its group. Range partitioning spreads large groups across tasks."""
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy("range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*group_by, "range")
        .count()
        .select(*group_by, "range", preceding_rows.alias("earlier"))
    )
    position = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy(*group_by, "range").orderBy(*order_by))
        - 1
    )
    return partitioned.join(offsets, [*group_by, "range"]).select(
        *df.columns, position.alias("position")
    )
