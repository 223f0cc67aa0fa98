"""Detect each host's template: the long token runs that appear in a large share of its distinct pages.

A host's token streams are concatenated, and a suffix array finds the runs they share. Large hosts are hash-partitioned
into shards, each with its own suffix array. A run that meets the share threshold for the host must meet it in at least
one shard, so the shards generate all candidate runs and a second pass counts them across the whole host. The result
does not depend on the shard size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.joins import is_broadcastable, lookup_join
from tallyroll.llm.suffix_array import (
    hash_long_runs,
    reverse_streams,
    count_streams_per_run,
)
from tallyroll.llm.words import RaggedArray, distinct, from_binary, slice_batches
from tallyroll.storage.scratch import materialize

TOKEN_BYTES = 8


@dataclass(frozen=True)
class TemplateConfig:
    """A template run has `min_words` and appears in at least `share_pct` of a host's distinct pages (minimum two).

    Each suffix array covers about `shard_tokens` tokens.
    """

    min_words: int = 5
    share_pct: int = 30
    shard_tokens: int = 1 << 17


def find_host_templates(
    streams: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each `host` with multiple `rows`, its distinct page count `host_pages`, and its template `runs`.

    `runs` lists each run with its page count, and is null if there are none. `streams` has one row per page, with a
    numeric `host` ID and packed `tokens`. Duplicate streams count as one page, and empty streams do not count as pages.
    """
    pages = materialize(streams.groupBy("host", "tokens").count())
    has_text = F.length("tokens") > 0
    n_shards = F.ceil(F.sum(F.length("tokens")) / (TOKEN_BYTES * config.shard_tokens))
    min_pages = F.greatest(
        F.lit(2), F.ceil(F.count_if(has_text) * config.share_pct / 100)
    )
    aggregations = {
        "host_pages": F.count_if(has_text),
        "rows": F.sum("count"),
        "shards": n_shards,
        "needed": min_pages,
    }
    host_stats = materialize(
        pages.groupBy("host").agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
    )
    pages_with_stats = lookup_join(
        pages.where(has_text).drop("count"), host_stats, "host", "host_pages"
    ).where("host_pages > 1")

    candidate_runs = materialize(
        _find_candidate_runs(pages_with_stats, config.min_words)
    )
    runs_to_recount = materialize(
        candidate_runs.where("shards > 1").select("host", "run").distinct()
    )
    recounted_runs = _count_pages_per_run(
        pages_with_stats.where("shards > 1"), runs_to_recount, config.min_words
    )
    run_counts = (
        candidate_runs.where("shards = 1").drop("shards").unionByName(recounted_runs)
    )
    frequent_runs = lookup_join(run_counts, host_stats, "host", "shards").where(
        "pages >= needed"
    )
    # The collected list is bounded by the host's mean runs per page divided by the required share.
    templates = frequent_runs.groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("run", "pages"))).alias("runs")
    )
    return (
        host_stats.where("rows > 1")
        .select("host", "rows", "host_pages")
        .join(templates.hint("merge"), "host", "left")
    )


def count_covering_pages(
    stream: np.ndarray, template: dict[int, int], min_words: int
) -> np.ndarray:
    """Return, for each token, the highest page count of any run covering it. `template` maps runs to page counts."""

    def compute_coverage(streams: RaggedArray) -> np.ndarray:
        page_counts = np.zeros(len(stream), np.int64)
        for start, (length, run) in enumerate(
            zip(*[values.tolist() for values in hash_long_runs(streams, min_words)])
        ):
            if run in template:
                page_counts[start : start + length] = np.maximum(
                    page_counts[start : start + length], template[run]
                )
        return page_counts

    forward_stream = RaggedArray(stream, np.array([0, len(stream)]))
    return np.maximum(
        compute_coverage(forward_stream),
        compute_coverage(reverse_streams(forward_stream))[::-1],
    )


def _find_candidate_runs(pages_with_stats: DataFrame, min_words: int) -> DataFrame:
    """Return the runs that meet their host's page share threshold in at least one shard."""

    def search_shard(shard: pa.Table) -> pa.Table:
        streams = from_binary(shard["tokens"], np.uint64)
        counts_by_direction = [
            count_streams_per_run(oriented_streams, min_words)
            for oriented_streams in (streams, reverse_streams(streams))
        ]
        runs, page_counts = map(np.concatenate, zip(*counts_by_direction))
        is_frequent = page_counts * shard["host_pages"][0].as_py() >= shard["needed"][
            0
        ].as_py() * len(shard)
        host_columns = {
            name: pa.repeat(shard[name][0], int(is_frequent.sum()))
            for name in ("host", "shards")
        }
        return pa.table(
            host_columns | {"run": runs[is_frequent], "pages": page_counts[is_frequent]}
        )

    sharded_pages = pages_with_stats.withColumn(
        "shard", F.pmod(F.xxhash64("tokens"), "shards")
    )
    return sharded_pages.groupBy("host", "shard").applyInArrow(
        search_shard, "host long, shards long, run long, pages long"
    )


def _count_pages_per_run(
    pages: DataFrame, candidate_runs: DataFrame, min_words: int
) -> DataFrame:
    """Count the `pages` containing each candidate run across its whole host. `candidate_runs` must be materialized."""

    def extract_page_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "tokens"):
            streams = from_binary(batch["tokens"], np.uint64)
            hosts = batch["host"].to_numpy()
            for oriented_streams, stream_hosts in (
                (streams, hosts),
                (reverse_streams(streams), hosts[::-1]),
            ):
                lengths, hashes = hash_long_runs(oriented_streams, min_words)
                runs = distinct(
                    RaggedArray(hashes, oriented_streams.offsets).where(lengths > 0)
                )
                yield pa.record_batch(
                    {"host": stream_hosts[runs.row_numbers()], "run": runs.values}
                )

    join_keys = ["host", "run"]
    page_runs = pages.select("host", "tokens").mapInArrow(
        extract_page_runs, "host long, run long"
    )
    if is_broadcastable(candidate_runs):
        page_runs = page_runs.join(F.broadcast(candidate_runs), join_keys, "left_semi")
    return (
        page_runs.groupBy(join_keys)
        .agg(F.count("*").alias("pages"))
        .join(candidate_runs.hint("merge"), join_keys, "left_semi")
    )
