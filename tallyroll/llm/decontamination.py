"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item and a document that share a `containment_sketch` key form a candidate pair, which is verified against the full
shingle sets. Benchmark items often share phrases, which would make each one a candidate for every document with that
phrase. Such items are instead sketched by their rarest shingles, individually, using enough of them that any document
containing the item must have at least one. Items shorter than a shingle get their own sketch partitions, where
documents are shingled at the item's word count.

The corpus is searched once. A small benchmark is shipped to every task; a large one is joined on its sketch keys.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.columns import row_key, unpack_row
from tallyroll.llm.containment_sketch import (
    SketchPartition,
    count_common,
    compute_item_keys,
    compute_text_keys,
)
from tallyroll.llm.joins import broadcast_if_small, lookup_join, salted_join
from tallyroll.llm.words import (
    RaggedArray,
    distinct,
    hash_words,
    random_multipliers,
    hash_shingles,
    slice_batches,
    spans,
    split_words,
)
from tallyroll.storage.scratch import materialize

CJK_PUNCTUATION = "、。，．！？：；（）「」『』《》〈〉【】"
PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—" + CJK_PUNCTUATION
# These scripts do not separate words with spaces, so each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    + CJK_PUNCTUATION
    + "]"
)
# A shingle that occurs in more than this many items is treated as a shared phrase.
SHARED_ITEMS = 4
# Minimum and maximum log2 size of the bitmap filter, which targets about 128 bits per key.
BITMAP_FILTER_BITS = (20, 26)
ITEM_FIELDS = ("item_id", "width", "shingles")
OVERLAP_SCHEMA = (
    "doc_id long, row_key binary, item_id long, width int, size long, common double"
)


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least `threshold_pct` of the item's distinct `width`-word shingles.

    An item at the threshold is detected with probability at least `recall`, whether contiguous or scattered.

    Items shorter than a shingle, such as a multiple-choice letter, occur in many documents by chance. They are detected
    and reported, but only mark a document as contaminated if `short_items_count` is set.

    The benchmark is shipped to every task if its shingles and keys fit in `block_bytes`. This does not affect results.
    """

    width: int = 5
    threshold_pct: int = 75
    recall: float = 0.9999
    short_items_count: bool = False
    block_bytes: int = 32 << 20
    seed: int = 0

    @property
    def factors(self) -> np.ndarray:
        """MinHash multipliers. The union of an item and a window has fewer than three times the item's shingles."""
        min_jaccard = self.threshold_pct / 100 / 3
        return random_multipliers(
            math.ceil(math.log(1 - self.recall, 1 - min_jaccard)), self.seed
        ).astype(np.uint32)

    @property
    def contaminates(self) -> Column:
        return ~F.col("is_short") | F.lit(self.short_items_count)


class SketchProbe(NamedTuple):
    """The state a task needs to sketch documents, regardless of benchmark size."""

    partitions: list[SketchPartition]
    factors: np.ndarray
    sieve: np.ndarray

    def keys(
        self, texts: pa.Array
    ) -> Iterator[tuple[RaggedArray, np.ndarray, np.ndarray]]:
        """For each width, yield the shingles plus the row indices and values of keys that pass the bitmap filter."""
        words = _tokenize_and_hash(texts)
        for width, partitions in groupby(self.partitions, attrgetter("width")):
            shingles = hash_shingles(words, width)
            yield shingles, *np.hstack(
                [
                    compute_text_keys(shingles, partition, self.factors, self.sieve)
                    for partition in partitions
                ]
            )


def find_contained_items(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return distinct rows of `doc_id`, `item_id` and exact `containment`. `items` must have `item_id` and `text`.

    Matching ignores case and punctuation around words. In scripts written without spaces, each character is a word. An
    item shorter than a shingle matches every document that has its words consecutively. Null and blank texts never
    match. IDs may be null or duplicated, since each row is evaluated on its own text. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    return (
        _find_matches(docs, items, rule)
        .select("doc_id", "item_id", "containment")
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per document with `doc_id`, a `contaminated` flag, `n_items` and their maximum `containment`.

    `n_short_items` counts matched items shorter than a shingle, whether or not they count as contamination. Null and
    blank texts are clean, as is every text if `items` is empty. Rows with null IDs and duplicate rows are preserved,
    other columns are ignored, and the result is empty if `docs` is empty.
    """
    aggregations = {
        "n_items": F.count_if(rule.contaminates),
        "containment": F.max(F.when(rule.contaminates, F.col("containment"))),
        "n_short_items": F.count_if("is_short"),
    }
    matches_by_doc = _find_matches(docs, items, rule).distinct().groupBy("row_key")
    match_stats = materialize(
        matches_by_doc.agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    joined = docs.select("doc_id", row_key(docs).alias("row_key")).join(
        broadcast_if_small(match_stats), "row_key", "left"
    )
    doc_stats = joined.fillna(0, list(aggregations))
    return doc_stats.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), *aggregations
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents `flag_contaminated` would flag, preserving all columns. Duplicate rows are treated alike."""
    contaminated_keys = materialize(
        _find_matches(docs, items, rule)
        .where(rule.contaminates)
        .select("row_key")
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("row_key"))
    return unpack_row(
        rows.join(broadcast_if_small(contaminated_keys), "row_key", "left_anti")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    keyed = docs.select(
        F.col("doc_id").cast("long"), row_key(docs).alias("row_key"), "text"
    )
    sets = materialize(
        _build_item_shingle_sets(items, rule.width).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    keys = materialize(_keys(sets, rule))
    (n_shingles,) = sets.select(F.zeroifnull(F.sum(F.size("shingles")))).first()
    partitions, n_keys = keys.select(
        F.collect_set(F.struct("width", "window")), F.count("*")
    ).first()
    probe = SketchProbe(
        sorted(SketchPartition(*row) for row in partitions),
        rule.factors,
        _build_bitmap_filter(keys, n_keys),
    )

    search = (
        _search_by_broadcast
        if 8 * (n_shingles + 2 * n_keys) <= rule.block_bytes
        else _search_by_join
    )
    overlaps = search(keyed, sets, keys.select("key", "item"), probe)
    matches = overlaps.where(
        100 * F.col("common") >= rule.threshold_pct * F.col("size")
    )
    is_short = (F.col("width") < rule.width).alias("is_short")
    containment = F.expr("common / size AS containment")
    return materialize(
        matches.select("doc_id", "row_key", "item_id", is_short, containment)
    )


def _build_item_shingle_sets(items: DataFrame, max_width: int) -> DataFrame:
    """Return the `item_id`, `width` and distinct `shingles` of each distinct item with at least one word."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = _tokenize_and_hash(batch["text"])
            widths = np.minimum(words.lengths, max_width).astype(np.int32)
            for width in set(widths.tolist()) - {0}:
                indices = np.flatnonzero(widths == width)
                sets = distinct(hash_shingles(words.take(indices), width))
                shingle_lists = pa.ListArray.from_arrays(
                    sets.offsets, sets.values.view(np.int64)
                )
                item_columns = {
                    "item_id": batch["item_id"].take(indices),
                    "width": widths[indices],
                }
                yield pa.record_batch(item_columns | {"shingles": shingle_lists})

    distinct_items = items.select(F.col("item_id").cast("long"), "text").distinct()
    return distinct_items.mapInArrow(
        shingle_batches, "item_id long, width int, shingles array<long>"
    )


def _keys(sets: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per `item` and sketch `key`, with the `width` and `window` of its sketch partition."""
    item_shingles = sets.select("item", F.explode("shingles").alias("shingle"))
    frequent_shingles = materialize(
        item_shingles.groupBy("shingle").count().where(F.col("count") > SHARED_ITEMS)
    )
    sorted_by_count = F.expr(
        "sort_array(collect_list(struct(count, shingle))).shingle AS shared"
    )
    shared_by_item = (
        lookup_join(item_shingles, frequent_shingles, "shingle", "count")
        .where("count IS NOT NULL")
        .groupBy("item")
        .agg(sorted_by_count)
    )

    size, factors = F.size("shingles"), rule.factors
    prefix_length = (
        size - F.ceil(rule.threshold_pct * size.cast("long") / 100) + 1
    ).cast("int")
    rarest_shingles = F.slice(
        F.concat(F.array_except("shingles", "shared"), "shared"), 1, prefix_length
    )
    parts = F.coalesce(
        F.transform(rarest_shingles, lambda shingle: F.array(shingle)),
        F.array("shingles"),
    )
    sketch_inputs = sets.join(shared_by_item.hint("merge"), "item", "left").select(
        "item", "width", F.explode(parts).alias("part")
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _to_ragged(batch["part"])
            widths = batch["width"].to_numpy()
            windows = 2 ** np.ceil(np.log2(parts.lengths)).astype(np.int64)
            item_columns = batch.drop_columns("part").append_column(
                "window", pa.array(windows)
            )
            for width, window in set(zip(widths.tolist(), windows.tolist())):
                indices = np.flatnonzero((widths == width) & (windows == window))
                keys = compute_item_keys(
                    parts.take(indices), SketchPartition(width, window), factors
                )
                yield item_columns.take(
                    np.repeat(indices, keys.shape[1])
                ).append_column("key", pa.array(keys.ravel()))

    return sketch_inputs.mapInArrow(
        sketch_batches, "item long, width int, window long, key long"
    )


def _build_bitmap_filter(keys: DataFrame, n_keys: int) -> np.ndarray:
    """Build a packed bitmap indexed by the low bits of each key."""
    n_bits = 1 << int(np.clip((128 * n_keys).bit_length(), *BITMAP_FILTER_BITS))
    bitmap_words = keys.groupBy(F.expr(f"key % {n_bits} DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(key % 64)))")
    )
    positions, bitmasks = (
        column.to_numpy() for column in bitmap_words.toArrow().columns
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[positions] = bitmasks
    return bitmap.view(np.uint8)


def _measure_overlap(
    batch: pa.RecordBatch,
    doc_shingles: RaggedArray,
    rows: np.ndarray,
    items: pa.StructArray,
    item_indices: np.ndarray,
) -> pa.RecordBatch:
    """Return the `common` shingle count and item `size` for each document-item pair in `rows` and `item_indices`."""
    item_ids, widths, sets = items.flatten()
    columns = {name: batch[name].take(rows) for name in ("doc_id", "row_key")}
    columns |= {
        "item_id": item_ids.take(item_indices),
        "width": widths.take(item_indices),
    }
    sizes = sets.value_lengths().take(item_indices).cast(pa.int64())
    return pa.record_batch(
        columns
        | {
            "size": sizes,
            "common": count_common(doc_shingles, rows, _to_ragged(sets), item_indices),
        }
    )


def _search_by_broadcast(
    keyed: DataFrame, sets: DataFrame, keys: DataFrame, probe: SketchProbe
) -> DataFrame:
    item_table = sets.toArrow().sort_by("item")
    key_table = keys.toArrow().sort_by("key")
    sorted_keys = key_table["key"].to_numpy()
    item_indices = np.searchsorted(
        item_table["item"].to_numpy(), key_table["item"].to_numpy()
    )
    items = pa.StructArray.from_arrays(
        [item_table[name].combine_chunks() for name in ITEM_FIELDS], ITEM_FIELDS
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for doc_shingles, rows, doc_keys in probe.keys(batch["text"]):
                hits = spans(
                    np.searchsorted(sorted_keys, doc_keys),
                    np.searchsorted(sorted_keys, doc_keys, "right"),
                )
                pairs = np.unique(
                    np.repeat(rows, hits.lengths) << 32 | item_indices[hits.values]
                )
                yield _measure_overlap(
                    batch, doc_shingles, pairs >> 32, items, pairs & 0xFFFFFFFF
                )

    return keyed.mapInArrow(search_batches, OVERLAP_SCHEMA)


def _search_by_join(
    keyed: DataFrame, sets: DataFrame, keys: DataFrame, probe: SketchProbe
) -> DataFrame:
    """Search by join, shuffling only the keys that pass the bitmap filter and the texts of candidate documents."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for _, rows, doc_keys in probe.keys(batch["text"]):
                yield pa.record_batch(
                    {"row_key": batch["row_key"].take(rows), "key": doc_keys}
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = _tokenize_and_hash(batch["text"])
            items = batch["items"].flatten()
            rows = np.repeat(np.arange(len(batch)), batch["items"].value_lengths())
            widths = items.field("width").to_numpy()
            for width in set(widths.tolist()):
                item_indices = np.flatnonzero(widths == width)
                yield _measure_overlap(
                    batch,
                    hash_shingles(words, width),
                    rows[item_indices],
                    items,
                    item_indices,
                )

    def join_with_salting(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
        materialized = materialize(rows)
        return salted_join(
            materialized, table, key, "count", materialized.groupBy(key).count()
        )

    hits = join_with_salting(
        keyed.mapInArrow(sketch_batches, "row_key binary, key long"), keys, "key"
    ).where("item IS NOT NULL")
    candidates = join_with_salting(
        hits.select("row_key", "item").distinct(), sets, "item"
    ).groupBy("row_key")
    candidate_lists = materialize(
        candidates.agg(F.collect_list(F.struct(*ITEM_FIELDS)).alias("items"))
    )
    candidate_docs = keyed.join(
        broadcast_if_small(candidate_lists.select("row_key")), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return candidate_docs.join(candidate_lists.hint("merge"), "row_key").mapInArrow(
        verify_candidates, OVERLAP_SCHEMA
    )


def _tokenize_and_hash(texts: pa.Array) -> RaggedArray:
    def normalize_words(words: pa.Array) -> pa.Array:
        return pc.replace_substring(
            pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION)), "ß", "ss"
        )

    return hash_words(
        *split_words(
            pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 "),
            normalize_words,
        )
    )


def _to_ragged(hashes: pa.ListArray) -> RaggedArray:
    offsets = hashes.offsets.to_numpy()
    return RaggedArray(
        hashes.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
    )
