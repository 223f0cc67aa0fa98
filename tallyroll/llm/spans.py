"""Find, format and mask text spans using only Spark SQL expressions.

Offsets are zero-based code point positions, and end offsets are exclusive. No operation is quadratic in the text
length or the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.llm.columns import bind_once

CONTEXT_CHARS = 40
# Spark locates a code point by scanning from the start of the string, so long texts are split into fixed-size pages.
PAGE_CHARS = 1024


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda value, i: combine(value, _element_or_zero(acc, i - stride))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return bind_once(numbers, scan)


def _element_or_zero(numbers: Column, index: Column) -> Column:
    """Return the array element at `index`, or 0 if the index is out of bounds."""
    return F.coalesce(F.get(numbers, index), F.lit(0))


def find_matches(text: Column, searches: Iterable[tuple[str, Column]]) -> Column:
    """Return the leftmost non-overlapping matches for each (pattern, prefilter) pair in `searches`.

    Each match has `start`, `end`, `value`, and `before` and `after` context that stops at the adjacent matches.
    The pattern must not match the empty string. The prefilter is a cheap condition that must hold for every text
    containing a match; texts that fail it are skipped.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            _prefix_scan(segment_lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.substring(F.get(gaps, i), -CONTEXT_CHARS, CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(F.get(gaps, i + 1), 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def split_on_pattern(pattern: str, prefilter: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            return F.array(values, F.when(F.size(values) > 0, F.split(text, pattern)))

        return F.when(
            prefilter,
            bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps),
        )

    splits = F.array(*[split_on_pattern(*search) for search in searches])
    return F.transform(
        splits, lambda parts: F.coalesce(build_matches(parts[0], parts[1]), F.array())
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets, for spans sorted by start."""
    return _prefix_scan(spans["end"], F.greatest)


def drop_contained_spans(
    spans: Column, protected: Callable[[Column], Column]
) -> Column:
    """Drop spans contained in an earlier span unless they are `protected`. `spans` must be sorted by start."""

    def prune(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: protected(span)
            | (span["end"] > _element_or_zero(max_ends, i - 1)),
        )

    return bind_once(
        spans,
        lambda arr: bind_once(
            _running_max_end(arr), lambda max_ends: prune(arr, max_ends)
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with `[KIND]`. Overlapping spans share the first span's placeholder."""

    def apply_masks(pages: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page = (start / PAGE_CHARS).cast("int")
            last_page = (end / PAGE_CHARS).cast("int")
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substring(page_text, start % PAGE_CHARS + 1, end - start)

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = _element_or_zero(max_ends, i - 1)
            segment = F.concat(
                slice_text(prev_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= prev_end, segment)

        return F.concat(
            F.array_join(F.transform(spans, mask_span), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    masked = bind_once(
        text_pages,
        lambda pages: bind_once(
            _running_max_end(spans), lambda max_ends: apply_masks(pages, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
