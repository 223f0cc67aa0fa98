"""Extract the main text of web pages by removing content that repeats across pages of the same host.

Each page is converted to a stream of markup and phrase tokens. Suffix arrays over a host's streams find the long token
runs that its pages share. Blocks covered by those runs are boilerplate, and the unique runs locate the article. Ads and
comments vary between pages, so elements whose markup identifies them as such non-content are removed beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm import joins
from tallyroll.llm.article import (
    Passage,
    select_article_passages,
    extract_passages,
    tokenize_passages,
)
from tallyroll.llm.columns import null_to_empty, row_hash, unpack_row
from tallyroll.llm.host_templates import (
    TemplateConfig,
    count_covering_pages,
    find_host_templates,
)
from tallyroll.llm.html_blocks import parse_layout
from tallyroll.llm.suffix_array import weights
from tallyroll.llm.words import lengths_to_offsets, slice_batches
from tallyroll.storage.scratch import create_scratch_folder, scratch_scope, write_table


@dataclass(frozen=True)
class HostTemplates:
    """The persisted output of `find_host_templates` for a crawl, reusable for later pages from the same hosts."""

    hosts: DataFrame
    repetition: TemplateConfig


def learn_templates(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> HostTemplates:
    """Learn each host's boilerplate template from the `url` and full `html` of all its pages.

    Duplicate pages and duplicate rows count once. Pages with no host or no text are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            streams = [
                tokenize_passages(extract_passages(parse_layout(html))).values.tobytes()
                for html in batch["html"].to_pylist()
            ]
            yield pa.record_batch(
                {"host": batch["host"], "tokens": pa.array(streams, pa.binary())}
            )

    pages_with_host = pages.select(
        _hash_host().alias("host"), null_to_empty("html").alias("html")
    ).where("host IS NOT NULL")
    path = f"{create_scratch_folder(pages.sparkSession)}/templates"
    with scratch_scope():
        hosts = find_host_templates(
            pages_with_host.mapInArrow(tokenize_batches, "host long, tokens binary"),
            config,
        )
        return HostTemplates(write_table(hosts, path), config)


def extract_main_text(pages: DataFrame, templates: HostTemplates) -> DataFrame:
    """Add each page's main `text`, its length `n_chars`, and `repeated_chars` (page characters in the host template).

    The text consists of the article's blocks in page order, joined by single spaces, with character references decoded
    and whitespace collapsed. It is empty for null or empty HTML and for pages that contain only boilerplate. HTML may be
    malformed, truncated or of any length. If a page has a null URL or is its host's only page, only its markup is used.

    Duplicate rows get the same text. Other columns are passed through unless an output column has the same name. Empty
    input yields an empty result.
    """
    min_words = templates.repetition.min_words

    @F.arrow_udf("text string, repeated_chars long")
    def extract_text(htmls: pa.Array, runs: pa.Array, host_pages: pa.Array) -> pa.Array:
        texts, repeated_chars = [], []
        for html, template, n_pages in zip(
            htmls, runs, host_pages.fill_null(0).to_pylist()
        ):
            passages = extract_passages(parse_layout(html.as_py()))
            repeat_counts = (
                _count_passage_repeats(passages, template, min_words)
                if template.is_valid and passages
                else [0] * len(passages)
            )
            texts.append(
                " ".join(
                    passage.text
                    for passage in select_article_passages(
                        passages, repeat_counts, n_pages
                    )
                ).encode()
            )
            repeated_chars.append(
                sum(
                    len(passage.text)
                    for passage, count in zip(passages, repeat_counts)
                    if count
                )
            )
        results = [pa.array(texts, pa.string()), pa.array(repeated_chars, pa.int64())]
        return pa.StructArray.from_arrays(results, ["text", "repeated_chars"])

    keyed_pages = pages.select(F.struct("*").alias("row"), _hash_host().alias("host"))
    # To avoid null-key skew, pages without a host use their row hash as the join key, which matches no template.
    keyed_pages = keyed_pages.withColumn(
        "host", F.coalesce("host", row_hash(keyed_pages))
    )
    (n_entries,) = templates.hosts.select(
        F.count("*") + F.zeroifnull(F.sum(F.array_size("runs")))
    ).first()
    if n_entries <= joins.BROADCAST_ROWS:
        joined = keyed_pages.join(F.broadcast(templates.hosts), "host", "left")
    else:
        joined = joins.salted_join(keyed_pages, templates.hosts, "host", "rows")
    extracted = joined.select(
        "row",
        extract_text(null_to_empty("row.html"), "runs", "host_pages").alias("found"),
    )
    with_lengths = extracted.select("row", "found.*").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return unpack_row(with_lengths, "text", "n_chars", "repeated_chars")


def _hash_host() -> Column:
    """Return a case-insensitive hash of the host in `url`, or null if there is no host."""
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    return F.when(host != "", F.xxhash64(host))


def _count_passage_repeats(
    passages: list[Passage], template: pa.ListScalar, min_words: int
) -> list[int]:
    """For each passage, count the pages that share more than half of its words."""
    stream = tokenize_passages(passages)
    runs, page_counts = (field.to_pylist() for field in template.values.flatten())
    coverage = count_covering_pages(
        stream.values, dict(zip(runs, page_counts)), min_words
    )
    word_counts = weights(stream.values)
    order = np.lexsort((coverage, stream.row_numbers()))
    word_counts[stream.offsets[:-1]] = 0
    word_offsets = lengths_to_offsets(word_counts[order])
    midpoints = (
        word_offsets[stream.offsets[:-1]] + word_offsets[stream.offsets[1:]]
    ) / 2
    return coverage[order][np.searchsorted(word_offsets, midpoints) - 1].tolist()
