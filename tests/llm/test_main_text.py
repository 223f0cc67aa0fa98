"""Test main text extraction on synthetic pages with known articles, and the suffix array against a naive sort."""

import html
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyroll.llm import joins
from tallyroll.llm.article import select_article_passages, extract_passages
from tallyroll.llm.host_templates import TemplateConfig, count_covering_pages
from tallyroll.llm.html_blocks import parse_layout
from tallyroll.llm.main_text import extract_main_text, learn_templates
from tallyroll.llm.queries import SCHEMAS, main_texts, read_table
from tallyroll.llm.suffix_array import (
    reverse_streams,
    count_streams_per_run,
    build_suffix_array,
)
from tallyroll.llm.words import RaggedArray, lengths_to_offsets
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import write_corpus_tables, prose

# Streams are drawn from three tokens with weights 1, 1 and 3.
STREAMS = st.lists(
    st.lists(st.sampled_from([0x1101, 0x2201, 0x3303]), max_size=14), max_size=5
)
NOTICE = "We use small files to count visits. Fine"
LICENCE = "This text may be copied if its source is named."
# Markup alone does not distinguish the notice from the article in any of these layouts.
LAYOUTS = {
    "flat": "<p>{notice}</p><h1>{title}</h1>{body}<p>{notice}</p><p>Top",
    "boxes": "<div>{links}</div><div class=b><h1>{title}</h1>{body}<div>{notice}</div></div><div class=c>{unique}",
    "table": "<h1>The Site</h1><table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{notice}<tr><td>{unique}</table>",
    "tagged": "<nav>{unique}</nav><article><h1>{title}</h1><p>{notice}</p>{body}</article><div>{unique}</div>",
    "thread": "<main><h1>{title}</h1>{body}<section><h2>{notice}</h2><ul><li>Al<p>{unique}</ul></section></main>",
}


def make_ragged(streams):
    return RaggedArray(
        np.array(sum(streams, []), np.uint64),
        lengths_to_offsets([len(stream) for stream in streams]),
    )


def make_site(layout, n_pages):
    """Yield (URL, HTML, article text) for each page. Every third article ends with the same licence."""
    for i in range(n_pages):
        title, unique = (prose(f"{layout}{i}{part}", 8) for part in "tu")
        lines = prose(f"{layout}{i}", 40 + 20 * (i % 4)).split("\n") + [LICENCE] * (
            i % 3 == 0
        )
        links = " ".join(f"<a href=/{word}>{word}</a>" for word in unique.split())
        body = "".join(f"<p>{line}</p>" for line in lines)
        page = LAYOUTS[layout].format(
            notice=NOTICE, title=title, body=body, links=links, unique=unique
        )
        yield f"https://{layout.upper() if i % 2 else layout}.example/{i}", page, " ".join(
            [title, *lines]
        )


def run_extraction(spark, pages, config=TemplateConfig()):
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(pages)],
    )
    templates = learn_templates(pages_df, config)
    return templates, extract_main_text(pages_df, templates)


def extract_article_text(page):
    passages = extract_passages(parse_layout(page))
    return " ".join(
        passage.text
        for passage in select_article_passages(passages, [0] * len(passages), 1)
    )


@given(STREAMS)
def test_suffix_and_lcp_arrays_match_naive_sort(streams):
    suffixes = [stream[start:] for stream in streams for start in range(len(stream))]
    order, lcp = build_suffix_array(make_ragged(streams))
    assert [suffixes[position] for position in order] == sorted(suffixes)
    assert lcp.tolist()[1:] == [
        len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]


@given(STREAMS)
def test_run_coverage_matches_brute_force_substring_counts(streams):
    def find_long_substrings(stream):
        spans = [(start, end) for end in range(len(stream) + 1) for start in range(end)]
        return {
            span: tuple(stream[slice(*span)])
            for span in spans
            if sum(t & 255 for t in stream[slice(*span)]) >= 4
        }

    stream_counts = Counter(
        substring
        for stream in streams
        for substring in set(find_long_substrings(stream).values())
    )
    run_counts = [
        count_streams_per_run(ragged, 4)
        for ragged in (make_ragged(streams), reverse_streams(make_ragged(streams)))
    ]
    template = {
        run: count
        for runs, counts in run_counts
        for run, count in zip(runs.tolist(), counts.tolist())
    }
    for stream in streams:
        spans = find_long_substrings(stream).items()
        counts_by_position = [
            [
                stream_counts[substring]
                for (start, end), substring in spans
                if start <= i < end
            ]
            for i in range(len(stream))
        ]
        coverage = count_covering_pages(np.array(stream, np.uint64), template, 4)
        assert coverage.tolist() == [
            max(counts, default=0) for counts in counts_by_position
        ]


def test_removes_host_boilerplate_regardless_of_sharding(spark, monkeypatch):
    pages = [page for layout in LAYOUTS for page in make_site(layout, 30)]
    pages += pages[:1] * 100
    articles = row_multiset(*enumerate(article for _, _, article in pages))
    assert all(
        NOTICE in extract_article_text(page)
        for url, page, _ in pages
        if "table" not in url.lower()
    )
    unsharded, texts_df = run_extraction(spark, pages)
    assert rows(texts_df, "page_id", "text") == articles

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    sharded, texts_df = run_extraction(spark, pages, TemplateConfig(shard_tokens=50))
    assert rows(sharded.hosts) == rows(unsharded.hosts)
    assert rows(texts_df, "page_id", "text") == articles


def test_preserves_article_text_of_near_duplicate_pages(spark):
    body = prose(0, 400).replace("\n", " ")
    pages = [
        ("http://a.example", f"<article><p>{body}<p>Take {n}.", f"{body} Take {n}.")
        for n in range(12)
    ]
    assert rows(run_extraction(spark, pages)[1], "text") == row_multiset(
        *((article,) for _, _, article in pages)
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_expected_text(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = read_table(spark, data_dir, "pages").collect()
    expected = row_multiset(
        *(
            (
                page_id,
                url,
                extract_expected_text(page),
                len(extract_expected_text(page)),
            )
            for page_id, url, page in pages
        )
    )
    assert (
        rows(main_texts(spark, data_dir), "page_id", "url", "text", "n_chars")
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;\n\t&eacute;&nbsp;x<b>y</b><br>z < 3",
            "a <b> &amp; é é xy z < 3",
        ),
        (
            "<title>t</title><script>'</p>'</script><STYLE>p</STYLE><!-- <p>c --><p title='a>b'>kept<script>cut",
            "kept",
        ),
        (
            "<main><header><h1>T</h1></header><p>a<form>f</form><p hidden>h<aside>s</aside><p>b</main><p>x",
            "T a b",
        ),
        (
            "<article><h1>T</h1><p>a</p><article>reply</article><div id=userComments>c</div></article>",
            "T a",
        ),
        (
            "<form><div class='with-sidebar'><h1>T</h1><p>all of it</p><div class='side sidebar'>s</div>",
            "T all of it",
        ),
        (
            "<nav><a href=/>Home</a><article class='post tag-social'><h1>T</h1><p>a <a href=/b>b</a> c",
            "T a b c",
        ),
        (
            "<div><h1>T</h1><p>some words</p><ul><li><a href=1>one</a><li><a href=2>two</a></ul></div>",
            "T some words",
        ),
        (
            "<title>A title | S</title><div>S</div><div class=t>A title</div><div><p>the text</div>",
            "A title the text",
        ),
        (
            "<article><h1>T</h1><p>a</p><div><h4>Sponsored</h4><p>buy</div><p>b<div><h3>2 Comments</h3><p>c",
            "T a b",
        ),
        (
            "<article><h1>T</h1><div>Advertisement</div><p>a <span class=ad><span>x</span>y</span> b<ins>c",
            "T a bc",
        ),
        (
            "<h1>T</h1><div><p>Sponsored<p>all that there is</div>",
            "T Sponsored all that there is",
        ),
        (
            "<h1>T</h1><p>one<p>two<h3>Your turn</h3><div><b>Al</b><p>hi</div><div><b>Bo</b><p>ho</div>",
            "T one two",
        ),
        (
            "<main><h1>T</h1><p>lead<div class=rest><p>one<p>two</div><div><pre>code</pre></div>",
            "T lead one two code",
        ),
        (
            "<div class=text><h1>T</h1><p>first</div><div class=text><p>second</div><div><p>x</div>",
            "T first second",
        ),
        (
            "<div class=c1><h1>T</h1><p>the story</div><div class=c2><p>the other column</div>",
            "T the story",
        ),
        (
            "<div class=sidebar-left><h1>T</h1><p>brief</div><div class=comments>a far longer debate</div>",
            "T brief",
        ),
        (
            "<title>News - A site</title><article><h2>News</h2><p>a</article><article><p>a teaser</article>",
            "News a",
        ),
        (
            "<title>News</title><form><div><h2>News</h2><p>all of it</div></form>",
            "News all of it",
        ),
        ("<h1>T</h1><p>text<h2>Comments (1)</h2><dl><dt>Al<dd>hi</dl>", "T text"),
        (
            "<h1>T</h1><p>text<h2>Responses</h2><p>were mixed",
            "T text Responses were mixed",
        ),
        ("<h1>T</h1><p>one<div><a href=/go>buy this</a></div><p>two", "T one two"),
        (
            "<h1>T</h1><p>in brief</p>"
            + "<div><b>Al</b><p>at very much greater length</div>" * 3,
            "T in brief",
        ),
        (
            "<h1>T</h1><p>one<ul><li>a</ul><p>two<ul><li>b</ul><p>three",
            "T one a two b three",
        ),
        (
            "<h1>T</h1><div><a href=/>go</a></div><p>one<div><a href=/>go</a></div><p>two",
            "T one two",
        ),
        (
            "<article><h1>T</h1><div class=s1><p>a<p>b</div><div class=s2><p>c</div><div class=s3><p>d",
            "T a b c d",
        ),
        (
            "<title>S | A title</title><div>S</div><div><h2>A title</h2><p>the text</div>",
            "A title the text",
        ),
        (
            "<div><h1>T</h1></div><div class=part-1><p>a</div><div class=part-2><p>b</div>",
            "T a b",
        ),
        (
            "<div class=c5><h1>T</h1><div class=c7><p>a</div><div class=c3><p>b</div></div><div class=c9><p>x",
            "T a b",
        ),
        (
            "<div><h1>T</h1>"
            + "<div><a href=/>go</a></div><div class=t><p>one</div>" * 2
            + "</div>side",
            "T one one",
        ),
        (
            "<header>h</header><div role=navigation>n</div><div class=cookie-bar>c</div><footer>f",
            "",
        ),
    ],
)
def test_extracts_article_using_markup_only(page, text):
    assert extract_article_text(page) == text


def test_handles_edge_case_pages_and_column_name_collisions(spark, tmp_path):
    long_text = prose(1, 200_000).replace("\n", " ")
    pages = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        (long_text, long_text),
        ('<p a="' * 50_000, ""),
        ("<!--" * 50_000, ""),
    ]
    pages.append(("<div>" * 50_000 + "deep" + "</p>" * 50_000, "deep"))
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(None, url, page) for url in (None, "x", "://h") for page, _ in pages],
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "runs", "row", "text"], F.lit("mine"))
    )
    actual = rows(
        extract_main_text(pages_df, learn_templates(pages_df)),
        "host",
        "runs",
        "row",
        "text",
        "n_chars",
    )
    assert actual == row_multiset(
        *[("mine", "mine", "mine", text, len(text)) for _, text in pages] * 3
    )
    assert main_texts(spark, write_corpus_tables(tmp_path)).collect() == []
