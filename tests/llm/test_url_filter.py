"""Test URL rules on hand-written cases and character n-gram models against a reference. All URLs are synthetic."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyroll.llm import joins
from tallyroll.llm.queries import URL_RULES, url_verdicts
from tallyroll.llm.url_filter import END, START, UrlRule, classify_urls
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    collect_by_id,
    write_corpus_tables,
    generate_words,
    uses_python_udf,
)

PAGE_URL_SCHEMA = "page_id bigint, url string"
MATCHED_URL_CASES = {
    "https://WWW.Example.COM/en/1?x=/#y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/2": ("example.com", "/en/2", "example.com/en/", "block"),
    "http://xwww.example.com/en/": (
        "xwww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "://É.net/fr/\n😀#z": ("É.net", "/fr/\n😀", "net/fr/", "block"),
    "http://net/es/" + "x" * 50_000: ("net", "/es/" + "x" * 50_000, "net/es/", "block"),
}
UNMATCHED_URL_CASES = {
    None: ("", ""),
    "": ("", ""),
    "example.com/en/": ("", ""),
    "http://example.com?next=http://b.com/": ("example.com", ""),
    "http://example.com:80/en/": ("example.com:80", "/en/"),
    "http://a.net/es": ("a.net", "/es"),
}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    urls = [*MATCHED_URL_CASES, *UNMATCHED_URL_CASES]
    result = url_verdicts(
        spark,
        write_corpus_tables(
            tmp_path, pages=[(page_id, url, None) for page_id, url in enumerate(urls)]
        ),
    )
    rows_by_url = {urls[row.page_id]: row for row in result.collect()}
    assert {
        url: rows_by_url[url][1:5] for url in MATCHED_URL_CASES
    } == MATCHED_URL_CASES
    assert {
        url: rows_by_url[url][1:3] for url in UNMATCHED_URL_CASES
    } == UNMATCHED_URL_CASES
    assert all(
        rows_by_url[url].rule is None and rows_by_url[url].verdict in ("allow", "block")
        for url in UNMATCHED_URL_CASES
    )
    assert not uses_python_udf(result)


def mean_log_likelihood(url, training_urls, alphabet, order):
    counts_by_context = defaultdict(Counter)
    for padded in (
        START * order + training_url + END for training_url in training_urls
    ):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                counts_by_context[padded[pos - length : pos]][padded[pos]] += 1
    padded, total = START * order + url + END, 0.0
    for pos in range(order, len(padded)):
        probability = 1 / len(alphabet)
        for counts in filter(
            None,
            (
                counts_by_context[padded[pos - length : pos]]
                for length in range(order + 1)
            ),
        ):
            probability = (counts[padded[pos]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


@pytest.mark.parametrize("broadcast_rows", [0, 300])
def test_unmatched_urls_are_classified_by_likelihood_ratio(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    allow_templates = [
        f"https://{word}.%s/articles/{word}" for word in generate_words(1, 60)
    ]
    block_templates = [f"http://win-{i * 7919}.%s/casino?bonus={i}" for i in range(60)]
    labeled_urls = {
        "allow": [url % "test" for url in allow_templates[:50]],
        "block": [url % "invalid" for url in block_templates[:50]],
    }
    unmatched_urls = [
        url % "example" for url in allow_templates[50:] + block_templates[50:]
    ]
    urls = (
        unmatched_urls
        + labeled_urls["allow"]
        + labeled_urls["block"]
        + labeled_urls["block"][:1] * 100
    )
    pages = make_df(spark, PAGE_URL_SCHEMA, list(enumerate(urls))).withColumns(
        dict.fromkeys(["gram", "rule", "host"], F.lit(1))
    )

    rows_by_id = collect_by_id(
        classify_urls(
            pages, [UrlRule("allow", "test"), UrlRule("block", "invalid")], order=3
        )
    )
    assert len(rows_by_id) == len(urls)
    assert [rows_by_id[page_id].verdict for page_id in range(20)] == ["allow"] * 10 + [
        "block"
    ] * 10
    alphabet = set("".join(urls) + END)
    for page_id in (0, 19):
        allow_score, block_score = (
            mean_log_likelihood(
                urls[page_id],
                [url for url in class_urls if zlib.crc32(url.encode()) % 5],
                alphabet,
                3,
            )
            for class_urls in labeled_urls.values()
        )
        assert rows_by_id[page_id].log_ratio == pytest.approx(block_score - allow_score)


def test_allows_all_urls_without_training_examples(spark):
    result = classify_urls(
        make_df(spark, PAGE_URL_SCHEMA, [(None, "http://a.org/")] * 2), []
    )
    assert rows(result, "page_id", "verdict", "block_probability") == row_multiset(
        *[(None, "allow", 0.5)] * 2
    )


def test_empty_input(spark):
    assert classify_urls(make_df(spark, PAGE_URL_SCHEMA, []), URL_RULES).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "com")


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "a.org", "/"), UrlRule("allow", "org", "/xy")]
    pages = make_df(spark, PAGE_URL_SCHEMA, [(1, "http://a.org/xyz")])
    for ordered_rules in (rules, rules[::-1]):
        assert rows(
            classify_urls(pages, ordered_rules), "rule", "verdict"
        ) == row_multiset((ordered_rules[0].name, ordered_rules[0].verdict))
