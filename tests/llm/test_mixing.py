"""Test mixing targets against hand-computed values, and sampling against a full sort of each source."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyroll.llm import joins
from tallyroll.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix_documents,
    named_weights,
)
from tallyroll.llm.queries import SCHEMAS, SOURCE_MIX, read_table, source_mix
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    collect_by_id,
    write_corpus_tables,
    make_document,
    uses_python_udf,
)

# The sources have weights 5, 2, 1, 5 and 2 and share a 60,000-word budget. Both weight-5 sources are capped
# immediately, and "a" is capped once their excess is redistributed. That leaves 38,000 words for weights 1 and 2.
SOURCE_SIZES = {"Z": 1_000, "a": 10_000, "￿": 14_000, "😀": 0, None: 15_000}
TARGETS = {"Z": 2_000, "a": 20_000, "￿": 38_000 / 3, "😀": 0, None: 76_000 / 3}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, docs = random.Random(0), []
    for source, remaining in SOURCE_SIZES.items():
        docs += [
            make_document(len(docs), None, source),
            make_document(len(docs) + 1, " \n", source),
        ]
        while remaining:
            size = min(remaining, rng.choice([1, 5, 20, 100, 300]))
            docs.append(make_document(len(docs), "w\xa0w\t" * size, source))
            remaining -= size
    return write_corpus_tables(tmp_path_factory.mktemp("mix"), documents=docs)


@pytest.fixture(scope="module")
def allocation(spark, folder):
    result_df = source_mix(spark, folder)
    assert not uses_python_udf(result_df)
    return collect_by_id(result_df)


def test_source_totals_are_close_to_capped_targets(allocation):
    sampled_words = Counter()
    for row in allocation.values():
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 300 / 2
        for source, target in TARGETS.items()
    )


def test_sample_is_prefix_of_pareto_ranking(spark, folder, allocation):
    hashes = dict(
        read_table(spark, folder, "documents")
        .selectExpr("doc_id", "xxhash64(0, doc_id, text)")
        .collect()
    )
    rows_by_source = defaultdict(list)
    for row in filter(lambda row: row.size, allocation.values()):
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        full_copies, remaining = divmod(TARGETS[source], SOURCE_SIZES[source])
        rate = max(remaining, 1e-9) / sum(
            math.log1p(row.size) * row.size for row in source_rows
        )
        ranks = {}
        for row in source_rows:
            uniform = hashes[row.doc_id] % 2**64 / 2**64
            inclusion_prob = min(rate * math.log1p(row.size), 1 - 1e-12)
            ranks[row] = uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob
        for row in sorted(source_rows, key=ranks.get):
            assert row.copies == full_copies + (2 * remaining >= row.size)
            remaining -= row.size


def test_mixed_corpus_is_independent_of_partitioning(
    spark, folder, allocation, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    extra_columns = dict.fromkeys(["size", "target", "draw", "copy"], F.lit("mine"))
    mixed_df = mix_documents(
        read_table(spark, folder, "documents")
        .repartition(5)
        .withColumns(extra_columns),
        SOURCE_MIX,
    )
    expected = [
        (row.doc_id, "mine", "mine", copy + 1)
        for row in allocation.values()
        for copy in range(row.copies)
    ]
    assert rows(mixed_df, "doc_id", "size", "copy", "copy_") == row_multiset(*expected)


def test_max_copies_can_leave_budget_unfilled(spark):
    docs = [
        *[make_document(None, "a b", "books")] * 2,
        make_document(1, "w " * 100_000, "spam"),
    ]
    allocated_df = allocate_copies(
        make_df(spark, SCHEMAS["documents"], docs),
        MixConfig(named_weights({"books": 1}), max_copies=3),
    )
    assert rows(allocated_df, "doc_id", "target", "taken") == row_multiset(
        *[(None, 12.0, 6)] * 2, (1, 0.0, 0)
    )


def test_sources_meet_targets_despite_many_duplicate_rows(spark):
    duplicates = [
        (7, "a b c", lang, source, 5)
        for lang in ("en", "fr") * 400
        for source in ("web", None)
    ]
    docs_df = make_df(
        spark,
        SCHEMAS["documents"],
        [*duplicates, *[make_document(doc_id, "w " * 4) for doc_id in range(100)]],
    )
    config = MixConfig(named_weights({"web": 7, None: 6}))

    totals = (
        allocate_copies(docs_df, config)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert {row.source: row.target for row in totals} == {"web": 4_200, None: 3_600}
    assert all(
        abs(sampled_words - target) <= 4 / 2 for _, target, sampled_words in totals
    )

    mixed_df = mix_documents(docs_df, config)
    assert rows(mixed_df) == rows(mix_documents(docs_df.repartition(5), config))
    word_counts_df = mixed_df.groupBy("source").agg(
        F.sum(F.regexp_count("text", F.lit(r"\w")))
    )
    assert rows(word_counts_df) == row_multiset(
        *[(source, sampled_words) for source, _, sampled_words in totals]
    )
