"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyroll.llm import joins, set_comparison
from tallyroll.llm.chosen_path import ChosenPathForest, compute_minhash_tokens
from tallyroll.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyroll.llm.queries import near_duplicate_classes
from tallyroll.llm.words import RaggedArray
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    write_corpus_from_texts,
    generate_words,
    make_texts_df,
    prose,
    shingles_of,
)

MEMBER_SCHEMA = "group bigint, member bigint, n_shingles bigint, text string"


def is_near_duplicate(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def expected_clusters(texts):
    shingle_sets, labels = [shingles_of(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and is_near_duplicate(
            shingle_sets[i], shingle_sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return row_multiset(
        *(
            (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
            for doc_id, label in enumerate(labels)
        )
    )


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def test_clusters_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD ",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a a a a a a a",
        "a a a a a",
    ]
    for seed in range(40):
        words = generate_words(seed, 45)
        # A Jaccard similarity of 30/40 is exactly at the threshold, and 30/41 is just below it.
        texts += [" ".join(words[:34]), " ".join(words[: 44 + seed % 2])]
    chain = generate_words(50, 400)
    long_text = generate_words(51, 30_000)
    texts += [" ".join(chain[start : start + 100]) for start in range(300, -1, -10)]
    texts += [
        " ".join(long_text),
        apply_random_edits(long_text, 500, random.Random(0)),
        " ".join(long_text[:20_000]),
    ]
    assert rows(
        near_duplicate_classes(spark, write_corpus_from_texts(tmp_path, texts))
    ) == expected_clusters(texts)


def test_splitting_large_nodes_and_groups_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(set_comparison, "BLOCK_TEXTS", 16)
    rng = random.Random(1)
    template = generate_words(1, 120)
    passage = generate_words(2, 30)
    texts = [
        apply_random_edits(template, rng.randint(1, 6), rng) for _ in range(150)
    ] + [prose(3)] * 100
    with_passage = [passage + generate_words(100 + seed, 50) for seed in range(100)]
    texts += [" ".join(words) for words in with_passage] + [
        apply_random_edits(words, 2, rng) for words in with_passage[:30]
    ]
    rng.shuffle(texts)
    assert rows(
        find_near_duplicates(
            make_texts_df(spark, texts), SimilarityConfig(leaf_size=24)
        )
    ) == expected_clusters(texts)


def make_templated_pages(unique_lengths):
    """Build pages that share a 96-shingle template, each with the given number of unique shingles."""
    template = generate_words(0, 100)
    return [
        " ".join(template + generate_words(seed, length))
        for seed, length in enumerate(unique_lengths, 1)
    ]


def test_pruning_by_unique_shingles_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(set_comparison, "BLOCK_TEXTS", 4)
    # Two templated pages are near-duplicates if they have at most 32 unique shingles combined.
    groups = [
        [0, *[32] * 20, *[33] * 20],
        [16, 16, *[17] * 40],
        [10, *[22] * 20, *[23] * 20],
        [0, 1, 40],
    ]
    group_ids = [group_id for group_id, lengths in enumerate(groups) for _ in lengths]
    pages = make_templated_pages([length for lengths in groups for length in lengths])
    texts = [
        " ".join(f"{word}{group_id}" for word in page.split())
        for group_id, page in zip(group_ids, pages)
    ]
    members = [
        (group_ids[member], member, len(shingles_of(text)), text)
        for member, text in enumerate(texts)
    ]
    edges_df = set_comparison.find_spanning_edges(
        make_df(spark, MEMBER_SCHEMA, members), 5, 75
    )
    adjacency = np.eye(len(texts), dtype=bool)
    for src, dst in edges_df.collect():
        adjacency[src, dst] = adjacency[dst, src] = True
    labels = set_comparison.label_connected_components(adjacency).tolist()
    actual = [
        (member, size, labels[member], labels[member] == member)
        for _, member, size, _ in members
    ]
    assert row_multiset(*actual) == expected_clusters(texts)
    assert len(set(labels)) == 21 + 41 + 21 + 2


def test_text_pruned_from_one_large_group_keeps_edges_in_another(spark, monkeypatch):
    monkeypatch.setattr(set_comparison, "BLOCK_TEXTS", 8)
    rng = random.Random(3)
    pages = make_templated_pages([400] * 4 + [30] * 40)
    # The first four pages match their template-free articles, but the only group they share is mostly other near-duplicates.
    articles = [" ".join(page.split()[100:]) for page in pages[:4]]
    texts = (
        pages
        + articles
        + [apply_random_edits(generate_words(99, 200), 1, rng) for _ in range(80)]
    )
    groups = [range(len(pages)), [*range(4), *range(len(pages), len(texts))]]
    sizes = [len(shingles_of(text)) for text in texts]
    members = [
        (group_id, member, sizes[member], texts[member])
        for group_id, member_ids in enumerate(groups)
        for member in member_ids
    ]
    adjacency = np.eye(len(texts), dtype=bool)
    for src, dst in set_comparison.find_spanning_edges(
        make_df(spark, MEMBER_SCHEMA, members), 5, 75
    ).collect():
        adjacency[src, dst] = adjacency[dst, src] = True
    labels = set_comparison.label_connected_components(adjacency).tolist()
    assert labels[len(pages) : len(pages) + 4] == [0, 1, 2, 3]
    actual = [
        (member, sizes[member], label, label == member)
        for member, label in enumerate(labels)
    ]
    assert row_multiset(*actual) == expected_clusters(texts)


def test_skips_pairwise_comparison_for_pages_sharing_only_a_template(
    spark, monkeypatch
):
    monkeypatch.setattr(set_comparison, "BLOCK_TEXTS", 16)
    members = [
        (0, member, 126, text)
        for member, text in enumerate(make_templated_pages([30] * 800))
    ]
    # Each tile emits one edge per text.
    assert set_comparison.find_spanning_edges(
        make_df(spark, MEMBER_SCHEMA, members), 5, 75
    ).count() < 3 * len(members)


def test_templated_pages_with_print_versions_scale_linearly(spark, monkeypatch):
    monkeypatch.setattr(set_comparison, "BLOCK_TEXTS", 16)
    texts = [
        version
        for page in make_templated_pages([30] * 400)
        for version in (page, f"{page} print")
    ]
    members = [(0, member, 126 + member % 2, text) for member, text in enumerate(texts)]
    edges = set_comparison.find_spanning_edges(
        make_df(spark, MEMBER_SCHEMA, members), 5, 75
    ).collect()
    assert {(src, dst) for src, dst in edges if src != dst} == {
        (member + 1, member) for member in range(0, len(texts), 2)
    }
    assert len(edges) < 4 * len(members)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c = map(prose, range(3))
    docs = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a + " more"),
        (7, text_b),
        *[(None, text_c), (9, None)] * 2,
    ]
    extra_columns = dict.fromkeys(["kept", "row_key", "row", "count"], F.lit("mine"))
    deduplicated_df = drop_near_duplicates(
        make_df(spark, TEXT_SCHEMA, docs).withColumns(extra_columns)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *extra_columns]
    assert rows(deduplicated_df) == row_multiset(
        *(
            (*row, *["mine"] * 4)
            for row in [(5, text_a), (7, text_b), (None, text_c), (9, None)]
        )
    )


def test_adjacency_matrix_matches_exact_jaccard_comparison(monkeypatch):
    monkeypatch.setattr(set_comparison, "MATRIX_COLUMNS", 7)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("aAb", k=rng.randint(1, 60))) for _ in range(80)]
    expected = [
        [is_near_duplicate(shingles_of(left), shingles_of(right)) for right in texts]
        for left in texts
    ]
    assert (
        set_comparison.build_adjacency_matrix(pa.array(texts), 5, 75).tolist()
        == expected
    )


def test_minhash_match_rate_estimates_jaccard_similarity():
    elements = np.random.default_rng(0).integers(0, 2**64, (500, 40), np.uint64)
    superset_tokens, subset_tokens = (
        compute_minhash_tokens(
            RaggedArray(elements[:, :size].ravel(), np.arange(501) * size), 0
        )
        for size in (40, 30)
    )
    match_rates = (superset_tokens == subset_tokens).mean(axis=1)
    assert abs(match_rates.mean() - 0.75) < 0.01
    assert match_rates.std() < 1.15 * np.sqrt(0.75 * 0.25 / superset_tokens.shape[1])


def test_higher_recall_requires_more_trees():
    assert (
        1
        == ChosenPathForest(1.0).trees
        < ChosenPathForest(0.75, recall=0.9).trees
        < ChosenPathForest(0.75, recall=0.999).trees
    )
