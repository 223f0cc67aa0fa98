"""Test the containment search against a brute-force comparison of all benchmark items and documents."""

import random

import pytest
from pyspark.sql import functions as F

from tallyroll.llm import decontamination
from tallyroll.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from tallyroll.llm.queries import SCHEMAS, benchmark_contamination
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

# A synthetic benchmark question.
BENCHMARK_ITEM = (
    "Welche Straße führt vom alten Hafen über den Hügel zur größten Brücke?"
)


def test_finds_all_contained_items_regardless_of_document_length(spark):
    rng = random.Random(0)
    items = [
        generate_words(seed, rng.choice([5, 6, 9, 14, 21, 37, 60, 300]))
        for seed in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS]
    for i in range(300):
        words, item = generate_words(
            1000 + i, rng.choice([0, 7, 100, 100, 3_000])
        ), rng.choice(items)
        offset = rng.randint(0, len(words))
        n_shingles = round((len(item) - 4) * rng.choice([0.5, 0.72, 0.75, 0.8, 1]))
        texts.append(" ".join(words[:offset] + item[: n_shingles + 4] + words[offset:]))
    item_texts = [*map(" ".join, items), None, "", "word"]

    item_shingles = [
        (item_id, item)
        for item_id, item in enumerate(map(shingles_of, item_texts))
        if item
    ]
    expected = [
        (doc_id, item_id, len(item & text) / len(item))
        for doc_id, text in enumerate(map(shingles_of, texts))
        for item_id, item in item_shingles
        if 100 * len(item & text) >= 75 * len(item)
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], list(enumerate(item_texts)))
    matches_df = find_contained_items(
        make_texts_df(spark, texts), benchmark_df, ContainmentRule(block_bytes=20_000)
    )
    assert rows(matches_df) == row_multiset(*expected)
    assert 150 < len(expected) < 280


def test_matching_ignores_case_and_punctuation(spark, tmp_path):
    texts = [
        prose(1),
        f'{prose(2, 20_000)} "{BENCHMARK_ITEM}"',
        BENCHMARK_ITEM.upper().replace(" ", "!! | "),
        None,
    ]
    folder = write_corpus_from_texts(
        tmp_path,
        texts,
        benchmark=[(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, BENCHMARK_ITEM)],
    )
    flags_df = benchmark_contamination(spark, folder)
    assert rows(flags_df) == row_multiset(
        (0, False, 0, 0.0, 0),
        (1, True, 2, 1.0, 0),
        (2, True, 2, 1.0, 0),
        (3, False, 0, 0.0, 0),
    )


def test_drops_rows_by_text_despite_duplicate_or_null_ids(spark):
    clean_rows = [(1, prose(1)), (None, None), (None, None), (2, "")]
    extra_cols = dict.fromkeys(["row_key", "item_id"], F.lit(0))
    docs_df = make_df(
        spark,
        TEXT_SCHEMA,
        [
            *clean_rows,
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    ).withColumns(extra_cols)
    clean_df = drop_contaminated(
        docs_df, make_df(spark, SCHEMAS["benchmark"], [(None, BENCHMARK_ITEM)])
    )
    assert rows(clean_df) == row_multiset(*[(*row, 0, 0) for row in clean_rows])
    assert (
        drop_contaminated(docs_df, make_df(spark, SCHEMAS["benchmark"], [])).count()
        == 7
    )


def test_finds_items_with_repeated_or_non_contiguous_shingles(spark):
    items, texts = [], []
    for seed in range(0, 40, 2):
        repeated_phrase, question = generate_words(seed, 6), generate_words(
            seed + 1, 37
        )
        filler = generate_words(1000 + seed, 6_000)
        chunks = [
            [*filler[200 * i : 200 * i + 200], *question[i : i + 5]] for i in range(25)
        ]
        items += [repeated_phrase * 400, question]
        texts += [
            filler[:3_000] + repeated_phrase * 2 + filler[3_000:],
            sum(chunks, []),
        ]
    benchmark_df = make_df(
        spark, SCHEMAS["benchmark"], list(enumerate(map(" ".join, items)))
    )
    matches_df = find_contained_items(
        make_texts_df(spark, map(" ".join, texts)), benchmark_df
    )
    assert rows(matches_df) == row_multiset(
        *[(i, i, 25 / 33 if i % 2 else 1.0) for i in range(40)]
    )


def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark):
    rng = random.Random(1)
    items = [
        " ".join(rng.choices("abcdef", k=length)) for length in [1, 2, 3, 4, 5] * 4
    ]
    texts = [
        *items,
        *(
            " ".join(rng.choices("abcdef", k=length))
            for length in [0, 1, 2, 3, 4, 5, 40, 3_000] * 5
        ),
    ]
    expected = [
        (doc_id, item_id, 1.0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {text} "
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], list(enumerate([*items, "?!"])))
    assert rows(
        find_contained_items(make_texts_df(spark, texts), benchmark_df)
    ) == row_multiset(*expected)


def test_finds_items_in_languages_without_word_separators(spark):
    # The questions and their surrounding texts are synthetic.
    items = [
        "哪条路从旧港口翻过山丘通向最大的桥？",
        "いちばん長いトンネルはどこですか",
        "สะพานไหนใหญ่ที่สุด",
        "旧港口",
    ]
    texts = [
        f"请问{items[0][:-1]}?请回答。",
        f"では{items[1]}と聞いた。",
        f"ถามว่า{items[2]}ในเมือง",
        "港口很旧，桥很大。",
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], list(enumerate(items)))
    matches_df = find_contained_items(make_texts_df(spark, texts), benchmark_df)
    assert rows(matches_df) == row_multiset(
        (0, 0, 1.0), (0, 3, 1.0), (1, 1, 1.0), (2, 2, 1.0)
    )


def test_short_items_are_reported_but_drop_documents_only_when_enabled(spark):
    docs_df = make_texts_df(spark, ["A cat sat.", f"(a) {BENCHMARK_ITEM}", prose(1)])
    benchmark_df = make_df(
        spark, SCHEMAS["benchmark"], [(1, "(A)"), (2, BENCHMARK_ITEM)]
    )
    flags_df = flag_contaminated(docs_df, benchmark_df)
    assert rows(flags_df) == row_multiset(
        (0, False, 0, 0.0, 1), (1, True, 1, 1.0, 1), (2, False, 0, 0.0, 0)
    )
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == row_multiset(
        (0,), (2,)
    )
    assert rows(
        drop_contaminated(
            docs_df, benchmark_df, ContainmentRule(short_items_count=True)
        ),
        "doc_id",
    ) == row_multiset((2,))


@pytest.mark.parametrize("block_bytes", [0, 1 << 30])
def test_phrase_shared_by_all_inputs_generates_no_candidate_pairs(
    spark, monkeypatch, block_bytes
):
    phrase = generate_words(0, 9)
    verified_pairs = spark.sparkContext.accumulator(0)
    items = [phrase + generate_words(i + 1, 3 + i % 20) for i in range(400)]
    texts = [" ".join(generate_words(1000 + i, 40) + phrase) for i in range(400)]
    texts += [
        " ".join(item[i % 3 : len(item) - i % 5]) for i, item in enumerate(items[:60])
    ]
    original_count_common = decontamination.count_common

    def count_common_spy(runs, pairs, sets, found):
        verified_pairs.add(len(pairs))
        return original_count_common(runs, pairs, sets, found)

    monkeypatch.setattr(decontamination, "count_common", count_common_spy)
    benchmark_df = make_df(
        spark, SCHEMAS["benchmark"], list(enumerate(map(" ".join, items)))
    )
    matches = rows(
        find_contained_items(
            make_texts_df(spark, texts),
            benchmark_df,
            ContainmentRule(block_bytes=block_bytes),
        )
    )
    item_shingles = [shingles_of(" ".join(item)) for item in items]
    containment_scores = [
        (doc_id, item_id, len(item & text) / len(item))
        for doc_id, text in enumerate(map(shingles_of, texts))
        for item_id, item in enumerate(item_shingles)
    ]
    assert matches == row_multiset(
        *(pair for pair in containment_scores if pair[2] >= 0.75)
    )
    non_phrase_shingles = [
        shingles_of(text) - shingles_of(" ".join(phrase)) for text in texts
    ]
    assert (
        20
        < len(matches)
        <= verified_pairs.value
        <= sum(
            bool(item & text) for text in non_phrase_shingles for item in item_shingles
        )
    )
