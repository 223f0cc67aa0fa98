"""Test spelling variant grouping against a brute-force pairwise comparison. The misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, permutations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tallyroll.llm import joins, part_enum
from tallyroll.llm.spelling_variants import SpellingConfig, group_spelling_variants
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_texts_df,
    uses_python_udf,
)


def is_spelling_neighbor(first, second):
    prefix_len = len(commonprefix([first, second]))
    suffix_pairs = [
        (first[prefix_len + 1 :], second[prefix_len + 1 :]),
        (first[prefix_len:], second[prefix_len + 1 :]),
        (first[prefix_len + 1 :], second[prefix_len:]),
    ]
    return first != second and any(left == right for left, right in suffix_pairs)


def extract_alpha_tokens(text):
    return re.findall(r"[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def expected_groups(tokens):
    counts = {
        word: n for word, n in Counter(tokens).items() if len(word) >= 6 and n >= 5
    }
    neighbors = {
        word: [other for other in counts if is_spelling_neighbor(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return row_multiset(
        *(
            (
                w,
                preferred_forms.get(w),
                find_root(w),
                n,
                len(neighbors[w]),
                counts.get(preferred_forms.get(w)),
            )
            for w, n in counts.items()
        )
    )


def test_groups_match_brute_force_reference(spark):
    rng, long_word = random.Random(0), "ab" * 2_000
    words = ["".join(rng.choices("abéÉ", k=rng.randint(5, 8))) for _ in range(700)]
    texts = [
        " ".join([word] * rng.choice([1, 4, 5, 5, 24, 25, 25, 130])) for word in words
    ]
    texts += [
        *EDGE_CASE_TEXTS * 5,
        f"{long_word}, " * 25,
        f"{long_word[1:].upper()}7" * 5,
    ]
    groups = group_spelling_variants(make_texts_df(spark, texts))
    assert rows(groups) == expected_groups(
        word for text in texts for word in extract_alpha_tokens(text)
    )
    assert not uses_python_udf(groups)


def test_resolves_preferred_forms_ties_and_roots(spark):
    counts = {
        "Colours": 125,
        "colors": 25,
        "colorz": 5,
        "colorb": 25,
        "colorc": 24,
        "loocrs": 9,
        "colorq": 4,
    }
    docs = make_df(
        spark,
        TEXT_SCHEMA,
        [(None, word) for word, n in counts.items() for _ in range(n)],
    )
    assert rows(
        group_spelling_variants(
            docs.withColumns(dict.fromkeys(["word", "n", "written"], F.lit(0)))
        )
    ) == row_multiset(
        ("colours", None, "colours", 125, 1, None),
        ("colors", "colours", "colours", 25, 4, 125),
        ("colorb", None, "colorb", 25, 3, None),
        ("colorc", None, "colorc", 24, 3, None),
        ("colorz", "colorb", "colorb", 5, 3, 25),
        ("loocrs", None, "loocrs", 9, 0, None),
    )


@pytest.mark.parametrize("parts", [3, 7])
def test_finds_all_pairs_in_oversized_anagram_buckets(spark, monkeypatch, parts):
    monkeypatch.setattr(part_enum, "BUCKET_WORDS", 4)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    words = {
        "x",
        "y",
        "xy",
        *(
            "stem" + "".join(suffix)
            for size in (3, 4)
            for suffix in permutations("aabc😀", size)
        ),
    }
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    pairs_df = part_enum.find_one_edit_pairs(
        make_df(spark, "word string", [(word,) for word in words]), parts
    )
    assert rows(pairs_df) == row_multiset(
        *(pair for pair in combinations(sorted_words, 2) if is_spelling_neighbor(*pair))
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert group_spelling_variants(make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        SpellingConfig(dominance=1)
