"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from tallyroll.llm.queries import SCHEMAS
from tests.builders import make_df, write_parquet

TEXT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Word",
    "a\xa0b   É é İ",
    "😀 \x00 😀",
    "x" * 70_000,
]
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(ASCII_LOWERCASE_MAP if lower else {}),
    )


def shingles_of(text, width=5):
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def generate_words(seed, count, alphabet="bcdfghklmnprstvaeiou"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def prose(seed, n_words=80):
    """Generate text with two sentences per line and ten random words per sentence."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def make_texts_df(spark, texts):
    return make_df(spark, TEXT_SCHEMA, list(enumerate(texts)))


def make_document(doc_id, text, source="web"):
    return doc_id, text, "en", source, None if text is None else len(text)


def write_corpus_tables(folder, **tables):
    """Write all corpus tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_corpus_from_texts(folder, texts, **tables):
    return write_corpus_tables(
        folder, documents=[make_document(*row) for row in enumerate(texts)], **tables
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
