"""Test the secret scanner against Python's regular expressions and across incremental runs. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from tallyroll.llm.queries import secret_spans
from tallyroll.llm.secret_ledger import SecretLedger, SecretRule
from tallyroll.llm.spans import format_spans
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_corpus_from_texts,
    uses_python_udf,
)

REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    *" =:'\n😀x",
    "Token=",
    "API_KEY",
    "paſswd=",
    'secret": "',
    "AKIA",
    "AKIAEXAMPLE",
    "0123456",
    "abcdef01",
]
SECRET_EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "Xy" * 18,
    "slack_token": "xoxb-" + "made-up-" * 3,
    "web_token": "eyJmadeUpHead.eyJmadeUpBody." + "Z" * 16,
    "url_login": "nobody:made-up",
}


def plain_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [f"😀 db://{secret}@host" for secret in SECRET_EXAMPLES.values()]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(50))) for _ in range(500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "f" * 200_000,
        "0123456789abcdef " * 5_000,
        *[texts[-1]] * 50,
    ]
    result = secret_spans(spark, write_corpus_from_texts(tmp_path, texts))
    rows_by_id = collect_by_id(result)
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        assert rows_by_id[doc_id][1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))
    assert all(
        sum(row[column] for row in rows_by_id.values()) > 10 for column in range(1, 4)
    )
    for doc_id, (kind, secret) in enumerate(SECRET_EXAMPLES.items()):
        assert rows_by_id[doc_id].spans == f"{kind}:7:{7 + len(secret)}"
    assert not uses_python_udf(result)


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger = SecretLedger(spark, f"{tmp_path}/ledger")
    pin_rule = SecretRule("pin", "pin[0-9]{2}")
    key_rule = SecretRule("key", "key[0-9]")
    updated_pin_rule = replace(pin_rule, pattern="pin[0-9]{3}")

    def scan(versions, *rules):
        df = make_df(
            spark, "blob string, places int, text string", versions
        ).withColumn("spans", F.lit("replaced"))
        return rows(
            ledger.scan(df, rules).select(
                "blob", "places", format_spans(F.col("spans"))
            )
        )

    def count_scans_by_rule():
        return rows(ledger.entries().select(F.explode("rule_versions")))

    assert not scan([], pin_rule, key_rule)
    history = [
        ("a.py", 1, "pin123 key4"),
        ("a.py", 2, None),
        *[(None, 2, "pin123 key4")] * 2,
    ]
    both_spans = "pin:0:5,key:7:11"
    assert scan(history, pin_rule, key_rule) == row_multiset(
        ("a.py", 1, both_spans), ("a.py", 2, ""), *[(None, 2, both_spans)] * 2
    )
    moved_batch = [("moved.py", 3, "pin123 key4"), ("b.py", 3, "")]
    assert scan(moved_batch, key_rule) == row_multiset(
        ("moved.py", 3, "key:7:11"), ("b.py", 3, "")
    )
    assert count_scans_by_rule() == {(pin_rule.version,): 2, (key_rule.version,): 2}

    next_batch = [history[0], ("c.py", 4, "key5")]
    assert scan(next_batch, updated_pin_rule, key_rule) == row_multiset(
        ("a.py", 1, "pin:0:6,key:7:11"), ("c.py", 4, "key:0:4")
    )
    assert count_scans_by_rule() == {
        (pin_rule.version,): 2,
        (key_rule.version,): 3,
        (updated_pin_rule.version,): 2,
    }
