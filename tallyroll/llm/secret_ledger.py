"""Incrementally scan every version of every file for secrets.

Each text is a blob keyed by its SHA-256. The ledger records which rule versions have been applied to each blob and
where they matched, so no scan is repeated. It stores only match offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.expressions import evaluate_once
from tallyroll.llm.columns import (
    bind_once,
    null_to_empty,
    unpack_row,
    with_updated_text,
)
from tallyroll.llm.joins import is_broadcastable, salted_join
from tallyroll.llm.spans import find_matches, mask_spans
from tallyroll.storage.files import exists
from tallyroll.storage.scratch import materialize

LEDGER_SCHEMA = """
    blob binary, rule_versions array<bigint>, findings array<struct<rule_version: bigint, start: int, end: int>>
"""


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of `pattern` as `kind`.

    A match is dropped if its capture `group` is shorter than `min_length` characters. Optional `hints` act as a
    prefilter: texts that contain none of these substrings are skipped, so every match must contain at least one.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that editing a rule triggers a rescan of every blob."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def is_hinted(self, text: Column) -> Column:
        return reduce(
            operator.or_, map(text.contains, self.hints), F.lit(not self.hints)
        )

    def findings(self, matches: Column) -> Column:
        if self.min_length:
            matches = F.filter(
                matches,
                lambda match: F.length(self._secret(match["value"])) >= self.min_length,
            )
        version = F.lit(self.version).cast("long").alias("rule_version")
        return F.transform(
            matches,
            lambda m: F.struct(
                version, m["start"].alias("start"), m["end"].alias("end")
            ),
        )

    def _secret(self, match: Column) -> Column:
        return (
            F.regexp_extract(match, self.pattern, self.group) if self.group else match
        )


# Assignments to credential-like names, cloud access key IDs, and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", hints=("AKIA",), min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        hints=("-----BEGIN ",),
    ),
    SecretRule(
        "github_token",
        r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{40,})",
        hints=("_",),
    ),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", hints=("xox",)),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        hints=(".eyJ",),
    ),
    SecretRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]{6,}+(?=@)", hints=("://",)),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """A log of completed scans, stored as an append-only Parquet table at `path`.

    Each row is a self-contained scan result for one blob, and duplicate rows have no effect. A job that is
    interrupted, even mid-commit, therefore loses only the scans it had not yet written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the `rule_versions` applied and their `findings`."""
        if not exists(self._spark, self._folder):
            return self._spark.read.schema(LEDGER_SCHEMA).parquet()
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self, versions: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> DataFrame:
        """Update the ledger and return each row of `versions` with `text` replaced by `blob_id` and `spans`.

        Other columns, such as a path and revision, identify where the text occurs. They are passed through, except
        that existing `blob_id` and `spans` columns are overwritten. `spans` has `kind`, `start` and `end`, sorted by
        start and then by rule. Findings from rules that are not in `rules` stay in the ledger but are not reported.

        Null text is treated as the empty blob. Texts are scanned in full. Duplicate rows and texts are scanned once,
        but every row is returned. Empty input produces empty output.
        """
        if not rules:
            raise ValueError("at least one rule is needed")
        text = null_to_empty("text")
        blob = F.unhex(F.sha2(text, 256)).alias("blob")
        metadata = F.struct("*").withField("blob_id", F.lit("")).dropFields("text")
        occurrences = materialize(versions.select(metadata.alias("row"), blob))
        blobs = materialize(
            occurrences.groupBy("blob").agg(F.count("*").alias("places"))
        )
        self._record(
            versions.select(blob, text.alias("text")),
            materialize(self._due(blobs, rules)),
            rules,
        )

        findings = self._merged(self.entries().where("size(findings) > 0"), "findings")
        joined = salted_join(
            occurrences, blobs.join(findings, "blob", "left"), "blob", "places"
        )
        results = {
            "blob_id": F.lower(F.hex("blob")),
            "spans": _findings_to_spans(F.coalesce("findings", F.array()), rules),
        }
        return unpack_row(joined.withColumns(results), *results)

    @staticmethod
    def _merged(entries: DataFrame, column: str) -> DataFrame:
        """Merge `column` into one deduplicated array per blob. A blob has at most one entry per rule set change."""
        return entries.groupBy("blob").agg(
            F.array_distinct(F.flatten(F.collect_list(column))).alias(column)
        )

    def _due(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs not yet scanned with every rule, along with their missing `rule_versions`."""
        scan_history = blobs.join(
            self._merged(self.entries(), "rule_versions"), "blob", "left"
        )
        missing_versions = F.array_except(
            _rule_versions_literal(rules), F.coalesce("rule_versions", F.array())
        )
        return scan_history.select(
            "blob", missing_versions.alias("rule_versions")
        ).where("size(rule_versions) > 0")

    def _record(
        self, texts: DataFrame, pending: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        if pending.isEmpty():
            return
        if is_broadcastable(pending):
            texts = texts.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
        pending_texts = texts.dropDuplicates(["blob"]).join(
            pending.hint("merge"), "blob"
        )
        findings = _scan_for_secrets(
            F.col("text"), rules, F.col("rule_versions")
        ).alias("findings")
        pending_texts.select("blob", "rule_versions", findings).write.mode(
            "append"
        ).parquet(self._folder)


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Replace every rule match with a placeholder such as `[ACCESS]`, preserving all rows and columns.

    Intended for texts that are processed only once, so it scans them inline without a ledger. Null text stays null,
    duplicate rows are masked identically, and empty input produces empty output.
    """
    spans = _findings_to_spans(
        _scan_for_secrets(null_to_empty("text"), rules, _rule_versions_literal(rules)),
        rules,
    )
    scanned = docs.select(
        F.struct("*").alias("row"), evaluate_once(spans).alias("spans")
    )
    return with_updated_text(scanned, mask_spans(F.col("row.text"), F.col("spans")))


def _scan_for_secrets(
    text: Column, rules: Sequence[SecretRule], rule_versions: Column
) -> Column:
    def concat_findings(matches: Column) -> Column:
        return F.concat(*[rule.findings(matches[i]) for i, rule in enumerate(rules)])

    searches = [
        (
            rule.pattern,
            F.array_contains(rule_versions, rule.version) & rule.is_hinted(text),
        )
        for rule in rules
    ]
    return bind_once(find_matches(text, searches), concat_findings)


def _rule_versions_literal(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<bigint>")


def _findings_to_spans(findings: Column, rules: Sequence[SecretRule]) -> Column:
    def to_sortable_span(finding: Column) -> Column:
        rule_position = F.array_position(
            _rule_versions_literal(rules), finding["rule_version"]
        ).cast("int")
        return F.struct(
            finding["start"].alias("start"),
            rule_position.alias("rule"),
            finding["end"].alias("end"),
        )

    def to_labeled_span(span: Column) -> Column:
        kind = F.element_at(F.lit([rule.kind for rule in rules]), span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    active_spans = F.filter(
        F.transform(findings, to_sortable_span), lambda span: span["rule"] > 0
    )
    return F.transform(F.sort_array(active_spans), to_labeled_span)
