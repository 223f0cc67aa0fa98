"""Detect PII without labelled examples, using weak supervision (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts each combination of
votes and shape features; the number of combinations is bounded regardless of corpus size. From those counts,
expectation-maximisation estimates each labeler's reliability, and the resulting soft labels train a logistic
classifier. The classifier is applied as a column expression, so inference needs neither a shuffle nor a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyroll.functions.expressions import typed_literal, evaluate_once
from tallyroll.llm.columns import (
    bind_once,
    null_to_empty,
    with_struct_fields,
    with_updated_text,
)
from tallyroll.llm.logistic import fit_logistic, sigmoid
from tallyroll.llm.personal_kinds import DEFAULT_KINDS, PiiKind
from tallyroll.llm.spans import find_matches, mask_spans, drop_contained_spans

# Classifier features in addition to the votes. Each tests one field of the match against a regex.
SHAPE_FEATURES = {
    "opens_sentence": ("before", r"(?:\A|[.!?\n])\s*\z"),
    "follows_label": ("before", r"[:=]\s*\z"),
    "closes_clause": ("after", r"\A(?:[.,;\n]|\z)"),
    "is_long": ("value", r"\A.{24}"),
}

# Priors for labeler reliability and the PII rate. PRIOR_WEIGHT is the pseudo-count of each, in candidates.
PRIOR_WEIGHT = 20
PRIOR_RELIABILITY = 0.9
PRIOR_SHARE = 0.25
# Clip the estimates so labelers are better than chance but imperfect, and a span needs positive votes to count as PII.
RELIABILITY_RANGE = (0.55, 0.99)
SHARE_RANGE = (0.15, 0.4)
EM_STEPS = 200
RIDGE = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """The model for one PII kind: labeler reliabilities, and weights for the intercept, votes and shape features."""

    kind: PiiKind
    reliabilities: dict[str, float]
    weights: list[float]


@dataclass(frozen=True)
class PiiDetector:
    """An expression that extracts `candidates` from the `text` column, and the `classifiers` that score them."""

    candidates: Column
    classifiers: list[SpanClassifier]


def fit_detector(
    docs: DataFrame, kinds: Sequence[PiiKind] = DEFAULT_KINDS
) -> PiiDetector:
    """Fit one classifier per PII kind on all candidates in the `text` column, in a single pass.

    Null and empty texts have no candidates, duplicate rows are each counted, and other columns are ignored. A detector
    fitted on empty input still finds validated (`proven`) spans.
    """
    candidates = _extract_candidates(null_to_empty("text"), kinds)
    counts = sorted(
        docs.select(F.inline(candidates))
        .groupBy("kind_no", "proven", "features")
        .count()
        .collect()
    )
    classifiers = [
        _fit_span_classifier(kind, [row for row in counts if row.kind_no == index])
        for index, kind in enumerate(kinds)
    ]
    return PiiDetector(candidates, classifiers)


def find_personal_data(
    docs: DataFrame, detector: PiiDetector, threshold: float = 0.5
) -> DataFrame:
    """Add a `spans` column listing the PII in each `text`, as `kind`, `start`, `end`, `proven` and `probability`.

    Validated (`proven`) spans are always kept. Other candidates are kept if their probability exceeds `threshold` and
    they are not contained in an earlier span. Spans are sorted by start, then kind; different kinds may overlap.

    Null and empty texts have no spans. Each row is scanned independently and in full, so null ids, duplicate rows and
    empty input need no special handling. An existing `spans` column is replaced.
    """
    return with_struct_fields(
        docs, F.struct(_detect_spans(detector, threshold).alias("spans"))
    )


def mask_personal_data(
    docs: DataFrame, detector: PiiDetector, threshold: float = 0.5
) -> DataFrame:
    """Replace the spans from `find_personal_data` with placeholders such as `[EMAIL]`, keeping all rows and columns.

    Null text stays null, and `n_chars` is updated when the text changes. Duplicate rows are masked identically, and
    empty input gives empty output.
    """
    spans = _detect_spans(detector, threshold)
    docs_with_spans = docs.select(
        F.struct("*").alias("row"), evaluate_once(spans).alias("spans")
    )
    return with_updated_text(
        docs_with_spans, mask_spans(F.col("row.text"), F.col("spans"))
    )


def _extract_candidates(text: Column, kinds: Sequence[PiiKind]) -> Column:
    """Return the matches of every kind with their `features`: an intercept term, labeler votes and shape features."""

    def match_patterns(has_digit: Column) -> Column:
        prefilters = [
            has_digit if kind.hint is None else text.contains(kind.hint)
            for kind in kinds
        ]
        return find_matches(text, zip([kind.pattern for kind in kinds], prefilters))

    def apply_labelers(kind_index: int, kind: PiiKind, matches: Column) -> Column:
        return F.transform(
            matches[kind_index],
            lambda match: F.struct(
                match.alias("match"),
                F.lit(kind_index).alias("kind_no"),
                (kind.proof(match["value"]) if kind.proof else F.lit(False)).alias(
                    "proven"
                ),
                F.array(*[labeler(match) for labeler in kind.labelers.values()]).alias(
                    "votes"
                ),
            ),
        )

    def label_all_kinds(matches: Column) -> Column:
        return F.concat(
            *[apply_labelers(index, kind, matches) for index, kind in enumerate(kinds)]
        )

    def featurize(candidate: Column) -> Column:
        match = candidate["match"]
        shape_features = [
            match[field].rlike(pattern).cast("int")
            for field, pattern in SHAPE_FEATURES.values()
        ]
        return F.struct(
            match["start"].alias("start"),
            candidate["kind_no"].alias("kind_no"),
            match["end"].alias("end"),
            candidate["proven"].alias("proven"),
            F.concat(F.lit([1]), candidate["votes"], F.array(*shape_features)).alias(
                "features"
            ),
        )

    return F.transform(
        bind_once(bind_once(text.rlike("[0-9]"), match_patterns), label_all_kinds),
        featurize,
    )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(
    votes: np.ndarray, proven: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate each labeler's accuracy and the fraction of candidates that are PII, by expectation-maximisation.

    Row i of `votes` represents `counts[i]` candidates. Their true labels are latent unless they are `proven`. Labeler
    errors are assumed to be independent, and abstentions carry no information.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    pii_rate = PRIOR_SHARE
    for _ in range(EM_STEPS):
        posterior = np.where(
            proven, 1, _compute_posterior(votes, reliabilities, pii_rate)
        )
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        n_votes = counts @ (votes != 0)
        reliabilities = np.clip(
            (n_correct + PRIOR_WEIGHT * PRIOR_RELIABILITY) / (n_votes + PRIOR_WEIGHT),
            *RELIABILITY_RANGE,
        )
        pii_rate = np.clip(
            (counts @ posterior + PRIOR_WEIGHT * PRIOR_SHARE)
            / (counts.sum() + PRIOR_WEIGHT),
            *SHARE_RANGE,
        )
    return reliabilities, float(pii_rate)


def _compute_posterior(
    votes: np.ndarray, reliabilities: np.ndarray, pii_rate: float
) -> np.ndarray:
    return sigmoid(_log_odds(pii_rate) + votes @ _log_odds(reliabilities))


def _fit_span_classifier(
    kind: PiiKind, feature_counts: Sequence[Row]
) -> SpanClassifier:
    n_labelers = len(kind.labelers)
    n_shapes = len(SHAPE_FEATURES)
    features = np.array([row.features for row in feature_counts], float).reshape(
        -1, 1 + n_labelers + n_shapes
    )
    proven = np.array([row.proven for row in feature_counts], bool)
    counts = np.array([row["count"] for row in feature_counts], float)
    reliabilities, pii_rate = estimate_reliabilities(
        features[:, 1 : 1 + n_labelers], proven, counts
    )

    # Add synthetic single-vote examples so that labelers that never voted on this corpus still get a weight.
    single_votes = np.vstack([np.eye(n_labelers), -np.eye(n_labelers)])
    synthetic = np.hstack(
        [
            np.ones((2 * n_labelers, 1)),
            single_votes,
            np.zeros((2 * n_labelers, n_shapes)),
        ]
    )
    examples = np.vstack([features, synthetic])
    targets = _compute_posterior(
        examples[:, 1 : 1 + n_labelers], reliabilities, pii_rate
    )
    targets[np.flatnonzero(proven)] = 1
    weights = fit_logistic(
        examples, targets, np.concatenate([counts, np.ones(len(synthetic))]), RIDGE
    )
    return SpanClassifier(
        kind, dict(zip(kind.labelers, reliabilities.tolist())), weights.tolist()
    )


def _detect_spans(detector: PiiDetector, threshold: float) -> Column:
    kind_names = typed_literal(
        [classifier.kind.name for classifier in detector.classifiers], "array<string>"
    )
    weights = typed_literal(
        [classifier.weights for classifier in detector.classifiers],
        "array<array<double>>",
    )

    def score_candidate(candidate: Column) -> Column:
        terms = F.zip_with(
            F.get(weights, candidate["kind_no"]),
            candidate["features"],
            lambda weight, x: weight * x,
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.struct(
            F.get(kind_names, candidate["kind_no"]).alias("kind"),
            *[candidate[name].alias(name) for name in ("start", "end", "proven")],
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )

    scored = F.transform(F.sort_array(detector.candidates), score_candidate)
    accepted = F.filter(
        scored, lambda span: span["proven"] | (span["probability"] > threshold)
    )
    return drop_contained_spans(accepted, protected=lambda span: span["proven"])
