"""Estimate approval probability from decided applications to predict the outcome of pending ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.models.common import exact_sum, is_held_out
from tallyroll.operators.cases import (
    is_approval,
    is_decision,
    aggregate_cases,
    with_outcomes,
)
from tallyroll.operators.facts import categorize, project_allowlist
from tallyroll.rules import DEFAULT_RULES, PENDING, Rules
from tallyroll.storage.scratch import materialize

FEATURES = ("job_class", "strict_level", "attachments")

# Pseudocount that smooths the approval rate for each attachment count toward the overall rate.
PRIOR_DECISIONS = 2
# Ridge penalty on class and level effects, which shrinks the effects of rare values toward zero.
PENALTY = 10.0
# Clip log-odds to this magnitude so that probabilities never round to exactly 0 or 1.
MAX_LOG_ODDS = 30.0


def predict_approval(
    applications: DataFrame, events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the approval `probability` for each combination of job class, strict level and attachment count.

    The model is additive in log-odds. The baseline is the smoothed approval rate per attachment count. Level and
    class effects are then fitted to the residuals in that order, each with one penalised Newton step.
    """
    outcome_counts = materialize(_count_outcomes(applications, events, rules))
    num_decided, num_approved = outcome_counts.agg(
        F.sum("trained"), F.sum("approved")
    ).first()
    overall_rate = ((num_approved or 0) + 1) / ((num_decided or 0) + 2)

    approvals = F.sum("approved") + PRIOR_DECISIONS * overall_rate
    denials = F.expr("sum(trained - approved)") + PRIOR_DECISIONS * (1 - overall_rate)
    baseline = outcome_counts.groupBy("attachments").agg(
        F.log(approvals / denials).alias("log_odds")
    )
    fitted = outcome_counts.join(baseline, "attachments")

    probability = _sigmoid(F.col("log_odds"))
    gradient = exact_sum(F.col("approved") - F.col("trained") * probability)
    hessian = exact_sum(F.col("trained") * probability * (1 - probability))
    for feature in ("strict_level", "job_class"):
        fitted = materialize(fitted)
        effects = fitted.groupBy(feature).agg(
            (gradient / (hessian + PENALTY)).alias("effect")
        )
        fitted = (
            fitted.join(effects, feature)
            .withColumn("log_odds", F.expr("log_odds + effect"))
            .drop("effect")
        )
    return fitted.select(
        *FEATURES,
        "trained",
        "held_out",
        "held_out_approved",
        "pending",
        probability.alias("probability"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.lit(-MAX_LOG_ODDS), F.least(F.lit(MAX_LOG_ODDS), log_odds))
        )
    )


def _count_outcomes(
    applications: DataFrame, events: DataFrame, rules: Rules
) -> DataFrame:
    records = project_allowlist(
        applications, "coalesce(array_size(documentos), 0) AS attachments"
    )
    outcomes = with_outcomes(
        categorize(records, FEATURES, rules), aggregate_cases(events, rules)
    )
    held_out = is_held_out()
    return outcomes.groupBy(*FEATURES).agg(
        F.count_if(~held_out & is_decision()).alias("trained"),
        F.count_if(~held_out & is_approval()).alias("approved"),
        F.count_if(held_out & is_decision()).alias("held_out"),
        F.count_if(held_out & is_approval()).alias("held_out_approved"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
    )
