"""Impute missing requested levels per job, as an alternative to a single global default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.text import is_null_or_empty
from tallyroll.keys import JOB_COLUMNS
from tallyroll.models.common import is_held_out, most_likely_label
from tallyroll.operators.facts import categorize
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.storage.scratch import materialize

# Strength of the class prior: at this many applications, a job's own data and the prior have equal weight.
CLASS_WEIGHT = 30


def impute_missing_levels(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the most likely strict level of each job and class, with its probability as `confidence`.

    Each job's level distribution is shrunk toward that of its class, so rare jobs rely mostly on the class prior.
    """
    count_columns = [f"level_{index}" for index in range(len(rules.levels))]
    is_missing = is_null_or_empty(F.col("level_raw"))
    label = F.col("label")
    examples = categorize(records, (*JOB_COLUMNS, "strict_level"), rules).withColumns(
        {"label": F.when(~is_missing, F.col("strict_level")), "trains": ~is_held_out()}
    )
    job_counts = materialize(
        examples.groupBy(*JOB_COLUMNS).agg(
            F.count_if(label.isin(rules.levels)).alias("labelled"),
            F.count_if(is_missing).alias("missing"),
            *(
                F.count_if(F.col("trains") & (label == level)).alias(column)
                for level, column in zip(rules.levels, count_columns, strict=True)
            ),
        )
    )
    total_sql = " + ".join(count_columns)
    shares_sql = ", ".join(
        f"(sum({column}) + 1) / (sum({total_sql}) + {len(count_columns)})"
        for column in count_columns
    )
    # Small enough to broadcast: one row per configured class, plus one for the placeholder.
    class_priors = F.broadcast(
        job_counts.groupBy("job_class").agg(
            F.expr(f"array({shares_sql}) AS class_shares")
        )
    )
    probabilities = [
        F.expr(
            f"({column} + {CLASS_WEIGHT} * class_shares[{index}]) / ({total_sql} + {CLASS_WEIGHT})"
        )
        for index, column in enumerate(count_columns)
    ]
    return (
        job_counts.join(class_priors, "job_class")
        .withColumn(
            "best", most_likely_label(rules.levels, probabilities, rules.default_level)
        )
        .selectExpr(
            *JOB_COLUMNS,
            "labelled",
            "missing",
            "best.label AS predicted_level",
            "best.probability AS confidence",
        )
    )
