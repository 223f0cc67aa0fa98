"""Predict the job class of titles without a class code, training on titles that have one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.categories import parse_job_class, extract_job_title
from tallyroll.functions.expressions import sum_where
from tallyroll.models.common import exact_sum, is_held_out, most_likely_label
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.storage.scratch import materialize


def predict_job_class(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict the most likely class of each distinct title, with its probability as `confidence`.

    Predictions use each title's training counts, smoothed by a word-level naive Bayes prior with the weight of
    one row. The prior breaks ties and classifies unseen titles, such as misspellings.
    """
    count_columns = [f"class_{index}" for index in range(len(rules.job_classes))]
    titles = _with_naive_bayes_probabilities(
        materialize(_count_titles(records, count_columns, rules)), count_columns
    )
    probabilities = [
        F.expr(
            f"({column} + word_chances[{index}]) / ({' + '.join(count_columns)} + 1)"
        )
        for index, column in enumerate(count_columns)
    ]
    return titles.withColumn(
        "best",
        most_likely_label(rules.job_classes, probabilities, rules.default_job_class),
    ).selectExpr(
        "title",
        "coded",
        "uncoded",
        "best.label AS predicted_class",
        "best.probability AS confidence",
    )


def _count_titles(
    records: DataFrame, count_columns: list[str], rules: Rules
) -> DataFrame:
    """Count each title's `coded` and `uncoded` rows, with per-class training counts in `count_columns`."""
    job_raw = F.col("job_raw")
    job_class = F.col("job_class")
    raw_counts = (
        records.where(job_raw != "")
        .groupBy(job_raw)
        .agg(
            F.count("*").alias("records"), F.count_if(~is_held_out()).alias("training")
        )
        .withColumns(
            {
                "title": extract_job_title(job_raw, rules),
                "job_class": parse_job_class(job_raw, rules),
            }
        )
    )
    return raw_counts.groupBy("title").agg(
        sum_where(job_class.isNotNull()).alias("coded"),
        sum_where(job_class.isNull()).alias("uncoded"),
        *(
            sum_where(job_class == class_name, "training").alias(column)
            for class_name, column in zip(rules.job_classes, count_columns, strict=True)
        ),
    )


def _with_naive_bayes_probabilities(
    titles: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Add `word_chances`: the naive Bayes probability of each class, given the title's words."""
    class_totals = [
        total or 0 for total in titles.agg(*map(F.sum, count_columns)).first()
    ]
    priors = [
        (total + 1) / (sum(class_totals) + len(count_columns)) for total in class_totals
    ]
    scores = F.zip_with(
        F.lit([math.log(prior) for prior in priors]),
        F.expr("coalesce(evidence, array())"),
        lambda log_prior, log_ratio: log_prior + F.coalesce(log_ratio, F.lit(0.0)),
    )
    return (
        titles.join(
            _word_log_likelihood_ratios(
                titles, dict(zip(count_columns, priors, strict=True))
            ),
            "title",
            "left",
        )
        .withColumn("scores", scores)
        .withColumn(
            "odds", F.expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        .withColumn(
            "word_chances",
            F.expr(
                "transform(odds, odd -> odd / aggregate(odds, 0D, (a, b) -> a + b))"
            ),
        )
    )


def _word_log_likelihood_ratios(
    titles: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Sum the log-likelihood ratios of each title's words into `evidence`, an array with one entry per class."""
    word = F.expr(r"explode(array_distinct(split(lower(title), '\\P{L}+')))")
    words = titles.withColumn("word", word).where("word != ''")
    word_count = sum(map(F.sum, priors))
    log_ratios = words.groupBy("word").agg(
        *(
            F.log((F.sum(column) + prior) / (word_count + 1) / prior).alias(column)
            for column, prior in priors.items()
        )
    )
    scored_words = words.select("title", "word").join(materialize(log_ratios), "word")
    return scored_words.groupBy("title").agg(
        F.array(*(exact_sum(F.col(column)) for column in priors)).alias("evidence")
    )
