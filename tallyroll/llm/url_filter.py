"""Classify URLs with allow and block rules, falling back to a statistical model when no rule matches.

One character-level Markov model is trained on the URLs the rules allow, and another on those they block. Witten-Bell
smoothing interpolates between orders, so the effective context length adapts to the data. A URL's score is its
per-character log-likelihood ratio, which is calibrated into a probability on held-out URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.expressions import case_when
from tallyroll.llm import joins
from tallyroll.llm.columns import fingerprint, in_fold, null_to_empty
from tallyroll.llm.joins import is_broadcastable, lookup_join
from tallyroll.llm.logistic import fit_platt_scaling
from tallyroll.storage.scratch import materialize

VERDICTS = ("allow", "block")
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
START, END = "\x02", "\x03"
CALIBRATION_FOLDS = 5
# Scores are a few nats per character at most, so their histogram has a bounded number of bins.
BINS_PER_NAT = 500


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict is one of {VERDICTS}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return one row per page with `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, `rule` is null and
    the URL is blocked if its probability exceeds `threshold`. `order` is the maximum context length in characters.

    A null URL is treated as empty and has an empty host and path, like any URL without `://`. Duplicate URLs count
    once in training, but all their rows are returned. Without calibration data, all probabilities are 0.5. IDs are
    passed through, other columns are ignored, and empty input produces empty output.
    """
    labeled = materialize(_apply_rules(pages, rules))
    urls = materialize(
        labeled.groupBy("url_key", "url", "ruling").agg(F.count("*").alias("pages"))
    )
    scores = materialize(_score_urls(urls, order))
    slope, intercept = _calibrate(scores.where("held_out AND ruling IS NOT NULL"))

    scored = lookup_join(
        labeled.drop("url"),
        scores.select("url_key", "pages", "log_ratio"),
        "url_key",
        "pages",
    )
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    verdict = F.coalesce(
        "ruling", F.when(probability > threshold, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url = null_to_empty("url")
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        host.alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    return parsed.withColumns(
        {
            "url_key": fingerprint(F.col("url")),
            "rule": case_when(
                (condition, rule.name) for condition, rule in rule_conditions
            ).cast("string"),
            "ruling": case_when(
                (condition, rule.verdict) for condition, rule in rule_conditions
            ).cast("string"),
        }
    )


def _score_urls(urls: DataFrame, order: int) -> DataFrame:
    """Compute each distinct URL's mean `log_ratio` over its characters and end marker. Positive favours blocking."""
    padded = F.concat(F.lit(START * order), "url", F.lit(END))
    group_cols = ["url_key", "pages", "ruling", "held_out"]
    ngrams = urls.withColumn(
        "held_out", in_fold(F.col("url"), 0, CALIBRATION_FOLDS)
    ).select(
        *group_cols,
        F.explode(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
        ).alias("gram"),
    )
    train_counts = [
        F.count_if(~F.col("held_out") & (F.col("ruling") == verdict)).alias(verdict)
        for verdict in VERDICTS
    ]
    counts = materialize(
        ngrams.groupBy("gram").agg(*train_counts, F.count("*").alias("uses"))
    )
    log_ratio = F.log("p_block") - F.log("p_allow")
    ratios = materialize(
        smoothed_probabilities(counts).select(
            "gram", "uses", log_ratio.alias("log_ratio")
        )
    )
    return _mean_ratios(ngrams, ratios, group_cols)


def _mean_ratios(
    ngrams: DataFrame, ratios: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Average the materialized `ratios` over each URL's n-grams. For a large model, only rare n-grams are shuffled.

    Fewer than k n-grams can each account for more than 1/k of all occurrences, so those are broadcast, which leaves
    no hot keys in the shuffle join.
    """
    if is_broadcastable(ratios):
        return (
            ngrams.join(F.broadcast(ratios), "gram")
            .groupBy(*group_cols)
            .agg(F.avg("log_ratio").alias("log_ratio"))
        )
    (total_occurrences,) = ratios.agg(F.sum("uses")).first()
    is_frequent = F.col("uses") / total_occurrences * joins.BROADCAST_ROWS > 1
    joined = ngrams.join(F.broadcast(ratios.where(is_frequent)), "gram", "left")
    rare_ngram = F.when(F.col("log_ratio").isNull(), F.col("gram")).alias("gram")
    aggs = F.count("*").alias("chars"), F.sum("log_ratio").alias("total")
    partials = materialize(joined.groupBy(*group_cols, rare_ngram).agg(*aggs))
    rare = partials.join(ratios.where(~is_frequent).hint("merge"), "gram").withColumn(
        "total", F.expr("chars * log_ratio")
    )
    combined = partials.where("gram IS NULL").unionByName(rare.select(partials.columns))
    return combined.groupBy(*group_cols).agg(
        (F.sum("total") / F.sum("chars")).alias("log_ratio")
    )


def smoothed_probabilities(counts: DataFrame) -> DataFrame:
    """Compute `p_allow` and `p_block`, each model's probability of the last character of a `gram` given its context.

    `counts` holds each n-gram's `allow` and `block` counts and total occurrences (`uses`). Each suffix of an n-gram
    assigns some probability mass to the characters seen after its context and backs off to the next shorter suffix
    for the rest. Suffixes with the same context differ only in their last character, so no window partition is larger
    than the alphabet.
    """
    suffixes = counts.select(
        "*", F.explode(F.sequence(F.lit(1), F.length("gram"))).alias("length")
    )
    suffixes = suffixes.withColumn("ending", F.right("gram", "length"))
    window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def witten_bell(verdict: str) -> Column:
        n_total = F.sum(verdict).over(window)
        n_distinct = F.count_if(F.col(verdict) > 0).over(window)
        prob = F.try_divide(verdict, n_total + n_distinct)
        backoff = F.try_divide(n_distinct, n_total + n_distinct)
        return F.struct(
            F.zeroifnull(prob).alias("own"),
            F.coalesce(backoff, F.lit(1.0)).alias("rest"),
        ).alias(verdict)

    def interpolate(verdict: str) -> Column:
        steps = F.col("steps")
        uniform = 1 / steps[0]["alphabet"]
        interpolated = F.aggregate(
            steps[verdict], uniform, lambda acc, step: step["own"] + step["rest"] * acc
        )
        return interpolated.alias(f"p_{verdict}")

    totals = suffixes.groupBy("ending").agg(
        *[F.sum(name).alias(name) for name in VERDICTS], F.count("*").alias("grams")
    )
    weights = totals.select(
        "ending",
        "grams",
        F.count("*").over(window).alias("alphabet"),
        *map(witten_bell, VERDICTS),
    )
    by_ngram = lookup_join(
        suffixes.drop(*VERDICTS), materialize(weights), "ending", "grams"
    ).groupBy("gram", "uses")
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("length", "alphabet", *VERDICTS))
    )
    return by_ngram.agg(sorted_steps.alias("steps")).select(
        "gram", "uses", *map(interpolate, VERDICTS)
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    binned_score = F.round(F.col("log_ratio") * BINS_PER_NAT) / BINS_PER_NAT
    histogram = (
        held_out.groupBy(binned_score, F.col("ruling") == "block").count().collect()
    )
    scores, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    return fit_platt_scaling(scores, labels > 0, counts)
