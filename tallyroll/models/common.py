"""Shared model utilities, including the holdout split and order-independent sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag holdout rows. Entire sources are held out so that evaluation measures performance on unseen sources."""
    return F.col("source_id") % HOLDOUT_MODULUS == 0


def exact_sum(value: Column) -> Column:
    """Sum doubles as fixed-point decimals, because floating-point sums vary with partitioning."""
    return F.sum(value.cast("decimal(28, 12)")).cast("double")


def most_likely_label(
    labels: Sequence[str], probabilities: Sequence[Column], default: str
) -> Column:
    """Return a struct of the most likely `label` and its `probability`. Ties prefer `default`, then the earlier label."""
    candidates = (
        F.struct(
            probability.alias("probability"),
            F.lit(1 if label == default else -index).alias("preference"),
            F.lit(label).alias("label"),
        )
        for index, (label, probability) in enumerate(
            zip(labels, probabilities, strict=True)
        )
    )
    return F.array_max(F.array(*candidates))
