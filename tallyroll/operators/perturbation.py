"""Count perturbation for repeatedly published tables, using the cell key method (Fraser and Wooton, 2005).

Each record has a secret key, and the sum of a cell's keys determines its noise. The same records therefore yield the
same value in every release, total and table, which prevents averaging attacks. Adding or removing a record resamples
the noise, masking the size of the change. Keys are additive like counts, so both are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.pseudonyms import pseudonymize_id, make_salt_column
from tallyroll.keys import SOURCE_KEY
from tallyroll.rules import MIN_CELL_SIZE

# Widths in hex digits. The keys of 34 billion records can be summed without overflow.
RECORD_KEY_WIDTH = 7
DRAW_WIDTH = 12


@dataclass(frozen=True)
class NoiseConfig:
    """Noise settings: counts shift by up to `reach`, then round to `k` or zero if below `k`. Both steps are unbiased."""

    reach: int = 2
    k: int = MIN_CELL_SIZE

    def __post_init__(self) -> None:
        if min(self.reach, self.k) < 1:
            raise ValueError(
                "the reach of the noise and the smallest figure must both be at least 1"
            )

    def applied(self, count: Column, draw: Column) -> Column:
        """Return the perturbed `count`, given a large uniformly distributed integer `draw`."""
        max_noise = F.least(count, F.lit(self.reach))
        perturbed = count + F.floor(draw / self.k) % (2 * max_noise + 1) - max_noise
        return (
            F.when(perturbed >= self.k, perturbed)
            .when(draw % self.k < perturbed, self.k)
            .otherwise(0)
        )


def perturb_counts(
    facts: DataFrame,
    axes: Sequence[str],
    salt: str,
    noise: NoiseConfig = NoiseConfig(),
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Return perturbed `records` counts by `scope` and `axes`. Axis values must be non-null, as null marks a total.

    Zero counts are dropped, so a missing row does not imply an empty cell. Totals are perturbed separately and may not
    add up. Records are keyed by source and `record_id`; duplicate rows and rows with null ids are all counted.
    """
    salt_column = make_salt_column(facts.sparkSession, salt)
    group_key = [*scope, *axes]

    def hash_to_long(width: int, namespace: str, *columns: str) -> Column:
        return F.conv(
            pseudonymize_id(
                F.concat_ws(":", F.lit(namespace), *columns), salt_column, width
            ),
            16,
            10,
        ).cast("long")

    keyed = facts.select(
        *group_key,
        hash_to_long(RECORD_KEY_WIDTH, "record", *SOURCE_KEY, "record_id").alias(
            "record_key"
        ),
    )
    cells = keyed.groupBy(group_key).agg(
        F.count("*").alias("records"), F.sum("record_key").alias("cell_key")
    )
    for axis in axes:
        cells = cells.withColumn(axis, F.explode(F.array(axis, F.lit(None))))
    counts = cells.groupBy(group_key).agg(
        *[F.sum(name).alias(name) for name in ("records", "cell_key")]
    )
    with_draw = counts.withColumn("draw", hash_to_long(DRAW_WIDTH, "cell", "cell_key"))
    return with_draw.select(
        *group_key, noise.applied(F.col("records"), F.col("draw")).alias("records")
    ).where("records > 0")
