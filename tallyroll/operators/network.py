"""Comparisons across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.rates import safe_pct
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY
from tallyroll.operators.adoption import measure_sums, roll_up, with_rates
from tallyroll.rules import MIN_CELL_SIZE
from tallyroll.storage.scratch import materialize

CUBE_AXES = ("source_id", "unit_type", "job_class")


def coverage_cube(cells: DataFrame) -> DataFrame:
    """Compute adoption for every grouping set of `CUBE_AXES`, over sources that have a roster. Null means "all"."""
    base_counts = with_rates(roll_up(cells, *CUBE_AXES)).where("population IS NOT NULL")
    cube = base_counts.cube(*CUBE_AXES).agg(*measure_sums())
    return cube.withColumn("adoption_pct", safe_pct("records", "population"))


def benchmark_jobs(cells: DataFrame, min_population: int = MIN_CELL_SIZE) -> DataFrame:
    """Rank each source's adoption rate per job among all sources with at least `min_population` staff in that job.

    A common job has one row for every source. To keep window partitions small, ranks are computed on a histogram
    of the rounded rates (about a thousand rows per job) and joined back.
    """
    jobs = materialize(
        roll_up(cells, *SOURCE_KEY, *JOB_COLUMNS)
        .where(F.col("population") >= min_population)
        .withColumn("adoption_pct", safe_pct("records", "population"))
    )
    histogram = jobs.groupBy(*JOB_COLUMNS, "adoption_pct").agg(
        F.count("*").alias("sources"), *measure_sums()
    )
    job_window = Window.partitionBy(*JOB_COLUMNS)
    higher_rates_window = job_window.orderBy(F.desc("adoption_pct")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    peer_stats = histogram.select(
        *JOB_COLUMNS,
        "adoption_pct",
        F.sum("sources").over(job_window).alias("peers"),
        (F.coalesce(F.sum("sources").over(higher_rates_window), F.lit(0)) + 1).alias(
            "peer_rank"
        ),
        safe_pct(
            F.sum("records").over(job_window), F.sum("population").over(job_window)
        ).alias("peer_adoption_pct"),
    )
    ranked = jobs.join(peer_stats, [*JOB_COLUMNS, "adoption_pct"])
    return ranked.select(*SOURCE_KEY, *peer_stats.columns)
