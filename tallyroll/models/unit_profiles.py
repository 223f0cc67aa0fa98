"""Cluster units across all sources by their distribution of requested levels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import typed_literal, sum_where
from tallyroll.keys import SOURCE_KEY
from tallyroll.models.common import exact_sum
from tallyroll.rules import MIN_CELL_SIZE
from tallyroll.storage.scratch import materialize

# Levels whose shares are the clustering features, keyed by output column.
PROFILE_LEVELS = {"share_vi": "RSC-VI", "share_v": "RSC-V", "share_iii": "RSC-III"}

Centroids = list[list[float]]


def cluster_unit_profiles(
    tally: DataFrame,
    k: int = 4,
    min_records: int = MIN_CELL_SIZE,
    tolerance: float = 0.01,
    levels: Mapping[str, str] = PROFILE_LEVELS,
) -> DataFrame:
    """Compute the level shares and k-means `cluster` of each unit with at least `min_records` records.

    The fit converges when the fraction of units closer to another cluster's centroid is at most `tolerance`.
    """
    profiles = materialize(
        tally.groupBy(*SOURCE_KEY, "unit")
        .agg(
            F.sum("records").alias("records"),
            *(
                F.try_divide(
                    sum_where(F.col("level") == level), F.sum("records")
                ).alias(share_column)
                for share_column, level in levels.items()
            ),
        )
        .where(F.col("records") >= min_records)
    )
    # Shares are ratios of small counts, so there are far fewer distinct points than units.
    points = materialize(profiles.groupBy(*levels).agg(F.count("*").alias("units")))
    features = list(levels)
    return profiles.withColumn(
        "cluster", _fit_kmeans(points, features, min(k, points.count()), tolerance)
    )


def _squared_distances(features: list[str], centroids: Centroids) -> Column:
    """Compute the squared Euclidean distance from a row's feature vector to each centroid."""
    return F.transform(
        typed_literal(centroids, "array<array<double>>"),
        lambda centroid: sum(
            (F.col(feature) - centroid[index]) ** 2
            for index, feature in enumerate(features)
        ),
    )


def _nearest_centroid(features: list[str], centroids: Centroids) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_kmeans(
    points: DataFrame, features: list[str], k: int, tolerance: float
) -> Column:
    """Run Lloyd's algorithm on weighted points and return the cluster assignment expression.

    Clusters are initialized from k equal-width bins of the first feature rather than random points, so the result
    is deterministic and no worse than that binning. An empty cluster is reinitialized at the point farthest from
    all centroids. Only the k centroids and their counts are collected to the driver.
    """
    weight = F.col("units")
    weighted_mean = F.array(
        *(exact_sum(F.col(feature) * weight) / F.sum(weight) for feature in features)
    ).alias("mean")
    assignment = F.least(F.floor(F.col(features[0]) * k), F.lit(k - 1)).cast("int")
    prev_assignment = assignment
    prev_all_nonempty = k == 0
    while True:
        # Each iteration also counts reassigned units, which measures the error of the previous assignment.
        clusters = (
            points.withColumns({"cluster": assignment, "before": prev_assignment})
            .groupBy("cluster")
            .agg(
                weighted_mean,
                F.expr("sum(units) AS units"),
                F.expr("sum(IF(cluster = before, 0, units)) AS moved"),
            )
            .collect()
        )
        num_reassigned, num_units = (
            sum(cluster[column] for cluster in clusters)
            for column in ("moved", "units")
        )
        if prev_all_nonempty and num_reassigned <= tolerance * num_units:
            return prev_assignment
        centroids = [cluster.mean for cluster in sorted(clusters)]
        while len(centroids) < k:
            farthest = points.orderBy(
                F.array_min(_squared_distances(features, centroids)).desc(), *features
            ).select(*features)
            centroids.append(list(farthest.first()))
        prev_assignment = assignment
        prev_all_nonempty = len(clusters) == k
        assignment = _nearest_centroid(features, centroids)
