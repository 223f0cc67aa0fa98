"""Prediction, clustering and forecasting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.models import approval, forecast, job_classes, levels, unit_profiles
from tallyroll.queries.cases import processing_days
from tallyroll.queries.inputs import build_record_counts, records
from tallyroll.sources.tables import read_table


def predict_job_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of job descriptions that have no career code, instead of using the default class."""
    return job_classes.predict_job_class(records(spark, data_dir))


def impute_missing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing application levels from the job, instead of using the default level."""
    return levels.impute_missing_levels(records(spark, data_dir))


def predict_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the approval probability of pending applications from similar decided ones."""
    applications, events = (
        read_table(spark, data_dir, name) for name in ("applications", "case_events")
    )
    return approval.predict_approval(applications, events)


def cluster_unit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster units into four groups with similar requested levels for peer comparison."""
    return unit_profiles.cluster_unit_profiles(
        build_record_counts(spark, data_dir, "unit", "level")
    )


def forecast_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's application volume for the next three months."""
    return forecast.forecast_submissions(processing_days(spark, data_dir))
