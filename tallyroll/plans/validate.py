"""Jobs that validate submitted releases and load them for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyroll.operators.published import headline_figures
from tallyroll.operators.release_checks import (
    CONTENT_MEASURES,
    content_report,
    measure_files,
    presence_report,
    release_verdicts,
)
from tallyroll.storage.scratch import materialize
from tallyroll.storage.versions import replacing


def validate_releases(files: DataFrame, reports_dir: str) -> DataFrame:
    """Return one verdict per release, and write every failed check to `failed_checks` under `reports_dir`.

    A release with a missing or empty file fails fast, without its other files being parsed. All other releases run
    every check, even after a failure. Small cells are reported by a separate check and never fail a release.
    """
    presence_checks, content_metrics = measure_releases(files)
    report = presence_checks.union(materialize(content_report(content_metrics)))
    with replacing(files.sparkSession, reports_dir) as staging_path:
        report.where("NOT passed").drop("passed").write.parquet(
            f"{staging_path}/failed_checks"
        )
    return release_verdicts(report)


def measure_releases(
    files: DataFrame, *extra_measures: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the file presence report and, for releases that pass it, the content measures and `extra_measures`."""
    presence_checks = materialize(presence_report(files))
    complete_files = files.join(
        presence_checks.where("NOT passed").select("release_id"),
        "release_id",
        "left_anti",
    )
    return presence_checks, materialize(
        measure_files(complete_files, *CONTENT_MEASURES, *extra_measures)
    )


def load_dashboard(files: DataFrame, reports_dir: str) -> DataFrame:
    """Return each release's headline metrics. Releases without a readable summary are listed under `reports_dir`."""
    releases = materialize(headline_figures(files))
    with replacing(files.sparkSession, reports_dir) as staging_path:
        releases.where("NOT readable").select("release_id").write.parquet(
            f"{staging_path}/unreadable_releases"
        )
    return releases.where("readable").drop("readable")
