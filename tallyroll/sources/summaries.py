"""Parse the JSON summaries of releases submitted by external publishers into typed columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.json_text import (
    json_integer,
    json_kind,
    extract_json_path,
    with_parsed_json,
)
from tallyroll.sources.release_files import JOB_FILE, SUMMARY_FILE, UNIT_FILE

# The summary section that holds each dimension's label-to-count map.
DISTRIBUTION_SECTIONS = {
    "level": "distribuicao_niveis",
    "unit_type": "distribuicao_tipo_campus",
    "job_class": "distribuicao_classes",
}


@dataclass(frozen=True)
class RankingLayout:
    """Location and field names of a ranking within a release."""

    name: str
    section: str
    file_name: str
    label: str
    category: str
    # The count field's name depends on whether the release was built with a roster.
    counts: tuple[str, ...]
    population: str = "total_ativos"
    share: str = "participacao_pct"

    @property
    def schema(self) -> str:
        fields = (self.label, self.category, *self.counts, self.population, self.share)
        return (
            "array<struct<" + ", ".join(f"{field}: variant" for field in fields) + ">>"
        )


UNIT_RANKING = RankingLayout(
    "unit",
    "ranking_campi",
    UNIT_FILE,
    "campus",
    "tipo_campus",
    ("total_processos", "total"),
)
JOB_RANKING = RankingLayout(
    "job",
    "top_cargos",
    JOB_FILE,
    "cargo",
    "classe_cargo",
    ("total_avaliados", "total", "total_processos"),
)


def with_summary(files_df: DataFrame) -> DataFrame:
    """Parse summary files into the `document` column used by the functions below."""
    return with_parsed_json(
        files_df, F.when(F.col("file_name") == SUMMARY_FILE, F.col("content"))
    )


def is_readable() -> Column:
    """Check whether the row is a summary whose entire content is a JSON object."""
    return json_kind(F.col("document")).eqNullSafe("object")


def get_readable_summaries(files_df: DataFrame) -> DataFrame:
    """Return one row per release with a readable summary."""
    return with_summary(files_df.where(F.col("file_name") == SUMMARY_FILE)).where(
        is_readable()
    )


def section(name: str, schema: str) -> Column:
    """Extract a summary section as `schema`. Return null if it is missing or does not match the schema."""
    return extract_json_path(F.col("document"), f".{name}", schema)


def get_meta_field(field: str) -> Column:
    """Return a field of the summary's `meta` section as a variant."""
    return section(f"meta.{field}", "variant")


def get_declared_total() -> Column:
    """Return the record count declared in the summary."""
    return json_integer(get_meta_field("total_geral_avaliados"))


def get_distribution(dimension: str) -> Column:
    """Return the summary's label-to-count map for a dimension, dropping entries with non-integer counts."""
    entries = section(DISTRIBUTION_SECTIONS[dimension], "map<string, variant>")
    counts = F.transform_values(entries, lambda _, value: json_integer(value))
    return F.map_filter(counts, lambda _, count: count.isNotNull())
