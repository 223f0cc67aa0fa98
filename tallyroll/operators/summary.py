"""Build the summary document: all aggregates of a release nested in one row, ready to serve a dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.rates import safe_pct
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.adoption import measure_sums, with_coverage
from tallyroll.rules import DEFAULT_RULES, Rules

OVERALL_METRICS = (
    "records",
    "population",
    "coverage_pct",
    "remaining",
    "units",
    "jobs",
)


def build_summary_document(
    dimensions_df: DataFrame,
    collected_at: str,
    generated_at: str,
    scope: Sequence[str] = SOURCE_KEY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one document per scope from `aggregate_by_dimension` output that includes `level`.

    Only aggregates are nested, so document size depends on label cardinality, not on record count.
    Each section is derived from the scope's unit, job and level arrays, in time linear in its size.
    """
    timestamps = (
        F.lit(collected_at).alias("collected_at"),
        F.lit(generated_at).alias("generated_at"),
    )
    label_lists_df = with_coverage(_collect_label_lists(dimensions_df, scope), rules)
    return label_lists_df.select(
        *scope,
        F.struct(*timestamps, *OVERALL_METRICS, "jobs_existing").alias("meta"),
        _class_adoption(rules).alias("class_adoption"),
        F.expr(
            "map_from_entries(sort_array(transform(level_rows, row -> (row.label, row.records)))) AS levels"
        ),
        _category_counts("unit_rows").alias("unit_types"),
        _category_counts("job_rows").alias("job_classes"),
        _ranking("unit_rows", *UNIT_COLUMNS).alias("unit_ranking"),
        _crosstab().alias("unit_levels"),
        _ranking("job_rows", *JOB_COLUMNS).alias("job_ranking"),
        F.array(F.struct(*OVERALL_METRICS)).alias("overall"),
    )


def _collect_label_lists(dimensions_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Collect each scope's `unit_rows`, `job_rows` and `level_rows` in ranking order, plus the coverage inputs."""
    # Each unit cell also counts towards its level, which is treated as a third dimension.
    columns_sql = "dimension, label, category"
    level_sql = "IF(dimension = 'unit' AND records > 0, 'level', NULL), level, ''"
    stacked_df = dimensions_df.selectExpr(
        *scope,
        "level",
        "population",
        "records",
        f"stack(2, {columns_sql}, {level_sql}) AS ({columns_sql})",
    )
    cells_df = stacked_df.where("dimension IS NOT NULL")
    labels_df = cells_df.groupBy(*scope, "dimension", "label", "category").agg(
        *measure_sums(),
        F.expr(
            "collect_list(struct(level, records)) FILTER (WHERE dimension = 'unit' AND records > 0) AS levels"
        ),
    )
    collect_sql = (
        "collect_list(struct(-records, label, category, population, records, levels))"
    )
    label_lists_df = labels_df.groupBy(*scope).agg(
        F.expr(
            f"sort_array({collect_sql} FILTER (WHERE dimension = 'unit')) AS unit_rows"
        ),
        F.expr(
            f"sort_array({collect_sql} FILTER (WHERE dimension = 'job')) AS job_rows"
        ),
        F.expr(
            f"sort_array({collect_sql} FILTER (WHERE dimension = 'level')) AS level_rows"
        ),
    )

    def count_distinct_labels(array_column: str, measure: str) -> Column:
        return F.expr(
            f"array_size(array_distinct(filter({array_column}, row -> row.{measure} > 0).label))"
        ).cast("bigint")

    return label_lists_df.withColumns(
        {
            "records": _sum_counts(F.col("unit_rows.records")),
            "staff": _sum_counts(F.col("unit_rows.population")),
            "units": count_distinct_labels("unit_rows", "records"),
            "jobs": count_distinct_labels("job_rows", "records"),
            "staffed_jobs": count_distinct_labels("job_rows", "population"),
        }
    )


def _sum_counts(counts: Column) -> Column:
    return F.aggregate(counts, F.expr("0L"), lambda acc, x: acc + x)


def _ranking(array_column: str, label_alias: str, category_alias: str) -> Column:
    def build_entry(row: Column) -> Column:
        population = F.when(F.col("staff") > 0, row["population"])
        records = row["records"]
        return F.struct(
            row["label"].alias(label_alias),
            row["category"].alias(category_alias),
            population.alias("population"),
            records.alias("records"),
            safe_pct(records, population).alias("adoption_pct"),
            safe_pct(records, "records").alias("share_pct"),
        )

    return F.transform(array_column, build_entry)


def _category_counts(array_column: str) -> Column:
    """Map each non-empty category to its total record count. The rules keep category cardinality low."""
    categories_sql = f"sort_array(array_distinct(filter({array_column}, row -> row.records > 0).category))"
    total_sql = f"aggregate({array_column}, 0L, (total, row) -> total + IF(row.category = value, row.records, 0))"
    return F.expr(
        f"map_from_entries(transform({categories_sql}, value -> struct(value, {total_sql})))"
    )


def _crosstab() -> Column:
    units_sql = "sort_array(transform(filter(unit_rows, row -> row.records > 0), row -> struct(row.label, row.levels)))"
    zero_fill_sql = "transform(array_except(level_rows.label, row.levels.level), name -> struct(name AS level, 0L AS records))"
    counts_sql = f"map_from_entries(sort_array(concat(row.levels, {zero_fill_sql})))"
    return F.expr(
        f"transform({units_sql}, row -> struct(row.label AS unit, {counts_sql} AS counts))"
    )


def _class_adoption(rules: Rules) -> Column:
    def compute_class_metrics(job_class: Column) -> Column:
        jobs = F.filter("job_rows", lambda job: job["category"] == job_class)
        population = _sum_counts(jobs["population"])
        records = _sum_counts(jobs["records"])
        rate = safe_pct(records, population).alias("adoption_pct")
        return F.struct(population.alias("population"), records.alias("records"), rate)

    job_classes = F.lit(rules.job_classes)
    return F.map_from_arrays(
        job_classes, F.transform(job_classes, compute_class_metrics)
    )
