"""Adoption metrics: application counts relative to eligible staff.

These operators work on a *tally*: a table of categories with the additive measures `records` and `population`,
at row level or any coarser grain. Applications and the roster share no person key, so they are unioned and summed.
This needs one shuffle with partial aggregation, whereas an outer join of two counts needs two shuffles and a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import sum_where
from tallyroll.functions.rates import safe_pct
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.facts import categorize, select_roster_fields
from tallyroll.operators.ranking import (
    ranking_order,
    scope_total,
    with_share_of_total,
    with_position,
)
from tallyroll.rules import DEFAULT_RULES, Rules


def union_facts_and_staff(
    facts: DataFrame | None, staff: DataFrame | None
) -> DataFrame:
    """Union the inputs into a row-level tally. Each fact adds 1 to `records` and each staff row 1 to `population`."""
    dfs = []
    if facts is not None:
        dfs.append(facts.selectExpr("*", "1L AS records", "0L AS population"))
    if staff is not None:
        dfs.append(staff.selectExpr("*", "0L AS records", "1L AS population"))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def build_tally(
    records: DataFrame | None,
    roster: DataFrame | None,
    categories: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a row-level tally with the given categories from records, a raw roster or both."""
    staff = None if roster is None else select_roster_fields(roster)
    return categorize(union_facts_and_staff(records, staff), categories, rules)


def measure_sums() -> list[Column]:
    """Return aggregate expressions that sum `population` and `records`, keeping the column names."""
    return [F.expr("sum(population) AS population"), F.expr("sum(records) AS records")]


def roll_up(tally: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a tally to the grain given by `keys`."""
    return tally.groupBy(*keys).agg(*measure_sums())


def tally_by_labels(
    tally: DataFrame,
    label_columns: Sequence[str],
    scope: Sequence[str] = SOURCE_KEY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate a row-level tally into one labelled with either `UNIT_COLUMNS` or `JOB_COLUMNS`.

    A single free-text field has low enough cardinality within a source that aggregating before cleaning is cheaper.
    """
    raw_counts = roll_up(tally, *scope, f"{label_columns[0]}_raw")
    return categorize(raw_counts, label_columns, rules, weight="records + population")


def with_rates(tally: DataFrame, scope: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Add `adoption_pct` and `share_pct`. Population and adoption are null in scopes without staff."""
    population = F.when(scope_total("population", scope) > 0, F.col("population"))
    with_totals = tally.withColumns(
        {"population": population, "total": scope_total("records", scope)}
    )
    rates = {
        "adoption_pct": safe_pct("records", "population"),
        "share_pct": safe_pct("records", "total"),
    }
    return with_totals.withColumns(rates).drop("total")


def compute_adoption(
    tally: DataFrame, label_columns: Sequence[str], scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Compute population, records, adoption, share and rank for each label in the applications or the roster."""
    return with_position(
        with_rates(roll_up(tally, *scope, *label_columns), scope),
        ranking_order(*label_columns),
        scope,
    )


def unit_adoption(tally: DataFrame, scope: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Compute adoption metrics per unit."""
    return compute_adoption(tally, UNIT_COLUMNS, scope)


def job_adoption(tally: DataFrame, scope: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Compute adoption metrics per job and class. A job can appear in several classes."""
    return compute_adoption(tally, JOB_COLUMNS, scope)


def class_adoption(
    tally: DataFrame, scope: Sequence[str] = SOURCE_KEY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute adoption for each job class in `rules`, including empty ones. Other classes are excluded."""

    def aggregate_class(class_name: str) -> Column:
        in_class = F.col("job_class") == class_name
        sums = (
            sum_where(in_class, measure).alias(measure)
            for measure in ("population", "records")
        )
        return F.struct(F.lit(class_name).alias("job_class"), *sums)

    per_scope = tally.groupBy(*scope).agg(
        F.array(*map(aggregate_class, rules.job_classes)).alias("classes")
    )
    class_totals = per_scope.select(*scope, F.inline_outer("classes"))
    return class_totals.withColumn("adoption_pct", safe_pct("records", "population"))


def aggregate_by_dimension(
    tally: DataFrame, scope: Sequence[str] = SOURCE_KEY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate a row-level tally by unit and by job in one pass, keyed by `dimension`, `label` and `category`."""
    unpivot_sql = "stack(2, true, unit_raw, NULL, false, NULL, job_raw) AS (is_unit, unit_raw, job_raw)"
    unpivoted = tally.selectExpr(*scope, unpivot_sql, "population", "records")
    raw_counts = roll_up(unpivoted, *scope, "is_unit", "unit_raw", "job_raw")
    labelled = categorize(
        raw_counts, UNIT_COLUMNS + JOB_COLUMNS, rules, weight="records + population"
    ).selectExpr(
        *scope,
        "IF(is_unit, 'unit', 'job') AS dimension",
        "IF(is_unit, unit, job) AS label",
        "IF(is_unit, unit_type, job_class) AS category",
        "population",
        "records",
    )
    return roll_up(labelled, *scope, "dimension", "label", "category")


def select_dimension(dimensions: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Extract the tally for `UNIT_COLUMNS` or `JOB_COLUMNS` from the output of `aggregate_by_dimension`."""
    label, category = label_columns
    filtered = dimensions.where(F.col("dimension") == label)
    return filtered.withColumnsRenamed({"label": label, "category": category})


def coverage_totals(
    dimensions: DataFrame,
    scope: Sequence[str] = SOURCE_KEY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute coverage, remaining population and counts of units and jobs with records from `aggregate_by_dimension`."""
    label_totals = roll_up(dimensions, *scope, "dimension", "label")
    totals = label_totals.groupBy(*scope).agg(
        F.expr("sum(records) FILTER (WHERE dimension = 'unit') AS records"),
        F.expr("sum(population) FILTER (WHERE dimension = 'unit') AS staff"),
        F.expr("count_if(dimension = 'unit' AND records > 0) AS units"),
        F.expr("count_if(dimension = 'job' AND records > 0) AS jobs"),
        F.expr("count_if(dimension = 'job' AND population > 0) AS staffed_jobs"),
    )
    metric_columns = (
        "records",
        "population",
        "coverage_pct",
        "remaining",
        "units",
        "jobs",
        "jobs_existing",
    )
    return with_coverage(totals, rules).select(*scope, *metric_columns)


def with_coverage(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add coverage metrics derived from each scope's `records`, `staff`, `jobs` and `staffed_jobs` counts.

    Without a roster, `population` falls back to the configured default and `jobs_existing` falls back to `jobs`.
    """
    population = F.when(F.col("staff") > 0, F.col("staff")).otherwise(
        rules.default_population
    )
    return totals.withColumn("population", population).withColumns(
        {
            "coverage_pct": safe_pct("records", "population"),
            "remaining": F.expr("greatest(population - records, 0)"),
            "jobs_existing": F.expr("IF(staff > 0, staffed_jobs, jobs)"),
        }
    )


def rank_without_roster(
    dimensions: DataFrame, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Rank the units and jobs from `aggregate_by_dimension` with shares only, for a release that has no roster."""
    partition_keys = (*scope, "dimension")
    shares = with_share_of_total(
        dimensions.where("records > 0").drop("population"), partition_keys
    )
    return with_position(shares, ranking_order("label", "category"), partition_keys)


def unmatched_categories(
    dimensions: DataFrame, scope: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Return `aggregate_by_dimension` rows where applications and the roster disagree, in scopes that have both.

    Mismatches indicate missing cleaning rules or an outdated roster.
    """
    has_both_inputs = (scope_total("records", scope) > 0) & (
        scope_total("population", scope) > 0
    )
    issue = F.expr("""
        CASE WHEN population = 0 THEN 'not_in_roster'
             WHEN records = 0 THEN 'no_records'
             WHEN records > population THEN 'over_population' END
    """)
    flagged = dimensions.withColumn("issue", F.when(has_both_inputs, issue)).where(
        "issue IS NOT NULL"
    )
    return flagged.select(
        *scope, "dimension", "label", "category", "records", "population", "issue"
    )
