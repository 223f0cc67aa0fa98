"""Applicant-level transformations. These read staff numbers and raw ids, which must never appear in a release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.rates import safe_pct
from tallyroll.keys import SOURCE_KEY
from tallyroll.operators.adoption import measure_sums, build_tally, with_rates
from tallyroll.operators.facts import categorize, project_allowlist
from tallyroll.operators.graphs import follow_links
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.storage.scratch import materialize

STAFF_NUMBER = "nullif(identificacao.siape, '') AS staff_number"


def applicant_adoption(
    applications: DataFrame, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute adoption per unit from distinct applicants, so that duplicates and resubmissions do not inflate it.

    Each applicant is assigned to the unit of their application with the highest id, with ties broken by ascending
    unit. Each application without a staff number counts as a separate applicant.
    """
    records = categorize(
        project_allowlist(applications, "id", STAFF_NUMBER), ["unit"], rules
    )
    # ~id reverses the order of ids and, unlike -id, cannot overflow.
    assigned_unit = F.expr("min(struct(id IS NULL, ~id, unit)).unit AS unit")
    identified = (
        records.where("staff_number IS NOT NULL")
        .groupBy(*SOURCE_KEY, "staff_number")
        .agg(assigned_unit)
    )
    unidentified = records.where("staff_number IS NULL").select(identified.columns)
    applicants = identified.union(unidentified).selectExpr(
        *SOURCE_KEY, "unit", "1L AS applicants"
    )

    tally = build_tally(project_allowlist(applications), roster, ["unit"], rules)
    unit_totals = (
        tally.unionByName(applicants, allowMissingColumns=True)
        .groupBy(*SOURCE_KEY, "unit")
        .agg(*measure_sums(), F.count("applicants").alias("applicants"))
    )
    applicant_pct = safe_pct("applicants", "population").alias("applicant_pct")
    return with_rates(unit_totals).select(
        *SOURCE_KEY, "unit", "records", "population", "applicants", applicant_pct
    )


def resolve_resubmission_chains(applications: DataFrame) -> DataFrame:
    """Trace each application's resubmission chain to its root, returning `root_id` and `depth` in hops.

    The `state` is 'complete' if the root has no parent, 'dangling' if it references an application that does not
    exist, and 'loop' if the chain runs into a cycle.
    """
    nodes = materialize(
        applications.where("id IS NOT NULL")
        .groupBy(*SOURCE_KEY, F.col("id").alias("node"))
        .agg(F.min("processo_anterior_id").alias("target"))
    )
    roots = nodes.where("target IS NULL").selectExpr(
        *SOURCE_KEY,
        "node AS id",
        "node AS root_id",
        "0L AS depth",
        "'complete' AS state",
    )
    # A path ends at an original application or a dangling reference. In the latter case, the preceding node is the root.
    paths = follow_links(nodes.where("target IS NOT NULL"), SOURCE_KEY)
    root_lookup = roots.selectExpr(*SOURCE_KEY, "id AS target", "true AS known")
    resubmissions = paths.join(root_lookup, [*SOURCE_KEY, "target"], "left").selectExpr(
        *SOURCE_KEY,
        "node AS id",
        "CASE WHEN known THEN target WHEN ended THEN last_node END AS root_id",
        "CASE WHEN known THEN hops WHEN ended THEN hops - 1 END AS depth",
        "CASE WHEN known THEN 'complete' WHEN ended THEN 'dangling' ELSE 'loop' END AS state",
    )
    return roots.union(resubmissions)
