"""Audits of PII in raw records and of disclosure risk in releases. No audit returns personal data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallyroll.functions.expressions import sum_where
from tallyroll.functions.pseudonyms import pseudonymize_id, make_salt_column
from tallyroll.functions.rates import safe_pct
from tallyroll.functions.text import empty_to_null, trim
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY
from tallyroll.operators.adoption import measure_sums, roll_up
from tallyroll.operators.facts import categorize, project_allowlist
from tallyroll.rules import DEFAULT_RULES, MIN_CELL_SIZE, PERSONAL_TERMS, Rules

EMAIL_ADDRESS = r"[A-Za-z0-9._+-]@[A-Za-z0-9-]+\.[A-Za-z0-9]"


def is_personal_name(name: str, terms: Sequence[str] = PERSONAL_TERMS) -> bool:
    """Return whether a column name indicates PII."""
    return any(term in name.lower() for term in terms)


def find_personal_columns(data_type: DataType, prefix: str = "") -> list[str]:
    """Recursively collect the paths of all schema fields whose names indicate PII."""
    if isinstance(data_type, ArrayType):
        return find_personal_columns(data_type.elementType, prefix)
    if isinstance(data_type, MapType):
        return find_personal_columns(data_type.valueType, prefix)
    if not isinstance(data_type, StructType):
        return []
    pii_paths = []
    for field in data_type:
        path = prefix + field.name
        pii_paths += (
            [path]
            if is_personal_name(path)
            else find_personal_columns(field.dataType, f"{path}.")
        )
    return pii_paths


def _leaf_values(
    path: str, values: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    """Yield each leaf field under `path` with its per-row array of values, given the array of values at `path`."""
    if isinstance(data_type, ArrayType):
        yield from _leaf_values(
            path, F.flatten(F.array_compact(values)), data_type.elementType
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_values(
                f"{path}.{field.name}", values[field.name], field.dataType
            )
    else:
        yield path, values


def _leaf_counts(
    path: str, value: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    """Yield each leaf field under `path` with an aggregate expression that counts its non-null values."""
    if isinstance(data_type, ArrayType):
        for leaf_path, values in _leaf_values(path, value, data_type.elementType):
            yield leaf_path, F.coalesce(
                F.sum(F.array_size(F.array_compact(values))), F.lit(0)
            )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_counts(
                f"{path}.{field.name}", value[field.name], field.dataType
            )
    else:
        yield path, F.count(value)


def audit_field_exposure(df: DataFrame, scope: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Report, for each leaf field, whether its name indicates PII (`denied`) and its non-null count (`filled`)."""
    leaf_stats = [
        F.struct(
            F.lit(path).alias("path"),
            F.lit(is_personal_name(path)).alias("denied"),
            count.alias("filled"),
        )
        for field in df.schema
        if field.name not in scope
        for path, count in _leaf_counts(
            field.name, F.col(f"`{field.name}`"), field.dataType
        )
    ]
    return (
        df.groupBy(*scope)
        .agg(F.array(*leaf_stats).alias("leaves"))
        .select(*scope, F.inline_outer("leaves"))
    )


def count_pii_leaks(applications: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the records whose published unit, job or level would expose a name, staff number or email address."""
    fields = ["unit", "job", "level"]
    pii_columns = ("name", "staff_number")
    records = project_allowlist(
        applications,
        "identificacao.nome AS name",
        "identificacao.siape AS staff_number",
    )
    values = (
        categorize(records, fields, rules)
        .withColumns(
            {kind: empty_to_null(F.lower(trim(F.col(kind)))) for kind in pii_columns}
        )
        .unpivot([*SOURCE_KEY, *pii_columns], fields, "field", "value")
    )
    leak_checks = {kind: F.contains(F.lower("value"), kind) for kind in pii_columns}
    leak_checks["email"] = F.col("value").contains("@") & F.col("value").rlike(
        EMAIL_ADDRESS
    )
    leak_kinds = F.array(
        *(F.when(is_leak, kind) for kind, is_leak in leak_checks.items())
    )
    leaks = values.select(
        *SOURCE_KEY, "field", F.explode(leak_kinds).alias("kind")
    ).where("kind IS NOT NULL")
    return leaks.groupBy(*SOURCE_KEY, "field", "kind").agg(
        F.count("*").alias("records")
    )


def count_pseudonym_collisions(
    records: DataFrame, salt: str | None = None, widths: Sequence[int] = (4, 8, 16)
) -> DataFrame:
    """Count distinct ids, distinct pseudonyms and colliding ids per source and pseudonym `width`."""
    record_id = F.col("record_id")
    digest = pseudonymize_id(
        record_id, make_salt_column(records.sparkSession, salt), max(widths)
    )
    distinct_ids = records.select(*SOURCE_KEY, "record_id").distinct()
    ids_per_pseudonym = (
        distinct_ids.select(
            *SOURCE_KEY, F.when(record_id.isNotNull(), digest).alias("digest")
        )
        .withColumn("width", F.explode(F.lit(list(widths))))
        .groupBy(*SOURCE_KEY, "width", F.expr("left(digest, width) AS pseudonym"))
        .agg(F.count("digest").alias("ids"))
    )
    return ids_per_pseudonym.groupBy(*SOURCE_KEY, "width").agg(
        F.sum("ids").alias("ids"),
        F.count("pseudonym").alias("pseudonyms"),
        sum_where(F.col("ids") > 1, "ids").alias("colliding_ids"),
    )


def reidentification_risk(cells: DataFrame, k: int = MIN_CELL_SIZE) -> DataFrame:
    """Compute k-anonymity metrics for each source's fact table, with unit, job, class and level as quasi-identifiers.

    `singled_out` counts the facts whose unit and job match exactly one person on the roster.
    """
    unit_job_key = (*SOURCE_KEY, "unit", *JOB_COLUMNS)
    group_size = F.col("records")
    unit_job_stats = (
        roll_up(cells, *unit_job_key, "level")
        .groupBy(*unit_job_key)
        .agg(
            *measure_sums(),
            F.count_if(group_size > 0).alias("group_count"),
            F.min(F.nullif(group_size, F.lit(0))).alias("smallest_group"),
            F.count_if(group_size == 1).alias("unique_records"),
            sum_where(group_size < k).alias("at_risk"),
        )
    )
    return (
        unit_job_stats.where(group_size > 0)
        .groupBy(*SOURCE_KEY)
        .agg(
            F.sum("records").alias("records"),
            F.sum("group_count").alias("group_count"),
            F.min("smallest_group").alias("smallest_group"),
            F.sum("unique_records").alias("unique_records"),
            F.sum("at_risk").alias("at_risk"),
            safe_pct(F.sum("at_risk"), F.sum("records")).alias("at_risk_pct"),
            sum_where(F.col("population") == 1).alias("singled_out"),
        )
    )
