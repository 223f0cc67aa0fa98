"""Render a release as the five Portuguese-named files that publishers exchange and existing dashboards load.

These files do not allow multiline values, so line breaks in labels are replaced with spaces. The release is then
re-aggregated on the normalised labels, which keeps all five files consistent even if two labels become identical.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.csv_text import parse_integer_cell, join_cells
from tallyroll.keys import CATEGORY_COLUMNS, JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.adoption import select_dimension, roll_up
from tallyroll.operators.distributions import count_by_job_level
from tallyroll.operators.summary import build_summary_document
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources.release_files import (
    CSV_FILES,
    FACT_FILE,
    JOB_FILE,
    OVERALL_FILE,
    SUMMARY_FILE,
    UNIT_FILE,
    get_cell_by_name,
    explode_table_rows,
)
from tallyroll.sources.summaries import (
    DISTRIBUTION_SECTIONS,
    JOB_RANKING,
    UNIT_RANKING,
    get_readable_summaries,
    section,
)

# Mappings from exchange file field names to internal column names.
UNIT_LABELS = {"campus": "unit", "tipo_campus": "unit_type"}
JOB_LABELS = {"cargo": "job", "classe_cargo": "job_class"}
LEVEL_FIELDS = {"nivel_pretendido": "level", "nivel_reconhecido": "level_granted"}
FACT_FIELDS = {
    "id_anonimo": "anon_id",
    **UNIT_LABELS,
    **JOB_LABELS,
    **LEVEL_FIELDS,
    "status": "status",
}
JOB_LEVEL_FIELDS = {**JOB_LABELS, **LEVEL_FIELDS, "total_processos": "records"}
CLASS_FIELDS = {
    "total_ativos": "population",
    "total_avaliados": "records",
    "taxa_adesao_pct": "adoption_pct",
}
JOB_FIELDS = {**JOB_LABELS, **CLASS_FIELDS, "participacao_pct": "share_pct"}
UNIT_FIELDS = {
    **UNIT_LABELS,
    "total_ativos": "population",
    "total_processos": "records",
    "taxa_adesao_pct": "adoption_pct",
    "participacao_pct": "share_pct",
    "total": "records",
}
# A source without a roster has no staff counts and no adoption rates.
UNIT_FIELDS_WITHOUT_ROSTER = {
    field: column
    for field, column in UNIT_FIELDS.items()
    if column not in ("population", "adoption_pct")
}
JOB_FIELDS_WITHOUT_ROSTER = {**JOB_LABELS, "total": "records"}
COVERAGE_FIELDS = {
    "total_tae_ativos": "population",
    "taxa_cobertura_global_pct": "coverage_pct",
    "saldo_potencial_restante": "remaining",
}
OVERALL_FIELDS = {
    "total_processos": "records",
    **COVERAGE_FIELDS,
    "total_campi": "units",
    "total_cargos": "jobs",
}
META_FIELDS = {
    "gerado_em": "generated_at",
    "coletado_em": "collected_at",
    "total_geral_avaliados": "records",
    **COVERAGE_FIELDS,
    "total_campi_atendidos": "units",
    "total_cargos_atendidos": "jobs",
    "total_cargos_existentes": "jobs_existing",
}


def _normalize_label_whitespace(df: DataFrame, *columns: str) -> DataFrame:
    def replace_line_breaks(column: str) -> Column:
        # `replace` searches the bytes, whereas `translate` would decode every label and look up each character.
        return F.replace(
            F.replace(column, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
        )

    return df.withColumns({column: replace_line_breaks(column) for column in columns})


def exchanged_facts(facts: DataFrame) -> DataFrame:
    """Return the fact table with exchange field names, with the source key as the first column."""
    fields = (F.col(column).alias(field) for field, column in FACT_FIELDS.items())
    return _normalize_label_whitespace(
        facts, *CATEGORY_COLUMNS, "level_granted"
    ).select(*SOURCE_KEY, *fields)


def rebuild_release_tally(facts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Rebuild a release's `aggregate_by_dimension` tally, with levels, from its facts and summary staff counts."""
    unpivot_expr = "stack(2, 'unit', unit, unit_type, 'job', job, job_class) AS (dimension, label, category)"
    records = facts.selectExpr(
        *SOURCE_KEY, "level", unpivot_expr, "0L AS population", "1L AS records"
    )
    # Concatenate both rankings so the summaries are scanned only once.
    rankings = summaries.select(
        *SOURCE_KEY,
        F.inline_outer(
            F.concat(_staff_counts(*UNIT_COLUMNS), _staff_counts(*JOB_COLUMNS))
        ),
    )
    keys = ("level", "dimension", "label", "category")
    staff = rankings.where("dimension IS NOT NULL").selectExpr(
        *SOURCE_KEY, "NULL", *keys[1:], "zeroifnull(population)", "0L"
    )
    return roll_up(
        _normalize_label_whitespace(records.union(staff), *keys), *SOURCE_KEY, *keys
    )


def build_aggregate_file_lines(
    tally: DataFrame, summaries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Render each source's aggregate files as rows of `file_name`, `line_no` and `line`.

    Timestamps come from the source's summary. For a source with no facts, the fact file header is also emitted.
    """
    timestamps = summaries.selectExpr(
        *SOURCE_KEY, "meta.collected_at", "meta.generated_at"
    )
    meta = (
        F.col("meta")
        .withField("collected_at", timestamps.collected_at)
        .withField("generated_at", timestamps.generated_at)
    )
    documents = (
        build_summary_document(tally, "", "", rules=rules)
        .join(timestamps, list(SOURCE_KEY))
        .withColumn("meta", meta)
    )
    unit_lines = [
        _csv_lines(F.col("unit_ranking"), fields)
        for fields in (UNIT_FIELDS, UNIT_FIELDS_WITHOUT_ROSTER)
    ]
    initial_lines = {
        FACT_FILE: F.when(F.col("meta.records") == 0, _csv_header(FACT_FIELDS)),
        UNIT_FILE: F.when(_has_roster(), unit_lines[0]).otherwise(unit_lines[1]),
        JOB_FILE: _csv_header(JOB_LEVEL_FIELDS),
        OVERALL_FILE: _csv_lines(F.col("overall"), OVERALL_FIELDS),
        SUMMARY_FILE: F.array(_summary_json()),
    }
    lines_by_file = F.map_from_arrays(
        F.lit(list(initial_lines)), F.array(*initial_lines.values())
    )
    files = documents.select(
        *SOURCE_KEY, F.explode(lines_by_file).alias("file_name", "lines")
    )
    job_levels = count_by_job_level(select_dimension(tally, JOB_COLUMNS))
    job_lines = job_levels.select(
        *SOURCE_KEY,
        F.lit(JOB_FILE),
        "position",
        _csv_line(F.struct("*"), JOB_LEVEL_FIELDS),
    )
    return files.select(
        *SOURCE_KEY, "file_name", F.posexplode("lines").alias("line_no", "line")
    ).union(job_lines)


def label_totals(files: DataFrame) -> DataFrame:
    """Sum `records` and `population` per exchange file and job (or unit, in the unit file), keeping the `header`."""
    file_name = F.col("file_name")
    csv_rows = explode_table_rows(files, *CSV_FILES).select(
        "release_id",
        file_name,
        get_cell_by_name(
            F.when(file_name == UNIT_FILE, UNIT_RANKING.label).otherwise(
                JOB_RANKING.label
            )
        ).alias("label"),
        F.when(file_name == FACT_FILE, 1)
        .otherwise(parse_integer_cell(get_cell_by_name("total_processos")))
        .alias("records"),
        parse_integer_cell(
            F.coalesce(
                get_cell_by_name("total_ativos"), get_cell_by_name("total_tae_ativos")
            )
        ).alias("population"),
        F.array_join("header", ",").alias("header"),
    )
    job_schema = "array<struct<cargo: string, total_avaliados: bigint, total: bigint, total_ativos: bigint>>"
    jobs = get_readable_summaries(files).select(
        "release_id", file_name, F.inline(section(JOB_RANKING.section, job_schema))
    )
    summary_rows = jobs.selectExpr(
        "release_id",
        "file_name",
        "cargo",
        "nvl(total_avaliados, total)",
        "total_ativos",
        "NULL",
    )
    by_label = (
        csv_rows.union(summary_rows)
        .fillna({"label": ""})
        .groupBy(F.col("release_id").alias("source_id"), file_name, "label")
    )
    sums = (F.sum(measure).alias(measure) for measure in ("records", "population"))
    return by_label.agg(*sums, F.min("header").alias("header"))


def _staff_counts(label: str, category: str) -> Column:
    struct_expr = f"struct('{label}' AS dimension, row.{label} AS label, row.{category} AS category, row.population)"
    return F.expr(
        f"coalesce(transform({label}_ranking, row -> {struct_expr}), array())"
    )


def _has_roster() -> Column:
    return F.get("unit_ranking", 0)["population"].isNotNull()


def _csv_header(fields: Mapping[str, str]) -> Column:
    return F.lit([",".join(fields)])


def _csv_line(row: Column, fields: Mapping[str, str]) -> Column:
    return join_cells([row[column] for column in fields.values()])


def _csv_lines(rows: Column, fields: Mapping[str, str]) -> Column:
    return F.concat(
        _csv_header(fields), F.transform(rows, lambda row: _csv_line(row, fields))
    )


def _rename_fields(row: Column, fields: Mapping[str, str]) -> Column:
    return F.struct(*(row[column].alias(field) for field, column in fields.items()))


def _summary_json() -> Column:
    def rename_array_fields(array_column: str, fields: Mapping[str, str]) -> Column:
        return F.transform(array_column, lambda row: _rename_fields(row, fields))

    def format_job_row(row: Column) -> Column:
        def select_field(field: str, column: str) -> Column:
            is_included = F.when(_has_roster(), field in JOB_FIELDS).otherwise(
                field in JOB_FIELDS_WITHOUT_ROSTER
            )
            return F.when(is_included, row[column]).alias(field)

        return F.struct(
            *(
                select_field(*pair)
                for pair in (JOB_FIELDS | JOB_FIELDS_WITHOUT_ROSTER).items()
            )
        )

    def format_crosstab_row(row: Column) -> Column:
        # Cast to variant because the unit name and its counts share one map and need a common value type.
        counts = F.transform_values(
            row["counts"], lambda _, count: count.cast("variant")
        )
        return F.map_concat(
            F.create_map(F.lit(UNIT_RANKING.label), row["unit"].cast("variant")), counts
        )

    sections = {
        "meta": _rename_fields(F.col("meta"), META_FIELDS),
        "adesao_classes": F.transform_values(
            "class_adoption", lambda _, row: _rename_fields(row, CLASS_FIELDS)
        ),
        DISTRIBUTION_SECTIONS["level"]: F.col("levels"),
        DISTRIBUTION_SECTIONS["unit_type"]: F.col("unit_types"),
        DISTRIBUTION_SECTIONS["job_class"]: F.col("job_classes"),
        UNIT_RANKING.section: rename_array_fields("unit_ranking", UNIT_FIELDS),
        "campus_niveis": F.transform("unit_levels", format_crosstab_row),
        JOB_RANKING.section: F.transform("job_ranking", format_job_row),
        "serie_institucional": rename_array_fields("overall", OVERALL_FIELDS),
    }
    document = F.struct(*(section.alias(name) for name, section in sections.items()))
    return F.to_json(document, {"ignoreNullFields": "true"})
