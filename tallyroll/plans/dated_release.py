"""Publish the release with actual outcomes: dated facts, units by month, approval by job and level, and monthly totals."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.concurrency import run_in_parallel
from tallyroll.functions.rates import safe_pct
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.cases import (
    build_dated_fact,
    is_approval,
    is_decision,
    aggregate_cases,
)
from tallyroll.operators.checks import (
    require_empty,
    require_equal_totals,
    require_no_personal_columns,
)
from tallyroll.operators.exchange import FACT_FIELDS, JOB_LABELS, UNIT_LABELS
from tallyroll.operators.suppression import suppress_small_cells
from tallyroll.rules import DEFAULT_RULES, GROUPED, MIN_CELL_SIZE, OTHER, Rules
from tallyroll.sources.release_files import FACT_FILE, JOB_FILE, OVERALL_FILE, UNIT_FILE
from tallyroll.storage.public import PublicFolder
from tallyroll.storage.release_format import (
    CSV_OPTIONS,
    ROWS_PER_FILE,
    restore_empty_strings,
)
from tallyroll.storage.scratch import materialize, scratch_scope

FOLDER_NAME = "dated_release"
MONTH = ("year", "month")

# Each dataset's file name and its mapping from published fields to internal columns.
MONTH_FIELDS = {"ano": "year", "mes": "month"}
APPROVAL_FIELDS = {"total_deferidos": "approved", "taxa_deferimento": "approval_pct"}
COUNT_FIELDS = {"total_processos": "records", **APPROVAL_FIELDS}
LAYOUTS = {
    "fact": (
        FACT_FILE,
        {**FACT_FIELDS, **MONTH_FIELDS, "tempo_tramitacao_dias": "days"},
    ),
    "units": (
        UNIT_FILE,
        {
            **UNIT_LABELS,
            **MONTH_FIELDS,
            **COUNT_FIELDS,
            "tempo_medio_tramitacao": "mean_days",
        },
    ),
    "job_levels": (
        JOB_FILE,
        {**JOB_LABELS, "nivel_pretendido": "level", **COUNT_FIELDS},
    ),
    "months": (
        OVERALL_FILE,
        {
            **MONTH_FIELDS,
            "total_submetidos": "records",
            "total_concluidos": "concluded",
            **APPROVAL_FIELDS,
        },
    ),
}


@scratch_scope()
def publish_dated_release(
    records: DataFrame,
    events: DataFrame,
    public: PublicFolder,
    k: int = MIN_CELL_SIZE,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Replace the four published CSV tables if the new ones pass validation, and return them as read back.

    Facts without a month are counted under a null month. For each source, unit rows with fewer than `k` records are
    merged into one row, as are job rows.
    """
    facts = materialize(
        build_dated_fact(records, aggregate_cases(events, rules), rules=rules)
    )
    tables = {
        name: _to_published_schema(table, name)
        for name, table in {"fact": facts, **_build_aggregates(facts, k)}.items()
    }

    def write_dataset(name: str, folder: str) -> None:
        tables[name].write.save(
            f"{folder}/{LAYOUTS[name][0]}",
            "csv",
            maxRecordsPerFile=ROWS_PER_FILE,
            **CSV_OPTIONS,
        )

    def read_dataset(name: str, folder: str) -> DataFrame:
        file_name, fields = LAYOUTS[name]
        reader = records.sparkSession.read.schema(tables[name].schema).options(
            mode="FAILFAST", **CSV_OPTIONS
        )
        return restore_empty_strings(
            reader.csv(f"{folder}/{file_name}").toDF(*SOURCE_KEY, *fields.values())
        )

    require_no_personal_columns(tables)
    with public.replacing(FOLDER_NAME) as staged:
        run_in_parallel(
            records.sparkSession,
            *(partial(write_dataset, name, staged) for name in tables),
        )
        _validate_tables(
            {name: read_dataset(name, staged) for name in tables}, records, k
        )
    return {name: read_dataset(name, f"{public.path}/{FOLDER_NAME}") for name in tables}


def describe_dated_release(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the three aggregates and the per-source fact counts into one long-format table."""
    counts = F.count("*").alias("records"), F.count_if(is_approval()).alias("approved")
    aggregates = {
        "fact": tables["fact"].groupBy(*SOURCE_KEY).agg(*counts),
        "units": tables["units"].withColumnsRenamed(
            dict(zip(UNIT_COLUMNS, ("label", "category")))
        ),
        "job_levels": tables["job_levels"].withColumnsRenamed(
            dict(zip(JOB_COLUMNS, ("label", "category")))
        ),
        "months": tables["months"],
    }
    tagged = (
        table.withColumn("dataset", F.lit(name)) for name, table in aggregates.items()
    )
    combined = restore_empty_strings(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    )
    measures = ("records", "concluded", "approved", "approval_pct", "mean_days")
    return combined.select(
        *SOURCE_KEY, "dataset", "label", "category", "level", *MONTH, *measures
    )


def _build_aggregates(facts: DataFrame, k: int) -> dict[str, DataFrame]:
    """Build the aggregate tables, deriving rates and means from additive measures after small-cell suppression."""
    measures = {
        "records": F.count("*"),
        "concluded": F.count_if(is_decision()),
        "approved": F.count_if(is_approval()),
        "timed": F.count("days"),
        "days": F.sum("days"),
    }

    def aggregate_by(*dimensions: str) -> DataFrame:
        return facts.groupBy(*SOURCE_KEY, *dimensions).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )

    def aggregate_and_suppress(labels: dict[str, str | None]) -> DataFrame:
        rates = {
            "approval_pct": safe_pct("approved", "records"),
            "mean_days": F.try_divide("days", "timed"),
        }
        return suppress_small_cells(
            aggregate_by(*labels), labels, list(measures), k
        ).withColumns(rates)

    return {
        "units": aggregate_and_suppress(
            {"unit": GROUPED, "unit_type": OTHER, **dict.fromkeys(MONTH)}
        ),
        "job_levels": aggregate_and_suppress(
            dict.fromkeys((*JOB_COLUMNS, "level"), GROUPED)
        ),
        "months": aggregate_by(*MONTH).withColumn(
            "approval_pct", safe_pct("approved", "concluded")
        ),
    }


def _to_published_schema(table: DataFrame, name: str) -> DataFrame:
    return table.select(
        *SOURCE_KEY,
        *(F.col(column).alias(field) for field, column in LAYOUTS[name][1].items()),
    )


def _validate_tables(tables: dict[str, DataFrame], records: DataFrame, k: int) -> None:
    metrics = materialize(describe_dated_release(tables))
    datasets = {name: metrics.where(F.col("dataset") == name) for name in tables}
    require_equal_totals({**datasets, "input": records})
    require_equal_totals(
        {
            name: df.selectExpr(*SOURCE_KEY, "approved AS records")
            for name, df in datasets.items()
        }
    )
    require_empty(
        metrics.where("approval_pct NOT BETWEEN 0 AND 100"),
        "approval rates out of range",
    )
    needs_suppression = (
        F.col("dataset").isin("units", "job_levels")
        & (F.col("records") < k)
        & (F.col("label") != GROUPED)
    )
    require_empty(
        metrics.where(needs_suppression).select(*SOURCE_KEY, "dataset"),
        f"ungrouped counts below {k}",
    )
