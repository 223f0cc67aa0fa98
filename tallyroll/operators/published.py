"""Dashboard views of submitted releases. Values are used as published, even if they are inconsistent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.categories import infer_unit_type
from tallyroll.functions.csv_text import (
    parse_integer_cell,
    parse_number_cell,
    split_cells,
)
from tallyroll.functions.expressions import case_when
from tallyroll.functions.json_text import (
    json_integer,
    is_json_truthy,
    json_number,
    json_string,
)
from tallyroll.functions.rates import parse_number, safe_pct
from tallyroll.functions.text import empty_to_null
from tallyroll.functions.times import format_timestamp, parse_instant
from tallyroll.operators.ranking import with_share_of_total, sort_table
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources import summaries
from tallyroll.sources.release_files import (
    SUMMARY_FILE,
    UNIT_FILE,
    get_cell_by_name,
    explode_table_rows,
    with_lines,
)
from tallyroll.sources.summaries import (
    JOB_RANKING,
    UNIT_RANKING,
    RankingLayout,
    get_meta_field,
)

RELEASE_KEY = ("release_id",)
DISPLAY_TIMEZONE = "America/Fortaleza"
DISPLAY_TIME_FORMAT = "dd/MM/yyyy, HH:mm"


def _json_text(value: Column) -> Column:
    return empty_to_null(json_string(value))


def _ranking_row(
    layout: RankingLayout,
    get_text: Callable[[str], Column],
    get_integer: Callable[[str], Column],
    get_number: Callable[[str], Column],
) -> Column:
    """Build a ranking row with the same schema for all layouts, using the given typed field accessors."""
    return F.struct(
        get_text(layout.label).alias("label"),
        get_text(layout.category).alias("category"),
        F.coalesce(*map(get_integer, layout.counts), F.lit(0)).alias("records"),
        get_integer(layout.population).alias("population"),
        get_number(layout.share).alias("share_pct"),
    )


def _parse_summary_rows(layout: RankingLayout) -> Column:
    return F.transform(
        summaries.section(layout.section, layout.schema),
        lambda entry: _ranking_row(
            layout,
            lambda name: _json_text(entry[name]),
            lambda name: json_integer(entry[name]),
            lambda name: json_number(entry[name]),
        ),
    )


def _parse_table_rows(layout: RankingLayout) -> Column:
    rows = F.transform(
        F.transform("lines", split_cells),
        lambda cells: _ranking_row(
            layout,
            lambda name: get_cell_by_name(name, cells),
            lambda name: parse_integer_cell(get_cell_by_name(name, cells)),
            lambda name: parse_number_cell(get_cell_by_name(name, cells)),
        ),
    )
    return F.when(F.col("file_name") == layout.file_name, rows)


def parse_releases(
    files: DataFrame, layouts: Sequence[RankingLayout], **summary_columns: Column
) -> DataFrame:
    """Parse release files into one row per release, reading each file once.

    Each layout adds a column named after it, holding the ranking's `rows` and their `origin`: the summary if it
    has rows, otherwise the CSV table. `summary_columns` are additional named expressions over the parsed summary.
    """
    is_required = F.col("file_name").isin(
        SUMMARY_FILE, *(layout.file_name for layout in layouts)
    )
    pruned_files = files.withColumn("content", F.when(is_required, F.col("content")))
    parsed_files = with_lines(summaries.with_summary(pruned_files)).select(
        *RELEASE_KEY,
        summaries.is_readable().alias("readable"),
        *(value.alias(name) for name, value in summary_columns.items()),
        *(
            F.coalesce(_parse_summary_rows(layout), _parse_table_rows(layout)).alias(
                layout.name
            )
            for layout in layouts
        ),
    )
    readable = F.col("readable")

    def first_nonempty(name: str) -> Column:
        origin = F.when(readable, "summary").otherwise("csv")
        ranking = F.struct(origin.alias("origin"), F.col(name).alias("rows"))
        return F.max_by(ranking, F.when(F.array_size(name) > 0, readable)).alias(name)

    return parsed_files.groupBy(*RELEASE_KEY).agg(
        F.bool_or(readable).alias("readable"),
        *(
            F.first(F.when(readable, F.col(name)), ignorenulls=True).alias(name)
            for name in summary_columns
        ),
        *(first_nonempty(layout.name) for layout in layouts),
    )


def _pct_of_stated_total(numerator: str) -> Column:
    return F.when(F.col("total") > 0, safe_pct(numerator, "total"))


def published_rankings(
    files: DataFrame, layouts: Sequence[RankingLayout] = (UNIT_RANKING, JOB_RANKING)
) -> DataFrame:
    """Return each release's ranking rows, numbered in file order. Missing shares are derived from the declared total."""
    rankings = parse_releases(
        files, layouts, total=summaries.get_declared_total()
    ).unpivot(
        [*RELEASE_KEY, "total"], [layout.name for layout in layouts], "ranking", "found"
    )
    rows = rankings.selectExpr(
        *RELEASE_KEY, "total", "ranking", "found.origin", "posexplode(found.rows)"
    )
    return (
        rows.selectExpr(
            *RELEASE_KEY, "ranking", "pos + 1L AS row_no", "origin", "col.*", "total"
        )
        .withColumn(
            "share_pct", F.coalesce("share_pct", _pct_of_stated_total("records"))
        )
        .drop("total")
    )


def lookup_unit_type(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Resolve each ranked unit's type from its last row in the unit table, falling back to its category, then its code."""
    lookup = (
        explode_table_rows(files, UNIT_FILE)
        .groupBy(*RELEASE_KEY, get_cell_by_name(UNIT_RANKING.label).alias("label"))
        .agg(
            F.max_by(get_cell_by_name(UNIT_RANKING.category), "row_no").alias(
                "looked_up"
            )
        )
    )
    declared_types = {"lookup": F.col("looked_up"), "own": F.col("category")}
    resolved_by = case_when(
        ((value.isNotNull(), method) for method, value in declared_types.items()),
        "derived",
    )
    units = published_rankings(files, [UNIT_RANKING]).join(
        lookup, [*RELEASE_KEY, "label"], "left"
    )
    return units.select(
        *RELEASE_KEY,
        "row_no",
        F.col("label").alias("unit"),
        F.coalesce(
            *declared_types.values(), infer_unit_type(F.col("label"), rules)
        ).alias("unit_type"),
        resolved_by.alias("resolved_by"),
    )


def headline_figures(files: DataFrame) -> DataFrame:
    """Return the unfiltered headline metrics of each release. They are only meaningful where `readable` is true."""
    levels = F.map_entries(summaries.get_distribution("level"))
    # Bitwise NOT reverses the sort order of the counts and, unlike negation, cannot overflow.
    sortable_levels = F.transform(
        levels,
        lambda entry: F.struct(F.bitwise_not(entry["value"]), entry.alias("entry")),
    )
    releases = parse_releases(
        files,
        [UNIT_RANKING],
        total=summaries.get_declared_total(),
        population=json_integer(get_meta_field("total_tae_ativos")),
        coverage_pct=json_number(get_meta_field("taxa_cobertura_global_pct")),
        jobs=json_integer(get_meta_field("total_cargos_atendidos")),
        jobs_existing=json_integer(get_meta_field("total_cargos_existentes")),
        top=F.array_min(sortable_levels)["entry"],
    )
    return releases.withColumn(
        "counts", F.expr("coalesce(unit.rows.records, array())")
    ).select(
        *RELEASE_KEY,
        "readable",
        F.expr(
            "aggregate(counts, 0L, (total, count) -> try_add(total, count)) AS records"
        ),
        F.expr(
            "CAST(array_size(filter(counts, count -> count > 0)) AS BIGINT) AS units"
        ),
        "population",
        "coverage_pct",
        "jobs",
        "jobs_existing",
        F.col("top.key").alias("top_level"),
        _pct_of_stated_total("top.value").alias("top_level_pct"),
    )


def summary_distributions(files: DataFrame) -> DataFrame:
    """Explode each readable summary's label-to-count maps into rows, with each label's share of its map's total."""
    dimensions = list(summaries.DISTRIBUTION_SECTIONS)
    distributions = summaries.get_readable_summaries(files).select(
        *RELEASE_KEY,
        *(
            summaries.get_distribution(dimension).alias(dimension)
            for dimension in dimensions
        ),
    )
    entries = distributions.unpivot(
        list(RELEASE_KEY), dimensions, "dimension", "counts"
    ).select(*RELEASE_KEY, "dimension", F.explode("counts").alias("label", "records"))
    return with_share_of_total(entries, (*RELEASE_KEY, "dimension"))


def sync_status(files: DataFrame, timezone: str = DISPLAY_TIMEZONE) -> DataFrame:
    """Return each readable release's collection time, formatted in `timezone`, and any sync warning."""
    raw_timestamp = F.coalesce(
        _json_text(get_meta_field("coletado_em")),
        _json_text(get_meta_field("gerado_em")),
    )
    has_warning_status = json_string(get_meta_field("status_sincronizacao")).eqNullSafe(
        "aviso"
    )
    has_warning = has_warning_status | is_json_truthy(
        get_meta_field("erro_sincronizacao")
    )
    return summaries.get_readable_summaries(files).select(
        *RELEASE_KEY,
        format_timestamp(
            parse_instant(raw_timestamp), DISPLAY_TIME_FORMAT, timezone
        ).alias("shown_at"),
        has_warning.alias("warning"),
        F.when(has_warning, _json_text(get_meta_field("mensagem_sincronizacao"))).alias(
            "message"
        ),
    )


def sort_published_rates(files: DataFrame) -> DataFrame:
    """Parse the free-form adoption `rate` in each unit table and rank the rows by it in descending order."""
    rates = explode_table_rows(files, UNIT_FILE).select(
        *RELEASE_KEY,
        "row_no",
        get_cell_by_name(UNIT_RANKING.label).alias("unit"),
        parse_number(get_cell_by_name("taxa_adesao_pct")).alias("rate"),
    )
    return sort_table(rates, "rate", ["row_no"], scope=RELEASE_KEY)
