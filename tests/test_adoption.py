"""Test aggregates and dashboard views against hand-calculated values."""

import pytest
from pyspark.sql import functions as F

from tallyroll.keys import CATEGORY_COLUMNS, UNIT_COLUMNS
from tallyroll.operators import adoption, distributions, explore
from tallyroll.operators.facts import build_fact, clean_roster, project_allowlist
from tallyroll.operators.ranking import sort_table
from tallyroll.operators.spellings import with_cleaned_column
from tests.builders import make_application, make_df, make_roster_row
from tests.compare import row_multiset, rows

# Staff and applications per unit of an institution with 1,360 staff and 660 applications.
UNIT_SIZES = {
    "RE": (330, 113),
    "CNAT": (194, 87),
    "SPP": (38, 19),
    "CAL": (0, 2),
    "-": (26, 0),
    "MO": (772, 439),
}


@pytest.fixture(scope="module")
def inputs(spark):
    levels = iter(["RSC-VI"] * 331 + ["RSC-V"] * 323 + ["RSC-III"] * 6)
    applications = [
        make_application(1, 1, unit, level=next(levels))
        for unit, (_, n) in UNIT_SIZES.items()
        for _ in range(n)
    ]
    staff = [
        make_roster_row(1, unit)
        for unit, (n, _) in UNIT_SIZES.items()
        for _ in range(n)
    ]
    records = project_allowlist(
        make_df(spark, "applications", [*applications, make_application(2, None)])
    )
    return records, make_df(spark, "roster", [*staff, make_roster_row(3, None, None)])


@pytest.fixture(scope="module")
def cells(inputs):
    return adoption.build_tally(*inputs, CATEGORY_COLUMNS)


def test_unit_adoption(cells):
    assert rows(adoption.unit_adoption(cells)) == row_multiset(
        (1, "MO", "Interior", 772, 439, 56.9, 66.5, 1),
        (1, "RE", "Reitoria", 330, 113, 34.2, 17.1, 2),
        (1, "CNAT", "Capital", 194, 87, 44.8, 13.2, 3),
        (1, "SPP", "Interior", 38, 19, 50.0, 2.9, 4),
        (1, "CAL", "Capital", 0, 2, 0.0, 0.3, 5),
        (1, "Outro", "Outro", 26, 0, 0.0, 0.0, 6),
        (2, "RE", "Reitoria", None, 1, None, 100.0, 1),
        (3, "Outro", "Outro", 1, 0, 0.0, 0.0, 1),
    )


def test_union_of_facts_and_staff_gives_same_job_adoption(inputs, cells):
    records, roster = inputs
    union_df = adoption.union_facts_and_staff(build_fact(records), clean_roster(roster))
    assert rows(adoption.job_adoption(union_df)) == rows(adoption.job_adoption(cells))


def test_coverage_totals(cells):
    assert rows(
        adoption.coverage_totals(adoption.aggregate_by_dimension(cells))
    ) == row_multiset(
        (1, 660, 1360, 48.5, 700, 5, 1, 1),
        (2, 1, 1360, 0.1, 1359, 1, 1, 1),
        (3, 0, 1, 0.0, 1, 0, 0, 1),
    )


def test_dominant_level(cells):
    assert rows(distributions.dominant_level(cells), "caption") == row_multiset(
        ("RSC-VI (50.2%)",), ("RSC-V (100.0%)",)
    )


def test_table_view_combines_filters_search_and_order(cells):
    units = adoption.unit_adoption(cells)
    view = explore.build_table_view(
        units,
        UNIT_COLUMNS,
        {"unit_type": "Capital", "unit": ""},
        " c ",
        "population",
        True,
    )
    assert rows(
        view, "position", "unit", "band", "population_text", "adoption_text"
    ) == row_multiset(
        (1, "CAL", "low", "—", "0.0%"), (2, "CNAT", "middle", "194", "44.8%")
    )


def test_null_categories_get_default_label(spark):
    schema = (
        "unit_type string, population bigint, adoption_pct double, share_pct double"
    )
    report = explore.format_report(make_df(spark, schema, [(None, None, None, 1.0)]))
    assert rows(report, "unit_type", "adoption_text", "share_text") == row_multiset(
        ("Geral", "—", "1.0%")
    )


def test_text_sorts_in_dictionary_order(spark):
    sorted_jobs = [
        None,
        "-",
        "10",
        "9",
        "a z",
        "alfa",
        "Alfa",
        "Eixo",
        "etica",
        "Ética",
        "Zeta",
    ]
    df = make_df(
        spark,
        "source_id bigint, job string",
        [(1, job) for job in reversed(sorted_jobs)],
    )
    assert rows(sort_table(df, "job", []), "position", "job") == row_multiset(
        *enumerate(sorted_jobs, 1)
    )


@pytest.mark.parametrize("lookup_size", [0, 1, 100])
def test_cleaned_column_is_independent_of_lookup_size(spark, lookup_size):
    raw_values = ["a", "a", "a", "b", "b", "c", None, None, "long" * 100, "long" * 100]
    df = make_df(spark, "raw string", [(value,) for value in raw_values])
    clean_expr = F.coalesce(F.upper("raw"), F.lit("none"))
    result = with_cleaned_column(
        df, "clean", "raw", clean_expr, lookup_size=lookup_size
    )
    assert rows(result) == rows(df.select("raw", clean_expr))
