"""Test aggregates and dashboard queries on three small sources against hand-calculated values."""

import pytest

from tallyroll.queries import adoption, dashboard
from tests.builders import make_application, make_roster_row, write_tables
from tests.compare import row_multiset, rows

GUARD = "VIGILANTE - 701269"
AUDITOR = "AUDITOR - 701009"
CHAUFFEUR = "MOTORISTA - 701445"
UNKNOWN = "Não Informado"

# Source 1 has ties, a duplicate row and a record with null fields. Source 2 has only staff. Source 3 has no roster and
# one record in each of 17 units and jobs; its first unit is an empty string. All applications share one applicant.
APPLICATIONS = [
    *[make_application(1, 1, "X/RE", GUARD, "RSC-V")] * 2,
    make_application(1, 2, "X/ZN", GUARD, "RSC-VI"),
    make_application(1, 3, "X/ZN", AUDITOR, "outro"),
    make_application(1, None, None, None, None),
    *(
        make_application(3, 1, f"X/{letter}", f"JOB {letter}", "RSC-V")
        for letter in ["", *"ABCDEFGHIJKLMNOP"]
    ),
]
ROSTER = [
    *[make_roster_row(1, "RE", GUARD)] * 6,
    make_roster_row(1, "ZN", AUDITOR),
    make_roster_row(1, "MO", CHAUFFEUR),
    *[make_roster_row(2, "RE", GUARD)] * 10,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("aggregates"), applications=APPLICATIONS, roster=ROSTER
    )


@pytest.fixture
def ask(spark, folder):
    """Return a function that runs a query and filters the result to one source."""
    return (
        lambda query, source_id=1: query(spark, folder)
        .where(f"source_id = {source_id}")
        .drop("source_id")
    )


def test_class_adoption(ask):
    expected = row_multiset(
        ("Classe C", 1, 0, 0.0), ("Classe D", 6, 3, 50.0), ("Classe E", 1, 1, 100.0)
    )
    assert rows(ask(adoption.class_adoption)) == expected


def test_value_distributions(ask):
    assert rows(
        ask(adoption.value_distributions)
        .where("dimension != 'job_class'")
        .drop("dimension")
    ) == row_multiset(
        *[
            ("RSC-V", 2, 40.0, 1),
            ("OUTRO", 1, 20.0, 2),
            ("RSC-III", 1, 20.0, 3),
            ("RSC-VI", 1, 20.0, 4),
        ],
        *[("Capital", 2, 40.0, 1), ("Reitoria", 2, 40.0, 2), ("Outro", 1, 20.0, 3)],
    )


def test_counts_without_roster(ask):
    assert rows(ask(adoption.counts_without_roster)) == row_multiset(
        ("unit", "RE", "Reitoria", 2, 40.0, 1),
        ("unit", "ZN", "Capital", 2, 40.0, 2),
        ("unit", UNKNOWN, "Outro", 1, 20.0, 3),
        ("job", "Vigilante", "Classe D", 3, 60.0, 1),
        ("job", "Auditor", "Classe E", 1, 20.0, 2),
        ("job", UNKNOWN, UNKNOWN, 1, 20.0, 3),
    )


def test_crosstab(ask):
    counts_by_unit = {"RE": (0, 0, 2, 0), "ZN": (1, 0, 0, 1), UNKNOWN: (0, 1, 0, 0)}
    levels = list(enumerate(("OUTRO", "RSC-III", "RSC-V", "RSC-VI")))
    expected = [
        (unit, level, column + 1, counts[column])
        for unit, counts in counts_by_unit.items()
        for column, level in levels
    ]
    assert rows(ask(adoption.unit_level_crosstab)) == row_multiset(*expected)
    pivot_df = ask(adoption.unit_level_pivot).select(
        "unit", "level_other", "level_iii", "level_v", "level_vi"
    )
    assert rows(pivot_df) == row_multiset(
        *((unit, *counts) for unit, counts in counts_by_unit.items())
    )


def test_unmatched_categories(spark, folder):
    assert rows(
        adoption.unmatched_categories(spark, folder),
        "source_id",
        "dimension",
        "label",
        "issue",
    ) == row_multiset(
        (1, "unit", "ZN", "over_population"),
        (1, "unit", "MO", "no_records"),
        (1, "unit", UNKNOWN, "not_in_roster"),
        (1, "job", "Motorista", "no_records"),
        (1, "job", UNKNOWN, "not_in_roster"),
    )


def test_cube_excludes_sources_without_roster(spark, folder):
    by_type = adoption.network_coverage_cube(spark, folder).where(
        "source_id IS NULL AND job_class IS NULL"
    )
    assert rows(by_type.drop("source_id", "job_class")) == row_multiset(
        (None, 18, 5, 27.8),
        ("Reitoria", 16, 2, 12.5),
        ("Capital", 1, 2, 200.0),
        ("Interior", 1, 0, 0.0),
        ("Outro", 0, 1, 0.0),
    )


def test_benchmark_job_adoption(spark, folder):
    ranked = adoption.benchmark_job_adoption(spark, folder).drop("job_class")
    assert rows(ranked) == row_multiset(
        (1, "Vigilante", 50.0, 2, 1, 18.8), (2, "Vigilante", 0.0, 2, 2, 18.8)
    )


def test_applicant_is_counted_in_unit_of_latest_application(ask):
    expected = row_multiset(
        ("RE", 2, 6, 0, 0.0),
        ("ZN", 2, 1, 1, 100.0),
        ("MO", 0, 1, 0, 0.0),
        (UNKNOWN, 1, 0, 0, 0.0),
    )
    assert rows(ask(adoption.applicant_adoption)) == expected
    assert rows(
        ask(adoption.applicant_adoption, 3).where("applicants > 0")
    ) == row_multiset(("", 1, None, 1, None))


def test_top_units(ask):
    assert rows(
        ask(dashboard.top_units), "type_filter", "position", "unit", "records"
    ) == row_multiset(
        *[("", 1, "RE", 2), ("", 2, "ZN", 2), ("", 3, UNKNOWN, 1)],
        *[("Reitoria", 1, "RE", 2), ("Capital", 1, "ZN", 2), ("Interior", 1, "MO", 0)],
    )
    fallback_df = ask(dashboard.top_units, 3).where("type_filter = 'Capital'")
    tiers = [1, 2, 2, *[3] * 4, *[4] * 4, *[5] * 4]
    assert rows(fallback_df, "unit", "tier", "population") == row_multiset(
        *zip(["", *"ABCDEFGHIJKLMN"], tiers, [None] * 15)
    )


def test_top_units_by_level(ask):
    unfiltered = (
        ask(dashboard.top_units_by_level).where("type_filter = ''").drop("type_filter")
    )
    assert rows(unfiltered) == row_multiset(
        (1, "RE", 0, 2, 0),
        (2, "ZN", 1, 0, 0),
        (3, UNKNOWN, 0, 0, 1),
        (4, "MO", 0, 0, 0),
    )
    rank_gap_df = ask(dashboard.top_units_by_level, 3).where("type_filter = ''")
    assert rows(rank_gap_df, "position", "unit") == row_multiset(
        *enumerate("ABCDEFGHI", 2)
    )


def test_top_jobs(ask):
    expected = row_multiset(
        (1, "Vigilante", 3, 50.0),
        (2, "Auditor", 1, 100.0),
        (3, UNKNOWN, 1, 0.0),
        (4, "Motorista", 0, 0.0),
    )
    assert (
        rows(ask(dashboard.top_jobs), "position", "job", "records", "adoption_pct")
        == expected
    )
    assert rows(ask(dashboard.top_jobs, 3), "job") == row_multiset(
        ("Job",), *((f"Job {letter}",) for letter in "ABCDEFGHI")
    )


def test_facet_options(ask):
    labels = ["RE (2)", "ZN (2)", f"{UNKNOWN} (1)", "MO (0)"]
    assert rows(ask(dashboard.facet_options), "position", "label") == row_multiset(
        *enumerate(labels, 1)
    )
    assert rows(
        ask(dashboard.facet_options, 3).where("position = 1"), "label"
    ) == row_multiset(("A (1)",))


def test_filtered_kpis(ask):
    kpis = rows(
        ask(dashboard.filtered_kpis),
        "type_filter",
        "unit_filter",
        "records",
        "units",
        "jobs_text",
    )
    assert kpis.total() == 4 * 5
    expected_subset = [
        ("", "", 5, 3),
        ("Capital", "", 2, 1),
        ("", "MO", 0, 0),
        ("Capital", "RE", 0, 0),
    ]
    assert kpis >= row_multiset(*((*row, "3 / 3") for row in expected_subset))
    unfiltered = ask(dashboard.filtered_kpis, 3).where(
        "type_filter = '' AND unit_filter = ''"
    )
    assert rows(unfiltered) == row_multiset(
        ("", "", 17, 17, 1360, 1.2, "17", "1.360", "17 / 17")
    )
