"""Test privacy audits and suppression on datasets small enough to verify manually."""

from tallyroll.operators import privacy, suppression
from tests.builders import PERSON, STAFF_NUMBER, make_application, make_df
from tests.compare import row_multiset, rows

CELL_SCHEMA = """
    source_id bigint, unit string, unit_type string, job string, job_class string, level string,
    population bigint, records bigint
"""


def test_exposure_audit_counts_nested_values(spark):
    schema = "source_id bigint, unit string, teams array<struct<size int, members array<struct<Email string>>>>"
    teams = [
        None,
        {"size": 2, "members": [{"Email": ""}, {"Email": None}, None]},
        {"members": None},
    ]
    df = make_df(spark, schema, [(1, "RE", teams), (1, None, teams), (2, None, None)])
    assert rows(privacy.audit_field_exposure(df)) == row_multiset(
        (1, "unit", False, 1),
        (1, "teams.size", False, 2),
        (1, "teams.members.Email", True, 2),
        (2, "unit", False, 0),
        (2, "teams.size", False, 0),
        (2, "teams.members.Email", True, 0),
    )


def test_only_pii_remaining_after_cleaning_counts_as_leaked(spark):
    # The name, staff number and email address are synthetic test data.
    applications = [
        make_application(1, 1, unit=f"{PERSON}/RE", job=f"PORTEIRO - {STAFF_NUMBER}"),
        make_application(
            2, 1, unit=f"X/{PERSON}", job=f"{STAFF_NUMBER} zuleide@exemplo.test"
        ),
    ]
    assert rows(
        privacy.count_pii_leaks(make_df(spark, "applications", applications))
    ) == row_multiset(
        (2, "unit", "name", 1), (2, "job", "staff_number", 1), (2, "job", "email", 1)
    )


def test_merging_small_units_preserves_totals(spark):
    units = [("RE", 10, 5), ("MO", 7, 3), ("ZN", 3, 0)]
    cells_df = make_df(
        spark,
        CELL_SCHEMA,
        [(1, unit, "T", "J", "C", "L", *counts) for unit, *counts in units],
    )
    assert rows(suppression.suppress_small_units(cells_df)) == row_multiset(
        (1, "RE", "T", False, 1, 10, 5, 50.0, 62.5),
        (1, "Outros (agrupados)", "Outro", True, 2, 10, 3, 30.0, 37.5),
    )


def test_rare_facts_are_minimally_generalized(spark):
    groups = [
        ("RE", "A", 5),
        ("RE", "B", 3),
        ("RE", "C", 2),
        ("MO", "A", 4),
        ("ZN", "A", 1),
    ]
    cells = [(1, unit, "T", job, "C", "L", 0, records) for unit, job, records in groups]
    generalized_df = suppression.generalize_facts(
        make_df(spark, CELL_SCHEMA, [*cells, (2, *cells[-1][1:])])
    )
    assert rows(generalized_df) == row_multiset(
        (1, 0, "RE", "T", "A", "C", "L", 5),
        (1, 1, "RE", "T", "*", "C", "L", 5),
        (1, 2, "*", "T", "*", "C", "L", 5),
        (2, 5, "*", "*", "*", "*", "*", 1),
    )
