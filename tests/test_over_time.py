"""Test statistics by month and by collection run against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from tallyroll.queries import cases, collection, models
from tests.builders import (
    make_application,
    day,
    make_envelope,
    make_event,
    make_page,
    make_roster_row,
    make_record,
    write_tables,
)
from tests.compare import row_multiset, rows


def late_evening_utc(month, day_of_month):
    return datetime(2025, month, day_of_month, 23, tzinfo=UTC)


# Case 1 has two application rows, 4 was decided before it was submitted, and 5 has no events.
APPLICATIONS = [
    make_application(1, application_id) for application_id in (1, 1, 2, 3, 4, 5)
]
EVENTS = [
    *[
        make_event(1, "Submetido", late_evening_utc(1, 31)),
        make_event(1, "Deferido", late_evening_utc(2, 10), "RSC-VI"),
    ],
    *[
        make_event(2, "Submetido", late_evening_utc(1, 1)),
        make_event(2, "Indeferido", late_evening_utc(1, 2)),
    ],
    *[
        make_event(3, "Submetido", late_evening_utc(1, 15)),
        make_event(3, "Deferido", None),
    ],
    *[
        make_event(4, "Submetido", late_evening_utc(4, 5)),
        make_event(4, "Deferido", late_evening_utc(4, 1)),
    ],
    make_event(6, "Submetido", late_evening_utc(4, 30)),
    make_event(1, "Submetido", late_evening_utc(4, 1), source_id=2),
]
# Source 1 has accepted runs on days 1 and 4. Source 2 has no accepted runs.
SCHEMA_DRIFT_RECORD = {"id": 4, "identificacao": {"lotacao": "X/MO"}, "anexos": None}
PAGES = [
    make_page(
        1,
        1,
        1,
        make_envelope(
            [make_record(1), make_record(2), make_record(3), make_record(3, "X/ZN")]
        ),
    ),
    *[make_page(1, 2, 1, None, status=None)] * 2,
    make_page(1, 3, 1, make_envelope([make_record(9, "X/CH")], count=2)),
    make_page(
        1,
        4,
        1,
        make_envelope(
            [
                make_record(1, " y/re "),
                make_record(2, "X/ZN"),
                SCHEMA_DRIFT_RECORD,
                SCHEMA_DRIFT_RECORD,
                None,
            ]
        ),
    ),
    make_page(2, 5, 1, make_envelope([])),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    tables = {
        "applications": APPLICATIONS,
        "case_events": EVENTS,
        "api_pages": PAGES,
        "roster": [make_roster_row(1)] * 4,
    }
    data_dir = write_tables(tmp_path_factory.mktemp("over_time"), **tables)
    return lambda query: query(spark, data_dir)


def test_units_by_month(ask):
    expected = row_multiset((2025, 1, 4, 2, 50.0, 7.0), (2025, 4, 1, 1, 100.0, None))
    assert (
        rows(ask(cases.unit_monthly).drop("source_id", "unit", "unit_type")) == expected
    )


def test_approval_by_job_and_level(ask):
    assert rows(ask(cases.job_level_approval)) == row_multiset(
        (1, "Vigilante", "Classe D", "RSC-V", 6, 3, 50.0, 2)
    )


def test_monthly_series(ask):
    assert rows(ask(cases.monthly_series)) == row_multiset(
        (1, 2025, 1, 4, 3, 2, 66.7), (1, 2025, 4, 1, 1, 1, 100.0)
    )


def test_backlog(ask):
    months = [
        (1, 1, 3, 1, 2),
        (1, 2, 0, 1, 1),
        (1, 3, 0, 0, 1),
        (1, 4, 1, 0, 2),
        (2, 4, 1, 0, 1),
    ]
    expected = row_multiset(
        *((source, date(2025, month, 1), *counts) for source, month, *counts in months)
    )
    assert rows(ask(cases.open_case_backlog)) == expected


def test_forecast(ask):
    # The linear fit to 3, 0, 0, 2 has a mean of 1.25 and a slope of -0.3 per month.
    months = [
        (1, 5, 4, 0.5),
        (1, 6, 4, 0.2),
        (1, 7, 4, 0.0),
        (2, 5, 1, 1.0),
        (2, 6, 1, 1.0),
        (2, 7, 1, 1.0),
    ]
    expected = row_multiset(
        *(
            (source, date(2025, month, 1), *metrics)
            for source, month, *metrics in months
        )
    )
    assert rows(ask(models.forecast_submissions)) == expected


def test_quantiles_are_observed_values(ask):
    assert rows(ask(cases.approx_processing_quantiles)) == row_multiset(
        (1, 2, 1, 10, 10), (None, 2, 1, 10, 10)
    )


def test_snapshot_changes_skip_rejected_runs(ask):
    assert rows(ask(collection.snapshot_changes)) == row_multiset(
        (1, day(4), day(1), 1, 1, 1, 1)
    )


def test_adoption_trend(ask):
    first_run = [
        ("RE", 3, 75.0, None),
        ("ZN", 1, 0.0, None),
        ("MO", 0, 0.0, None),
        ("Não Informado", 0, 0.0, None),
    ]
    second_run = [
        ("RE", 1, 25.0, -2),
        ("ZN", 1, 0.0, 0),
        ("MO", 2, 0.0, 2),
        ("Não Informado", 1, 0.0, 1),
    ]
    trend = rows(
        ask(collection.unit_adoption_trend),
        "run_at",
        "unit",
        "records",
        "adoption_pct",
        "records_change",
    )
    assert trend == row_multiset(
        *((day(1), *row) for row in first_run), *((day(4), *row) for row in second_run)
    )


def test_freshness(ask):
    expected = row_multiset(
        (1, 4, 2, 1, day(4), 0, 2, 1, True), (2, 1, 0, 0, None, 1, 1, None, True)
    )
    assert rows(ask(collection.source_freshness)) == expected


def test_schema_drift(ask):
    assert rows(ask(collection.detect_schema_drift)) == row_multiset(
        (1, day(4), "anexos", "added", 2)
    )
