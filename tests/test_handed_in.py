"""Tests for validating and reading submitted releases. Expected results are hand-computed; data errors are synthetic."""

import json

import pytest

from tallyroll.queries import handed_in
from tallyroll.sources.release_files import (
    FACT_FILE,
    JOB_FILE,
    OVERALL_FILE,
    SUMMARY_FILE,
    UNIT_FILE,
)
from tests.builders import write_tables
from tests.compare import row_multiset, rows

UNITS_CSV = """campus,tipo_campus,total_processos,taxa_adesao_pct,taxa_deferimento
RE,Capital,1,"34,2%",0
RE,,1,—,100
ZN,Litoral,5,34.2,100.1
Outros,,4,%,-1
outros,,0,1.360,n/d
,,muitos,"1.234,5",
"""
SUMMARY = {
    "meta": {
        "coletado_em": "2025-03-02T02:55:48.5+00:00",
        "erro_sincronizacao": 1,
        "mensagem_sincronizacao": "falha",
    },
    "distribuicao_niveis": {"A": 1, "B": 15, "C": "2", "D": 1.5},
    "distribuicao_tipo_campus": [1],
    "distribuicao_classes": {"": 0},
    "ranking_campi": [
        {"campus": "ZN"},
        {"campus": "RE", "tipo_campus": "Sede"},
        {"campus": "CH"},
        {},
    ],
}
METADATA_VARIANTS = {
    2: {
        "coletado_em": "",
        "gerado_em": "2025-01-01T03:00:00Z",
        "erro_sincronizacao": 0,
        "mensagem_sincronizacao": "x",
    },
    3: {
        "coletado_em": "ontem",
        "gerado_em": "2025-01-01T03:00:00Z",
        "status_sincronizacao": "aviso",
    },
}
FILES = [
    (
        1,
        FACT_FILE,
        "campus,id_anonimo\nRE,0123456789abcdef\nRE,0123456789ABCDEF\nZN,\n,short\n",
    ),
    (1, UNIT_FILE, UNITS_CSV),
    (1, JOB_FILE, "cargo,total_processos\r\nCargos AGRUPADOS,2\r\né,5\r\n"),
    (1, OVERALL_FILE, None),
    (1, SUMMARY_FILE, json.dumps(SUMMARY)),
    *(
        (release_id, SUMMARY_FILE, json.dumps({"meta": meta}))
        for release_id, meta in METADATA_VARIANTS.items()
    ),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a helper that runs a query and filters the result to one release."""
    data_dir = write_tables(tmp_path_factory.mktemp("handed_in"), release_files=FILES)
    return (
        lambda query, release_id=1: query(spark, data_dir)
        .where(f"release_id = {release_id}")
        .drop("release_id")
    )


def test_check_required_files(ask):
    actual = rows(ask(handed_in.check_required_files))
    assert (
        row_multiset((JOB_FILE, 49, "present", True), (OVERALL_FILE, 0, "empty", False))
        <= actual
    )
    assert actual.total() == 5
    failed_df = ask(handed_in.check_required_files, 2).where("NOT passed")
    assert rows(failed_df, "size_bytes", "state") == {(None, "missing"): 4}


def test_check_small_cells(ask):
    assert rows(ask(handed_in.check_small_cells)) == row_multiset(
        (UNIT_FILE, 4, 3, False), (JOB_FILE, 1, 0, True)
    )


def test_check_rate_range(ask):
    expected = row_multiset(
        (UNIT_FILE, 4, 2, False), (JOB_FILE, 0, 0, True), (OVERALL_FILE, 0, 0, True)
    )
    assert rows(ask(handed_in.check_rate_range)) == expected


def test_check_release_schema(ask):
    actual = rows(ask(handed_in.check_release_schema))
    assert actual.total() == 20
    assert actual >= row_multiset(
        (FACT_FILE, "id_anonimo", True, 2, False),
        (FACT_FILE, "campus", True, 0, True),
        (FACT_FILE, "status", False, 0, False),
        (UNIT_FILE, "total_processos", True, 1, False),
        (UNIT_FILE, "taxa_adesao_pct", True, 4, False),
        (JOB_FILE, "total_processos", True, 0, True),
        (OVERALL_FILE, "total_processos", False, 0, False),
    )


def test_reconcile_unit_cells(ask):
    assert rows(ask(handed_in.reconcile_unit_cells)) == row_multiset(
        ("ZN", 5, 1, 4), ("Outros", 4, 0, 4), ("", 0, 1, -1)
    )


def test_lookup_unit_type(ask):
    assert rows(ask(handed_in.lookup_unit_type)) == row_multiset(
        (1, "ZN", "Litoral", "lookup"),
        (2, "RE", "Sede", "own"),
        (3, "CH", "Capital", "derived"),
        (4, None, "Interior", "derived"),
    )


def test_sort_published_rates(ask):
    expected = row_multiset(
        (1, 1, 34.2),
        (2, 3, 34.2),
        (3, 5, 1.36),
        (4, 4, 0.0),
        (5, 2, None),
        (6, 6, None),
    )
    assert (
        rows(ask(handed_in.sort_published_rates), "position", "row_no", "rate")
        == expected
    )


def test_release_sync_status(ask):
    assert [
        rows(ask(handed_in.release_sync_status, release_id)) for release_id in (1, 2, 3)
    ] == [
        row_multiset(("01/03/2025, 23:55", True, "falha")),
        row_multiset(("01/01/2025, 00:00", False, None)),
        row_multiset((None, True, None)),
    ]


def test_read_summary_distributions(ask):
    expected = row_multiset(
        ("level", "A", 1, 6.2), ("level", "B", 15, 93.8), ("job_class", "", 0, 0.0)
    )
    assert rows(ask(handed_in.read_summary_distributions)) == expected
