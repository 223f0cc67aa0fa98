"""Tests for the public folder's layout across data volumes and its contents after updates and failures."""

import csv
import json
import re
import shutil

import pytest
from pyspark.sql import functions as F

from tallyroll.errors import OutputValidationError
from tallyroll.operators import exchange, release_checks
from tallyroll.operators.facts import project_allowlist
from tallyroll.plans import deploy, refresh
from tallyroll.plans.publish import publish_release
from tallyroll.plans.releases import ReleaseStore
from tallyroll.plans.validate import validate_releases
from tallyroll.queries.publishing import deploy_public_folder
from tallyroll.sources import csv_pieces, folders
from tallyroll.sources.release_files import FACT_FILE, REQUIRED_FILES, read_cells
from tallyroll.storage.scratch import materialize
from tests.builders import (
    make_application,
    day,
    make_envelope,
    make_df,
    make_page,
    make_roster_row,
    read_published_text,
    make_record,
    write_tables,
)
from tests.compare import row_multiset, rows


def create_applications_df(spark, *source_units):
    records = [make_application(source_id, 1, unit) for source_id, unit in source_units]
    return project_allowlist(make_df(spark, "applications", records))


def read_csv_rows(*paths):
    return [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def deployed(spark, tmp_path_factory):
    """Deploy three sources and return the public folder.

    Source 1 has labels that differ only by a line break, source 2 has only roster rows, and source 3 is large.
    """
    base_dir = tmp_path_factory.mktemp("deployed")
    large_df = spark.range(250_000).selectExpr(
        "3L", "string(id)", "'X/ZN'", "'VIGILANTE'", "'RSC-V'"
    )
    records_df = create_applications_df(spark, (1, "X/A\nB"), (1, "X/A B")).union(
        large_df
    )
    store = ReleaseStore(spark, f"{base_dir}/store")
    publish_release(
        records_df,
        make_df(spark, "roster", [make_roster_row(1, "A\rB"), make_roster_row(2)]),
        store,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(deploy, "ROWS_PER_FILE", 100_000)
        deploy.deploy_releases(store, f"{base_dir}/public")
    return base_dir / "public"


def test_every_source_has_the_same_layout(deployed):
    for source_id, expected_count in {"1": 2, "2": 0, "3": 250_000}.items():
        assert {path.name for path in (deployed / source_id).iterdir()} == set(
            REQUIRED_FILES
        )
        part_files = list((deployed / source_id / FACT_FILE).iterdir())
        assert {
            part_file.read_text().partition("\n")[0] for part_file in part_files
        } == {",".join(exchange.FACT_FIELDS)}
        assert len(read_csv_rows(*part_files)) == expected_count


def test_large_source_passes_validation_in_bounded_chunks(spark, deployed, tmp_path):
    files_df = materialize(folders.read_release_files(spark, str(deployed)))
    assert files_df.agg(F.max(F.length("content"))).first()[0] < 1_000_000
    assert rows(validate_releases(files_df, str(tmp_path)), "verdict") == {
        ("APROVADO",): 3
    }


def test_check_totals_does_not_shuffle_file_content(spark, deployed, capsys):
    files_df = folders.read_release_files(spark, str(deployed))
    release_checks.check_totals(files_df).explain("formatted")
    shuffle_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search("content|lines", "".join(shuffle_inputs))


def test_rebuild_release_tally_scans_summaries_once(spark, deployed, capsys):
    store = ReleaseStore(spark, str(deployed.parent / "store"))
    counts_df = exchange.rebuild_release_tally(
        store.read("fact"), store.read("summary")
    )
    counts_df.explain()
    assert capsys.readouterr().out.count("FileScan json") == 1
    actual = rows(
        counts_df.where("population > 0"),
        "source_id",
        "dimension",
        "label",
        "population",
    )
    expected = (
        (1, "unit", "A B", 1),
        (1, "job", "Vigilante", 1),
        (2, "unit", "RE", 1),
        (2, "job", "Vigilante", 1),
    )
    assert actual == row_multiset(*expected)


def test_fingerprints_distinguish_rosters_without_serializing_rows(spark, capsys):
    row_a = make_roster_row(1, "A", "B")
    row_b = make_roster_row(1, "B", "A")
    distinct_rosters = [
        [row_a],
        [row_a] * 3,
        [row_b],
        [make_roster_row(1, "A", None)],
        [make_roster_row(1, None, "A")],
        [row_a, row_b],
    ]
    fingerprint_dfs = [
        refresh._roster_fingerprints(make_df(spark, "roster", roster))
        for roster in [*distinct_rosters, [row_b, row_a]]
    ]
    *fingerprints, reordered_fingerprint = (
        tuple(df.first()["roster"]) for df in fingerprint_dfs
    )
    assert (
        len(set(fingerprints)) == len(distinct_rosters)
        and reordered_fingerprint == fingerprints[-1]
    )
    refresh._roster_fingerprints(
        materialize(make_df(spark, "roster", [row_a]))
    ).explain("extended")
    assert not re.search("to_json|decimal", capsys.readouterr().out)


def test_incremental_deploys_publish_latest_valid_run_per_source(spark, tmp_path):
    def make_landed_page(run_day, page_no, body, landing_day, source_id):
        return {
            **make_page(source_id, run_day, page_no, body),
            "landed_at": day(landing_day),
        }

    one_record_body = make_envelope([make_record(1)])
    two_record_body = make_envelope(
        [make_record(1, "X/ZN"), make_record(2, "X/ZN")], count=3
    )
    pages = [
        *(
            make_landed_page(1, 1, one_record_body, 1, source_id)
            for source_id in (1, 2)
        ),
        make_landed_page(7, 1, two_record_body, 7, source_id=1),
        make_landed_page(7, 2, one_record_body, 9, source_id=1),
        make_landed_page(1, 2, "<html>", 9, source_id=2),
    ]
    result_df = deploy_public_folder(
        spark, write_tables(tmp_path, api_pages=pages, roster=[make_roster_row(1)] * 4)
    )
    assert rows(result_df.drop("header")) == row_multiset(
        (1, FACT_FILE, "Vigilante", 3, None),
        (1, "agg_campus_mes.csv", "ZN", 2, 0),
        (1, "agg_campus_mes.csv", "RE", 1, 4),
        (1, "agg_cargo_nivel.csv", "Vigilante", 3, None),
        (1, "agg_institucional_mes.csv", "", 3, 4),
        (1, "agg_summary.json", "Vigilante", 3, 4),
    )


def test_line_breaks_in_labels_are_normalized_across_files(deployed):
    (unit,) = read_csv_rows(deployed / "1/agg_campus_mes.csv")
    assert (unit["campus"], unit["total_processos"], unit["total_ativos"]) == (
        "A B",
        "2",
        "1",
    )
    assert [
        fact["campus"] for fact in read_csv_rows(*deployed.glob(f"1/{FACT_FILE}/*"))
    ] == ["A B"] * 2
    summary = json.loads((deployed / "1/agg_summary.json").read_text())
    assert summary["campus_niveis"] == [{"campus": "A B", "RSC-V": 2}]


def test_source_without_roster_omits_headcount_fields(deployed):
    summary = json.loads((deployed / "3/agg_summary.json").read_text())
    assert summary["top_cargos"] == [
        {"cargo": "Vigilante", "classe_cargo": "Classe D", "total": 250_000}
    ]
    assert list(summary["ranking_campi"][0]) == list(
        read_csv_rows(deployed / "3/agg_campus_mes.csv")[0]
    )


def test_large_fact_file_is_fully_read_in_chunks(
    spark, deployed, tmp_path, monkeypatch
):
    release_dir = shutil.copytree(
        deployed / "1", tmp_path / "5", ignore=shutil.ignore_patterns(FACT_FILE)
    )
    (release_dir / FACT_FILE).write_bytes(
        b"\r\nid_anonimo,cpf\r\n"
        + b"".join(b"%d,x\r\n\n" % row_no for row_no in range(1, 21))
    )
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 20)
    files_df = materialize(folders.read_release_files(spark, str(tmp_path)))
    ids_df = read_cells(files_df).where("column_name = 'id_anonimo'")
    assert rows(ids_df, "release_id", "row_no", "number") == row_multiset(
        *((5, row_no, row_no) for row_no in range(1, 21))
    )
    assert rows(
        release_checks.check_personal_columns(files_df).where("NOT passed"), "exposed"
    ) == row_multiset((20,))
    assert rows(
        release_checks.check_release_schema(files_df).where("bad_values > 0"),
        "bad_values",
    ) == row_multiset((20,))


def test_deploy_publishes_only_validated_current_rows(spark, tmp_path, monkeypatch):
    store = ReleaseStore(spark, f"{tmp_path}/store")
    public_dir = tmp_path / "public"
    roster_df = make_df(spark, "roster", [])
    publish_release(
        create_applications_df(spark, (1, "X/OLD"), (2, "X/GONE")), roster_df, store
    )
    deploy.deploy_releases(store, str(public_dir))
    before = read_published_text(public_dir)

    publish_release(create_applications_df(spark, (1, "X/NEW")), roster_df, store)
    with monkeypatch.context() as patch, pytest.raises(
        OutputValidationError, match="invalid"
    ):
        patch.setattr(
            deploy,
            "exchanged_facts",
            lambda facts_df: exchange.exchanged_facts(facts_df.union(facts_df)),
        )
        deploy.deploy_releases(store, str(public_dir))
    assert read_published_text(public_dir) == before

    for _ in range(2):
        deploy.deploy_releases(store, str(public_dir))
    assert [
        unit
        for unit in ("OLD", "GONE", "NEW")
        if unit in read_published_text(public_dir)
    ] == ["NEW"]
    assert len(list(tmp_path.glob("store/deployments/*/version=*"))) == 3
