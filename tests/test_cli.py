"""End-to-end CLI tests, from input files to exit code."""

import json
import os

import pytest

from tallyroll import cli
from tallyroll.plans.releases import ReleaseStore
from tallyroll.sources.folders import read_raw_files, read_roster
from tallyroll.sources.snapshot_files import pick_latest_file
from tests.builders import day, make_envelope, read_published_text, make_record
from tests.compare import row_multiset, rows

DATED_INPUTS = (
    "--records {data}/applications.parquet --events {data}/case_events.parquet"
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main(command.split())


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_process_and_validate_end_to_end(spark, run, tmp_path):
    write(
        tmp_path / "raw/raw_latest.json",
        make_envelope([make_record(1), make_record(2, "SEDE")]),
    )
    write(tmp_path / "raw/raw_20251001_020000.json", make_envelope([make_record(1)]))
    write(tmp_path / "roster.csv", "id_anonimo,cargo,campus\n" + "1,VIGILANTE,RE\n" * 4)
    write(tmp_path / "rules.json", json.dumps({"unit_aliases": [["RE", ["SEDE"]]]}))
    process_cmd = f"process --roster {tmp_path}/roster.csv --rules {tmp_path}/rules.json --output {tmp_path}/site"
    process_cmd += f" --store {tmp_path}/store --reports {tmp_path}/processed"
    assert run(f"{process_cmd} --raw-dir {tmp_path}/raw") == 0

    output_dir = tmp_path / "site"
    assert (output_dir / "1/agg_campus_mes.csv").read_text().splitlines()[
        1
    ] == "RE,Reitoria,4,2,50.0,100.0,2"
    validate_cmd = f"validate --data-dir {output_dir} --reports {tmp_path}/reports"
    assert run(validate_cmd) == 0
    write(output_dir / "1/agg_institucional_mes.csv", "total_processos,CPF\n3,000\n")
    assert run(validate_cmd) == 1
    failed_checks_df = spark.read.parquet(f"{tmp_path}/reports/version=2/failed_checks")
    assert rows(failed_checks_df, "release_id", "check") == row_multiset(
        (1, "privacy"), (1, "totals")
    )

    assert run(f"{process_cmd} --input {tmp_path}/raw/raw_20251001_020000.json") == 0
    write(tmp_path / "raw/raw_latest.json", "{")
    assert run(f"{process_cmd} --raw-dir {tmp_path}/raw") == 1
    assert rows(
        ReleaseStore(spark, f"{tmp_path}/store").read("overall"), "records"
    ) == row_multiset((1,))
    assert (output_dir / "1/agg_campus_mes.csv").read_text().splitlines()[
        1
    ] == "RE,Reitoria,4,1,25.0,100.0,1"


def test_refresh_and_restate_end_to_end(spark, run, tmp_path):
    for page_no in (1, 2):
        write(
            tmp_path / f"pages/7/20251001_020000/page_{page_no}.json",
            make_envelope([make_record(page_no)], count=2),
        )
    write(tmp_path / "rosters/7/staff.csv", "cargo,campus\n" + "VIGILANTE,RE\n" * 8)
    dir_args = (
        f"--archive {tmp_path}/raw --store {tmp_path}/store --output {tmp_path}/site"
    )
    assert run(f"refresh --pages {tmp_path}/pages {dir_args}") == 0
    assert rows(
        ReleaseStore(spark, f"{tmp_path}/store").editions(), "source_id", "run_at"
    ) == row_multiset((7, day(1)))
    assert "\nRE,Reitoria,2,100.0,2\n" in read_published_text(tmp_path / "site/7")
    assert (
        run(
            f"restate --roster {tmp_path}/rosters --reports {tmp_path}/reports {dir_args}"
        )
        == 0
    )
    assert "\nRE,Reitoria,8,2,25.0,100.0,2\n" in read_published_text(
        tmp_path / "site/7"
    )
    assert spark.read.parquet(f"{tmp_path}/reports/version=1/revisions").count() == 2


def test_read_raw_files_includes_empty_files(spark, tmp_path):
    write(tmp_path / "7/raw_latest.json", "")
    write(tmp_path / "7/old copy+1%.json", "[\n]")
    files_df = read_raw_files(spark, str(tmp_path))
    expected = row_multiset((7, "raw_latest.json", ""), (7, "old copy+1%.json", "[\n]"))
    assert rows(files_df, "source_id", "file_name", "content") == expected


def test_empty_file_keeps_modification_time(spark, tmp_path):
    for name, content, modified_at in (
        ("raw_old.json", "[1]", day(1)),
        ("raw_new 100%.json", "", day(2)),
    ):
        write(tmp_path / name, content)
        os.utime(tmp_path / name, (modified_at.timestamp(), modified_at.timestamp()))
    latest_df = pick_latest_file(read_raw_files(spark, str(tmp_path)))
    assert rows(latest_df, "file_name", "modified_at") == row_multiset(
        ("raw_new 100%.json", day(2))
    )


def test_read_roster_parses_csv_files(spark, tmp_path):
    write(
        tmp_path / "each/7/staff.csv", 'campus,cargo\r\nSÃO,"A, ""B""\\"\r\n,"C\nD"\r\n'
    )
    write(tmp_path / "each/source_id=8/staff.csv", "campus,cargo\nNA, E \n")
    expected = row_multiset((7, 'A, "B"\\', "SÃO"), (7, "C\nD", None), (8, " E ", "NA"))
    assert rows(read_roster(spark, f"{tmp_path}/each")) == expected
    write(tmp_path / "all.csv", "\ufeffsource_id,id_anonimo,cargo,campus\n3,x,A,RE\n")
    assert rows(read_roster(spark, f"{tmp_path}/all.csv")) == row_multiset(
        (3, "A", "RE")
    )
    assert read_roster(spark, f"{tmp_path}/missing.csv").isEmpty()


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "collect --pages {data}/api_pages.parquet --archive {out}",
            "runs/version=1/manifest",
        ),
        (
            "import --raw-dir {data}/raw_files.parquet --archive {out}",
            "files/version=1/records",
        ),
        (
            "publish --records {data}/applications.parquet {folders}",
            "site/1/fato_anonimo.csv",
        ),
        (
            f"publish-dated {DATED_INPUTS} {{folders}}",
            "site/dated_release/agg_campus_mes.csv",
        ),
        (f"publish-facts {DATED_INPUTS} {{folders}}", "site/dated_fact"),
        (
            "dashboard --data-dir {data}/release_files.parquet --reports {out} --output {out}/cards",
            "cards",
        ),
        (
            "pool --data-dir {data}/release_files.parquet --multiline --output {out}",
            "version=1/quarantine",
        ),
        (
            "check-chains --pages {data}/api_pages.parquet --reports {out}",
            "version=1/page_chains",
        ),
        (
            "refresh --pages {data}/api_pages.parquet --archive {out}/raw {folders}",
            "store/version=1/fact",
        ),
        ("backfill --pages {data}/api_pages.parquet --store {out}", "version=1/units"),
        (
            "merge --pages {data}/api_pages.parquet --archive {out}",
            "standing_records/version=1/rows",
        ),
        (
            "history --pages {data}/api_pages.parquet --archive {out}",
            "record_history/version=1/rows",
        ),
        (
            "stream-cases --landing {data}/case_events.parq* --state {out}",
            "cases/version=1/entries",
        ),
        (
            "stream-units --landing {data}/applications.parq* --state {out}",
            "units/version=2/changes",
        ),
        ("query unit_adoption --data-dir {data} --output {out}/units", "units"),
    ],
    ids=lambda value: value.split()[0],
)
def test_commands_write_their_output(run, odd_data_dir, tmp_path, command, written):
    dir_args = f"--store {tmp_path}/store --output {tmp_path}/site"
    assert run(command.format(data=odd_data_dir, out=tmp_path, folders=dir_args)) == 0
    assert list((tmp_path / written).glob("part-*"))


def test_deploy_and_validate_fail_on_empty_directory(run, tmp_path):
    (tmp_path / "empty").mkdir()
    assert run(f"deploy --store {tmp_path}/empty --output {tmp_path}/files") == 1
    assert (
        run(f"validate --data-dir {tmp_path}/empty --reports {tmp_path}/reports") == 1
    )
    assert not list((tmp_path / "empty").iterdir())
