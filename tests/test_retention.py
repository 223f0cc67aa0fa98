"""Tests for purging superseded runs from the raw archive, including interruptions, reruns and late-arriving pages."""

import json
import shutil
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyroll.cli import main
from tallyroll.errors import EncryptionKeyError
from tallyroll.plans.collect import FETCHES_PARTITION, RunArchive
from tallyroll.plans.landed import LandedArchive
from tallyroll.plans.retention import audit_archive, audit_stream_archive, purge_archive
from tallyroll.storage.sealing import generate_master_key
from tests.builders import (
    PERSON,
    PERSONAL_VALUES,
    day,
    make_envelope,
    make_df,
    make_page,
    make_record,
    write_parquet,
)
from tests.compare import row_multiset, rows
from tests.faults import fail_before_commit


def create_page_archive(spark, archive_dir, pages, master_key=None):
    archive = RunArchive(spark, str(archive_dir), master_key)
    archive.collect(make_df(spark, "api_pages", pages))
    return archive


def remove(dir_uris):
    for uri in dir_uris:
        shutil.rmtree(urlparse(uri).path)


def find_runs_with_pii(archive_dir):
    """Return (source_id, day) for each run with PII in any file, including files the archive does not read."""
    stored_rows = (
        row
        for path in archive_dir.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    pii_rows = (
        row
        for row in stored_rows
        if any(value in str(row) for value in PERSONAL_VALUES)
    )
    return {(row["source_id"], row["run_at"].day) for row in pii_rows}


def find_decryptable_runs(spark, archive_dir, master_key):
    """Return (source_id, day) for each run with PII that the key can decrypt in any version, committed or not."""
    paths = [
        str(path)
        for path in archive_dir.glob(f"runs/*/{FETCHES_PARTITION}/*/*.parquet")
    ]
    decrypted_df = RunArchive(spark, str(archive_dir), master_key).keys.unseal(
        spark.read.parquet(*paths, mergeSchema=True), "body"
    )
    pii_runs = rows(
        decrypted_df.where(decrypted_df["body"].contains(PERSON)), "source_id", "run_at"
    )
    return {(source_id, run_at.day) for source_id, run_at in pii_runs}


def test_encrypted_archive_crypto_shreds_purged_runs_without_deleting_files(
    spark, tmp_path, capsys
):
    first_key, second_key, third_key = (generate_master_key() for _ in range(3))
    pages = [
        make_page(1, run_day, 1, make_envelope([make_record(run_day)]))
        for run_day in (1, 2, 3)
    ]
    pages += [
        make_page(1, 2, 2, ""),
        make_page(2, 1, 1, None, status=None),
        make_page(2, 1, 1, make_envelope([make_record(9)])),
    ]
    with fail_before_commit("/runs/"):
        create_page_archive(spark, tmp_path, pages, first_key)
    archive = create_page_archive(spark, tmp_path, pages, first_key)
    fetches_df = archive.fetches(archive.runs())
    assert rows(fetches_df) == rows(make_df(spark, "api_pages", pages))
    fetches_df.explain("extended")
    assert first_key not in capsys.readouterr().out

    with fail_before_commit("/keys/"):
        purge_archive(archive, new_key=second_key)
    for _ in range(2):
        assert (
            purge_archive(
                RunArchive(spark, str(tmp_path), first_key), new_key=second_key
            )
            == []
        )
    assert archive.keys.versions.committed() == [1, 3]
    assert find_runs_with_pii(tmp_path) == set()
    assert find_decryptable_runs(spark, tmp_path, second_key) == {(1, 3), (2, 1)}

    archive = create_page_archive(
        spark,
        tmp_path,
        [make_page(1, 1, 2, make_envelope([make_record(7)]))],
        second_key,
    )
    for used_key in (first_key, second_key):
        with pytest.raises(EncryptionKeyError):
            purge_archive(archive, new_key=used_key)
    purge_archive(archive, new_key=third_key)
    assert find_decryptable_runs(spark, tmp_path, third_key) == {(1, 3), (2, 1)}
    assert rows(
        RunArchive(spark, str(tmp_path)).records(), "record_id"
    ) == row_multiset(*zip("1739"))


def test_commands_require_valid_encryption_keys(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(generate_master_key() + "\n")
    (tmp_path / "short").write_text("guessable")
    pages_path = write_parquet(
        tmp_path / "pages.parquet",
        "api_pages",
        [make_page(1, 1, 1, make_envelope([make_record(1)]))],
    )
    collect_command = f"collect --pages {pages_path} --archive {tmp_path}/raw"
    purge_command = (
        f"purge --archive {tmp_path}/raw --keep-whole 0 --key-file {tmp_path}/old"
    )
    expected_exit_codes = {
        f"{collect_command} --key-file {tmp_path}/short": 1,
        f"{collect_command} --key-file {tmp_path}/old": 0,
        purge_command: 1,
        f"{purge_command} --new-key-file {tmp_path}/new": 0,
    }
    assert {
        command: main(command.split()) for command in expected_exit_codes
    } == expected_exit_codes

    write_parquet(
        tmp_path / "pages.parquet",
        "api_pages",
        [make_page(1, 2, 1, make_envelope([make_record(1)]))],
    )
    assert [
        main(f"{collect_command} {key_option}".split())
        for key_option in ("", f"--key-file {tmp_path}/old")
    ] == [1, 1]
    assert find_runs_with_pii(tmp_path / "raw") == set()


def test_encrypted_stream_writes_no_plaintext_pii_and_is_purged_in_place(
    spark, tmp_path
):
    keys = {name: generate_master_key() for name in ("old", "new", "other")}
    for name, key in keys.items():
        (tmp_path / name).write_text(key)
    body = make_envelope([make_record(1)])
    state_dir = tmp_path / "state"
    write_parquet(
        tmp_path / "landing/0.parquet",
        "api_pages",
        [make_page(1, run_day, 1, body) for run_day in (1, 2, 3)],
    )
    assert (
        main(
            f"stream-collect --landing {tmp_path}/landing --state {state_dir} --key-file {tmp_path}/old".split()
        )
        == 0
    )
    written_files = set(state_dir.glob("landed/*/*/*.parquet"))
    assert written_files and find_runs_with_pii(state_dir) == set()

    purge_command = f"purge-stream --state {state_dir} --keep-whole 2 --new-key-file {tmp_path}/new --key-file {tmp_path}"
    assert [main(f"{purge_command}/{name}".split()) for name in ("other", "old")] == [
        1,
        0,
    ]
    assert set(state_dir.glob("landed/*/*/*.parquet")) == written_files
    audit_df = audit_stream_archive(LandedArchive(spark, str(state_dir), keys["new"]))
    assert rows(audit_df, "run_at", "readable_bytes") == row_multiset(
        (day(1), 0), (day(2), len(body)), (day(3), len(body))
    )
    assert rows(LandedArchive(spark, str(state_dir)).runs(), "received", "verdict") == {
        (1, "accepted"): 3
    }


def test_interrupted_purge_resumes_and_preserves_record_positions(spark, tmp_path):
    malformed_records = [
        None,
        PERSON,
        {
            "id": {"of": PERSON},
            "identificacao": {"lotacao": [PERSON], "cargo": 'Técnico "A"\n'},
        },
    ]
    pages = [
        make_page(
            1,
            1,
            1,
            make_envelope(
                [make_record(7), make_record("7")], count=5, requested_by=PERSON
            ),
        ),
        make_page(1, 1, 1, make_envelope([make_record(8)]), second=20),
        *[make_page(1, 1, 2, json.dumps(malformed_records))] * 2,
        make_page(1, 2, 1, make_envelope([make_record(1)])[:-5]),
        make_page(1, 3, 1, make_envelope([make_record(1), None])),
        make_page(1, 4, 1, make_envelope([make_record(1)], count=2)),
        make_page(2, 1, 1, json.dumps(malformed_records[2:])),
    ]
    archive = create_page_archive(spark, tmp_path, pages)
    rows_before = [
        rows(df) for df in (archive.manifest(), archive.runs(), archive.records())
    ]
    for allowed_commits in (0, 1):
        with fail_before_commit(skip=allowed_commits):
            purge_archive(archive)
    remove(purge_archive(archive))

    assert find_runs_with_pii(tmp_path) == {(1, 3), (1, 4), (2, 1)}
    assert [
        rows(df) for df in (archive.manifest(), archive.runs(), archive.records())
    ] == rows_before
    default_fields = ("X/RE", "VIGILANTE", "RSC-V")
    assert rows(audit_archive(archive)) == row_multiset(
        (1, day(1), 1, "7", *default_fields, True, 0),
        (1, day(1), 2, "7", *default_fields, True, 0),
        (1, day(1), 3, None, None, None, None, True, 0),
        (1, day(1), 4, None, None, None, None, True, 0),
        (1, day(1), 5, None, None, 'Técnico "A"\n', None, True, 0),
        (1, day(3), 1, "1", *default_fields, False, 5),
        (1, day(3), 2, None, None, None, None, False, 0),
        (2, day(1), 1, None, None, 'Técnico "A"\n', None, False, 1),
    )

    versions = archive.table.versions.committed()
    archive.collect(make_df(spark, "api_pages", pages))
    assert purge_archive(archive) == []
    assert archive.table.versions.committed() == versions


def test_late_page_completes_purged_run_and_is_also_purged(spark, tmp_path):
    on_time_pages = [
        make_page(1, 1, 1, make_envelope([make_record(1)], count=2)),
        make_page(1, 2, 1, make_envelope([make_record(3)])),
    ]
    archive = create_page_archive(spark, tmp_path, on_time_pages)
    remove(purge_archive(archive))
    archive.collect(
        make_df(
            spark, "api_pages", [make_page(1, 1, 2, make_envelope([make_record(2)]))]
        )
    )
    remove(purge_archive(archive))
    assert find_runs_with_pii(tmp_path) == {(1, 2)}
    assert rows(
        audit_archive(archive), "run_at", "record_id", "purged"
    ) == row_multiset((day(1), "1", True), (day(1), "2", True), (day(2), "3", False))


def test_purge_command_fails_until_listed_folders_are_deleted(spark, tmp_path, capsys):
    create_page_archive(
        spark,
        tmp_path,
        [
            make_page(1, run_day, 1, make_envelope([make_record(1)]))
            for run_day in (3, 1, 2)
        ],
    )
    command = ["purge", "--archive", str(tmp_path), "--keep-whole", "2"]
    assert main(command) == 1
    assert find_runs_with_pii(tmp_path) == {(1, 1), (1, 2), (1, 3)}
    remove(capsys.readouterr().out.splitlines())
    assert main(command) == 0
    assert find_runs_with_pii(tmp_path) == {(1, 2), (1, 3)}


def test_purge_rejects_missing_archive_and_negative_retention_count(spark, tmp_path):
    assert main(["purge", "--archive", str(tmp_path)]) == 1
    with pytest.raises(ValueError, match="negative"):
        purge_archive(RunArchive(spark, str(tmp_path)), -1)
