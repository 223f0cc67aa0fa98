"""Tests for purging superseded files from the import archive, with and without encryption."""

import shutil
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyroll.cli import main
from tallyroll.errors import EncryptionKeyError
from tallyroll.plans.collect import FileArchive, RunArchive
from tallyroll.plans.retention import audit_files, purge_files
from tallyroll.storage.sealing import generate_master_key
from tests.builders import (
    PERSON,
    PERSONAL_VALUES,
    make_envelope,
    make_df,
    make_page,
    make_raw_file,
    make_record,
    write_parquet,
)
from tests.compare import row_multiset, rows
from tests.faults import fail_before_commit

OLD = make_raw_file(1, "z.json", make_envelope([make_record(1), None]), modified_day=1)
TIED_FILE = make_raw_file(1, "a.json", make_envelope([make_record(2)]), modified_day=2)
LATEST_FILE = make_raw_file(
    1, "b.json", make_envelope([make_record(3)]), modified_day=2
)
EMPTY_FILE = make_raw_file(
    1, "empty.json", make_envelope([], asked_by=PERSON), modified_day=3
)
TRUNCATED_FILE = make_raw_file(
    1, "cut.json", make_envelope([make_record(4)])[:-5], modified_day=4
)
OTHER_SOURCE_FILE = make_raw_file(
    2, "z.json", make_envelope([make_record(5)]), modified_day=1
)
FILES = [OLD, TIED_FILE, LATEST_FILE, EMPTY_FILE, TRUNCATED_FILE, OTHER_SOURCE_FILE]
RETAINED_FILE_IDS = {
    file["file_id"] for file in (LATEST_FILE, EMPTY_FILE, OTHER_SOURCE_FILE)
}


def create_file_archive(spark, archive_dir, master_key=None):
    archive = FileArchive(spark, str(archive_dir), master_key)
    archive.import_files(make_df(spark, "raw_files", FILES))
    return archive


def find_files_with_pii(archive_dir):
    """Return the IDs of imported files with PII anywhere on disk, including data the archive does not read."""
    stored_rows = (
        row
        for path in archive_dir.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    return {
        row["file_id"]
        for row in stored_rows
        if any(value in str(row) for value in PERSONAL_VALUES)
    }


def test_encrypted_purge_crypto_shreds_superseded_files_in_all_versions(
    spark, tmp_path
):
    old_key = generate_master_key()
    new_key = generate_master_key()
    with fail_before_commit("/files/"):
        create_file_archive(spark, tmp_path, old_key)
    archive = create_file_archive(spark, tmp_path, old_key)
    with fail_before_commit("/file_keys/"):
        purge_files(archive, new_key=new_key)
    assert purge_files(archive, new_key=new_key) == []

    archive = create_file_archive(spark, tmp_path, new_key)
    assert find_files_with_pii(tmp_path) == set()
    decrypted_df = archive.keys.unseal(
        spark.read.parquet(f"{tmp_path}/files/*/contents"), "content"
    )
    assert rows(decrypted_df.where("content IS NOT NULL"), "file_id") == row_multiset(
        *zip([*RETAINED_FILE_IDS] * 2)
    )
    assert rows(archive.raw_records(), "file_id") == row_multiset(
        (LATEST_FILE["file_id"],), (OTHER_SOURCE_FILE["file_id"],)
    )
    assert rows(
        FileArchive(spark, str(tmp_path)).records(), "record_id"
    ) == row_multiset(*zip([*"1235", None]))
    with pytest.raises(EncryptionKeyError):
        FileArchive(spark, str(tmp_path), old_key).contents()


def test_unencrypted_purge_resumes_after_failure_and_lists_all_paths_to_delete(
    spark, tmp_path
):
    archive = create_file_archive(spark, tmp_path)
    before = rows(archive.manifest()), rows(archive.records())
    with fail_before_commit(skip=1):
        purge_files(archive)
    for stale_dir in purge_files(archive):
        shutil.rmtree(urlparse(stale_dir).path)

    assert find_files_with_pii(tmp_path) == RETAINED_FILE_IDS
    assert (rows(archive.manifest()), rows(archive.records())) == before
    versions = archive.table.versions.committed()
    assert purge_files(archive) == []
    assert archive.table.versions.committed() == versions
    with pytest.raises(EncryptionKeyError):
        FileArchive(spark, str(tmp_path), generate_master_key())


def test_purge_rotates_key_for_run_and_file_archives(spark, tmp_path):
    new_key = generate_master_key()
    body = make_envelope([make_record(1)])
    (tmp_path / "old").write_text(generate_master_key())
    (tmp_path / "new").write_text(new_key)
    commands = [
        f"collect --pages {write_parquet(tmp_path / 'pages.parquet', 'api_pages', [make_page(1, 1, 1, body)])}",
        f"import --raw-dir {write_parquet(tmp_path / 'files.parquet', 'raw_files', FILES)}",
        f"purge --keep-whole 2 --new-key-file {tmp_path}/new",
    ]
    for command in commands:
        assert (
            main(
                f"{command} --archive {tmp_path}/raw --key-file {tmp_path}/old".split()
            )
            == 0
        )

    run_archive, file_archive = (
        archive_cls(spark, f"{tmp_path}/raw", new_key)
        for archive_cls in (RunArchive, FileArchive)
    )
    assert rows(run_archive.fetches(run_archive.runs()), "body") == row_multiset(
        (body,)
    )
    assert rows(
        audit_files(file_archive).where("readable_bytes = 0"), "file_id", "records"
    ) == row_multiset((OLD["file_id"], 2))
