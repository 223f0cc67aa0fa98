"""Tests for single-file fact table exports: byte-exact output and the published state after a failure."""

import csv
import io
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tallyroll.errors import OutputValidationError
from tallyroll.operators.exchange import FACT_FIELDS
from tallyroll.operators.facts import build_fact, project_allowlist
from tallyroll.plans import downloads
from tallyroll.sources import csv_pieces
from tallyroll.sources.release_files import FACT_FILE
from tallyroll.storage import task_files, whole_files
from tallyroll.storage.public import PublicFolder
from tallyroll.storage.segments import concat_segments, write_segments
from tests.builders import make_application, make_df, read_published_text
from tests.compare import row_multiset, rows
from tests.faults import with_task_failures


@pytest.fixture
def public(spark, tmp_path):
    return PublicFolder(spark, f"{tmp_path}/site", f"{tmp_path}/workspace")


def create_applications_df(spark, *application_args):
    return project_allowlist(
        make_df(
            spark,
            "applications",
            [make_application(*args) for args in application_args],
        )
    )


def csv_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n") + "\n"


def test_files_and_catalog_match_stdlib_csv_output(
    spark, public, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 1000)
    monkeypatch.setattr(whole_files, "RANGE_BYTES", 777)
    rng = random.Random(0)
    units = [
        "X/" + "".join(rng.choices('A",\r\n é\\Ａ\U0001d11e', k=rng.randrange(6)))
        for _ in range(2000)
    ]
    records_df = create_applications_df(
        spark, *((rng.choice([1, 1, 10, -2]), rng.randrange(5), unit) for unit in units)
    )
    catalog_df = downloads.publish_fact_downloads(
        records_df, public, "salt made up for the test"
    )

    facts = sorted(
        map(tuple, build_fact(records_df, "salt made up for the test").collect())
    )
    expected = []
    for source_id in (1, 10, -2):
        source_facts, path = [
            fact[1:] for fact in facts if fact[0] == source_id
        ], f"{source_id}/{FACT_FILE}"
        content = "".join(map(csv_line, [FACT_FIELDS, *source_facts])).encode()
        assert (tmp_path / "site" / path).read_bytes() == content
        multiline_count = sum(
            not {"\r", "\n"}.isdisjoint("".join(fact)) for fact in source_facts
        )
        expected.append(
            (
                source_id,
                path,
                len(source_facts),
                multiline_count,
                len(content),
                zlib.crc32(content),
            )
        )
    assert rows(catalog_df) == row_multiset(*expected)


def test_published_files_are_replaced_only_after_validation(
    spark, public, tmp_path, monkeypatch
):
    downloads.publish_fact_downloads(
        create_applications_df(spark, (1, 7, "X/OLD"), (2, 7, "X/GONE")), public
    )
    before = read_published_text(tmp_path / "site")
    updated_df = create_applications_df(spark, (1, 7, "X/NEW"))

    def write_corrupted_csv(df, *args):
        whole_files.write_sorted_csv(df.withColumn("status", F.lit("?")), *args)

    with monkeypatch.context() as patch, pytest.raises(
        OutputValidationError, match="differ from the facts"
    ):
        patch.setattr(downloads, "write_sorted_csv", write_corrupted_csv)
        downloads.publish_fact_downloads(updated_df, public)
    assert read_published_text(tmp_path / "site") == before

    assert rows(
        downloads.publish_fact_downloads(updated_df, public), "source_id"
    ) == row_multiset((1,))
    assert [
        unit
        for unit in ("OLD", "GONE", "NEW")
        if unit in read_published_text(tmp_path / "site")
    ] == ["NEW"]
    pseudonym = (
        (tmp_path / "site/1" / FACT_FILE).read_text().splitlines()[1].partition(",")[0]
    )
    assert pseudonym not in before


@pytest.mark.parametrize("is_mounted", [True, False])
def test_segments_concatenate_correctly_after_task_retries(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(task_files, "mounted_path", lambda path: None)
    lines_df = spark.range(0, 50_000, 1, 7).selectExpr(
        "IF(id < 10, 'a', 'b/c') AS file", "string(id) AS line"
    )
    concat_segments(
        write_segments(with_task_failures(lines_df), f"{tmp_path}/segments"),
        str(tmp_path),
    )
    assert (tmp_path / "a").read_text() + (tmp_path / "b/c").read_text() == "".join(
        f"{n}\n" for n in range(50_000)
    )
