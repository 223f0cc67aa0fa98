"""Test chunked file reads against Python's parsers, using synthetic and deliberately corrupted input."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from tallyroll.plans.collect import FileArchive
from tallyroll.sources import csv_pieces, json_pieces
from tallyroll.sources.folders import read_raw_files, read_release_files
from tallyroll.sources.release_files import FACT_FILE, explode_table_rows
from tallyroll.sources.snapshot_files import (
    SnapshotNaming,
    explode_file_records,
    split_json_files,
    pick_latest_file,
    materialize_snapshot_files,
)
from tests.builders import day, make_df, make_raw_file, make_record
from tests.compare import row_multiset, rows

JSON_EDGE_CASE_TOKENS = [
    '"',
    "\\",
    "\\" * 9,
    ",",
    "]",
    "}",
    "[",
    "{",
    ',"results":[',
    "é",
    "\n",
]


def random_snapshot(rng):
    def random_text():
        return "".join(rng.choices(JSON_EDGE_CASE_TOKENS, k=rng.randrange(5)))

    def random_element():
        return rng.choice(
            [
                {"id": random_text(), "results": [1, [random_text()], 3]},
                {"id": random_text()},
                {"id": random_text()},
                None,
                [],
                7,
            ]
        )

    records = [random_element() for _ in range(rng.randrange(20))]
    members = [
        ("results", records),
        ("others", records),
        ("metadata", {"collected_at": day(2).isoformat()}),
    ]
    document = rng.choice(
        [records, *[dict(rng.sample(members, rng.choice([2, 3, 3])))] * 3]
    )
    json_text = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.4:
        offset = rng.choice(
            [
                index
                for index, character in enumerate(json_text)
                if character in ',[]{}"'
            ]
        ) + rng.randrange(2)
        json_text = (
            json_text[:offset]
            + rng.choice([",", ",", " " * 40 + "," + " " * 40, "]", '"', ""])
            + json_text[offset:]
        )
    return json_text[: rng.choice([None] * 9 + [-3])]


def parse_snapshot_in_python(text):
    """Return the snapshot's kind, records and collection timestamp."""
    try:
        document = json.loads(text)
    except ValueError:
        return "malformed" if text else "blank", [], day(1)
    if isinstance(document, list):
        return "list", document, day(1)
    has_collected_at = (
        document.get("metadata", {}).get("collected_at") == day(2).isoformat()
    )
    return "object", document.get("results", []), day(2 if has_collected_at else 1)


@pytest.mark.parametrize("piece_bytes", [1, 29])
def test_snapshot_parsing_is_independent_of_chunk_boundaries(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(json_pieces, "PIECE_BYTES", piece_bytes)
    rng = random.Random(piece_bytes)
    expected_files = []
    expected_records = []
    for name in (f"{file_no}.json" for file_no in range(250)):
        text = random_snapshot(rng)
        (tmp_path / name).write_text(text)
        kind, elements, collected_at = parse_snapshot_in_python(text)
        expected_files.append((name, kind, len(elements), collected_at))
        ids = (
            element.get("id") if isinstance(element, dict) else None
            for element in elements
        )
        expected_records += [
            (name, position, record_id) for position, record_id in enumerate(ids, 1)
        ]
    parsed = materialize_snapshot_files(read_raw_files(spark, str(tmp_path)), day(1))
    assert rows(
        parsed.files, "file_name", "kind", "records", "collected_at"
    ) == row_multiset(*expected_files)
    records_df = explode_file_records(parsed.pieces).join(parsed.files, "file_id")
    assert rows(records_df, "file_name", "position", "record_id") == row_multiset(
        *expected_records
    )
    assert parsed.pieces.count() > 2 * len(expected_files)


def test_large_snapshot_is_read_in_parallel_and_archived_in_order(spark, tmp_path):
    records = [make_record(record_id) for record_id in range(20_000)]
    (tmp_path / "large 100%.json").write_text(
        json.dumps({"count": 1, "results": records}, indent=2)
    )
    files_df = read_raw_files(spark, str(tmp_path))
    chunks = (
        split_json_files(files_df)
        .select(F.spark_partition_id(), F.length("content"))
        .collect()
    )
    assert len({partition_id for partition_id, _ in chunks}) >= 4
    assert max(size for _, size in chunks) < 2 * json_pieces.PIECE_BYTES

    archive = FileArchive(spark, f"{tmp_path}/_archive")
    archive.import_files(files_df)
    expected = row_multiset(
        *((record_id + 1, str(record_id)) for record_id in range(20_000))
    )
    assert rows(archive.records(), "item_no", "record_id") == expected
    assert (
        rows(
            archive.raw_records().select(
                "item_no", F.variant_get("record", "$.id", "string")
            )
        )
        == expected
    )


def test_select_latest_file_supports_custom_naming(spark):
    names = {
        1: ["dump_latest.json", "dump_2.json", "raw_latest.json"],
        2: ["dump_1.json", "raw_latest.json"],
    }
    files = [
        make_raw_file(source, name, "[]", write_order)
        for source in names
        for write_order, name in enumerate(names[source])
    ]
    latest_df = pick_latest_file(
        make_df(spark, "raw_files", files),
        naming=SnapshotNaming("dump_latest.json", "dump_"),
    )
    assert rows(latest_df, "tier", "file_name") == row_multiset(
        ("latest", "dump_latest.json"), ("dated", "dump_1.json")
    )


@pytest.mark.parametrize("piece_bytes", [1, 17, 1 << 19])
def test_multiline_csv_parsing_matches_csv_module(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    rng, expected = random.Random(piece_bytes), []

    def random_cell():
        content = "".join(
            rng.choices(['""', ",", "\n", "\n\n", "\r\n", "é"], k=rng.randrange(5))
        )
        return rng.choice([f'"{content}"', f'"{content}"', "", "plain", 'a 5" disk'])

    for release_id in range(60):
        lines = [
            f"{random_cell()},{random_cell()}" + rng.choice(["\n", "\r\n", "\n\n"])
            for _ in range(rng.randrange(1, 12))
        ]
        text = "".join(lines).rstrip(rng.choice(["", "\r\n"]))
        (tmp_path / str(release_id)).mkdir()
        (tmp_path / str(release_id) / FACT_FILE).write_bytes(text.encode())
        header, *data_rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (release_id, header, row_no, cells)
            for row_no, cells in enumerate(data_rows, 1)
        ]
    parsed_df = explode_table_rows(
        read_release_files(spark, str(tmp_path), multiline=True), FACT_FILE
    )
    assert rows(parsed_df, "release_id", "header", "row_no", "cells") == row_multiset(
        *expected
    )
