"""Test WARC round trips and reading archives in the layouts other crawlers produce. All records are synthetic."""

import gzip
import hashlib
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import joins, warc
from tallyroll.llm.captures import assemble_captures, resolve_revisits
from tallyroll.llm.queries import ARCHIVED_PAGES_SQL, SCHEMAS, archived_pages
from tallyroll.llm.warc import read_records, write_archives
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.llm.corpus import write_corpus_tables

CAPTURED_AT = datetime(2025, 10, 1, 2, tzinfo=UTC)
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
PAYLOADS = [
    None,
    "",
    "﻿\x00é😀\r",
    WARC_LIKE_PAYLOAD,
    "WARWARC/WARC-" * 100_000,
    "é" * 500,
    "x" * 999,
]
URLS = [
    None,
    "",
    "http://a.example/WARC/1.1",
    "http://b.example/é\r\nWARC-Type: revisit",
]
PAGES = [
    (page_id, URLS[page_id % len(URLS)], html)
    for page_id, html in enumerate(PAYLOADS * 3)
]


def parse_warc_strictly(path):
    """Yield each record's header fields and content block, parsing line by line according to the WARC standard."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            fields = dict(
                line[:-2].decode().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield fields, stream.read(int(fields["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    lines = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *[f"WARC-Concurrent-To: <{target_id}>" for target_id in concurrent_ids],
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_matches_reference_sql(spark, tmp_path):
    data_dir = write_corpus_tables(
        tmp_path, pages=[*PAGES, PAGES[5], PAGES[19], (None, None, "no id")]
    )
    expected = duckdb.sql(
        ARCHIVED_PAGES_SQL.replace("FROM pages", f"FROM '{data_dir}/pages.parquet'")
    ).fetchall()
    assert rows(archived_pages(spark, data_dir)) == row_multiset(*expected)
    assert Counter(row[4] for row in expected if row[3] == "revisit") == {18: 2, 19: 3}


def test_written_archives_are_readable_by_strict_parser(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    pages = make_df(spark, SCHEMAS["pages"], PAGES).withColumns(
        dict.fromkeys(["digest", "stored", "uri"], F.lit(1))
    )
    write_archives(pages, f"{tmp_path}/out", CAPTURED_AT)
    records = [
        parsed
        for path in tmp_path.glob("out/*.warc.gz")
        for parsed in parse_warc_strictly(path)
    ]
    type_counts = Counter(fields["WARC-Type"] for fields, _ in records)
    assert type_counts == {"request": 21, "response": 17, "revisit": 4, "metadata": 21}
    payloads = {
        fields["WARC-Record-ID"]: block.partition(b"\r\n\r\n")[2]
        for fields, block in records
    }
    assert len(payloads) == len(records)
    for fields in (fields for fields, _ in records if "WARC-Payload-Digest" in fields):
        payload = payloads[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert (
            fields["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )

    responses = read_records(spark, f"{tmp_path}/out").where("record_type = 'response'")
    assert set(rows(responses, "payload", "captured_at")) == {
        ((html or "").encode(), CAPTURED_AT) for html in PAYLOADS
    }


def test_assembles_captures_from_concurrent_to_links_in_either_direction(
    spark, tmp_path
):
    first_file = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("response", "r2", "q2", "m2"),
    ]
    first_file += [
        make_warc_record("metadata", "m3", "q2"),
        make_warc_record("request", "lost", "nowhere"),
        make_warc_record("revisit", "r3", "r1"),
    ]
    second_file = [
        *[make_warc_record("response", "r1", "q1")] * 2,
        make_warc_record("request", "q2"),
        make_warc_record("metadata", "m2"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first_file)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    id_exprs = [
        f"{column}.record_id AS {column}"
        for column in ("response", "requests", "metadata")
    ]
    assert rows(captures.selectExpr("capture_id", *id_exprs, "copies")) == row_multiset(
        ("<r1>", "<r1>", ["<q1>"], [], 2),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>", "<m3>"], 1),
        ("<r3>", "<r3>", [], [], 1),
        ("<lost>", None, ["<lost>"], [], 0),
    )


def test_splits_large_capture_without_losing_records(spark, tmp_path):
    metadata_records = [make_warc_record("metadata", i, "hot") for i in range(2_000)]
    other_records = [
        make_warc_record("response", "hot"),
        make_warc_record("response", "plain"),
        make_warc_record("request", "q", "plain"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join(metadata_records + other_records))
    )
    *parts, small_capture = (
        assemble_captures(read_records(spark, str(tmp_path)), 100)
        .orderBy("capture_id", "part")
        .collect()
    )
    assert (
        small_capture.capture_id,
        small_capture.part,
        len(small_capture.requests),
    ) == ("<plain>", 0, 1)
    assert [row.part for row in parts if row.response] == [0]
    assert max(len(row.metadata) for row in parts) < 150
    id_counts = Counter(
        metadata.record_id for row in parts for metadata in row.metadata
    )
    assert id_counts == {f"<{i}>": 1 for i in range(2_000)}


def test_revisit_resolves_to_full_capture_with_or_without_splitting(spark, tmp_path):
    revisit = make_warc_record("revisit", "again").replace(
        b"Content-", b"WARC-Refers-To: <hot>\r\nContent-"
    )
    content = [
        make_warc_record("response", "hot"),
        revisit,
        *(make_warc_record("metadata", i, "hot") for i in range(1_001)),
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(content)))
    extra_columns = dict.fromkeys(
        ["is_answer", "record", "row", "count"], F.lit("mine")
    )
    records = read_records(spark, str(tmp_path)).withColumns(extra_columns)
    for records_per_part, n_rows in [(None, 2), (500, 4)]:
        captures = resolve_revisits(
            assemble_captures(records, records_per_part).withColumns(extra_columns)
        ).collect()
        (revisit_row,) = (row for row in captures if row.capture_id == "<again>")
        assert (len(captures), len(revisit_row.original.metadata)) == (n_rows, 1_001)
        assert {
            struct[name]
            for struct in (revisit_row, revisit_row.original.response)
            for name in extra_columns
        } == {"mine"}


def test_truncated_file_yields_complete_records_and_one_damaged_row(spark, tmp_path):
    # Simulate incomplete files by truncating the archive at every tenth byte.
    compressed = gzip.compress(
        b"".join(make_warc_record("resource", i, block=b"%d" % 7**i) for i in range(40))
    )
    for size in [*range(1, len(compressed), 10), len(compressed) - 1, len(compressed)]:
        (tmp_path / f"{size}.warc.gz").write_bytes(compressed[:size])
    actual = rows(read_records(spark, str(tmp_path)), "archive", "record_type")
    for path in tmp_path.iterdir():
        decompressed = zlib.decompressobj(wbits=31).decompress(path.read_bytes())
        n_complete = sum(
            b"\r\n\r\n%d" % 7 ** i in decompressed.partition(b"<%d>" % i)[2]
            for i in range(40)
        )
        counts = [
            actual[f"file:{path}", record_type]
            for record_type in ("resource", "damaged")
        ]
        assert counts == [n_complete, path.read_bytes() != compressed]


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    overlong_record = make_warc_record("resource", "b", block=b"123").replace(
        b"123", b"12345"
    )
    content = (
        b"junk"
        + make_warc_record("resource", "a")
        + overlong_record
        + make_warc_record("resource", "c")
        + make_warc_record("resource", "d")[:-9]
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(content))
    actual = rows(read_records(spark, str(tmp_path)), "record_type", "record_id")
    assert actual == row_multiset(
        ("resource", "<a>"), ("resource", "<c>"), *[("damaged", None)] * 3
    )


def test_truncated_record_does_not_affect_other_records(spark, tmp_path):
    # Synthetic corruption: one record truncated at each byte offset, and one with an overstated Content-Length.
    base_record = make_warc_record("resource", "cut", block=b"x" * 40)
    corrupt_records = [
        base_record[:size]
        for size in range(len(b"WARC/1.0\r\nwarc-type:"), len(base_record) - 4)
    ]
    corrupt_records.append(base_record.replace(b"Length: 40", b"Length: 4000000"))
    valid_records = [
        make_warc_record("resource", i, block=b"WARC/1.0\r\n")
        for i in range(len(corrupt_records))
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(
            b"".join(
                corrupt + valid
                for corrupt, valid in zip(corrupt_records, valid_records)
            )
        )
    )
    actual = rows(read_records(spark, str(tmp_path)), "record_type", "record_id")
    assert actual.pop(("damaged", None)) == len(corrupt_records)
    assert actual == row_multiset(
        *[("resource", f"<{i}>") for i in range(len(valid_records))]
    )


@pytest.mark.parametrize("lost_bytes", [0, 100])
@pytest.mark.parametrize("declared", [20_000_000, 10**17])
def test_overstated_content_length_does_not_load_file_into_memory(
    tmp_path, declared, lost_bytes
):
    # The incorrect Content-Length and the truncation are synthetic.
    bad_length_record = make_warc_record("resource", "liar", block=b"x").replace(
        b"Length: 1", b"Length: %d" % declared
    )
    compressed = gzip.compress(
        bad_length_record
        + b"".join(
            make_warc_record("resource", i, block=b"x" * 99_999) for i in range(300)
        )
    )
    (tmp_path / "a.warc.gz").write_bytes(compressed[: len(compressed) - lost_bytes])
    tracemalloc.start()
    counts_by_validity = Counter(
        bool(header) for header, _ in warc._read_archive(f"file:{tmp_path}/a.warc.gz")
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts_by_validity == (
        {True: 299, False: 2} if lost_bytes else {True: 300, False: 1}
    )
    assert peak_bytes < 3_000_000


def test_lookahead_does_not_change_parsed_records(tmp_path, monkeypatch):
    # Synthetic input: records containing nested archives, one with an incorrect length, truncated at each byte offset.
    nested = [
        make_warc_record("resource", i, block=make_warc_record("resource", "inner") * i)
        for i in range(4)
    ]
    bad_length_record = nested[2].replace(b"Length: ", b"Length: 1", 1)
    compressed = gzip.compress(
        b"".join([b"junk", *nested, bad_length_record, *nested * 2])
    )
    path = tmp_path / "a.warc.gz"
    for size in range(len(compressed) + 1):
        path.write_bytes(compressed[:size])
        expected = list(warc._read_archive(f"file:{path}"))
        with monkeypatch.context() as patch:
            patch.setattr(warc, "TRUSTED_BYTES", 0)
            assert list(warc._read_archive(f"file:{path}")) == expected
    assert sum(bool(header) for header, _ in expected) >= 12


def test_capture_includes_many_records_linked_through_request(spark, tmp_path):
    metadata_records = [make_warc_record("metadata", i, "q") for i in range(500)]
    content = [
        make_warc_record("response", "r", "q"),
        *[make_warc_record("request", "q", "r")] * 200,
        *metadata_records,
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(content)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert rows(
        captures.selectExpr("capture_id", "size(requests)", "size(metadata)")
    ) == row_multiset(("<r>", 1, 500))


def test_empty_input(spark, tmp_path):
    assert archived_pages(spark, write_corpus_tables(tmp_path)).isEmpty()
