"""Compare the JSON and CSV readers with Python's standard parsers on synthetic, deliberately corrupted documents."""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from tallyroll.functions.json_text import is_valid_json, json_kind
from tallyroll.operators.runs import (
    PAGES_PER_BLOCK,
    number_records,
    materialize_responses,
)
from tallyroll.sources.records import (
    allowed_fields,
    count_records,
    parse_by_record,
    with_records,
)
from tallyroll.sources.release_files import UNIT_FILE, read_cells
from tallyroll.sources.snapshot_files import (
    explode_file_records,
    parse_snapshot_files,
    pick_latest_file,
)
from tallyroll.storage.release_format import read_dataset, write_dataset
from tests.builders import day, make_envelope, make_df, make_page, make_raw_file
from tests.compare import row_multiset, rows

DOCUMENT = """{"results": [
    {"id": 10, "identificacao": {"lotacao": "\\u00e9", "cargo": "a", "cargo": "b"}},
    {"id": "x", "requerimento": {"nivel_rsc_pretendido": "V"}}, null, [-1.5e3]
]}"""


def corrupt(rng, text):
    for _ in range(rng.randrange(3)):
        offset = rng.choice([0, len(text), *rng.sample(range(len(text)), 8)])
        text = (
            text[:offset]
            + rng.choice(["", "", *"{}[],:\"\\'0.e-+ \t\f\xa0/N"])
            + text[offset + rng.randrange(2) :]
        )
    return text


def field(value, path, types=(str,)):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return str(value) if type(value) in types else None


def random_texts(rng, alphabet, count):
    return ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(count)]


def test_corrupted_json_is_fully_parsed_or_marked_malformed(spark):
    rng = random.Random(1)
    files = [make_raw_file(1, "a.json", corrupt(rng, DOCUMENT)) for _ in range(3000)]
    expected_malformed, expected_records = [], []
    for file in files:
        try:
            results = json.loads(file["content"]).get("results", [])
        except ValueError:
            expected_malformed.append((file["file_id"],))
            continue
        field_paths = (
            "identificacao.lotacao",
            "identificacao.cargo",
            "requerimento.nivel_rsc_pretendido",
        )
        expected_records += [
            (
                file["file_id"],
                position,
                field(record, "id", (str, int)),
                *(field(record, path) for path in field_paths),
            )
            for position, record in enumerate(results, 1)
        ]
    parsed_df = parse_snapshot_files(make_df(spark, "raw_files", files))
    assert rows(parsed_df.where("kind = 'malformed'"), "file_id") == row_multiset(
        *expected_malformed
    )
    assert rows(
        explode_file_records(parsed_df).drop("source_id", "collected_at")
    ) == row_multiset(*expected_records)


def test_per_record_parsing_matches_whole_document_parsing(spark):
    rng = random.Random(4)
    texts = [
        corrupt(rng, text) for text in (DOCUMENT, DOCUMENT[12:-1]) for _ in range(1000)
    ]
    texts += ['{}, "value": 1', "[], []", '{}, "x": 1}}', " [ ] ", "{}", ""]
    parsed_df = with_records(
        make_df(spark, "text string", list(zip(texts))), F.col("text")
    )
    assert parsed_df.where(
        is_valid_json(F.col("text")) != F.col("document").isNotNull()
    ).isEmpty()

    def collect_parsed_rows(document):
        columns = json_kind(document), count_records(document), allowed_fields(document)
        return rows(
            parsed_df.where("document IS NOT NULL")
            .select("text", *columns)
            .toDF("text", "kind", "records", "items")
        )

    assert collect_parsed_rows(parse_by_record(F.col("text"))) == collect_parsed_rows(
        F.col("document")
    )


def test_snapshot_exceeding_variant_size_limit_yields_all_records(spark):
    record_json = F.concat(
        F.lit('{"id":7,"memorial":"'),
        F.expr("repeat(string(file_id), 1000000)"),
        F.lit('"},'),
    )
    json_suffix = F.lit('null],"metadata":{"collected_at":"2025-10-01T02:00:00Z"}}')
    files_df = spark.range(1).selectExpr(
        "id AS file_id", "id AS source_id", "'a.json' AS file_name"
    )
    parsed_df = parse_snapshot_files(
        files_df.withColumn(
            "content",
            F.concat(F.lit('{"results":['), F.repeat(record_json, 140), json_suffix),
        )
    )
    assert rows(explode_file_records(parsed_df), "collected_at", "record_id") == {
        (day(1), "7"): 140,
        (day(1), None): 1,
    }


def test_long_ids_keep_precision_and_forged_end_marker_is_rejected(spark):
    long_ids_json = make_envelope(
        [{"id": record_id} for record_id in (10**38 - 1, 10**38 + 1, -(10**60) - 1)]
    )
    forged_json = '{"results":[1]},"tallyroll: end of document"] junk'
    files_df = make_df(
        spark,
        "raw_files",
        [
            make_raw_file(1, "a.json", long_ids_json),
            make_raw_file(1, "b.json", forged_json),
        ],
    )
    expected = row_multiset(
        *zip(str(record["id"]) for record in json.loads(long_ids_json)["results"])
    )
    assert (
        rows(explode_file_records(parse_snapshot_files(files_df)), "record_id")
        == expected
    )


def test_pinned_file_takes_precedence_regardless_of_extension(spark):
    files_df = make_df(
        spark,
        "raw_files",
        [
            make_raw_file(1, "raw_latest.json", "[]"),
            make_raw_file(1, "dump.JSON", "[1]"),
        ],
    )
    assert rows(
        pick_latest_file(files_df, "dump.JSON"), "tier", "file_name"
    ) == row_multiset(("pinned", "dump.JSON"))
    assert rows(
        parse_snapshot_files(files_df, pinned="dump.JSON"), "records"
    ) == row_multiset((0,), (1,))


def test_positions_are_contiguous_across_page_blocks(spark):
    page_numbers = [
        -1,
        1,
        PAGES_PER_BLOCK - 1,
        PAGES_PER_BLOCK,
        PAGES_PER_BLOCK + 1,
        5 * PAGES_PER_BLOCK,
        2**31 - 1,
    ]
    ids_by_page = {
        page_number: [f"{page_number}.{i}" for i in range(page_number % 3)]
        for page_number in page_numbers
    }
    pages = [
        make_page(
            1,
            1,
            page_number,
            make_envelope(
                [{"id": record_id} for record_id in ids_by_page[page_number]]
            ),
        )
        for page_number in reversed(page_numbers)
    ]
    numbered_df = number_records(
        materialize_responses(make_df(spark, "api_pages", pages))
    )
    expected_ids = [
        record_id
        for page_number in page_numbers
        for record_id in ids_by_page[page_number]
    ]
    assert rows(numbered_df, "position", "record_id") == row_multiset(
        *enumerate(expected_ids, 1)
    )


def test_read_cells_parses_csv_module_output(spark):
    rng = random.Random(2)
    table = [random_texts(rng, '",\\ é#\t', 3) for _ in range(500)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b,", '"c'], *table])
    cells_df = read_cells(
        make_df(spark, "release_files", [(1, UNIT_FILE, buffer.getvalue())])
    )
    assert rows(cells_df, "row_no", "column_no", "cell") == row_multiset(
        *(
            (row_no, column_no, cell or None)
            for row_no, row in enumerate(table, 1)
            for column_no, cell in enumerate(row, 1)
        )
    )


def test_arbitrary_labels_round_trip_through_release_format(spark, tmp_path):
    labels = list(
        enumerate(
            random_texts(random.Random(3), "\"\\,\n\r \0\x1f\ufeff\u2028#a'", 3000)
        )
    )
    placeholder_columns = dict.fromkeys(
        ["job_class", "level", "level_granted", "records", "position"], F.lit(1)
    )
    write_dataset(
        make_df(spark, "source_id bigint, job string", labels).withColumns(
            placeholder_columns
        ),
        str(tmp_path),
        "job_levels",
    )
    assert rows(
        read_dataset(spark, str(tmp_path), "job_levels"), "source_id", "job"
    ) == row_multiset(*labels)
