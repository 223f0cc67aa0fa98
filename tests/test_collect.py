"""Tests for the raw archive and related internal tables under reruns, late-arriving pages and failed commits."""

import json
import re

import pytest

from tallyroll.operators.facts import project_allowlist
from tallyroll.operators.runs import build_snapshots_from_pages, latest_runs
from tallyroll.plans.collect import FileArchive, RunArchive
from tallyroll.plans.records import RecordHistory, CurrentRecords
from tallyroll.plans.refresh import daily_refresh
from tallyroll.plans.releases import ReleaseStore
from tests.builders import (
    make_application,
    day,
    make_envelope,
    make_df,
    make_page,
    make_raw_file,
    make_record,
)
from tests.compare import row_multiset, rows
from tests.faults import fail_before_commit, unreadable

# (record count, HTTP status, offset in seconds) for three fetches of the same page, in arrival order.
RETRY_CASES = [(0, 503, 1), (7, 200, 3), (2, 200, 2)]


def snapshots(spark, pages):
    return build_snapshots_from_pages(make_df(spark, "api_pages", pages))


def collect_full_records(archived_df, *sort_cols):
    return [
        json.loads(row[0])
        for row in archived_df.orderBy(*sort_cols)
        .selectExpr("to_json(record)")
        .collect()
    ]


def test_accepted_runs_are_fully_archived_exactly_once(spark, tmp_path):
    api_records = [
        make_record(1),
        None,
        make_record(1),
        {**make_record("x"), "protocolo": {"via": 2}},
    ]
    pages_df = make_df(
        spark,
        "api_pages",
        [
            *[make_page(1, 1, 2, json.dumps(api_records[2:]))] * 2,
            make_page(1, 1, 1, None, status=503, second=1),
            make_page(1, 1, 1, make_envelope(api_records[:2], count=4), second=2),
            make_page(1, 1, 1, make_envelope([], count=0), second=3),
            make_page(1, 2, 1, make_envelope([make_record(1)], count=2)),
            make_page(2, 1, 1, "<html>"),
            make_page(3, 1, 1, make_envelope([])),
        ],
    )
    archive = RunArchive(spark, str(tmp_path))
    with fail_before_commit():
        archive.collect(pages_df)
    archive.collect(pages_df)
    rejected_df = spark.read.parquet(f"{archive.table.versions.current()}/rejected")
    assert rows(rejected_df, "source_id", "reason") == row_multiset(
        (1, "incomplete"), (2, "failed"), (3, "empty")
    )
    assert rows(archive.manifest().drop("received")) == row_multiset(
        (
            1,
            day(1),
            day(1, seconds=10),
            "20251001_020010",
            "https://s1.example/?page=1",
            2,
            4,
            True,
        )
    )
    archive.collect(pages_df)
    assert archive.table.versions.committed() == [2]
    assert (
        collect_full_records(archive.raw_records(), "page_no", "item_no") == api_records
    )


def test_late_arriving_pages_update_archive(spark, tmp_path):
    initial_pages = [
        make_page(source_id, 2, 1, make_envelope([make_record(1)]))
        for source_id in (1, 2, 3)
    ]
    late_pages = [
        make_page(1, 2, 2, make_envelope([make_record(2)])),
        make_page(2, 2, 2, None, status=None),
        make_page(3, 1, 1, make_envelope([make_record(7)])),
    ]
    archive = RunArchive(spark, str(tmp_path))
    for pages in (initial_pages, initial_pages + late_pages, late_pages):
        archive.collect(make_df(spark, "api_pages", pages))
    assert rows(
        archive.manifest(), "source_id", "run_at", "records", "is_latest"
    ) == row_multiset((1, day(2), 2, True), (3, day(1), 1, False), (3, day(2), 1, True))
    assert rows(archive.records(), "source_id", "record_id") == row_multiset(
        (1, "1"), (1, "2"), (3, "1"), (3, "7")
    )
    assert rows(
        latest_runs(archive.runs(), as_of=day(1)), "source_id", "run_at"
    ) == row_multiset((3, day(1)))


def test_pages_split_across_batches_form_complete_runs(spark, tmp_path):
    pages_without_count = [
        make_page(
            1, 1, 1, make_envelope([make_record(record_id) for record_id in range(5)])
        ),
        make_page(1, 1, 2, make_envelope([make_record(5)])),
    ]
    pages_with_count = [
        make_page(2, 1, page_no, make_envelope([make_record(page_no)], count=3))
        for page_no in (1, 2, 3)
    ]
    retried_pages = [
        make_page(3, 1, 1, make_envelope([make_record(9)] * size), status, second)
        for size, status, second in RETRY_CASES
    ]
    archive = RunArchive(spark, str(tmp_path))
    for batch in (
        [pages_without_count[0], *pages_with_count[:2], *retried_pages[:2]],
        [pages_without_count[1], pages_with_count[2], retried_pages[2]],
    ):
        archive.collect(make_df(spark, "api_pages", batch))
    assert rows(archive.manifest(), "source_id", "pages", "records") == row_multiset(
        (1, 2, 6), (2, 3, 3), (3, 1, 2)
    )
    archived_records = collect_full_records(
        archive.raw_records(), "source_id", "page_no", "item_no"
    )
    assert archived_records == [
        make_record(record_id) for record_id in (0, 1, 2, 3, 4, 5, 1, 2, 3, 9, 9)
    ]


def test_late_page_reads_and_writes_only_its_day_partition(spark, tmp_path, capsys):
    archive = RunArchive(spark, f"{tmp_path}/raw")
    store = ReleaseStore(spark, f"{tmp_path}/store")
    initial_pages = [
        make_page(source_id, run_day, 1, make_envelope([make_record(run_day)]))
        for source_id in (1, 2)
        for run_day in range(1, 8)
    ]
    archive.collect(make_df(spark, "api_pages", initial_pages))

    late_df = make_df(
        spark, "api_pages", [make_page(1, 7, 2, make_envelope([make_record(8)]))]
    )
    other_partition_files = tmp_path.glob("raw/runs/*/*/day=2025-10-0[1-6]/*.parquet")
    with unreadable(
        [*other_partition_files, *tmp_path.glob("raw/runs/*/manifest/*.parquet")]
    ):
        states_df = daily_refresh(late_df, make_df(spark, "roster", []), archive, store)
        assert rows(states_df, "source_id", "state", "records") == row_multiset(
            (1, "current", 2), (2, "current", 1)
        )
    assert {path.name for path in tmp_path.glob("raw/runs/version=2/*/day=*")} == {
        "day=2025-10-07"
    }
    assert spark.read.parquet(f"{tmp_path}/raw/runs/version=2/manifest").count() == 1
    assert rows(archive.manifest(), "records", "is_latest") == {
        (1, False): 12,
        (1, True): 1,
        (2, True): 1,
    }

    archive.fetches(make_df(spark, "api_pages", initial_pages[2:3])).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*day#\d+ = 2025-10-03", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(source_id,1\)", plan)


def test_file_import_is_idempotent(spark, tmp_path):
    first_batch = [
        make_raw_file(1, "a.json", make_envelope([make_record(1), None], count=9)),
        make_raw_file(1, "b.json", "[{"),
    ]
    second_batch = [make_raw_file(1, "c.json", "7"), make_raw_file(1, "d.JSON", "[1]")]
    archive = FileArchive(spark, str(tmp_path))
    for files in (first_batch, first_batch + second_batch, first_batch + second_batch):
        archive.import_files(make_df(spark, "raw_files", files))
    assert archive.table.versions.committed() == [1, 2]
    assert rows(
        archive.manifest(), "kind", "archived", "records", "endpoint"
    ) == row_multiset(
        ("object", True, 2, "local_file:a.json"),
        ("malformed", False, None, None),
        ("scalar", True, 0, "local_file:c.json"),
    )
    assert collect_full_records(archive.raw_records(), "item_no") == [
        make_record(1),
        None,
    ]


def test_merge_replaces_entire_sources_atomically(spark, tmp_path):
    initial_df = project_allowlist(
        make_df(
            spark,
            "applications",
            [make_application(1, 1), make_application(1, 2), make_application(2, 1)],
        )
    )
    new_snapshots = snapshots(
        spark,
        [
            make_page(1, 1, 1, make_envelope([make_record(2, "X/ZN"), None])),
            make_page(2, 1, 1, make_envelope([])),
        ],
    )
    current_records = CurrentRecords(spark, str(tmp_path))
    current_records.start_from(initial_df)
    with fail_before_commit():
        current_records.merge(new_snapshots)
    assert rows(current_records.read().drop("run_at")) == rows(initial_df)
    for _ in range(2):
        current_records.start_from(initial_df)
        current_records.merge(new_snapshots)
    assert rows(
        current_records.read(), "source_id", "record_id", "unit_raw", "run_at"
    ) == row_multiset(
        (1, "2", "X/ZN", day(1)), (1, None, None, day(1)), (2, "1", "X/RE", None)
    )
    assert current_records.table.versions.committed() == [1, 3]


@pytest.mark.parametrize("from_archive", [False, True])
def test_late_run_splits_validity_interval_and_rerun_is_noop(
    spark, tmp_path, from_archive
):
    initial_pages = [
        make_page(source_id, run_day, 1, make_envelope([make_record(1)]))
        for source_id in (1, 2)
        for run_day in (1, 3)
    ]
    late_pages = [make_page(1, 2, 1, make_envelope([make_record(1, "X/ZN")]))]
    archive = RunArchive(spark, str(tmp_path))
    history = RecordHistory(spark, str(tmp_path))
    for pages in (
        initial_pages,
        initial_pages + late_pages,
        initial_pages + late_pages,
    ):
        if from_archive:
            archive.collect(make_df(spark, "api_pages", pages))
        history.update(archive.snapshots() if from_archive else snapshots(spark, pages))
    assert rows(
        history.read(), "source_id", "valid_from", "valid_to", "unit"
    ) == row_multiset(
        (1, day(1), day(2), "RE"),
        (1, day(2), day(3), "ZN"),
        (1, day(3), None, "RE"),
        (2, day(1), None, "RE"),
    )
    assert history.table.versions.committed() == [1, 2]
