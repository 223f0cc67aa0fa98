"""Test streaming jobs across micro-batch boundaries, restarts and batch redelivery."""

from datetime import UTC, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyroll.errors import EncryptionKeyError
from tallyroll.operators.runs import PAGES_PER_BLOCK, validate_runs
from tallyroll.plans.landed import LandedArchive
from tallyroll.plans.retention import purge_landed
from tallyroll.sources.pages import parse_fetches, select_responses
from tallyroll.sources.tables import read_table
from tallyroll.storage.sealing import generate_master_key
from tallyroll.streaming.events import (
    CaseUpsert,
    DailyActivity,
    OverdueCases,
    _deduplicate_within_arrow_batches,
)
from tallyroll.streaming.pages import (
    ContinuousCollection,
    ContinuousRefresh,
    RunCompleteness,
)
from tallyroll.streaming.records import FileAnonymizer, LiveUnitAdoption
from tests.builders import (
    make_application,
    day,
    make_envelope,
    make_event,
    make_df,
    make_page,
    make_roster_row,
    make_raw_file,
    make_record,
    write_parquet,
)
from tests.compare import assert_matches_sql, row_multiset, rows
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    stopped_before,
    fail_before_commit,
    unreadable,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Return a helper that writes rows to one landing file and runs the job on all pending input.

    With `crash`, the job fails after applying the batch but before Spark commits it, so the batch is replayed on restart.
    """
    landing_dir = tmp_path / "landing"
    file_counter = count()

    def write_and_run(job, new_rows, crash=False):
        write_parquet(
            landing_dir / f"{next(file_counter)}.parquet", job.input_table, new_rows
        )
        if crash:
            original_apply = job.apply

            def apply_then_fail(batch_df, batch_id):
                original_apply(batch_df, batch_id)
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
            ):
                patch.setattr(job, "apply", apply_then_fail)
                job.start(str(landing_dir)).awaitTermination()
        job.start(str(landing_dir)).awaitTermination()
        return job.result()

    return write_and_run


@pytest.mark.parametrize(
    ("job_type", "name"),
    [(CaseUpsert, "stream_case_upsert"), (OverdueCases, "stream_overdue_cases")],
)
def test_result_is_independent_of_arrival_order(
    spark, root, odd_data_dir, job_type, name
):
    events_df = read_table(spark, odd_data_dir, "case_events")
    assert_matches_sql(
        job_type(spark, root).replay(events_df, F.hash("event_id"), batches=5),
        odd_data_dir,
        name,
    )


def test_run_verdict_updates_as_pages_arrive(spark, root, feed):
    job = RunCompleteness(spark, root)
    first_page = make_page(1, 1, 1, make_envelope([make_record(1)], count=2))
    batches = [
        [first_page],
        [first_page, make_page(1, 1, 2, None, status=503)],
        [make_page(1, 1, 2, make_envelope([None]), second=20)],
    ]
    results = [
        rows(
            feed(job, batch, crash=batch is batches[1]), "pages", "received", "verdict"
        )
        for batch in batches
    ]
    assert results == [
        row_multiset((1, 1, "incomplete")),
        row_multiset((2, 1, "failed")),
        row_multiset((2, 2, "accepted")),
    ]


def test_releases_use_latest_currently_accepted_run(spark, root, feed, tmp_path):
    job = ContinuousRefresh(
        spark,
        root,
        make_df(spark, "roster", [make_roster_row(1)]),
        str(tmp_path / "site"),
    )

    def collect_releases(result_df):
        return rows(result_df, "source_id", "run_at", "records")

    first_batch = [
        make_page(source_id, 2, 1, make_envelope([make_record(1)]))
        for source_id in (1, 2, 3, 4)
    ]
    initial_releases = row_multiset(
        *((source_id, day(2), 1) for source_id in (1, 2, 3, 4))
    )
    assert collect_releases(feed(job, first_batch)) == initial_releases

    older_runs = [
        make_page(source_id, 1, 1, make_envelope([make_record(1)] * 5))
        for source_id in (1, 2)
    ]
    malformed_pages = [make_page(source_id, 2, 2, "<html>") for source_id in (2, 3)]
    second_batch = [
        *older_runs,
        *malformed_pages,
        make_page(4, 2, 2, make_envelope([make_record(2)])),
    ]
    with fail_before_commit("/site/"):
        feed(job, second_batch)
    assert collect_releases(job.result()) == initial_releases

    assert collect_releases(feed(job, first_batch)) == row_multiset(
        (1, day(2), 1), (2, day(1), 5), (4, day(2), 2)
    )
    assert job.releases.table.versions.committed() == [1, 3]
    assert rows(job.archived_pages()) == rows(
        make_df(spark, "api_pages", first_batch + second_batch + first_batch)
    )


def test_encrypted_refresh_falls_back_to_purged_run(spark, root, feed, tmp_path):
    old_key = generate_master_key()
    new_key = generate_master_key()

    def make_refresh_job(key):
        return ContinuousRefresh(
            spark,
            root,
            make_df(spark, "roster", []),
            str(tmp_path / "store"),
            master_key=key,
        )

    pages = [
        make_page(1, run_day, 1, make_envelope([make_record(1)] * run_day))
        for run_day in (1, 2, 3)
    ]
    with stopped_before("_appended"):
        feed(make_refresh_job(old_key), pages)
    job = make_refresh_job(old_key)
    job.start(str(tmp_path / "landing")).awaitTermination()
    assert rows(job.archived_pages()) == rows(make_df(spark, "api_pages", pages))

    with fail_before_commit("/keys/"):
        purge_landed(job.archive, new_key)
    for _ in range(2):
        purge_landed(LandedArchive(spark, root, old_key), new_key)
    job = make_refresh_job(new_key)
    assert rows(
        feed(job, [make_page(1, 3, 2, "<html>")]), "run_at", "records"
    ) == row_multiset((day(2), 2))
    assert rows(job.archived_pages(), "body") == row_multiset(
        (None,), (None,), (pages[2]["body"],), ("<html>",)
    )


def test_plaintext_archive_rejects_encryption_and_purge(spark, root, feed):
    duplicate_key_json = '{"results": [{"id": 1, "id": 1}]}'
    runs_df = feed(
        ContinuousCollection(spark.newSession(), root),
        [make_page(1, 1, 1, duplicate_key_json)],
    )
    assert rows(runs_df, "received", "verdict") == row_multiset((1, "accepted"))
    with pytest.raises(EncryptionKeyError, match="cannot be sealed"):
        ContinuousCollection(spark, root, master_key=generate_master_key())
    with pytest.raises(EncryptionKeyError, match="no sealed pages"):
        purge_landed(LandedArchive(spark, root), generate_master_key())


def test_state_keeps_one_response_per_page_across_blocks(spark, root, feed, tmp_path):
    job = RunCompleteness(spark, root)
    last_page_number = 3 * PAGES_PER_BLOCK
    first_batch = [
        make_page(1, 5, page_number, make_envelope([1], count=2**62 + page_number))
        for page_number in range(2, last_page_number)
    ]
    first_batch += [
        make_page(1, 5, last_page_number, None, status=503),
        make_page(1, 1, 1, "[1]"),
    ]
    second_batch = [
        *first_batch[:9],
        make_page(1, 5, 1, "[]"),
        make_page(1, 5, 2, make_envelope([1, 2]), second=1),
        make_page(1, 5, last_page_number, "[3]"),
    ]
    feed(job, first_batch)
    with unreadable(tmp_path.glob("state/run_status/day=2025-10-01/*/*.parquet")):
        with stopped_before("_appended"):
            feed(job, second_batch)
        result_df = feed(job, [])
    responses_df = select_responses(
        parse_fetches(make_df(spark, "api_pages", first_batch + second_batch))
    )
    assert rows(job.answers()) == rows(responses_df)
    assert rows(result_df) == rows(validate_runs(responses_df))


def test_refresh_batch_does_not_read_earlier_day_partitions(
    spark, root, feed, tmp_path
):
    job = ContinuousRefresh(
        spark, root, make_df(spark, "roster", []), str(tmp_path / "store")
    )
    feed(
        job,
        [
            make_page(1, run_day, 1, make_envelope([make_record(1)]))
            for run_day in range(1, 7)
        ],
    )
    with unreadable(tmp_path.glob("state/landed/day=2025-10-0[1-5]/*/*.parquet")):
        with stopped_before("_appended"):
            feed(
                job,
                [make_page(1, 7, 1, make_envelope([make_record(1), make_record(2)]))],
            )
        assert rows(feed(job, []), "run_at", "records") == row_multiset((day(7), 2))
    assert job.archived_pages().count() == 7


def test_each_file_is_anonymized_exactly_once(spark, root, feed):
    job = FileAnonymizer(spark, root)
    valid_file = make_raw_file(
        1, "a.json", make_envelope([make_record(1), make_record(1)])
    )
    malformed_file = make_raw_file(1, "b.json", "[")
    rows_before = rows(feed(job, [valid_file, valid_file, malformed_file], crash=True))
    rows_after = rows(feed(job, [valid_file, make_raw_file(2, "a.json", "[null]")]))
    assert (rows_before.total(), rows_after.total()) == (2, 3)
    assert rows_before < rows_after
    assert rows(job.unreadable(), "file_name", "reason") == row_multiset(
        ("b.json", "malformed")
    )


def test_shares_of_unchanged_units_update_when_total_changes(spark, root, feed):
    job = LiveUnitAdoption(
        spark,
        root,
        make_df(
            spark,
            "roster",
            [make_roster_row(1), make_roster_row(1), make_roster_row(2)],
        ),
    )
    feed(job, [make_application(1, 1)], crash=True)
    result_df = feed(
        job, [*[make_application(1, 1, "X/ZN")] * 3, make_application(3, None)]
    )
    assert rows(result_df.drop("unit_type")) == row_multiset(
        (1, "RE", 2, 1, 50.0, 25.0),
        (1, "ZN", 0, 3, 0.0, 75.0),
        (2, "RE", 1, 0, 0.0, 0.0),
        (3, "RE", None, 1, None, 100.0),
    )


def test_case_upsert_orders_by_event_time_not_arrival(spark, root, feed):
    job = CaseUpsert(spark, root)
    approval = make_event(1, "Deferido", day(20), "rsc-vi")
    feed(job, [approval, make_event(1, "Submetido", day(10))], crash=True)
    result_df = feed(
        job,
        [
            approval,
            make_event(1, "Indeferido", day(15)),
            make_event(1, "Submetido", day(-80)),
        ],
    )
    assert rows(result_df) == row_multiset(
        (1, 1, day(-80).date(), day(20).date(), "Deferido", "RSC-VI", 100)
    )


def test_far_future_timestamp_does_not_drop_subsequent_events(spark, root, feed):
    job = DailyActivity(spark, root)
    feed(job, [make_event(1, "Submetido", day(1), recorded_at=day(9000))])
    result_df = feed(
        job, [make_event(2, "Submetido", day(1)), make_event(3, "Submetido", day(1))]
    )
    assert rows(result_df, "submitted", "late") == row_multiset((2, 1))


def test_redelivered_events_are_counted_once(spark, root, feed):
    job = DailyActivity(spark, root)
    on_time_event = make_event(1, "Submetido", day(1), recorded_at=day(8))
    latest_event = make_event(2, "Deferido", day(200))
    epoch_event = make_event(
        5, "Indeferido", day(1), recorded_at=datetime.fromtimestamp(0, UTC)
    )
    feed(job, [epoch_event, on_time_event, on_time_event, latest_event], crash=True)
    result_df = feed(
        job,
        [
            on_time_event,
            latest_event,
            make_event(3, None, day(1), recorded_at=day(200)),
            make_event(4, "Submetido", None),
        ],
    )
    assert rows(result_df) == row_multiset(
        (1, day(1).date(), 1, 0, 1, 1), (1, day(200).date(), 0, 1, 0, 0)
    )


def test_skewed_events_are_partially_deduplicated_before_shuffle(spark, root):
    event_exprs = (
        "IF(id % 300 = 0, id, -1) AS event_id",
        "1L AS source_id",
        "'Submetido' AS status",
    )
    timestamp_exprs = (
        "timestamp_seconds(0) AS happened_at",
        "timestamp_seconds(0) AS recorded_at",
    )
    events_df = spark.range(0, 300_000, 1, 6).selectExpr(*event_exprs, *timestamp_exprs)
    assert (
        _deduplicate_within_arrow_batches(events_df).where("event_id = -1").count()
        <= 30
    )
    assert rows(
        DailyActivity(spark, root).transform(events_df), "submitted"
    ) == row_multiset((1001,))


def test_alerts_fire_as_event_time_advances_and_update_on_late_events(
    spark, root, feed
):
    job = OverdueCases(spark, root)

    def run_and_get_alerts(*events, crash=False):
        return rows(feed(job, events, crash), "application_id", "due_at", "decided_at")

    assert not run_and_get_alerts(
        make_event(1, "Submetido", day(0)),
        make_event(2, "Submetido", day(0)),
        make_event(2, "Deferido", day(90)),
    )
    assert run_and_get_alerts(
        make_event(3, "Arquivado", day(90, microseconds=1)), crash=True
    ) == row_multiset((1, day(90), None))
    assert run_and_get_alerts(
        make_event(1, "Indeferido", day(5)), make_event(2, "Submetido", day(-1))
    ) == row_multiset((2, day(89), day(90)))
