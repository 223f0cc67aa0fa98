"""Tests for writing, validating, refreshing and exporting releases."""

import csv
import json
import shutil

import pytest
from pyspark.sql import functions as F

from tallyroll.errors import OutputValidationError
from tallyroll.operators import published, release_checks
from tallyroll.operators.checks import require_equal_totals, require_no_personal_columns
from tallyroll.operators.distributions import count_by_job_level
from tallyroll.operators.facts import project_allowlist
from tallyroll.operators.runs import build_snapshots_from_pages
from tallyroll.operators.summary import build_summary_document
from tallyroll.plans import dated_release, publish, releases
from tallyroll.plans.collect import RunArchive
from tallyroll.plans.refresh import ReleaseHistory, daily_refresh, restate_releases
from tallyroll.plans.releases import ReleaseStore
from tallyroll.plans.validate import validate_releases
from tallyroll.queries.duckdb_sql import load_duckdb_sql
from tallyroll.queries.publishing import export_release_files
from tallyroll.rules import Rules
from tallyroll.storage.public import PublicFolder
from tallyroll.storage.scratch import materialize
from tests.builders import (
    PERSONAL_VALUES,
    make_application,
    day,
    make_envelope,
    make_df,
    make_page,
    make_roster_row,
    read_published_text,
    make_record,
)
from tests.compare import row_multiset, run_duckdb, expected_rows, rows
from tests.faults import fail_before_commit, with_task_failures

EDGE_CASE_UNITS = [
    "SÃO",
    'A,"B"',
    "C\\",
    '\\"',
    "D\nE",
    "F\r\nG",
    "H\rI",
    "#J",
    "NULL",
    '\0"',
    "",
]
# Expected job ranking in the exported files. Labels that differ only in a line break are merged.
ONE_LINE_JOB_RANKING = f"""
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY records DESC, job, job_class) AS position,
        round_even(records / greatest(sum(records) OVER (PARTITION BY source_id), 1) * 100 * 10, 0) / 10 AS share_pct
    FROM (
        SELECT source_id, translate(job, chr(13) || chr(10), '  ') AS job, job_class,
            sum(records)::BIGINT AS records, sum(population)::BIGINT AS population
        FROM ({load_duckdb_sql("job_adoption")})
        GROUP BY 1, 2, 3
    )
"""


@pytest.fixture(scope="module")
def records(spark):
    return project_allowlist(
        make_df(
            spark,
            "applications",
            [make_application(1, 1, f"X/{unit}") for unit in EDGE_CASE_UNITS],
        )
    )


@pytest.fixture(scope="module")
def roster(spark):
    return make_df(
        spark, "roster", [make_roster_row(1), make_roster_row(1), make_roster_row(2)]
    )


@pytest.fixture(scope="module")
def site(spark, records, roster, tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("site")
    publish.publish_release(records, roster, ReleaseStore(spark, str(site_dir)))
    return site_dir


def test_published_files_are_readable_by_standard_parsers(spark, site):
    facts = []
    for part_file in site.glob("version=1/fact/*.csv"):
        with part_file.open(newline="") as csv_file:
            facts += csv.DictReader(csv_file)
    assert sorted(fact["unit"] for fact in facts) == sorted(EDGE_CASE_UNITS)
    assert rows(ReleaseStore(spark, str(site)).read("fact"), "unit") == row_multiset(
        *zip(EDGE_CASE_UNITS)
    )
    summaries = read_published_text(site / "version=1/summary")
    assert "SÃO" in summaries
    assert sorted(
        json.loads(line)["meta"]["records"] for line in summaries.splitlines()
    ) == [0, len(EDGE_CASE_UNITS)]


def test_published_files_contain_no_pii(site):
    assert not any(value in read_published_text(site) for value in PERSONAL_VALUES)


def test_only_validated_release_replaces_previous_release(
    spark, records, roster, site, tmp_path, monkeypatch
):
    store = ReleaseStore(spark, str(shutil.copytree(site, tmp_path / "site")))
    ids_before = rows(store.read("fact"), "anon_id")
    with monkeypatch.context() as patcher, pytest.raises(
        OutputValidationError, match="totals disagree"
    ):
        patcher.setattr(
            releases,
            "count_by_job_level",
            lambda *args: count_by_job_level(*args).limit(0),
        )
        publish.publish_release(records, roster, store)
    assert rows(store.read("fact"), "anon_id") == ids_before

    publish.publish_release(records, roster.where("source_id = 1"), store)
    ids_after = rows(store.read("fact"), "anon_id")
    assert ids_after.total() == ids_before.total()
    assert not ids_after & ids_before
    assert rows(store.read("overall"), "source_id") == row_multiset((1,))


def test_retried_tasks_write_each_fact_once_with_same_salt(
    spark, records, roster, tmp_path
):
    store = ReleaseStore(spark, str(tmp_path))
    publish.publish_release(with_task_failures(records.repartition(2)), roster, store)
    assert list(rows(store.read("fact"), "anon_id").values()) == [len(EDGE_CASE_UNITS)]


def test_release_with_missing_datasets_fails_validation(spark, tmp_path):
    with pytest.raises(OutputValidationError, match="missing"):
        releases.check_release(
            str(tmp_path), make_df(spark, releases.EDITION_SCHEMA, [])
        )


def test_detects_nested_pii_columns(spark):
    df = make_df(
        spark, "unit string, extra array<map<string, struct<Contexto string>>>", []
    )
    with pytest.raises(OutputValidationError, match="units.extra.Contexto"):
        require_no_personal_columns({"units": df})


def test_missing_scope_counts_as_zero_unless_required(spark):
    tables = {
        "facts": make_df(spark, "source_id bigint", []),
        "overall": make_df(spark, "source_id bigint, records bigint", [(1, 0)]),
    }
    require_equal_totals(tables)
    with pytest.raises(OutputValidationError):
        require_equal_totals(tables, always_present=["facts"])


@pytest.mark.parametrize(
    ("cells", "problem"),
    [([(False, 4), (True, 6)], "ungrouped"), ([(False, 9)], "totals")],
)
def test_unsafe_suppressed_table_is_not_published(
    spark, records, tmp_path, cells, problem
):
    suppressed_df = make_df(
        spark,
        "source_id bigint, grouped boolean, records bigint",
        [(1, *cell) for cell in cells],
    )
    with pytest.raises(OutputValidationError, match=problem):
        publish.publish_suppressed(
            suppressed_df,
            records,
            PublicFolder(spark, f"{tmp_path}/public", f"{tmp_path}/private"),
        )
    assert not list(tmp_path.glob("public/**/part-*"))


def test_invalid_dated_release_leaves_previous_release_intact(
    spark, records, tmp_path, monkeypatch
):
    events_df = make_df(spark, "case_events", [])
    public_folder = PublicFolder(spark, f"{tmp_path}/public", f"{tmp_path}/private")
    dated_release.publish_dated_release(records, events_df, public_folder)
    text_before = read_published_text(tmp_path / "public")
    assert (
        "ano,mes,total_submetidos,total_concluidos,total_deferidos,taxa_deferimento\n1,,,11,0,0,0.0"
        in text_before
    )
    monkeypatch.setattr(dated_release, "suppress_small_cells", lambda df, *args: df)
    with pytest.raises(OutputValidationError, match="ungrouped"):
        dated_release.publish_dated_release(records, events_df, public_folder)
    assert read_published_text(tmp_path / "public") == text_before


def test_daily_refresh_keeps_last_good_release(spark, roster, tmp_path):
    store = ReleaseStore(spark, f"{tmp_path}/site")

    def run_refresh(pages):
        states_df = daily_refresh(
            make_df(spark, "api_pages", pages),
            roster,
            RunArchive(spark, f"{tmp_path}/raw"),
            store,
        )
        return rows(states_df, "source_id", "state", "run_at", "records", "population")

    day1_pages = [
        make_page(source_id, 1, 1, make_envelope([make_record(1)], count=1))
        for source_id in (1, 2)
    ]
    day2_pages = [
        make_page(source_id, 2, 1, make_envelope([make_record(1)] * 3, count=n))
        for source_id, n in ((1, 3), (2, 4), (3, 4))
    ]
    assert run_refresh(day1_pages) == row_multiset(
        (1, "current", day(1), 1, 2), (2, "current", day(1), 1, 1)
    )

    with fail_before_commit("/site/"):
        run_refresh(day2_pages)
    assert rows(store.read("overall"), "source_id", "records") == row_multiset(
        (1, 1), (2, 1)
    )

    expected = row_multiset(
        (1, "current", day(2), 3, 2),
        (2, "kept", day(1), 1, 1),
        (3, "none", None, None, None),
    )
    assert run_refresh(day2_pages) == expected
    assert run_refresh(day1_pages + day2_pages) == expected
    assert store.table.versions.committed() == [1, 3]
    assert rows(
        store.read("summary"), "source_id", "meta.collected_at"
    ) == row_multiset(
        (1, "2025-10-02T02:00:10.000000+00:00"), (2, "2025-10-01T02:00:10.000000+00:00")
    )
    assert not any(
        value in read_published_text(tmp_path / "site") for value in PERSONAL_VALUES
    )


def test_roster_or_rule_change_restates_affected_releases(spark, roster, tmp_path):
    archive = RunArchive(spark, f"{tmp_path}/raw")
    store = ReleaseStore(spark, f"{tmp_path}/store")
    pages = [
        make_page(source_id, 1, 1, make_envelope([make_record(1, level="RSC-IV")]))
        for source_id in (1, 2)
    ]
    daily_refresh(make_df(spark, "api_pages", pages), roster, archive, store)

    expanded_roster_df = roster.union(
        make_df(spark, "roster", [make_roster_row(1)] * 2)
    )
    revisions_df = restate_releases(archive, expanded_roster_df, store)
    population_changes = rows(
        revisions_df, "source_id", "dataset", "old_population", "new_population"
    )
    assert population_changes == row_multiset((1, "units", 2, 4), (1, "overall", 2, 4))
    restate_releases(archive, expanded_roster_df.repartition(3), store)
    assert rows(store.table.newest(), "source_id", "version") == row_multiset(
        (1, 2), (2, 1)
    )

    strict_store = ReleaseStore(spark, store.root, Rules(strict_levels=True))
    revisions_df = restate_releases(archive, expanded_roster_df, strict_store)
    assert rows(revisions_df, "level", "change") == row_multiset(
        *[("RSC-V", "removed"), ("RSC-IV", "added")] * 2
    )


@pytest.mark.parametrize("private", [RunArchive, ReleaseStore])
def test_rejects_private_folder_inside_public_folder(spark, tmp_path, private):
    PublicFolder(spark, f"{tmp_path}/public", f"{tmp_path}/workspace")
    with pytest.raises(ValueError, match="published folder"):
        private(spark, f"{tmp_path}/public/raw")


def test_interrupted_backfill_resumes(spark, roster, tmp_path):
    pages = [
        make_page(1, 1, 1, make_envelope([make_record(1)] * 3)),
        make_page(1, 2, 1, "{"),
        make_page(1, 40, 1, make_envelope([make_record(1)])),
    ]
    snapshots = build_snapshots_from_pages(make_df(spark, "api_pages", pages))
    history = ReleaseHistory(spark, str(tmp_path))
    with fail_before_commit(skip=1):
        history.backfill(snapshots, roster)
    assert rows(history.versions(), "run_at") == row_multiset((day(1),))
    for _ in range(2):
        history.backfill(snapshots, roster)
    assert rows(
        history.versions(), "version", "records", "records_change"
    ) == row_multiset((1, 3, None), (2, 1, -2))
    assert history.table.versions.committed() == [1, 3]


@pytest.mark.parametrize("tables", ["data_dir", "odd_data_dir"])
def test_exported_files_pass_validation_and_round_trip(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    files_df = materialize(export_release_files(spark, input_dir))
    totals = expected_rows(input_dir, "coverage_totals")
    assert rows(validate_releases(files_df, str(tmp_path)), "verdict") == {
        ("APROVADO",): len(totals)
    }
    sources_without_roster = {
        row["source_id"]
        for row in expected_rows(input_dir, "unit_adoption")
        if row["population"] is None
    }
    missing_columns = [
        (source_id, name, False)
        for source_id in sources_without_roster
        for name in ("total_ativos", "taxa_adesao_pct")
    ]
    schema_failures_df = release_checks.check_release_schema(files_df).where(
        "NOT passed"
    )
    assert rows(
        schema_failures_df, "release_id", "column_name", "present"
    ) == row_multiset(*missing_columns)
    assert release_checks.reconcile_unit_cells(files_df).isEmpty()

    ranking = run_duckdb(input_dir, ONE_LINE_JOB_RANKING).to_pylist()
    for total in totals:
        source_rows = [row for row in ranking if row["source_id"] == total["source_id"]]
        total["jobs"] = len({row["job"] for row in source_rows if row["records"]})
        total["jobs_existing"] = (
            len({row["job"] for row in source_rows if row["population"]})
            or total["jobs"]
        )
    headline_columns = (
        "records",
        "units",
        "population",
        "coverage_pct",
        "jobs",
        "jobs_existing",
    )
    expected = row_multiset(
        *(
            tuple(row[name] for name in ("source_id", *headline_columns))
            for row in totals
        )
    )
    assert (
        rows(published.headline_figures(files_df), "release_id", *headline_columns)
        == expected
    )

    measures = ("records", "population", "share_pct")
    columns = ("source_id", "position", "job", "job_class", *measures)
    expected = row_multiset(*(tuple(row[name] for name in columns) for row in ranking))
    # The loader reads an empty label as null.
    jobs_df = (
        published.published_rankings(files_df)
        .where("ranking = 'job'")
        .fillna({"label": ""})
    )
    assert (
        rows(jobs_df, "release_id", "row_no", "label", "category", *measures)
        == expected
    )


def test_summary_handles_high_cardinality_levels(spark):
    cells_df = spark.range(50_000).selectExpr(
        "1L AS source_id",
        "string(id) AS level",
        "stack(2, 'unit', string(id % 2), 'Interior', 'job', 'Vigilante', 'Classe D') AS (dimension, label, category)",
        "0L AS population",
        "1L AS records",
    )
    counts = F.map_values(F.col("unit_levels")[0]["counts"])
    sizes_df = build_summary_document(cells_df, "", "").select(
        F.size("levels"), F.size(counts), F.size(F.array_remove(counts, 0))
    )
    assert sizes_df.first() == (50_000, 50_000, 25_000)
