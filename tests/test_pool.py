"""Test pooling of submitted releases across reloads and interrupted loads."""

import json

from tallyroll.operators.exchange import FACT_FIELDS
from tallyroll.plans.pool import ReleasePool, count_across_releases
from tallyroll.sources.release_files import AGGREGATE_FILES, FACT_FILE, SUMMARY_FILE
from tests.builders import make_df
from tests.compare import row_multiset, rows
from tests.faults import fail_before_commit


def make_release_files(
    release_id, jobs, header=tuple(FACT_FIELDS), pseudonym="0123456789abcdef"
):
    facts = [
        {"id_anonimo": pseudonym, "cargo": job, "nivel_pretendido": "V"} for job in jobs
    ]
    csv_rows = [header, *([fact.get(name, "") for name in header] for fact in facts)]
    contents = dict.fromkeys(AGGREGATE_FILES, f"total_processos\n{len(jobs)}\n") | {
        FACT_FILE: "\n".join(map(",".join, csv_rows)),
        SUMMARY_FILE: json.dumps({"meta": {"total_geral_avaliados": len(jobs)}}),
    }
    return [(release_id, name, content) for name, content in contents.items()]


def test_load_is_atomic_and_idempotent_and_quarantines_invalid_releases(
    spark, tmp_path
):
    initial_files = [
        *make_release_files(1, ["A", "A", '"b, ""c"""']),
        *make_release_files(2, ["A"], header=("extra", *reversed(FACT_FIELDS))),
        *make_release_files(3, ["A"], pseudonym="17"),
        *make_release_files(4, ["A"], header=(*FACT_FIELDS, "cpf")),
        *make_release_files(5, ["A"])[1:],
        *make_release_files(6, []),
    ]
    pool = ReleasePool(spark, str(tmp_path))
    for _ in range(2):
        pool.load(make_df(spark, "release_files", initial_files))
    updates_df = make_df(
        spark,
        "release_files",
        [
            *make_release_files(1, ["A"], header=("cargo",)),
            *make_release_files(3, ["a "]),
        ],
    )
    with fail_before_commit():
        pool.load(updates_df)
    assert pool.table.versions.committed() == [1]
    assert rows(count_across_releases(pool.facts())) == row_multiset(
        ("A", "", "V", 3, 2, 75.0), ('b, "c"', "", "V", 1, 1, 25.0)
    )
    assert rows(pool.quarantine(), "release_id", "check") == row_multiset(
        (3, "schema"), (4, "privacy"), (5, "files")
    )

    pool.load(updates_df)
    assert rows(pool.facts(), "release_id", "job") == row_multiset((2, "A"), (3, "a "))
    assert rows(
        pool.facts(make_df(spark, "release_id bigint", [(3,), (4,)])), "job"
    ) == row_multiset(("a ",))
    assert rows(pool.quarantine(), "release_id") == {(1,): 7, (4,): 1, (5,): 1}
    assert rows(pool.releases().where("loaded"), "release_id") == row_multiset(
        (2,), (3,), (6,)
    )
