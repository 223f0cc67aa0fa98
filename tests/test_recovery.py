"""Tests for crash recovery at each deployment step and for the driver's filesystem usage."""

import re
from itertools import product
from unittest.mock import patch

import pytest

from tallyroll.operators.facts import project_allowlist
from tallyroll.plans import deploy
from tallyroll.plans.releases import EDITION_SCHEMA, ReleaseStore
from tallyroll.sources.release_files import FACT_FILE, REQUIRED_FILES, UNIT_FILE
from tallyroll.storage import files, task_files
from tallyroll.storage.public import PROMOTING_MARKER, SETTLED_MARKER
from tallyroll.storage.versions import COMMITTED_MARKER
from tests.builders import make_application, day, make_df, read_published_text
from tests.compare import row_multiset, rows
from tests.faults import INJECTED_FAILURE_MESSAGE, stopped_before

# One source per combination of change type, number of renames completed before the crash, and next change.
CASES = dict(
    enumerate(
        product(
            ("new", "replaced", "withdrawn"),
            (0, 1, 2),
            ("left", "replaced", "withdrawn"),
        )
    )
)


def publish(store, units_by_source):
    """Publish one application per source from the given unit, or withdraw the source if it has no unit."""
    editions = [
        {"source_id": source_id, "collected_at": day(1), "records": unit and 1}
        for source_id, unit in units_by_source.items()
    ]
    records_df = make_df(
        store.spark,
        "applications",
        [
            make_application(source_id, 1, unit)
            for source_id, unit in units_by_source.items()
            if unit
        ],
    )
    roster_df = make_df(store.spark, "roster", [])
    store.publish(
        make_df(store.spark, EDITION_SCHEMA, editions),
        project_allowlist(records_df),
        roster_df,
    )


def read_published_units(site_dir):
    """Return the units found in each source's files, asserting that all five required files exist."""
    source_dirs = [
        source_dir for source_dir in site_dir.iterdir() if source_dir.name.isdigit()
    ]
    assert all(
        {path.name for path in source_dir.iterdir()} == set(REQUIRED_FILES)
        for source_dir in source_dirs
    )
    return {
        int(source_dir.name): " ".join(
            set(re.findall(r"UNIT\d", read_published_text(source_dir)))
        )
        for source_dir in source_dirs
    }


def make_interrupted_rename(rename, site_dir):
    """Wrap `rename` to simulate a crash: skip renames beyond each source's limit, without rolling back."""
    rename_limits = {
        str(source_id): limit for source_id, (_, limit, _) in CASES.items()
    }

    def maybe_rename(src_path, dst_path):
        step = 1 if site_dir in src_path else 2 if site_dir in dst_path else 0
        if step <= rename_limits.get(src_path.rpartition("/")[2], 0):
            rename(src_path, dst_path)

    return maybe_rename


def deploy_and_count_paths(store, site_dir):
    """Deploy the releases and return the number of paths resolved on the driver."""
    original_resolve = files._resolve
    resolved_paths = []

    def resolve_and_count(spark, path):
        resolved_paths.append(path)
        return original_resolve(spark, path)

    with patch.object(files, "_resolve", resolve_and_count):
        deploy.deploy_releases(store, str(site_dir))
    return len(resolved_paths)


def test_single_deploy_recovers_from_crash_at_any_step(spark, tmp_path):
    store = ReleaseStore(spark, f"{tmp_path}/store")
    site_dir = tmp_path / "site"
    v1_units = {
        source_id: "UNIT1"
        for source_id, (change, _, _) in CASES.items()
        if change != "new"
    }
    v2_units = {
        source_id: None if change == "withdrawn" else "UNIT2"
        for source_id, (change, _, _) in CASES.items()
    }
    v3_units = {
        source_id: "UNIT3" if next_change == "replaced" else None
        for source_id, (_, _, next_change) in CASES.items()
        if next_change != "left"
    }
    publish(store, v1_units)
    deploy.deploy_releases(store, str(site_dir))

    publish(store, v2_units)
    for marker in (
        rf"deployments/\w+/version=\d+/{COMMITTED_MARKER}",
        PROMOTING_MARKER,
    ):
        with stopped_before(marker):
            deploy.deploy_releases(store, str(site_dir))
        assert read_published_units(site_dir) == v1_units
    with stopped_before(SETTLED_MARKER), patch.object(
        task_files, "rename", make_interrupted_rename(task_files.rename, str(site_dir))
    ):
        deploy.deploy_releases(store, str(site_dir))
    mid_swap_sources = {
        source_id for source_id, case in CASES.items() if case[:2] == ("replaced", 1)
    }
    assert mid_swap_sources.isdisjoint(read_published_units(site_dir))

    # Recovery runs first, so the last good releases are restored even if the next deployment also fails.
    publish(store, v3_units)
    with patch.object(
        deploy, "source_folders", side_effect=RuntimeError(INJECTED_FAILURE_MESSAGE)
    ), pytest.raises(RuntimeError):
        deploy.deploy_releases(store, str(site_dir))
    assert {
        read_published_units(site_dir)[source_id] for source_id in mid_swap_sources
    } == {"UNIT1"}

    deploy.deploy_releases(store, str(site_dir))
    assert read_published_units(site_dir) == {
        source_id: unit for source_id, unit in (v2_units | v3_units).items() if unit
    }


def test_public_folder_drift_is_audited_and_repaired_on_executors(spark, tmp_path):
    store = ReleaseStore(spark, f"{tmp_path}/store")
    site_dir = tmp_path / "site"
    units_by_source = dict.fromkeys(range(60), "UNIT1")
    publish(store, units_by_source)
    full_deploy_path_count = deploy_and_count_paths(store, site_dir)
    assert [path.name for path in (site_dir / "7" / FACT_FILE).iterdir()] == [
        "part-00000.csv"
    ]

    (site_dir / "1" / UNIT_FILE).write_text("cut off")
    (site_dir / "2").rename(site_dir / "99")
    (site_dir / "index.html").write_text("belongs to the web site")
    unchanged_file_stat = (site_dir / "3" / UNIT_FILE).stat()
    states_df = deploy.audit_public_folder(store, str(site_dir))
    assert rows(states_df.where("state != 'current'")) == row_multiset(
        (1, "stale"), (2, "missing"), (99, "withdrawn")
    )

    repair_path_count = deploy_and_count_paths(store, site_dir)
    assert read_published_units(site_dir) == units_by_source
    assert rows(deploy.audit_public_folder(store, str(site_dir)), "state") == {
        ("current",): 60
    }
    assert (site_dir / "index.html").exists() and (
        site_dir / "3" / UNIT_FILE
    ).stat().st_ino == unchanged_file_stat.st_ino
    assert full_deploy_path_count == repair_path_count
