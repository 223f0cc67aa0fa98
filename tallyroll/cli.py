"""Run the jobs from the command line. The exit status is 0 on success and 1 when a check fails."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyroll.errors import OutputValidationError
from tallyroll.operators.facts import project_allowlist
from tallyroll.operators.page_chains import check_page_chains
from tallyroll.operators.release_checks import PASSED
from tallyroll.operators.runs import Snapshots, build_snapshots_from_pages
from tallyroll.plans.collect import FileArchive, RunArchive
from tallyroll.plans.dated_release import publish_dated_release
from tallyroll.plans.deploy import audit_public_folder, deploy_releases
from tallyroll.plans.downloads import publish_fact_downloads
from tallyroll.plans.landed import LandedArchive
from tallyroll.plans.pool import ReleasePool
from tallyroll.plans.process import process_latest_files
from tallyroll.plans.publish import (
    publish_dated_facts,
    publish_release,
    publish_rounded,
    publish_series,
)
from tallyroll.plans.records import RecordHistory, CurrentRecords
from tallyroll.plans.refresh import ReleaseHistory, daily_refresh, restate_releases
from tallyroll.plans.releases import ReleaseStore
from tallyroll.plans.retention import purge_archive, purge_files, purge_landed
from tallyroll.plans.validate import load_dashboard, validate_releases
from tallyroll.queries import get_query_catalog
from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.session import build_session
from tallyroll.sources.folders import (
    read_pages,
    read_raw_files,
    read_release_files,
    read_roster,
)
from tallyroll.sources.snapshot_files import SnapshotNaming
from tallyroll.sources.tables import read_parquet
from tallyroll.storage.files import mark_public, require_private
from tallyroll.storage.public import PublicFolder
from tallyroll.storage.scratch import write_table
from tallyroll.storage.sealing import KEY_BYTES
from tallyroll.storage.versions import VersionedFolder, replacing
from tallyroll.streaming.events import CaseUpsert, DailyActivity, OverdueCases
from tallyroll.streaming.job import StreamJob
from tallyroll.streaming.pages import (
    ContinuousCollection,
    ContinuousRefresh,
    RunCompleteness,
)
from tallyroll.streaming.records import FileAnonymizer, LiveUnitAdoption

log = logging.getLogger("tallyroll")

Command = Callable[[SparkSession, Namespace], None]

OPTIONS = {
    "archive": "private folder for raw snapshots and tables with raw ids",
    "data-dir": "folder or .parquet table to read",
    "dated-prefix": f"how the names of dated raw files start; by default {SnapshotNaming.dated_prefix}",
    "events": "Parquet table of status events",
    "every": 'keep running and poll at this interval, such as "1 minute"; by default stop when caught up',
    "file-name": "prefer each source's file of this name to its latest",
    "input": "process this one JSON file instead of searching --raw-dir",
    "keep-whole": "how many of each source's newest complete runs and files keep all their fields; by default 1",
    "key-file": "local file with the key, of at least 32 random characters, under which the archive is sealed",
    "landing": "folder in which Parquet files of the input table arrive",
    "latest-name": f"name of the raw file that is a copy of the latest snapshot; by default {SnapshotNaming.latest}",
    "master": "Spark master; by default that of spark-submit",
    "max-files": "most input files to take in one batch",
    "multiline": "let quoted CSV cells span lines",
    "new-key-file": "local file with the key that a sealed archive has after the purge; destroy the old one then",
    "output": "folder to write to; with --store, the public folder, which holds only checked, current files",
    "pages": ".parquet table of landed API pages, or folder of <source>/<yyyyMMdd_HHmmss>/page_<n>.json files",
    "raw-dir": "folder or .parquet table of raw snapshot files",
    "records": "Parquet table of applications",
    "reports": "folder for reports",
    "roster": "CSV file, folder of CSV files or .parquet table of eligible staff",
    "rules": "JSON file of cleaning rules to override",
    "salt-file": "local file with at least 32 secret random characters that decide the noise; always use the same",
    "source-id": "source of plain files that are not in a numbered folder; by default 1",
    "state": "private folder for the stream's checkpoint and tables",
    "store": "private folder in which releases are written, checked and kept, on the file system of --output",
}


def _load_roster(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_roster(spark, args.roster, args.source_id)


def _load_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return project_allowlist(read_parquet(spark, args.records, "applications"))


def _load_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_pages(spark, args.pages)


def _open_run_archive(spark: SparkSession, args: Namespace) -> RunArchive:
    return RunArchive(spark, args.archive, _read_key(args.key_file))


def _open_file_archive(spark: SparkSession, args: Namespace) -> FileArchive:
    return FileArchive(spark, args.archive, _read_key(args.key_file))


def _read_key(path: str | None) -> str | None:
    return None if path is None else Path(path).read_text(encoding="utf-8").strip()


def _salt(args: Namespace) -> str:
    if len(salt := _read_key(args.salt_file)) < KEY_BYTES:
        raise OutputValidationError(
            f"{args.salt_file} must hold at least {KEY_BYTES} random characters"
        )
    return salt


def _load_release_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_release_files(spark, args.data_dir, args.source_id, args.multiline)


def _open_release_store(spark: SparkSession, args: Namespace) -> ReleaseStore:
    return ReleaseStore(spark, args.store, args.rules)


def _load_dated_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, PublicFolder]:
    public_folder = PublicFolder(spark, args.output, f"{args.store}/dated")
    return (
        _load_records(spark, args),
        read_parquet(spark, args.events, "case_events"),
        public_folder,
    )


def _load_snapshots(spark: SparkSession, args: Namespace) -> Snapshots:
    return (
        build_snapshots_from_pages(_load_pages(spark, args))
        if args.pages
        else _open_run_archive(spark, args).snapshots()
    )


def _log_outcome_counts(label: str, report: DataFrame, column: str) -> dict[str, int]:
    """Log and return the report's row counts grouped by `column`, which should have low cardinality."""
    counts = dict(sorted(report.groupBy(column).count().collect()))
    log.info("%s: %s", label, counts or "none")
    return counts


def collect(spark: SparkSession, args: Namespace) -> None:
    """Archive complete runs from the landed pages."""
    archive = _open_run_archive(spark, args)
    archive.collect(_load_pages(spark, args))
    _log_outcome_counts("runs", archive.runs(), "verdict")


def check_chains(spark: SparkSession, args: Namespace) -> None:
    """Follow each run's pagination links and report where they end; fail if a linked page is missing."""
    with replacing(spark, args.reports) as report_dir:
        chains = write_table(
            check_page_chains(_load_pages(spark, args)), f"{report_dir}/page_chains"
        )
    if "lost_page" in _log_outcome_counts("runs", chains, "verdict"):
        raise OutputValidationError(f"pages are lost; see {report_dir}/page_chains")


def purge(spark: SparkSession, args: Namespace) -> None:
    """Purge PII from superseded snapshots; without encryption keys, fail until the listed folders are deleted."""
    archive = _open_run_archive(spark, args)
    purge_args = (args.keep_whole, _read_key(args.new_key_file))
    if not (archive.table.exists() or FileArchive(spark, args.archive).table.exists()):
        raise OutputValidationError(f"nothing has been archived in {args.archive}")
    if obsolete_dirs := purge_archive(archive, *purge_args) + purge_files(
        _open_file_archive(spark, args), *purge_args
    ):
        print(*obsolete_dirs, sep="\n")
        raise OutputValidationError(
            "the folders listed are no longer read and may hold raw copies; remove them"
        )


def purge_stream(spark: SparkSession, args: Namespace) -> None:
    """Purge PII from superseded runs in a stopped stream's encrypted archive."""
    archive = LandedArchive(spark, args.state, _read_key(args.key_file))
    purge_landed(archive, _read_key(args.new_key_file), args.keep_whole)


def import_files(spark: SparkSession, args: Namespace) -> None:
    """Archive local JSON files as snapshots."""
    archive = _open_file_archive(spark, args)
    archive.import_files(read_raw_files(spark, args.raw_dir, args.source_id))
    _log_outcome_counts("files", archive.manifest(), "kind")


def process(spark: SparkSession, args: Namespace) -> None:
    """Publish a release from each source's latest raw file."""
    if not (args.input or args.raw_dir):
        raise SystemExit("process needs --input or --raw-dir")
    files = read_raw_files(spark, args.input or args.raw_dir, args.source_id)
    pinned_name = args.input.rpartition("/")[2] if args.input else args.file_name
    naming = SnapshotNaming(args.latest_name, args.dated_prefix)
    report = process_latest_files(
        files,
        _load_roster(spark, args),
        _open_release_store(spark, args),
        args.reports,
        pinned_name,
        naming,
    )
    if "processed" not in _log_outcome_counts("sources", report, "status"):
        raise OutputValidationError("no source has usable input")
    deploy_releases(_open_release_store(spark, args), args.output)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every source's release from the full record table."""
    publish_release(
        _load_records(spark, args),
        _load_roster(spark, args),
        _open_release_store(spark, args),
    )
    deploy_releases(_open_release_store(spark, args), args.output)


def publish_dated(spark: SparkSession, args: Namespace) -> None:
    """Publish the facts and aggregates with actual outcomes and processing times, as CSV."""
    publish_dated_release(*_load_dated_inputs(spark, args), rules=args.rules)


def publish_facts(spark: SparkSession, args: Namespace) -> None:
    """Publish only the facts with actual outcomes and processing times, as Parquet."""
    publish_dated_facts(*_load_dated_inputs(spark, args), rules=args.rules)


def publish_downloads(spark: SparkSession, args: Namespace) -> None:
    """Publish each source's fact table as one CSV file, with a catalogue of sizes and checksums."""
    public_folder = PublicFolder(spark, args.output, f"{args.store}/downloads")
    publish_fact_downloads(_load_records(spark, args), public_folder, rules=args.rules)


def publish_rounded_table(spark: SparkSession, args: Namespace) -> None:
    """Publish the job-by-level table rounded to multiples of five, with consistent totals."""
    salt = _salt(args)
    public_folder = PublicFolder(spark, args.output, f"{args.store}/rounded")
    publish_rounded(_load_records(spark, args), public_folder, salt, rules=args.rules)


def publish_noisy_series(spark: SparkSession, args: Namespace) -> None:
    """Publish every complete run's unit-by-level table, adding noise that is deterministic for the same records."""
    if not (args.pages or args.archive):
        raise SystemExit("publish-series needs --pages or --archive")
    if not (args.pages or _open_run_archive(spark, args).table.exists()):
        raise OutputValidationError(f"no run has been archived in {args.archive}")
    salt = _salt(args)
    public_folder = PublicFolder(spark, args.output, f"{args.store}/series")
    publish_series(_load_snapshots(spark, args), public_folder, salt, rules=args.rules)


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Deploy a store's current releases in the publishers' five-file exchange format, one folder per source."""
    store = _open_release_store(spark, args)
    if not store.table.exists():
        raise OutputValidationError(f"nothing has been published in {args.store}")
    deploy_releases(store, args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Compare a public folder's contents with the store; fail unless every source is up to date."""
    source_states = audit_public_folder(_open_release_store(spark, args), args.output)
    if set(_log_outcome_counts("sources", source_states, "state")) - {"current"}:
        raise OutputValidationError(
            f"{args.output} differs from the store; deploy to mend it"
        )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate submitted releases; fail unless at least one exists and all pass."""
    results = validate_releases(_load_release_files(spark, args), args.reports)
    if set(_log_outcome_counts("releases", results, "verdict")) != {PASSED}:
        raise OutputValidationError(
            f"not every release passed; see {VersionedFolder(spark, args.reports).current()}"
        )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write summary metrics for submitted releases."""
    load_dashboard(_load_release_files(spark, args), args.reports).write.parquet(
        args.output
    )


def pool(spark: SparkSession, args: Namespace) -> None:
    """Load facts from valid submitted releases into one table, and quarantine invalid releases."""
    release_pool = ReleasePool(spark, args.output)
    release_pool.load(_load_release_files(spark, args))
    _log_outcome_counts("releases loaded", release_pool.releases(), "loaded")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the full daily pipeline: collect, anonymise, aggregate, validate and publish."""
    store = _open_release_store(spark, args)
    archive = _open_run_archive(spark, args)
    source_states = daily_refresh(
        _load_pages(spark, args), _load_roster(spark, args), archive, store
    )
    _log_outcome_counts("runs", archive.runs(), "verdict")
    _log_outcome_counts("sources", source_states, "state")
    deploy_releases(store, args.output)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Republish releases affected by roster or rule changes, and report the counts that changed."""
    store = _open_release_store(spark, args)
    revisions = restate_releases(
        _open_run_archive(spark, args), _load_roster(spark, args), store
    )
    with replacing(spark, args.reports) as report_dir:
        _log_outcome_counts(
            "counts", write_table(revisions, f"{report_dir}/revisions"), "change"
        )
    deploy_releases(store, args.output)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish a release version for every complete run that has none yet."""
    if not (args.pages or args.archive):
        raise SystemExit("backfill needs --pages or --archive")
    ReleaseHistory(spark, args.store, args.rules).backfill(
        _load_snapshots(spark, args), _load_roster(spark, args)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Update the current records table from the landed pages if given, otherwise from the archived runs."""
    current_records = CurrentRecords(spark, args.archive)
    if args.records:
        current_records.start_from(_load_records(spark, args))
    current_records.merge(_load_snapshots(spark, args))


def history(spark: SparkSession, args: Namespace) -> None:
    """Update the record history table from the landed pages if given, otherwise from the archived runs."""
    RecordHistory(spark, args.archive).update(_load_snapshots(spark, args), args.rules)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows, or write the full result as Parquet."""
    if args.output:
        # Query results may contain raw ids and have not been through release validation.
        require_private(spark, args.output)
    result = get_query_catalog()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _make_streaming_command(job_class: type[StreamJob]) -> Command:
    """Build a command that runs a streaming job, forwarding the job arguments that the command defines."""

    def run(spark: SparkSession, args: Namespace) -> None:
        job_kwargs = {"roster": _load_roster(spark, args)} if "roster" in args else {}
        job_kwargs |= {
            name: getattr(args, name) for name in ("store", "output") if name in args
        }
        job_kwargs |= {"master_key": _read_key(args.key_file)} if args.key_file else {}
        job = job_class(spark, args.state, rules=args.rules, **job_kwargs)
        job.start(args.landing, args.every, args.max_files).awaitTermination()

    run.__doc__ = job_class.__doc__
    return run


# Maps each command name to (handler, required options, optional options).
COMMANDS: dict[str, tuple[Command, str, str]] = {
    "collect": (collect, "pages archive", "key-file"),
    "check-chains": (check_chains, "pages reports", ""),
    "purge": (purge, "archive", "keep-whole key-file new-key-file"),
    "purge-stream": (purge_stream, "state key-file new-key-file", "keep-whole"),
    "import": (import_files, "raw-dir archive", "source-id key-file"),
    "process": (
        process,
        "store output reports",
        "raw-dir input file-name latest-name dated-prefix roster source-id rules",
    ),
    "publish": (publish, "records store output", "roster source-id rules"),
    "publish-dated": (publish_dated, "records events store output", "rules"),
    "publish-facts": (publish_facts, "records events store output", "rules"),
    "publish-downloads": (publish_downloads, "records store output", "rules"),
    "publish-rounded": (
        publish_rounded_table,
        "records salt-file store output",
        "rules",
    ),
    "publish-series": (
        publish_noisy_series,
        "salt-file store output",
        "pages archive rules",
    ),
    "deploy": (deploy, "store output", "rules"),
    "audit": (audit, "store output", ""),
    "validate": (validate, "data-dir reports", "multiline"),
    "dashboard": (dashboard, "data-dir reports output", "multiline"),
    "pool": (pool, "data-dir output", "multiline"),
    "refresh": (
        refresh,
        "pages archive store output",
        "key-file roster source-id rules",
    ),
    "restate": (restate, "archive store output reports", "roster source-id rules"),
    "backfill": (backfill, "store", "pages archive roster source-id rules"),
    "merge": (merge, "archive", "pages records"),
    "history": (history, "archive", "pages rules"),
    "stream-collect": (
        _make_streaming_command(ContinuousCollection),
        "landing state",
        "every max-files key-file",
    ),
    "stream-refresh": (
        _make_streaming_command(ContinuousRefresh),
        "landing state store output",
        "every max-files key-file roster source-id rules",
    ),
    "stream-runs": (
        _make_streaming_command(RunCompleteness),
        "landing state",
        "every max-files",
    ),
    "stream-files": (
        _make_streaming_command(FileAnonymizer),
        "landing state",
        "every max-files rules",
    ),
    "stream-units": (
        _make_streaming_command(LiveUnitAdoption),
        "landing state",
        "every max-files roster source-id rules",
    ),
    "stream-cases": (
        _make_streaming_command(CaseUpsert),
        "landing state",
        "every max-files rules",
    ),
    "stream-activity": (
        _make_streaming_command(DailyActivity),
        "landing state",
        "every max-files",
    ),
    "stream-overdue": (
        _make_streaming_command(OverdueCases),
        "landing state",
        "every max-files",
    ),
    "query": (query, "data-dir", "output"),
}


def _get_docstring_summary(obj: object) -> str:
    return obj.__doc__.splitlines()[0]


def _read_rules(path: str) -> Rules:
    return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))


def build_parser() -> argparse.ArgumentParser:
    option_kwargs = dict.fromkeys(
        ["source-id", "max-files", "keep-whole"], {"type": int}
    )
    option_kwargs |= {
        "rules": {"type": _read_rules},
        "multiline": {"action": "store_true"},
    }
    parser = argparse.ArgumentParser(prog="tallyroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for option in (*required.split(), *optional.split(), "master"):
            is_required = option in required.split()
            subparser.add_argument(
                f"--{option}",
                required=is_required,
                help=OPTIONS[option],
                **option_kwargs.get(option, {}),
            )
        subparser.set_defaults(
            run=handler, rules=DEFAULT_RULES, source_id=1, keep_whole=1, key_file=None
        )
        subparser.set_defaults(
            latest_name=SnapshotNaming.latest, dated_prefix=SnapshotNaming.dated_prefix
        )

    query_parser = subparsers.choices["query"]
    query_parser.add_argument(
        "name",
        choices=get_query_catalog(),
        metavar="name",
        help="one of the queries below",
    )
    query_parser.epilog = "\n".join(
        f"{name:28}{_get_docstring_summary(query_fn)}"
        for name, query_fn in get_query_catalog().items()
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    if "store" in args and "output" in args:
        # Mark the output as public before any write, so that no private folder can be opened inside it.
        mark_public(spark, args.output)
    try:
        args.run(spark, args)
    except OutputValidationError as error:
        log.error("%s", error)
        return 1
    return 0
