"""The archive that streaming jobs append landed pages to, with allowed fields stored separately from raw bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyroll.errors import EncryptionKeyError
from tallyroll.keys import RUN_KEY
from tallyroll.operators.runs import validate_runs
from tallyroll.sources.pages import parse_fetches, select_responses
from tallyroll.sources.records import ALLOWED_SCHEMA, allowed_fields, explode_items
from tallyroll.sources.tables import SCHEMAS
from tallyroll.storage.days import DailyLog
from tallyroll.storage.scratch import materialize
from tallyroll.storage.sealing import ENCRYPTED_SCHEMA, KeyRing
from tallyroll.tasks import small_batches

LANDED_SCHEMA = f"""
    {SCHEMAS["api_pages"]}, shape string, records bigint, declared bigint, items array<struct<{ALLOWED_SCHEMA}>>
"""


class LandedArchive:
    """Stores all raw pages under `root`, including those of late and rejected runs. Each is parsed and written once.

    Run validation and release builds read only narrow columns, never the bodies. If the archive is created with a
    `master_key`, bodies are encrypted per run before they are written, and the key is required only to append or
    read full pages.
    """

    def __init__(self, spark: SparkSession, root: str, master_key: str | None = None):
        self.keys = KeyRing(
            spark, f"{root}/keys", "source_id bigint, run_at timestamp", master_key
        )
        self.is_sealed = master_key is not None or self.keys.exists()
        schema = (
            f"{LANDED_SCHEMA}, {ENCRYPTED_SCHEMA}" if self.is_sealed else LANDED_SCHEMA
        )
        self.log = DailyLog(spark, f"{root}/landed", schema)
        if self.is_sealed and self.log.exists() and not self.keys.exists():
            raise EncryptionKeyError(
                f"{root} already holds readable pages, so it cannot be sealed; start a new one"
            )

    def append(self, pages: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Encryption keys are stored first, so an interruption cannot lose them."""
        if self.log.has_batch(batch_id):
            return
        fetches = parse_fetches(pages, allowed_fields, keep=("http_status", "body"))
        if self.is_sealed:
            fetches = self.keys.seal(fetches, "body", pages.select(*RUN_KEY).distinct())
        # A streaming micro-batch has its own SparkSession.
        with small_batches(pages.sparkSession):
            self.log.append(fetches, batch_id)

    def pages(self) -> DataFrame:
        """Return every raw page, once per batch that delivered it. Purged pages have a null body."""
        pages = self.log.rows().drop("shape", "records", "declared", "items")
        if self.keys.exists():
            pages = self.keys.unseal(pages, "body")
        return pages.dropDuplicates(["batch_id", "fetch_id"]).select(
            StructType.fromDDL(SCHEMAS["api_pages"]).names
        )

    def runs(self, matching: DataFrame | None = None) -> DataFrame:
        """Return runs with their validation results, optionally filtered to the sources or runs in `matching`."""
        return validate_runs(select_responses(self._fetches(matching).drop("items")))

    def records_of(self, runs: DataFrame) -> DataFrame:
        """Return the allowed fields of the records in `runs`, including purged runs."""
        return materialize(
            explode_items(
                select_responses(self._fetches(runs.select(*RUN_KEY))), *RUN_KEY
            )
        )

    def _fetches(self, matching: DataFrame | None) -> DataFrame:
        return self.log.rows(matching).drop(
            "http_status",
            "body",
            "batch_id",
            *StructType.fromDDL(ENCRYPTED_SCHEMA).names,
        )
