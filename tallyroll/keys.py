"""Key and category columns shared across the library."""

SOURCE_KEY = ("source_id",)
RUN_KEY = ("source_id", "run_at")
PAGE_KEY = ("source_id", "run_at", "page_no")
CASE_KEY = ("source_id", "application_id")

UNIT_COLUMNS = ("unit", "unit_type")
JOB_COLUMNS = ("job", "job_class")
CATEGORY_COLUMNS = (*UNIT_COLUMNS, *JOB_COLUMNS, "level")

# Allowlist of raw record fields that may be passed downstream.
ALLOWED_FIELDS = ("record_id", "unit_raw", "job_raw", "level_raw")
