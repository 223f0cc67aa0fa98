-- The first record of each id in each accepted run.
SELECT source_id, record_id, run_at, previous_run_at, next_run_at, version, unit, job, job_class, level
FROM {{run_facts}}
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id, run_at, record_id ORDER BY position) = 1
