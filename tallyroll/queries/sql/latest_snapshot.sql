SELECT source_id, run_at, record_id, unit_raw, job_raw, level_raw
FROM {{consolidate_pages}} JOIN {{accepted_runs}} USING (source_id, run_at)
WHERE next_run_at IS NULL
