WITH newest AS {{latest_snapshot}}
SELECT source_id, record_id, unit_raw, job_raw, level_raw, run_at FROM newest
UNION ALL
SELECT *, NULL FROM {{project_allowlist}} ANTI JOIN newest USING (source_id)
