WITH raw_rows AS {{read_snapshot_files}}
SELECT file_id, position, source_id, sha256('s:' || coalesce(record_id, ''))[1:16] AS anon_id,
    unit, unit_type, job, job_class, level
FROM {{cleaned_rows}}
