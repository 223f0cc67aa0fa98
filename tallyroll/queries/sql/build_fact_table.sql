SELECT source_id, anon_id, unit, unit_type, job, job_class, level, level AS level_granted, 'Deferido' AS status
FROM {{facts}}
