SELECT f.source_id, anon_id, unit, unit_type, job, job_class, level, level_granted,
    coalesce(c.status, 'Pendente') AS status,
    year(submitted_on)::INT AS year, month(submitted_on)::INT AS month, days
FROM {{facts}} f
LEFT JOIN {{processing_days}} c ON c.source_id = f.source_id AND c.application_id = f.id
