SELECT source_id, record_id, min(run_at) AS valid_from, arg_max_null(next_run_at, version) AS valid_to,
    unit, job, job_class, level
FROM (
    SELECT *,
        version - row_number() OVER (PARTITION BY source_id, record_id, unit, job, job_class, level ORDER BY version)
            AS stretch
    FROM {{first_sightings}}
)
GROUP BY source_id, record_id, unit, job, job_class, level, stretch
