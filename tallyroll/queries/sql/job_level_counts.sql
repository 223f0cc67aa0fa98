SELECT source_id, job, job_class, level, level AS level_granted, count(*) AS records,
    row_number() OVER (PARTITION BY source_id ORDER BY records DESC, job, job_class, level) AS position
FROM {{facts}}
GROUP BY source_id, job, job_class, level
