SELECT source_id, position, job, job_class, records, population, adoption_pct
FROM {{job_adoption}}
WHERE position <= 10
