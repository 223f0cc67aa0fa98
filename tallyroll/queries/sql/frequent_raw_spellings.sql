SELECT field, spelling, count(*) AS records
FROM (
    SELECT unnest(['unit', 'job', 'level']) AS field, unnest([unit_raw, job_raw, level_raw]) AS spelling
    FROM {{project_allowlist}}
)
WHERE spelling IS NOT NULL
GROUP BY field, spelling
HAVING count(*) * 200 >= (SELECT count(*) FROM applications)
