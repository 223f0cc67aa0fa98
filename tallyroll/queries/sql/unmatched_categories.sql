SELECT *,
    CASE
        WHEN population = 0 THEN 'not_in_roster'
        WHEN records = 0 THEN 'no_records'
        WHEN records > population THEN 'over_population'
    END AS issue
FROM (
    SELECT source_id, 'unit' AS dimension, unit AS label, unit_type AS category, records, population
    FROM {{unit_adoption}}
    UNION ALL
    SELECT source_id, 'job', job, job_class, records, population FROM {{job_adoption}}
)
WHERE issue IS NOT NULL
    AND source_id IN (SELECT source_id FROM applications INTERSECT SELECT source_id FROM roster)
