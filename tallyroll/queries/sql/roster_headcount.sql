SELECT *, count(*) AS population
FROM (
    SELECT source_id, unnest(['unit', 'job']) AS dimension, unnest([unit, job]) AS label,
        unnest([unit_type, job_class]) AS category
    FROM {{load_roster}}
)
GROUP BY ALL
