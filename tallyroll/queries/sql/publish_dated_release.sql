WITH facts AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source_id, unit, year, month) >= 5 AS unit_shown,
        count(*) OVER (PARTITION BY source_id, job, job_class, level) >= 5 AS job_shown
    FROM {{publish_dated_facts}}
),
placed AS (
    SELECT source_id, status, days, 'units' AS dataset, if(unit_shown, unit, 'Outros (agrupados)') AS label,
        if(unit_shown, unit_type, 'Outro') AS category, '' AS level,
        if(unit_shown, year, NULL) AS year, if(unit_shown, month, NULL) AS month
    FROM facts
    UNION ALL
    SELECT source_id, status, days, 'job_levels', if(job_shown, job, 'Outros (agrupados)'),
        if(job_shown, job_class, 'Outros (agrupados)'), if(job_shown, level, 'Outros (agrupados)'), NULL, NULL
    FROM facts
    UNION ALL
    SELECT source_id, status, days, 'months', '', '', '', year, month FROM facts
    UNION ALL
    SELECT source_id, status, days, 'fact', '', '', '', NULL, NULL FROM facts
)
SELECT source_id, dataset, label, category, level, year, month, count(*) AS records,
    if(dataset = 'months', count(*) FILTER (status != 'Pendente'), NULL) AS concluded,
    count(*) FILTER (status = 'Deferido') AS approved,
    CASE
        WHEN dataset = 'fact' THEN NULL
        WHEN concluded = 0 THEN 0
        ELSE round_even(approved / coalesce(concluded, records) * 100 * 10, 0) / 10
    END AS approval_pct,
    if(dataset = 'units', avg(days), NULL) AS mean_days
FROM placed
GROUP BY source_id, dataset, label, category, level, year, month
