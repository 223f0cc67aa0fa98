SELECT source_id, 'units' AS dataset, unit AS label, unit_type AS category, '' AS level, records, population,
    adoption_pct AS pct
FROM {{unit_adoption}}
UNION ALL
SELECT source_id, 'job_levels', job, job_class, level, records, NULL, NULL FROM {{job_level_counts}}
UNION ALL
SELECT source_id, unnest(['overall', 'summary', 'fact']), '', '', '', records,
    unnest([population, population, NULL]), unnest([coverage_pct, coverage_pct, NULL])
FROM {{coverage_totals}}
