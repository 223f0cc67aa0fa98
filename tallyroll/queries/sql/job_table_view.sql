SELECT source_id, job, job_class,
    row_number() OVER (PARTITION BY source_id ORDER BY population DESC NULLS LAST, records DESC, job, job_class)
        AS position,
    records,
    CASE WHEN adoption_pct >= 50 THEN 'high' WHEN adoption_pct >= 30 THEN 'middle' ELSE 'low' END AS band,
    coalesce(nullif(population, 0)::VARCHAR, '—') AS population_text,
    coalesce(format('{:.1f}%', adoption_pct), '—') AS adoption_text,
    format('{:.1f}%', share_pct) AS share_text
FROM {{job_adoption}}
