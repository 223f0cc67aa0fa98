SELECT source_id, unit,
    row_number() OVER (PARTITION BY source_id ORDER BY adoption_pct DESC NULLS LAST, records DESC, unit)
        AS position,
    records,
    CASE WHEN adoption_pct >= 50 THEN 'high' WHEN adoption_pct >= 30 THEN 'middle' ELSE 'low' END AS band,
    coalesce(nullif(population, 0)::VARCHAR, '—') AS population_text,
    coalesce(format('{:.1f}%', adoption_pct), '—') AS adoption_text,
    format('{:.1f}%', share_pct) AS share_text
FROM {{unit_adoption}}
WHERE unit_type = 'Interior' AND (contains(lower(unit), 'a') OR contains(lower(unit_type), 'a'))
