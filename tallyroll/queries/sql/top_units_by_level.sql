SELECT source_id, type_filter, position, unit,
    count(*) FILTER (level = 'RSC-VI') AS level_vi,
    count(*) FILTER (level = 'RSC-V') AS level_v,
    count(*) FILTER (level = 'RSC-III') AS level_iii
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, type_filter ORDER BY records DESC, unit) AS position
    FROM {{charted_units}}
)
LEFT JOIN {{facts}} USING (source_id, unit)
WHERE position <= 10 AND unit != ''
GROUP BY ALL
