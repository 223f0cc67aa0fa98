WITH counts AS (SELECT source_id, unit, level, count(*) AS n FROM {{facts}} GROUP BY ALL)
SELECT source_id, unit, level,
    (dense_rank() OVER (PARTITION BY source_id ORDER BY level))::INT AS column_no,
    coalesce(n, 0) AS records
FROM (SELECT DISTINCT source_id, unit FROM counts)
JOIN (SELECT DISTINCT source_id, level FROM counts) USING (source_id)
LEFT JOIN counts USING (source_id, unit, level)
