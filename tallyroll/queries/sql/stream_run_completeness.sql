SELECT *
FROM {{check_completeness}}
JOIN (SELECT source_id, run_at, max(landed_at) AS last_landed_at FROM api_pages GROUP BY ALL)
    USING (source_id, run_at)
