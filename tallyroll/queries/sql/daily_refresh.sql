SELECT source_id,
    CASE WHEN run_at IS NULL THEN 'none' WHEN run_at = newest THEN 'current' ELSE 'kept' END AS state,
    run_at, records, population, coverage_pct,
    if(population < records, 0, population - records) AS remaining,
    units, jobs
FROM (SELECT source_id, max(run_at) AS newest FROM api_pages GROUP BY ALL)
LEFT JOIN (
    SELECT * FROM {{backfill_release_history}} QUALIFY run_at = max(run_at) OVER (PARTITION BY source_id)
) USING (source_id)
