SELECT source_id, run_at, version, count(*) AS records, coalesce(people, 1360) AS population,
    round_even(records / population * 100 * 10, 0) / 10 AS coverage_pct,
    count(DISTINCT unit) AS units, count(DISTINCT job) AS jobs,
    records - lag(records) OVER (PARTITION BY source_id ORDER BY run_at) AS records_change
FROM {{run_facts}}
LEFT JOIN (SELECT source_id, count(*) AS people FROM roster GROUP BY ALL) USING (source_id)
GROUP BY source_id, run_at, version, people
